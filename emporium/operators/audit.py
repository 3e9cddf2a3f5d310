"""Audit columns stamped on warehouse tables at load time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_audit_columns(df: DataFrame, loaded_at: dt.datetime, versioned: bool = False) -> DataFrame:
    """Stamp the load time as `dwh_create_date`; a versioned table (customers) gets
    `dwh_start_date` and `is_current = true` instead.

    The time is a literal of the run, so every row of one load carries the same
    value and a rerun can pass the same time to reproduce a table exactly."""
    stamp = F.lit(loaded_at.replace(tzinfo=None)).cast("timestamp_ntz")
    if versioned:
        return df.withColumns({"dwh_start_date": stamp, "is_current": F.lit(True)})
    return df.withColumn("dwh_create_date", stamp)
