"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.session import ensure_checkpoint_dir

# A lookup of at most this many short rows or values is broadcast; a larger one is shuffled.
BROADCAST_ROWS = 500_000


# Rows handed to Python at once. Spark's default of 10,000 documents can be hundreds of megabytes.
BATCH_ROWS = 500


def use_small_batches(spark: SparkSession) -> None:
    """Let the session hand texts to Python in batches of BATCH_ROWS, unless it sets its own size.

    Spark reads the setting when a query runs, so it stays in force after this call."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key) == "10000":
        spark.conf.set(key, str(BATCH_ROWS))


def stored(df: DataFrame) -> DataFrame:
    """`df` written once as Parquet under the session's shared checkpoint folder, and read back.

    Cuts the lineage: a lost executor costs a read, not a recomputation, and joins on the
    stored rows can be split when a key is frequent."""
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup_join(df: DataFrame, small: DataFrame, on: list[str], how: str,
                values: Column | None = None) -> DataFrame:
    """Join wide rows to a stored table of short rows with one row per key.

    The short side is counted, as rows or as the `values` that each row holds: up to
    BROADCAST_ROWS it is broadcast and the wide rows stay where they are; beyond that both
    sides are shuffled and the short side is hashed, so that the wide rows are never sorted."""
    size = small.agg(F.sum(F.lit(1) if values is None else 1 + values)).first()[0] or 0
    few = size <= BROADCAST_ROWS
    return df.join(small.hint("broadcast" if few else "shuffle_hash"), on, how)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` evaluated once per row, however often `body` uses it.

    An array used inside a higher-order function would otherwise be computed again for
    every element when the optimiser merges projections."""
    return F.transform(F.array(value), body)[0]
