"""Row-level cleaning operators: de-duplication, chronology and sign rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per key: the first in `order_by` (NULL sorts first when ascending).

    A row_number filter of 1 lets Spark insert a partial group limit before the
    shuffle, so at most one row per key and map task crosses the network."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("_rank_in_key", F.row_number().over(w))
              .filter(F.col("_rank_in_key") == 1)
              .drop("_rank_in_key"))


def enforce_chronology(df: DataFrame, ordered_cols: Sequence[str]) -> DataFrame:
    """Keep each time only if it is at or after its predecessor as delivered.

    Every test reads the raw predecessor, all in one projection: a rejected time
    can still admit the next one, and a NULL predecessor rejects it. The first
    column passes unchanged."""
    cols = list(ordered_cols)
    replaced = {cur: F.when(F.col(cur) >= F.col(prev), F.col(cur))
                for prev, cur in zip(cols, cols[1:])}
    return df.withColumns(replaced)


def null_negatives(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """A negative value becomes NULL; zero and NULL stay."""
    return df.withColumns({c: F.when(F.col(c) >= 0, F.col(c)) for c in cols})
