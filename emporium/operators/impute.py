"""Group statistics and imputation of missing measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.parse import int_div


def group_medians(df: DataFrame, group: str, cols: Sequence[str], prefix: str = "median_",
                  names: Sequence[str] | None = None) -> DataFrame:
    """Exact interpolated median per group of each column, ignoring NULLs.

    Spark's exact percentile keeps one count per distinct value and merges
    partial results map-side, so memory follows the number of distinct values
    of a group, not its rows. That suits bounded integer measures; use
    `approx_group_medians` for high-cardinality columns."""
    names = list(names or cols)
    return df.groupBy(group).agg(*[F.median(c).cast("double").alias(prefix + n)
                                   for c, n in zip(cols, names)])


def approx_group_medians(df: DataFrame, group: str, cols: Sequence[str], prefix: str = "median_",
                         names: Sequence[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """Approximate median per group with a bounded-memory quantile sketch.

    The returned value's rank is within n / accuracy of the middle rank."""
    names = list(names or cols)
    return df.groupBy(group).agg(*[F.percentile_approx(c, 0.5, accuracy).cast("double")
                                   .alias(prefix + n) for c, n in zip(cols, names)])


def impute_group_median(df: DataFrame, group: str, cols: Sequence[str]) -> DataFrame:
    """Fill NULLs with the group's exact median, truncated toward zero to int.

    The join uses plain equality, so rows of the NULL group are never filled."""
    med = group_medians(df, group, cols, prefix="_med_")
    joined = df.join(med, df[group] == med[group], "left").drop(med[group])
    filled = joined.withColumns({c: F.coalesce(F.col(c), F.col("_med_" + c).cast("int"))
                                 for c in cols})
    return filled.select(*df.columns)


def impute_global_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill NULLs with the table-wide integer mean: sum divided by count, truncated.

    The means are one row, so they are broadcast to every task."""
    means = df.agg(*[int_div(F.sum(c).cast("long"), F.count(c)).cast("int").alias("_mean_" + c)
                     for c in cols])
    filled = df.crossJoin(F.broadcast(means)).withColumns(
        {c: F.coalesce(F.col(c), F.col("_mean_" + c)) for c in cols})
    return filled.select(*df.columns)
