"""Surrogate keys, key lookups and missing members of the dimensional model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows are spread over this many hash buckets before numbering, so each
# numbering task sorts about rows / 65536 rows. The key of a row depends only on
# its own values and this number, so it is part of the key contract: changing it
# renumbers every dimension.
KEY_BUCKETS = 65536


def with_surrogate_key(df: DataFrame, name: str, order_by: Sequence[str],
                       buckets: int = KEY_BUCKETS, offset: Column | int = 0) -> DataFrame:
    """Add distinct positive integer keys that are the same on every run.

    Rows are bucketed by a hash of `order_by`, numbered within their bucket in
    `order_by` order (all other columns break ties), and the key is
    `(number - 1) * buckets + bucket + 1 + offset`. No global sort or
    single-partition window is needed, and no second pass over the data: each
    bucket is numbered independently, in parallel. Keys are unique because
    (number, bucket) pairs are; they are not gap-free.
    """
    order_cols = list(order_by) + [c for c in df.columns if c not in order_by]
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in order_by]), F.lit(buckets))
    off = offset if isinstance(offset, Column) else F.lit(offset)
    bucketed = df.select(bucket.alias("_key_bucket"), *df.columns)
    w = Window.partitionBy("_key_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    key = (F.row_number().over(w) - 1) * buckets + F.col("_key_bucket") + 1 + off
    return bucketed.select(key.cast("long").alias(name), *df.columns)


def key_lookup(dim: DataFrame, business_cols: Sequence[str], key: str,
               alias: str | None = None) -> DataFrame:
    """One row per business key with its lowest surrogate key.

    Joining through this never adds rows, even if the dimension repeats a
    business key."""
    return dim.groupBy(*business_cols).agg(F.min(key).alias(alias or key))


def attach_key(fact: DataFrame, lookup: DataFrame, on: Sequence[str], key: str,
               missing: int | None = 0) -> DataFrame:
    """Left join a key lookup; a failed lookup gives the missing-member key."""
    out = fact.join(lookup, list(on), "left")
    if missing is not None:
        out = out.withColumn(key, F.coalesce(F.col(key), F.lit(missing).cast("long")))
    return out


def add_unknown_member(dim: DataFrame, row: dict) -> DataFrame:
    """Append one literal member row (e.g. the unknown product); absent columns are NULL."""
    spark = dim.sparkSession
    fields = {f.name: f.dataType for f in dim.schema.fields}
    lit_row = spark.range(1).select(*[F.lit(v).cast(fields[k]).alias(k) for k, v in row.items()])
    return dim.unionByName(lit_row, allowMissingColumns=True).select(*dim.columns)


def remap_orphans(fact: DataFrame, dim: DataFrame, key: str, unknown: int = -1) -> DataFrame:
    """Replace fact keys absent from the dimension by the unknown member's key."""
    known = dim.select(F.col(key).alias("_known_key")).distinct()
    out = fact.join(known, fact[key] == known["_known_key"], "left")
    return (out.withColumn(key, F.when(F.col("_known_key").isNull() & F.col(key).isNotNull(),
                                       F.lit(unknown).cast("long")).otherwise(F.col(key)))
               .drop("_known_key"))


def sentinel_to_null(df: DataFrame, cols: Sequence[str], sentinel: int = 0) -> DataFrame:
    """Turn a sentinel value (the zero date key) into NULL."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(sentinel)) for c in cols})
