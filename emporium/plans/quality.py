"""Integrity checks and profiling: the warehouse's constraints, as queries.

Nothing here drops or changes rows; checks report violations as tables so a
load can store them, and strict mode can fail on them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class IntegrityError(RuntimeError):
    """Raised in strict mode when a check reports violations."""


# Business keys of the silver tables, by check name.
SILVER_KEYS = {
    "silver_products": ("products", ["product_id"]),
    "silver_orders": ("orders", ["order_id"]),
    "silver_order_items": ("order_items", ["order_id", "order_item_id"]),
    "silver_category_names": ("product_category_name_translation", ["product_category_name"]),
    "silver_sellers": ("sellers", ["seller_id"]),
    "silver_order_payments": ("order_payments", ["order_id", "payment_sequential"]),
    "silver_customers": ("customers", ["customer_id"]),
    "silver_geolocation": ("geolocation", ["geolocation_zip_code_prefix"]),
}
# Surrogate keys of the dimensions, and the header's business key.
GOLD_KEYS = {
    "dim_customer": ["customer_key"],
    "dim_product": ["product_key"],
    "dim_seller": ["seller_key"],
    "dim_payment_type": ["payment_key"],
    "dim_time": ["time_key"],
    "dim_geolocation": ["geolocation_key"],
    "fact_order_header": ["order_id"],
}


def key_violations(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """One row per key value that is NULL in any part or held by more than one row.

    The key is shown as its parts as text joined by '|', NULL as ''. Counting per
    key is a partial aggregate, so a hot key adds no memory pressure."""
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"),
                                    F.max(any_null.cast("int")).alias("_null"))
    problem = (F.when(F.col("_null") == 1, "null")
               .when(F.col("row_count") > 1, "duplicate"))
    return (counted.withColumn("problem", problem).filter(F.col("problem").isNotNull())
            .select(F.lit(table_name).alias("table_name"),
                    F.concat_ws("|", *parts).alias("key_value"), "problem",
                    F.col("row_count").cast("long")))


def check_primary_keys(silver: dict[str, DataFrame] | None = None,
                       gold: dict[str, DataFrame] | None = None,
                       strict: bool = False) -> DataFrame:
    """Violations of the silver keys (reviews have none), the dimensions' surrogate
    keys and the header's order id. In strict mode any violation raises."""
    parts = []
    for name, (table, keys) in SILVER_KEYS.items():
        if silver and table in silver:
            parts.append(key_violations(silver[table], name, keys))
    for name, keys in GOLD_KEYS.items():
        if gold and name in gold:
            parts.append(key_violations(gold[name], name, keys))
    report = reduce(DataFrame.unionByName, parts)
    if strict:
        raise_if_any(report, "primary key violations")
    return report


def raise_if_any(report: DataFrame, what: str) -> None:
    first = report.limit(1).collect()
    if first:
        raise IntegrityError(f"{what}, e.g. {first[0].asDict()}")


@dataclass(frozen=True)
class Link:
    name: str
    child: str
    child_col: str
    parent: str
    parent_col: str


FOREIGN_KEYS = [
    Link("reviews_to_header", "fact_order_reviews", "order_id", "fact_order_header", "order_id"),
    Link("geolocation_to_header", "fact_geolocation", "order_id", "fact_order_header", "order_id"),
    Link("sales_to_header", "fact_sales", "order_id", "fact_order_header", "order_id"),
    Link("customer_to_geolocation", "dim_customer", "geolocation_key", "dim_geolocation",
         "geolocation_key"),
    Link("seller_to_geolocation", "dim_seller", "geolocation_key", "dim_geolocation",
         "geolocation_key"),
    Link("sales_to_payment", "fact_sales", "payment_key", "dim_payment_type", "payment_key"),
    Link("reviews_to_product", "fact_order_reviews", "product_key", "dim_product", "product_key"),
]


def orphan_count(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                 name: str) -> DataFrame:
    """One row: rows of `child` whose non-NULL reference has no parent row.

    References are counted per distinct value before the anti-join, so a value
    held by most rows (every review points at the unknown product) is one row in
    the join, not a hot partition."""
    refs = (child.select(F.col(child_col).alias("_ref")).filter(F.col("_ref").isNotNull())
            .groupBy("_ref").agg(F.count(F.lit(1)).alias("_rows")))
    parents = parent.select(F.col(parent_col).alias("_ref"))
    orphans = refs.join(parents, "_ref", "left_anti")
    return orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("orphan_rows")).select(
        F.lit(name).alias("link"), "orphan_rows")


def check_foreign_keys(gold: dict[str, DataFrame], strict: bool = False) -> DataFrame:
    """Orphan counts for every link of the star schema; all links appear, 0 when clean."""
    report = reduce(DataFrame.unionByName, [
        orphan_count(gold[link.child], link.child_col, gold[link.parent], link.parent_col,
                     link.name) for link in FOREIGN_KEYS])
    if strict:
        raise_if_any(report.filter(F.col("orphan_rows") > 0), "foreign key violations")
    return report


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Rows and NULL values per column of one table: one pass, then unpivoted."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    stacked = df.agg(*aggs).select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c.lower()).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(df.columns)])).alias("_c"))
    return stacked.select(F.lit(table_name).alias("table_name"), "_c.column_name",
                          F.col("_rows").cast("long").alias("row_count"),
                          F.col("_c.null_count").cast("long").alias("null_count"))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [profile_table(df, name) for name, df in tables.items()])

