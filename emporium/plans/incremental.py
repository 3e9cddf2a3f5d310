"""The sales fact kept current from one nightly export to the next.

The fact is stored by month of purchase. Each month has a digest of the orders and items behind it.
When the next export arrives, only months whose digest differs are built and written again, together
with months whose products or sellers had no key before; the files of all other months stay as they
are. Members keep their keys (see `KeyRegister`), so a new one changes no month in which it sold nothing.

A load writes a folder of its own and then one row to the log of loads, which names the folder that
holds each month. Readers follow the log, so they never see half a load, and a load that stopped
can be run again.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.key_register import KeyRegister
from emporium.plans.bronze import bronze_tables
from emporium.plans.gold import build_gold, fact_sales, sales_candidates
from emporium.plans.silver import silver_tables
from emporium.sources.store import exists, keeper, read_table, table_path

LOG = "load_id string, loaded_at timestamp_ntz, months array<struct<month:int,digest:decimal(38,0),load_id:string>>"
SALES = ("order_id string, order_item_id int, customer_key long, product_key long, seller_key long, "
         "order_purchase_time_key int, order_estimated_time_key int, order_delivered_time_key int, "
         "price decimal(10,2), freight_value decimal(10,2), payment_key long")
LOOKUPS = {"product_keys": ("product_id", "product_key"), "seller_keys": ("seller_id", "seller_key")}


def _load_root(root: str, load_id: str) -> str:
    return f"{root.rstrip('/')}/loads/{load_id}"


def _logged(spark: SparkSession, root: str, load_id: str | None = None):
    """The log's row of a load, or of the latest one; None if there is none."""
    if not exists(spark, f"{root}/log"):
        return None
    log = spark.read.schema(LOG).parquet(f"{root}/log")
    if load_id:
        log = log.filter(F.col("load_id") == load_id)
    return log.orderBy(F.desc("loaded_at"), F.desc("load_id")).first()


def _read(spark: SparkSession, root: str, months: list) -> DataFrame:
    if not months:
        return spark.createDataFrame([], SALES)
    return spark.read.schema(SALES).parquet(
        *[f"{table_path(_load_root(root, m['load_id']), 'gold', 'fact_sales')}/month={m['month']}" for m in months])


def read_sales(spark: SparkSession, root: str, load_id: str | None = None) -> DataFrame:
    """The sales fact as of a load, or of the latest one."""
    load = _logged(spark, root, load_id)
    return _read(spark, root, load["months"] if load else [])


def stored_months(spark: SparkSession, root: str, load_id: str) -> dict[int, str]:
    """The months of the fact as of a load, each with the load that wrote it."""
    return {m["month"]: m["load_id"] for m in _logged(spark, root, load_id)["months"]}


def read_months(spark: SparkSession, root: str, months: dict[int, str]) -> DataFrame:
    """The sales of some months, each as a load wrote it."""
    return _read(spark, root, [{"month": m, "load_id": load} for m, load in sorted(months.items())])


def _month(day_key: str) -> Column:
    return F.floor(F.col(day_key) / 100).cast("int")


def months_of(sales: DataFrame) -> set[int]:
    """The months of purchase of some sales: a short list, bounded by the calendar."""
    return {r[0] for r in sales.select(_month("order_purchase_time_key")).distinct().collect()}


def _months_with_other_keys(sales: DataFrame, sold: DataFrame, old: DataFrame, new: DataFrame, member: str,
                            key: str) -> set[int]:
    """Months of stored `sales` whose members have another key now: those that had none, and those that the export no
    longer holds. Sales without a member carry key 0 whichever they name, so the items `sold` in such months decide."""
    renamed = old.withColumnRenamed(key, "old_key").join(new, member, "full").filter(
        ~F.col("old_key").eqNullSafe(F.col(key)))
    stale = renamed.select(F.coalesce("old_key", F.lit(0)).alias(key)).distinct()
    months = months_of(sales.join(stale, key, "left_semi"))
    if not months:
        return months
    named = sold.filter(F.col("month").isin(sorted(months))).join(renamed.select(member), member, "left_semi")
    return {r[0] for r in named.select("month").distinct().collect()}  # bounded by the calendar


def apply_export(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> str:
    """Bring the sales fact under `root` up to date with a complete raw export; the first call loads it.

    Afterwards the fact equals one built from this export alone. Orders and items that the export no
    longer holds go. Returns the id of the load that the fact stands at: an export that changes
    nothing leaves the earlier one."""
    before, load_id = _logged(spark, root), uuid.uuid4().hex[:12]
    load = _load_root(root, load_id)
    model = build_gold(silver_tables(bronze_tables(raw)), keep=keeper(load), with_key=KeyRegister(spark, root))
    orders, items = model.keyed_orders, model.silver["order_items"]
    month = F.date_format("order_purchase_timestamp", "yyyyMM").cast("int")

    sold = sales_candidates(items, orders).filter(F.size("reasons") == 0).drop("reasons")
    content = F.xxhash64(*sold.columns)
    digests = {r["month"]: r["digest"] for r in sold.groupBy(month.alias("month")).agg(
        F.sum(content.cast("decimal(20,0)")).cast("decimal(38,0)").alias("digest")).collect()}

    held = {m["month"]: m for m in before["months"]} if before else {}
    changed = {m for m in digests.keys() | held.keys() if m not in held or held[m]["digest"] != digests.get(m)}
    for name, (member, key) in LOOKUPS.items():
        new = getattr(model, name)
        if before:
            old = read_table(spark, _load_root(root, before["load_id"]), "intermediate", name)
            same = [m for k, m in held.items() if k not in changed]
            changed |= _months_with_other_keys(_read(spark, root, same), sold.withColumn("month", month), old, new, member, key)
    if before and not changed:
        return before["load_id"]

    fact = fact_sales(sales_candidates(items, orders.filter(month.isin(sorted(changed)))),
                      model.product_keys, model.seller_keys)
    (fact.withColumn("month", _month("order_purchase_time_key")).hint("rebalance", "month")
         .write.partitionBy("month").parquet(table_path(load, "gold", "fact_sales")))
    months = [(m, d, load_id if m in changed else held[m]["load_id"]) for m, d in sorted(digests.items())]
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(load_id, now, months)], LOG).coalesce(1).write.mode("append").parquet(f"{root}/log")
    return load_id


def sales_changes(spark: SparkSession, root: str, earlier: str, later: str) -> DataFrame:
    """Per month of purchase in the fact as of the load `later`: its rows and revenue, the rows of orders that
    the load `earlier` lacked, and the rows of its orders whose delivery day has changed since.

    Only months that were written in between are compared."""
    old, new = (_logged(spark, root, x)["months"] for x in (earlier, later))
    rewritten = lambda months, others: _read(spark, root, [m for m in months if m not in others])
    known = rewritten(old, new).groupBy("order_id").agg(F.max("order_delivered_time_key").alias("was_delivered"),
                                                        F.lit(True).alias("known"))
    same = ~F.col("was_delivered").eqNullSafe(F.col("order_delivered_time_key"))
    compared = rewritten(new, old).join(known, "order_id", "left").select(
        "order_purchase_time_key", "price", F.col("known").isNull().alias("added"),
        (F.col("known").isNotNull() & same).alias("updated"))
    kept = _read(spark, root, [m for m in new if m in old]).select(
        "order_purchase_time_key", "price", F.lit(False).alias("added"), F.lit(False).alias("updated"))
    month = _month("order_purchase_time_key")
    return (reduce(DataFrame.unionByName, [compared, kept])
            .groupBy(F.floor(month / 100).cast("int").alias("calendar_year"), (month % 100).alias("calendar_month"))
            .agg(F.count(F.lit(1)).alias("total_items"), F.sum("price").cast("double").alias("revenue"),
                 F.count_if("added").alias("added_items"), F.count_if("updated").alias("updated_items")))
