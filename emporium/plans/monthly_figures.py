"""Monthly dashboard figures kept current from the months that an export changed.

For each month of purchase the store holds sums and a sketch of the month's buyers. Sketches can be united, so
the buyers of any twelve months are estimated without counting them again. A refresh brings the sales fact up
to date (see `emporium.plans.incremental`), then reads only the months that were written since the last refresh, and
those of accounts that belong to another person now. A log names the folder that holds each month."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.key_register import KeyRegister
from emporium.plans import incremental
from emporium.plans.bronze import bronze_tables
from emporium.plans.silver import silver_tables
from emporium.sources.store import exists

LOG = "refresh_id string, refreshed_at timestamp_ntz, months array<struct<month:int,sales_load:string,refresh_id:string>>"
FIGURES = ("month int, revenue decimal(20,2), total_orders bigint, delivered_orders bigint, delivery_days bigint, "
           "buyers binary")
PERSONS = "customer_key long, customer_unique_id string"
SKETCH_SIZE = 14      # log2 of a sketch's slots: a standard error of 0.8 per cent
BUYER_MONTHS = 12     # the month itself and the eleven before it


def _folder(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/monthly_figures/{name}"


def _latest(spark: SparkSession, root: str):
    log = _folder(root, "log")
    return spark.read.schema(LOG).parquet(log).orderBy(F.desc("refreshed_at")).first() if exists(spark, log) else None


def _day(key: str) -> Column:
    return F.to_date(F.col(key).cast("string"), "yyyyMMdd")


def month_figures(sales: DataFrame, persons: DataFrame) -> DataFrame:
    """Sums and buyers' sketch per month of purchase. Sales are added up per order first."""
    orders = sales.groupBy("order_id").agg(
        F.sum("price").alias("revenue"), F.min("order_purchase_time_key").alias("bought"),
        F.min("order_delivered_time_key").alias("delivered"), F.min("customer_key").alias("customer_key"))
    days = F.date_diff(_day("delivered"), _day("bought"))
    return (orders.join(persons, "customer_key", "left")
            .groupBy(F.floor(F.col("bought") / 100).cast("int").alias("month"))
            .agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue"), F.count(F.lit(1)).alias("total_orders"),
                 F.count("delivered").alias("delivered_orders"), F.coalesce(F.sum(days), F.lit(0)).alias("delivery_days"),
                 F.hll_sketch_agg("customer_unique_id", F.lit(SKETCH_SIZE)).alias("buyers")))


def _persons(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> DataFrame:
    """The person behind every account that has a key."""
    customers = silver_tables(bronze_tables(raw))["customers"].groupBy("customer_id").agg(
        F.min("customer_unique_id").alias("customer_unique_id"))
    keys = KeyRegister(spark, root).read("customer_key").groupBy("member").agg(F.min("key").alias("customer_key"))
    return customers.join(keys, F.col("customer_id") == F.col("member")).select("customer_key", "customer_unique_id")


def refresh(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> str:
    """Apply a complete raw export to the stored sales and figures; the first call computes all months.

    Afterwards all figures are what this export alone would give. Returns the id of the refresh that they
    stand at: an export that changes nothing leaves the earlier one."""
    before, refresh_id = _latest(spark, root), uuid.uuid4().hex[:12]
    loads = incremental.stored_months(spark, root, incremental.apply_export(spark, raw, root))
    _persons(spark, raw, root).write.parquet(_folder(root, f"{refresh_id}/persons"))
    persons = spark.read.schema(PERSONS).parquet(_folder(root, f"{refresh_id}/persons"))
    held = {m["month"]: m for m in before["months"]} if before else {}
    changed = {m for m, load in loads.items() if m not in held or held[m]["sales_load"] != load}
    if before:
        old = spark.read.schema(PERSONS).parquet(_folder(root, f"{before['refresh_id']}/persons"))
        moved = old.withColumnRenamed("customer_unique_id", "before").join(persons, "customer_key").filter(
            ~F.col("before").eqNullSafe(F.col("customer_unique_id"))).select("customer_key")
        if not moved.isEmpty():
            changed |= incremental.months_of(incremental.read_sales(spark, root).join(moved, "customer_key", "left_semi"))
        if not changed and held.keys() == loads.keys():
            return before["refresh_id"]
    sales = incremental.read_months(spark, root, {m: loads[m] for m in changed})
    month_figures(sales, persons).coalesce(1).write.parquet(_folder(root, f"{refresh_id}/figures"))
    months = [(m, load, refresh_id if m in changed else held[m]["refresh_id"]) for m, load in sorted(loads.items())]
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(refresh_id, now, months)], LOG).coalesce(1).write.mode("append").parquet(_folder(root, "log"))
    return refresh_id


def stored_figures(spark: SparkSession, root: str) -> DataFrame:
    """The stored sums and sketches, one row per month of purchase, as of the latest refresh."""
    latest = _latest(spark, root)
    months = latest["months"] if latest else []
    if not months:
        return spark.createDataFrame([], FIGURES)
    current = spark.createDataFrame([(m["month"], m["refresh_id"]) for m in months], "month int, refresh_id string")
    folders = sorted({m["refresh_id"] for m in months})
    stored = (spark.read.schema(FIGURES).parquet(*[_folder(root, f"{r}/figures") for r in folders])
              .withColumn("refresh_id", F.regexp_extract(F.input_file_name(), "([^/]+)/figures/[^/]+$", 1)))
    return stored.join(F.broadcast(current), ["month", "refresh_id"]).drop("refresh_id")


def read_figures(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's table: one row per month with sales. `approx_buyers` counts the persons that bought in the
    month or the eleven before it, each once."""
    number = F.floor(F.col("month") / 100) * 12 + F.col("month") % 100
    months = stored_figures(spark, root).withColumn("number", number)
    buyers = (months.select(F.explode(F.sequence("number", F.col("number") + BUYER_MONTHS - 1)).alias("number"), "buyers")
              .groupBy("number").agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("approx_buyers")))
    return months.join(buyers, "number").select(
        F.floor(F.col("month") / 100).cast("int").alias("calendar_year"), (F.col("month") % 100).alias("calendar_month"),
        "revenue", "total_orders", "delivered_orders", "delivery_days", "approx_buyers")
