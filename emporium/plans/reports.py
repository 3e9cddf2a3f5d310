"""Reports for finance, logistics and marketing that need silver rows beside the gold layer."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.dates import midnights_crossed
from emporium.operators.ranking import previous_in_group
from emporium.plans.gold import one_order_per_id

EARTH_RADIUS_KM = 6371.0


def payment_reconciliation(silver: dict[str, DataFrame]) -> DataFrame:
    """What each order was billed for items and freight, what was paid, and the difference.

    Orders of either table are listed, balanced ones too. Both tables are reduced to one row
    per order by a single aggregation, so neither is joined."""
    nothing = F.lit(None).cast("decimal(20,2)")
    items, payments = silver["order_items"], silver["order_payments"]
    billed = F.when(F.col("price").isNotNull() | F.col("freight_value").isNotNull(),
                    F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0)))
    amounts = (items.select("order_id", billed.cast("decimal(20,2)").alias("billed"), nothing.alias("paid"))
               .unionByName(payments.select("order_id", nothing.alias("billed"),
                                            F.col("payment_value").cast("decimal(20,2)").alias("paid"))))
    sums = amounts.groupBy("order_id").agg(F.sum("billed").cast("decimal(20,2)").alias("billed"),
                                           F.sum("paid").cast("decimal(20,2)").alias("paid"))
    difference = F.coalesce("paid", F.lit(0)) - F.coalesce("billed", F.lit(0))
    return sums.withColumn("difference", difference.cast("decimal(20,2)"))


def seller_delivery_geography(gold: dict[str, DataFrame], silver: dict[str, DataFrame]) -> DataFrame:
    """Orders and mean delivery days from each seller state to each customer state.

    An order counts once per pair of states, however many items or sellers it has there. Orders
    without a customer state and sellers without a state are left out."""
    places = gold["dim_geolocation"].select(F.col("geolocation_key").alias("customer_geolocation_key"),
                                            F.col("geolocation_state").alias("customer_state"))
    orders = (gold["fact_geolocation"].select("order_id", "customer_geolocation_key", "delivery_time_days")
              .join(places, "customer_geolocation_key").filter("customer_state is not null"))
    sellers = silver["sellers"].select("seller_id", F.col("seller_state")).filter("seller_state is not null")
    sold = (silver["order_items"].select("order_id", "seller_id").join(sellers, "seller_id")
            .select("order_id", "seller_state").distinct())
    return (orders.join(sold, "order_id").groupBy("seller_state", "customer_state")
            .agg(F.countDistinct("order_id").alias("total_orders"),
                 F.avg("delivery_time_days").alias("avg_delivery_days"))
            .orderBy("seller_state", "customer_state"))


def customer_cohorts(silver: dict[str, DataFrame]) -> DataFrame:
    """How many of the people who first bought in a month buy in it and in each later month.

    Each person's months are gathered as a set, which is bounded by the calendar, so a person with
    very many orders is one short row."""
    accounts = silver["customers"].select("customer_id", "customer_unique_id").distinct()
    month = F.trunc(F.col("order_purchase_timestamp").cast("date"), "month")
    people = (silver["orders"].filter("order_purchase_timestamp is not null")
              .select("customer_id", month.alias("month")).distinct().join(accounts, "customer_id")
              .groupBy("customer_unique_id").agg(F.collect_set("month").alias("months")))
    bought = people.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int")
    buyers = (bought.groupBy("cohort_month", since.alias("months_since_first"))
              .agg(F.count(F.lit(1)).alias("buyers")))
    size = F.max("buyers").over(Window.partitionBy("cohort_month"))  # month 0 holds the whole cohort
    return (buyers.withColumn("retention_percentage", 100.0 * F.col("buyers") / size)
            .orderBy("cohort_month", "months_since_first"))


def customer_address_history(silver: dict[str, DataFrame]) -> DataFrame:
    """Where each person lived from when to when, as their orders show it.

    An order shows the place of its account at its purchase time; of a person's orders at the same
    time the one with the greatest id counts. Neighbouring orders with the same place are one version.
    People are compared with their previous order by range slices, so one with very many orders is
    spread over many tasks."""
    accounts = (silver["customers"].filter("customer_unique_id is not null").groupBy("customer_id")
                .agg(F.min(F.struct("customer_unique_id", "customer_city", "customer_state")).alias("account")))
    seen = (silver["orders"].filter("order_purchase_timestamp is not null").join(accounts, "customer_id")
            .select("account.customer_unique_id", F.col("order_purchase_timestamp").alias("valid_from"), "order_id",
                    F.struct("account.customer_city", "account.customer_state").alias("place"))
            .groupBy("customer_unique_id", "valid_from").agg(F.max_by("place", "order_id").alias("place")))
    moved = F.col("previous_place").isNull() | ~F.col("place").eqNullSafe(F.col("previous_place"))
    versions = previous_in_group(seen, "customer_unique_id", "valid_from", "place").filter(moved)
    backwards = F.expr("timestamp_ntz'1970-01-01 00:00:00' - valid_from")
    ended = previous_in_group(versions.drop("previous_place").withColumn("backwards", backwards),
                              "customer_unique_id", "backwards", "valid_from")
    return ended.select("customer_unique_id", "place.customer_city", "place.customer_state", "valid_from",
                        F.col("previous_valid_from").alias("valid_to"),
                        F.col("previous_valid_from").isNull().alias("is_current"))


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance of two points given in degrees, on a sphere; NULL if a coordinate is."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lng1, lng2)
    # least() skips NULL, so it only sees complete pairs
    return F.when(chord.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), chord))))


def shipment_distances(silver: dict[str, DataFrame], bronze_sellers: DataFrame,
                       keep: Callable[[str, DataFrame], DataFrame] = lambda name, df: df) -> DataFrame:
    """How far each seller's part of an order travelled, with its freight and days to delivery.

    The distance is that of the two zip prefixes' mean coordinates, NULL where one is unknown. `keep`
    may store the lookups of coordinates, so that a frequent seller can be split among tasks."""
    points = silver["geolocation"].select(F.col("geolocation_zip_code_prefix").alias("zip"),
                                          F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"))

    def located(df: DataFrame, key: str, zip_code: str, name: str) -> DataFrame:
        one = df.groupBy(key).agg(F.min(zip_code).alias("zip"))
        return keep(name, one.join(points, "zip").select(key, F.struct("lat", "lng").alias(name)))

    orders = one_order_per_id(silver["orders"]).select(
        "order_id", "customer_id", midnights_crossed("order_purchase_timestamp", "order_delivered_customer_date")
        .alias("delivery_time_days"))
    parts = silver["order_items"].groupBy("order_id", "seller_id").agg(
        F.sum("freight_value").cast("decimal(20,2)").alias("freight_value"))
    placed = (parts.join(orders, "order_id")
              .join(located(silver["customers"], "customer_id", "customer_zip_code_prefix", "buyer"), "customer_id", "left")
              .join(located(bronze_sellers, "seller_id", "seller_zip_code_prefix", "seller"), "seller_id", "left"))
    distance = great_circle_km(F.col("seller.lat"), F.col("seller.lng"), F.col("buyer.lat"), F.col("buyer.lng"))
    return placed.select("order_id", "seller_id", distance.alias("distance_km"), "freight_value", "delivery_time_days")
