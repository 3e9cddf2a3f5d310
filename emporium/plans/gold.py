"""Gold layer: a star schema of six dimensions and four facts.

Facts share the dimensions (a galaxy schema). Every dimension gets deterministic
surrogate keys (see `with_surrogate_key`); a failed lookup gives the missing
member key 0, and the unknown product has key -1. Every repair is applied
before a table's single write:

* payment type attached to sales, one per order, never adding rows;
* customer and seller city-state pairs that the location dimension lacks are
  appended under zip 0, then customers and sellers are linked by city and state;
* the unknown product member;
* zero date keys made NULL where the key may be missing;
* rows breaking a NOT NULL rule or a text width go to rejects, never into a
  dimension or fact.

Order-sized joins are shuffle joins on the join key. No dimension that grows
with the data is forced into a broadcast: adaptive execution broadcasts a side
only after measuring it. It splits a frequent key (a hot product or seller) only
where both sides come straight from a shuffle, so a load stores each key lookup,
one row per key, and joins the stored copy.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.dates import (date_key, date_key_or_zero, hours_crossed, is_weekend,
                                      midnights_crossed, week_of_year, weekday_name)
from emporium.functions.text import cut, text_length
from emporium.operators.contracts import Contract, broken_rules, check_contract
from emporium.operators.impute import impute_global_mean
from emporium.operators.keys import (add_unknown_member, attach_key, key_lookup,
                                     sentinel_to_null, with_surrogate_key)
from emporium.plans.lazy import LazyTables

UNKNOWN_PRODUCT = {"product_key": -1, "product_id": "UNKNOWN", "product_category_name": "Unknown"}
CARD_TYPES = ["credit_card", "debit_card"]
CITY_WIDTH = 100
STATE_WIDTH = 20
REVIEW_ID_WIDTH = 150

# What the rows of each table must meet; reviews and locations are cut to fit instead.
CONTRACTS = {
    "dim_customer": Contract(widths={"customer_id": 50, "customer_unique_id": 50, "customer_city": 100,
                                     "customer_state": 50}),
    "dim_seller": Contract(widths={"seller_id": 50, "seller_city": 100, "seller_state": 50}),
    "dim_product": Contract(widths={"product_id": 50, "product_category_name": 100}),
    "dim_payment_type": Contract(widths={"payment_type": 50}),
    "fact_order_header": Contract({"purchase_time": "order_purchase_timestamp"},
                                  {"order_id": 150, "order_status": 20}),
    "fact_sales": Contract({"estimated_time": "order_estimated_delivery_date", "freight_value": "freight_value",
                            "order_item_id": "order_item_id", "price": "price",
                            "purchase_time": "order_purchase_timestamp"}, {"order_id": 150}),
    "fact_geolocation": Contract({"purchase_time": "order_purchase_timestamp",
                                  "total_freight_value": "total_freight_value"}, {"order_id": 150}),
}


def rejected(table: str, rows: DataFrame, row_id: str) -> DataFrame:
    """The rows with `reasons` to keep them out of a table, as rows of the rejects table."""
    item = F.col("order_item_id") if "order_item_id" in rows.columns else F.lit(None).cast("int")
    return rows.filter(F.size("reasons") > 0).select(
        F.lit(table).alias("table_name"), F.col(row_id).alias("row_id"), item.alias("order_item_id"), "reasons")


# ---------------------------------------------------------------- calendar

def dim_time(orders: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """One row per day from 1 January of the earliest to 31 December of the latest
    purchase year (or between explicit `start` and `end` dates).

    The bounds are one aggregated row, so the days are generated in one small task."""
    if start and end:
        bounds = orders.sparkSession.range(1).select(
            F.to_date(F.lit(start)).alias("_start"), F.to_date(F.lit(end)).alias("_end"))
    else:
        years = orders.agg(F.min(F.year("order_purchase_timestamp")).alias("_y0"),
                           F.max(F.year("order_purchase_timestamp")).alias("_y1"))
        bounds = years.select(F.make_date("_y0", F.lit(1), F.lit(1)).alias("_start"),
                              F.make_date("_y1", F.lit(12), F.lit(31)).alias("_end"))
    days = bounds.select(F.explode(F.sequence("_start", "_end", F.expr("interval 1 day")))
                         .alias("full_date"))
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("time_key"), d.alias("full_date"),
        F.year(d).alias("calendar_year"), F.quarter(d).alias("calendar_quarter"),
        F.month(d).alias("calendar_month"), F.dayofmonth(d).alias("day_of_month"),
        weekday_name(d).alias("day_of_week"), week_of_year(d).alias("week_of_year"),
        is_weekend(d).alias("is_weekend"))


# ---------------------------------------------------------------- dimensions

def customer_members(customers: DataFrame, with_key=with_surrogate_key) -> tuple[DataFrame, DataFrame]:
    """Distinct accounts with their person and standardised place, keyed, and the rejects."""
    valid, broken = check_contract(customers.select("customer_id", "customer_unique_id", "customer_city",
                                                    "customer_state").distinct(), CONTRACTS["dim_customer"])
    return (with_key(valid, "customer_key", ["customer_id"]),
            rejected("dim_customer", broken, "customer_id"))


def seller_members(sellers: DataFrame, with_key=with_surrogate_key) -> tuple[DataFrame, DataFrame]:
    """Distinct sellers with their standardised place, keyed, and the rejects."""
    valid, broken = check_contract(sellers.select("seller_id", "seller_city", "seller_state").distinct(),
                                   CONTRACTS["dim_seller"])
    return with_key(valid, "seller_key", ["seller_id"]), rejected("dim_seller", broken, "seller_id")


def geolocation_zip_rows(geolocation: DataFrame) -> DataFrame:
    """One keyed row per silver zip prefix, city and state cut to the model's widths."""
    base = geolocation.select(
        "geolocation_zip_code_prefix",
        cut(F.lower(F.trim("geolocation_city")), CITY_WIDTH).alias("geolocation_city"),
        cut(F.lower(F.trim("geolocation_state")), STATE_WIDTH).alias("geolocation_state"))
    return with_surrogate_key(base, "geolocation_key",
                              ["geolocation_zip_code_prefix", "geolocation_city",
                               "geolocation_state"])


def recover_geolocations(dim_geo: DataFrame, places: DataFrame) -> DataFrame:
    """Append each distinct (city, state) pair of `places` that the dimension lacks,
    under zip 0, with new keys above the current largest. A pair holding NULL never
    matches, so it is appended."""
    pairs = places.toDF("geolocation_city", "geolocation_state").distinct()
    have = dim_geo.select(F.col("geolocation_city").alias("_c"),
                          F.col("geolocation_state").alias("_s"))
    missing = pairs.join(have, (pairs["geolocation_city"] == have["_c"])
                         & (pairs["geolocation_state"] == have["_s"]), "left_anti")
    top = dim_geo.agg(F.coalesce(F.max("geolocation_key"), F.lit(0)).alias("_offset"))
    new = (missing.withColumn("geolocation_zip_code_prefix", F.lit(0))
                  .crossJoin(F.broadcast(top)))
    keyed = with_surrogate_key(new, "geolocation_key",
                               ["geolocation_city", "geolocation_state"],
                               offset=F.col("_offset"))
    return dim_geo.unionByName(keyed.select(*dim_geo.columns))


def place_lookup(dim_geo: DataFrame) -> DataFrame:
    """The lowest location key of each city and state."""
    return (dim_geo.filter(F.col("geolocation_city").isNotNull() & F.col("geolocation_state").isNotNull())
            .groupBy(F.col("geolocation_city").alias("_c"), F.col("geolocation_state").alias("_s"))
            .agg(F.min("geolocation_key").alias("geolocation_key")))


def link_geolocation(members: DataFrame, places: DataFrame, city: str, state: str) -> DataFrame:
    """Set `geolocation_key` from a `place_lookup` by the member's city and state;
    NULL when either is NULL. Never adds or drops rows."""
    joined = members.join(places, (members[city] == places["_c"])
                          & (members[state] == places["_s"]), "left")
    return joined.drop("_c", "_s")


def dim_payment_type(payments: DataFrame, with_key=with_surrogate_key) -> tuple[DataFrame, DataFrame]:
    """Each standardised payment type, grouped as card payment or other, and the rejects."""
    types = payments.select("payment_type").filter(F.col("payment_type").isNotNull()).distinct()
    grouped = types.withColumn("payment_type_group",
                               F.when(F.col("payment_type").isin(*CARD_TYPES), "Card Payment")
                               .otherwise("Other"))
    valid, broken = check_contract(grouped, CONTRACTS["dim_payment_type"])
    return (with_key(valid, "payment_key", ["payment_type"]),
            rejected("dim_payment_type", broken, "payment_type"))


def dim_product(products: DataFrame, with_key=with_surrogate_key) -> tuple[DataFrame, DataFrame]:
    """Silver products: a NULL category becomes 'Uncategorized', missing name and
    description lengths get the table-wide integer mean, then the unknown product
    (-1, 'UNKNOWN', 'Unknown') with NULL measures is appended. The rejects come second."""
    base = products.select(
        "product_id",
        F.coalesce("product_category_name_english", F.lit("Uncategorized"))
        .alias("product_category_name"),
        "product_name_length", "product_description_length", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm")
    filled = impute_global_mean(base, ["product_name_length", "product_description_length"])
    valid, broken = check_contract(filled, CONTRACTS["dim_product"])
    keyed = with_key(valid, "product_key", ["product_id"])
    return add_unknown_member(keyed, UNKNOWN_PRODUCT), rejected("dim_product", broken, "product_id")


# ---------------------------------------------------------------- facts

def one_order_per_id(orders: DataFrame) -> DataFrame:
    """One silver order per order_id (the smallest row if cleaning made two equal), so
    joining items or reviews to orders can never multiply them. The result is
    hash-partitioned by order_id, which the following joins reuse."""
    cols = [c for c in orders.columns if c != "order_id"]
    return (orders.groupBy("order_id").agg(F.min(F.struct(*cols)).alias("_o"))
                  .select("order_id", "_o.*"))


def account_lookup(members: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per account of the silver customers: its key (NULL if it was rejected) and zip prefix."""
    zips = customers.groupBy("customer_id").agg(
        F.min("customer_zip_code_prefix").alias("customer_zip_code_prefix"))
    return (zips.join(key_lookup(members, ["customer_id"], "customer_key"), "customer_id", "left")
                .withColumn("known_account", F.lit(True)))


def fact_order_header(orders: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every silver order that meets the contract, and the rejects."""
    valid, broken = check_contract(orders, CONTRACTS["fact_order_header"])
    keyed = attach_key(valid, accounts, ["customer_id"], "customer_key")
    header = keyed.select(
        "customer_key",
        date_key_or_zero("order_purchase_timestamp").alias("purchase_time_key"),
        date_key_or_zero("order_approved_at").alias("approved_time_key"),
        "order_id", "order_status", "order_purchase_timestamp", "order_approved_at",
        hours_crossed("order_purchase_timestamp", "order_approved_at")
        .alias("time_to_approve_hours"))
    header = sentinel_to_null(header, ["approved_time_key"])
    return (with_surrogate_key(header, "order_header_sk", ["order_id"]),
            rejected("fact_order_header", broken, "order_id"))


def order_payment_keys(payments: DataFrame, payment_keys: DataFrame) -> DataFrame:
    """Per order, the key of its payment with the lowest sequence among those with a
    type (ties broken by type). One row per order, so it never adds rows."""
    first = (payments.filter(F.col("payment_type").isNotNull())
             .groupBy("order_id")
             .agg(F.min(F.struct("payment_sequential", "payment_type")).alias("_p"))
             .select("order_id", F.col("_p.payment_type").alias("payment_type")))
    return first.join(payment_keys, "payment_type", "left").select("order_id", "payment_key")


def sales_candidates(items: DataFrame, keyed_orders: DataFrame) -> DataFrame:
    """Silver items of known orders with the order's times, customer and payment keys,
    and the reasons (possibly none) why the item cannot enter the sales fact."""
    keep = ["order_id", "customer_key", "payment_key", "order_purchase_timestamp",
            "order_estimated_delivery_date", "order_delivered_customer_date"]
    return items.join(keyed_orders.select(*keep), "order_id").withColumn(
        "reasons", broken_rules(CONTRACTS["fact_sales"]))


def fact_sales(candidates: DataFrame, product_keys: DataFrame, seller_keys: DataFrame) -> DataFrame:
    """One row per valid sold item with dimension keys (0 when not found), date keys
    (delivered NULL when there is no delivery), price, freight and payment key."""
    valid = candidates.filter(F.size("reasons") == 0)
    keyed = attach_key(valid, product_keys, ["product_id"], "product_key")
    keyed = attach_key(keyed, seller_keys, ["seller_id"], "seller_key")
    sales = keyed.select(
        "order_id", "order_item_id", "customer_key", "product_key", "seller_key",
        date_key_or_zero("order_purchase_timestamp").alias("order_purchase_time_key"),
        date_key_or_zero("order_estimated_delivery_date").alias("order_estimated_time_key"),
        date_key_or_zero("order_delivered_customer_date").alias("order_delivered_time_key"),
        "price", "freight_value", "payment_key")
    return sentinel_to_null(sales, ["order_delivered_time_key", "order_estimated_time_key"])


def fact_order_reviews(reviews: DataFrame, keyed_orders: DataFrame) -> DataFrame:
    """Review rows (repeats kept) of known orders. The source never links a review to
    a product, so every product key is the unknown member -1; the per-product view
    is `review_product_links`."""
    keyed = reviews.join(keyed_orders.select("order_id", "customer_key"), "order_id")
    return keyed.select(
        cut("review_id", REVIEW_ID_WIDTH).alias("review_id"),
        cut("order_id", REVIEW_ID_WIDTH).alias("order_id"),
        "customer_key",
        F.lit(UNKNOWN_PRODUCT["product_key"]).cast("long").alias("product_key"),
        date_key_or_zero("review_creation_date").alias("review_creation_time_key"),
        F.coalesce("review_score", F.lit(0)).alias("review_score"),
        text_length("review_comment_message").alias("review_comment_length"))


def delivery_candidates(keyed_orders: DataFrame, items: DataFrame, zip_rows: DataFrame) -> DataFrame:
    """Per order with items and a known customer: its total freight, the location key of
    the customer's zip, and the reasons (possibly none) why it cannot enter the delivery
    fact. Freight is summed per order before any join."""
    freight = items.groupBy("order_id").agg(F.sum("freight_value").alias("total_freight_value"))
    zips = zip_rows.select(F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"), "geolocation_key")
    return (keyed_orders.filter("known_account").join(freight, "order_id")
            .join(zips, "customer_zip_code_prefix", "left")
            .select("order_id", "geolocation_key", "total_freight_value", "order_purchase_timestamp",
                    "order_delivered_customer_date", broken_rules(CONTRACTS["fact_geolocation"]).alias("reasons")))


def fact_geolocation(candidates: DataFrame) -> DataFrame:
    """Valid deliveries: location key (0 if the zip is unknown; the seller's key is the same
    proxy), date keys, total freight and midnights to delivery."""
    geo_key = F.coalesce(F.col("geolocation_key"), F.lit(0).cast("long"))
    return candidates.filter(F.size("reasons") == 0).select(
        "order_id", geo_key.alias("customer_geolocation_key"),
        geo_key.alias("seller_geolocation_key"),
        date_key_or_zero("order_purchase_timestamp").alias("order_purchase_time_key"),
        date_key_or_zero("order_delivered_customer_date").alias("order_delivered_time_key"),
        "total_freight_value",
        midnights_crossed("order_purchase_timestamp", "order_delivered_customer_date")
        .alias("delivery_time_days"))


def reviewed_product_keys(reviews: DataFrame, sales: DataFrame) -> DataFrame:
    """Each review once per distinct product key sold in its order, or once for the
    unknown product when the order sold nothing."""
    sold = sales.select("order_id", "product_key").distinct()
    unknown = F.lit(UNKNOWN_PRODUCT["product_key"]).cast("long")
    return (reviews.select("review_id", "order_id", "review_score").join(sold, "order_id", "left")
            .withColumn("product_key", F.coalesce("product_key", unknown)))


def review_product_links(reviews: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """`reviewed_product_keys` with the product's id, which is NULL for key 0 (a product
    absent from the catalogue)."""
    # The dimension holds each key once. Joined as it is stored, a frequent product can be split.
    ids = products.select("product_key", "product_id")
    return reviewed_product_keys(reviews, sales).join(ids, "product_key", "left").select(
        "review_id", "order_id", "product_key", "product_id", "review_score")


# ---------------------------------------------------------------- the whole model

GOLD_TABLES = ["dim_customer", "dim_product", "dim_seller", "dim_payment_type", "dim_time",
               "dim_geolocation", "fact_order_header", "fact_sales", "fact_order_reviews",
               "fact_geolocation"]
# The order a load writes them in: each table after the ones it reads.
LOAD_ORDER = ["dim_geolocation", "dim_customer", "dim_seller", "dim_payment_type", "dim_product",
              "dim_time", "fact_order_header", "fact_sales", "fact_order_reviews",
              "fact_geolocation"]


class GoldModel:
    """The gold tables of one silver layer, and the intermediate results other jobs
    reuse. Everything is planned on first use, in dependency order: dimensions,
    then location recovery and links, then facts.

    `keep` takes the name and plan of each intermediate result that several tables
    read, and returns what they read: a load stores it, so that it is computed once
    and joined straight from its files; by default it stays a plan.

    `with_key` numbers the members of the customer, seller, product and payment dimensions. By default a
    key depends on the members of this export; a `KeyRegister` keeps the keys that members had before."""

    def __init__(self, silver, calendar_start: str | None = None, calendar_end: str | None = None,
                 keep: Callable[[str, DataFrame], DataFrame] = lambda name, df: df,
                 with_key: Callable[..., DataFrame] = with_surrogate_key):
        self.silver = silver
        self.calendar = (calendar_start, calendar_end)
        self.keep = keep
        self.with_key = with_key
        self.tables = LazyTables({name: getattr(self, "_" + name) for name in GOLD_TABLES})

    # dimensions
    @cached_property
    def customer_members(self) -> tuple[DataFrame, DataFrame]:
        return customer_members(self.silver["customers"], self.with_key)

    @cached_property
    def seller_members(self) -> tuple[DataFrame, DataFrame]:
        return seller_members(self.silver["sellers"], self.with_key)

    @cached_property
    def zip_rows(self) -> DataFrame:
        return geolocation_zip_rows(self.silver["geolocation"])

    @cached_property
    def places(self) -> DataFrame:
        return self.keep("places", place_lookup(self.tables["dim_geolocation"]))

    def _dim_geolocation(self) -> DataFrame:
        return recover_geolocations(self.zip_rows, self.customer_members[0].select(
            "customer_city", "customer_state").union(
            self.seller_members[0].select("seller_city", "seller_state")))

    def _dim_customer(self) -> DataFrame:
        return link_geolocation(self.customer_members[0], self.places, "customer_city", "customer_state")

    def _dim_seller(self) -> DataFrame:
        return link_geolocation(self.seller_members[0], self.places, "seller_city", "seller_state")

    @cached_property
    def payment_types(self) -> tuple[DataFrame, DataFrame]:
        return dim_payment_type(self.silver["order_payments"], self.with_key)

    def _dim_payment_type(self) -> DataFrame:
        return self.payment_types[0]

    @cached_property
    def products(self) -> tuple[DataFrame, DataFrame]:
        return dim_product(self.silver["products"], self.with_key)

    def _dim_product(self) -> DataFrame:
        return self.products[0]

    def _dim_time(self) -> DataFrame:
        return dim_time(self.silver["orders"], *self.calendar)

    def pin(self, name: str, df: DataFrame) -> None:
        """Use a stored copy of a gold table from now on; tables planned afterwards
        read it instead of recomputing it."""
        self.tables.pin(name, df)

    # key lookups: from a stored dimension when one is pinned, else from the keyed
    # members (the same keys, without waiting on the location link)
    @cached_property
    def accounts(self) -> DataFrame:
        source = self.tables.built("dim_customer") or self.customer_members[0]
        return self.keep("accounts", account_lookup(source, self.silver["customers"]))

    @cached_property
    def product_keys(self) -> DataFrame:
        products = self.tables["dim_product"].filter(F.col("product_key") > 0)
        return self.keep("product_keys", key_lookup(products, ["product_id"], "product_key"))

    @cached_property
    def seller_keys(self) -> DataFrame:
        source = self.tables.built("dim_seller") or self.seller_members[0]
        return self.keep("seller_keys", key_lookup(source, ["seller_id"], "seller_key"))

    @cached_property
    def keyed_orders(self) -> DataFrame:
        """One row per order with its customer's key and zip prefix and its payment key,
        joined once at order level so the item-sized facts need not."""
        payment_keys = key_lookup(self.tables["dim_payment_type"], ["payment_type"], "payment_key")
        paid = order_payment_keys(self.silver["order_payments"], payment_keys)
        orders = one_order_per_id(self.silver["orders"]).join(paid, "order_id", "left")
        return self.keep("keyed_orders", attach_key(orders, self.accounts, ["customer_id"], "customer_key"))

    # facts
    @cached_property
    def _header(self) -> tuple[DataFrame, DataFrame]:
        return fact_order_header(self.silver["orders"], self.accounts)

    def _fact_order_header(self) -> DataFrame:
        return self._header[0]

    @cached_property
    def sales_candidates(self) -> DataFrame:
        return self.keep("sales_candidates", sales_candidates(self.silver["order_items"], self.keyed_orders))

    def _fact_sales(self) -> DataFrame:
        return fact_sales(self.sales_candidates, self.product_keys, self.seller_keys)

    def _fact_order_reviews(self) -> DataFrame:
        return fact_order_reviews(self.silver["order_reviews"], self.keyed_orders)

    @cached_property
    def delivery_candidates(self) -> DataFrame:
        return self.keep("delivery_candidates", delivery_candidates(
            self.keyed_orders, self.silver["order_items"], self.zip_rows))

    def _fact_geolocation(self) -> DataFrame:
        return fact_geolocation(self.delivery_candidates)

    @cached_property
    def rejects(self) -> DataFrame:
        """Rows kept out of the dimensions and facts, with the names of the values that broke a rule."""
        return reduce(DataFrame.unionByName, [
            self.customer_members[1], self.seller_members[1], self.products[1], self.payment_types[1],
            self._header[1], rejected("fact_sales", self.sales_candidates, "order_id"),
            rejected("fact_geolocation", self.delivery_candidates, "order_id")])

    @cached_property
    def review_links(self) -> DataFrame:
        return review_product_links(self.tables["fact_order_reviews"], self.tables["fact_sales"],
                                    self.tables["dim_product"])


def build_gold(silver, calendar_start: str | None = None, calendar_end: str | None = None,
               **settings) -> GoldModel:
    """The gold model of a silver layer (lazy plans)."""
    return GoldModel(silver, calendar_start, calendar_end, **settings)
