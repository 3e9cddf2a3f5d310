"""Bronze layer: typed projections of the raw export.

No row is dropped or added and no shuffle is needed: each table is one scan and
one projection. A value that does not parse becomes NULL; text columns that no
rule names pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from emporium.functions.parse import (to_coordinate, to_int, to_money, to_timestamp,
                                      to_zip)
from emporium.functions.text import clean_id
from emporium.plans.lazy import LazyTables

ORDER_TIMES = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
               "order_delivered_customer_date", "order_estimated_delivery_date"]
PRODUCT_MEASURES = ["product_name_length", "product_description_length", "product_photos_qty",
                    "product_weight_g", "product_length_cm", "product_height_cm",
                    "product_width_cm"]


def bronze_customers(raw: DataFrame) -> DataFrame:
    """Both ids cleaned; the zip prefix, unquoted, as int; city and state as delivered."""
    return raw.select(
        clean_id("customer_id").alias("customer_id"),
        clean_id("customer_unique_id").alias("customer_unique_id"),
        to_zip("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        "customer_city", "customer_state")


def bronze_geolocation(raw: DataFrame, coordinate_type: str = "decimal(10,8)") -> DataFrame:
    """Zip prefix as int; coordinates through decimal(10,8), so |x| >= 100 is NULL."""
    return raw.select(
        to_zip("geolocation_zip_code_prefix").alias("geolocation_zip_code_prefix"),
        to_coordinate("geolocation_lat", coordinate_type).alias("geolocation_lat"),
        to_coordinate("geolocation_lng", coordinate_type).alias("geolocation_lng"),
        "geolocation_city", "geolocation_state")


def bronze_order_items(raw: DataFrame) -> DataFrame:
    """Three ids cleaned; int item number, timestamp limit, decimal(10,2) money."""
    return raw.select(
        clean_id("order_id").alias("order_id"),
        to_int("order_item_id").alias("order_item_id"),
        clean_id("product_id").alias("product_id"),
        clean_id("seller_id").alias("seller_id"),
        to_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        to_money("price").alias("price"),
        to_money("freight_value").alias("freight_value"))


def bronze_order_reviews(raw: DataFrame) -> DataFrame:
    """Both ids cleaned; int score; two timestamps; title and message untouched."""
    return raw.select(
        clean_id("review_id").alias("review_id"),
        clean_id("order_id").alias("order_id"),
        to_int("review_score").alias("review_score"),
        "review_comment_title", "review_comment_message",
        to_timestamp("review_creation_date").alias("review_creation_date"),
        to_timestamp("review_answer_timestamp").alias("review_answer_timestamp"))


def bronze_orders(raw: DataFrame) -> DataFrame:
    """Both ids cleaned; five timestamps; status untouched."""
    return raw.select(
        clean_id("order_id").alias("order_id"),
        clean_id("customer_id").alias("customer_id"),
        "order_status",
        *[to_timestamp(c).alias(c) for c in ORDER_TIMES])


def bronze_products(raw: DataFrame) -> DataFrame:
    """The id cleaned; seven int measures; the category untouched."""
    return raw.select(
        clean_id("product_id").alias("product_id"),
        "product_category_name",
        *[to_int(c).alias(c) for c in PRODUCT_MEASURES])


def bronze_sellers(raw: DataFrame) -> DataFrame:
    """The id cleaned; the zip prefix as int; city and state as delivered."""
    return raw.select(
        clean_id("seller_id").alias("seller_id"),
        to_zip("seller_zip_code_prefix").alias("seller_zip_code_prefix"),
        "seller_city", "seller_state")


def bronze_category_names(raw: DataFrame) -> DataFrame:
    """Only the source-language name is cleaned; the English name stays as delivered."""
    return raw.select(
        clean_id("product_category_name").alias("product_category_name"),
        "product_category_name_english")


def bronze_order_payments(raw: DataFrame) -> DataFrame:
    """The order id loses quotes and carriage returns; int sequence and instalments;
    decimal value; the type untouched."""
    return raw.select(
        clean_id("order_id", strip_cr=True).alias("order_id"),
        to_int("payment_sequential").alias("payment_sequential"),
        "payment_type",
        to_int("payment_installments").alias("payment_installments"),
        to_money("payment_value").alias("payment_value"))


BRONZE_BUILDERS = {
    "customers": bronze_customers,
    "geolocation": bronze_geolocation,
    "order_items": bronze_order_items,
    "order_payments": bronze_order_payments,
    "order_reviews": bronze_order_reviews,
    "orders": bronze_orders,
    "products": bronze_products,
    "sellers": bronze_sellers,
    "product_category_name_translation": bronze_category_names,
}


def bronze_tables(raw) -> LazyTables:
    """All bronze tables that can be built from the given raw tables, planned lazily.

    The raw reviews are also kept, unchanged, as `order_reviews_raw`: silver
    reviews are cleaned from the raw text, not from bronze."""
    factories = {name: (lambda b=build, n=name: b(raw[n]))
                 for name, build in BRONZE_BUILDERS.items() if name in raw}
    if "order_reviews" in raw:
        factories["order_reviews_raw"] = lambda: raw["order_reviews"]
    return LazyTables(factories)

