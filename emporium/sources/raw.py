"""The nine raw tables of the marketplace export.

Each raw table is all nullable text, exactly as the nightly export delivers it.
They can be read from Parquet copies of the export (`read_raw_tables`) or
straight from the CSV files (`read_raw_csv`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw columns per table, in file order.
RAW_COLUMNS: dict[str, list[str]] = {
    "customers": ["customer_id", "customer_unique_id", "customer_zip_code_prefix",
                  "customer_city", "customer_state"],
    "geolocation": ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                    "geolocation_city", "geolocation_state"],
    "order_items": ["order_id", "order_item_id", "product_id", "seller_id",
                    "shipping_limit_date", "price", "freight_value"],
    "order_payments": ["order_id", "payment_sequential", "payment_type",
                       "payment_installments", "payment_value"],
    "order_reviews": ["review_id", "order_id", "review_score", "review_comment_title",
                      "review_comment_message", "review_creation_date",
                      "review_answer_timestamp"],
    "orders": ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
               "order_approved_at", "order_delivered_carrier_date",
               "order_delivered_customer_date", "order_estimated_delivery_date"],
    "products": ["product_id", "product_category_name", "product_name_length",
                 "product_description_length", "product_photos_qty", "product_weight_g",
                 "product_length_cm", "product_height_cm", "product_width_cm"],
    "sellers": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
    "product_category_name_translation": ["product_category_name",
                                          "product_category_name_english"],
}

# File names of the export, per table.
EXPORT_NAMES: dict[str, str] = {
    "customers": "mp_customers",
    "geolocation": "mp_geolocation",
    "order_items": "mp_order_items",
    "order_payments": "mp_order_payments",
    "order_reviews": "mp_order_reviews",
    "orders": "mp_orders",
    "products": "mp_products",
    "sellers": "mp_sellers",
    "product_category_name_translation": "mp_category_names",
}

# Tables whose values may hold carriage returns or line feeds (review text, English
# category names, payment ids and values), so their CSV needs multi-line parsing.
# A multi-line file is read by one task, so these exports should come in many files.
MULTILINE_TABLES = {"order_reviews", "product_category_name_translation", "order_payments"}


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def raw_path(raw_dir: str, table: str) -> str:
    return f"{raw_dir.rstrip('/')}/{EXPORT_NAMES[table]}.parquet"


def read_raw_table(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """One raw table from its Parquet copy, columns in file order, all text."""
    cols = RAW_COLUMNS[table]
    return spark.read.schema(text_schema(cols)).parquet(raw_path(raw_dir, table)).select(*cols)


def read_raw_tables(spark: SparkSession, raw_dir: str, tables: list[str] | None = None,
                    fmt: str = "parquet"):
    """The raw tables (all nine by default) keyed by their short name; each is
    opened on first use. `fmt="csv"` reads `<raw_dir>/<export name>.csv` (a file
    or a folder of part files) instead of the Parquet copies."""
    from emporium.plans.lazy import LazyTables
    if fmt == "csv":
        def read(t):
            return read_raw_csv(spark, f"{raw_dir.rstrip('/')}/{EXPORT_NAMES[t]}.csv", t)
    elif fmt == "parquet":
        def read(t):
            return read_raw_table(spark, raw_dir, t)
    else:
        raise ValueError(f"unknown raw format {fmt!r}")
    return LazyTables({t: (lambda t=t: read(t)) for t in (tables or list(RAW_COLUMNS))})


def read_raw_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one export CSV by position as text, skipping the header row.

    UTF-8, comma separated, '"' quoted with '""' as an escaped quote. Spaces around
    values are kept (blank text is data here, typed later). Columns are named by
    position, so a renamed header cannot shift them."""
    cols = RAW_COLUMNS[table]
    return (spark.read.schema(text_schema(cols))
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", table in MULTILINE_TABLES)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE")
            .option("encoding", "UTF-8")
            .csv(path))
