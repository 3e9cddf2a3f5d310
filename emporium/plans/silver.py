"""Silver layer: cleaned, de-duplicated and imputed tables.

"Standardised" text is trimmed of spaces, lower-cased and '' made NULL. No row
is dropped for a NULL or repeated key; such keys are reported by the primary
key check instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.parse import round_to_second, to_int, to_timestamp
from emporium.functions.text import clean_category, standardise, strip_end_quotes, trim_spaces
from emporium.operators.cleaning import enforce_chronology, keep_first, null_negatives
from emporium.operators.impute import approx_group_medians, group_medians, impute_group_median
from emporium.plans.lazy import LazyTables

MEDIAN_MEASURES = ["product_description_length", "product_weight_g", "product_length_cm",
                   "product_height_cm", "product_width_cm"]
MEDIAN_NAMES = ["description_length", "weight_g", "length_cm", "height_cm", "width_cm"]
CHRONOLOGY = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
              "order_delivered_customer_date"]


def translation_groups(bronze_translation: DataFrame) -> DataFrame:
    """One row per cleaned source name with its smallest raw English name (binary order)."""
    return keep_first(bronze_translation, ["product_category_name"],
                      [F.col("product_category_name_english").asc_nulls_first()])


def silver_category_names(bronze_translation: DataFrame) -> DataFrame:
    """One English name per source name, trimmed of spaces and lower-cased; CRs stay."""
    return translation_groups(bronze_translation).select(
        "product_category_name",
        F.lower(trim_spaces("product_category_name_english")).alias(
            "product_category_name_english"))


def translate_category(bronze_products: DataFrame, bronze_translation: DataFrame) -> DataFrame:
    """Replace the raw category by its English name when the raw text equals a cleaned
    source name exactly, else keep it; then normalise (see `clean_category`)."""
    names = translation_groups(bronze_translation).select(
        F.col("product_category_name").alias("_source_name"),
        F.col("product_category_name_english").alias("_english_name"))
    joined = bronze_products.join(
        names, bronze_products["product_category_name"] == names["_source_name"], "left")
    return joined.withColumn(
        "product_category_name_english",
        clean_category(F.coalesce(F.col("_english_name"), F.col("product_category_name"))))


def category_medians(bronze_products: DataFrame, bronze_translation: DataFrame) -> DataFrame:
    """Exact median of the five size measures per cleaned category, NULL category included."""
    translated = translate_category(bronze_products, bronze_translation)
    return (group_medians(translated, "product_category_name_english", MEDIAN_MEASURES,
                          names=MEDIAN_NAMES)
            .withColumnRenamed("product_category_name_english", "product_category_name"))


def approx_category_medians(bronze_products: DataFrame, bronze_translation: DataFrame,
                            accuracy: int = 10000) -> DataFrame:
    """As `category_medians`, with a bounded-memory sketch per category and measure."""
    translated = translate_category(bronze_products, bronze_translation)
    return (approx_group_medians(translated, "product_category_name_english", MEDIAN_MEASURES,
                                 names=MEDIAN_NAMES, accuracy=accuracy)
            .withColumnRenamed("product_category_name_english", "product_category_name"))


def silver_products(bronze_products: DataFrame, bronze_translation: DataFrame) -> DataFrame:
    """Translated, normalised category; the five size measures filled with their
    category's median. Name length and NULL-category products are never filled."""
    translated = translate_category(bronze_products, bronze_translation).select(
        "product_id", "product_category_name_english", "product_name_length", *MEDIAN_MEASURES)
    return impute_group_median(translated, "product_category_name_english", MEDIAN_MEASURES)


def silver_orders(bronze_orders: DataFrame) -> DataFrame:
    """Distinct orders; standardised status; each time kept only if it follows its
    predecessor as delivered. Purchase and estimated times pass."""
    distinct = bronze_orders.distinct()
    return enforce_chronology(distinct, CHRONOLOGY).withColumn(
        "order_status", standardise("order_status")).select(*bronze_orders.columns)


def silver_order_items(bronze_items: DataFrame) -> DataFrame:
    """Distinct items; a negative price or freight becomes NULL."""
    return null_negatives(bronze_items.distinct(), ["price", "freight_value"])


def silver_order_payments(bronze_payments: DataFrame) -> DataFrame:
    """Distinct payments; standardised type; a negative value becomes NULL."""
    distinct = bronze_payments.distinct()
    return null_negatives(distinct.withColumn("payment_type", standardise("payment_type")),
                          ["payment_value"])


def silver_order_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Reviews cleaned from the raw text, repeats kept: ids lose end quotes only,
    comments lose surrounding spaces, int score, creation date and answer time
    rounded half up to whole seconds."""
    return raw_reviews.select(
        strip_end_quotes("review_id").alias("review_id"),
        strip_end_quotes("order_id").alias("order_id"),
        to_int("review_score").alias("review_score"),
        trim_spaces("review_comment_title").alias("review_comment_title"),
        trim_spaces("review_comment_message").alias("review_comment_message"),
        F.to_date(to_timestamp("review_creation_date")).alias("review_creation_date"),
        round_to_second(to_timestamp("review_answer_timestamp")).alias("review_answer_timestamp"))


def silver_sellers(bronze_sellers: DataFrame) -> DataFrame:
    """Standardised city and state; the zip prefix is dropped."""
    return bronze_sellers.select("seller_id", standardise("seller_city").alias("seller_city"),
                                 standardise("seller_state").alias("seller_state"))


def silver_customers(bronze_customers: DataFrame) -> DataFrame:
    """Standardised city and state; ids and zip prefix as typed."""
    return bronze_customers.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        standardise("customer_city").alias("customer_city"),
        standardise("customer_state").alias("customer_state"))


def silver_geolocation(bronze_geo: DataFrame) -> DataFrame:
    """One row per zip prefix: mean coordinates (repeated points count each time) and
    the greatest standardised city and state, which may come from different rows.

    Means are taken over the exact decimal(10,8) values, so the result does not
    depend on the order rows arrive in. A hot zip costs nothing extra: the
    aggregate is combined map-side before the shuffle."""
    dec = "decimal(10,8)"
    return (bronze_geo.filter(F.col("geolocation_zip_code_prefix").isNotNull())
            .groupBy("geolocation_zip_code_prefix")
            .agg(F.avg(F.col("geolocation_lat").cast(dec)).cast("double").alias("geolocation_lat"),
                 F.avg(F.col("geolocation_lng").cast(dec)).cast("double").alias("geolocation_lng"),
                 F.max(standardise("geolocation_city")).alias("geolocation_city"),
                 F.max(standardise("geolocation_state")).alias("geolocation_state")))


def silver_tables(bronze) -> LazyTables:
    """All nine silver tables from the bronze tables, each planned on first use."""
    return LazyTables({
        "products": lambda: silver_products(bronze["products"],
                                            bronze["product_category_name_translation"]),
        "orders": lambda: silver_orders(bronze["orders"]),
        "order_items": lambda: silver_order_items(bronze["order_items"]),
        "product_category_name_translation": lambda: silver_category_names(
            bronze["product_category_name_translation"]),
        "sellers": lambda: silver_sellers(bronze["sellers"]),
        "order_payments": lambda: silver_order_payments(bronze["order_payments"]),
        "customers": lambda: silver_customers(bronze["customers"]),
        "geolocation": lambda: silver_geolocation(bronze["geolocation"]),
        "order_reviews": lambda: silver_order_reviews(bronze["order_reviews_raw"]),
    })
