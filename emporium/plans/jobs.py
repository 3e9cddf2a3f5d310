"""Runnable jobs: one function of (spark, raw_dir) per warehouse table, check,
question and load.

`raw_dir` is the folder holding the nine raw export tables. Bronze and silver
jobs type or clean their table and store it in a fresh folder under the
session's warehouse folder (see `emporium.sources.store.warehouse_root`).
Gold tables, checks and questions are answered from the current published
load of the same raw files: the latest full refresh whose fingerprint (raw file
metadata and code version) matches, run first if there is none. So a day's
questions share one load, and each question is a pruned scan of stored gold
tables rather than a replanning of every layer.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans import bronze as B
from emporium.plans import forecasts, reports, service_reports
from emporium.plans import questions as Q
from emporium.plans import silver as S
from emporium.plans.gold import review_product_links as _review_links
from emporium.plans.loads import (LoadAudit, current_run, full_refresh, latest_run,
                                  load_bronze as _load_bronze, load_gold as _load_gold,
                                  load_silver as _load_silver, run_audit)
from emporium.plans.quality import check_foreign_keys as _fk, check_primary_keys as _pk
from emporium.plans.quality import key_violations, profile_tables as _profile
from emporium.plans.warehouse import stored_layer, stored_table
from emporium.sources.raw import EXPORT_NAMES, read_raw_table, read_raw_tables
from emporium.sources.store import keeper, new_run_dir, read_table, warehouse_root, write_table


def _stored(spark: SparkSession, df: DataFrame, layer: str, name: str) -> DataFrame:
    """Write `df` to a fresh run folder and return the stored table."""
    root = new_run_dir(spark, name)
    write_table(df, root, layer, name)
    return read_table(spark, root, layer, name)


def _raw(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    return read_raw_table(spark, raw_dir, table)


def answer_from_raw(spark: SparkSession, raw_dir: str, question: str) -> DataFrame:
    """Answer one question or measure by planning every layer straight from the raw
    export, storing nothing: for a one-off answer without a warehouse load."""
    from emporium.plans.warehouse import layers_from_raw
    gold = layers_from_raw(spark, raw_dir).gold.tables
    return {**Q.QUESTIONS, **Q.DASHBOARD_MEASURES}[question](gold)


def _run_root(spark: SparkSession, raw_dir: str) -> str:
    return current_run(spark, raw_dir, warehouse_root(spark))


def _gold(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """The stored gold layer of the current load of these raw files."""
    return stored_layer(spark, _run_root(spark, raw_dir), "gold")


# ---------------------------------------------------------------- bronze

def bronze_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, B.bronze_customers(_raw(spark, raw_dir, "customers")),
                   "bronze", "customers")


def bronze_geolocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, B.bronze_geolocation(_raw(spark, raw_dir, "geolocation")),
                   "bronze", "geolocation")


def bronze_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, B.bronze_order_items(_raw(spark, raw_dir, "order_items")),
                   "bronze", "order_items")


def bronze_order_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, B.bronze_order_reviews(_raw(spark, raw_dir, "order_reviews")),
                   "bronze", "order_reviews")


def bronze_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, B.bronze_orders(_raw(spark, raw_dir, "orders")), "bronze", "orders")


def bronze_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, B.bronze_products(_raw(spark, raw_dir, "products")),
                   "bronze", "products")


def bronze_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, B.bronze_sellers(_raw(spark, raw_dir, "sellers")), "bronze", "sellers")


def bronze_category_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir, "product_category_name_translation")
    return _stored(spark, B.bronze_category_names(raw), "bronze",
                   "product_category_name_translation")


def bronze_order_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, B.bronze_order_payments(_raw(spark, raw_dir, "order_payments")),
                   "bronze", "order_payments")


# ---------------------------------------------------------------- silver

def _bronze(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    return B.BRONZE_BUILDERS[table](_raw(spark, raw_dir, table))


def silver_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    df = S.silver_products(_bronze(spark, raw_dir, "products"),
                           _bronze(spark, raw_dir, "product_category_name_translation"))
    return _stored(spark, df, "silver", "products")


def category_medians(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.category_medians(_bronze(spark, raw_dir, "products"),
                              _bronze(spark, raw_dir, "product_category_name_translation"))


def approx_category_medians(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.approx_category_medians(_bronze(spark, raw_dir, "products"),
                                     _bronze(spark, raw_dir, "product_category_name_translation"))


def _silver_with_keys(spark, df, name, check_name, keys) -> DataFrame:
    """Store a silver table, and beside it the report of its NULL or repeated keys."""
    root = new_run_dir(spark, name)
    write_table(df, root, "silver", name)
    stored = read_table(spark, root, "silver", name)
    write_table(key_violations(stored, check_name, keys), root, "quality", f"{check_name}_keys")
    return stored


def silver_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    df = S.silver_orders(_bronze(spark, raw_dir, "orders"))
    return _silver_with_keys(spark, df, "orders", "silver_orders", ["order_id"])


def silver_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    df = S.silver_order_items(_bronze(spark, raw_dir, "order_items"))
    return _silver_with_keys(spark, df, "order_items", "silver_order_items",
                             ["order_id", "order_item_id"])


def silver_order_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    df = S.silver_order_payments(_bronze(spark, raw_dir, "order_payments"))
    return _silver_with_keys(spark, df, "order_payments", "silver_order_payments",
                             ["order_id", "payment_sequential"])


def silver_order_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, S.silver_order_reviews(_raw(spark, raw_dir, "order_reviews")),
                   "silver", "order_reviews")


def silver_category_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    df = S.silver_category_names(_bronze(spark, raw_dir, "product_category_name_translation"))
    return _stored(spark, df, "silver", "product_category_name_translation")


def silver_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, S.silver_sellers(_bronze(spark, raw_dir, "sellers")), "silver", "sellers")


def silver_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, S.silver_customers(_bronze(spark, raw_dir, "customers")),
                   "silver", "customers")


def silver_geolocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(spark, S.silver_geolocation(_bronze(spark, raw_dir, "geolocation")),
                   "silver", "geolocation")


# ---------------------------------------------------------------- gold

def _gold_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """A gold table as written by the current load, with every repair applied; its
    rejects are stored beside it in the load's quality folder."""
    return stored_table(spark, _run_root(spark, raw_dir), "gold", name)


def dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _gold_table(spark, raw_dir, "dim_customer")


def dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _gold_table(spark, raw_dir, "dim_product")


def dim_seller(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _gold_table(spark, raw_dir, "dim_seller")


def dim_payment_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _gold_table(spark, raw_dir, "dim_payment_type")


def dim_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _gold_table(spark, raw_dir, "dim_time")


def dim_geolocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _gold_table(spark, raw_dir, "dim_geolocation")


def fact_order_header(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _gold_table(spark, raw_dir, "fact_order_header")


def fact_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _gold_table(spark, raw_dir, "fact_sales")


def fact_order_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _gold_table(spark, raw_dir, "fact_order_reviews")


def fact_geolocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _gold_table(spark, raw_dir, "fact_geolocation")


def review_product_links(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each review linked to the distinct products of its order, from the current load."""
    gold = _gold(spark, raw_dir)
    links = _review_links(gold["fact_order_reviews"], gold["fact_sales"], gold["dim_product"])
    return _stored(spark, links.select("review_id", "order_id", "product_id", "review_score"),
                   "gold", "review_product_links")


def gold_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows kept out of the dimensions and facts by the current load, with their reasons."""
    return stored_table(spark, _run_root(spark, raw_dir), "gold", "gold_rejects", "quality").select(
        "table_name", "row_id", "reasons")


def sales_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Items that the current load kept out of the sales fact for a missing value."""
    rejects = stored_table(spark, _run_root(spark, raw_dir), "gold", "gold_rejects", "quality")
    missing = F.array_remove("reasons", "order_id").alias("reasons")
    return (rejects.filter(F.col("table_name") == "fact_sales")
            .select(F.col("row_id").alias("order_id"), "order_item_id", missing).filter(F.size("reasons") > 0))


# ---------------------------------------------------------------- checks and profiles

def check_primary_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    root = _run_root(spark, raw_dir)
    return _pk(silver=stored_layer(spark, root, "silver"), gold=stored_layer(spark, root, "gold"))


def check_foreign_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _fk(_gold(spark, raw_dir))


def profile_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, raw_dir)
    return _profile({EXPORT_NAMES[name]: df for name, df in raw.items()})


# ---------------------------------------------------------------- questions and measures

def monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.monthly_revenue(_gold(spark, raw_dir))


def customers_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.customers_by_state(_gold(spark, raw_dir))


def top_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.top_categories(_gold(spark, raw_dir))


def payment_method_usage(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.payment_method_usage(_gold(spark, raw_dir))


def shipping_cost_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.shipping_cost_by_state(_gold(spark, raw_dir))


def lowest_rated_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.lowest_rated_products(_gold(spark, raw_dir))


def customer_loyalty(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.customer_loyalty(_gold(spark, raw_dir))


def revenue_concentration(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.revenue_concentration(_gold(spark, raw_dir))


def cancellations_by_payment(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.cancellations_by_payment(_gold(spark, raw_dir))


def orders_by_hour(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.orders_by_hour(_gold(spark, raw_dir))


def market_basket(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.market_basket(_gold(spark, raw_dir))


def risky_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.risky_sellers(_gold(spark, raw_dir))


def revenue_growth_mom(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.revenue_growth_mom(_gold(spark, raw_dir))


def top_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.top_customers(_gold(spark, raw_dir))


def dead_inventory(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.dead_inventory(_gold(spark, raw_dir))


def average_ticket(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.average_ticket(_gold(spark, raw_dir))


def top_cities(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.top_cities(_gold(spark, raw_dir))


def freight_ratio(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.freight_ratio(_gold(spark, raw_dir))


def weekend_vs_weekday(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.weekend_vs_weekday(_gold(spark, raw_dir))


def city_pareto(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.city_pareto(_gold(spark, raw_dir))


def executive_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.executive_kpis(_gold(spark, raw_dir))


def sales_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.sales_by_state(_gold(spark, raw_dir))


def revenue_growth_yoy(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.revenue_growth_yoy(_gold(spark, raw_dir))


def revenue_mtd(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.revenue_mtd(_gold(spark, raw_dir))


def delivery_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.delivery_performance(_gold(spark, raw_dir))


def _silver(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """The stored silver layer of the current load of these raw files."""
    return stored_layer(spark, _run_root(spark, raw_dir), "silver")


def payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.payment_reconciliation(_silver(spark, raw_dir))


def seller_delivery_geography(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.seller_delivery_geography(_gold(spark, raw_dir), _silver(spark, raw_dir))


def customer_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.customer_cohorts(_silver(spark, raw_dir))


def customer_address_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dated versions of each person's place, stored as a gold table."""
    return _stored(spark, reports.customer_address_history(_silver(spark, raw_dir)), "gold", "customer_address_history")


def shipment_distances(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distance, freight and days of each seller's part of an order, stored as a gold table."""
    root = _run_root(spark, raw_dir)
    sellers = stored_table(spark, root, "bronze", "sellers")
    distances = reports.shipment_distances(stored_layer(spark, root, "silver"), sellers,
                                           keeper(new_run_dir(spark, "shipment_distances")))
    return _stored(spark, distances, "gold", "shipment_distances")


def order_backlog(spark: SparkSession, raw_dir: str) -> DataFrame:
    return service_reports.order_backlog(_silver(spark, raw_dir)["orders"])


def late_delivery_causes(spark: SparkSession, raw_dir: str) -> DataFrame:
    silver = _silver(spark, raw_dir)
    return service_reports.late_delivery_causes(silver["orders"], silver["order_items"])


def customer_rfm_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return service_reports.customer_rfm_scores(_gold(spark, raw_dir), keeper(new_run_dir(spark, "customer_rfm_scores")))


def city_spellings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The mapping from each spelling of a city to one name, stored as a gold table."""
    raw = {table: _raw(spark, raw_dir, table) for table in ("customers", "sellers", "geolocation")}
    return _stored(spark, service_reports.city_spellings(raw), "gold", "city_spellings")


def complaint_words(spark: SparkSession, raw_dir: str) -> DataFrame:
    return service_reports.complaint_words(_silver(spark, raw_dir)["order_reviews"],
                                           keeper(new_run_dir(spark, "complaint_words")))


def poor_review_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    silver = _silver(spark, raw_dir)
    return forecasts.poor_review_risk(silver["orders"], silver["order_items"], silver["order_reviews"],
                                      keeper(new_run_dir(spark, "poor_review_risk")))


def demand_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    return forecasts.demand_forecast(_gold(spark, raw_dir))


def approx_buyers_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.approx_buyers_by_state(_gold(spark, raw_dir))


def late_delivery_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.late_delivery_reviews(_gold(spark, raw_dir))


def seller_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.seller_performance(_gold(spark, raw_dir))


def repeat_purchase_interval(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.repeat_purchase_interval(_gold(spark, raw_dir))


def payment_installments_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read from the silver payments of the current load."""
    silver = stored_table(spark, _run_root(spark, raw_dir), "silver", "order_payments")
    return Q.payment_installments_profile(silver)


# ---------------------------------------------------------------- loads

def _counts_df(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()],
                                 "table_name string, rows bigint")


def load_bronze(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the typed bronze tables of one run and report rows per table."""
    root = new_run_dir(spark, "load_bronze")
    audit = LoadAudit(root.rsplit("/", 1)[-1])
    try:
        counts = _load_bronze(spark, read_raw_tables(spark, raw_dir), root, audit)
    finally:
        audit.append_to(spark, f"{root}/audit")
    return _counts_df(spark, counts)


def load_silver(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write bronze, then the nine silver tables from the stored bronze, and report
    rows per silver table."""
    root = new_run_dir(spark, "load_silver")
    audit = LoadAudit(root.rsplit("/", 1)[-1])
    try:
        _load_bronze(spark, read_raw_tables(spark, raw_dir), root, audit)
        counts = _load_silver(spark, stored_layer(spark, root, "bronze"), root, audit)
    finally:
        audit.append_to(spark, f"{root}/audit")
    return _counts_df(spark, counts)


def load_gold(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write bronze and silver, then the gold tables, rejects and key reports, and
    report rows per gold table."""
    root = new_run_dir(spark, "load_gold")
    audit = LoadAudit(root.rsplit("/", 1)[-1])
    try:
        _load_bronze(spark, read_raw_tables(spark, raw_dir), root, audit)
        _load_silver(spark, stored_layer(spark, root, "bronze"), root, audit)
        counts = _load_gold(spark, stored_layer(spark, root, "silver"), root, audit)
    finally:
        audit.append_to(spark, f"{root}/audit")
    return _counts_df(spark, counts)


def warehouse_full_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A complete, published full refresh into the session's warehouse folder."""
    _, counts = full_refresh(spark, raw_dir, warehouse_root(spark))
    return counts


def load_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The audit rows of the bronze, silver and gold tables of the latest load of
    these raw files, finished or not (run first if there is none), read back from the stored
    audit table, which keeps every run's rows and also records the quality reports.

    A first load that fails is reported as well: its last row holds the error."""
    warehouse = warehouse_root(spark)
    run_id = latest_run(spark, raw_dir, warehouse)
    if run_id is None:
        try:
            run_id, _ = full_refresh(spark, raw_dir, warehouse)
        except Exception:
            run_id = latest_run(spark, raw_dir, warehouse)
            if run_id is None or run_audit(spark, warehouse, run_id).filter("status = 'failed'").isEmpty():
                raise
    return run_audit(spark, warehouse, run_id).filter(
        F.col("layer").isin("bronze", "silver", "gold"))


def _write_all(spark: SparkSession, tables: dict[str, DataFrame], root: str, layer: str,
               parallel: int = 4) -> dict[str, int]:
    """Write independent tables as concurrent Spark jobs; rows per table, in order."""
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = {name: pool.submit(write_table, df, root, layer, name)
                   for name, df in tables.items()}
        return {name: future.result() for name, future in futures.items()}


def _reports_dir(spark: SparkSession, run_root: str) -> str:
    """A fresh folder for one report, under the id of the load it answers from."""
    run_id = run_root.rstrip("/").rsplit("/", 1)[-1]
    return f"{warehouse_root(spark)}/reports/{run_id}/{uuid.uuid4().hex[:12]}"


def business_questions_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Answer every question and measure from the stored gold layer of the current
    load, store each answer as its own table (under `<warehouse>/reports/<run id>`,
    beside the load, which stays unchanged) and report rows per answer."""
    root = _run_root(spark, raw_dir)
    gold = stored_layer(spark, root, "gold")
    reports = _reports_dir(spark, root)
    counts = _write_all(spark, {name: question(gold) for name, question in
                                {**Q.QUESTIONS, **Q.DASHBOARD_MEASURES}.items()},
                        reports, "answers")
    return spark.createDataFrame([(k, v) for k, v in counts.items()],
                                 "question string, rows bigint")


def dashboard_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refresh the dashboard's five pages from one published gold load (the current
    one) and report the rows of each page."""
    root = _run_root(spark, raw_dir)
    run_id = root.rsplit("/", 1)[-1]
    gold = stored_layer(spark, root, "gold")
    reports = _reports_dir(spark, root)
    pages = _write_all(spark, {name: measure(gold) for name, measure in
                               Q.DASHBOARD_MEASURES.items()}, reports, "dashboard")
    return spark.createDataFrame([(run_id, k, v) for k, v in pages.items()],
                                 "run_id string, page string, rows bigint")


# ---------------------------------------------------------------- streams

def stream_bronze_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ingest the order item export as a stream into a bronze table, then return it."""
    from emporium.streaming.order_items import ingest_order_items
    root = new_run_dir(spark, "stream_bronze_order_items")
    sink = f"{root}/bronze/order_items"
    ingest_order_items(spark, _export_glob(raw_dir, "order_items"), sink, f"{root}/_checkpoint")
    return spark.read.parquet(sink)


def stream_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Keep monthly revenue current from streams of order item and order files, then return it."""
    from emporium.streaming.order_items import read_monthly_revenue, run_monthly_revenue
    root = new_run_dir(spark, "stream_monthly_revenue")
    sink = f"{root}/answers/monthly_revenue"
    run_monthly_revenue(spark, _export_glob(raw_dir, "order_items"),
                        _export_glob(raw_dir, "orders"), sink, f"{root}/_checkpoint")
    return read_monthly_revenue(spark, sink)


def _export_glob(raw_dir: str, table: str) -> str:
    return f"{raw_dir.rstrip('/')}/{EXPORT_NAMES[table]}*.parquet"
