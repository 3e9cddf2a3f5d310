"""Approximate answers stay within their stated error of the exact ones, and the
gold tables hold their grains at a realistic size."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from emporium.plans import jobs
from emporium.plans.bronze import bronze_category_names, bronze_products
from emporium.plans.quality import check_primary_keys
from emporium.plans.silver import MEDIAN_MEASURES, MEDIAN_NAMES, translate_category
from emporium.sources.raw import read_raw_table


def test_approximate_medians_lie_near_the_middle_rank(spark, medium_dir):
    approx = {r.product_category_name: r for r in jobs.approx_category_medians(spark, medium_dir).collect()}
    products = bronze_products(read_raw_table(spark, medium_dir, "products"))
    names = bronze_category_names(read_raw_table(spark, medium_dir,
                                                 "product_category_name_translation"))
    rows = translate_category(products, names).select(
        "product_category_name_english", *MEDIAN_MEASURES).collect()
    values = defaultdict(list)
    for r in rows:
        for m in MEDIAN_MEASURES:
            if r[m] is not None:
                values[(r.product_category_name_english, m)].append(r[m])
    assert set(approx) == {r.product_category_name_english for r in rows}
    for cat, got in approx.items():
        for measure, name in zip(MEDIAN_MEASURES, MEDIAN_NAMES):
            vals = sorted(values.get((cat, measure), []))
            v = got["median_" + name]
            if not vals:
                assert v is None
                continue
            n = len(vals)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions, (cat, measure, v)
            tolerance = max(0.01 * n, 1.0)
            assert any(abs(p - n / 2) <= tolerance for p in positions), (cat, measure, v, n)


def test_approximate_buyers_within_five_percent(spark, medium_dir):
    approx = {r.geolocation_state: r.approx_buyers
              for r in jobs.approx_buyers_by_state(spark, medium_dir).collect()}
    sales = jobs.fact_sales(spark, medium_dir)
    cust = jobs.dim_customer(spark, medium_dir)
    geo = jobs.dim_geolocation(spark, medium_dir)
    exact = {r.geolocation_state: r.n for r in
             sales.select("customer_key").distinct().join(cust, "customer_key")
             .join(geo, "geolocation_key").groupBy("geolocation_state")
             .agg(F.count_distinct("customer_unique_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for state, n in exact.items():
        assert abs(approx[state] - n) <= 0.05 * n, (state, approx[state], n)


def test_gold_tables_hold_their_grains(spark, medium_dir):
    gold = {name: getattr(jobs, name)(spark, medium_dir) for name in
            ["dim_customer", "dim_product", "dim_seller", "dim_payment_type", "dim_time",
             "dim_geolocation", "fact_order_header"]}
    assert check_primary_keys(gold=gold).count() == 0
    customers = gold["dim_customer"]
    assert customers.select("customer_id").distinct().count() == customers.count()
    sales = jobs.fact_sales(spark, medium_dir)
    items = jobs.silver_order_items(spark, medium_dir)
    assert sales.count() <= items.count()
    assert sales.filter(F.col("customer_key").isNull() | F.col("product_key").isNull()).count() == 0
