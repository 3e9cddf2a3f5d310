"""Silver cleaning rules on small hand-built tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from emporium.operators.cleaning import keep_first

from helpers import layers, order, product


def by(rows, key):
    return {r[key]: r for r in rows}


def test_keep_first_takes_the_smallest_in_order(spark):
    df = spark.createDataFrame([("a", "Zoo"), ("a", "Art"), ("b", None), ("b", "x")], "k string, v string")
    out = keep_first(df, ["k"], [F.col("v").asc_nulls_first()]).collect()
    assert sorted((r.k, r.v) for r in out if r.v) == [("a", "Art")]
    assert [r.v for r in out if r.k == "b"] == [None]


def test_category_translation_and_names(spark):
    _, _, silver, _ = layers(spark, product_category_name_translation=[
        {"product_category_name": '"brinq"', "product_category_name_english": " Toys\r"},
        {"product_category_name": "brinq", "product_category_name_english": "Zzz"},
    ], products=[product("p1", "brinq"), product("p2", "Casa"), product("p3", None)])
    names = silver["product_category_name_translation"].collect()
    assert [(r.product_category_name, r.product_category_name_english) for r in names] == [
        ("brinq", "toys\r")]
    cats = by(silver["products"].collect(), "product_id")
    assert cats["p1"].product_category_name_english == " toys"
    assert cats["p2"].product_category_name_english == "casa"
    assert cats["p3"].product_category_name_english is None


def test_median_fill_truncates_and_skips_the_null_category(spark):
    _, _, silver, _ = layers(spark, products=[
        product("a", "x", product_weight_g="10"), product("b", "x", product_weight_g="11"),
        product("c", "x", product_weight_g=None), product("d", None, product_weight_g="10"),
        product("e", None, product_weight_g=None), product("f", "y", product_weight_g=None)])
    out = by(silver["products"].collect(), "product_id")
    assert [out[k].product_weight_g for k in "abcdef"] == [10, 11, 10, 10, None, None]


def test_chronology_reads_the_raw_predecessor(spark):
    _, _, silver, _ = layers(spark, orders=[
        order("o1", "2018-01-01 10:00:00", order_approved_at="2018-01-01 09:00:00",
              order_delivered_carrier_date="2018-01-01 09:30:00",
              order_delivered_customer_date="2018-01-01 12:00:00"),
        order("o2", "2018-01-01 10:00:00", order_approved_at=None,
              order_delivered_carrier_date="2018-01-01 11:00:00",
              order_delivered_customer_date="2018-01-01 12:00:00"),
        order("o3", " not a date", status=" Shipped ")])
    out = by(silver["orders"].collect(), "order_id")

    def t(h, m):
        return dt.datetime(2018, 1, 1, h, m)

    assert (out["o1"].order_approved_at, out["o1"].order_delivered_carrier_date,
            out["o1"].order_delivered_customer_date) == (None, t(9, 30), t(12, 0))
    assert (out["o2"].order_approved_at, out["o2"].order_delivered_carrier_date,
            out["o2"].order_delivered_customer_date) == (None, None, t(12, 0))
    assert out["o3"].order_status == "shipped" and out["o3"].order_purchase_timestamp is None


def test_negative_money_becomes_null_and_repeats_collapse(spark):
    rows = [{"order_id": "o", "order_item_id": str(i), "product_id": "p", "seller_id": "s",
             "shipping_limit_date": "2018-01-01 00:00:00", "price": p, "freight_value": "1.00"}
            for i, p in [(1, "-1.00"), (2, "0.00"), (3, None)]]
    _, bronze, silver, _ = layers(spark, order_items=rows + rows[:1])
    assert bronze["order_items"].count() == 4
    out = by(silver["order_items"].collect(), "order_item_id")
    assert [out[i].price for i in (1, 2, 3)] == [None, 0, None]
    assert silver["order_items"].count() == 3


def test_reviews_keep_repeats_and_round_answer_time(spark):
    review = {"review_id": '"a"b"', "order_id": "o", "review_score": "4.0",
              "review_comment_message": "  ok  ", "review_creation_date": "not a date",
              "review_answer_timestamp": "2018-01-31 23:59:59.6"}
    _, _, silver, _ = layers(spark, order_reviews=[review, review])
    rows = silver["order_reviews"].collect()
    assert len(rows) == 2
    r = rows[0]
    assert (r.review_id, r.review_score, r.review_comment_message, r.review_creation_date,
            r.review_answer_timestamp) == ('a"b', None, "ok", None, dt.datetime(2018, 2, 1))


def test_zip_centroid_means_and_greatest_names(spark):
    rows = [{"geolocation_zip_code_prefix": "01000", "geolocation_lat": "-10",
             "geolocation_lng": "-40", "geolocation_city": "abc", "geolocation_state": "sp"},
            {"geolocation_zip_code_prefix": '"01000"', "geolocation_lat": "-20",
             "geolocation_lng": "-150", "geolocation_city": " XYZ", "geolocation_state": "rj"},
            {"geolocation_zip_code_prefix": "", "geolocation_lat": "1", "geolocation_lng": "1",
             "geolocation_city": "z", "geolocation_state": "z"}]
    _, _, silver, _ = layers(spark, geolocation=rows)
    out = silver["geolocation"].collect()
    assert len(out) == 1
    r = out[0]
    assert (r.geolocation_zip_code_prefix, r.geolocation_lat, r.geolocation_lng,
            r.geolocation_city, r.geolocation_state) == (1000, -15.0, -40.0, "xyz", "sp")
