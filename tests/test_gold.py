"""Gold dimensions, facts and repairs on small hand-built tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from emporium.operators.keys import attach_key, key_lookup, remap_orphans, sentinel_to_null, with_surrogate_key
from emporium.sources.store import keeper

from helpers import customer, item, layers, order, product


def by(rows, key):
    return {r[key]: r for r in rows}


def test_surrogate_keys_are_distinct_positive_and_stable(spark):
    df = spark.range(0, 5000).select(F.concat(F.lit("id"), F.col("id").cast("string")).alias("k"))
    a = with_surrogate_key(df, "key", ["k"], buckets=64)
    b = with_surrogate_key(df.repartition(7).orderBy(F.rand(3)), "key", ["k"], buckets=64)
    ka = {r.k: r.key for r in a.collect()}
    kb = {r.k: r.key for r in b.collect()}
    assert ka == kb
    assert len(set(ka.values())) == 5000 and min(ka.values()) >= 1


def test_sales_fact_keys_lookups_and_rejects(spark):
    _, _, _, gold = layers(
        spark,
        orders=[order("o1", customer="c1"), order("o2", customer="ghost"),
                order("o3", purchase="not a date")],
        order_items=[item("o1", 1, "p1"), item("o1", 2, "missing"), item("o2", 1, "p1"),
                     item("o9", 1, "p1"), item("o3", 1, "p1"), item("o1", 3, "p1", price="-2.00")],
        products=[product("p1")], customers=[customer("c1", "u1")],
        sellers=[{"seller_id": "s1", "seller_city": "x", "seller_state": "y"}],
        order_payments=[{"order_id": "o1", "payment_sequential": "2", "payment_type": "voucher",
                         "payment_installments": "1", "payment_value": "1.00"},
                        {"order_id": "o1", "payment_sequential": "1", "payment_type": " Boleto ",
                         "payment_installments": "1", "payment_value": "9.00"}])
    sales = gold.tables["fact_sales"].collect()
    assert sorted((r.order_id, r.order_item_id) for r in sales) == [("o1", 1), ("o1", 2), ("o2", 1)]
    s = {(r.order_id, r.order_item_id): r for r in sales}
    assert s[("o1", 2)].product_key == 0 and s[("o1", 1)].product_key > 0
    assert s[("o2", 1)].customer_key == 0 and s[("o1", 1)].customer_key > 0
    assert s[("o1", 1)].order_delivered_time_key is None
    assert s[("o1", 1)].order_purchase_time_key == 20180310
    types = {r.payment_key: r.payment_type for r in gold.tables["dim_payment_type"].collect()}
    assert types[s[("o1", 1)].payment_key] == "boleto"
    assert s[("o2", 1)].payment_key is None
    rejects = {(r.row_id, r.order_item_id): r.reasons for r in
               gold.rejects.filter(F.col("table_name") == "fact_sales").collect()}
    assert rejects == {("o3", 1): ["purchase_time"], ("o1", 3): ["price"]}


def test_header_hours_and_review_defaults(spark):
    _, _, _, gold = layers(
        spark,
        orders=[order("o1", "2018-01-01 10:59:00", order_approved_at="2018-01-01 11:01:00"),
                order("o2", "2018-01-01 10:00:00")],
        order_reviews=[{"review_id": "r1", "order_id": "o1", "review_score": None,
                        "review_comment_message": None, "review_creation_date": "x",
                        "review_answer_timestamp": "2018-01-02 00:00:00"},
                       {"review_id": "r2", "order_id": "nowhere", "review_score": "5"}])
    header = by(gold.tables["fact_order_header"].collect(), "order_id")
    assert header["o1"].time_to_approve_hours == 1 and header["o1"].approved_time_key == 20180101
    assert header["o2"].time_to_approve_hours is None and header["o2"].approved_time_key is None
    reviews = gold.tables["fact_order_reviews"].collect()
    assert [(r.review_id, r.review_score, r.review_comment_length, r.product_key,
             r.review_creation_time_key) for r in reviews] == [("r1", 0, 0, -1, 0)]


def test_delivery_fact_totals_freight_and_counts_midnights(spark):
    _, _, _, gold = layers(
        spark,
        orders=[order("o1", "2018-01-01 23:59:00", customer="c1",
                      order_approved_at="2018-01-02 00:00:00",
                      order_delivered_carrier_date="2018-01-02 00:00:30",
                      order_delivered_customer_date="2018-01-02 00:01:00")],
        order_items=[item("o1", 1, "p1", freight="1.50"), item("o1", 2, "p1", freight="2.50")],
        customers=[customer("c1", "u1", zip_code="01000")],
        geolocation=[{"geolocation_zip_code_prefix": "01000", "geolocation_lat": "-1",
                      "geolocation_lng": "-1", "geolocation_city": "rio", "geolocation_state": "rj"}])
    rows = gold.tables["fact_geolocation"].collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.total_freight_value == Decimal("4.00") and r.delivery_time_days == 1
    assert r.customer_geolocation_key == r.seller_geolocation_key != 0


def test_product_dimension_fills_and_adds_unknown(spark):
    _, _, _, gold = layers(spark, products=[
        product("a", None, product_name_length="1"), product("b", "x", product_name_length="2"),
        product("c", "x", product_name_length=None)])
    out = by(gold.tables["dim_product"].collect(), "product_id")
    assert [out[k].product_name_length for k in "abc"] == [1, 2, 1]
    assert out["a"].product_category_name == "Uncategorized"
    unknown = out["UNKNOWN"]
    assert (unknown.product_key, unknown.product_category_name, unknown.product_name_length) == (
        -1, "Unknown", None)


def test_missing_cities_are_recovered_under_zip_zero_and_linked(spark):
    _, _, _, gold = layers(
        spark,
        customers=[customer("c1", "u1", city="Nova", state="zz"),
                   customer("c2", "u2", city="nova ", state="ZZ"),
                   customer("c3", "u3", city="rio", state="rj"),
                   customer("c4", "u4", city=None, state="rj")],
        sellers=[{"seller_id": "s1", "seller_city": "depot", "seller_state": "rj"},
                 {"seller_id": "s2", "seller_city": None, "seller_state": "rj"}],
        geolocation=[{"geolocation_zip_code_prefix": "01000", "geolocation_lat": "-1",
                      "geolocation_lng": "-1", "geolocation_city": "rio", "geolocation_state": "rj"}])
    geo = gold.tables["dim_geolocation"].collect()
    pairs = sorted(((r.geolocation_zip_code_prefix, r.geolocation_city or "",
                     r.geolocation_state) for r in geo))
    assert pairs == [(0, "", "rj"), (0, "depot", "rj"), (0, "nova", "zz"),
                     (1000, "rio", "rj")]
    assert len({r.geolocation_key for r in geo}) == 4
    cust = by(gold.tables["dim_customer"].collect(), "customer_id")
    nova = [r.geolocation_key for r in geo if r.geolocation_city == "nova"][0]
    assert cust["c1"].geolocation_key == cust["c2"].geolocation_key == nova
    assert cust["c4"].geolocation_key is None
    sellers = by(gold.tables["dim_seller"].collect(), "seller_id")
    assert sellers["s1"].geolocation_key is not None and sellers["s2"].geolocation_key is None


def test_calendar_spans_whole_years(spark):
    _, _, _, gold = layers(spark, orders=[order("o1", "2016-09-04 10:00:00"),
                                          order("o2", "2018-10-17 10:00:00"),
                                          order("o3", "not a date")])
    cal = gold.tables["dim_time"]
    assert cal.count() == 1096
    first = cal.orderBy("time_key").first()
    assert (first.time_key, first.day_of_week, first.week_of_year) == (20160101, "Friday", 1)


def test_review_links_per_distinct_product_or_unknown(spark):
    _, _, _, gold = layers(
        spark, orders=[order("o1"), order("o2")],
        order_items=[item("o1", 1, "p1"), item("o1", 2, "p1"), item("o1", 3, "p2"),
                     item("o1", 4, "ghost")],
        products=[product("p1"), product("p2")],
        order_reviews=[{"review_id": "r1", "order_id": "o1", "review_score": "3"},
                       {"review_id": "r2", "order_id": "o2", "review_score": "4"}])
    links = sorted((r.review_id, r.product_id or "") for r in gold.review_links.collect())
    assert links == [("r1", ""), ("r1", "p1"), ("r1", "p2"), ("r2", "UNKNOWN")]


def test_remap_orphans_and_sentinels(spark):
    fact = spark.createDataFrame([(1, 5), (2, 0), (3, None)], "id int, k long")
    dim = spark.createDataFrame([(5,), (-1,)], "k long")
    out = {r.id: r.k for r in remap_orphans(fact, dim, "k").collect()}
    assert out == {1: 5, 2: -1, 3: None}
    zero = spark.createDataFrame([(0,), (20180101,)], "d int")
    assert [r.d for r in sentinel_to_null(zero, ["d"]).collect()] == [None, 20180101]


def test_long_texts_and_missing_values_go_to_the_rejects(spark):
    _, _, _, gold = layers(
        spark, orders=[order("o1", customer="c1"), order("o2", customer="c2", status="s" * 21)],
        order_items=[item("o1", 1, "p1", freight="-1.00"), item("o2", 1, "p1")], products=[product("p1")],
        customers=[customer("c1", "u1", city="x" * 101), customer("c2", "u2")],
        sellers=[{"seller_id": "s" * 51, "seller_city": "x", "seller_state": "y" * 51}])
    rejects = sorted((r.table_name, r.row_id, r.reasons) for r in gold.rejects.collect())
    assert rejects == [("dim_customer", "c1", ["customer_city"]),
                       ("dim_seller", "s" * 51, ["seller_id", "seller_state"]),
                       ("fact_geolocation", "o1", ["total_freight_value"]),
                       ("fact_order_header", "o2", ["order_status"]), ("fact_sales", "o1", ["freight_value"])]
    assert [r.customer_id for r in gold.tables["dim_customer"].collect()] == ["c2"]
    assert [r.order_id for r in gold.tables["fact_order_header"].collect()] == ["o1"]


def test_frequent_keys_are_split_in_the_facts_of_a_load(spark, tmp_path):
    """Half of all items share a seller and a product. With nothing broadcast, each of their joins is split."""
    n = 40_000
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.shuffle.partitions": "16",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    key = lambda name: F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.concat(F.lit(name), F.col("id") % 500))
    items = spark.range(n).select(F.concat(F.lit("o"), "id").alias("order_id"), key("p").alias("product_id"),
                                  key("s").alias("seller_id"), F.rand(1).alias("price"))
    keep = keeper(str(tmp_path))
    stored = keep("items", items.repartition(8))
    lookups = [keep(f"{k}_keys", key_lookup(stored.select(f"{k}_id", F.xxhash64(f"{k}_id").alias(f"{k}_key")),
                                            [f"{k}_id"], f"{k}_key")) for k in ("product", "seller")]
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for lookup, k in zip(lookups, ("product", "seller")):
            keyed = attach_key(stored, lookup, [f"{k}_id"], f"{k}_key")
            assert keyed.filter(f"{k}_key != 0").count() == n
            keyed.collect()
            assert "skew=true" in keyed._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
