"""Forecasts: their accuracy on later orders, and what they may not depend on."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emporium.plans.forecasts import demand_forecast, poor_review_risk
from emporium.plans.warehouse import layers_from_raw
from emporium.sources.store import keeper

from conftest import data_dir
from helpers import item, layers, order


def risks(silver, folder, reviews=None):
    reviews = silver["order_reviews"] if reviews is None else reviews
    return poor_review_risk(silver["orders"], silver["order_items"], reviews, keeper(str(folder)))


def chance_of_right_order(rows) -> float:
    """The chance that a random poorly reviewed order has a higher risk than a random other one."""
    ranked = sorted(r for r, _ in rows)
    places = {}
    for i, r in enumerate(ranked):
        places.setdefault(r, []).append(i + 1)
    poor = [r for r, is_poor in rows if is_poor]
    n, others = len(poor), len(rows) - len(poor)
    total = sum(sum(places[r]) / len(places[r]) for r in poor)
    return (total - n * (n + 1) / 2) / (n * others)


def test_risk_tells_poor_reviews_from_others_and_ignores_new_ones(spark, tmp_path):
    silver = layers_from_raw(spark, data_dir("sf0.1")).silver
    before = {r["order_id"]: r["risk"] for r in risks(silver, tmp_path / "a").collect()}
    assert before and all(0 <= r <= 1 for r in before.values())
    scored = silver["order_reviews"].groupBy("order_id").agg(F.min("review_score").alias("s")).filter("s is not null")
    rows = [(before[r["order_id"]], r["s"] in (1, 2)) for r in scored.collect() if r["order_id"] in before]
    assert len(rows) >= 400 and chance_of_right_order(rows) >= 0.6

    cutoff = silver["orders"].agg(F.add_months(F.trunc(F.max("order_purchase_timestamp"), "month"), -2)).first()[0]
    turned = silver["order_reviews"].withColumn("review_score", F.when(
        F.col("review_creation_date") >= F.lit(cutoff), 6 - F.col("review_score")).otherwise(F.col("review_score")))
    assert {r["order_id"]: r["risk"] for r in risks(silver, tmp_path / "b", turned).collect()} == before


@pytest.mark.parametrize("scores", [[], ["1"], ["5"], ["x"]])
def test_risks_are_equal_where_nothing_can_be_learned(spark, tmp_path, scores):
    done = lambda day: {"order_approved_at": day, "order_delivered_carrier_date": day, "order_delivered_customer_date": day}
    _, _, silver, _ = layers(
        spark, orders=[order("old", "2018-01-01 10:00:00", **done("2018-01-05 10:00:00")),
                       order("a", "2018-06-01 10:00:00", **done("2018-06-03 10:00:00")),
                       order("b", "2018-06-02 10:00:00", **done("2018-07-30 10:00:00")), order("c", "2018-06-03 10:00:00")],
        order_items=[item("old", 1, "p"), item("a", 1, "p")],
        order_reviews=[{"review_id": "r", "order_id": "old", "review_score": s, "review_creation_date": "2018-01-06 00:00:00"}
                       for s in scores])
    got = {r["order_id"]: r["risk"] for r in risks(silver, tmp_path).collect()}
    assert set(got) == {"a", "b"} and len(set(got.values())) == 1


def test_demand_of_a_category_that_stopped_selling(spark):
    # The latest sale is on a Sunday, so its week is the last full one.
    days = ["2018-05-07", "2018-05-08", "2018-07-01"]
    _, _, _, gold = layers(spark, orders=[order(d, f"{d} 10:00:00") for d in days],
                           products=[{"product_id": "p", "product_category_name": "toys"},
                                     {"product_id": "q", "product_category_name": "art"}],
                           order_items=[item(days[0], 1, "p"), item(days[1], 1, "p"), item(days[2], 1, "q")])
    got = [(r[0], str(r[1]), *r[2:]) for r in demand_forecast(gold.tables).collect()]
    weeks = ["2018-06-04", "2018-06-11", "2018-06-18", "2018-06-25", "2018-07-02", "2018-07-09", "2018-07-16", "2018-07-23"]
    assert got == ([("art", w, (0, 0, 0, 1, None, None, None, None)[i], 0.0 if i < 4 else 0.125) for i, w in enumerate(weeks)]
                   + [("toys", w, 0 if i < 4 else None, 0.25) for i, w in enumerate(weeks)])


def test_no_sales(spark, tmp_path):
    _, _, silver, gold = layers(spark)
    assert demand_forecast(gold.tables).count() == 0 and risks(silver, tmp_path).count() == 0
