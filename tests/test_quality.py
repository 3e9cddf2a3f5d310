"""Integrity checks find planted violations and report clean links as zero."""

from __future__ import annotations

import pytest

from emporium.operators.contracts import Contract, check_contract
from emporium.plans.quality import (IntegrityError,
                                    check_foreign_keys, check_primary_keys, key_violations,
                                    profile_tables)

from helpers import customer, item, layers, order, product


def test_key_violations_report_nulls_and_repeats(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("c", 2)], "k string, n int")
    out = sorted((r.key_value, r.problem, r.row_count) for r in
                 key_violations(df, "t", ["k", "n"]).collect())
    assert out == [("a|1", "duplicate", 2), ("b|", "null", 1)]


def test_primary_key_check_over_layers_and_strict_mode(spark):
    _, _, silver, gold = layers(
        spark, orders=[order("o1"), order('"o1"', status="shipped")],
        order_items=[item("o1", 1, "p"), {**item("o1", 1, "p"), "order_item_id": ""}],
        products=[product("p")])
    report = check_primary_keys(silver=silver, gold=gold.tables)
    found = {(r.table_name, r.key_value, r.problem) for r in report.collect()}
    assert ("silver_orders", "o1", "duplicate") in found
    assert ("fact_order_header", "o1", "duplicate") in found
    assert ("silver_order_items", "o1|", "null") in found
    with pytest.raises(IntegrityError):
        check_primary_keys(silver=silver, strict=True)


def test_foreign_key_check_lists_every_link(spark):
    _, _, _, gold = layers(
        spark, orders=[order("o1", customer="c1")], order_items=[item("o1", 1, "p")],
        products=[product("p")], customers=[customer("c1", "u1")],
        order_reviews=[{"review_id": "r", "order_id": "o1", "review_score": "5"}])
    out = {r.link: r.orphan_rows for r in check_foreign_keys(gold.tables).collect()}
    assert len(out) == 7
    assert out["reviews_to_product"] == 0 and out["sales_to_header"] == 0


def test_profile_counts_nulls_not_blanks(spark):
    df = spark.createDataFrame([("a", None), ("  ", "x"), (None, None)], "A string, b string")
    out = {(r.column_name): (r.row_count, r.null_count) for r in
           profile_tables({"t": df}).collect()}
    assert out == {"a": (3, 1), "b": (3, 2)}


def test_contract_splits_valid_and_rejected_rows(spark):
    df = spark.createDataFrame([("ok", "rio"), (None, "rio"), ("x", "a" * 101)], "id string, city string")
    valid, rejected = check_contract(df, Contract({"account": "id"}, {"city": 100}))
    assert [r.id for r in valid.collect()] == ["ok"]
    assert sorted(tuple(r.reasons) for r in rejected.collect()) == [("account",), ("city",)]
