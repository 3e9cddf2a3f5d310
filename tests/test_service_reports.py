"""Backlog, causes of delay, city names and complaints on hand-worked rows, and on empty tables."""

from __future__ import annotations

from emporium.plans import jobs

from helpers import  order


def steps(approved=None, sent=None, delivered=None):
    named = {"order_approved_at": approved, "order_delivered_carrier_date": sent, "order_delivered_customer_date": delivered}
    return {k: f"{v} 12:00:00" for k, v in named.items() if v}


def test_review_risk_of_rows_with_nulls_and_repeats(spark, odd_dir):
    got = jobs.poor_review_risk(spark, odd_dir).collect()
    assert len({r["order_id"] for r in got}) == len(got) and all(0 <= r["risk"] <= 1 for r in got)
