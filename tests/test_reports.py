"""Finance, logistics and marketing reports on hand-worked orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from helpers import customer, item, layers, order, product

from emporium.plans import reports


def test_payment_reconciliation(spark):
    paid = lambda k, n, value: {"order_id": k, "payment_sequential": str(n), "payment_type": "boleto",
                                "payment_installments": "1", "payment_value": value}
    _, _, silver, _ = layers(
        spark, order_items=[item("a", 1, "p", "10.00", "1.50"), item("a", 2, "p", "5.00", "0.00"),
                            item("b", 1, "p", "7.00", "1.00"), item("d", 1, "p", "-1.00", "-2.00")],
        order_payments=[paid("a", 1, "10.00"), paid("a", 2, "6.50"), paid("a\r", 2, "6.50"), paid("c", 1, "3.00"),
                        paid("d", 1, "-4.00")])
    got = {r[0]: tuple(r)[1:] for r in reports.payment_reconciliation(silver).collect()}
    assert got == {"a": (Decimal("16.50"), Decimal("16.50"), Decimal("0.00")),
                   "b": (Decimal("8.00"), None, Decimal("-8.00")),
                   "c": (None, Decimal("3.00"), Decimal("3.00")), "d": (None, None, Decimal("0.00"))}


def test_seller_delivery_geography(spark):
    seller = lambda k, state: {"seller_id": k, "seller_zip_code_prefix": "01000", "seller_city": "x",
                               "seller_state": state}
    place = lambda z, state: {"geolocation_zip_code_prefix": z, "geolocation_lat": "1.0", "geolocation_lng": "2.0",
                              "geolocation_city": "y", "geolocation_state": state}
    delivered = {"order_approved_at": "2018-03-10 11:00:00", "order_delivered_carrier_date": "2018-03-11 00:00:00"}
    _, _, silver, gold = layers(
        spark, geolocation=[place("01000", "rj"), place("02000", "sp")],
        sellers=[seller("s1", "mg"), seller("s2", "mg"), seller("s3", "ba")], products=[product("p")],
        customers=[customer("ca", "u1"), customer("cb", "u2", zip_code="02000"), customer("cc", "u3"),
                   customer("cd", "u4", zip_code="09999")],
        orders=[order("a", order_delivered_customer_date="2018-03-14 10:00:00", **delivered),
                order("b", order_delivered_customer_date="2018-03-12 10:00:00", **delivered), order("c"), order("d")],
        order_items=[item("a", 1, "p", seller="s1"), item("a", 2, "p", seller="s2"), item("a", 3, "p", seller="s3"),
                     item("b", 1, "p", seller="s1"), item("c", 1, "p", seller="s1"), item("d", 1, "p", seller="s1"),
                     item("b", 2, "p", seller="unknown")])
    got = [tuple(r) for r in reports.seller_delivery_geography(gold.tables, silver).collect()]
    assert got == [("ba", "rj", 1, 4.0), ("mg", "rj", 2, 4.0), ("mg", "sp", 1, 2.0)]


def test_customer_cohorts(spark):
    _, _, silver, _ = layers(
        spark, customers=[customer("c1", "ann"), customer("c2", "ann"), customer("c3", "bob"), customer("c4", "cid"),
                          customer("c5", "ann")],
        orders=[order("o1", "2018-01-31 23:00:00", "c1"), order("o2", "2018-02-01 00:00:00", "c2"),
                order("o3", "2018-01-02 00:00:00", "c3"), order("o4", "2018-03-05 00:00:00", "c4"),
                order("o5", "2018-02-09 00:00:00", "c5"), order("o6", "2018-01-05 00:00:00", "nobody"),
                order("o7", "not a date", "c3")])
    january, march = dt.date(2018, 1, 1), dt.date(2018, 3, 1)
    assert [tuple(r) for r in reports.customer_cohorts(silver).collect()] == [
        (january, 0, 2, 100.0), (january, 1, 1, 50.0), (march, 0, 1, 100.0)]


def test_customer_address_history(spark):
    """One person moves away and back; two orders at one time count as the greater id."""
    _, _, silver, _ = layers(
        spark, customers=[customer("c1", "u1"), customer("c2", "u1", "sao paulo", "sp"), customer("c3", "u2", None, None)],
        orders=[order("a", "2018-01-01 10:00:00", "c1"), order("b", "2018-01-05 10:00:00", "c1"),
                order("c", "2018-02-01 10:00:00", "c2"), order("d", "2018-02-01 10:00:00", "c1"),
                order("e", "2018-03-01 10:00:00", "c2"), order("f", "2018-04-01 10:00:00", "c1"),
                order("g", "2018-01-01 00:00:00", "c3"), order("h", "2018-01-02 00:00:00", "c3"),
                order("i", "2018-01-02 00:00:00", "unknown"), order("j", "no date", "c1")])
    day = lambda month, d, hour=10: dt.datetime(2018, month, d, hour)
    got = sorted(tuple(r) for r in reports.customer_address_history(silver).collect())
    assert got == [("u1", "rio", "rj", day(1, 1), day(3, 1), False), ("u1", "rio", "rj", day(4, 1), None, True),
                   ("u1", "sao paulo", "sp", day(3, 1), day(4, 1), False), ("u2", None, None, day(1, 1, 0), None, True)]


def test_shipment_distances(spark):
    """One degree along the equator is 111.19 km; an unknown seller or zip has no distance."""
    place = lambda z, lng: {"geolocation_zip_code_prefix": z, "geolocation_lat": "0.0", "geolocation_lng": lng,
                            "geolocation_city": "y", "geolocation_state": "rj"}
    seller = lambda k, z: {"seller_id": k, "seller_zip_code_prefix": z}
    _, bronze, silver, _ = layers(
        spark, geolocation=[place("01000", "10.0"), place("02000", "11.0")], customers=[customer("ca", "u1")],
        sellers=[seller("s1", "02000"), seller("s2", "01000"), seller("s3", "09999")], orders=[order("a")],
        order_items=[item("a", 1, "p", freight="1.00"), item("a", 2, "p", freight="2.50"), item("a", 3, "p", seller="s2"),
                     item("a", 4, "p", freight="-1.00", seller="s3"), item("a", 5, "p", seller="s4"), item("x", 1, "p")])
    got = {r.seller_id: r for r in reports.shipment_distances(silver, bronze["sellers"]).collect()}
    assert {k: r.distance_km and round(r.distance_km, 2) for k, r in got.items()} == {
        "s1": 111.19, "s2": 0.0, "s3": None, "s4": None}
    assert got["s1"].freight_value == Decimal("3.50") and got["s3"].freight_value is None
    assert got["s1"].delivery_time_days is None
