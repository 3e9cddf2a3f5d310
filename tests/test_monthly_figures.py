"""Monthly figures after several exports equal those of the last one alone."""

from __future__ import annotations

from decimal import Decimal

from emporium.plans.monthly_figures import read_figures, refresh, stored_figures

from helpers import customer, item, order, product, raw_tables

DELIVERED = dict(order_approved_at="2017-12-20 11:00:00", order_delivered_carrier_date="2017-12-21 10:00:00",
                 order_delivered_customer_date="2018-01-03 01:00:00")


def test_only_changed_months_are_computed_again(spark, tmp_path):
    root = str(tmp_path)
    tables = dict(
        orders=[order("a", "2017-12-20 10:00:00", customer="c1", **DELIVERED), order("b", "2018-01-05 10:00:00", customer="c2"),
                order("c", "2018-01-06 10:00:00", customer="c3")],
        order_items=[item("a", 1, "p"), item("a", 2, "p", "2.50"), item("b", 1, "p"), item("c", 1, "p")],
        customers=[customer("c1", "ann"), customer("c2", "ann"), customer("c3", "bob"), customer("c4", "bob")],
        products=[product("p")], sellers=[{"seller_id": "s1", "seller_state": "x"}])
    figures = lambda: sorted(map(tuple, read_figures(spark, root).collect()))
    buyers = lambda: {r["month"]: bytes(r["buyers"]) for r in stored_figures(spark, root).collect()}
    first = refresh(spark, raw_tables(spark, **tables), root)
    december = (2017, 12, Decimal("12.50"), 1, 1, 14, 1.0)
    assert figures() == [december, (2018, 1, Decimal("20.00"), 2, 0, 0, 2.0)]
    assert refresh(spark, raw_tables(spark, **tables), root) == first

    tables["orders"].append(order("d", "2018-12-01 10:00:00", customer="c4"))
    tables["order_items"].append(item("d", 1, "p", "1.00"))
    second = refresh(spark, raw_tables(spark, **tables), root)
    # ann last bought in January, which the twelve months up to December still hold
    assert figures() == [december, (2018, 1, Decimal("20.00"), 2, 0, 0, 2.0), (2018, 12, Decimal("1.00"), 1, 0, 0, 2.0)]
    folder = lambda name: spark.read.parquet(f"{root}/monthly_figures/{name}/figures").select("month").collect()
    assert [r[0] for r in folder(second)] == [201812]

    tables["customers"][1] = customer("c2", "eve")  # the account belongs to another person now
    third = refresh(spark, raw_tables(spark, **tables), root)
    assert figures()[1][-1] == 3.0 and [r[0] for r in folder(third)] == [201801]
    tables["orders"] = tables["orders"][:1]
    refresh(spark, raw_tables(spark, **tables), root)
    assert figures() == [december]


def test_no_sales(spark, tmp_path):
    refresh(spark, raw_tables(spark), str(tmp_path))
    assert read_figures(spark, str(tmp_path)).count() == 0


def test_buyers_are_estimated_within_five_per_cent(spark, tmp_path):
    n = 6000
    tables = dict(orders=[order(f"o{k}", f"2018-{1 + k % 4:02}-05 10:00:00", customer=f"c{k}") for k in range(n)],
                  order_items=[item(f"o{k}", 1, "p") for k in range(n)],
                  customers=[customer(f"c{k}", f"u{k // 3}") for k in range(n)])
    refresh(spark, raw_tables(spark, **tables), str(tmp_path))
    for year, month, *_, buyers in read_figures(spark, str(tmp_path)).collect():
        exact = len({k // 3 for k in range(n) if k % 4 < month})
        assert abs(buyers - exact) <= 0.05 * exact
