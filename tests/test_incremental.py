"""The sales fact brought up to date by a second export equals one built from that export alone."""

from __future__ import annotations

from emporium.operators.key_register import KeyRegister
from emporium.plans.gold import build_gold
from emporium.plans.bronze import bronze_tables
from emporium.plans.incremental import apply_export, read_sales, sales_changes
from emporium.plans.silver import silver_tables

from conftest import assert_same_rows
from helpers import customer, item, order, product, raw_tables

LATE = dict(order_approved_at="2018-02-20 11:00:00", order_delivered_carrier_date="2018-02-21 10:00:00")


def first_export() -> dict:
    return dict(
        orders=[order("o1", "2018-01-05 10:00:00"), order("o2", "2018-02-20 10:00:00", **LATE),
                order("o3", "2017-12-01 10:00:00"), order("o0", "2018-01-31 23:59:59", estimate="n/a")],
        order_items=[item("o1", 1, "p1"), item("o2", 1, "p1"), item("o2", 2, "p2"), item("o3", 1, "new"),
                     item("o0", 1, "p1"), item("o4", 1, "p1", "7.00")],
        products=[product("p1"), product("p2")], customers=[customer("co1", "u1")],
        sellers=[{"seller_id": "s1", "seller_state": "x"}])


def files(sales) -> dict[str, set[str]]:
    found: dict[str, set[str]] = {}
    for path in sales.inputFiles():
        found.setdefault(path.split("month=")[1][:6], set()).add(path)
    return found


def whole(raw):
    return build_gold(silver_tables(bronze_tables(raw))).tables["fact_sales"].collect()


def test_new_orders_and_late_deliveries_rewrite_only_their_months(spark, tmp_path):
    root, tables = str(tmp_path), first_export()
    raw = raw_tables(spark, **tables)
    first = apply_export(spark, raw, root)
    assert_same_rows(read_sales(spark, root).collect(), whole(raw))
    before = files(read_sales(spark, root))

    tables["orders"][1]["order_delivered_customer_date"] = "2018-03-02 10:00:00"
    tables["orders"].append(order("o4", "2018-03-01 10:00:00"))
    raw = raw_tables(spark, **tables)
    second = apply_export(spark, raw, root)
    assert_same_rows(read_sales(spark, root).collect(), whole(raw))
    after = files(read_sales(spark, root))
    assert {m for m in after if after[m] == before.get(m)} == {"201712", "201801"}
    assert sorted(map(tuple, sales_changes(spark, root, first, second).collect())) == [
        (2017, 12, 1, 10.0, 0, 0), (2018, 1, 1, 10.0, 0, 0), (2018, 2, 2, 20.0, 0, 2), (2018, 3, 1, 7.0, 1, 0)]

    assert apply_export(spark, raw, root) == second
    assert files(read_sales(spark, root)) == after


def test_members_that_get_a_key_and_orders_that_go(spark, tmp_path):
    root, tables = str(tmp_path), first_export()
    apply_export(spark, raw_tables(spark, **tables), root)
    tables["products"].append(product("new"))
    tables["orders"] = tables["orders"][1:]
    raw = raw_tables(spark, **tables)
    apply_export(spark, raw, root)
    got = read_sales(spark, root).collect()
    # the new product has a later key than a first load would give it; all else is the same
    other = lambda rows: [{**r.asDict(), "product_key": 0} for r in rows]
    assert_same_rows([tuple(r.values()) for r in other(got)], [tuple(r.values()) for r in other(whole(raw))])
    keys = {r["member"]: r["key"] for r in KeyRegister(spark, root).read("product_key").collect()}
    assert {r["order_id"]: r["product_key"] for r in got if r["order_id"] == "o3"} == {"o3": keys["new"]}
    assert all(r["product_key"] > 0 for r in got) and {r["order_id"] for r in got} == {"o2", "o3"}


def test_new_members_rewrite_no_old_month(spark, tmp_path):
    root, tables = str(tmp_path), first_export()
    apply_export(spark, raw_tables(spark, **tables), root)
    before = files(read_sales(spark, root))
    tables["sellers"] += [{"seller_id": f"s{k}", "seller_state": "x"} for k in range(2, 40)]
    tables["customers"] += [customer(f"c{k}", "u1") for k in range(40)]
    tables["products"] += [product(f"q{k}") for k in range(40)]
    tables["orders"].append(order("o9", "2018-04-01 10:00:00", customer="c7"))
    tables["order_items"].append(item("o9", 1, "q7", seller="s7"))
    apply_export(spark, raw_tables(spark, **tables), root)
    after = files(read_sales(spark, root))
    assert {m for m in after if after[m] == before.get(m)} == set(before) and set(after) - set(before) == {"201804"}


def test_export_without_sales(spark, tmp_path):
    root = str(tmp_path)
    apply_export(spark, raw_tables(spark), root)
    assert read_sales(spark, root).count() == 0
    apply_export(spark, raw_tables(spark, **first_export()), root)
    assert read_sales(spark, root).count() == 4
    apply_export(spark, raw_tables(spark), root)
    assert read_sales(spark, root).count() == 0
