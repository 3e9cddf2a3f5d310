"""Business questions on hand-built orders whose answers are worked out by hand."""

from __future__ import annotations

from emporium.plans import jobs
from emporium.plans import questions as Q

from conftest import assert_same_rows
from helpers import customer, item, layers, order, product


def gold_of(spark, **tables):
    return layers(spark, **tables)[3].tables


def test_items_versus_distinct_orders(spark):
    gold = gold_of(spark, orders=[order("o1")], order_items=[item("o1", 1, "p1"), item("o1", 2, "p2")],
                   products=[product("p1"), product("p2")])
    assert [(r.calendar_month, r.total_orders) for r in Q.monthly_revenue(gold).collect()] == [(3, 2)]
    assert [(r.day_type, r.total_orders) for r in Q.weekend_vs_weekday(gold).collect()] == [
        ("Weekend", 1)]
    k = Q.executive_kpis(gold).first()
    assert (k.total_revenue, k.total_orders, k.average_order_value) == (20.0, 1, 20.0)


def _reviewed(product_id: str, scores: list[int], start: int):
    orders, items, reviews = [], [], []
    for i, s in enumerate(scores):
        k = f"o{start + i}"
        orders.append(order(k))
        items.append(item(k, 1, product_id, seller=f"s{product_id}"))
        reviews.append({"review_id": f"r{start + i}", "order_id": k, "review_score": str(s)})
    return orders, items, reviews


def test_lowest_rated_needs_more_than_five_reviews_and_truncates(spark):
    a = _reviewed("pa", [1, 1, 2, 2, 2, 2], 0)
    b = _reviewed("pb", [1, 1, 1, 1, 1], 100)
    tables = dict(orders=a[0] + b[0], order_items=a[1] + b[1], order_reviews=a[2] + b[2],
                  products=[product("pa"), product("pb")],
                  sellers=[{"seller_id": "spa", "seller_state": "x"},
                           {"seller_id": "spb", "seller_state": "x"}])
    gold = gold_of(spark, **tables)
    assert [(r.product_id, r.avg_rating) for r in Q.lowest_rated_products(gold).collect()] == [
        ("pa", 1)]
    assert [(r.product_id, r.avg_rating) for r in
            Q.lowest_rated_products(gold, link="review_fact").collect()] == [("UNKNOWN", 1)]
    risky = [(r.seller_id, r.total_revenue, r.avg_seller_rating) for r in
             Q.risky_sellers(gold).collect()]
    assert risky == [("spa", 60.0, 1), ("spb", 50.0, 1)]
    assert Q.risky_sellers(gold, link="review_fact").count() == 0


def test_revenue_concentration_lets_the_top_tenth_in(spark):
    orders = [order(f"o{i}") for i in range(11)]
    items = [item(f"o{i}", 1, f"p{i:02d}", price=f"{11 - i}.00") for i in range(11)]
    gold = gold_of(spark, orders=orders, order_items=items,
                   products=[product(f"p{i:02d}") for i in range(11)])
    r = Q.revenue_concentration(gold).first()
    assert (r.revenue_from_top_10_percent, r.total_global_revenue) == (21.0, 66.0)
    assert abs(r.percentage_contribution - 2100 / 66) < 1e-9


def test_market_basket_counts_product_pairs_by_category(spark):
    gold = gold_of(spark, orders=[order("o1")],
                   order_items=[item("o1", 1, "p1"), item("o1", 2, "p1"), item("o1", 3, "p2")],
                   products=[product("p1", "toys"), product("p2", "art")])
    out = [(r.product_a, r.product_b, r.times_bought_together) for r in Q.market_basket(gold).collect()]
    assert out == [("toys", "art", 2)]


def _basket(k: int) -> list[str]:
    """Products of order k; order 0 is a hot order holding most of all items."""
    size = 120 if k == 0 else 1 + k % 6
    return [f"p{(k * 3 + n * 5) % 13}" for n in range(size)]


def test_market_basket_matches_listing_every_pair(spark):
    items, products = [], [product(f"p{j}", f"c{j % 3}") for j in range(13)]
    for k in range(30):
        items += [item(f"o{k}", n + 1, p) for n, p in enumerate(_basket(k))]
    orders = [order(f"o{k}") for k in range(30)]
    gold = gold_of(spark, orders=orders, order_items=items, products=products)
    got = {(r.product_a, r.product_b): r.times_bought_together for r in
           Q.market_basket(gold).collect()}
    cat = {f"p{j}": f"c{j % 3}" for j in range(13)}
    expected: dict = {}
    for k in range(30):
        counts: dict = {}
        for p in _basket(k):
            counts[p] = counts.get(p, 0) + 1
        for a in counts:
            for b in counts:
                if a < b:
                    key = (cat[a], cat[b])
                    expected[key] = expected.get(key, 0) + counts[a] * counts[b]
    assert got == expected


def test_month_over_month_skips_months_without_sales(spark):
    gold = gold_of(spark, orders=[order("o1", "2018-01-05 10:00:00"), order("o2", "2018-03-05 10:00:00")],
                   order_items=[item("o1", 1, "p", price="100.00"), item("o2", 1, "p", price="150.00")],
                   products=[product("p")])
    out = [(r.calendar_month, r.previous_month_revenue, r.growth_percentage)
           for r in Q.revenue_growth_mom(gold).collect()]
    assert out == [(1, None, None), (3, 100.0, 50.0)]


def _people(n: int):
    orders = [order(f"o{i}", customer=f"c{i}") for i in range(n)]
    items = [item(f"o{i}", 1, "p", price=f"{(i % 37) + 1}.00") for i in range(n)]
    customers = [customer(f"c{i}", f"u{i:03d}") for i in range(n)]
    return dict(orders=orders, order_items=items, customers=customers, products=[product("p")])


def test_top_one_percent_rounds_up(spark):
    assert Q.top_customers(gold_of(spark, **_people(100))).count() == 1
    top = Q.top_customers(gold_of(spark, **_people(101))).collect()
    # values 37.00 occur for persons 36 and 73; the tie is broken by the id.
    assert [(r.customer_unique_id, r.lifetime_value) for r in top] == [("u036", 37.0), ("u073", 37.0)]


def test_dead_inventory_uses_six_months_before_the_latest_purchase(spark):
    gold = gold_of(spark,
                   orders=[order("o1", "2018-02-28 10:00:00"), order("o2", "2018-02-27 10:00:00"),
                           order("o3", "2018-08-31 09:00:00")],
                   order_items=[item("o1", 1, "pa"), item("o2", 1, "pb")],
                   products=[product("pa", "x"), product("pb", None)])
    out = sorted((r.product_id, r.product_category_name) for r in Q.dead_inventory(gold).collect())
    assert out == [("UNKNOWN", "Unknown"), ("pb", "Uncategorized")]


def test_dead_inventory_skips_older_sales_in_the_scan(spark, small_dir, capsys):
    jobs.dead_inventory(spark, small_dir).explain()
    assert "GreaterThanOrEqual(order_purchase_time_key," in capsys.readouterr().out


def test_dead_inventory_without_orders(spark):
    got = Q.dead_inventory(gold_of(spark, products=[product("p", "x")])).collect()
    assert sorted(r.product_id for r in got) == ["UNKNOWN", "p"]


def _cities(n: int):
    orders = [order(f"o{i}", customer=f"c{i}") for i in range(n)]
    items = [item(f"o{i}", 1, "p", price=f"{10 * (i + 1)}.00") for i in range(n)]
    customers = [customer(f"c{i}", f"u{i}", city=f"city{i}") for i in range(n)]
    return dict(orders=orders, order_items=items, customers=customers, products=[product("p")])


def test_city_pareto_is_a_share_of_cities(spark):
    five = Q.city_pareto(gold_of(spark, **_cities(5))).collect()
    assert [(r.geolocation_city, r.revenue, r.total_global_revenue, r.revenue_rank) for r in five] == [
        ("city4", 50.0, 150.0, 0.2)]
    assert Q.city_pareto(gold_of(spark, **_cities(4))).count() == 0


def test_mtd_compares_with_the_clamped_day_a_month_earlier(spark):
    gold = gold_of(spark, orders=[order("o1", "2018-02-28 10:00:00"), order("o2", "2018-03-31 10:00:00")],
                   order_items=[item("o1", 1, "p", price="10.00"), item("o2", 1, "p", price="30.00")],
                   products=[product("p")])
    rows = {str(r.full_date): r for r in Q.revenue_mtd(gold).collect()}
    assert rows["2018-03-31"].mtd_revenue == 30.0
    assert rows["2018-03-31"].previous_month_mtd == 10.0
    assert rows["2018-03-31"].mtd_growth_percentage == 200.0
    assert rows["2018-01-01"].previous_month_mtd is None
    assert rows["2018-03-01"].daily_revenue == 0.0


def test_ten_questions_about_three_orders(spark):
    """Two accounts of one person bought in rio, once cancelled; a third account has no city."""
    paid = lambda k, n, kind: {"order_id": k, "payment_sequential": str(n), "payment_type": kind,
                               "payment_installments": "1", "payment_value": "1.00"}
    gold = gold_of(
        spark, customers=[customer("c1", "u1"), customer("c2", "u1", " Rio", "SP"), customer("c3", "u2", None, "sp")],
        orders=[order("o1", customer="c1"), order("o2", "2018-03-10 11:59:00", "c2", " Canceled"), order("o3", customer="c3")],
        products=[product("p1", "toys"), product("p2", None)],
        order_items=[item("o1", 1, "p1", "10.00", "1.00"), item("o1", 2, "p2", "20.00", "3.00"),
                     item("o2", 1, "p1", "30.00", "5.00"), item("o3", 1, "p2", "40.00", "7.00")],
        order_payments=[paid("o1", 2, "boleto"), paid("o1", 1, "voucher"), paid("o2", 1, "Credit_Card")])
    expected = {
        Q.customers_by_state: [("rj", 1), ("sp", 1)],
        Q.top_categories: [("Uncategorized", 60.0), ("toys", 40.0)],
        Q.payment_method_usage: [("credit_card", 1, 30.0), ("voucher", 2, 30.0)],
        Q.shipping_cost_by_state: [("rj", 2.0), ("sp", 5.0)],
        Q.customer_loyalty: [("One-time Buyer", 1), ("Repeat Customer", 1)],
        Q.cancellations_by_payment: [("credit_card", 1)],
        Q.orders_by_hour: [(10, 2), (11, 1)],
        Q.average_ticket: [(100 / 3,)],
        Q.top_cities: [("rio", 60.0)],
        Q.sales_by_state: [("rj", 30.0, 1, 50.0), ("sp", 30.0, 1, 50.0)],
    }
    for question, rows in expected.items():
        got = sorted(tuple(r) for r in question(gold).collect())
        assert [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in got] == [
            tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows], question.__name__


def test_seven_questions_about_deliveries_and_returning_buyers(spark):
    """One person buys in March 2017 (delivered late), a year later (on time), and five days after that."""
    sent = lambda day: dict(order_approved_at=f"{day} 11:00:00", order_delivered_carrier_date=f"{day} 12:00:00")
    reviewed = lambda k, n, score: {"review_id": f"r{n}", "order_id": k, "review_score": score}
    paid = lambda k, n, value: {"order_id": k, "payment_sequential": n, "payment_type": "credit_card",
                                "payment_installments": "2", "payment_value": value}
    _, _, silver, model = layers(
        spark, customers=[customer("c1", "u1"), customer("c2", "u1")],
        geolocation=[{"geolocation_zip_code_prefix": "01000", "geolocation_lat": "1.0", "geolocation_lng": "2.0",
                      "geolocation_city": "rio", "geolocation_state": "rj"}],
        sellers=[{"seller_id": s, "seller_city": "rio", "seller_state": "rj"} for s in ("s1", "s2")],
        products=[product("p1", "toys"), product("p2", "art")],
        orders=[order("o1", "2017-03-10 10:00:00", "c1", estimate="2017-03-12 00:00:00", **sent("2017-03-10"),
                      order_delivered_customer_date="2017-03-14 09:00:00"),
                order("o2", "2018-03-10 10:00:00", "c2", **sent("2018-03-10"),
                      order_delivered_customer_date="2018-03-12 09:00:00"),
                order("o3", "2018-03-15 10:00:00", "c1")],
        order_items=[item("o1", 1, "p1", "100.00", "10.00"), item("o2", 1, "p1", "150.00", "20.00"),
                     item("o2", 2, "p2", "50.00", "5.00", "s2"), item("o3", 1, "p2", "50.00", "10.00", "s2")],
        order_reviews=[reviewed("o1", 1, "1"), reviewed("o1", 2, "4"), reviewed("o2", 3, "5"), reviewed("o3", 4, "2")],
        order_payments=[paid("o1", "1", "60.00"), paid("o1", "2", "50.00"), paid("o2", "1", "-1.00")])
    gold = model.tables
    expected = [
        (Q.freight_ratio(gold), [("art", 7.5, 50.0, 15.0), ("toys", 15.0, 125.0, 12.0)]),
        (Q.revenue_growth_yoy(gold), [(2017, 3, 100.0, None, None), (2018, 3, 250.0, 100.0, 150.0)]),
        (Q.delivery_performance(gold), [("rj", 3, 2, 3.0, 15.0)]),
        (Q.late_delivery_reviews(gold), [("late", 2, 2.5, 50.0), ("not delivered", 1, 2.0, 100.0),
                                         ("on time", 1, 5.0, 0.0)]),
        (Q.seller_performance(gold), [("s1", 2, 250.0, 2, 50.0, 10 / 3), ("s2", 2, 100.0, 2, 0.0, 3.5)]),
        (Q.payment_installments_profile(silver["order_payments"]), [("credit_card", 2, 3, 2, 110.0, 55.0)]),
        (Q.repeat_purchase_interval(gold), [("rj", 2, 185.0, 185.0)]),
    ]
    for answer, rows in expected:
        assert_same_rows(answer.collect(), rows, str(answer.columns))


def test_dashboard_pages_hold_their_measures(spark, medium_dir):
    pages = {r.page: r.rows for r in jobs.dashboard_refresh(spark, medium_dir).collect()}
    assert pages.keys() == Q.DASHBOARD_MEASURES.keys()
    assert pages["executive_kpis"] == 1
    assert pages["revenue_mtd"] == jobs.dim_time(spark, medium_dir).count()
