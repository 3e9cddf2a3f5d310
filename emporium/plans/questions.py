"""The twenty business questions and five dashboard measures, over the gold tables.

Each function takes `gold`, a dictionary of gold tables by name, and returns a
DataFrame. Revenue is the sum of item prices: it excludes freight and includes
cancelled orders. Ties are broken by the grouping columns, ascending.

Plans aggregate the sales fact down to the key of the next join before joining
(per day, per product, per customer, per seller), so a shuffle carries partial
sums rather than item rows, and a hot key is combined map-side. Rankings over
products, persons and cities use the distributed operators in
`emporium.operators.ranking`; only month-sized results use plain windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.dates import date_key
from emporium.functions.parse import int_div
from emporium.operators.ranking import previous_in_group, running_totals, top_rows, value_ranks
from emporium.plans.gold import reviewed_product_keys


def _ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """num / den * scale in double; NULL when den is NULL or 0."""
    return F.when(den.isNotNull() & (den != 0),
                  num.cast("double") / den.cast("double") * F.lit(scale))


def _per_customer(gold: dict[str, DataFrame], extra: list[str] | None = None) -> DataFrame:
    """Revenue per customer key (and extra grouping columns) joined to the customer's
    linked location. Sales whose account is missing or lacks city or state drop out:
    their customer has no location key."""
    keys = ["customer_key"] + list(extra or [])
    sales = gold["fact_sales"].groupBy(*keys).agg(F.sum("price").alias("_revenue"),
                                                  F.sum("freight_value").alias("_freight"),
                                                  F.count(F.lit(1)).alias("_items"))
    cust = gold["dim_customer"].select("customer_key", "customer_unique_id", "geolocation_key")
    geo = gold["dim_geolocation"].select("geolocation_key", "geolocation_city",
                                         "geolocation_state")
    return sales.join(cust, "customer_key").join(geo, "geolocation_key")


def _daily(gold: dict[str, DataFrame]) -> DataFrame:
    """Revenue and items per purchase day, joined to the calendar."""
    daily = gold["fact_sales"].groupBy("order_purchase_time_key").agg(
        F.sum("price").alias("_revenue"), F.count(F.lit(1)).alias("_items"))
    cal = gold["dim_time"]
    return daily.join(cal, daily["order_purchase_time_key"] == cal["time_key"])


def _monthly(gold: dict[str, DataFrame]) -> DataFrame:
    return _daily(gold).groupBy("calendar_year", "calendar_month").agg(
        F.sum("_revenue").alias("_revenue"), F.sum("_items").alias("_items"))


def _product_revenue(gold: dict[str, DataFrame]) -> DataFrame:
    """Revenue, freight and items per product key, joined to the product dimension
    (sales of products absent from the catalogue have key 0 and drop out)."""
    per_key = gold["fact_sales"].groupBy("product_key").agg(
        F.sum("price").alias("_revenue"), F.sum("freight_value").alias("_freight"),
        F.count(F.lit(1)).alias("_items"))
    return per_key.join(gold["dim_product"], "product_key")


def _product_scores(gold: dict[str, DataFrame], link: str) -> DataFrame:
    """Score sum and count per product key.

    link='order' counts a review once for each distinct catalogue product sold in
    its order (or the unknown product if the order sold nothing). link='review_fact'
    uses the review fact's own product key, which is always the unknown member."""
    if link == "order":
        scored = reviewed_product_keys(gold["fact_order_reviews"], gold["fact_sales"]).filter("product_key != 0")
    elif link == "review_fact":
        scored = gold["fact_order_reviews"]
    else:
        raise ValueError(f"unknown review link {link!r}")
    return scored.groupBy("product_key").agg(F.sum("review_score").alias("_score_sum"),
                                             F.count(F.lit(1)).alias("_score_count"))


# ---------------------------------------------------------------- questions

def monthly_revenue(gold: dict[str, DataFrame]) -> DataFrame:
    """Revenue and items sold (`total_orders` counts items) per purchase month."""
    return (_monthly(gold).select(
        "calendar_year", "calendar_month",
        F.col("_revenue").cast("double").alias("monthly_revenue"),
        F.col("_items").cast("long").alias("total_orders"))
        .orderBy("calendar_year", "calendar_month"))


def customers_by_state(gold: dict[str, DataFrame]) -> DataFrame:
    """Customer accounts (not persons) per linked state, most first."""
    per_key = gold["dim_customer"].groupBy("geolocation_key").agg(F.count(F.lit(1)).alias("_n"))
    geo = gold["dim_geolocation"].select("geolocation_key", "geolocation_state")
    return (per_key.join(geo, "geolocation_key").groupBy("geolocation_state")
            .agg(F.sum("_n").cast("long").alias("customer_count"))
            .orderBy(F.desc("customer_count"), "geolocation_state"))


def top_categories(gold: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """The n categories with the most revenue."""
    return (_product_revenue(gold).groupBy("product_category_name")
            .agg(F.sum("_revenue").cast("double").alias("category_revenue"))
            .orderBy(F.desc("category_revenue"), "product_category_name").limit(n))


def payment_method_usage(gold: dict[str, DataFrame]) -> DataFrame:
    """Items and their item revenue per payment type of the order, by count."""
    per_key = gold["fact_sales"].groupBy("payment_key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_revenue"))
    return (per_key.join(gold["dim_payment_type"], "payment_key").groupBy("payment_type")
            .agg(F.sum("_n").cast("long").alias("usage_count"),
                 F.sum("_revenue").cast("double").alias("total_paid"))
            .orderBy(F.desc("usage_count"), "payment_type"))


def shipping_cost_by_state(gold: dict[str, DataFrame]) -> DataFrame:
    """Mean freight per item by customer state, highest first."""
    return (_per_customer(gold).groupBy("geolocation_state")
            .agg(_ratio(F.sum("_freight"), F.sum("_items")).alias("average_shipping_cost"))
            .orderBy(F.desc("average_shipping_cost"), "geolocation_state"))


def lowest_rated_products(gold: dict[str, DataFrame], n: int = 10, min_reviews: int = 6,
                          link: str = "order") -> DataFrame:
    """Products with the lowest integer mean score among those with at least
    `min_reviews` counted reviews."""
    scores = _product_scores(gold, link)
    ids = gold["dim_product"].select("product_key", "product_id")
    rated = (scores.filter(F.col("_score_count") >= min_reviews).join(ids, "product_key")
             .groupBy("product_id").agg(int_div(F.sum("_score_sum"), F.sum("_score_count"))
                                        .alias("avg_rating")))
    return rated.orderBy("avg_rating", "product_id").limit(n)


def customer_loyalty(gold: dict[str, DataFrame]) -> DataFrame:
    """Persons with more than one account are repeat customers."""
    per_person = gold["dim_customer"].groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("_accounts"))
    kind = F.when(F.col("_accounts") > 1, "Repeat Customer").otherwise("One-time Buyer")
    return (per_person.groupBy(kind.alias("customer_type"))
            .agg(F.count(F.lit(1)).alias("total_customers")).orderBy("customer_type"))


def revenue_concentration(gold: dict[str, DataFrame], top: float = 0.1) -> DataFrame:
    """Revenue share (x 100) of the products whose percent rank by descending revenue
    is at most `top`; tied products enter together. Sales of products absent from
    the catalogue form one group."""
    per_product = gold["fact_sales"].groupBy("product_key").agg(F.sum("price").alias("_revenue"))
    ranks = value_ranks(per_product, "_revenue", descending=True)
    pct_rank = F.when(F.col("n_total") > 1,
                      F.col("n_before").cast("double") / (F.col("n_total") - 1)).otherwise(0.0)
    group_revenue = F.col("_revenue") * F.col("n_same")
    sums = ranks.agg(F.sum(F.when(pct_rank <= top, group_revenue)).alias("_top"),
                     F.sum(group_revenue).alias("_total"))
    return sums.select(
        F.coalesce(F.col("_top").cast("double"), F.lit(0.0)).alias("revenue_from_top_10_percent"),
        F.col("_total").cast("double").alias("total_global_revenue"),
        _ratio(F.col("_top"), F.col("_total"), 100.0).alias("percentage_contribution"))


def cancellations_by_payment(gold: dict[str, DataFrame]) -> DataFrame:
    """Items of cancelled orders per payment type, most first."""
    cancelled = gold["fact_order_header"].filter(F.col("order_status") == "canceled").select(
        "order_id")
    sales = gold["fact_sales"].join(cancelled, "order_id", "left_semi")
    per_key = sales.groupBy("payment_key").agg(F.count(F.lit(1)).alias("_n"))
    return (per_key.join(gold["dim_payment_type"], "payment_key").groupBy("payment_type")
            .agg(F.sum("_n").cast("long").alias("canceled_orders"))
            .orderBy(F.desc("canceled_orders"), "payment_type"))


def orders_by_hour(gold: dict[str, DataFrame]) -> DataFrame:
    """Order headers per hour of purchase, most first."""
    return (gold["fact_order_header"]
            .groupBy(F.hour("order_purchase_timestamp").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("total_orders"))
            .orderBy(F.desc("total_orders"), "hour_of_day"))


def market_basket(gold: dict[str, DataFrame]) -> DataFrame:
    """Per category pair (x, y): over orders, the sum of n_a * n_b for products a < b
    (by id) of the order with categories x and y, where n_p counts the order's
    sales of p.

    Pairs are never listed. Each sold product is matched only with the
    categories present in its order, a set bounded by the category list. For
    product b and category x, the weight of earlier products of x in the order
    is a prefix sum in (order, x, product) order, computed by the distributed
    running total (so one huge order is spread over many tasks) minus the total
    before the (order, x) group starts."""
    per_product = gold["fact_sales"].groupBy("order_id", "product_key").agg(
        F.count(F.lit(1)).alias("_n"))
    products = gold["dim_product"].select("product_key", "product_id", "product_category_name")
    rows = per_product.join(products, "product_key")
    cats = rows.select("order_id", F.col("product_category_name").alias("_x")).distinct()
    expanded = rows.join(cats, "order_id").select(
        "order_id", "_x", "product_id", "product_category_name", "_n")
    weight = F.when(F.col("product_category_name") == F.col("_x"), F.col("_n")).otherwise(0)
    ranked = running_totals(expanded, [F.col("order_id"), F.col("_x"), F.col("product_id")],
                            weight.cast("long"))
    starts = ranked.groupBy("order_id", "_x").agg(F.min("cum_before").alias("_start"))
    weighted = (ranked.join(starts, ["order_id", "_x"])
                .withColumn("_before", F.col("cum_before") - F.col("_start")))
    return (weighted.filter(F.col("_before") > 0)
            .groupBy(F.col("_x").alias("product_a"), F.col("product_category_name").alias("product_b"))
            .agg(F.sum(F.col("_n") * F.col("_before")).cast("long").alias("times_bought_together"))
            .orderBy(F.desc("times_bought_together"), "product_a", "product_b"))


def risky_sellers(gold: dict[str, DataFrame], n: int = 10, below: int = 3,
                  link: str = "order") -> DataFrame:
    """The highest-revenue sellers whose review-weighted integer mean score is below
    `below`. Each item's price counts once; each item carries its product's score
    sum and count, so scores are weighted by items sold."""
    scores = _product_scores(gold, link)
    per_pair = gold["fact_sales"].groupBy("seller_key", "product_key").agg(
        F.sum("price").alias("_revenue"), F.count(F.lit(1)).alias("_items"))
    joined = per_pair.join(scores, "product_key", "left")
    per_seller = joined.groupBy("seller_key").agg(
        F.sum("_revenue").alias("_revenue"),
        F.sum(F.col("_items") * F.col("_score_sum")).alias("_s"),
        F.sum(F.col("_items") * F.col("_score_count")).alias("_c"))
    rated = (per_seller.filter(F.col("_c") > 0)
             .withColumn("avg_seller_rating", int_div(F.col("_s"), F.col("_c")))
             .filter(F.col("avg_seller_rating") < below))
    sellers = gold["dim_seller"].select("seller_key", "seller_id")
    return (rated.join(sellers, "seller_key")
            .select("seller_id", F.col("_revenue").cast("double").alias("total_revenue"),
                    "avg_seller_rating")
            .orderBy(F.desc("total_revenue"), "seller_id").limit(n))


def revenue_growth_mom(gold: dict[str, DataFrame]) -> DataFrame:
    """Percent change against the previous month that had sales. Months are a few
    dozen rows, so one ordered window over them is cheap."""
    m = _monthly(gold).select("calendar_year", "calendar_month",
                              F.col("_revenue").cast("double").alias("current_month_revenue"))
    w = Window.orderBy("calendar_year", "calendar_month")
    prev = F.lag("current_month_revenue").over(w)
    return (m.withColumn("previous_month_revenue", prev)
             .withColumn("growth_percentage",
                         _ratio(F.col("current_month_revenue") - F.col("previous_month_revenue"),
                                F.col("previous_month_revenue"), 100.0))
             .orderBy("calendar_year", "calendar_month"))


def top_customers(gold: dict[str, DataFrame], percent: int = 1) -> DataFrame:
    """The top `percent` percent of persons by lifetime revenue; the row count
    rounds up, so 100 persons give 1 row and 101 give 2."""
    per_key = gold["fact_sales"].groupBy("customer_key").agg(F.sum("price").alias("_revenue"))
    people = (per_key.join(gold["dim_customer"].select("customer_key", "customer_unique_id"),
                           "customer_key")
              .groupBy("customer_unique_id").agg(F.sum("_revenue").alias("_lifetime")))
    count = int_div(F.count(F.lit(1)) * percent + 99, F.lit(100))
    top = top_rows(people, [F.col("_lifetime").desc(), F.col("customer_unique_id").asc()], count)
    return (top.select("customer_unique_id", F.col("_lifetime").cast("double").alias("lifetime_value"))
               .orderBy(F.desc("lifetime_value"), "customer_unique_id"))


def dead_inventory(gold: dict[str, DataFrame], as_of: str | None = None,
                   months: int = 6) -> DataFrame:
    """Products without a sale purchased on or after `as_of` minus `months` (day
    clamped to month end). `as_of` defaults to the latest purchase date. Never-sold
    products and the unknown product are included."""
    spark = gold["fact_sales"].sparkSession
    if as_of:
        ref = spark.range(1).select(F.to_date(F.lit(as_of)).alias("_as_of"))
    else:
        ref = gold["fact_order_header"].agg(F.to_date(F.max("order_purchase_timestamp"))
                                            .alias("_as_of"))
    # One number, fetched first: as a literal it reaches the scan, which then skips older sales.
    cutoff = ref.select(date_key(F.add_months("_as_of", -months))).first()[0]
    recent = (gold["fact_sales"].filter(F.col("order_purchase_time_key") >= F.lit(cutoff).cast("int"))
              .select("product_key").distinct())
    return (gold["dim_product"].join(recent, "product_key", "left_anti")
            .select("product_id", "product_category_name").orderBy("product_id"))


def average_ticket(gold: dict[str, DataFrame]) -> DataFrame:
    """Mean revenue per order that sold at least one item."""
    per_order = gold["fact_sales"].groupBy("order_id").agg(F.sum("price").alias("_revenue"))
    return per_order.agg(_ratio(F.sum("_revenue"), F.count(F.lit(1))).alias("avg_ticket_size"))


def top_cities(gold: dict[str, DataFrame], n: int = 10) -> DataFrame:
    """The n customer cities with most revenue; same-named cities of different
    states merge."""
    return (_per_customer(gold).groupBy("geolocation_city")
            .agg(F.sum("_revenue").cast("double").alias("total_sales"))
            .orderBy(F.desc("total_sales"), "geolocation_city").limit(n))


def freight_ratio(gold: dict[str, DataFrame]) -> DataFrame:
    """Mean freight over mean price x 100 per category; NULL for a zero mean price."""
    per_cat = _product_revenue(gold).groupBy("product_category_name").agg(
        F.sum("_freight").alias("_f"), F.sum("_revenue").alias("_p"), F.sum("_items").alias("_n"))
    avg_ship = _ratio(F.col("_f"), F.col("_n"))
    avg_price = _ratio(F.col("_p"), F.col("_n"))
    return (per_cat.select("product_category_name", avg_ship.alias("avg_shipping"),
                           avg_price.alias("avg_price"))
            .withColumn("freight_percentage",
                        _ratio(F.col("avg_shipping"), F.col("avg_price"), 100.0))
            .orderBy(F.desc_nulls_last("freight_percentage"), "product_category_name"))


def weekend_vs_weekday(gold: dict[str, DataFrame]) -> DataFrame:
    """Distinct orders and revenue of weekend against weekday purchases."""
    per_order = gold["fact_sales"].groupBy("order_id", "order_purchase_time_key").agg(
        F.sum("price").alias("_revenue"))
    cal = gold["dim_time"].select("time_key", "is_weekend")
    typed = per_order.join(cal, per_order["order_purchase_time_key"] == cal["time_key"])
    day_type = F.when(F.col("is_weekend"), "Weekend").otherwise("Weekday")
    return (typed.groupBy(day_type.alias("day_type"))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("_revenue").cast("double").alias("total_revenue"))
            .orderBy("day_type"))


def city_pareto(gold: dict[str, DataFrame], top: float = 0.2) -> DataFrame:
    """Cities whose share of cities with at least their revenue is at most `top`
    (a share of cities, not of revenue), with the grand total. Fewer than five
    cities give no rows."""
    per_city = _per_customer(gold).groupBy("geolocation_city").agg(
        F.sum("_revenue").alias("_revenue"))
    ranks = value_ranks(per_city, "_revenue", descending=True)
    cume = (F.col("n_before") + F.col("n_same")).cast("double") / F.col("n_total")
    kept = ranks.withColumn("revenue_rank", cume).filter(F.col("revenue_rank") <= top)
    total = per_city.agg(F.sum("_revenue").cast("double").alias("total_global_revenue"))
    return (per_city.join(kept.select("_revenue", "revenue_rank"), "_revenue")
            .crossJoin(F.broadcast(total))
            .select("geolocation_city", F.col("_revenue").cast("double").alias("revenue"),
                    "total_global_revenue", "revenue_rank")
            .orderBy(F.desc("revenue"), "geolocation_city"))


# ---------------------------------------------------------------- dashboard measures

def executive_kpis(gold: dict[str, DataFrame]) -> DataFrame:
    """Total revenue, distinct orders with sales and average order value."""
    totals = gold["fact_sales"].agg(F.sum("price").alias("_revenue"),
                                    F.count_distinct("order_id").alias("total_orders"))
    return totals.select(F.col("_revenue").cast("double").alias("total_revenue"),
                         "total_orders",
                         _ratio(F.col("_revenue"), F.col("total_orders")).alias("average_order_value"))


def sales_by_state(gold: dict[str, DataFrame]) -> DataFrame:
    """Revenue, distinct orders and revenue share (x 100) per customer state."""
    per_state = (_per_customer(gold, ["order_id"]).groupBy("geolocation_state")
                 .agg(F.sum("_revenue").alias("_revenue"),
                      F.count(F.lit(1)).alias("total_orders")))
    total = per_state.agg(F.sum("_revenue").alias("_all"))
    return (per_state.crossJoin(F.broadcast(total))
            .select("geolocation_state", F.col("_revenue").cast("double").alias("revenue"),
                    "total_orders", _ratio(F.col("_revenue"), F.col("_all"), 100.0)
                    .alias("revenue_share"))
            .orderBy(F.desc("revenue"), "geolocation_state"))


def revenue_growth_yoy(gold: dict[str, DataFrame]) -> DataFrame:
    """Each month's revenue against the same month a year earlier."""
    m = _monthly(gold).select("calendar_year", "calendar_month",
                              F.col("_revenue").cast("double").alias("revenue"))
    prev = m.select((F.col("calendar_year") + 1).alias("calendar_year"), "calendar_month",
                    F.col("revenue").alias("previous_year_revenue"))
    return (m.join(prev, ["calendar_year", "calendar_month"], "left")
             .withColumn("growth_percentage",
                         _ratio(F.col("revenue") - F.col("previous_year_revenue"),
                                F.col("previous_year_revenue"), 100.0))
             .orderBy("calendar_year", "calendar_month"))


def revenue_mtd(gold: dict[str, DataFrame]) -> DataFrame:
    """Daily and month-to-date revenue for every calendar day, and growth against
    the month-to-date of the same day one month earlier (day clamped)."""
    daily = gold["fact_sales"].groupBy("order_purchase_time_key").agg(
        F.sum("price").alias("_revenue"))
    cal = gold["dim_time"].select("time_key", "full_date", "calendar_year", "calendar_month")
    days = (cal.join(daily, cal["time_key"] == daily["order_purchase_time_key"], "left")
            .withColumn("_revenue", F.coalesce("_revenue", F.lit(0))))
    month = (Window.partitionBy("calendar_year", "calendar_month").orderBy("full_date")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    mtd = days.select("full_date", F.col("_revenue").cast("double").alias("daily_revenue"),
                      F.sum("_revenue").over(month).cast("double").alias("mtd_revenue"))
    prev = mtd.select(F.col("full_date").alias("_prev_date"),
                      F.col("mtd_revenue").alias("previous_month_mtd"))
    return (mtd.withColumn("_prev_date", F.add_months("full_date", -1))
               .join(prev, "_prev_date", "left")
               .select("full_date", "daily_revenue", "mtd_revenue", "previous_month_mtd",
                       _ratio(F.col("mtd_revenue") - F.col("previous_month_mtd"),
                              F.col("previous_month_mtd"), 100.0).alias("mtd_growth_percentage"))
               .orderBy("full_date"))


def delivery_performance(gold: dict[str, DataFrame]) -> DataFrame:
    """Orders, delivered orders, mean delivery days and mean order freight per state
    of the customer's zip."""
    geo = gold["dim_geolocation"].select("geolocation_key", "geolocation_state")
    fact = gold["fact_geolocation"]
    joined = fact.join(geo, fact["customer_geolocation_key"] == geo["geolocation_key"])
    return (joined.groupBy("geolocation_state").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count("delivery_time_days").alias("delivered_orders"),
        _ratio(F.sum("delivery_time_days"), F.count("delivery_time_days")).alias("avg_delivery_days"),
        _ratio(F.sum("total_freight_value"), F.count(F.lit(1))).alias("avg_freight"))
        .orderBy(F.desc("total_orders"), "geolocation_state"))


def approx_buyers_by_state(gold: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Estimated distinct persons buying per customer state (HyperLogLog++, relative
    standard deviation `rsd`)."""
    return (_per_customer(gold).groupBy("geolocation_state")
            .agg(F.approx_count_distinct("customer_unique_id", rsd).cast("double")
                 .alias("approx_buyers"))
            .orderBy("geolocation_state"))


def late_delivery_reviews(gold: dict[str, DataFrame]) -> DataFrame:
    """Review scores by delivery status of the order: 'late' when delivered on a later
    day than estimated, 'on time' otherwise, 'not delivered' without a delivery.

    Only real scores (1 to 5) count, for orders with sales; the order's dates come
    from the sales fact, reduced to one row per order before the join."""
    per_order = gold["fact_sales"].groupBy("order_id").agg(
        F.max("order_delivered_time_key").alias("_delivered"),
        F.max("order_estimated_time_key").alias("_estimated"))
    status = (F.when(F.col("_delivered").isNull(), "not delivered")
              .when(F.col("_delivered") > F.col("_estimated"), "late").otherwise("on time"))
    reviews = gold["fact_order_reviews"].filter(F.col("review_score").between(1, 5)).select(
        "order_id", "review_score")
    return (reviews.join(per_order.select("order_id", status.alias("delivery_status")), "order_id")
            .groupBy("delivery_status")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 _ratio(F.sum("review_score"), F.count(F.lit(1))).alias("avg_score"),
                 _ratio(F.count_if(F.col("review_score") <= 2), F.count(F.lit(1)), 100.0)
                 .alias("low_score_percentage"))
            .orderBy("delivery_status"))


QUESTIONS = {
    "monthly_revenue": monthly_revenue,
    "customers_by_state": customers_by_state,
    "top_categories": top_categories,
    "payment_method_usage": payment_method_usage,
    "shipping_cost_by_state": shipping_cost_by_state,
    "lowest_rated_products": lowest_rated_products,
    "customer_loyalty": customer_loyalty,
    "revenue_concentration": revenue_concentration,
    "cancellations_by_payment": cancellations_by_payment,
    "orders_by_hour": orders_by_hour,
    "market_basket": market_basket,
    "risky_sellers": risky_sellers,
    "revenue_growth_mom": revenue_growth_mom,
    "top_customers": top_customers,
    "dead_inventory": dead_inventory,
    "average_ticket": average_ticket,
    "top_cities": top_cities,
    "freight_ratio": freight_ratio,
    "weekend_vs_weekday": weekend_vs_weekday,
    "city_pareto": city_pareto,
}

def seller_performance(gold: dict[str, DataFrame]) -> DataFrame:
    """The seller scorecard: per catalogue seller, items sold, revenue, distinct
    orders, the share of delivered items that arrived on a later day than
    estimated, and the mean real score (1 to 5) of reviews of the seller's
    orders, each review counted once per seller.

    Sales are reduced to one row per (seller, order) before reviews are joined,
    so a review is never multiplied by the items of its order."""
    sales = gold["fact_sales"]
    late = (F.col("order_delivered_time_key") > F.col("order_estimated_time_key")).cast("int")
    per_order = sales.groupBy("seller_key", "order_id").agg(
        F.count(F.lit(1)).alias("_items"), F.sum("price").alias("_revenue"),
        F.count("order_delivered_time_key").alias("_delivered"), F.sum(late).alias("_late"))
    scores = (gold["fact_order_reviews"].filter(F.col("review_score").between(1, 5))
              .groupBy("order_id").agg(F.sum("review_score").alias("_s"),
                                       F.count(F.lit(1)).alias("_c")))
    per_seller = (per_order.join(scores, "order_id", "left").groupBy("seller_key").agg(
        F.sum("_items").alias("items_sold"), F.sum("_revenue").alias("_revenue"),
        F.count(F.lit(1)).alias("orders"), F.sum("_delivered").alias("_delivered"),
        F.sum("_late").alias("_late"), F.sum("_s").alias("_s"), F.sum("_c").alias("_c")))
    sellers = gold["dim_seller"].select("seller_key", "seller_id")
    return (per_seller.join(sellers, "seller_key").select(
        "seller_id", F.col("items_sold").cast("long"),
        F.col("_revenue").cast("double").alias("revenue"), F.col("orders").cast("long"),
        _ratio(F.col("_late"), F.col("_delivered"), 100.0).alias("late_delivery_percentage"),
        _ratio(F.col("_s"), F.col("_c")).alias("avg_review_score"))
        .orderBy(F.desc("revenue"), "seller_id"))


def payment_installments_profile(silver_payments: DataFrame) -> DataFrame:
    """Payments, distinct orders, total and mean value per payment type and number
    of instalments, over the cleaned payments (negative values are missing and
    left out of the sums)."""
    typed = silver_payments.filter(F.col("payment_type").isNotNull())
    return (typed.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").cast("double").alias("total_value"),
        _ratio(F.sum("payment_value"), F.count("payment_value")).alias("avg_value"))
        .orderBy("payment_type", "payment_installments"))


def repeat_purchase_interval(gold: dict[str, DataFrame]) -> DataFrame:
    """Days between a person's consecutive purchases, per state of the later
    order's account: how many such intervals, their mean and exact median.

    Orders are the order headers whose account has a city and state; a person's
    orders are taken in (purchase time, order id) order. The previous order of a
    person comes from the distributed `previous_in_group`, so one person with a
    huge share of all orders is still spread over many tasks."""
    header = gold["fact_order_header"].select("order_id", "customer_key", "order_purchase_timestamp")
    cust = gold["dim_customer"].select("customer_key", "customer_unique_id", "geolocation_key")
    geo = gold["dim_geolocation"].select("geolocation_key", "geolocation_state")
    placed = (header.join(cust, "customer_key").join(geo, "geolocation_key")
              .select("customer_unique_id", "geolocation_state", "order_purchase_timestamp",
                      F.struct("order_purchase_timestamp", "order_id").alias("_seq")))
    linked = previous_in_group(placed, "customer_unique_id", "_seq", "order_purchase_timestamp")
    days = F.datediff(F.to_date("order_purchase_timestamp"),
                      F.to_date("previous_order_purchase_timestamp"))
    intervals = linked.filter(F.col("previous_order_purchase_timestamp").isNotNull()).select(
        "geolocation_state", days.alias("_days"))
    return (intervals.groupBy("geolocation_state").agg(
        F.count(F.lit(1)).alias("repeat_intervals"),
        _ratio(F.sum("_days"), F.count(F.lit(1))).alias("avg_days"),
        F.median("_days").cast("double").alias("median_days"))
        .orderBy("geolocation_state"))


# Further questions of the same warehouse, beyond the twenty.
EXTRA_QUESTIONS = {
    "late_delivery_reviews": late_delivery_reviews,
    "seller_performance": seller_performance,
    "repeat_purchase_interval": repeat_purchase_interval,
}

DASHBOARD_MEASURES = {
    "executive_kpis": executive_kpis,
    "sales_by_state": sales_by_state,
    "revenue_growth_yoy": revenue_growth_yoy,
    "revenue_mtd": revenue_mtd,
    "delivery_performance": delivery_performance,
}
