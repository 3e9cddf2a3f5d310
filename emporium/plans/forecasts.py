"""Forecasts from past orders: which deliveries will be reviewed poorly, and how much each category will sell."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.dates import midnights_crossed
from emporium.plans.gold import one_order_per_id

HORIZON_WEEKS = 4     # weeks forecast ahead, and past weeks forecast again for comparison
AVERAGED_WEEKS = 8    # weeks whose mean is the forecast
PRIOR_ORDERS = 20     # average orders added to each trait's own, so that rare traits say little


def _log_odds(poor: Column, other: Column, all_poor: Column, all_other: Column) -> Column:
    """How much a trait with these reviewed orders speaks for a poor review; 0 if it is like the average."""
    share = all_poor / (all_poor + all_other)
    return F.log((poor + PRIOR_ORDERS * share) / (other + PRIOR_ORDERS * (1 - share)) * all_other / all_poor)


def poor_review_risk(orders: DataFrame, items: DataFrame, reviews: DataFrame,
                     keep: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """The risk, from 0 to 1, that an order delivered since the cutoff gets a score of 1 or 2.

    The cutoff is the start of the second month before that of the latest purchase. Orders delivered and reviewed before
    it are counted by trait: days late, days under way, number of items, and seller. An order's risk adds up what its
    traits say (naive Bayes), with the least trusted of its sellers. All of this follows from whole counts, so equal
    input gives equal risks. Where the reviewed orders are all poor or all good, or there are none, every
    order has the same risk. `keep` stores the orders' traits and the sellers' records, which are read twice or joined."""
    late = midnights_crossed("order_estimated_delivery_date", "order_delivered_customer_date")
    under_way = midnights_crossed("order_purchase_timestamp", "order_delivered_customer_date")
    within = lambda c, low, high: F.coalesce(F.greatest(F.lit(low), F.least(F.lit(high), c)).cast("string"), F.lit("?"))
    cutoff = orders.agg(F.add_months(F.trunc(F.max("order_purchase_timestamp"), "month"), -2).alias("cutoff"))
    sold = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_items"), F.collect_set("seller_id").alias("sellers"))
    scores = (reviews.filter("review_score is not null").crossJoin(F.broadcast(cutoff))
              .filter("review_creation_date < cutoff").groupBy("order_id").agg(F.min("review_score").alias("score")))
    delivered = one_order_per_id(orders).filter("order_delivered_customer_date is not null").crossJoin(F.broadcast(cutoff))
    traits = keep("order_traits", delivered.join(sold, "order_id", "left").join(scores, "order_id", "left").select(
        "order_id", "sellers", (F.col("order_delivered_customer_date") >= F.col("cutoff")).alias("is_new"),
        F.col("score").isin(1, 2).alias("poor"),
        F.array(F.concat(F.lit("late "), within(late, -10, 15)), F.concat(F.lit("days "), within(under_way, 0, 60)),
                F.concat(F.lit("items "), within(F.col("n_items"), 0, 5))).alias("traits")))

    known, new = traits.filter("not is_new and poor is not null"), traits.filter("is_new")
    poor, other = F.count_if("poor"), F.count_if(~F.col("poor"))
    totals = known.agg(poor.alias("all_poor"), other.alias("all_other"))

    def weighed(name: str) -> DataFrame:
        return (known.select("poor", F.explode(name).alias("trait")).groupBy("trait")
                .agg(poor.alias("p"), other.alias("o")).crossJoin(F.broadcast(totals))
                .filter("all_poor > 0 and all_other > 0")
                .select("trait", _log_odds(F.col("p"), F.col("o"), F.col("all_poor"), F.col("all_other")).alias("weight")))

    # At most some hundred traits besides the sellers: one row with a map of them all.
    weights = weighed("traits").agg(F.map_from_entries(F.collect_list(F.struct("trait", "weight"))).alias("weights"))
    records = keep("seller_records", weighed("sellers").withColumnRenamed("trait", "seller"))
    sellers = (new.select("order_id", F.explode("sellers").alias("seller")).join(records, "seller")
               .groupBy("order_id").agg(F.max("weight").alias("seller_weight")))
    said = F.aggregate("traits", F.lit(0.0), lambda total, t: total + F.coalesce(F.col("weights")[t], F.lit(0.0)))
    prior = F.when((F.col("all_poor") > 0) & (F.col("all_other") > 0),
                   F.log(F.col("all_poor") / F.col("all_other")) + said + F.coalesce("seller_weight", F.lit(0.0)))
    constant = F.when(F.col("all_poor") > 0, 1.0).otherwise(0.0)
    return (new.join(sellers, "order_id", "left").crossJoin(F.broadcast(weights)).crossJoin(F.broadcast(totals))
            .select("order_id", F.coalesce(1 / (1 + F.exp(-prior)), constant).alias("risk")))


def demand_forecast(gold: dict[str, DataFrame]) -> DataFrame:
    """Items sold and forecast per category, for the last four full weeks and the next four.

    The forecast is the category's mean over the eight weeks before the forecast was made: before the last four weeks for
    those, so that its error can be seen, and after them for the next four. Weeks without a sale count as 0. Sales are
    added up per product and day, then per category and week, before anything else is done."""
    products = gold["dim_product"].filter("product_id != 'UNKNOWN'").select("product_key", "product_category_name")
    day = F.to_date(F.col("order_purchase_time_key").cast("string"), "yyyyMMdd")
    weekly = (gold["fact_sales"].groupBy("product_key", "order_purchase_time_key").agg(F.count(F.lit(1)).alias("items"))
              .join(products, "product_key")
              .groupBy("product_category_name", F.trunc(day, "week").alias("week"))
              .agg(F.sum("items").alias("items"), F.max(day).alias("last_day")))
    # The last week that ended by the latest sale: its own, if that was a Sunday.
    last = F.date_sub(F.trunc(F.date_add(F.max("last_day"), 1), "week"), 7)
    numbered = weekly.crossJoin(F.broadcast(weekly.agg(last.alias("last_week")))).withColumn(
        "n", (F.date_diff("week", "last_week") / 7).cast("int")).filter("n <= 0")

    def mean_until(n: int) -> Column:
        recent = F.col("n").between(n - AVERAGED_WEEKS + 1, n)
        return F.coalesce(F.sum(F.when(recent, F.col("items"))), F.lit(0)) / AVERAGED_WEEKS

    categories = numbered.groupBy("product_category_name", "last_week").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("n") > -HORIZON_WEEKS, F.struct("n", "items")))).alias("sold"),
        mean_until(-HORIZON_WEEKS).alias("earlier"), mean_until(0).alias("latest"))
    weeks = categories.withColumn("n", F.explode(F.sequence(F.lit(1 - HORIZON_WEEKS), F.lit(HORIZON_WEEKS))))
    return weeks.select(
        "product_category_name", F.expr("date_add(last_week, 7 * n)").alias("week_start"),
        F.when(F.col("n") <= 0, F.coalesce(F.col("sold")[F.col("n")], F.lit(0))).alias("actual_items"),
        F.when(F.col("n") <= 0, F.col("earlier")).otherwise(F.col("latest")).cast("double").alias("forecast_items")
    ).orderBy("product_category_name", "week_start")
