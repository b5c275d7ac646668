"""Expected revenue of each customer over the coming year.

The revenue of all customers together is carried on by the growth that the last full year showed. Customers
share it by how often they ordered and how much they spent in their whole history. The balance between the two
is learned in the last year before the forecast, from what was known at its start.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from martgraph.operators.versions import latest_by_key, one_per_key
from martgraph.sources.tables import Feeds

AS_OF = dt.date(2025, 1, 1)
#: Tried weights of spending against the number of orders.
SPENDING_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)


def _years_before(day: dt.date, years: int) -> dt.date:
    """The same day earlier; 28 February for a leap day."""
    return day.replace(year=day.year - years, day=28 if (day.month, day.day) == (2, 29) else day.day)


def dated_purchases(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """(customer_id, order_date, revenue) of each order's current version, if it has a date."""
    revenue = (one_per_key(lines.select("order_line_id", "order_id", "net_amount"), "order_line_id")
               .groupBy("order_id").agg(F.sum("net_amount").cast("double").alias("revenue")))
    return (latest_by_key(orders.select("order_id", "customer_id", "order_date", "updated_at"), "order_id")
            .filter("order_date is not null").join(revenue, "order_id", "left")
            .select("customer_id", "order_date", F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


def _histories(purchases: DataFrame, day: dt.date) -> DataFrame:
    """What is known of each customer before ``day``, and the revenue of the year that follows."""
    known = F.col("order_date") < F.lit(day)
    next_year = _years_before(day, -1)
    return (purchases.filter(F.col("order_date") < F.lit(next_year)).groupBy("customer_id")
            .agg(F.count_if(known).alias("orders"), F.sum(F.when(known, F.col("revenue"))).alias("spent"),
                 F.sum(F.when(known & (F.col("order_date") >= F.lit(_years_before(day, 1))), F.col("revenue"))
                       .otherwise(0.0)).alias("last_year"),
                 F.sum(F.when(~known, F.col("revenue")).otherwise(0.0)).alias("next_year"))
            .filter("orders > 0"))


def _shared(total: float, sums, weight: float) -> Column:
    """A customer's part of ``total``; refunds above the amounts spent count as no spending."""
    by_orders = F.col("orders") / F.lit(float(sums.orders or 1))
    by_spending = F.greatest(F.col("spent"), F.lit(0.0)) / F.lit(float(sums.spent or 1))
    return F.lit(max(total, 0.0)) * (weight * by_spending + (1 - weight) * by_orders)


def _sums(histories: DataFrame):
    return histories.agg(F.sum("orders").alias("orders"), F.sum(F.greatest("spent", F.lit(0.0))).alias("spent"),
                         F.sum("last_year").alias("last_year"), F.sum("next_year").alias("next_year")).first()


def customer_lifetime_value(orders: DataFrame, lines: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """(customer_id, expected_revenue) for the year from ``as_of``, for every customer with an earlier order.

    Only orders dated before ``as_of`` are used. Without a year to learn from, revenue is expected to stay the
    same and to follow the number of orders.
    """
    purchases = dated_purchases(orders, lines).filter(F.col("order_date") < F.lit(as_of)).cache()
    growth, weight = 1.0, 0.0
    past = _histories(purchases, _years_before(as_of, 1))
    sums = _sums(past)
    if sums.last_year and sums.last_year > 0 and sums.next_year > 0:
        growth = sums.next_year / sums.last_year
        missed = past.agg(*(F.avg(F.abs(F.col("next_year") - _shared(sums.next_year, sums, w))) for w in SPENDING_WEIGHTS))
        weight = min(zip(missed.first(), SPENDING_WEIGHTS))[1]
    now = _histories(purchases, as_of)
    sums = _sums(now)
    return now.select("customer_id", _shared(growth * (sums.last_year or 0.0), sums, weight).alias("expected_revenue"))


# ----------------------------------------------------------------------------- jobs over a folder

def customer_lifetime_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    feeds = Feeds(spark, base_dir)
    return customer_lifetime_value(feeds.customer_orders, feeds.order_lines)
