"""Campaign analytics: response counts, attributed revenue and segment targeting.

Campaigns are master data of fixed size and are broadcast; responses grow with the feeds and are
aggregated per campaign with partial aggregation, which absorbs campaigns that draw most responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from martgraph.functions.text import fold, squash
from martgraph.operators.versions import latest_by_key
from martgraph.plans.sales import current_orders, unique_lines
from martgraph.sources.tables import Feeds


def campaign_performance(responses: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign: responses, responders, clicks, purchases, responses inside its window and
    conversion (purchases per responder)."""
    r = responses.select("response_id", "campaign_id", "customer_id", "response_date",
                         "response_type").distinct().select(
        "campaign_id", "customer_id", "response_date", fold("response_type").alias("_type"))
    c = campaigns.select("campaign_id", "start_date", "end_date").dropDuplicates(["campaign_id"])
    j = r.join(F.broadcast(c), "campaign_id", "left")
    inside = ((F.col("response_date") >= F.col("start_date"))
              & ((F.col("response_date") <= F.col("end_date")) | F.col("end_date").isNull()))
    agg = j.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct("customer_id").alias("responders"),
        F.count_if(F.col("_type") == "clicked").alias("clicks"),
        F.count_if(F.col("_type") == "purchased").alias("purchases"),
        F.count_if(F.coalesce(inside, F.lit(False))).alias("in_window"))
    out = c.select("campaign_id").join(agg, "campaign_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "campaign_id",
        *[F.coalesce(F.col(k), zero).alias(k) for k in
          ("responses", "responders", "clicks", "purchases", "in_window")],
        F.when(F.coalesce(F.col("responders"), zero) > 0,
               F.col("purchases") / F.col("responders")).alias("conversion"))


def campaign_attributed_revenue(responses: DataFrame, orders: DataFrame, lines: DataFrame,
                                window_days: int = 30) -> DataFrame:
    """Orders placed by responders within ``window_days`` after a response to the campaign.

    Both sides are reduced before they meet: a customer's orders to one row per day, their responses to
    a campaign to the periods that these cover without a gap. A day lies in at most one period of a
    campaign, so no order counts twice, and a customer with many orders and responses adds few rows.
    The join never broadcasts a side, as responses grow with the feeds.
    """
    r = responses.select("campaign_id", "customer_id", "response_date").filter(
        F.col("response_date").isNotNull()).distinct()
    by_day = Window.partitionBy("campaign_id", "customer_id").orderBy("response_date")
    gap = F.datediff("response_date", F.lag("response_date").over(by_day)) > window_days
    periods = (r.withColumn("_gap", F.coalesce(gap, F.lit(True)).cast("int"))
               .withColumn("_period", F.sum("_gap").over(by_day))
               .groupBy("campaign_id", "customer_id", "_period")
               .agg(F.min("response_date").alias("_from"),
                    F.date_add(F.max("response_date"), window_days).alias("_to"))
               .withColumnRenamed("customer_id", "_customer"))
    o = current_orders(orders, ["customer_id", "order_date"]).filter(
        F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    value = (unique_lines(lines, ["order_id", "net_amount"]).groupBy("order_id")
             .agg(F.sum("net_amount").alias("_value")))
    days = (o.join(value.hint("merge"), "order_id", "left").groupBy("customer_id", "order_date")
            .agg(F.count(F.lit(1)).alias("_orders"), F.sum("_value").alias("_value")))
    inside = F.col("order_date").between(F.col("_from"), F.col("_to"))
    hits = days.join(periods.hint("merge"), (F.col("customer_id") == F.col("_customer")) & inside)
    return (hits.groupBy("campaign_id", "customer_id")
                .agg(F.sum("_orders").alias("_orders"), F.sum("_value").alias("_value"))
                .groupBy("campaign_id")
                .agg(F.sum("_orders").alias("attributed_orders"),
                     F.count(F.lit(1)).alias("attributed_customers"),
                     F.sum("_value").cast("decimal(20,2)").alias("attributed_revenue")))


def campaign_segment_targeting(responses: DataFrame, campaigns: DataFrame,
                               customers: DataFrame) -> DataFrame:
    """Per campaign with responses: responders, those in its target segment, those of unknown
    segment, and the on-target share. Segments compare without case, spaces or hyphens."""
    pairs = responses.select("campaign_id", "customer_id").distinct()
    seg = (latest_by_key(customers.select("customer_id", "segment", "updated_at"), "customer_id")
           .select("customer_id", squash("segment").alias("_seg")))
    target = (campaigns.select("campaign_id", squash("target_segment").alias("_target"))
                       .dropDuplicates(["campaign_id"]))
    j = (pairs.join(seg, "customer_id", "left")
              .join(F.broadcast(target), "campaign_id", "left"))
    agg = j.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("responders"),
        F.count_if(F.coalesce(F.col("_seg") == F.col("_target"), F.lit(False))).alias("on_target"),
        F.count_if(F.col("_seg").isNull()).alias("unknown"))
    return agg.withColumn("on_target_share", F.col("on_target") / F.col("responders"))


# ----------------------------------------------------------------------------- jobs over a folder

def campaign_performance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Feeds(spark, base_dir)
    return campaign_performance(f.campaign_responses, f.campaigns)


def campaign_attributed_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Feeds(spark, base_dir)
    return campaign_attributed_revenue(f.campaign_responses, f.customer_orders, f.order_lines, 30)


def campaign_segment_targeting_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Feeds(spark, base_dir)
    return campaign_segment_targeting(f.campaign_responses, f.campaigns, f.customers)


# ----------------------------------------------------------------------------- reference SQL

_ORDERS = """(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
    PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM customer_orders) WHERE rn = 1)"""
_FOLD = "lower(trim(regexp_replace({0}, '\\s+', ' ', 'g')))"
_SQUASH = "lower(regexp_replace({0}, '[\\s\\-]+', '', 'g'))"

CAMPAIGN_PERFORMANCE_SQL = f"""
WITH r AS (SELECT DISTINCT ON (response_id) * FROM campaign_responses),
a AS (SELECT r.campaign_id, count(*) AS responses, count(DISTINCT r.customer_id) AS responders,
             count(*) FILTER (WHERE {_FOLD.format('r.response_type')} = 'clicked') AS clicks,
             count(*) FILTER (WHERE {_FOLD.format('r.response_type')} = 'purchased') AS purchases,
             count(*) FILTER (WHERE r.response_date >= c.start_date
                              AND (r.response_date <= c.end_date OR c.end_date IS NULL))
               AS in_window
      FROM r LEFT JOIN campaigns c ON r.campaign_id = c.campaign_id GROUP BY r.campaign_id)
SELECT c.campaign_id, coalesce(responses, 0) AS responses, coalesce(responders, 0) AS responders,
       coalesce(clicks, 0) AS clicks, coalesce(purchases, 0) AS purchases,
       coalesce(in_window, 0) AS in_window,
       CASE WHEN coalesce(responders, 0) > 0 THEN purchases / responders END AS conversion
FROM campaigns c LEFT JOIN a ON a.campaign_id = c.campaign_id
"""

CAMPAIGN_ATTRIBUTED_REVENUE_SQL = f"""
WITH r AS (SELECT DISTINCT campaign_id, customer_id, response_date FROM campaign_responses
           WHERE response_date IS NOT NULL),
o AS (SELECT * FROM {_ORDERS} WHERE order_date IS NOT NULL),
hits AS (SELECT DISTINCT r.campaign_id, o.order_id, o.customer_id FROM o JOIN r
           ON o.customer_id = r.customer_id AND o.order_date >= r.response_date
          AND o.order_date <= r.response_date + INTERVAL 30 DAY),
v AS (SELECT order_id, sum(net_amount) AS value FROM
        (SELECT DISTINCT order_line_id, order_id, net_amount FROM order_lines) GROUP BY 1)
SELECT campaign_id, count(*) AS attributed_orders,
       count(DISTINCT customer_id) AS attributed_customers,
       CAST(sum(value) AS DECIMAL(20,2)) AS attributed_revenue
FROM hits LEFT JOIN v USING (order_id) GROUP BY campaign_id
"""

CAMPAIGN_SEGMENT_TARGETING_SQL = f"""
WITH p AS (SELECT DISTINCT campaign_id, customer_id FROM campaign_responses),
cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
    PARTITION BY customer_id ORDER BY updated_at DESC) AS rn FROM customers) WHERE rn = 1),
j AS (SELECT p.campaign_id, {_SQUASH.format('cur.segment')} AS seg,
             {_SQUASH.format('c.target_segment')} AS tgt
      FROM p LEFT JOIN cur ON p.customer_id = cur.customer_id
             LEFT JOIN campaigns c ON p.campaign_id = c.campaign_id)
SELECT campaign_id, count(*) AS responders,
       count(*) FILTER (WHERE seg = tgt) AS on_target,
       count(*) FILTER (WHERE seg IS NULL) AS unknown,
       count(*) FILTER (WHERE seg = tgt) / count(*) AS on_target_share
FROM j GROUP BY campaign_id
"""
