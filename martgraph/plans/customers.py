"""Customer analytics: recency/frequency/monetary scores, cohorts, region mismatches and
one retrieval-ready profile row per customer.

Per-customer measures are always aggregated before they meet the customer table, so the hot
customers (a few place several percent of all orders) are pre-combined in every task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from martgraph.functions.dates import before_end_of_day
from martgraph.operators.ranking import global_rank, ntile_of_position
from martgraph.operators.versions import latest_by_key
from martgraph.plans.sales import current_orders, unique_lines
from martgraph.sources.tables import Feeds

DEFAULT_AS_OF = dt.date(2026, 1, 1)


def rfm_measures(orders: DataFrame, lines: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per customer with a dated order: recency_days, frequency (distinct orders) and monetary
    (sum of their lines' net amounts, 0.00 without lines)."""
    o = current_orders(orders, ["customer_id", "order_date"]).filter(F.col("order_date").isNotNull())
    per_order = (unique_lines(lines, ["order_id", "net_amount"]).groupBy("order_id")
                 .agg(F.sum("net_amount").alias("_value")))
    j = o.join(per_order, "order_id", "left")
    return (j.groupBy("customer_id")
             .agg(F.datediff(F.lit(as_of), F.max("order_date")).cast("int").alias("recency_days"),
                  F.count(F.lit(1)).alias("frequency"),
                  F.coalesce(F.sum("_value"), F.lit(0)).cast("decimal(20,2)").alias("monetary")))


def customer_rfm(orders: DataFrame, lines: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """RFM measures with quintile scores 1..5 (5 best); equal measures share the lowest score
    their positions give. Ranks are computed by range partitioning, never in one task."""
    m = rfm_measures(orders, lines, as_of).cache()
    total = m.count()
    scored = m
    for measure, order, score in (("recency_days", F.col("recency_days").desc(), "r_score"),
                                  ("frequency", F.col("frequency").asc(), "f_score"),
                                  ("monetary", F.col("monetary").asc(), "m_score")):
        scored = global_rank(scored, order, name="_pos")
        scored = scored.withColumn(score, ntile_of_position(F.col("_pos") - 1, F.lit(total), 5)) \
                       .drop("_pos")
    return scored.select("customer_id", "recency_days", "frequency", "monetary", "r_score",
                         "f_score", "m_score")


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers of each first-order month active again 0, 1, 2, ... calendar months later."""
    o = current_orders(orders, ["customer_id", "order_date"]).filter(F.col("order_date").isNotNull())
    active = o.select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    j = active.join(first, "customer_id")
    since = (F.year("month") * 12 + F.month("month")
             - F.year("cohort_month") * 12 - F.month("cohort_month")).cast("int")
    counts = (j.groupBy("cohort_month", since.alias("months_since"))
               .agg(F.count(F.lit(1)).alias("active_customers")))
    return (counts.join(sizes, "cohort_month")
                  .select("cohort_month", "months_since", "cohort_size", "active_customers",
                          (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def customer_region_mismatch(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Dated orders booked outside the customer's home region at order time.

    The home region is that of the customer version with the greatest ``updated_at`` on or before
    the end of the order date, else the customer's earliest version: a point-in-time join.
    """
    o = current_orders(orders, ["customer_id", "order_date", "region_id"]) \
        .filter(F.col("order_date").isNotNull())
    v = customers.select(F.col("customer_id").alias("_cid"), F.col("region_id").alias("home_region"),
                         F.col("updated_at").alias("_v_ts"))
    j = o.join(v, o["customer_id"] == v["_cid"], "inner")
    fits = before_end_of_day("_v_ts", "order_date")
    ts = F.unix_micros("_v_ts")
    pick = Window.partitionBy("order_id").orderBy(F.when(fits, 0).otherwise(1),
                                                  F.when(fits, -ts).otherwise(ts))
    chosen = j.withColumn("_k", F.row_number().over(pick)).filter("_k = 1")
    return (chosen.filter(F.col("region_id") != F.col("home_region"))
                  .select("order_id", "customer_id", F.col("region_id").alias("order_region"),
                          "home_region"))


def customer_profile(customers: DataFrame, orders: DataFrame, lines: DataFrame,
                     returns: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per customer: current attributes, orders, revenue, first and last order, returns,
    campaign responses and the product on most of their lines (ties to the smallest id)."""
    cur = latest_by_key(customers, "customer_id").select("customer_id", "customer_name",
                                                         "segment", "region_id")
    o = current_orders(orders, ["customer_id", "order_date"])
    order_stats = (o.groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("orders"),
                         F.min("order_date").alias("first_order"),
                         F.max("order_date").alias("last_order")))
    l = unique_lines(lines, ["order_id", "product_id", "net_amount"]) \
        .join(o.select("order_id", "customer_id"), "order_id")
    revenue = l.groupBy("customer_id").agg(F.sum("net_amount").alias("_revenue"))
    per_product = l.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("_n"))
    best = Window.partitionBy("customer_id").orderBy(F.col("_n").desc(), F.col("product_id"))
    top = (per_product.withColumn("_k", F.row_number().over(best)).filter("_k = 1")
                      .select("customer_id", F.col("product_id").alias("top_product")))
    ret = (returns.select("return_id", "order_line_id").distinct()
                  .join(l.select("order_line_id", "customer_id"), "order_line_id")
                  .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_returns")))
    resp = (responses.select("response_id", "customer_id").distinct().groupBy("customer_id")
                     .agg(F.count(F.lit(1)).alias("_responses")))
    j = (cur.join(order_stats, "customer_id", "left").join(revenue, "customer_id", "left")
            .join(ret, "customer_id", "left").join(resp, "customer_id", "left")
            .join(top, "customer_id", "left"))
    return j.select(
        "customer_id", "customer_name", "segment", "region_id",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("_revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        "first_order", "last_order",
        F.coalesce("_returns", F.lit(0)).cast("bigint").alias("returns"),
        F.coalesce("_responses", F.lit(0)).cast("bigint").alias("responses"),
        "top_product")


# ----------------------------------------------------------------------------- jobs over a folder

def customer_rfm_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Feeds(spark, base_dir)
    return customer_rfm(f.customer_orders, f.order_lines)


def customer_cohort_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_cohort_retention(Feeds(spark, base_dir).customer_orders)


def customer_region_mismatch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Feeds(spark, base_dir)
    return customer_region_mismatch(f.customer_orders, f.customers)


def customer_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Feeds(spark, base_dir)
    return customer_profile(f.customers, f.customer_orders, f.order_lines, f.order_returns,
                            f.campaign_responses)


# ----------------------------------------------------------------------------- reference SQL

_CURRENT = """(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
    PARTITION BY {key} ORDER BY updated_at DESC) AS rn FROM {table}) WHERE rn = 1)"""
_ORDERS = _CURRENT.format(key="order_id", table="customer_orders")
_CUSTOMERS = _CURRENT.format(key="customer_id", table="customers")


def _ntile_sql(pos: str, n: str = "n") -> str:
    q, r = f"({n} // 5)", f"({n} % 5)"
    return (f"CAST(CASE WHEN {pos} < {r} * ({q} + 1) THEN {pos} // ({q} + 1) + 1 "
            f"ELSE ({pos} - {r} * ({q} + 1)) // greatest({q}, 1) + {r} + 1 END AS INT)")


CUSTOMER_RFM_SQL = f"""
WITH o AS (SELECT * FROM {_ORDERS} WHERE order_date IS NOT NULL),
v AS (SELECT order_id, sum(net_amount) AS value FROM (
        SELECT DISTINCT order_line_id, order_id, net_amount FROM order_lines) GROUP BY order_id),
m AS (SELECT customer_id, CAST(DATE '2026-01-01' - max(order_date) AS INT) AS recency_days,
             count(*) AS frequency, CAST(coalesce(sum(value), 0) AS DECIMAL(20,2)) AS monetary
      FROM o LEFT JOIN v USING (order_id) GROUP BY customer_id),
r AS (SELECT *, count(*) OVER () AS n,
             rank() OVER (ORDER BY recency_days DESC) - 1 AS rp,
             rank() OVER (ORDER BY frequency) - 1 AS fp,
             rank() OVER (ORDER BY monetary) - 1 AS mp FROM m)
SELECT customer_id, recency_days, frequency, monetary, {_ntile_sql('rp')} AS r_score,
       {_ntile_sql('fp')} AS f_score, {_ntile_sql('mp')} AS m_score
FROM r
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
           FROM {_ORDERS} WHERE order_date IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month),
c AS (SELECT f.cohort_month,
             CAST(date_diff('month', f.cohort_month, a.month) AS INT) AS months_since,
             count(*) AS active_customers
      FROM a JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT c.cohort_month, months_since, cohort_size, active_customers,
       active_customers / cohort_size AS retention
FROM c JOIN s USING (cohort_month)
"""

CUSTOMER_REGION_MISMATCH_SQL = f"""
WITH o AS (SELECT * FROM {_ORDERS} WHERE order_date IS NOT NULL),
c AS (SELECT o.order_id, o.customer_id, o.region_id AS order_region, v.region_id AS home_region,
             row_number() OVER (PARTITION BY o.order_id ORDER BY
               CASE WHEN v.updated_at < o.order_date::TIMESTAMP + INTERVAL 1 DAY THEN 0 ELSE 1 END,
               CASE WHEN v.updated_at < o.order_date::TIMESTAMP + INTERVAL 1 DAY
                    THEN -epoch_us(v.updated_at) ELSE epoch_us(v.updated_at) END) AS k
      FROM o JOIN customers v ON v.customer_id = o.customer_id)
SELECT order_id, customer_id, order_region, home_region FROM c
WHERE k = 1 AND order_region <> home_region
"""

CUSTOMER_PROFILE_SQL = f"""
WITH cur AS {_CUSTOMERS},
o AS {_ORDERS},
l AS (SELECT DISTINCT x.order_line_id, x.order_id, x.product_id, x.net_amount, o.customer_id
      FROM order_lines x JOIN o ON x.order_id = o.order_id),
os AS (SELECT customer_id, count(*) AS orders, min(order_date) AS first_order,
              max(order_date) AS last_order FROM o GROUP BY customer_id),
rev AS (SELECT customer_id, sum(net_amount) AS revenue FROM l GROUP BY customer_id),
pp AS (SELECT customer_id, product_id, count(*) AS n FROM l GROUP BY 1, 2),
top AS (SELECT customer_id, product_id AS top_product FROM (
          SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, product_id) AS k
          FROM pp) WHERE k = 1),
ret AS (SELECT l.customer_id, count(*) AS returns FROM
          (SELECT DISTINCT return_id, order_line_id FROM order_returns) r
          JOIN l ON r.order_line_id = l.order_line_id GROUP BY 1),
resp AS (SELECT customer_id, count(DISTINCT response_id) AS responses
         FROM campaign_responses GROUP BY 1)
SELECT cur.customer_id, cur.customer_name, cur.segment, cur.region_id,
       coalesce(os.orders, 0) AS orders, CAST(coalesce(rev.revenue, 0) AS DECIMAL(20,2)) AS revenue,
       os.first_order, os.last_order, coalesce(ret.returns, 0) AS returns,
       coalesce(resp.responses, 0) AS responses, top.top_product
FROM cur LEFT JOIN os USING (customer_id) LEFT JOIN rev USING (customer_id)
     LEFT JOIN ret USING (customer_id) LEFT JOIN resp USING (customer_id)
     LEFT JOIN top USING (customer_id)
"""
