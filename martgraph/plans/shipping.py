"""Shipping analytics: lead times, per-order fulfilment state and delivery-day quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from martgraph.functions.text import fold
from martgraph.operators.versions import latest_by_key
from martgraph.plans.sales import current_orders
from martgraph.sources.tables import Feeds

# Relative accuracy of percentile_approx: rank error at most 1/ACCURACY of the group's rows.
QUANTILE_ACCURACY = 10_000


def delivered_shipments(shipments: DataFrame) -> DataFrame:
    """Current shipments whose status is delivered, with both dates, normalised carrier and days."""
    cur = latest_by_key(shipments.select("shipment_id", "ship_date", "delivery_date", "status",
                                         "carrier", "updated_at"), "shipment_id")
    return (cur.filter((fold("status") == "delivered") & F.col("ship_date").isNotNull()
                       & F.col("delivery_date").isNotNull())
               .select("shipment_id", "ship_date",
                       F.coalesce(fold("carrier"), F.lit("unknown")).alias("carrier"),
                       F.datediff("delivery_date", "ship_date").alias("days")))


def shipment_lead_times(shipments: DataFrame) -> DataFrame:
    """Days from dispatch to delivery per carrier and month of dispatch."""
    d = delivered_shipments(shipments)
    return (d.groupBy("carrier", F.trunc("ship_date", "month").alias("month"))
             .agg(F.count(F.lit(1)).alias("shipments"), F.min("days").alias("min_days"),
                  F.max("days").alias("max_days"), F.avg("days").alias("avg_days")))


def order_fulfillment_status(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per current order: shipments, delivered shipments, state and days to final delivery."""
    s = latest_by_key(shipments.select("shipment_id", "order_id", "delivery_date", "status",
                                       "updated_at"), "shipment_id")
    delivered = fold("status") == "delivered"
    per_order = s.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.coalesce(delivered, F.lit(False))).alias("delivered_shipments"),
        F.max(F.when(delivered, F.col("delivery_date"))).alias("_last_delivery"))
    o = current_orders(orders, ["order_date"])
    j = o.join(per_order, "order_id", "left")
    n = F.coalesce("shipments", F.lit(0)).cast("bigint")
    nd = F.coalesce("delivered_shipments", F.lit(0)).cast("bigint")
    state = F.when(n == 0, "unshipped").when(nd == n, "delivered").otherwise("in_transit")
    return j.select("order_id", n.alias("shipments"), nd.alias("delivered_shipments"),
                    state.alias("state"),
                    F.when(state == "delivered", F.datediff("_last_delivery", "order_date"))
                     .cast("int").alias("days_to_delivery"))


def approx_delivery_quantiles(shipments: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per carrier (exact counts)."""
    d = delivered_shipments(shipments)
    q = F.percentile_approx("days", [0.5, 0.9], QUANTILE_ACCURACY)
    return (d.groupBy("carrier").agg(F.count(F.lit(1)).alias("shipments"), q.alias("_q"))
             .select("carrier", "shipments", F.col("_q")[0].cast("int").alias("p50_days"),
                     F.col("_q")[1].cast("int").alias("p90_days")))


# ----------------------------------------------------------------------------- jobs over a folder

def shipment_lead_times_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return shipment_lead_times(Feeds(spark, base_dir).shipments)


def order_fulfillment_status_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Feeds(spark, base_dir)
    return order_fulfillment_status(f.customer_orders, f.shipments)


def approx_delivery_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_delivery_quantiles(Feeds(spark, base_dir).shipments)


# ----------------------------------------------------------------------------- reference SQL

_FOLD = "lower(trim(regexp_replace({0}, '\\s+', ' ', 'g')))"
_SHIP = """(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
    PARTITION BY shipment_id ORDER BY updated_at DESC) AS rn FROM shipments) WHERE rn = 1)"""
_ORDERS = """(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
    PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM customer_orders) WHERE rn = 1)"""

SHIPMENT_LEAD_TIMES_SQL = f"""
WITH d AS (SELECT coalesce({_FOLD.format('carrier')}, 'unknown') AS carrier,
                  CAST(date_trunc('month', ship_date) AS DATE) AS month,
                  CAST(delivery_date - ship_date AS INT) AS days
           FROM {_SHIP} WHERE {_FOLD.format('status')} = 'delivered'
             AND ship_date IS NOT NULL AND delivery_date IS NOT NULL)
SELECT carrier, month, count(*) AS shipments, min(days) AS min_days, max(days) AS max_days,
       avg(days) AS avg_days
FROM d GROUP BY carrier, month
"""

ORDER_FULFILLMENT_STATUS_SQL = f"""
WITH s AS (SELECT order_id, count(*) AS n,
                  count(*) FILTER (WHERE {_FOLD.format('status')} = 'delivered') AS nd,
                  max(delivery_date) FILTER (WHERE {_FOLD.format('status')} = 'delivered') AS last_d
           FROM {_SHIP} GROUP BY order_id),
j AS (SELECT o.order_id, o.order_date, coalesce(s.n, 0) AS shipments,
             coalesce(s.nd, 0) AS delivered_shipments, s.last_d
      FROM {_ORDERS} o LEFT JOIN s ON s.order_id = o.order_id)
SELECT order_id, shipments, delivered_shipments,
       CASE WHEN shipments = 0 THEN 'unshipped' WHEN delivered_shipments = shipments
            THEN 'delivered' ELSE 'in_transit' END AS state,
       CASE WHEN shipments > 0 AND delivered_shipments = shipments
            THEN CAST(last_d - order_date AS INT) END AS days_to_delivery
FROM j
"""
