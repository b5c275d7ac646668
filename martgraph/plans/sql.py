"""Run a caller's SQL over the mart with named parameters.

The feeds are registered as temporary views under their own names, together with the current
versions of the versioned feeds (``current_<feed>``) and the three relationship tables, and the
statement runs through ``spark.sql`` with ``:name`` parameter markers bound from ``params`` -- values
are never pasted into the text. The result is a lazy DataFrame: nothing is fetched to the driver.
"""

from __future__ import annotations

import datetime as dt
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from martgraph.operators.versions import latest_by_key
from martgraph.plans.sales import customer_product, product_competitor, product_region
from martgraph.sources.schemas import FEED_COLUMNS, VERSIONED_FEEDS, key_column
from martgraph.sources.tables import Feeds


def register_mart_views(spark: SparkSession, base_dir: str) -> list[str]:
    """Register every feed, its current version and the relationship tables as temp views."""
    feeds = Feeds(spark, base_dir)
    names = []
    for name in FEED_COLUMNS:
        df = feeds.table(name)
        df.createOrReplaceTempView(name)
        names.append(name)
        if name in VERSIONED_FEEDS:
            latest_by_key(df, key_column(name)).createOrReplaceTempView(f"current_{name}")
            names.append(f"current_{name}")
    customer_product(feeds.customer_orders, feeds.order_lines).createOrReplaceTempView(
        "customer_product")
    product_region(feeds.customer_orders, feeds.order_lines).createOrReplaceTempView(
        "product_region")
    product_competitor(feeds.products, feeds.competitors, seed=0).createOrReplaceTempView(
        "product_competitor")
    return names + ["customer_product", "product_region", "product_competitor"]


def sql_query(spark: SparkSession, base_dir: str, query: str,
              params: dict[str, Any] | None = None) -> DataFrame:
    """Run ``query`` over the mart registered from ``base_dir`` with named ``params``."""
    register_mart_views(spark, base_dir)
    return spark.sql(query, args=params or {})


# A representative caller query: revenue and orders per region since a date, with the region's
# name, for the regions above a minimum revenue.
EXAMPLE_QUERY = """
SELECT o.region_id, r.region_name, count(DISTINCT o.order_id) AS orders,
       sum(l.net_amount) AS revenue
FROM current_customer_orders o
JOIN (SELECT DISTINCT order_line_id, order_id, net_amount FROM order_lines) l
  ON l.order_id = o.order_id
LEFT JOIN regions r ON r.region_id = o.region_id
WHERE o.order_date >= :since
GROUP BY o.region_id, r.region_name
HAVING sum(l.net_amount) >= :min_revenue
"""
EXAMPLE_PARAMS = {"since": dt.date(2025, 1, 1), "min_revenue": 0}


def sql_query_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sql_query(spark, base_dir, EXAMPLE_QUERY, EXAMPLE_PARAMS)


SQL_QUERY_SQL = """
WITH o AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id
             ORDER BY updated_at DESC) AS rn FROM customer_orders) WHERE rn = 1)
SELECT o.region_id, r.region_name, count(DISTINCT o.order_id) AS orders,
       sum(l.net_amount) AS revenue
FROM o JOIN (SELECT DISTINCT order_line_id, order_id, net_amount FROM order_lines) l
  ON l.order_id = o.order_id
LEFT JOIN regions r ON r.region_id = o.region_id
WHERE o.order_date >= DATE '2025-01-01'
GROUP BY o.region_id, r.region_name
HAVING sum(l.net_amount) >= 0
"""
