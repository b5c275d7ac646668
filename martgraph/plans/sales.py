"""Sales facts and the reports built on them.

*Sales* are order lines (one row per ``order_line_id``) joined exactly on ``order_id`` to the current
version of each order. The three relationship tables of the mart -- customer to product, product to
region and product to competitor -- and the revenue reports all start from there.

Scale notes: current versions are picked with a window whose partial group limit runs before the
shuffle; lines are projected to the few columns a report needs before deduplication; every
aggregation is partial (map-side) before it shuffles, so hot customers and products (one product
is on a tenth of all lines) are pre-combined per task. Master tables of fixed size (regions,
competitors) are broadcast; everything that grows with the feeds is left to the optimizer, whose
broadcast threshold and adaptive execution check the actual sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from martgraph.functions.keys import keyed_uniform
from martgraph.operators.versions import latest_by_key, one_per_key
from martgraph.sources.tables import Feeds

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "region_id", "total_amount"]
LINE_COLUMNS = ["order_line_id", "order_id", "product_id", "quantity", "unit_price", "discount",
                "net_amount"]


def current_orders(orders: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current version of every order (greatest ``updated_at``), restricted to ``columns``."""
    cols = columns or ORDER_COLUMNS
    keep = list(dict.fromkeys(["order_id", *cols, "updated_at"]))
    return latest_by_key(orders.select(*keep), "order_id").select(*dict.fromkeys(["order_id", *cols]))


def unique_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``order_line_id``; repeated deliveries of a line are identical copies."""
    cols = columns or LINE_COLUMNS
    keep = list(dict.fromkeys(["order_line_id", *cols]))
    return one_per_key(lines.select(*keep), "order_line_id")


def sales(orders: DataFrame, lines: DataFrame, order_columns: list[str] | None = None,
          line_columns: list[str] | None = None) -> DataFrame:
    """Lines joined to current orders on ``order_id``; unmatched lines and orders drop out."""
    o = current_orders(orders, order_columns or ["customer_id", "order_date", "region_id"])
    line_cols = list(dict.fromkeys(["order_id", *(line_columns or ["product_id", "quantity",
                                                                    "net_amount"])]))
    return unique_lines(lines, line_cols).join(o, "order_id", "inner")


# ----------------------------------------------------------------------------- relationship tables

def customer_product(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """How often (distinct orders) and how recently each customer bought each product.

    Lines are reduced to one row per order and product first, so that orders need no distinct count.
    """
    bought = one_per_key(lines.select("order_id", "product_id"), ["order_id", "product_id"])
    s = bought.join(current_orders(orders, ["customer_id", "order_date"]), "order_id")
    return (s.groupBy("customer_id", "product_id")
             .agg(F.count(F.lit(1)).alias("order_count"),
                  F.max("order_date").alias("last_purchase_date")))


def product_region(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Units, revenue and units per order by product and the order's sales region.

    ``growth_rate`` keeps its historical name but is units sold per distinct order, rounded half
    up to two places; it measures no growth.
    """
    s = sales(orders, lines, ["region_id"], ["product_id", "quantity", "net_amount"])
    agg = (s.groupBy("product_id", "region_id")
             .agg(F.sum("quantity").alias("units_sold"),
                  F.round(F.sum("net_amount"), 2).alias("revenue"),
                  F.count_distinct("order_id").alias("_orders")))
    return agg.select("product_id", "region_id", "units_sold", "revenue",
                      F.round(F.try_divide(F.col("units_sold"), F.nullif("_orders", F.lit(0))), 2)
                       .cast("double").alias("growth_rate"))


def product_competitor(products: DataFrame, competitors: DataFrame, seed: int | None = 0) -> DataFrame:
    """Every product paired with every competitor with a placeholder ``overlap_score``.

    The score is a number from 0 to 100 with two decimals that measures nothing. With a seed it is
    a keyed draw on the pair and so the same on every read; without one it is drawn afresh.
    The competitor list is master data of fixed size and is broadcast.
    """
    p = products.select("product_id").distinct()
    c = competitors.select("competitor_id").distinct()
    pairs = p.crossJoin(F.broadcast(c))
    if seed is None:
        draw = F.rand()
    else:
        draw = keyed_uniform(seed, "overlap_score",
                             F.concat_ws(":", F.col("product_id"), F.col("competitor_id")))
    return pairs.withColumn("overlap_score", F.round(draw * 100, 2).cast("double"))


# ----------------------------------------------------------------------------- revenue reports

def monthly_revenue_by_region(orders: DataFrame, lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Revenue, units and distinct orders per sales region and calendar month."""
    s = sales(orders, lines, ["order_date", "region_id"], ["quantity", "net_amount"])
    agg = (s.filter(F.col("order_date").isNotNull())
             .groupBy("region_id", F.trunc("order_date", "month").alias("month"))
             .agg(F.sum("net_amount").alias("revenue"),
                  F.sum("quantity").alias("units"),
                  F.count_distinct("order_id").alias("orders")))
    names = regions.select("region_id", "region_name").dropDuplicates(["region_id"])
    return (agg.join(F.broadcast(names), "region_id", "left")
               .select("region_id", "month", "region_name", "revenue", "units", "orders"))


def product_region_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue per (region of the order, product), NULL-revenue groups left out."""
    s = sales(orders, lines, ["region_id"], ["product_id", "net_amount"])
    return (s.groupBy("region_id", "product_id")
             .agg(F.round(F.sum("net_amount"), 2).alias("revenue"))
             .filter(F.col("revenue").isNotNull()))


def top_products_per_region(orders: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """Products whose revenue has dense rank at most ``k`` within their sales region (ties kept).

    The rank filter becomes a partial group limit before the shuffle, so each task forwards at most
    the top-k rows of each region however skewed the regions are.
    """
    rev = product_region_revenue(orders, lines)
    window = Window.partitionBy("region_id").orderBy(F.col("revenue").desc())
    return (rev.withColumn("rank", F.dense_rank().over(window))
               .filter(F.col("rank") <= k)
               .select("region_id", "product_id", "revenue", F.col("rank").cast("int")))


def order_total_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each current order with lines: stated total against the sum of its line amounts."""
    line_totals = (unique_lines(lines, ["order_id", "net_amount"])
                   .groupBy("order_id").agg(F.sum("net_amount").alias("_sum")))
    o = current_orders(orders, ["total_amount"])
    j = o.join(line_totals, "order_id", "inner")
    line_total = F.coalesce(F.col("_sum"), F.lit(0).cast("decimal(20,2)"))
    return j.select(
        "order_id", "total_amount", line_total.alias("line_total"),
        (F.col("total_amount") - line_total).alias("difference"),
        F.when(F.col("total_amount").isNull(), F.lit(None).cast("boolean"))
         .otherwise((F.col("total_amount") - line_total) == 0).alias("matches"))


def partner_customer_summary(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Customers, orders and revenue brought in by each partner (current customer versions).

    Sales are first reduced to one row per customer, so the hot partner's work is pre-combined
    before the final aggregation.
    """
    cur = (latest_by_key(customers.select("customer_id", "partner_id", "updated_at"), "customer_id")
           .filter(F.col("partner_id").isNotNull()))
    s = sales(orders, lines, ["customer_id"], ["net_amount"])
    per_customer = (s.groupBy("customer_id")
                     .agg(F.count_distinct("order_id").alias("_orders"),
                          F.sum("net_amount").alias("_revenue")))
    j = cur.join(per_customer, "customer_id", "left")
    return (j.groupBy("partner_id")
             .agg(F.count(F.lit(1)).alias("customers"),
                  F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("orders"),
                  F.coalesce(F.sum("_revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue")))


# ----------------------------------------------------------------------------- jobs over a folder

def customer_product_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Feeds(spark, base_dir)
    return customer_product(f.customer_orders, f.order_lines)


def product_region_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Feeds(spark, base_dir)
    return product_region(f.customer_orders, f.order_lines)


def product_competitor_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Feeds(spark, base_dir)
    return product_competitor(f.products, f.competitors, seed=0)


def monthly_revenue_by_region_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Feeds(spark, base_dir)
    return monthly_revenue_by_region(f.customer_orders, f.order_lines, f.regions)


def top_products_per_region_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Feeds(spark, base_dir)
    return top_products_per_region(f.customer_orders, f.order_lines, k=10)


def order_total_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Feeds(spark, base_dir)
    return order_total_reconciliation(f.customer_orders, f.order_lines)


def partner_customer_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Feeds(spark, base_dir)
    return partner_customer_summary(f.customers, f.customer_orders, f.order_lines)


# ----------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw feeds registered as views under their table names; tests compare
# the Spark jobs with them.

_SALES_CTE = """
current_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
    FROM customer_orders) WHERE rn = 1),
lines AS (SELECT DISTINCT order_line_id, order_id, product_id, quantity, unit_price, discount,
                 net_amount FROM order_lines),
sales AS (SELECT l.*, o.customer_id, o.order_date, o.region_id, o.total_amount
          FROM lines l JOIN current_orders o ON l.order_id = o.order_id)
"""

CUSTOMER_PRODUCT_SQL = "WITH " + _SALES_CTE + """
SELECT customer_id, product_id, count(DISTINCT order_id) AS order_count,
       max(order_date) AS last_purchase_date
FROM sales GROUP BY customer_id, product_id
"""

PRODUCT_REGION_SQL = "WITH " + _SALES_CTE + """,
g AS (SELECT product_id, region_id, CAST(sum(quantity) AS BIGINT) AS u,
             round(sum(net_amount), 2) AS revenue, count(DISTINCT order_id) AS n
      FROM sales GROUP BY product_id, region_id)
SELECT product_id, region_id, u AS units_sold, revenue,
       CASE WHEN u IS NULL THEN NULL
            ELSE sign(u) * ((200 * abs(u) + n) // (2 * n)) / 100.0 END AS growth_rate
FROM g
"""

MONTHLY_REVENUE_BY_REGION_SQL = "WITH " + _SALES_CTE + """
SELECT s.region_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
       any_value(r.region_name) AS region_name, sum(net_amount) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT order_id) AS orders
FROM sales s LEFT JOIN regions r ON s.region_id = r.region_id
WHERE order_date IS NOT NULL
GROUP BY s.region_id, month
"""

TOP_PRODUCTS_PER_REGION_SQL = "WITH " + _SALES_CTE + """,
g AS (SELECT region_id, product_id, round(sum(net_amount), 2) AS revenue
      FROM sales GROUP BY region_id, product_id HAVING sum(net_amount) IS NOT NULL),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY region_id ORDER BY revenue DESC) AS INT)
             AS rank FROM g)
SELECT region_id, product_id, revenue, rank FROM r WHERE rank <= 10
"""

ORDER_TOTAL_RECONCILIATION_SQL = "WITH " + _SALES_CTE + """,
t AS (SELECT order_id, any_value(total_amount) AS total_amount,
             coalesce(sum(net_amount), 0) AS line_total FROM sales GROUP BY order_id)
SELECT order_id, total_amount, line_total, total_amount - line_total AS difference,
       CASE WHEN total_amount IS NULL THEN NULL ELSE total_amount - line_total = 0 END AS matches
FROM t
"""

PARTNER_CUSTOMER_SUMMARY_SQL = "WITH " + _SALES_CTE + """,
cur AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn
    FROM customers) WHERE rn = 1)
SELECT c.partner_id, count(DISTINCT c.customer_id) AS customers,
       count(DISTINCT s.order_id) AS orders, coalesce(sum(s.net_amount), 0) AS revenue
FROM cur c LEFT JOIN sales s ON s.customer_id = c.customer_id
WHERE c.partner_id IS NOT NULL
GROUP BY c.partner_id
"""


# ----------------------------------------------------------------------------- approximate reports

# Relative accuracy of percentile_approx: rank error at most 1/ORDER_VALUE_ACCURACY of a group.
ORDER_VALUE_ACCURACY = 10_000


def approx_distinct_customers_by_product(orders: DataFrame, lines: DataFrame,
                                         rsd: float = 0.02) -> DataFrame:
    """Estimated distinct buyers per product (HyperLogLog++, mergeable map-side sketches), so the
    hot products cost a fixed-size sketch per task instead of a shuffle of every buyer."""
    s = sales(orders, lines, ["customer_id"], ["product_id"])
    return s.groupBy("product_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("buyers_est"))


def approx_order_value_quantiles(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Approximate quartiles of order value (sum of line net amounts) per sales region."""
    values = (unique_lines(lines, ["order_id", "net_amount"]).groupBy("order_id")
              .agg(F.sum("net_amount").alias("value")).filter(F.col("value").isNotNull()))
    o = current_orders(orders, ["region_id"]).join(values, "order_id")
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], ORDER_VALUE_ACCURACY)
    return (o.groupBy("region_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
             .select("region_id", "orders",
                     *[F.col("_q")[i].cast("decimal(20,2)").alias(n)
                       for i, n in enumerate(["q25", "q50", "q75"])]))


def approx_distinct_customers_by_product_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Feeds(spark, base_dir)
    return approx_distinct_customers_by_product(f.customer_orders, f.order_lines)


def approx_order_value_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Feeds(spark, base_dir)
    return approx_order_value_quantiles(f.customer_orders, f.order_lines)
