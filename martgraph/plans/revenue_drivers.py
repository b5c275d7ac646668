"""Why each region's revenue changed from one year to the next.

The change splits into products won and lost and, for products sold in both years, the effects of prices, of
volume, and of a mix that shifted towards dearer or cheaper products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from martgraph.plans.sales import sales
from martgraph.sources.tables import Feeds


def revenue_change_drivers(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per region and year with sales in that year or the one before.

    Lines without a positive quantity or a net amount don't count. Each product's year is counted once as the
    current and once as the previous year, so both meet in one aggregation instead of a join.
    """
    yearly = (sales(orders, lines, ["order_date", "region_id"], ["product_id", "quantity", "net_amount"])
              .filter("order_date is not null and quantity > 0 and net_amount is not null")
              .groupBy("region_id", "product_id", F.year("order_date").alias("year"))
              .agg(F.sum("quantity").alias("units"), F.sum("net_amount").alias("amount")))
    years = yearly.agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    roles = F.explode(F.array(F.struct(F.col("year").alias("year"), F.lit(True).alias("now")),
                              F.struct((F.col("year") + 1).alias("year"), F.lit(False).alias("now"))))
    sides = yearly.select("region_id", "product_id", "units", "amount", roles.alias("role"))
    now = F.col("role.now")
    products = (sides.groupBy("region_id", "product_id", F.col("role.year").alias("year"))
                .agg(F.sum(F.when(now, F.col("units"))).alias("u1"), F.sum(F.when(~now, F.col("units"))).alias("u0"),
                     F.sum(F.when(now, F.col("amount"))).alias("r1"), F.sum(F.when(~now, F.col("amount"))).alias("r0"))
                .join(F.broadcast(years), F.col("year").between(F.col("first_year") + 1, F.col("last_year"))))
    both = F.col("u0").isNotNull() & F.col("u1").isNotNull()

    def total(value, where=F.lit(True)):
        return F.coalesce(F.sum(F.when(where, value)), F.lit(0))

    sums = products.groupBy("region_id", "year").agg(
        total(F.col("r1")).alias("revenue"), total(F.col("r0")).alias("previous_revenue"),
        total(F.col("r1"), F.col("u0").isNull()).alias("new_products"),
        (-total(F.col("r0"), F.col("u1").isNull())).alias("lost_products"),
        total(F.col("r0"), both).cast("double").alias("before"), total(F.col("r1"), both).cast("double").alias("after"),
        total(F.col("u0"), both).alias("units_before"), total(F.col("u1"), both).alias("units_after"),
        total(F.col("r0").cast("double") / F.col("u0") * F.col("u1"), both).alias("at_old_prices"))
    volume = F.coalesce(F.try_divide(F.col("before"), F.col("units_before"))
                        * (F.col("units_after") - F.col("units_before")), F.lit(0.0))
    money = [F.col(x).cast("decimal(20,2)").alias(x)
             for x in ("revenue", "previous_revenue", "new_products", "lost_products")]
    return sums.select("region_id", "year", *money,
                       F.round(F.col("after") - F.col("at_old_prices"), 2).alias("price_effect"),
                       F.round(volume, 2).alias("volume_effect"),
                       F.round(F.col("at_old_prices") - F.col("before") - volume, 2).alias("mix_effect"))


def revenue_change_drivers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    feeds = Feeds(spark, base_dir)
    return revenue_change_drivers(feeds.customer_orders, feeds.order_lines)


REVENUE_CHANGE_DRIVERS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, order_date, region_id FROM customer_orders
           ORDER BY order_id, updated_at DESC),
s AS (SELECT region_id, product_id, year(order_date) AS y, sum(quantity) AS u, sum(net_amount) AS r
      FROM (SELECT DISTINCT order_line_id, order_id, product_id, quantity, net_amount FROM order_lines) l
      JOIN o USING (order_id)
      WHERE order_date IS NOT NULL AND quantity > 0 AND net_amount IS NOT NULL GROUP BY ALL),
pairs AS (SELECT coalesce(b.region_id, a.region_id) AS region_id, coalesce(b.y, a.y + 1) AS year,
                 a.u AS u0, a.r AS r0, b.u AS u1, b.r AS r1
          FROM s a FULL JOIN s b ON a.region_id = b.region_id AND a.product_id = b.product_id AND b.y = a.y + 1),
framed AS (SELECT *, sum(r0) FILTER (u1 IS NOT NULL) OVER w / sum(u0) FILTER (u1 IS NOT NULL) OVER w AS p
           FROM pairs WHERE year > (SELECT min(y) FROM s) AND year <= (SELECT max(y) FROM s)
           WINDOW w AS (PARTITION BY region_id, year))
SELECT region_id, CAST(year AS INTEGER) AS year, CAST(coalesce(sum(r1), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(sum(r0), 0) AS DECIMAL(20,2)) AS previous_revenue,
       CAST(coalesce(sum(r1) FILTER (u0 IS NULL), 0) AS DECIMAL(20,2)) AS new_products,
       CAST(-coalesce(sum(r0) FILTER (u1 IS NULL), 0) AS DECIMAL(20,2)) AS lost_products,
       round(coalesce(sum((r1 / u1 - r0 / u0) * u1), 0), 2) AS price_effect,
       round(coalesce(sum(p * (u1 - u0)), 0), 2) AS volume_effect,
       round(coalesce(sum((r0 / u0 - p) * (u1 - u0)), 0), 2) AS mix_effect
FROM framed GROUP BY ALL
"""
