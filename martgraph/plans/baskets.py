"""Market-basket analysis: product pairs bought together and frequent product sets.

A basket is the set of distinct products on the lines of one order. Products are first filtered to
those in enough baskets to matter (a pair can be no more frequent than either product), then pairs
are formed per basket and counted with partial aggregation. Frequent sets use Spark's parallel
FP-growth.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, functions as F

from martgraph.operators.versions import one_per_key
from martgraph.plans.sales import unique_lines
from martgraph.sources.tables import Feeds


def basket_items(lines: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) over lines, one per ``order_line_id``."""
    items = unique_lines(lines, ["order_id", "product_id"]).select("order_id", "product_id")
    return one_per_key(items, ["order_id", "product_id"])


def product_pair_cooccurrence(lines: DataFrame, min_orders: int = 5) -> DataFrame:
    """Ordered product pairs in at least ``min_orders`` baskets with support, confidence, lift."""
    items = basket_items(lines).cache()
    n_baskets = items.select("order_id").distinct().agg(F.count(F.lit(1)).alias("_n"))
    per_item = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_baskets"))
    frequent = per_item.filter(F.col("_baskets") >= min_orders).select("product_id")
    kept = items.join(frequent, "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, "order_id").filter(F.col("product_a") != F.col("product_b"))
              .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("pair_orders"))
              .filter(F.col("pair_orders") >= min_orders))
    ca = per_item.select(F.col("product_id").alias("product_a"), F.col("_baskets").alias("_na"))
    cb = per_item.select(F.col("product_id").alias("product_b"), F.col("_baskets").alias("_nb"))
    j = pairs.join(ca, "product_a").join(cb, "product_b").crossJoin(n_baskets)
    confidence = F.col("pair_orders") / F.col("_na")
    return j.select("product_a", "product_b", "pair_orders",
                    (F.col("pair_orders") / F.col("_n")).alias("support"),
                    confidence.alias("confidence"),
                    (confidence / (F.col("_nb") / F.col("_n"))).alias("lift"))


def frequent_product_sets(lines: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Every product set contained in at least ``min_support`` of all baskets (FP-growth)."""
    baskets = (basket_items(lines).groupBy("order_id")
               .agg(F.collect_list("product_id").alias("items")))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    return model.freqItemsets.select(F.array_sort("items").alias("items"),
                                     F.size("items").cast("int").alias("size"),
                                     F.col("freq").alias("baskets"))


# ----------------------------------------------------------------------------- jobs over a folder

def product_pair_cooccurrence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_pair_cooccurrence(Feeds(spark, base_dir).order_lines, min_orders=5)


def frequent_product_sets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return frequent_product_sets(Feeds(spark, base_dir).order_lines, min_support=0.001)


# ----------------------------------------------------------------------------- reference SQL

PRODUCT_PAIR_COOCCURRENCE_SQL = """
WITH i AS (SELECT DISTINCT order_id, product_id FROM order_lines),
n AS (SELECT count(DISTINCT order_id) AS n FROM i),
pi AS (SELECT product_id, count(*) AS c FROM i GROUP BY 1),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
      FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id <> b.product_id
      GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT product_a, product_b, pair_orders, pair_orders / n.n AS support,
       pair_orders / pa.c AS confidence, (pair_orders / pa.c) / (pb.c / n.n) AS lift
FROM p JOIN pi pa ON pa.product_id = p.product_a JOIN pi pb ON pb.product_id = p.product_b, n
"""
