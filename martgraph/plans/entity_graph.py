"""A knowledge graph of the sales domain built from the relationship tables.

Nodes are customers, products, regions, categories and campaigns with ids ``<Label>:<key>``; edges
are BOUGHT (customer to product, weighted by orders), SOLD_IN (product to region, weighted by units),
IN_CATEGORY, LOCATED_IN, CHILD_OF and RESPONDED_TO (weighted by distinct responses). Keys are taken
as stored and edges to unknown keys are kept, so the graph shows dangling references too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from martgraph.operators.versions import latest_by_key
from martgraph.plans.sales import customer_product, product_region
from martgraph.session import new_run_dir
from martgraph.sources.tables import Feeds

EDGE_COLUMNS = ["src", "dst", "relationship", "weight"]


def _node(label: str, key: str):
    return F.concat(F.lit(f"{label}:"), F.col(key))


def sales_entity_edges(orders: DataFrame, lines: DataFrame, customers: DataFrame,
                       products: DataFrame, taxonomy: DataFrame, responses: DataFrame) -> DataFrame:
    """All edges of the sales entity graph."""
    bought = customer_product(orders, lines).select(
        _node("Customer", "customer_id").alias("src"), _node("Product", "product_id").alias("dst"),
        F.lit("BOUGHT").alias("relationship"), F.col("order_count").alias("weight"))
    sold_in = product_region(orders, lines).select(
        _node("Product", "product_id").alias("src"), _node("Region", "region_id").alias("dst"),
        F.lit("SOLD_IN").alias("relationship"), F.col("units_sold").alias("weight"))
    cur_products = latest_by_key(products.select("product_id", "category_id", "updated_at"),
                                 "product_id")
    in_category = cur_products.filter(F.col("category_id").isNotNull()).select(
        _node("Product", "product_id").alias("src"), _node("Category", "category_id").alias("dst"),
        F.lit("IN_CATEGORY").alias("relationship"), F.lit(None).cast("bigint").alias("weight"))
    cur_customers = latest_by_key(customers.select("customer_id", "region_id", "updated_at"),
                                  "customer_id")
    located_in = cur_customers.filter(F.col("region_id").isNotNull()).select(
        _node("Customer", "customer_id").alias("src"), _node("Region", "region_id").alias("dst"),
        F.lit("LOCATED_IN").alias("relationship"), F.lit(None).cast("bigint").alias("weight"))
    child_of = (taxonomy.filter(F.col("parent_category_id").isNotNull())
                .select(_node("Category", "category_id").alias("src"),
                        _node("Category", "parent_category_id").alias("dst"),
                        F.lit("CHILD_OF").alias("relationship"),
                        F.lit(None).cast("bigint").alias("weight")).distinct())
    responded = (responses.groupBy("customer_id", "campaign_id")
                 .agg(F.count_distinct("response_id").alias("weight"))
                 .select(_node("Customer", "customer_id").alias("src"),
                         _node("Campaign", "campaign_id").alias("dst"),
                         F.lit("RESPONDED_TO").alias("relationship"), "weight"))
    out = bought
    for part in (sold_in, in_category, located_in, child_of, responded):
        out = out.unionByName(part)
    return out


def entity_vertices(edges: DataFrame) -> DataFrame:
    """Every node an edge touches, with its label (the part of the id before ':')."""
    ids = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    return ids.distinct().select("id", F.substring_index("id", ":", 1).alias("label"),
                                 F.expr("substring(id, instr(id, ':') + 1)").alias("key"))


def build_sales_entity_graph(feeds: Feeds, out_dir: str) -> DataFrame:
    """Write the vertex and edge tables to ``out_dir`` and return the stored edges."""
    spark = feeds.spark
    edges = sales_entity_edges(feeds.customer_orders, feeds.order_lines, feeds.customers,
                               feeds.products, feeds.product_taxonomy, feeds.campaign_responses)
    edges.write.parquet(f"{out_dir}/edges")
    stored = spark.read.parquet(f"{out_dir}/edges")
    entity_vertices(stored).write.parquet(f"{out_dir}/vertices")
    return stored.select(*EDGE_COLUMNS)


def build_sales_entity_graph_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_sales_entity_graph(Feeds(spark, base_dir), new_run_dir(spark, "sales_entity_graph"))


_ORDERS = """(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
    PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM customer_orders) WHERE rn = 1)"""

BUILD_SALES_ENTITY_GRAPH_SQL = f"""
WITH s AS (SELECT l.*, o.customer_id, o.region_id FROM
    (SELECT DISTINCT order_line_id, order_id, product_id, quantity FROM order_lines) l
    JOIN {_ORDERS} o ON l.order_id = o.order_id),
p AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id
        ORDER BY updated_at DESC) AS rn FROM products) WHERE rn = 1),
c AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
        ORDER BY updated_at DESC) AS rn FROM customers) WHERE rn = 1)
SELECT 'Customer:' || customer_id AS src, 'Product:' || product_id AS dst, 'BOUGHT' AS relationship,
       count(DISTINCT order_id) AS weight FROM s GROUP BY customer_id, product_id
UNION ALL
SELECT 'Product:' || product_id, 'Region:' || region_id, 'SOLD_IN', CAST(sum(quantity) AS BIGINT)
FROM s GROUP BY product_id, region_id
UNION ALL
SELECT 'Product:' || product_id, 'Category:' || category_id, 'IN_CATEGORY', NULL FROM p
WHERE category_id IS NOT NULL
UNION ALL
SELECT 'Customer:' || customer_id, 'Region:' || region_id, 'LOCATED_IN', NULL FROM c
WHERE region_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'Category:' || category_id, 'Category:' || parent_category_id, 'CHILD_OF', NULL
FROM product_taxonomy WHERE parent_category_id IS NOT NULL
UNION ALL
SELECT 'Customer:' || customer_id, 'Campaign:' || campaign_id, 'RESPONDED_TO',
       count(DISTINCT response_id) FROM campaign_responses GROUP BY customer_id, campaign_id
"""
