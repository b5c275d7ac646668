"""Communities of customers and the products they buy, the units that summaries of a sales graph are written for.

Customers and products take turns: each joins the community that it shares the most purchases with, measured
against what chance would give. As one side rests while the other moves, all moves of a turn happen at once,
none spoils another, and the division gets better with every turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from martgraph.operators.graph import bipartite_components
from martgraph.operators.ranking import global_rank
from martgraph.plans.sales import customer_product
from martgraph.session import checkpoint
from martgraph.sources.tables import Feeds

TURNS = 4
#: Groups that products are dealt into at random in one of the two attempts.
GROUPS = 8


def _join_best(links: DataFrame, side: str, other: str, labels: DataFrame, degrees: dict[str, DataFrame],
               total: int) -> DataFrame:
    """(attempt, side, label) after every node of ``side`` has joined the best community of its neighbours.

    ``degrees`` has the weight of all links of each node, by side. A community's worth to a node is the weight of their links less what is expected of both at random. Weights are
    whole numbers, so sums and thereby choices don't depend on the order of rows; the smallest label wins ties.
    """
    sizes = labels.join(degrees[other], other).groupBy("attempt", "label").agg(F.sum("degree").alias("size"))
    shared = links.join(labels, other).groupBy("attempt", side, "label").agg(F.sum("weight").alias("shared"))
    worth = F.col("shared") - F.col("degree") * F.col("size") / F.lit(float(total))
    return (shared.join(sizes, ["attempt", "label"]).join(degrees[side], side)
            .groupBy("attempt", side).agg(F.min(F.struct((-worth).alias("worth"), F.col("label"))).alias("best"))
            .select("attempt", side, F.col("best.label").alias("label")))


def _best_attempt(labelled: DataFrame, total: int) -> int:
    """The attempt of highest modularity: the share of links within communities less that expected at random."""
    ends = labelled.select("attempt", F.explode(F.array("label", "other")).alias("label"), "weight")
    chance = (ends.groupBy("attempt", "label").agg(F.sum("weight").alias("ends"))
              .groupBy("attempt").agg(F.sum(F.pow(F.col("ends") / (2.0 * total), 2)).alias("chance")))
    inside = labelled.groupBy("attempt").agg((F.sum(F.when(F.col("label") == F.col("other"), F.col("weight")).otherwise(0))
                                              / total).alias("inside"))
    best = (inside.join(chance, "attempt").orderBy(F.round(F.col("chance") - F.col("inside"), 9), "attempt")
            .select("attempt").first())
    return best[0] if best else 0


def communities(links: DataFrame, turns: int = TURNS) -> DataFrame:
    """node_id, community and community_size for every end of ``links`` (customer, product, weight).

    Two attempts run side by side and the better one counts: one starts with every product on its own, which finds
    many clear communities, the other with few random groups, which finds large and faint ones. A community is named
    after its smallest node. Groups that fell apart are split into their connected parts, so a chain of links within
    the community joins any two of its nodes. Nodes go by their numbers in the order of their ids until the end.
    """
    links = checkpoint(links.filter("weight > 0"))
    total = links.agg(F.sum("weight")).first()[0] or 1
    names = links.select(F.explode(F.array("customer", "product")).alias("name")).distinct()
    names = checkpoint(global_rank(names, F.col("name").asc(), "number"))
    for side in ("customer", "product"):
        links = links.join(names.withColumnRenamed("name", side), side).drop(side).withColumnRenamed("number", side)
    links = checkpoint(links)
    degrees = {x: checkpoint(links.groupBy(x).agg(F.sum("weight").alias("degree"))) for x in ("customer", "product")}
    group = F.pmod(F.xxhash64("name"), F.lit(GROUPS))
    products = (degrees["product"].join(names, F.col("product") == F.col("number"))
                .select("product", F.posexplode(F.array(F.col("product"), group)).alias("attempt", "label")))
    for _ in range(turns):
        customers = checkpoint(_join_best(links, "customer", "product", products, degrees, total))
        products = checkpoint(_join_best(links, "product", "customer", customers, degrees, total))
    labelled = checkpoint(links.join(customers, "customer")
                          .join(products.withColumnRenamed("label", "other"), ["attempt", "product"]))
    inner = labelled.filter((F.col("attempt") == _best_attempt(labelled, total)) & (F.col("label") == F.col("other")))
    # a product stands for the group of its customers and itself
    members = (inner.select(F.col("customer").alias("node_id"), F.col("product").alias("group"))
               .unionByName(inner.select(F.col("product").alias("node_id"), F.col("product").alias("group"))))
    found = bipartite_components(members, "node_id", "group", names.select(F.col("number").alias("node_id")))
    sizes = (found.groupBy("component").agg(F.count(F.lit(1)).alias("community_size"))
             .join(names.select(F.col("number").alias("component"), F.col("name").alias("community")), "component"))
    return (found.join(sizes, "component").join(names.withColumnRenamed("number", "node_id"), "node_id")
            .select(F.col("name").alias("node_id"), "community", "community_size"))


def purchase_communities_job(spark: SparkSession, base_dir: str) -> DataFrame:
    feeds = Feeds(spark, base_dir)
    return communities(customer_product(feeds.customer_orders, feeds.order_lines).select(
        F.concat(F.lit("Customer:"), "customer_id").alias("customer"),
        F.concat(F.lit("Product:"), "product_id").alias("product"), F.col("order_count").alias("weight")))
