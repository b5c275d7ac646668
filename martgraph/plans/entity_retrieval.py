"""The entities most closely tied to what a question names, as context for a language model.

A walker on the graph of customers, products, regions, categories and campaigns returns to the named entities with
every other step. How often it passes an entity tells how close this is to them, over all paths at once.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from martgraph.operators.graph import RoundState
from martgraph.operators.ranking import global_rank
from martgraph.operators.versions import latest_by_key
from martgraph.plans.entity_graph import sales_entity_edges
from martgraph.plans.retrieval import casefolded_words, words_of
from martgraph.session import checkpoint
from martgraph.sources.tables import Feeds

PER_LABEL = 5
QUESTIONS = ["sensors and gateways in the north", "labs that answered a summer campaign", "hub and band products"]
#: Chance that a step follows a link rather than returning to a named entity.
FOLLOW = 0.5
#: Largest change of a score in the last round.
PRECISION = 1e-12
#: Questions whose scores are passed on together, and neighbours that one row holds on average at most.
TOGETHER = 8
NEIGHBOURS = 1024


def entity_names(feeds: Feeds) -> DataFrame:
    """node_id and current name of every known entity."""
    versioned = [("Customer", "customers", "customer_id", "customer_name"), ("Product", "products", "product_id", "product_name")]
    fixed = [("Region", "regions", "region_id", "region_name"), ("Campaign", "campaigns", "campaign_id", "campaign_name"),
             ("Category", "product_taxonomy", "category_id", "category_name")]
    parts = [(label, latest_by_key(feeds.table(table).select(key, name, "updated_at"), key), key, name)
             for label, table, key, name in versioned]
    parts += [(label, feeds.table(table).dropDuplicates([key]), key, name) for label, table, key, name in fixed]
    out = None
    for label, rows, key, name in parts:
        own = rows.select(F.concat(F.lit(f"{label}:"), key).alias("node_id"), F.col(name).alias("name"))
        out = own if out is None else out.unionByName(own)
    return out


def _neighbours(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes with links (node_id, number), and each one's neighbours by number (node, share, others).

    A node with very many neighbours has several rows, so no row grows with the graph.
    """
    pairs = checkpoint(edges.filter("src <> dst")
                       .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node_id")).distinct()
    nodes = checkpoint(global_rank(nodes, F.col("node_id").asc(), "number"))
    for end in ("a", "b"):
        pairs = pairs.join(nodes.withColumnRenamed("node_id", end), end).drop(end).withColumnRenamed("number", end)
    links = checkpoint(pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("x")).select("x.*"))
    part = F.pmod(F.xxhash64("other"), F.ceil(F.col("degree") / NEIGHBOURS))
    packed = (links.join(links.groupBy("node").agg(F.count(F.lit(1)).alias("degree")), "node")
              .groupBy("node", "degree", part.alias("part")).agg(F.collect_list("other").alias("others"))
              .select("node", (F.lit(FOLLOW) / F.col("degree")).alias("share"), "others"))
    return nodes, checkpoint(packed)


def _walk(nodes: DataFrame, links: DataFrame, starts: DataFrame, questions: list[str]) -> DataFrame:
    """The scores of a few ``questions``, which are passed on together, as columns of one row per node."""
    n = range(len(questions))
    each = F.count(F.lit(1)).over(Window.partitionBy("question"))
    inflow = starts.withColumn("inflow", F.lit(1 - FOLLOW) / each)
    source = inflow.join(nodes, "node_id").groupBy(F.col("number").alias("node")).agg(
        *[F.sum(F.when(F.col("question") == q, F.col("inflow"))).alias(f"source{i}") for i, q in enumerate(questions)])
    scores = checkpoint(nodes.select(F.col("number").alias("node")).join(source, "node", "left").fillna(0.0)
                        .select("*", *[F.col(f"source{i}").alias(f"score{i}") for i in n],
                                *[F.lit(0.0).alias(f"last{i}") for i in n]))
    state = RoundState()
    weight = 1.0
    for round_no in count(1):
        passed = (scores.filter(" or ".join(f"score{i} <> 0" for i in n)).join(links, "node")
                  .select(F.explode("others").alias("node"), *[(F.col(f"score{i}") * F.col("share")).alias(f"in{i}") for i in n])
                  .groupBy("node").agg(*[F.sum(f"in{i}").alias(f"in{i}") for i in n]))

        def new(i: int) -> F.Column:
            arrived = F.coalesce(f"in{i}", F.lit(0.0)) + F.col(f"source{i}")
            return F.lit(weight) * (arrived - F.col(f"last{i}")) + F.col(f"last{i}")

        scores = state.keep(scores.join(passed, "node", "left").select(
            "node", *[f"source{i}" for i in n], *[new(i).alias(f"score{i}") for i in n],
            *[F.col(f"score{i}").alias(f"last{i}") for i in n]), round_no)
        change = scores.agg(F.max(F.array_max(F.array(*[F.abs(F.col(f"score{i}") - F.col(f"last{i}")) for i in n])))).first()[0]
        state.end_round(round_no)
        weight = 1 / (1 - FOLLOW ** 2 / 2) if round_no == 1 else 1 / (1 - FOLLOW ** 2 * weight / 4)
        if change is None or change < PRECISION:
            break
    found = F.array(*[F.struct(F.lit(q).alias("question"), F.col(f"score{i}").alias("score")) for i, q in enumerate(questions)])
    return (state.finish(scores).join(nodes, F.col("node") == F.col("number"))
            .select("node_id", F.explode(found).alias("x")).select("x.question", "node_id", "x.score").filter("score <> 0"))


def walk_scores(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Long-run share of a walker's steps at each node: (question, node_id, score), nodes out of reach left out.

    ``edges`` has src and dst, ``starts`` question and node_id, which must have links. Each round passes the scores
    along all links and adds a part of the round before it (Chebyshev acceleration), which takes about half the
    rounds of plain passing on. Rounds end when no score changes any more.
    """
    starts = checkpoint(starts.select("question", "node_id"))
    questions = sorted(r[0] for r in starts.select("question").distinct().collect())
    if not questions:
        return starts.withColumn("score", F.lit(0.0))
    nodes, links = _neighbours(edges)
    return reduce(DataFrame.unionByName, [
        _walk(nodes, links, starts.filter(F.col("question").isin(some)), some)
        for some in (questions[i:i + TOGETHER] for i in range(0, len(questions), TOGETHER))])


def retrieve_entity_context(edges: DataFrame, names: DataFrame, questions: list[str], k: int = PER_LABEL) -> DataFrame:
    """For each question and label the ``k`` nodes with the highest scores, ties by id.

    A question names the nodes whose name shares a word with it. Questions that name nothing give no rows.
    """
    spark = edges.sparkSession
    asked = spark.createDataFrame([(q, w) for q in dict.fromkeys(questions) for w in sorted(words_of(q))],
                                  "question string, word string")
    linked = edges.filter("src <> dst").select(F.explode(F.array("src", "dst")).alias("node_id")).distinct()
    named = checkpoint(casefolded_words(names, "name").join(F.broadcast(asked), "word").select("question", "node_id").distinct()
                       .join(linked, "node_id"))
    best = Window.partitionBy("question", "label").orderBy(F.desc("score"), "node_id")
    found = (walk_scores(edges, named).withColumn("score", F.round("score", 10)).filter("score > 0")
             .withColumn("label", F.substring_index("node_id", ":", 1))
             .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k))
    return (found.join(names, "node_id", "left").join(named.withColumn("is_named", F.lit(True)), ["question", "node_id"], "left")
            .select("question", "label", "rank", "node_id", "name",
                    F.coalesce("is_named", F.lit(False)).alias("is_named"), "score"))


# ----------------------------------------------------------------------------- jobs over a folder

def retrieve_entity_context_job(spark: SparkSession, base_dir: str) -> DataFrame:
    feeds = Feeds(spark, base_dir)
    edges = checkpoint(sales_entity_edges(feeds.customer_orders, feeds.order_lines, feeds.customers, feeds.products,
                                          feeds.product_taxonomy, feeds.campaign_responses).select("src", "dst"))
    return retrieve_entity_context(edges, entity_names(feeds), QUESTIONS)
