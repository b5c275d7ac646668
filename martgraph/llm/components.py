"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martgraph.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node it reaches) for every end of ``links`` (a, b).

    Alternates two star steps: each node links its larger neighbours to its smallest one, then each
    node links its smaller neighbours to the smallest of them. Links only ever move towards the
    smallest node, so the loop ends when a pass changes nothing; the passes grow with the logarithm of
    the longest path. Null ends and self-links are ignored.
    """
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                                 F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = (both.filter("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(least.filter("low < a").select("a", F.col("low").alias("b"))).distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = stored(edges.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(least.select("a", F.col("low").alias("b")))
                       .filter("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))
