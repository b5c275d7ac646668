"""Graph operators over vertex and edge DataFrames.

A graph is a pair ``(vertices, edges)``: vertices carry ``id``, ``label`` and properties; edges carry
``src``, ``dst``, ``relationship`` and properties. Traversals are equi-joins, one per hop; iterative
algorithms run one distributed step per round and cut their lineage with ``checkpoint()`` so the
plan stays small however many rounds are needed.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, functions as F

from martgraph.session import checkpoint


def detach_delete(vertices: DataFrame, edges: DataFrame, removed_ids: DataFrame
                  ) -> tuple[DataFrame, DataFrame]:
    """Remove the vertices whose ``id`` is in ``removed_ids`` and every edge touching them."""
    gone = removed_ids.select(F.col("id").alias("_gone")).distinct()
    kept_vertices = vertices.join(gone, vertices["id"] == gone["_gone"], "left_anti")
    kept_edges = (edges.join(gone, edges["src"] == gone["_gone"], "left_anti")
                       .join(gone, edges["dst"] == gone["_gone"], "left_anti"))
    return kept_vertices, kept_edges


def match_pattern(vertices: DataFrame, edges: DataFrame, start_label: str,
                  start_name: str | None, edge_types: list[str]) -> DataFrame:
    """Every walk from the start nodes following one edge of each listed type, in order.

    Start nodes have ``label == start_label`` and, when given, ``name == start_name``. Returns
    columns ``n0 .. nk`` of node ids; parallel edges give separate walks.
    """
    start = vertices.filter(F.col("label") == start_label)
    if start_name is not None:
        start = start.filter(F.col("name") == start_name)
    walks = start.select(F.col("id").alias("n0"))
    for hop, rel in enumerate(edge_types, start=1):
        step = (edges.filter(F.col("relationship") == rel)
                     .select(F.col("src").alias("_from"), F.col("dst").alias(f"n{hop}")))
        walks = (walks.join(step, F.col(f"n{hop - 1}") == F.col("_from"), "inner")
                      .drop("_from"))
    return walks


class RoundState:
    """Holds the per-round results of an iterative job.

    Results are cached, and every ``every`` rounds checkpointed to the session's checkpoint
    directory, which truncates their lineage and their logical plans (a round that reads the
    previous result twice doubles the plan, so plans must be cut every few rounds even when the data
    is cached). Caches are released only after a checkpoint round has replaced everything that
    depends on them: releasing a cache earlier would make Spark re-plan every later result that
    reads it, recomputing the whole chain of rounds.
    """

    def __init__(self, every: int = 4):
        self.every = every
        self.held: list[DataFrame] = []

    def keep(self, df: DataFrame, round_no: int) -> DataFrame:
        if round_no % self.every == 0:
            return checkpoint(df)
        df = df.cache()
        self.held.append(df)
        return df

    def end_round(self, round_no: int) -> None:
        if round_no % self.every == 0:
            self.release()

    def release(self) -> None:
        for df in self.held:
            df.unpersist()
        self.held = []

    def finish(self, df: DataFrame) -> DataFrame:
        """Checkpoint the final result, then release every cache."""
        out = checkpoint(df)
        self.release()
        return out


def bipartite_components(memberships: DataFrame, node_col: str, group_col: str,
                         nodes: DataFrame | None = None) -> DataFrame:
    """Connected components of nodes linked when they share a group value.

    ``memberships`` has one row per (node, group), e.g. (table, key column name). Two nodes are
    linked when they share a group, but the pairs are never materialised: labels propagate
    node -> group -> node, so each round is two linear aggregations even when one group holds a
    third of all nodes. Each round runs one Spark action, which also counts the changed labels.
    Returns ``(node, component)`` where component is the smallest node id in the node's component;
    ``nodes`` adds isolated nodes as components of one.
    """
    state = RoundState()
    m = memberships.select(F.col(node_col).alias("node"), F.col(group_col).alias("grp")).distinct()
    m = checkpoint(m)
    all_nodes = m.select("node").distinct()
    if nodes is not None:
        all_nodes = all_nodes.unionByName(nodes.select(F.col(node_col).alias("node"))).distinct()
    labels = all_nodes.select("node", F.col("node").alias("label"))
    for round_no in count(1):
        group_min = m.join(labels, "node").groupBy("grp").agg(F.min("label").alias("glabel"))
        proposed = m.join(group_min, "grp").groupBy("node").agg(F.min("glabel").alias("plabel"))
        updated = (labels.join(proposed, "node", "left")
                         .select("node", F.least("label", F.coalesce("plabel", "label"))
                                        .alias("label"),
                                 (F.col("plabel") < F.col("label")).alias("_changed")))
        updated = state.keep(updated, round_no)
        changed = updated.agg(F.count_if("_changed")).first()[0]
        labels = updated.drop("_changed")
        state.end_round(round_no)
        if changed == 0:
            break
    labels = state.finish(labels)
    return labels.withColumnRenamed("node", node_col).withColumnRenamed("label", "component")


def bipartite_shortest_paths(memberships: DataFrame, node_col: str, group_col: str,
                             source: str) -> DataFrame:
    """Breadth-first search from ``source`` over nodes linked by a shared group value.

    Returns ``(node, hops, path)`` for every reachable node, where ``path`` is the element-wise
    smallest of the shortest node sequences. Each round expands the frontier through groups with
    two aggregations (best path per group, then per new node), so no round materialises the pairs
    inside a large group; groups already used are never expanded again.
    """
    state = RoundState()
    m = memberships.select(F.col(node_col).alias("node"), F.col(group_col).alias("grp")).distinct()
    m = checkpoint(m)
    spark = m.sparkSession
    reached = spark.createDataFrame([(source, 0, [source])],
                                    "node string, hops int, path array<string>")
    frontier = reached
    used_groups = spark.createDataFrame([], "grp string")
    for round_no in count(1):
        via_group = (frontier.join(m, "node").join(used_groups, "grp", "left_anti")
                             .groupBy("grp").agg(F.min("path").alias("gpath")))
        via_group = state.keep(via_group, round_no)
        candidates = (via_group.join(m, "grp")
                               .join(reached.select("node"), "node", "left_anti")
                               .groupBy("node").agg(F.min("gpath").alias("prefix")))
        frontier = state.keep(candidates.select("node", F.lit(round_no).alias("hops"),
                                                F.concat("prefix", F.array("node")).alias("path")),
                              round_no)
        if frontier.count() == 0:
            break
        used_groups = state.keep(used_groups.unionByName(via_group.select("grp")), round_no)
        reached = state.keep(reached.unionByName(frontier), round_no)
        state.end_round(round_no)
    reached = state.finish(reached)
    return reached.withColumnRenamed("node", node_col)
