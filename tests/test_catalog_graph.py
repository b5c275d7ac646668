"""Catalog cleaning, foreign-key inference and the stored schema graph."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martgraph.operators.graph import detach_delete
from martgraph.plans import catalog, schema_graph
from martgraph.session import new_run_dir
from tests.conftest import assert_same_rows, duck

CASES = [
    ("describe_columns", catalog.describe_columns_job, catalog.DESCRIBE_COLUMNS_SQL),
    ("key_columns", catalog.key_columns_job, catalog.KEY_COLUMNS_SQL),
    ("infer_foreign_keys", catalog.infer_foreign_keys_job, catalog.INFER_FOREIGN_KEYS_SQL),
    ("list_tables", catalog.list_tables_job, catalog.LIST_TABLES_SQL),
    ("catalog_key_names", catalog.catalog_key_names_job, catalog.CATALOG_KEY_NAMES_SQL),
    ("schema_context", catalog.schema_context_job, catalog.SCHEMA_CONTEXT_SQL),
    ("key_type_conflicts", catalog.key_type_conflicts_job, catalog.KEY_TYPE_CONFLICTS_SQL),
    ("schema_graph_vertices", schema_graph.schema_graph_vertices_job,
     schema_graph.SCHEMA_GRAPH_VERTICES_SQL),
    ("build_schema_graph", schema_graph.build_schema_graph_job, schema_graph.BUILD_SCHEMA_GRAPH_SQL),
    ("sample_nodes", schema_graph.sample_nodes_job, schema_graph.SAMPLE_NODES_SQL),
    ("match_pattern", schema_graph.match_pattern_job, schema_graph.MATCH_PATTERN_SQL),
    ("reset_schema_graph", schema_graph.reset_schema_graph_job, schema_graph.RESET_SCHEMA_GRAPH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, odd, name, job, sql):
    for base in (sf01, odd):
        assert_same_rows(job(spark, base), duck(base, sql))


def _catalog(spark, rows):
    return spark.createDataFrame(
        [(t, i, c, "string", None, "MANAGED") for t, i, c in rows],
        "table_name string, ordinal int, column_name string, data_type string, comment string, "
        "table_type string")


def test_key_rule_near_misses(spark):
    cat = _catalog(spark, [("a", 1, "customer_id"), ("a", 2, "paid"), ("a", 3, "id"),
                           ("b", 1, "USER_ID"), ("b", 2, "_id"), ("b", 3, "customer_id"),
                           ("c", 1, "parent_category_id"), ("d", 1, "category_id"),
                           ("c", 2, "Customer_ID"), ("c", 3, "customer_id_old")])
    keys = {tuple(r) for r in catalog.key_columns(catalog.describe_columns(cat)).collect()}
    assert keys == {("a", "customer_id"), ("b", "_id"), ("b", "customer_id"),
                    ("c", "parent_category_id"), ("d", "category_id")}
    links = {tuple(r) for r in catalog.infer_foreign_keys(
        catalog.key_columns(catalog.describe_columns(cat))).collect()}
    assert links == {("a", "b", "customer_id", "customer_id"),
                     ("b", "a", "customer_id", "customer_id")}


def test_partition_header_rows_are_not_columns(spark):
    cat = _catalog(spark, [("t", 1, "x"), ("t", 2, "dt"), ("t", 3, "# Partition Information"),
                           ("t", 4, "# col_name"), ("t", 5, "dt")])
    got = [tuple(r) for r in catalog.describe_columns(cat).orderBy("ordinal").collect()]
    assert got == [("t", "x", "string", 1), ("t", "dt", "string", 2)]


def test_store_upsert_is_idempotent_and_additive(spark, sf01):
    cat = spark.read.parquet(f"{sf01}/catalog_columns.parquet")
    root = new_run_dir(spark, "test_graph")
    store = schema_graph.build_schema_graph(spark, cat, root)
    v1, e1 = store.vertices().count(), store.edges().count()
    schema_graph.build_schema_graph(spark, cat, root)
    assert (store.vertices().count(), store.edges().count()) == (v1, e1)
    extra = _catalog(spark, [("zz_new", 1, "order_id")])
    schema_graph.build_schema_graph(spark, extra, root)
    assert store.vertices().count() == v1 + 2
    assert store.edges().count() >= e1 + 1


def test_detach_delete_leaves_no_dangling_edges(spark, sf01):
    cat = spark.read.parquet(f"{sf01}/catalog_columns.parquet")
    store = schema_graph.build_schema_graph(spark, cat, new_run_dir(spark, "test_graph"))
    views = cat.filter(F.col("table_type") == "VIEW").select("table_name")
    store.detach_delete(schema_graph.nodes_of_tables(store.vertices(), views))
    ids = store.vertices().select("id")
    edges = store.edges()
    assert edges.join(ids.withColumnRenamed("id", "src"), "src", "left_anti").count() == 0
    assert edges.join(ids.withColumnRenamed("id", "dst"), "dst", "left_anti").count() == 0
    view_names = {r[0] for r in views.distinct().collect()}
    assert store.vertices().filter(F.col("label") == "Table") \
        .filter(F.col("name").isin(list(view_names))).count() == 0
    store.reset()
    assert store.vertices().count() == 0 and store.edges().count() == 0


def test_detach_delete_keeps_every_other_edge(spark):
    vertices = spark.createDataFrame([(x,) for x in "abcd"], "id string")
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d"), ("d", "a"), ("d", "c"), ("b", "b")],
                                  "src string, dst string")
    gone = spark.createDataFrame([("b",), ("b",), ("unknown",)], "id string")
    kept_vertices, kept_edges = detach_delete(vertices, edges, gone)
    assert sorted(r.id for r in kept_vertices.collect()) == ["a", "c", "d"]
    assert sorted(map(tuple, kept_edges.collect())) == [("c", "d"), ("d", "a"), ("d", "c")]


def _brute_force_graph(cat_pdf):
    cols = cat_pdf[~cat_pdf.column_name.str.startswith("#")]
    keys = cols[cols.column_name.str.endswith("_id")][["table_name", "column_name"]].drop_duplicates()
    tables = sorted(set(cat_pdf.table_name))
    adj = {t: set() for t in tables}
    for _, grp in keys.groupby("column_name"):
        ts = list(grp.table_name)
        for a in ts:
            for b in ts:
                if a != b:
                    adj[a].add(b)
    return tables, adj


def test_components_and_join_paths_against_brute_force(spark, sf01, odd):
    for base in (sf01, odd):
        cat = spark.read.parquet(f"{base}/catalog_columns.parquet")
        tables, adj = _brute_force_graph(cat.toPandas())
        comp = {}
        for t in tables:
            if t in comp:
                continue
            seen, stack = {t}, [t]
            while stack:
                for n in adj[stack.pop()]:
                    if n not in seen:
                        seen.add(n)
                        stack.append(n)
            label = min(seen)
            for n in seen:
                comp[n] = (label, len(seen))
        got = {r[0]: (r[1], r[2]) for r in schema_graph.schema_graph_components(cat).collect()}
        assert got == comp
        source = tables[0]
        best = {source: [source]}
        layer = [source]
        while layer:
            nxt = {}
            for u in layer:
                for v in adj[u]:
                    if v not in best:
                        cand = best[u] + [v]
                        if v not in nxt or cand < nxt[v]:
                            nxt[v] = cand
            best.update(nxt)
            layer = list(nxt)
        got = {r[0]: (r[1], list(r[2]))
               for r in schema_graph.schema_join_path(cat, source, None).collect()}
        assert got == {t: (len(p) - 1, p) for t, p in best.items()}


def test_schema_context_filters_descriptions_not_links(spark):
    cat = _catalog(spark, [("a", 1, "customer_id"), ("a", 2, "name"), ("b", 1, "customer_id"),
                           ("c", 1, "other")])
    everything = {r.table_name: (r.columns_text, list(r.related_tables))
                  for r in catalog.schema_context(cat, None).collect()}
    assert everything == {"a": ("customer_id string, name string", ["b"]),
                          "b": ("customer_id string", ["a"]), "c": ("other string", [])}
    assert {r.table_name for r in catalog.schema_context(cat, []).collect()} == {"a", "b", "c"}
    only_a = {r.table_name: list(r.related_tables)
              for r in catalog.schema_context(cat, ["a"]).collect()}
    assert only_a == {"a": ["b"]}
