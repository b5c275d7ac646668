"""The schema graph: tables and columns of a catalog as vertices, HAS_COLUMN and inferred
FOREIGN_KEY links as edges, stored as Parquet vertex and edge tables.

Vertex ids: ``'Table:<name>'`` and ``'Column:<length of table name>:<table>:<column>'``; the length
prefix keeps ids unique whatever characters names contain. Storing is an upsert (insert if absent):
rebuilding never removes anything and a rerun adds nothing, vertices are written before edges, and
deletions write a new snapshot instead of rewriting files in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from martgraph.operators.graph import (bipartite_components, bipartite_shortest_paths,
                                       detach_delete, match_pattern)
from martgraph.operators.storage import SnapshotTables, null_safe_match
from martgraph.plans.catalog import describe_columns, infer_foreign_keys, key_columns
from martgraph.session import new_run_dir
from martgraph.sources.tables import Feeds

VERTEX_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("id", T.StringType()), ("label", T.StringType()), ("name", T.StringType()),
    ("table_name", T.StringType())]])
EDGE_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in [
    "src", "dst", "relationship", "fk_column", "pk_column"]])
VERTEX_KEY = ["id"]
EDGE_KEY = ["src", "dst", "relationship", "fk_column", "pk_column"]


def table_id(table):
    return F.concat(F.lit("Table:"), table)


def column_id(table, column):
    return F.concat(F.lit("Column:"), F.length(table).cast("string"), F.lit(":"), table,
                    F.lit(":"), column)


def _listed_columns(catalog: DataFrame) -> DataFrame:
    """Distinct (table_name, column_name) of real columns (header rows left out)."""
    return (catalog.filter(~F.col("column_name").startswith("#"))
                   .select("table_name", "column_name").distinct())


def table_nodes(catalog: DataFrame) -> DataFrame:
    """One Table node per table name, views included."""
    return catalog.select("table_name").distinct().select(
        table_id(F.col("table_name")).alias("id"), F.lit("Table").alias("label"),
        F.col("table_name").alias("name"), F.lit(None).cast("string").alias("table_name"))


def column_nodes(catalog: DataFrame) -> DataFrame:
    """One Column node per (table, column); a name repeated in one table counts once."""
    return _listed_columns(catalog).select(
        column_id(F.col("table_name"), F.col("column_name")).alias("id"),
        F.lit("Column").alias("label"), F.col("column_name").alias("name"), "table_name")


def has_column_edges(catalog: DataFrame) -> DataFrame:
    """HAS_COLUMN from each Table node to each of its Column nodes."""
    return _listed_columns(catalog).select(
        table_id(F.col("table_name")).alias("src"),
        column_id(F.col("table_name"), F.col("column_name")).alias("dst"),
        F.lit("HAS_COLUMN").alias("relationship"),
        F.lit(None).cast("string").alias("fk_column"),
        F.lit(None).cast("string").alias("pk_column"))


def foreign_key_edges(catalog: DataFrame) -> DataFrame:
    """FOREIGN_KEY between Table nodes for every inferred link, one per shared key name and
    direction."""
    links = infer_foreign_keys(key_columns(describe_columns(catalog)))
    return links.select(table_id(F.col("fk_table")).alias("src"),
                        table_id(F.col("pk_table")).alias("dst"),
                        F.lit("FOREIGN_KEY").alias("relationship"), "fk_column", "pk_column")


def schema_vertices(catalog: DataFrame) -> DataFrame:
    """One Table node per table name (views included) and one Column node per table column."""
    return table_nodes(catalog).unionByName(column_nodes(catalog))


def schema_edges(catalog: DataFrame) -> DataFrame:
    """HAS_COLUMN from each table to its columns and FOREIGN_KEY for every inferred link."""
    return has_column_edges(catalog).unionByName(foreign_key_edges(catalog))


def match_endpoints(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges whose source and destination both exist among ``vertices`` (two semi joins)."""
    ids = vertices.select("id")
    return (edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
                 .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
                 .select(*EDGE_SCHEMA.names))


class SchemaGraphStore:
    """Vertex and edge tables of a schema graph stored under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = SnapshotTables(spark, root, {"vertices": VERTEX_SCHEMA, "edges": EDGE_SCHEMA})

    def vertices(self) -> DataFrame:
        return self.tables.read("vertices")

    def edges(self) -> DataFrame:
        return self.tables.read("edges")

    def upsert(self, vertices: DataFrame, edges: DataFrame) -> None:
        """Insert absent vertices, then absent edges (an edge is kept only if both ends exist)."""
        self.tables.insert_missing("vertices", vertices, VERTEX_KEY)
        self.tables.insert_missing("edges", match_endpoints(edges, self.vertices()), EDGE_KEY)

    def detach_delete(self, removed_ids: DataFrame) -> None:
        """Remove the given vertices and every edge touching them, as a new snapshot."""
        v, e = detach_delete(self.vertices(), self.edges(), removed_ids)
        self.tables.replace({"vertices": v, "edges": e})

    def reset(self) -> None:
        """Remove every vertex and edge."""
        self.tables.replace({})


def build_schema_graph(spark: SparkSession, catalog: DataFrame, root: str) -> SchemaGraphStore:
    """Build the graph of ``catalog`` and upsert it into the store at ``root``."""
    store = SchemaGraphStore(spark, root)
    store.upsert(schema_vertices(catalog), schema_edges(catalog))
    return store


def extend_schema_graph(spark: SparkSession, catalog: DataFrame, root: str) -> DataFrame:
    """Add a newer export of the catalog to the graph stored at ``root``.

    Returns all stored edges with ``is_current``, which is false for those that the export no longer has.
    Nothing is removed from the store.
    """
    edges = build_schema_graph(spark, catalog, root).edges()
    current = schema_edges(catalog).distinct().withColumn("is_current", F.lit(True)).alias("current")
    same = null_safe_match(edges, current, EDGE_KEY)
    return edges.join(current, same, "left").select(
        *(edges[x] for x in EDGE_SCHEMA.names), F.coalesce("is_current", F.lit(False)).alias("is_current"))


def nodes_of_tables(vertices: DataFrame, tables: DataFrame) -> DataFrame:
    """Ids of the Table nodes of ``tables`` and of all Column nodes of those tables."""
    names = tables.select(F.col("table_name").alias("_t")).distinct()
    owner = F.when(F.col("label") == "Table", F.col("name")).otherwise(F.col("table_name"))
    return vertices.join(names, owner == names["_t"], "left_semi").select("id")


def sample_nodes(vertices: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` vertices with the smallest id in binary string order."""
    return vertices.orderBy("id").limit(n).select("id", "label", "name", "table_name")


def schema_graph_components(catalog: DataFrame) -> DataFrame:
    """Clusters of tables connected by inferred foreign-key links; one row per table."""
    keys = key_columns(describe_columns(catalog))
    tables = catalog.select("table_name").distinct()
    labels = bipartite_components(keys, "table_name", "column_name", nodes=tables)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("table_name", "component", "component_size")


def schema_join_path(catalog: DataFrame, source: str, targets: list[str] | None) -> DataFrame:
    """Fewest links and the smallest shortest table sequence from ``source`` to each target.

    ``targets`` None means every table. Unreachable targets get no row.
    """
    keys = key_columns(describe_columns(catalog))
    reached = bipartite_shortest_paths(keys, "table_name", "column_name", source)
    if targets is not None:
        reached = reached.filter(F.col("table_name").isin(list(targets)))
    return reached.select(F.col("table_name").alias("target_table"), F.col("hops").cast("int"),
                          "path")


# ----------------------------------------------------------------------------- jobs over a folder

def schema_graph_vertices_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upserts the catalog's vertices into a fresh store and returns the stored vertex table."""
    catalog = Feeds(spark, base_dir).catalog_columns
    store = SchemaGraphStore(spark, new_run_dir(spark, "schema_graph"))
    store.tables.insert_missing("vertices", schema_vertices(catalog), VERTEX_KEY)
    return store.vertices()


def build_schema_graph_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Builds and stores the catalog's schema graph; returns the stored edge table.

    A ``root`` kept between runs holds one graph, to which each run adds what is new.
    """
    catalog = Feeds(spark, base_dir).catalog_columns
    store = build_schema_graph(spark, catalog, root or new_run_dir(spark, "schema_graph"))
    return store.edges()


def extend_schema_graph_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Stores the graph of the earlier catalog export, then extends it with the later one."""
    feeds = Feeds(spark, base_dir)
    root = root or new_run_dir(spark, "schema_graph")
    build_schema_graph(spark, feeds.catalog_columns, root)
    return extend_schema_graph(spark, feeds.catalog_columns_later, root)


def detach_delete_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Builds the stored graph, detaches every view and its columns, returns the remaining edges."""
    catalog = Feeds(spark, base_dir).catalog_columns
    store = build_schema_graph(spark, catalog, new_run_dir(spark, "schema_graph"))
    views = catalog.filter(F.col("table_type") == "VIEW").select("table_name")
    store.detach_delete(nodes_of_tables(store.vertices(), views))
    return store.edges()


def reset_schema_graph_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Builds the stored graph, resets it, and reports the vertex and edge counts left (0, 0)."""
    catalog = Feeds(spark, base_dir).catalog_columns
    store = build_schema_graph(spark, catalog, new_run_dir(spark, "schema_graph"))
    store.reset()
    return store.vertices().agg(F.count(F.lit(1)).alias("vertices")).crossJoin(
        store.edges().agg(F.count(F.lit(1)).alias("edges")))


def sample_nodes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sample_nodes(schema_vertices(Feeds(spark, base_dir).catalog_columns), 5)


def most_linked_table(catalog: DataFrame) -> str | None:
    """The table with the most key columns (smallest name on ties), None for an empty catalog."""
    row = (key_columns(describe_columns(catalog)).groupBy("table_name")
           .agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), F.col("table_name")).first())
    return None if row is None else row["table_name"]


def match_pattern_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Walks Table -FOREIGN_KEY-> Table -HAS_COLUMN-> Column from the catalog's most linked table."""
    catalog = Feeds(spark, base_dir).catalog_columns
    return match_pattern(schema_vertices(catalog), schema_edges(catalog), "Table",
                         most_linked_table(catalog) or "", ["FOREIGN_KEY", "HAS_COLUMN"])


def schema_graph_components_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return schema_graph_components(Feeds(spark, base_dir).catalog_columns)


def schema_join_path_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Join paths from the table with the most key columns (smallest name on ties) to all tables."""
    catalog = Feeds(spark, base_dir).catalog_columns
    source = most_linked_table(catalog)
    if source is None:
        return spark.createDataFrame([], "target_table string, hops int, path array<string>")
    return schema_join_path(catalog, source, None)


# ----------------------------------------------------------------------------- reference SQL

SCHEMA_GRAPH_VERTICES_SQL = """
SELECT DISTINCT 'Table:' || table_name AS id, 'Table' AS label, table_name AS name,
       CAST(NULL AS VARCHAR) AS table_name
FROM catalog_columns
UNION ALL
SELECT DISTINCT 'Column:' || length(table_name) || ':' || table_name || ':' || column_name,
       'Column', column_name, table_name
FROM catalog_columns WHERE NOT starts_with(column_name, '#')
"""

BUILD_SCHEMA_GRAPH_SQL = """
WITH cols AS (SELECT DISTINCT table_name, column_name FROM catalog_columns
              WHERE NOT starts_with(column_name, '#')),
keys AS (SELECT * FROM cols WHERE suffix(column_name, '_id'))
SELECT 'Table:' || table_name AS src,
       'Column:' || length(table_name) || ':' || table_name || ':' || column_name AS dst,
       'HAS_COLUMN' AS relationship, CAST(NULL AS VARCHAR) AS fk_column,
       CAST(NULL AS VARCHAR) AS pk_column
FROM cols
UNION ALL
SELECT 'Table:' || a.table_name, 'Table:' || b.table_name, 'FOREIGN_KEY', a.column_name,
       b.column_name
FROM keys a JOIN keys b ON a.column_name = b.column_name AND a.table_name <> b.table_name
"""

EXTEND_SCHEMA_GRAPH_SQL = f"""
WITH later AS ({BUILD_SCHEMA_GRAPH_SQL.replace("catalog_columns", "catalog_columns_later")}),
earlier AS ({BUILD_SCHEMA_GRAPH_SQL})
SELECT *, true AS is_current FROM later
UNION ALL
SELECT *, false FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
"""

SAMPLE_NODES_SQL = "SELECT * FROM (" + SCHEMA_GRAPH_VERTICES_SQL + ") ORDER BY id LIMIT 5"

MATCH_PATTERN_SQL = """
WITH cols AS (SELECT DISTINCT table_name, column_name FROM catalog_columns
              WHERE NOT starts_with(column_name, '#')),
keys AS (SELECT * FROM cols WHERE suffix(column_name, '_id')),
fk AS (SELECT a.table_name AS a, b.table_name AS b
       FROM keys a JOIN keys b ON a.column_name = b.column_name AND a.table_name <> b.table_name)
SELECT 'Table:' || fk.a AS n0, 'Table:' || fk.b AS n1,
       'Column:' || length(c.table_name) || ':' || c.table_name || ':' || c.column_name AS n2
FROM fk JOIN cols c ON c.table_name = fk.b
WHERE fk.a = (SELECT table_name FROM keys GROUP BY table_name ORDER BY count(*) DESC, table_name LIMIT 1)
"""

RESET_SCHEMA_GRAPH_SQL = "SELECT CAST(0 AS BIGINT) AS vertices, CAST(0 AS BIGINT) AS edges"
