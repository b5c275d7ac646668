"""Catalog jobs: clean a raw table-catalog listing and infer foreign keys from key column names.

The raw listing has one row per line of a table's column listing. Partitioned tables add header
rows whose names start with '#' and then repeat their partition column; those are not columns.
A *key column* is one whose name ends with ``_id`` (case-sensitive, untrimmed), and two different
tables are linked when they share a key column name: the rule is symmetric, never links a table to
itself, and ignores types, values and declared constraints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from martgraph.sources.tables import Feeds


def is_header(col: str = "column_name"):
    return F.col(col).startswith("#")


def describe_columns(catalog: DataFrame) -> DataFrame:
    """One row per (table_name, column_name) with its data_type and position renumbered from 1.

    A name listed twice in one table keeps the row with the smallest ordinal.
    """
    cols = catalog.filter(~is_header()).select("table_name", "column_name", "data_type", "ordinal")
    first = Window.partitionBy("table_name", "column_name").orderBy("ordinal")
    kept = cols.withColumn("_n", F.row_number().over(first)).filter("_n = 1").drop("_n")
    listing = Window.partitionBy("table_name").orderBy("ordinal")
    return kept.select("table_name", "column_name", "data_type",
                       F.row_number().over(listing).cast("int").alias("ordinal"))


def key_columns(columns: DataFrame) -> DataFrame:
    """(table_name, column_name) of the key columns: names ending with '_id', case-sensitive."""
    return (columns.filter(F.col("column_name").endswith("_id"))
                   .select("table_name", "column_name").distinct())


def infer_foreign_keys(keys: DataFrame, salt_buckets: int = 8) -> DataFrame:
    """Every ordered pair of different tables sharing a key column name, both directions.

    A name shared by k tables yields k(k-1) rows, which is the definition of the output. The
    self-join is salted: one side is spread over ``salt_buckets`` buckets by table and the other
    replicated once per bucket, so a name shared by a large share of all tables is joined by
    ``salt_buckets`` tasks rather than one.
    """
    fk = keys.select(F.col("table_name").alias("fk_table"), F.col("column_name").alias("fk_column"),
                     F.pmod(F.xxhash64("table_name"), F.lit(salt_buckets)).alias("_salt"))
    pk = (keys.select(F.col("table_name").alias("pk_table"), F.col("column_name").alias("pk_column"))
              .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))))
    joined = fk.join(pk, (fk["fk_column"] == pk["pk_column"]) & (fk["_salt"] == pk["_salt"]))
    return (joined.filter(F.col("fk_table") != F.col("pk_table"))
                  .select("fk_table", "pk_table", "fk_column", "pk_column"))


def list_tables(catalog: DataFrame) -> DataFrame:
    """One row per table (views included): its type as listed and its number of columns."""
    return (catalog.groupBy("table_name")
                   .agg(F.min_by("table_type", "ordinal").alias("table_type"),
                        F.count_distinct(F.when(~is_header(), F.col("column_name")))
                         .alias("column_count")))


def catalog_key_names(keys: DataFrame) -> DataFrame:
    """Per key column name: the tables sharing it and the links it yields, k(k-1)."""
    counts = keys.groupBy("column_name").agg(F.count_distinct("table_name").alias("table_count"))
    return counts.withColumn("link_count", F.col("table_count") * (F.col("table_count") - 1))


def key_type_conflicts(columns: DataFrame) -> DataFrame:
    """Key column names shared by tables under different data types.

    Inference links columns by name alone, so a shared name with several types marks links between
    incompatible columns. ``conflicting_links`` counts the ordered table pairs whose types differ:
    k(k-1) minus the pairs within each type, computed from per-type counts without forming pairs.
    """
    keys = columns.filter(F.col("column_name").endswith("_id"))
    per_type = (keys.groupBy("column_name", "data_type")
                    .agg(F.count_distinct("table_name").alias("_k")))
    per_name = keys.groupBy("column_name").agg(F.count_distinct("table_name").alias("table_count"))
    agg = (per_type.groupBy("column_name")
                   .agg(F.count(F.lit(1)).alias("type_count"),
                        F.array_sort(F.collect_list("data_type")).alias("data_types"),
                        F.sum(F.col("_k") * (F.col("_k") - 1)).alias("_same")))
    return (agg.join(per_name, "column_name")
               .filter(F.col("type_count") > 1)
               .select("column_name", "table_count", "type_count", "data_types",
                       (F.col("table_count") * (F.col("table_count") - 1) - F.col("_same"))
                       .alias("conflicting_links")))


def schema_context(catalog: DataFrame, include_tables: list[str] | None = None) -> DataFrame:
    """One retrieval-ready description per table: ``columns_text`` ('name type' in column order,
    joined by ', ') and ``related_tables``, the sorted other tables sharing a key column name.

    Links are computed over the whole catalog; ``include_tables`` (None or empty for all) only
    chooses which descriptions are returned.
    """
    columns = describe_columns(catalog)
    tables = catalog.select("table_name").distinct()
    if include_tables:
        tables = tables.filter(F.col("table_name").isin(list(include_tables)))
    text = (columns.groupBy("table_name")
                   .agg(F.array_join(F.transform(
                       F.array_sort(F.collect_list(F.struct("ordinal", "column_name", "data_type"))),
                       lambda s: F.concat_ws(" ", s["column_name"], s["data_type"])), ", ")
                       .alias("columns_text")))
    links = infer_foreign_keys(key_columns(describe_columns(catalog)))
    related = (links.select(F.col("fk_table").alias("table_name"), "pk_table").distinct()
                    .groupBy("table_name")
                    .agg(F.array_sort(F.collect_list("pk_table")).alias("related_tables")))
    return (tables.join(text, "table_name", "left").join(related, "table_name", "left")
                .select("table_name", F.coalesce("columns_text", F.lit("")).alias("columns_text"),
                        F.coalesce("related_tables", F.array().cast("array<string>"))
                         .alias("related_tables")))


def catalog_listing_diff(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Tables and columns that only one export has or whose type differs.

    ``column_name`` is NULL for a table itself, whose type is its table_type.
    """

    def items(catalog: DataFrame, type_name: str) -> DataFrame:
        tables = list_tables(catalog).select("table_name", F.lit(None).cast("string").alias("column_name"),
                                             F.col("table_type").alias(type_name))
        columns = describe_columns(catalog).select("table_name", "column_name", F.col("data_type").alias(type_name))
        return tables.unionByName(columns).select(F.struct("table_name", "column_name").alias("item"), type_name,
                                                  F.lit(True).alias(f"in_{type_name}"))

    change = (F.when(F.col("in_old_type").isNull(), "added").when(F.col("in_new_type").isNull(), "removed")
              .when(~F.col("old_type").eqNullSafe(F.col("new_type")), "retyped"))
    return (items(earlier, "old_type").join(items(later, "new_type"), "item", "full_outer")
            .withColumn("change", change).filter("change is not null")
            .select("item.table_name", "item.column_name", "change", "old_type", "new_type"))


# ----------------------------------------------------------------------------- jobs over a folder

def describe_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe_columns(Feeds(spark, base_dir).catalog_columns)


def key_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return key_columns(describe_columns(Feeds(spark, base_dir).catalog_columns))


def infer_foreign_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return infer_foreign_keys(key_columns(describe_columns(Feeds(spark, base_dir).catalog_columns)))


def list_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return list_tables(Feeds(spark, base_dir).catalog_columns)


def catalog_key_names_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_key_names(key_columns(describe_columns(Feeds(spark, base_dir).catalog_columns)))


def key_type_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return key_type_conflicts(describe_columns(Feeds(spark, base_dir).catalog_columns))


def schema_context_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return schema_context(Feeds(spark, base_dir).catalog_columns, include_tables=None)


def catalog_listing_diff_job(spark: SparkSession, base_dir: str) -> DataFrame:
    feeds = Feeds(spark, base_dir)
    return catalog_listing_diff(feeds.catalog_columns, feeds.catalog_columns_later)


# ----------------------------------------------------------------------------- reference SQL

_COLUMNS_CTE = """
cols AS (
  SELECT table_name, column_name, data_type, ordinal FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY ordinal) AS n
    FROM catalog_columns WHERE NOT starts_with(column_name, '#')) WHERE n = 1),
described AS (
  SELECT table_name, column_name, data_type,
         CAST(row_number() OVER (PARTITION BY table_name ORDER BY ordinal) AS INT) AS ordinal
  FROM cols),
keys AS (SELECT DISTINCT table_name, column_name FROM described
         WHERE suffix(column_name, '_id'))
"""

DESCRIBE_COLUMNS_SQL = "WITH " + _COLUMNS_CTE + "SELECT * FROM described"

KEY_COLUMNS_SQL = "WITH " + _COLUMNS_CTE + "SELECT * FROM keys"

INFER_FOREIGN_KEYS_SQL = "WITH " + _COLUMNS_CTE + """
SELECT a.table_name AS fk_table, b.table_name AS pk_table, a.column_name AS fk_column,
       b.column_name AS pk_column
FROM keys a JOIN keys b ON a.column_name = b.column_name AND a.table_name <> b.table_name
"""

LIST_TABLES_SQL = """
SELECT table_name, arg_min(table_type, ordinal) AS table_type,
       count(DISTINCT CASE WHEN NOT starts_with(column_name, '#') THEN column_name END)
         AS column_count
FROM catalog_columns GROUP BY table_name
"""

CATALOG_KEY_NAMES_SQL = "WITH " + _COLUMNS_CTE + """
SELECT column_name, count(DISTINCT table_name) AS table_count,
       count(DISTINCT table_name) * (count(DISTINCT table_name) - 1) AS link_count
FROM keys GROUP BY column_name
"""

KEY_TYPE_CONFLICTS_SQL = "WITH " + _COLUMNS_CTE + """,
k AS (SELECT * FROM described WHERE suffix(column_name, '_id')),
pairs AS (SELECT a.column_name, count(*) FILTER (WHERE a.data_type <> b.data_type) AS conflicting
          FROM k a JOIN k b ON a.column_name = b.column_name AND a.table_name <> b.table_name
          GROUP BY 1)
SELECT column_name, count(DISTINCT table_name) AS table_count,
       count(DISTINCT data_type) AS type_count,
       list_sort(list(DISTINCT data_type)) AS data_types,
       any_value(pairs.conflicting) AS conflicting_links
FROM k JOIN pairs USING (column_name)
GROUP BY column_name HAVING count(DISTINCT data_type) > 1
"""

SCHEMA_CONTEXT_SQL = "WITH " + _COLUMNS_CTE + """,
links AS (SELECT DISTINCT a.table_name AS t, b.table_name AS other
          FROM keys a JOIN keys b ON a.column_name = b.column_name
                                  AND a.table_name <> b.table_name),
rel AS (SELECT t, list_sort(list(other)) AS related FROM links GROUP BY t),
txt AS (SELECT table_name,
               string_agg(column_name || ' ' || data_type, ', ' ORDER BY ordinal) AS columns_text
        FROM described GROUP BY table_name)
SELECT txt.table_name, columns_text, coalesce(related, []::VARCHAR[]) AS related_tables
FROM txt LEFT JOIN rel ON rel.t = txt.table_name
"""

_ITEMS_SQL = """
SELECT table_name, NULL AS column_name, arg_min(table_type, ordinal) AS type FROM {table} GROUP BY table_name
UNION ALL
SELECT table_name, column_name, arg_min(data_type, ordinal) FROM {table} WHERE NOT starts_with(column_name, '#')
GROUP BY table_name, column_name
"""

CATALOG_LISTING_DIFF_SQL = f"""
WITH a AS ({_ITEMS_SQL.format(table="catalog_columns")}), b AS ({_ITEMS_SQL.format(table="catalog_columns_later")})
SELECT coalesce(a.table_name, b.table_name) AS table_name, coalesce(a.column_name, b.column_name) AS column_name,
       CASE WHEN a.table_name IS NULL THEN 'added' WHEN b.table_name IS NULL THEN 'removed' ELSE 'retyped' END AS change,
       a.type AS old_type, b.type AS new_type
FROM a FULL JOIN b ON a.table_name = b.table_name AND coalesce(a.column_name, '#') = coalesce(b.column_name, '#')
WHERE a.table_name IS NULL OR b.table_name IS NULL OR a.type <> b.type
"""
