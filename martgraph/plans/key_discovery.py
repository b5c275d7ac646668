"""Foreign keys found in the data: which key columns hold values of which table's own key.

Every distinct value is grouped once with all columns that hold it, so no two columns are joined with each other.
Columns go by their numbers until the end, as a row is kept for every distinct value of each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from martgraph.sources.schemas import MART_FEEDS, feed_schema
from martgraph.sources.tables import Feeds

MIN_COVERAGE = 0.95


def discover_foreign_keys(tables: dict[str, DataFrame], min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Pairs of a key column and another table's own key that holds at least ``min_coverage`` of its rows' values.

    Key columns are those whose name ends with ``_id``; a table's own key is its first column. Values compare
    as text; rows with NULL don't count.
    """
    keys = [(name, c) for name, table in tables.items() for c in table.columns if c.endswith("_id")]
    own = [i for i, (name, c) in enumerate(keys) if c == tables[name].columns[0]]

    def held(name: str, table: DataFrame) -> DataFrame:
        columns = [F.struct(F.lit(i).alias("key"), F.col(c).cast("string").alias("value"))
                   for i, (owner, c) in enumerate(keys) if owner == name]
        return table.select(F.explode(F.array(*columns)).alias("x")).select("x.*").filter("value is not null")

    holders = (reduce(DataFrame.unionByName, [held(name, tables[name]) for name in dict.fromkeys(x for x, _ in keys)])
               .groupBy("value", "key").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("value").agg(F.collect_list(F.struct("key", "n")).alias("held_by")))
    # the row without a parent counts all of a child's values
    parents = F.concat(F.array(F.lit(None).cast("int")),
                       F.transform(F.filter("held_by", lambda x: x["key"].isin(own)), lambda x: x["key"]))
    names = F.array(*[F.struct(F.lit(name).alias("table"), F.lit(c).alias("column")) for name, c in keys])
    counts = (holders.select(F.explode("held_by").alias("child"), parents.alias("parents"))
              .select("child", F.explode("parents").alias("parent"))
              .groupBy("child.key", "parent").agg(F.sum("child.n").alias("matched_rows"))
              .select(F.get(names, "key").alias("child"), F.get(names, "parent").alias("parent"), "matched_rows")
              .select(F.col("child.table").alias("child_table"), F.col("child.column").alias("child_column"),
                      F.col("parent.table").alias("parent_table"), F.col("parent.column").alias("parent_column"),
                      "matched_rows"))
    rows = counts.filter("parent_table is null").select("child_table", "child_column",
                                                        F.col("matched_rows").alias("child_rows"))
    itself = (F.col("child_table") == F.col("parent_table")) & (F.col("child_column") == F.col("parent_column"))
    return (counts.filter(F.col("parent_table").isNotNull() & ~itself).join(rows, ["child_table", "child_column"])
            .withColumn("coverage", F.col("matched_rows") / F.col("child_rows"))
            .filter(F.col("coverage") >= min_coverage)
            .select("child_table", "child_column", "parent_table", "parent_column", "child_rows", "matched_rows",
                    "coverage", (F.col("child_column") == F.col("parent_column")).alias("same_name")))


# ----------------------------------------------------------------------------- jobs over a folder

def discover_foreign_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    feeds = Feeds(spark, base_dir)
    return discover_foreign_keys({x: feeds.table(x) for x in MART_FEEDS.values()})


# ----------------------------------------------------------------------------- reference SQL

def _discovery_sql() -> str:
    keys = [(feed, c) for feed in MART_FEEDS.values() for c in feed_schema(feed).names if c.endswith("_id")]
    own = [(feed, feed_schema(feed).names[0]) for feed in MART_FEEDS.values()]
    pairs = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS child_table, '{c}' AS child_column, '{p}' AS parent_table, '{k}' AS parent_column, "
        f"count({c}) AS child_rows, count(*) FILTER ({c} IN (SELECT {k} FROM {p})) AS matched_rows FROM {t}"
        for t, c in keys for p, k in own if (t, c) != (p, k))
    return (f"SELECT *, matched_rows / child_rows AS coverage, child_column = parent_column AS same_name\n"
            f"FROM ({pairs}) WHERE child_rows > 0 AND matched_rows / child_rows >= {MIN_COVERAGE}")


DISCOVER_FOREIGN_KEYS_SQL = _discovery_sql()
