"""Loading the typed sales mart.

``load_sales_mart`` turns the raw feeds into the eleven mart tables: it keeps the current version
of every key, quarantines current rows whose declared foreign key has no loaded parent (checked in
dependency order against the tables already written), writes every table as a new snapshot and
registers the tables and the three relationship views in the session. A rerun writes a new
snapshot and re-points the views, so it replaces rather than appends.

``rebuild_demo_mart`` recreates the demonstration mart inside a catalog database: drop tables
children first, create them with their declared types (as external tables in a fresh folder, so a
drop never deletes files), load master rows, generate the five transaction tables from the stored
tables, and define the relationship views.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from martgraph.plans import generate
from martgraph.plans.sales import customer_product, product_competitor, product_region
from martgraph.session import new_run_dir
from martgraph.sources.catalog import create_table
from martgraph.sources.schemas import (DECLARED_FOREIGN_KEYS, MART_FEEDS, NOT_NULL_COLUMNS,
                                       mart_schema)
from martgraph.sources.tables import Feeds
from martgraph.operators.versions import latest_by_key

# Load order: every table after the tables its declared foreign keys point to.
LOAD_ORDER = ["regions", "product_taxonomy", "products", "customers", "competitors", "orders",
              "order_lines", "shipments", "returns", "campaigns", "campaign_responses"]
# Drop order: children before parents.
DROP_ORDER = ["campaign_responses", "campaigns", "returns", "shipments", "order_lines", "orders",
              "customers", "products", "product_taxonomy", "regions", "competitors"]
MASTER_TABLES = ["regions", "product_taxonomy", "products", "customers", "competitors", "campaigns"]


def current_rows(feed: DataFrame, table: str) -> DataFrame:
    """Current version per key (greatest updated_at; identical repeats once), mart columns."""
    schema = mart_schema(table)
    key = schema.names[0]
    if "updated_at" in feed.columns:
        feed = latest_by_key(feed, key)
    else:
        feed = feed.dropDuplicates([key])
    return feed.select(*schema.names)


def with_failed_rules(rows: DataFrame, table: str, loaded: dict[str, DataFrame]) -> DataFrame:
    """Adds ``_failed``, the declared NOT NULL and foreign-key rules that a row of ``table`` breaks.

    ``loaded`` holds the loaded rows of the tables that its foreign keys point to."""
    checks = [(f"not_null:{c}", F.col(c).isNull()) for c in NOT_NULL_COLUMNS[table]]
    for child, col, parent, pkey in DECLARED_FOREIGN_KEYS:
        if child != table:
            continue
        flag = f"_has_{col}"
        parents = loaded[parent].select(F.col(pkey).alias(f"_p_{col}"), F.lit(True).alias(flag)).distinct()
        rows = rows.join(parents, rows[col] == F.col(f"_p_{col}"), "left").drop(f"_p_{col}")
        checks.append((f"foreign_key:{col}->{parent}", F.col(col).isNotNull() & F.col(flag).isNull()))
    failed = F.filter(F.array(*[F.when(test, F.lit(name)) for name, test in checks]), lambda x: x.isNotNull())
    return rows.withColumn("_failed", failed)


def load_sales_mart(spark: SparkSession, feeds: Feeds, out_dir: str) -> DataFrame:
    """Load the mart into ``out_dir`` and return (table_name, rows_read, rows_loaded,
    rows_quarantined) per mart table. Quarantined rows go to ``out_dir/quarantine/<table>`` with
    the list of failed rules."""
    loaded: dict[str, DataFrame] = {}
    summary = []
    for table in LOAD_ORDER:
        feed = feeds.table(MART_FEEDS[table])
        cur = current_rows(feed, table)
        cur = with_failed_rules(cur, table, loaded)
        path = f"{out_dir}/{table}"
        cur = cur.cache()
        cur.filter(F.size("_failed") == 0).select(*mart_schema(table).names).write.parquet(path)
        (cur.filter(F.size("_failed") > 0).select(*mart_schema(table).names,
                                                  F.col("_failed").alias("failed_rules"))
            .write.parquet(f"{out_dir}/quarantine/{table}"))
        counts = cur.agg(F.count_if(F.size("_failed") == 0).alias("loaded"),
                         F.count_if(F.size("_failed") > 0).alias("quarantined")).first()
        summary.append((table, feed.count(), counts["loaded"], counts["quarantined"]))
        cur.unpersist()
        loaded[table] = spark.read.schema(mart_schema(table)).parquet(path)
    for table, df in loaded.items():
        df.createOrReplaceTempView(table)
    orders_v = loaded["orders"].withColumn("updated_at", F.lit(None).cast("timestamp"))
    customer_product(orders_v, loaded["order_lines"]).createOrReplaceTempView("customer_product")
    product_region(orders_v, loaded["order_lines"]).createOrReplaceTempView("product_region")
    product_competitor(loaded["products"], loaded["competitors"], seed=0) \
        .createOrReplaceTempView("product_competitor")
    return spark.createDataFrame(summary, "table_name string, rows_read bigint, rows_loaded bigint, "
                                          "rows_quarantined bigint")


def rebuild_demo_mart(spark: SparkSession, feeds: Feeds, database: str,
                      seed: int = generate.DEFAULT_SEED,
                      as_of: dt.date = generate.DEFAULT_AS_OF) -> DataFrame:
    """Recreate the demonstration mart in ``database`` and return (table_name, row_count) for
    the eleven tables and the product-competitor view."""
    db = f"`{database}`"
    for view in ("customer_product", "product_region", "product_competitor"):
        spark.sql(f"DROP VIEW IF EXISTS {db}.{view}")
    for table in DROP_ORDER:
        spark.sql(f"DROP TABLE IF EXISTS {db}.{table}")
    # Fresh external locations: the drops above only remove catalog entries, never files.
    location = new_run_dir(spark, "demo_mart_tables")
    for table in LOAD_ORDER:
        create_table(spark, f"{db}.{table}", mart_schema(table), location=f"{location}/{table}")

    def stored(table: str) -> DataFrame:
        return spark.table(f"{database}.{table}")

    def insert(table: str, df: DataFrame) -> None:
        df.select(*mart_schema(table).names).write.insertInto(f"{database}.{table}")

    for table in MASTER_TABLES:
        insert(table, feeds.table(MART_FEEDS[table]))
    insert("orders", generate.generate_orders(stored("customers"), stored("regions"), 120, seed,
                                              as_of))
    insert("order_lines", generate.generate_order_lines(stored("orders"), stored("products"), 349,
                                                        seed))
    insert("shipments", generate.generate_shipments(stored("orders"), 249, seed, as_of))
    insert("returns", generate.generate_returns(stored("order_lines"), 99, 250, seed, as_of))
    insert("campaign_responses", generate.generate_campaign_responses(
        stored("campaigns"), stored("customers"), 119, seed, as_of))

    # lines are reduced to one row per order and product first, so that orders need no distinct count
    spark.sql(f"""
        CREATE OR REPLACE VIEW {db}.customer_product AS
        WITH bought AS (SELECT DISTINCT order_id, product_id FROM {db}.order_lines)
        SELECT customer_id, product_id, count(*) AS order_count, max(order_date) AS last_purchase_date
        FROM bought JOIN {db}.orders USING (order_id)
        GROUP BY customer_id, product_id""")
    spark.sql(f"""
        CREATE OR REPLACE VIEW {db}.product_region AS
        WITH sold AS (SELECT order_id, product_id, sum(quantity) AS units, sum(net_amount) AS amount
                      FROM {db}.order_lines GROUP BY order_id, product_id)
        SELECT product_id, region_id, sum(units) AS units_sold, sum(amount) AS revenue,
               round(sum(units) / count(*), 2) AS growth_rate
        FROM sold JOIN {db}.orders USING (order_id)
        GROUP BY product_id, region_id""")
    overlap = f"{location}/product_competitor"
    product_competitor(stored("products"), stored("competitors"), seed=seed).write.parquet(overlap)
    spark.sql(f"CREATE OR REPLACE VIEW {db}.product_competitor AS SELECT * FROM parquet.`{overlap}`")

    counts = [stored(t).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in LOAD_ORDER]
    counts.append(spark.table(f"{database}.product_competitor")
                  .agg(F.count(F.lit(1)).alias("row_count"))
                  .select(F.lit("product_competitor").alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


# ----------------------------------------------------------------------------- jobs over a folder

def load_sales_mart_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_sales_mart(spark, Feeds(spark, base_dir), new_run_dir(spark, "sales_mart"))


def rebuild_demo_mart_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuilds the demonstration mart in a database of its own, located in a fresh folder."""
    database = f"demo_mart_{uuid.uuid4().hex[:12]}"
    location = new_run_dir(spark, "demo_mart")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    counts = rebuild_demo_mart(spark, Feeds(spark, base_dir), database)
    return spark.createDataFrame(counts.collect(), counts.schema)


# ----------------------------------------------------------------------------- reference SQL

def _load_sql() -> str:
    parts = []
    cur = {}
    for table in LOAD_ORDER:
        feed = MART_FEEDS[table]
        key = mart_schema(table).names[0]
        if table in ("regions", "product_taxonomy", "competitors", "campaigns"):
            cur[table] = f"(SELECT DISTINCT ON ({key}) * FROM {feed})"
        else:
            cur[table] = (f"(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY "
                          f"{key} ORDER BY updated_at DESC) AS rn FROM {feed}) WHERE rn = 1)")
    ok = {}
    for table in LOAD_ORDER:
        conds = [f"{c} IS NOT NULL" for c in NOT_NULL_COLUMNS[table]]
        for child, col, parent, pkey in DECLARED_FOREIGN_KEYS:
            if child == table:
                conds.append(f"({col} IS NULL OR {col} IN (SELECT {pkey} FROM ok_{parent}))")
        ok[table] = f"ok_{table} AS (SELECT * FROM {cur[table]} WHERE {' AND '.join(conds)})"
        parts.append(ok[table])
    body = ",\n".join(parts)
    rows = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {MART_FEEDS[t]}) AS rows_read, "
        f"(SELECT count(*) FROM ok_{t}) AS rows_loaded, "
        f"(SELECT count(*) FROM {cur[t]}) - (SELECT count(*) FROM ok_{t}) AS rows_quarantined"
        for t in LOAD_ORDER)
    return f"WITH {body}\n{rows}"


LOAD_SALES_MART_SQL = _load_sql()
