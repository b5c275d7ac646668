"""Mart loading: counts against reference SQL, quarantine rules, reruns and the demo rebuild."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from martgraph.plans import mart
from martgraph.session import new_run_dir
from martgraph.sources.tables import Feeds
from tests.conftest import assert_same_rows, duck


def test_load_counts_match_reference_sql(spark, sf01, odd):
    for base in (sf01, odd):
        assert_same_rows(mart.load_sales_mart_job(spark, base), duck(base, mart.LOAD_SALES_MART_SQL))


def test_load_registers_views_and_rerun_replaces(spark, sf01):
    feeds = Feeds(spark, sf01)
    first = {r[0]: r[2] for r in mart.load_sales_mart(spark, feeds,
                                                       new_run_dir(spark, "t_mart")).collect()}
    second = {r[0]: r[2] for r in mart.load_sales_mart(spark, feeds,
                                                        new_run_dir(spark, "t_mart")).collect()}
    assert first == second
    assert spark.table("orders").count() == first["orders"]
    assert spark.table("product_region").count() > 0
    lines = spark.table("order_lines")
    orders = spark.table("orders")
    assert lines.join(orders, "order_id", "left_anti").count() == 0


def test_demo_rebuild_twice_gives_same_contents(spark, sf001):
    database = f"t_demo_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '{new_run_dir(spark, 'demo')}'")
    feeds = Feeds(spark, sf001)
    a = {r[0]: r[1] for r in mart.rebuild_demo_mart(spark, feeds, database).collect()}
    lines_a = spark.table(f"{database}.order_lines").collect()
    b = {r[0]: r[1] for r in mart.rebuild_demo_mart(spark, feeds, database).collect()}
    lines_b = spark.table(f"{database}.order_lines").collect()
    assert a == b and sorted(lines_a) == sorted(lines_b)
    assert a["orders"] == 120 and a["order_lines"] == 349 and a["shipments"] == 249
    assert a["returns"] == 99 and a["campaign_responses"] == 119
    assert a["product_competitor"] == a["products"] * a["competitors"]
    stored_orders = spark.table(f"{database}.orders").select("order_id")
    assert spark.table(f"{database}.order_lines").join(stored_orders, "order_id",
                                                       "left_anti").count() == 0
    assert spark.table(f"{database}.product_competitor").agg(F.max("overlap_score")).first()[0] <= 100


def test_schema_graph_of_the_live_demo_mart(spark, sf001):
    from martgraph.plans import schema_graph
    from martgraph.plans.catalog import describe_columns, infer_foreign_keys, key_columns
    from martgraph.sources.catalog import catalog_listing
    database = f"t_graph_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '{new_run_dir(spark, 'demo')}'")
    mart.rebuild_demo_mart(spark, Feeds(spark, sf001), database).collect()
    listing = catalog_listing(spark, database).cache()
    tables_only = listing.filter(F.col("table_type") != "VIEW")
    keys = key_columns(describe_columns(tables_only))
    assert describe_columns(tables_only).count() == 58 and keys.count() == 23
    assert infer_foreign_keys(keys).count() == 26
    vertices = schema_graph.schema_vertices(listing)
    edges = schema_graph.schema_edges(listing)
    assert vertices.filter("label = 'Table'").count() == 14
    assert vertices.count() == 84
    assert edges.filter("relationship = 'FOREIGN_KEY'").count() == 58
    assert edges.count() == 128
