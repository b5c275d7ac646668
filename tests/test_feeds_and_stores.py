"""Feeds stored as folders of part files, loads of growing feeds, and stores kept between runs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck
from martgraph.plans.catalog import schema_context
from martgraph.plans.schema_graph import build_schema_graph_job
from martgraph.session import new_run_dir
from martgraph.sources.catalog import create_table, insert_rows
from martgraph.sources.schemas import feed_schema
from martgraph.streaming import jobs
from martgraph.streaming.incremental import IncrementalLineLoad, increment_bounds


@pytest.mark.parametrize("feed, job, sql", [
    ("customer_orders", jobs.stream_upsert_orders_job, jobs.STREAM_UPSERT_ORDERS_SQL),
    ("shipments", jobs.stream_shipment_status_job, jobs.STREAM_SHIPMENT_STATUS_SQL),
    ("campaign_responses", jobs.stream_campaign_response_counts_job,
     jobs.STREAM_CAMPAIGN_RESPONSE_COUNTS_SQL),
    ("customer_orders", jobs.stream_daily_order_totals_job, jobs.STREAM_DAILY_ORDER_TOTALS_SQL),
])
def test_streams_read_folders_of_part_files(spark, sf001, feed, job, sql):
    folder = new_run_dir(spark, "test_feed_folder")
    rows = spark.read.schema(feed_schema(feed)).parquet(f"{sf001}/{feed}.parquet")
    rows.repartition(3).write.parquet(f"{folder}/{feed}.parquet")
    root = new_run_dir(spark, "test_stream_store")
    assert_same_rows(job(spark, folder, root), duck(sf001, sql))
    assert_same_rows(job(spark, folder, root), duck(sf001, sql))


def test_load_resumes_on_a_grown_feed(spark, sf001):
    feed = spark.read.schema(feed_schema("order_lines")).parquet(f"{sf001}/order_lines.parquet")
    early = feed.filter(F.col("updated_at") <= F.lit(increment_bounds(feed, 2)[0]))
    load = IncrementalLineLoad(spark, new_run_dir(spark, "test_grown_feed"))
    load.run(early, increment_bounds(early, 3), stop_after=2)
    load.run(feed, increment_bounds(feed, 4))
    assert_same_rows(load.table(), duck(sf001, "SELECT DISTINCT * FROM order_lines"))


def test_load_takes_lines_that_reach_the_feed_late(spark, sf001):
    feed = spark.read.schema(feed_schema("order_lines")).parquet(f"{sf001}/order_lines.parquet")
    load = IncrementalLineLoad(spark, new_run_dir(spark, "test_late_lines"))
    for delivered in ("order_line_id like '%3'", "order_line_id not like '%7'", "true"):
        load.run(feed.filter(delivered), increment_bounds(feed, 2))
    assert_same_rows(load.table(), duck(sf001, "SELECT DISTINCT * FROM order_lines"))


def test_schema_graph_is_kept_between_runs(spark, sf001):
    root = new_run_dir(spark, "test_graph_store")
    first = build_schema_graph_job(spark, sf001, root).count()
    assert build_schema_graph_job(spark, sf001, root).count() == first > 0


def test_decimal_literals_keep_their_value(spark):
    create_table(spark, "exact_prices", spark.createDataFrame(
        [], "id string, price decimal(10,2), day date").schema)
    insert_rows(spark, "exact_prices", [("a", Decimal("12345678.91"), "2024-01-02"), ("b", 3, None),
                                        ("c", None, "2024-01-03")])
    rows = {r.id: (r.price, r.day) for r in spark.table("exact_prices").collect()}
    spark.sql("DROP TABLE exact_prices")
    assert rows == {"a": (Decimal("12345678.91"), dt.date(2024, 1, 2)), "b": (Decimal("3.00"), None),
                    "c": (None, dt.date(2024, 1, 3))}


def test_tables_without_columns_are_described(spark):
    catalog = spark.createDataFrame(
        [("empty", 1, "# Partition Information", "", None, "MANAGED"),
         ("sales", 1, "order_id", "string", None, "MANAGED")],
        "table_name string, ordinal int, column_name string, data_type string, comment string, "
        "table_type string")
    rows = {r.table_name: (r.columns_text, r.related_tables) for r in schema_context(catalog).collect()}
    assert rows == {"empty": ("", []), "sales": ("order_id string", [])}
