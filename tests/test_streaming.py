"""Streaming jobs: whole-feed results against reference SQL, plus stops, restarts and replays
over a feed split into several files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F, types as T

from martgraph.operators.upsert import UpsertStore
from martgraph.session import new_run_dir
from martgraph.sources.schemas import feed_schema
from martgraph.streaming import jobs
from martgraph.streaming.incremental import IncrementalLineLoad, increment_bounds
from martgraph.streaming.overdue import STREAM_OVERDUE_ORDERS_SQL, stream_overdue_orders_job
from tests.conftest import assert_same_rows, duck

CASES = [
    ("stream_upsert_orders", jobs.stream_upsert_orders_job, jobs.STREAM_UPSERT_ORDERS_SQL),
    ("stream_shipment_status", jobs.stream_shipment_status_job, jobs.STREAM_SHIPMENT_STATUS_SQL),
    ("stream_campaign_response_counts", jobs.stream_campaign_response_counts_job,
     jobs.STREAM_CAMPAIGN_RESPONSE_COUNTS_SQL),
    ("stream_daily_order_totals", jobs.stream_daily_order_totals_job,
     jobs.STREAM_DAILY_ORDER_TOTALS_SQL),
    ("incremental_order_lines_load", jobs.incremental_order_lines_load_job,
     jobs.INCREMENTAL_ORDER_LINES_LOAD_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, odd, name, job, sql):
    for base in (sf01, odd):
        assert_same_rows(job(spark, base), duck(base, sql))


def _split_feed(spark, base, feed, parts):
    """Write the feed as ``parts`` files in updated_at order, the way a stream would receive it."""
    df = spark.read.schema(feed_schema(feed)).parquet(f"{base}/{feed}.parquet")
    edges = df.select(F.percentile_approx(F.unix_micros("updated_at"),
                                          [i / parts for i in range(1, parts)], 10000)).first()[0]
    bounds = [None, *edges, None]
    chunks = []
    for i in range(parts):
        c = df
        if bounds[i] is not None:
            c = c.filter(F.unix_micros("updated_at") > bounds[i])
        if bounds[i + 1] is not None:
            c = c.filter(F.unix_micros("updated_at") <= bounds[i + 1])
        chunks.append(c)
    return chunks


def test_orders_stream_survives_restarts(spark, sf01):
    src = tempfile.mkdtemp(prefix="stream-src-")
    store = new_run_dir(spark, "test_stream")
    chunks = _split_feed(spark, sf01, "customer_orders", 4)
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
        folder = os.path.join(src, f"part{i}")
        # each restart reads one more delivered folder through the same checkpoint
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, name), os.path.join(src, f"batch{i}-{name}"))
        result = jobs.stream_upsert_orders(spark, src, store, file_glob="batch*.parquet")
    # a replayed delivery of the first batch changes nothing
    first = os.path.join(src, "part0")
    for name in os.listdir(first):
        if name.endswith(".parquet"):
            os.link(os.path.join(first, name), os.path.join(src, f"batchreplay-{name}"))
    result = jobs.stream_upsert_orders(spark, src, store, file_glob="batch*.parquet")
    assert_same_rows(result, duck(sf01, jobs.STREAM_UPSERT_ORDERS_SQL))


def test_daily_totals_emit_final_days_early(spark, sf01):
    src = tempfile.mkdtemp(prefix="stream-src-")
    store = new_run_dir(spark, "test_daily")
    chunks = _split_feed(spark, sf01, "customer_orders", 3)
    chunks[0].coalesce(1).write.parquet(os.path.join(src, "part0"))
    for name in os.listdir(os.path.join(src, "part0")):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, "part0", name), os.path.join(src, f"batch0-{name}"))
    from martgraph.streaming.jobs import stream_daily_order_totals
    stream_daily_order_totals(spark, src, store, file_glob="batch*.parquet")
    partial = spark.read.parquet(f"{store}/daily_totals")
    assert partial.count() > 0
    expected = duck(sf01, jobs.STREAM_DAILY_ORDER_TOTALS_SQL)
    final = {d.date(): (n, b) for d, n, b in zip(expected.order_date, expected.orders,
                                                    expected.booked)}
    # days emitted after the first third of the stream are already final
    for r in partial.collect():
        n, b = final[r.order_date]
        assert r.orders == n and (r.booked is None or float(r.booked) == float(b))


def test_incremental_load_resumes_and_ignores_retries(spark, sf01):
    feed = spark.read.schema(feed_schema("order_lines")).parquet(f"{sf01}/order_lines.parquet")
    load = IncrementalLineLoad(spark, new_run_dir(spark, "test_incremental"))
    bounds = increment_bounds(feed, 5)
    load.run(feed, bounds, stop_after=1)
    assert load.completed() == {0}
    load.run(feed, bounds, stop_after=2)
    load.apply(1, feed.filter(F.col("updated_at") <= F.lit(bounds[1])), bounds[1])
    load.run(feed, bounds)
    assert load.completed() == {0, 1, 2, 3, 4}
    assert_same_rows(load.table(), duck(sf01, "SELECT DISTINCT * FROM order_lines"))


def test_overdue_orders_over_several_runs(spark, sf001):
    folder, root = new_run_dir(spark, "test_overdue_feeds"), new_run_dir(spark, "test_overdue_store")
    for upper in ("2024-02-01", "2025-01-15", "2030-01-01"):
        for feed in ("customer_orders", "shipments"):
            rows = spark.read.schema(feed_schema(feed)).parquet(f"{sf001}/{feed}.parquet")
            lower = {"2024-02-01": "1900-01-01", "2025-01-15": "2024-02-01", "2030-01-01": "2025-01-15"}[upper]
            (rows.filter(f"updated_at >= '{lower}' and updated_at < '{upper}'").coalesce(1)
             .write.mode("append").parquet(f"{folder}/{feed}.parquet"))
        found = stream_overdue_orders_job(spark, folder, root)
        limit = f"WITH customer_orders AS (SELECT * FROM main.customer_orders WHERE updated_at < '{upper}'), " \
                f"shipments AS (SELECT * FROM main.shipments WHERE updated_at < '{upper}'),"
        assert_same_rows(found, duck(sf001, STREAM_OVERDUE_ORDERS_SQL.replace("WITH", limit, 1)))
    assert_same_rows(stream_overdue_orders_job(spark, folder, root), duck(sf001, STREAM_OVERDUE_ORDERS_SQL))


def test_store_reads_only_touched_buckets_and_compacts(spark):
    schema = T.StructType.fromDDL("k long, v string, updated_at timestamp")
    store = UpsertStore(spark, new_run_dir(spark, "test_buckets"), schema, "k")

    def rows(version, keys):
        return spark.createDataFrame([(k, f"v{version}", dt.datetime(2024, 1, version)) for k in keys], schema)

    for version in (1, 2, 3):
        store.merge(rows(version, range(0, 40, version)))
    expected = {(k, "v3" if k % 3 == 0 else "v2" if k % 2 == 0 else "v1") for k in range(40)}
    assert store.history().count() > 40
    store.compact(buckets=5)
    assert store.history().count() == 40
    again = UpsertStore(spark, store.root, schema, "k")
    again.merge(rows(2, range(40)))
    again.merge(rows(4, [7]))
    assert {(r.k, r.v) for r in again.read().collect()} == {x for x in expected if x[0] % 3 == 0} | {
        (k, "v2") for k in range(40) if k % 3 and k != 7} | {(7, "v4")}
