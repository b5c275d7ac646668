"""The refreshed mart against a full load after every run, with late parents, lost parents and stopped runs."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martgraph.plans import mart_refresh
from martgraph.plans.mart import LOAD_ORDER, load_sales_mart, with_failed_rules
from martgraph.plans.mart_refresh import StoredMart, refresh_sales_mart_job
from martgraph.session import new_run_dir
from martgraph.sources.schemas import mart_schema
from martgraph.sources.tables import Feeds
from tests.conftest import assert_same_rows, duck


class TakenFeeds(Feeds):
    """The feeds as they were before a cut-off."""

    def __init__(self, spark, base_dir, cut_off, without=()):
        super().__init__(spark, base_dir)
        self.cut_off, self.without = cut_off, without

    def table(self, name):
        df = super().table(name)
        if name in self.without:
            df = df.filter(F.crc32(F.col(df.columns[0])) % 5 > 0)
        return df.filter(F.col("updated_at") < F.lit(self.cut_off)) if self.cut_off and "updated_at" in df.columns else df


def assert_equals_full_load(spark, mart, feeds):
    root = new_run_dir(spark, "test_full_load")
    load_sales_mart(spark, feeds, root)
    for table in LOAD_ORDER:
        columns = mart_schema(table).names
        full = spark.read.schema(mart_schema(table)).parquet(f"{root}/{table}")
        quarantined = spark.read.parquet(f"{root}/quarantine/{table}")
        assert mart.table(table).columns == columns
        for got, expected in ((mart.table(table), full), (mart.quarantine(table), quarantined)):
            assert Counter(map(str, got.collect())) == Counter(map(str, expected.collect())), table


def test_counts_match_reference_sql_and_repeats_change_nothing(spark, odd):
    root = new_run_dir(spark, "test_refresh")
    expected = duck(odd, mart_refresh.REFRESH_SALES_MART_SQL)
    assert_same_rows(refresh_sales_mart_job(spark, odd, root), expected)
    assert_same_rows(refresh_sales_mart_job(spark, odd, root), expected)
    mart = StoredMart(spark, root)
    mart.refresh(Feeds(spark, odd), 5)
    again = mart.log().filter("run = 5").agg(*(F.sum(x) for x in ("added", "changed", "removed"))).first()
    assert tuple(again) == (0, 0, 0)


def test_tables_equal_a_full_load_after_every_run(spark, sf001, monkeypatch):
    """Parents arrive late and are lost again, a run stops halfway, and the last one reads new rows only."""
    monkeypatch.setattr(mart_refresh, "CHANGES_BEFORE_REWRITE", 1)
    mart = StoredMart(spark, new_run_dir(spark, "test_refresh"))
    early, late = (dt.datetime(year, 6, 1, tzinfo=dt.timezone.utc) for year in (2024, 2025))
    refresh_table, calls = StoredMart._refresh_table, []

    def stop(self, feeds, table, run, *rest):
        calls.append((table, run))
        if calls.count((table, run)) == 1 and (table, run) == ("order_lines", 2):
            raise RuntimeError("stopped")
        return refresh_table(self, feeds, table, run, *rest)

    monkeypatch.setattr(StoredMart, "_refresh_table", stop)
    mart.refresh(TakenFeeds(spark, sf001, early, ("regions", "customers")), 1, early)
    assert_equals_full_load(spark, mart, TakenFeeds(spark, sf001, early, ("regions", "customers")))
    feeds = TakenFeeds(spark, sf001, None, ("product_taxonomy",))
    with pytest.raises(RuntimeError):
        mart.refresh(feeds, 2, late)
    mart.refresh(feeds, 2, late)
    assert calls.count(("orders", 2)) == 1 and calls.count(("order_lines", 2)) == 2
    assert_equals_full_load(spark, mart, TakenFeeds(spark, sf001, late, ("product_taxonomy",)))
    mart.refresh(Feeds(spark, sf001), 3, None, dt.timedelta(days=1))
    assert_equals_full_load(spark, mart, Feeds(spark, sf001))


def test_only_rows_that_a_run_can_change_are_compared_with_parents(spark, sf001, monkeypatch):
    compared = {}

    def count(rows, table, loaded):
        compared[table] = rows.count()
        return with_failed_rules(rows, table, loaded)

    monkeypatch.setattr(mart_refresh, "with_failed_rules", count)
    feeds, mart = Feeds(spark, sf001), StoredMart(spark, new_run_dir(spark, "test_refresh"))
    cut_off = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    mart.refresh(feeds, 1, cut_off)
    waiting = mart.quarantine("order_lines").count()
    mart.refresh(feeds, 2, None, dt.timedelta(0))
    new = feeds.order_lines.filter(F.col("updated_at") >= F.lit(cut_off)).select("order_line_id").distinct().count()
    assert 0 < compared["order_lines"] <= new + waiting < mart.table("order_lines").count()
