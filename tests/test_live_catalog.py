"""Live session catalog: typed tables, conforming inserts, views, and the catalog listing feeding
the schema graph."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest

from martgraph.plans.catalog import infer_foreign_keys, key_columns, describe_columns
from martgraph.session import new_run_dir
from martgraph.sources import catalog as live
from martgraph.sources.schemas import mart_schema


def test_listing_of_a_created_mart_feeds_key_inference(spark):
    db = f"t_live_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE `{db}` LOCATION '{new_run_dir(spark, 'live')}'")
    for t in ("regions", "customers", "orders"):
        live.create_table(spark, f"{db}.{t}", mart_schema(t))
    live.insert_rows(spark, f"{db}.regions", [("R001", "North", "Xland", "EAST")])
    live.insert_rows(spark, f"{db}.orders",
                     [("O001", "CUST001", "2024-01-31", "R001", 10.005 - 0.005)])
    got = spark.table(f"{db}.orders").first()
    assert got.order_date == dt.date(2024, 1, 31) and got.total_amount == Decimal("10.00")
    live.create_view(spark, f"{db}.v_orders",
                     f"SELECT order_id, region_id FROM {db}.orders")
    listing = live.catalog_listing(spark, db)
    tables = {r[0] for r in live.list_relations(spark, db).collect()}
    assert tables == {"regions", "customers", "orders", "v_orders"}
    links = {(r.fk_table, r.pk_table, r.fk_column)
             for r in infer_foreign_keys(key_columns(describe_columns(listing))).collect()}
    assert ("orders", "regions", "region_id") in links
    assert ("v_orders", "orders", "order_id") in links
    assert ("customers", "orders", "customer_id") in links
    live.drop_tables(spark, [f"{db}.orders"])
    assert "orders" not in {r[0] for r in live.list_relations(spark, db).collect()}


def test_conform_rejects_wrong_width(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        live.conform(df, mart_schema("regions"))
