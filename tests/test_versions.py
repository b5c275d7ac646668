"""Version operators: latest per key, point-in-time lookup, next-version timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martgraph.operators.versions import as_of_version, latest_by_key, with_next_version


def _versions(spark):
    t = [dt.datetime(2024, 1, d) for d in (1, 10, 20)]
    return spark.createDataFrame([("P1", 10, t[0]), ("P1", 12, t[1]), ("P1", 15, t[2]),
                                  ("P2", 7, t[1])],
                                 "product_id string, price int, updated_at timestamp")


def test_latest_and_earliest(spark):
    v = _versions(spark)
    assert {(r.product_id, r.price) for r in latest_by_key(v, "product_id").collect()} == \
        {("P1", 15), ("P2", 7)}
    assert {(r.product_id, r.price)
            for r in latest_by_key(v, "product_id", newest=False).collect()} == \
        {("P1", 10), ("P2", 7)}


def test_point_in_time_lookup_falls_back_to_earliest(spark):
    facts = spark.createDataFrame(
        [(1, "P1", dt.datetime(2024, 1, 15)), (2, "P1", dt.datetime(2023, 12, 1)),
         (3, "P2", dt.datetime(2024, 1, 5)), (4, "P9", dt.datetime(2024, 1, 5))],
        "_fact_id int, product_id string, at timestamp")
    got = {r._fact_id: r.v_price
           for r in as_of_version(facts, _versions(spark), "product_id", F.col("at")).collect()}
    assert got == {1: 12, 2: 10, 3: 7}


def test_next_version_closes_intervals(spark):
    got = {(r.product_id, r.price): r.valid_to
           for r in with_next_version(_versions(spark), "product_id").collect()}
    assert got[("P1", 10)] == dt.datetime(2024, 1, 10)
    assert got[("P1", 15)] is None and got[("P2", 7)] is None
