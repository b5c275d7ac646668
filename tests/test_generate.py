"""Generators: ids, bounds, shares, determinism under any partitioning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martgraph.functions.keys import keyed_position
from martgraph.plans import generate
from martgraph.sources.tables import Feeds


def test_orders_shape_bounds_and_determinism(spark, sf01):
    f = Feeds(spark, sf01)
    a = generate.generate_orders(f.customers, f.regions, n=1200, seed=7)
    b = generate.generate_orders(f.customers.repartition(5), f.regions.repartition(3), n=1200, seed=7)
    assert a.exceptAll(b).count() == 0 and a.count() == 1200
    assert a.select("order_id").distinct().count() == 1200
    assert a.filter("order_id = 'O001'").count() == 1 and a.filter("order_id = 'O1000'").count() == 1
    stats = a.agg(F.min("order_date"), F.max("order_date"), F.min("total_amount"),
                  F.max("total_amount")).first()
    assert stats[0] >= dt.date(2025, 1, 2) and stats[1] <= dt.date(2026, 1, 1)
    assert float(stats[2]) >= 100 and float(stats[3]) < 5100
    known = f.customers.select("customer_id").distinct()
    assert a.join(known, "customer_id", "left_anti").count() == 0
    assert a.dropna().count() == 1200
    assert dict(a.dtypes)["total_amount"] == "decimal(12,2)"


def test_order_lines_net_amount_is_exact(spark, sf01):
    f = Feeds(spark, sf01)
    lines = generate.generate_order_lines(f.customer_orders, f.products, n=2000, seed=3)
    bad = lines.filter(F.col("net_amount") != F.round(F.col("quantity") * F.col("unit_price")
                                                      - F.col("discount"), 2))
    assert bad.count() == 0
    assert lines.agg(F.min("quantity"), F.max("quantity")).first() == (1, 5)


def test_shares_at_scale(spark, sf01):
    f = Feeds(spark, sf01)
    n = 100_000
    ship = generate.generate_shipments(f.customer_orders, n=n, seed=1)
    delivered = ship.filter("status = 'Delivered'").count() / n
    assert abs(delivered - 0.8) < 0.01
    assert abs(ship.filter("carrier = 'DHL'").count() / n - 0.5) < 0.01
    gaps = ship.select(F.datediff("delivery_date", "ship_date").alias("d")).agg(
        F.min("d"), F.max("d")).first()
    assert gaps == (0, 6)
    ret = generate.generate_returns(f.order_lines, n=n, seed=1)
    shares = {r[0]: r[1] / n for r in ret.groupBy("reason").count().collect()}
    assert abs(shares["Defective"] - 0.40) < 0.01
    assert abs(shares["Wrong Item"] - 0.42) < 0.01
    assert abs(shares["Customer Dissatisfaction"] - 0.18) < 0.01
    assert ret.select("order_line_id").distinct().count() <= 250
    resp = generate.generate_campaign_responses(f.campaigns, f.customers, n=n, seed=1)
    assert abs(resp.filter("response_type = 'Clicked'").count() / n - 0.6) < 0.01
    per_campaign = resp.groupBy("campaign_id").count().agg(F.min("count"), F.max("count")).first()
    campaigns = f.campaigns.select("campaign_id").distinct().count()
    assert abs(per_campaign[0] / n - 1 / campaigns) < 0.01 and abs(per_campaign[1] / n - 1 / campaigns) < 0.01


def test_returns_reach_only_lowest_numbered_lines(spark):
    lines = spark.createDataFrame([(f"OL{i:03d}",) for i in range(1, 400)], "order_line_id string")
    ret = generate.generate_returns(lines, n=5000, lines_eligible=250, seed=9)
    numbers = ret.select(F.regexp_extract("order_line_id", r"(\d+)$", 1).cast("int").alias("k"))
    assert numbers.agg(F.max("k")).first()[0] <= 250


def test_positions_beyond_32_bits(spark):
    total = 10 ** 11
    drawn = spark.range(20_000).select(keyed_position(5, "test", "id", total).alias("p"))
    low, high, different, odd = drawn.agg(F.min("p"), F.max("p"), F.count_distinct("p"), F.avg(F.col("p") % 2)).first()
    assert 0 <= low < total / 1000 and total * 0.999 < high < total
    assert different > 19_990 and abs(odd - 0.5) < 0.02


def test_keys_are_drawn_evenly_and_only_from_the_parent(spark):
    parent = spark.createDataFrame([(f"K{i % 50}",) for i in range(200)] + [(None,)], "k string")
    rows = spark.range(20_000).withColumnRenamed("id", "_i")
    shares = {r.k: r["count"] for r in generate.draw_key(rows, parent, "k", 1, "test").groupBy("k").count().collect()}
    assert set(shares) == {f"K{i}" for i in range(50)} and sum(shares.values()) == 20_000
    assert all(300 < n < 500 for n in shares.values())
    assert generate.draw_key(rows, parent.filter("k is null"), "k", 1, "test").filter("k is null").count() == 20_000
