"""Campaign, shipping, basket and approximate reports: reference SQL or exact brute force."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

import pytest

from martgraph.plans import baskets, campaigns, sales, shipping
from tests.conftest import assert_same_rows, duck

CASES = [
    ("campaign_performance", campaigns.campaign_performance_job, campaigns.CAMPAIGN_PERFORMANCE_SQL),
    ("campaign_attributed_revenue", campaigns.campaign_attributed_revenue_job,
     campaigns.CAMPAIGN_ATTRIBUTED_REVENUE_SQL),
    ("campaign_segment_targeting", campaigns.campaign_segment_targeting_job,
     campaigns.CAMPAIGN_SEGMENT_TARGETING_SQL),
    ("shipment_lead_times", shipping.shipment_lead_times_job, shipping.SHIPMENT_LEAD_TIMES_SQL),
    ("order_fulfillment_status", shipping.order_fulfillment_status_job,
     shipping.ORDER_FULFILLMENT_STATUS_SQL),
    ("product_pair_cooccurrence", baskets.product_pair_cooccurrence_job,
     baskets.PRODUCT_PAIR_COOCCURRENCE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, odd, name, job, sql):
    for base in (sf01, odd):
        assert_same_rows(job(spark, base), duck(base, sql))


def test_days_that_several_responses_cover_attribute_an_order_once(spark):
    at = dt.datetime(2025, 6, 1)
    responses = spark.createDataFrame(
        [("A", "C1", dt.date(2025, 1, 1)), ("A", "C1", dt.date(2025, 1, 20)), ("A", "C1", dt.date(2025, 4, 1)),
         ("B", "C1", dt.date(2025, 1, 25)), ("B", "C1", None)],
        "campaign_id string, customer_id string, response_date date")
    orders = spark.createDataFrame(
        [("O1", "C1", dt.date(2025, 1, 25), at), ("O2", "C1", dt.date(2025, 2, 19), at),
         ("O3", "C1", dt.date(2025, 2, 20), at), ("O4", "C1", dt.date(2025, 5, 1), at),
         ("O5", "C1", dt.date(2025, 3, 31), at), ("O6", "C2", dt.date(2025, 1, 25), at)],
        "order_id string, customer_id string, order_date date, updated_at timestamp")
    lines = spark.createDataFrame(
        [(f"L{i}", f"O{i}", Decimal(10 ** i)) for i in (1, 2, 3, 4, 5, 6)],
        "order_line_id string, order_id string, net_amount decimal(12,2)")
    revenue = campaigns.campaign_attributed_revenue(responses, orders, lines)
    assert {tuple(r) for r in revenue.collect()} == {
        ("A", 3, 1, Decimal("10110.00")), ("B", 3, 1, Decimal("1110.00"))}
    # the broadcast of a side of the join would grow with the responses
    plan = revenue._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def _rank_ok(values, estimate, q, tol):
    """The estimate is an observed value whose rank range (ties span several ranks) comes within
    ``tol`` of the quantile ``q``."""
    n = len(values)
    at_most = sum(1 for v in values if v <= estimate) / n
    below = sum(1 for v in values if v < estimate) / n
    return estimate in values and below - tol <= q <= at_most + tol


def test_delivery_quantiles_within_rank_error(spark, sf01):
    exact = duck(sf01, f"""
        SELECT coalesce(lower(trim(regexp_replace(carrier, '\\s+', ' ', 'g'))), 'unknown') AS c,
               list(CAST(delivery_date - ship_date AS INT)) AS days FROM (
          SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY shipment_id
            ORDER BY updated_at DESC) rn FROM shipments) WHERE rn = 1)
        WHERE lower(trim(regexp_replace(status, '\\s+', ' ', 'g'))) = 'delivered'
          AND ship_date IS NOT NULL AND delivery_date IS NOT NULL GROUP BY 1""")
    want = {r.c: list(r.days) for r in exact.itertuples()}
    got = shipping.approx_delivery_quantiles_job(spark, sf01).collect()
    assert {r.carrier for r in got} == set(want)
    for r in got:
        vals = sorted(want[r.carrier])
        assert r.shipments == len(vals)
        assert _rank_ok(vals, r.p50_days, 0.5, 0.01) and _rank_ok(vals, r.p90_days, 0.9, 0.01)


def test_order_value_quantiles_within_rank_error(spark, sf01):
    exact = duck(sf01, """
        WITH o AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id
            ORDER BY updated_at DESC) rn FROM customer_orders) WHERE rn = 1),
        v AS (SELECT order_id, sum(net_amount) AS value FROM (SELECT DISTINCT order_line_id,
              order_id, net_amount FROM order_lines) GROUP BY 1 HAVING sum(net_amount) IS NOT NULL)
        SELECT region_id, list(CAST(value AS DOUBLE)) AS vals FROM o JOIN v USING (order_id)
        GROUP BY 1""")
    want = {r.region_id: sorted(r.vals) for r in exact.itertuples()}
    got = sales.approx_order_value_quantiles_job(spark, sf01).collect()
    assert {r.region_id for r in got} == set(want)
    for r in got:
        vals = want[r.region_id]
        assert r.orders == len(vals)
        for q, est in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(vals, float(est), q, 0.01)


def test_distinct_buyers_estimate_within_bounds(spark, sf01):
    exact = duck(sf01, """
        WITH o AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id
            ORDER BY updated_at DESC) rn FROM customer_orders) WHERE rn = 1)
        SELECT l.product_id, count(DISTINCT o.customer_id) AS n
        FROM order_lines l JOIN o ON l.order_id = o.order_id GROUP BY 1""")
    want = dict(zip(exact.product_id, exact.n))
    got = {r[0]: r[1] for r in sales.approx_distinct_customers_by_product_job(spark, sf01).collect()}
    assert set(got) == set(want)
    for p, true in want.items():
        assert abs(got[p] - true) <= max(0.1 * true, 10)


def test_frequent_sets_match_exact_counts(spark, odd):
    got = {tuple(r[0]): (r[1], r[2]) for r in baskets.frequent_product_sets_job(spark, odd).collect()}
    pdf = duck(odd, "SELECT order_id, list(DISTINCT product_id) AS items FROM order_lines GROUP BY 1")
    sets = [set(x) for x in pdf["items"]]
    threshold = 0.001 * len(sets)
    counts = {}
    for s in sets:
        for k in (1, 2):
            for combo in itertools.combinations(sorted(s), k):
                counts[combo] = counts.get(combo, 0) + 1
    small = {c: n for c, n in counts.items() if n >= threshold}
    assert {c: v for c, v in got.items() if len(c) <= 2} == {c: (len(c), n) for c, n in small.items()}
    for items, (size, n) in got.items():
        assert n == sum(1 for s in sets if set(items) <= s) and n >= threshold
        for sub in itertools.combinations(items, size - 1):
            assert size == 1 or sub in got
