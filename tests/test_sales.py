"""Sales relationship tables and revenue reports against reference SQL and a small golden input."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from martgraph.plans import sales
from tests.conftest import assert_same_rows, duck

CASES = [
    ("customer_product", sales.customer_product_job, sales.CUSTOMER_PRODUCT_SQL),
    ("product_region", sales.product_region_job, sales.PRODUCT_REGION_SQL),
    ("monthly_revenue_by_region", sales.monthly_revenue_by_region_job,
     sales.MONTHLY_REVENUE_BY_REGION_SQL),
    ("top_products_per_region", sales.top_products_per_region_job,
     sales.TOP_PRODUCTS_PER_REGION_SQL),
    ("order_total_reconciliation", sales.order_total_reconciliation_job,
     sales.ORDER_TOTAL_RECONCILIATION_SQL),
    ("partner_customer_summary", sales.partner_customer_summary_job,
     sales.PARTNER_CUSTOMER_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, odd, name, job, sql):
    for base in (sf01, odd):
        assert_same_rows(job(spark, base), duck(base, sql))


def _golden(spark):
    orders = spark.createDataFrame(
        [("O1", "A", dt.date(2024, 1, 10), "R1"), ("O2", "A", dt.date(2024, 3, 5), "R1"),
         ("O3", "B", None, "R1"), ("O4", "A", dt.date(2024, 2, 1), "R2"),
         ("O5", "B", dt.date(2024, 4, 1), "R2")],
        "order_id string, customer_id string, order_date date, region_id string")
    orders = orders.selectExpr("*", "CAST(NULL AS decimal(12,2)) AS total_amount",
                               "TIMESTAMP'2024-01-01 00:00:00' AS updated_at")
    lines = spark.createDataFrame(
        [("L1", "O1", "P1", 2, Decimal("20.00")), ("L2", "O1", "P1", 3, Decimal("29.50")),
         ("L3", "O2", "P1", 1, Decimal("10.00")), ("L4", "O3", "P1", 1, Decimal("9.99")),
         ("L5", "O4", "P2", None, None), ("L6", "O9", "P1", 5, Decimal("50.00"))],
        "order_line_id string, order_id string, product_id string, quantity int, "
        "net_amount decimal(10,2)")
    return orders, lines


def test_golden_customer_product(spark):
    orders, lines = _golden(spark)
    got = {tuple(r) for r in sales.customer_product(orders, lines).collect()}
    assert got == {("A", "P1", 2, dt.date(2024, 3, 5)), ("A", "P2", 1, dt.date(2024, 2, 1)),
                   ("B", "P1", 1, None)}


def test_golden_product_region(spark):
    orders, lines = _golden(spark)
    got = {tuple(r) for r in sales.product_region(orders, lines).collect()}
    assert got == {("P1", "R1", 7, Decimal("69.49"), 2.33), ("P2", "R2", None, None, None)}


def test_product_competitor_is_full_cross_product_and_stable(spark, sf01):
    a = sales.product_competitor_job(spark, sf01)
    b = sales.product_competitor_job(spark, sf01)
    products = duck(sf01, "SELECT count(DISTINCT product_id) n FROM products")["n"][0]
    competitors = duck(sf01, "SELECT count(DISTINCT competitor_id) n FROM competitors")["n"][0]
    assert a.count() == products * competitors
    assert a.exceptAll(b).count() == 0
    stats = a.selectExpr("min(overlap_score)", "max(overlap_score)").first()
    assert 0 <= stats[0] and stats[1] <= 100
