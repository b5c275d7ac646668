"""Constraint checks, orphans, anomalies and lateness against reference SQL."""

from __future__ import annotations

import pytest

from martgraph.plans import quality
from tests.conftest import assert_same_rows, duck

CASES = [
    ("check_not_null", quality.check_not_null_job, quality.CHECK_NOT_NULL_SQL),
    ("check_primary_key", quality.check_primary_key_job, quality.CHECK_PRIMARY_KEY_SQL),
    ("check_foreign_key", quality.check_foreign_key_job, quality.CHECK_FOREIGN_KEY_SQL),
    ("mart_orphan_report", quality.mart_orphan_report_job, quality.MART_ORPHAN_REPORT_SQL),
    ("feed_profile", quality.feed_profile_job, quality.FEED_PROFILE_SQL),
    ("quarantine_invalid_order_lines", quality.quarantine_invalid_order_lines_job,
     quality.QUARANTINE_INVALID_ORDER_LINES_SQL),
    ("suspicious_refunds", quality.suspicious_refunds_job, quality.SUSPICIOUS_REFUNDS_SQL),
    ("shipment_anomalies", quality.shipment_anomalies_job, quality.SHIPMENT_ANOMALIES_SQL),
    ("unit_price_vs_list", quality.unit_price_vs_list_job, quality.UNIT_PRICE_VS_LIST_SQL),
    ("late_arrival_report", quality.late_arrival_report_job, quality.LATE_ARRIVAL_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, odd, name, job, sql):
    for base in (sf01, odd):
        assert_same_rows(job(spark, base), duck(base, sql))


def test_not_null_report_has_all_21_columns(spark, sf01):
    assert quality.check_not_null_job(spark, sf01).count() == 21


def test_golden_orphan_line_only(spark):
    from decimal import Decimal

    from martgraph.operators.constraints import check_foreign_key
    orders = spark.createDataFrame([("O1",), ("O2",), ("O3",), ("O4",), ("O5",)], "order_id string")
    lines = spark.createDataFrame(
        [("L1", "O1", Decimal("20.00")), ("L2", "O1", Decimal("29.50")), ("L6", "O9", None),
         ("L6", "O9", None), ("L7", None, None)],
        "order_line_id string, order_id string, net_amount decimal(10,2)")
    got = [r.order_line_id for r in quality.orphan_order_lines(lines, orders).collect()]
    assert got == ["L6"]
    assert check_foreign_key(lines, orders, "order_id").count() == 2
