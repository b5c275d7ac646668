"""Current states, validity intervals, deduplication, upserts and duplicate detection."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest

from martgraph.operators.upsert import UpsertStore
from martgraph.plans import history
from martgraph.session import new_run_dir
from martgraph.sources.schemas import feed_schema
from tests.conftest import assert_same_rows, duck

CASES = [
    ("current_customers", history.current_customers_job, history.CURRENT_CUSTOMERS_SQL),
    ("current_products", history.current_products_job, history.CURRENT_PRODUCTS_SQL),
    ("shipment_current_status", history.shipment_current_status_job,
     history.SHIPMENT_CURRENT_STATUS_SQL),
    ("customer_history_scd2", history.customer_history_scd2_job, history.CUSTOMER_HISTORY_SCD2_SQL),
    ("dedupe_order_lines", history.dedupe_order_lines_job, history.DEDUPE_ORDER_LINES_SQL),
    ("upsert_orders", history.upsert_orders_job, history.UPSERT_ORDERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, odd, name, job, sql):
    for base in (sf01, odd):
        assert_same_rows(job(spark, base), duck(base, sql))


def test_upsert_ignores_split_order_and_replays(spark, sf01):
    feed = spark.read.schema(feed_schema("customer_orders")).parquet(
        f"{sf01}/customer_orders.parquet")
    late = feed.filter("updated_at >= TIMESTAMP'2024-06-01'")
    early = feed.filter("updated_at < TIMESTAMP'2024-06-01'")
    store = UpsertStore(spark, new_run_dir(spark, "test_upsert"), feed_schema("customer_orders"),
                        "order_id")
    for batch in (late, early, late, early):
        store.merge(batch)
    expected = duck(sf01, history.UPSERT_ORDERS_SQL)
    assert_same_rows(store.read(), expected)
    assert store.last_applied() is not None


def test_scd2_merge_closes_previous_current_row(spark):
    cols = "customer_id string, customer_name string, segment string, email string, " \
           "phone string, region_id string, partner_id string, updated_at timestamp"
    t1, t2, t3 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))
    first = spark.createDataFrame([("C1", "A", "SMB", None, None, "R1", None, t1),
                                   ("C1", "A", "SMB", None, None, "R1", None, t1),
                                   ("C2", "B", "SMB", None, None, "R1", None, t1)], cols)
    hist = history.customer_history(first)
    new = spark.createDataFrame([("C1", "A", "Enterprise", None, None, "R2", None, t2),
                                 ("C1", "A", "Enterprise", None, None, "R2", None, t3)], cols)
    merged = {(r.customer_id, r.valid_from): (r.valid_to, r.is_current)
              for r in history.merge_customer_history(hist, new).collect()}
    assert merged == {("C1", t1): (t2, False), ("C1", t2): (t3, False), ("C1", t3): (None, True),
                      ("C2", t1): (None, True)}


def _norm(v):
    if v is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", v).split()).lower()


def test_duplicate_candidates_against_brute_force(spark, sf01, odd):
    for base in (sf01, odd):
        pdf = spark.read.parquet(f"{base}/customers.parquet").toPandas()
        recs = [(r.customer_id, _norm(r.email), _norm(r.customer_name), r.region_id)
                for r in pdf.itertuples()]
        expected = {}
        for a in recs:
            for b in recs:
                if a[0] < b[0]:
                    e = a[1] is not None and a[1] != "" and a[1] == b[1]
                    n = a[2] is not None and a[2] == b[2] and a[3] == b[3] and a[3] is not None
                    if e or n:
                        prev = expected.get((a[0], b[0]), (False, False))
                        expected[(a[0], b[0])] = (prev[0] or e, prev[1] or n)
        want = {k: ("both" if e and n else "email" if e else "name_region")
                for k, (e, n) in expected.items()}
        got = {(r[0], r[1]): r[2]
               for r in history.duplicate_customer_candidates_job(spark, base).collect()}
        assert got == want
