"""Key discovery, retrieval, catalog changes, company masters and customer value against plain computations."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
import regex

from martgraph.plans import catalog, company_master, history, key_discovery, lifetime_value, retrieval, schema_graph
from martgraph.session import new_run_dir
from martgraph.sources.tables import Feeds
from tests.conftest import assert_same_rows, data_root, duck

LISTING = "table_name string, ordinal int, column_name string, data_type string, comment string, table_type string"


@pytest.mark.parametrize("job, sql", [
    (key_discovery.discover_foreign_keys_job, key_discovery.DISCOVER_FOREIGN_KEYS_SQL),
    (catalog.catalog_listing_diff_job, catalog.CATALOG_LISTING_DIFF_SQL),
    (schema_graph.extend_schema_graph_job, schema_graph.EXTEND_SCHEMA_GRAPH_SQL)])
def test_matches_reference_sql(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        expected = duck(base, sql)
        assert len(expected)
        assert_same_rows(job(spark, base), expected)


def test_swapped_exports_swap_the_changes(spark, sf001):
    feeds = Feeds(spark, sf001)
    there = catalog.catalog_listing_diff(feeds.catalog_columns, feeds.catalog_columns_later).collect()
    back = catalog.catalog_listing_diff(feeds.catalog_columns_later, feeds.catalog_columns).collect()
    swap = {"added": "removed", "removed": "added", "retyped": "retyped"}
    assert {(r[0], r[1], swap[r[2]], r[4], r[3]) for r in there} == set(map(tuple, back))
    assert catalog.catalog_listing_diff(feeds.catalog_columns, feeds.catalog_columns).isEmpty()


def test_an_extended_graph_keeps_all_edges_once(spark, sf001):
    root = new_run_dir(spark, "test_extended_graph")
    first = sorted(map(str, schema_graph.extend_schema_graph_job(spark, sf001, root).collect()))
    assert sorted(map(str, schema_graph.extend_schema_graph_job(spark, sf001, root).collect())) == first
    assert len(set(first)) == len(first)


def plain_context(rows: list, questions: list[str], k: int) -> set[tuple]:
    """Question, rank, table, score, words and joins, table by table."""
    words, keys, columns = defaultdict(set), defaultdict(set), {}
    for r in sorted(rows, key=lambda r: r.ordinal):
        texts = [r.table_name]
        if not r.column_name.startswith("#") and (r.table_name, r.column_name) not in columns:
            columns[r.table_name, r.column_name] = True
            texts += [r.column_name, r.comment or ""]
            if r.column_name.endswith("_id"):
                keys[r.table_name].add(r.column_name)
        words[r.table_name] |= {w.casefold() for t in texts for w in regex.findall(r"[\p{L}\p{Nd}]+", t)}
    out = set()
    for question in questions:
        asked = {w.casefold() for w in regex.findall(r"[\p{L}\p{Nd}]+", question)}
        scored = []
        for table, own in words.items():
            score = round(sum(math.log(len(words) / sum(w in x for x in words.values())) for w in sorted(asked & own)), 6)
            if score > 0:
                scored.append((-score, table, tuple(sorted(asked & own))))
        best = sorted(scored)[:k]
        for rank, (score, table, matched) in enumerate(best, 1):
            joins = tuple(sorted(t for _, t, _ in best if t != table and keys[t] & keys[table]))
            out.add((question, rank, table, -score, matched, joins))
    return out


def test_retrieved_tables(spark, sf001, odd):
    questions = [*retrieval.QUESTIONS, "Region STRASSE, region!", "", "no such thing at all"]
    made_up = spark.createDataFrame([
        ("Straße", 1, "order_id", "string", None, "VIEW"), ("plain", 1, "# col_name", "data_type", "region", "VIEW"),
        ("b", 1, "order_id", "string", "Région region", "VIEW"), ("a", 1, "order_id", "int", "the région; REGION", "VIEW")],
        LISTING)
    for listing in (made_up, Feeds(spark, sf001).catalog_columns, Feeds(spark, odd).catalog_columns):
        got = retrieval.retrieve_schema_context(listing, questions, 10).collect()
        found = {(r.question, r.rank, r.table_name, r.score, tuple(r.matched_words), tuple(r.joins_with)) for r in got}
        assert found == plain_context(listing.collect(), questions, 10) and len(found) == len(got)
        texts = {r.table_name: r.columns_text for r in catalog.schema_context(listing).collect()}
        assert all(r.columns_text == texts[r.table_name] for r in got)


def test_company_masters(spark, sf001, odd):
    for base in (sf001, odd):
        customers = Feeds(spark, base).customers
        pairs = [(r.id_a, r.id_b) for r in history.duplicate_customer_candidates(customers).collect()]
        versions = customers.distinct().collect()
        master = {r.customer_id: r.customer_id for r in versions}
        changed = True
        while changed:
            changed = False
            for a, b in pairs:
                low = min(master[a], master[b])
                changed |= master[a] != low or master[b] != low
                master[a] = master[b] = low
        expected = []
        for company in sorted(set(master.values())):
            own = [r for r in versions if master[r.customer_id] == company]
            own.sort(key=lambda r: (-r.updated_at.timestamp(), r.customer_id))
            expected.append((company, sorted({r.customer_id for r in own}),
                             *(next((r[c] for r in own if r[c] is not None), None) for c in company_master.MASTER_COLUMNS)))
        assert sorted(map(tuple, company_master.customer_master_job(spark, base).collect())) == expected


def test_customer_value_against_the_year_that_followed(spark):
    base = os.path.join(data_root(), "sf0.1")
    feeds = Feeds(spark, base)
    got = lifetime_value.customer_lifetime_value_job(spark, base).toPandas().set_index("customer_id")["expected_revenue"]
    bought = lifetime_value.dated_purchases(feeds.customer_orders, feeds.order_lines).toPandas()
    day = pd.to_datetime(bought.order_date)
    by_year = [bought[day.dt.year == year].groupby("customer_id").revenue.sum().reindex(got.index).fillna(0)
               for year in (2024, 2025)]
    before, actual = by_year
    assert set(got.index) == set(bought[day < "2025"].customer_id) and got.min() >= 0 and got.notna().all()
    assert abs(got.sum() / actual.sum() - 1) <= 0.15
    assert np.abs(got - actual).mean() <= 0.95 * np.abs(before - actual).mean()
    tenth = len(got) // 10
    assert actual[got.nlargest(tenth).index].sum() >= actual[before.nlargest(tenth).index].sum()


def test_customer_value_sees_no_later_order(spark, sf001):
    feeds = Feeds(spark, sf001)
    orders = history.latest_by_key(feeds.customer_orders, "order_id")
    results = [sorted(lifetime_value.customer_lifetime_value(x, feeds.order_lines, dt.date(2024, 7, 1)).collect())
               for x in (orders.filter("order_date < '2024-07-01'"), orders)]
    assert [r.customer_id for r in results[0]] == [r.customer_id for r in results[1]]
    assert np.allclose([r[1] for r in results[0]], [r[1] for r in results[1]])
    nothing = lifetime_value.customer_lifetime_value(orders.limit(0), feeds.order_lines)
    assert nothing.collect() == []
