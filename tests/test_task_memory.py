"""Steps over the large feeds keep no state that grows with an input file, and repeat no large join."""

from __future__ import annotations

import pytest

from martgraph.operators.versions import one_per_key
from martgraph.plans import entity_retrieval
from martgraph.plans.baskets import basket_items
from martgraph.plans.communities import _join_best
from martgraph.plans.key_discovery import discover_foreign_keys
from martgraph.plans.quality import mart_orphan_report
from martgraph.plans.sales import customer_product, product_region
from martgraph.sources.tables import Feeds


def plan_of(df) -> list[str]:
    """The physical plan's lines, from the result down to the scans."""
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def steps_at_scans(plan: list[str], column: str) -> list[str]:
    """For every scan that reads ``column``, the steps between it and the next shuffle or join."""
    found = []
    for scan in (i for i, x in enumerate(plan) if "FileScan" in x and column in x):
        found.append("\n".join(plan[max(i for i in range(scan) if "Exchange" in plan[i] or "Join" in plan[i]):scan]))
    return found


@pytest.mark.parametrize("query", [
    lambda f: customer_product(f.customer_orders, f.order_lines), lambda f: product_region(f.customer_orders, f.order_lines),
    lambda f: basket_items(f.order_lines)])
def test_repeated_lines_are_looked_for_after_the_shuffle(spark, sf001, query):
    steps = steps_at_scans(plan_of(query(Feeds(spark, sf001))), "product_id")
    assert steps and not any("Aggregate" in x for x in steps)


def test_one_per_key_drops_repeats_and_keeps_nulls(spark):
    rows = [("a", 1), ("a", 1), ("b", None), ("b", None), (None, 2)]
    found = one_per_key(spark.createDataFrame(rows, "key string, x int"), "key")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(set(rows), key=str)


def test_orphans_are_found_before_keys_are_counted(spark, sf001):
    steps = steps_at_scans(plan_of(mart_orphan_report(Feeds(spark, sf001))), "_id")
    assert len(steps) == 20 and not any("Aggregate" in x for x in steps)


def test_keys_are_grouped_by_number(spark):
    tables = {"parents": spark.createDataFrame([("x",), ("y",)], "parent_id string"),
              "children": spark.createDataFrame([("1", "x"), ("2", "x"), ("3", None)], "child_id string, owner_id string")}
    found = discover_foreign_keys(tables)
    assert [tuple(r) for r in found.collect()] == [("children", "owner_id", "parents", "parent_id", 2, 2, 1.0, False)]
    grouped = [x for x in plan_of(found) if "Aggregate" in x and "value" in x]
    assert grouped and not any("table" in x for x in grouped)


def test_a_turn_of_communities_reads_links_once(spark):
    links = spark.createDataFrame([(1, 2, 3)], "customer long, product long, weight long").checkpoint()
    labels = spark.createDataFrame([(0, 2, 2)], "attempt int, product long, label long")
    degrees = {x: spark.createDataFrame([(i, 3)], f"{x} long, degree long") for i, x in ((1, "customer"), (2, "product"))}
    best = _join_best(links, "customer", "product", labels, degrees, 3)
    assert sum("ExistingRDD" in x and "weight" in x for x in plan_of(best)) == 1
    assert [tuple(r) for r in best.collect()] == [(0, 1, 2)]


def test_a_hub_is_split_and_many_questions_share_rounds(spark, monkeypatch):
    monkeypatch.setattr(entity_retrieval, "NEIGHBOURS", 16)
    monkeypatch.setattr(entity_retrieval, "TOGETHER", 2)
    edges = spark.createDataFrame([("hub", f"n{i}") for i in range(200)], "src string, dst string")
    _, links = entity_retrieval._neighbours(edges)
    sizes = [len(r.others) for r in links.collect()]
    assert sum(sizes) == 400 and max(sizes) < 50
    starts = spark.createDataFrame([(f"q{i}", "hub") for i in range(3)], "question string, node_id string")
    scores = {(r.question, r.node_id): r.score for r in entity_retrieval.walk_scores(edges, starts).collect()}
    assert len(scores) == 3 * 201
    assert all(abs(x - (2 / 3 if node == "hub" else 1 / 600)) < 1e-10 for (_, node), x in scores.items())


def test_orders_of_a_pair_need_no_distinct_count(spark, sf001):
    feeds = Feeds(spark, sf001)
    assert not any("distinct" in x for x in plan_of(customer_product(feeds.customer_orders, feeds.order_lines)))


def test_repeats_in_a_basket_are_dropped_after_their_own_shuffle(spark, sf001):
    steps = "\n".join(plan_of(basket_items(Feeds(spark, sf001).order_lines))).split("Exchange")
    assert max(x.count("Aggregate") for x in steps) == 2
