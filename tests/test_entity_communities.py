"""Communities of the purchase graph and entities retrieved by walks over the sales graph."""

from __future__ import annotations

import numpy as np
import pytest

from martgraph.plans.communities import communities, purchase_communities_job
from martgraph.plans.entity_graph import sales_entity_edges
from martgraph.plans.entity_retrieval import QUESTIONS, entity_names, retrieve_entity_context
from martgraph.plans.retrieval import words_of
from martgraph.plans.sales import customer_product
from martgraph.sources.tables import Feeds


def check_communities(links, found) -> float:
    """Every node is in one connected community; returns the modularity."""
    label = {r.node_id: r.community for r in found}
    assert len(label) == len(found) and set(label) == {x for a, b, _ in links for x in (a, b)}
    top = {x: x for x in label}

    def root(x):
        while top[x] != x:
            top[x] = top[top[x]]
            x = top[x]
        return x

    total = within = 0
    degree = dict.fromkeys(label.values(), 0)
    for a, b, w in links:
        total += w
        degree[label[a]] += w
        degree[label[b]] += w
        if label[a] == label[b]:
            within += w
            low, high = sorted((root(a), root(b)))
            top[high] = low
    assert {x: root(x) for x in label} == label
    sizes = {r.community: r.community_size for r in found}
    assert all(sizes[x] == list(label.values()).count(x) for x in list(sizes)[:50])
    return within / total - sum((d / 2 / total) ** 2 for d in degree.values())


def test_purchase_communities_are_connected_and_better_than_chance(spark, sf01):
    feeds = Feeds(spark, sf01)
    links = [(f"Customer:{r.customer_id}", f"Product:{r.product_id}", r.order_count)
             for r in customer_product(feeds.customer_orders, feeds.order_lines).collect()]
    assert check_communities(links, purchase_communities_job(spark, sf01).collect()) >= 0.1


def test_clear_communities_are_found_in_any_order(spark):
    links = [(f"c{g}{i}", f"p{g}{j}", 3) for g in range(4) for i in range(5) for j in range(3)] + [("c00", "p10", 1)]
    results = [{tuple(r) for r in communities(spark.createDataFrame(x, "customer string, product string, weight long")).collect()}
               for x in (links, links[::-1])]
    assert results[0] == results[1] == {(x, f"c{x[1]}0", 8) for a, b, _ in links for x in (a, b)}
    assert communities(spark.createDataFrame([], "customer string, product string, weight long")).count() == 0


def test_entity_context_equals_a_dense_solution(spark, sf001, k=5):
    feeds = Feeds(spark, sf001)
    edges = sales_entity_edges(feeds.customer_orders, feeds.order_lines, feeds.customers, feeds.products,
                               feeds.product_taxonomy, feeds.campaign_responses).select("src", "dst").cache()
    names = entity_names(feeds)
    name = dict(tuple(r) for r in names.collect())
    links = {(a, b) for a, b in (tuple(r) for r in edges.collect()) if a != b}
    nodes = sorted({x for link in links for x in link}, key=str.encode)
    at = {x: i for i, x in enumerate(nodes)}
    step = np.zeros((len(nodes), len(nodes)))
    for a, b in links:
        step[at[a], at[b]] = step[at[b], at[a]] = 1
    step /= step.sum(axis=0)
    expected = {}
    for question in QUESTIONS:
        named = np.array([bool(words_of(name.get(x) or "") & words_of(question)) for x in nodes])
        if named.any():
            score = np.linalg.solve(np.eye(len(nodes)) - 0.5 * step, 0.5 * named / named.sum()).round(10)
            for label in {x.split(":")[0] for x in nodes}:
                own = [i for i in np.argsort(-score, kind="stable") if nodes[i].startswith(label + ":") and score[i] > 0]
                expected |= {(question, label, r + 1, nodes[i], name.get(nodes[i]), bool(named[i])): score[i]
                             for r, i in enumerate(own[:k])}
    found = {tuple(r)[:6]: r.score for r in retrieve_entity_context(edges, names, QUESTIONS, k).collect()}
    assert found == pytest.approx(expected, abs=1.5e-10) and expected
