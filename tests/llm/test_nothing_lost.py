"""Passages, benchmark items and secrets that are easily overlooked."""

from __future__ import annotations

import random
import time

import pytest

from martgraph.llm import contamination, page_text, secrets


def _words(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(9000)}" for _ in range(n)]


def test_short_benchmark_items_match_word_for_word(spark):
    docs = spark.createDataFrame([(1, "so The  quick\nfox ran"), (2, "the quick brown fox"), (3, "fox")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "the quick fox"), (8, "fox"), (9, " ")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.distance) for r in contamination.benchmark_leaks(docs, items).collect()}
    assert found == {(1, 7, 0), (1, 8, 0), (2, 8, 0), (3, 8, 0)}
    assert contamination.drop_contaminated(docs, items).count() == 3
    assert {r.doc_id for r in contamination.drop_contaminated(docs, items, least_words=3).collect()} == {2, 3}


@pytest.mark.parametrize("text, value", [
    # made-up credentials
    ('PASSWORD_FOR_THE_EUROPEAN_PRODUCTION_DATABASE = "Winter!x"', "Winter!x"),
    ('password = "' + '\\"a' * 50_000 + '"', '\\"a' * 50_000),
])
def test_names_and_values_of_any_length(spark, text, value):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [r.candidate for r in secrets.find_candidates(docs).collect()] == [value]


def test_parts_that_all_articles_share_stay(spark):
    page = ("<div><p>All rights reserved</p></div><article><h2>Summary</h2><p>Story {0}</p>"
            "<div class=search><p>How to search</p></div></article>")
    rows = [(i, "http://f.example/x", page.format(i)) for i in range(12)]
    found = page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Summary\nStory {i}\nHow to search" for i in range(12)}


def test_many_unclosed_tags_take_little_time():
    start = time.process_time()
    page_text.read_blocks("<p>Story</p>" + "<a href=x " * 100_000)
    assert time.process_time() - start < 1
