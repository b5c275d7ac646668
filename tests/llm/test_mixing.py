"""Mixing of sources against a plain computation of the targets and the promises of the sample."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from martgraph.llm import mixing
from martgraph.llm.mixing import mix_documents_job, mix_sources, mixed_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
KIND = "doc_id long, text string, source string, size string, `Target` int"


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share out all words by weight, again and again, until no source has too many."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    full: set = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        open_ = [s for s in order if s not in full]
        total = sum(weight[s] for s in open_)
        targets = {s: 3 * sizes[s] if s in full else rest * weight[s] / total for s in order}
        over = {s for s in open_ if targets[s] > 3 * sizes[s]}
        if not over:
            return targets
        full |= over


def check(rows, docs: dict[int, tuple[str | None, str | None]]) -> None:
    size = {i: len(WORD.findall(text or "")) for i, (text, _) in docs.items()}
    of_source = Counter()
    for i, (_, source) in docs.items():
        of_source[source] += size[i]
    targets = plain_targets(dict(of_source))
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    taken, largest = Counter(), Counter()
    for r in rows:
        source = docs[r.doc_id][1]
        assert (r.size, r.source_size) == (size[r.doc_id], of_source[source])
        assert r.target == pytest.approx(targets[source])
        least = int(targets[source] // of_source[source]) if of_source[source] else 0
        assert r.taken in ([r.size * least, r.size * (least + 1)] if least < 3 else [3 * r.size])
        taken[source] += r.taken
        largest[source] = max(largest[source], r.size)
    for source in of_source:
        assert abs(taken[source] - targets[source]) <= largest[source] / 2 + 1e-6


@pytest.fixture(scope="module")
def docs() -> dict[int, tuple[str | None, str | None]]:
    rng = random.Random(4)
    sources = ["a", "B", "é", "", None, "hot", "hot", "hot", "hot", "\U0001f600", "￮"]
    out = {i: (" ".join("word" for _ in range(int(rng.paretovariate(1.2)) % 3000)), rng.choice(sources))
           for i in range(1500)}
    return out | {5000: (None, "hot"), 5001: ("", "empty"), 5002: (" \n\x0b ", None), 5003: ("one", "tiny"),
                  5004: ("x " * 20_000, "a"), 5005: ("no break\x1cword", "é")}


@pytest.mark.parametrize("bucket, sources", [(50_000, 100_000), (20, 0)])
def test_mix(spark, docs, monkeypatch, bucket, sources):
    monkeypatch.setattr(mixing, "BUCKET_DOCUMENTS", bucket)
    monkeypatch.setattr(mixing, "SOURCES_IN_MEMORY", sources)
    frame = spark.createDataFrame([(i, *x, "extra", 1) for i, x in docs.items()], KIND)
    mix = mix_sources(frame.repartition(5)).collect()
    check(mix, docs)
    assert sorted(mix_sources(frame.repartition(2, "text")).collect()) == sorted(mix)


def test_weights_prefer_documents(spark):
    from pyspark.sql import functions as F
    rows = [(i, "w " * 10, "half" if i % 2 else "twice", None, None) for i in range(4000)]
    frame = spark.createDataFrame(rows, KIND)
    weight = F.when(F.col("doc_id") % 4 < 2, 9.0).otherwise(1.0)
    taken = Counter((r.source, r.doc_id % 4 < 2) for r in mix_sources(frame, weight).collect() if r.copies == 1)
    assert taken["half", True] > 2 * taken["half", False] > 0


def test_mixed_documents_repeat_by_epoch(spark, docs):
    frame = spark.createDataFrame([(i, *x, "extra", 1) for i, x in docs.items()], KIND)
    mix = mix_sources(frame)
    copies = {r.doc_id: r.copies for r in mix.collect()}
    rows = mixed_documents(frame, mix).select("doc_id", "epoch").collect()
    assert sorted(map(tuple, rows)) == [(i, k + 1) for i in sorted(copies) for k in range(copies[i])]


def test_no_documents_and_no_words(spark):
    assert mix_sources(spark.createDataFrame([], KIND)).collect() == []
    row, = mix_sources(spark.createDataFrame([(1, None, None, None, None)], KIND)).collect()
    assert (row.size, row.target, row.taken) == (0, 0.0, 0)


def test_documents_of_a_folder(spark, sf001):
    got = mix_documents_job(spark, sf001)
    assert got.columns == ["doc_id", "size", "source_size", "target", "taken"]
    table = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    check(got.collect(), {r.doc_id: (r.text, r.source) for r in table})
