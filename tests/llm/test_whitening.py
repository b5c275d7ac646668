"""Whitening against an eigendecomposition of the exact covariance."""

from __future__ import annotations

import os
from fractions import Fraction

import numpy as np
import pytest

from martgraph.llm.whitening import whitened_embeddings, whitened_embeddings_job

COLUMNS = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


def check(rows, vectors: dict[int, list[float]], rank: int = 4) -> None:
    """``rows`` against numpy over all distinct vectors at once."""
    steps = {i: np.floor(256 * np.array(v)).astype(np.int64) for i, v in vectors.items()}
    fitted = np.array(sorted({tuple(x.tolist()) for x in steps.values()}))
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = fitted - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    found = {(r.vec_id, r.component): r for r in rows}
    assert len(found) == len(rows) == len(vectors) * rank
    for k in range(rank):
        expected = np.array([(steps[i] - sums / n) @ directions[:, k] / np.sqrt(values[k]) for i in vectors])
        got = np.array([found[i, k + 1].whitened for i in vectors])
        assert min(abs(got - expected).max(), abs(got + expected).max()) < 1e-6
        assert found[next(iter(vectors)), k + 1].explained == pytest.approx(values[k] / values.sum(), rel=1e-6)
    for i in vectors:
        row = found[i, 1]
        assert row.n == n and row.identity_error < 1e-8
        assert row.deviation == sum((Fraction(n) * int(x) - int(s))**2 for x, s in zip(steps[i], sums))


def frame(spark, vectors):
    rows = [(i, None if v is None else list(map(float, v)) if None not in v else v, "extra") for i, v in vectors.items()]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, steps string").repartition(3)


def test_whitening_of_odd_vectors(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(300, 8)) @ np.diag([9, 5, 3, 2, 1, 1, 0.1, 0.1])
    vectors = dict(enumerate(base.tolist())) | {i: base[7].tolist() for i in range(300, 400)}
    odd = {900: None, 901: [], 902: [1.0] * 7 + [None], 903: [float("nan")] * 8, 904: [float("inf")] + [0.0] * 7}
    check(whitened_embeddings(frame(spark, vectors | odd)).collect(), vectors)


def test_dependent_and_constant_dimensions(spark):
    rng = np.random.default_rng(6)
    free = rng.integers(-2000, 2000, (200, 3)) / 256
    vectors = dict(enumerate(np.column_stack([free, free[:, 0] + free[:, 1], free[:, 2], np.full(200, 3.0)]).tolist()))
    check(whitened_embeddings(frame(spark, vectors)).collect(), vectors, rank=3)


def test_nearly_dependent_dimensions_keep_their_direction(spark):
    """The last direction's variance is 1e-14 of the first one's, beyond what a covariance in doubles shows."""
    rng = np.random.default_rng(7)
    first = rng.integers(-10**8, 10**8, 500)
    vectors = dict(enumerate((np.column_stack([first, first + rng.integers(-8, 9, 500)]) / 256).tolist()))
    rows = whitened_embeddings(frame(spark, vectors)).collect()
    second = [r.whitened for r in rows if r.component == 2]
    assert len(second) == 500 and np.std(second) == pytest.approx(1, abs=1e-4)
    assert rows[0].identity_error < 1e-4


def test_no_vectors_and_equal_vectors(spark):
    assert whitened_embeddings(frame(spark, {1: None})).collect() == []
    alike = whitened_embeddings(frame(spark, {1: [0.5, 2.0], 2: [0.5, 2.0]}))
    assert alike.collect() == [] and alike.columns == COLUMNS


def test_embeddings_of_a_folder(spark, odd):
    got = whitened_embeddings_job(spark, odd)
    assert got.columns == COLUMNS
    table = spark.read.parquet(os.path.join(odd, "embeddings.parquet")).collect()
    rows = got.collect()
    kept = {r.vec_id: r.embedding for r in table
            if r.embedding and all(c is not None and np.isfinite(c) for c in r.embedding)}
    once = {(r.vec_id, r.component): r for r in rows}
    check(list(once.values()), kept)
    assert len(rows) == 4 * sum(r.vec_id in kept for r in table)
