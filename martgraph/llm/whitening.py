"""Whitening of embeddings: principal components with unit variance, from an orthogonal factorisation.

The covariance of nearly dependent dimensions squares their condition, so its small eigenvalues are lost in
rounding. Shifted Cholesky QR avoids that. Each pass over the centred rows solves them against the triangular
factor found so far, sums up their inner products, and multiplies the factor by the Cholesky factor of these
sums, until the solved rows are orthonormal. The singular values and vectors of the small factor are then
those of all rows. The first factor has a shift that keeps it positive definite.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martgraph.llm.frames import stored
from martgraph.sources.tables import table_path

#: Entries are rounded down to multiples of 1 / STEPS, so that equal vectors compare equal and sums are exact.
STEPS = 256
COMPONENTS = 4
MOST_PASSES = 12
#: Largest distance of the solved rows' inner products from those of orthonormal ones.
ORTHOGONAL = 1e-11
#: Standard deviations below this share of the largest one count as none.
LEAST_SPREAD = 1e-12

_ROUNDING = np.finfo(np.float64).eps / 2


@dataclass
class Whitening:
    """Components in order of falling variance, fitted on ``n`` vectors with the given sums by dimension."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Whitened values of ``rows``, one line for each component."""
        return (self.components @ (rows - self.sums / self.n).T) / np.sqrt(self.variances)[:, None]


def whole_steps(vector: Column) -> Column:
    """Entries of a vector as whole numbers of steps; null if it is null, empty or has a null or infinite entry."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when((F.size(vector) > 0) & ~bad, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def _rows(steps: pa.Array) -> np.ndarray:
    """A list column as a matrix; the vectors must have one length."""
    lengths = pc.unique(pc.list_value_length(steps))
    if len(lengths) > 1:
        raise ValueError(f"vectors of different lengths: {sorted(lengths.to_pylist())}")
    return pc.list_flatten(steps).to_numpy().reshape(len(steps), -1)


def _column_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of ``vectors`` (steps) and their exact sum by dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                total = _rows(batch["steps"]).sum(axis=0)
                yield pa.RecordBatch.from_pydict({"place": np.arange(len(total) + 1),
                                                  "total": np.append(total, batch.num_rows)})

    found = (vectors.mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
             .orderBy("place").toPandas()["total"].to_numpy(np.int64))
    return (int(found[-1]), found[:-1]) if len(found) else (0, found)


def _inner_products(vectors: DataFrame, size: int, mean: np.ndarray,
                    change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sums of the products of every two lines of the centred ``vectors`` (steps) after ``change``.

    ``change`` gets one line for each dimension. Each task sends one number for each pair of its ``size`` lines.
    """
    rows, columns = np.triu_indices(size)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                lines = change((_rows(batch["steps"]) - mean).T)
                total += lines @ lines.T
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(rows)), "total": total[rows, columns]})

    cells = (vectors.mapInArrow(multiply, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
             .orderBy("cell").toPandas()["total"].to_numpy())
    out = np.zeros((size, size))
    out[rows, columns] = out[columns, rows] = cells
    return out


def solved(factor: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Rows Q with Q @ factor = the given rows, both with one line for each dimension; ``factor`` is upper triangular."""
    out = np.empty(lines.shape)
    for k in range(len(factor)):
        out[k] = (lines[k] - factor[:k, k] @ out[:k]) / factor[k, k]
    return out


def triangular_factor(vectors: DataFrame, n: int, mean: np.ndarray) -> np.ndarray:
    """A factor R with R.T @ R = the inner products of the centred ``vectors``, to double precision."""
    size = len(mean)
    factor = np.eye(size)
    for _ in range(MOST_PASSES):
        products = _inner_products(vectors, size, mean, lambda lines: solved(factor, lines))
        # lines without any spread stay zero; all others become orthonormal
        if np.abs(products @ products - products).max() <= ORTHOGONAL:
            break
        shift = 11 * (n * size + size * (size + 1)) * _ROUNDING * np.trace(products)
        try:
            step = np.linalg.cholesky(products)
            if np.linalg.cond(step) > 1 / np.sqrt(size * _ROUNDING):
                raise np.linalg.LinAlgError("nearly singular")
        except np.linalg.LinAlgError:
            step = np.linalg.cholesky(products + min(shift, np.trace(products) / size) * np.eye(size))
        factor = step.T @ factor
    return products @ factor


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on each distinct vector of ``vectors`` (steps) once; None if there is none.

    There are fewer than ``components`` where the distinct vectors spread in fewer directions. Each component
    points to where its largest entry is positive.
    """
    fitted = stored(vectors.select("steps").distinct(), "distinct_vectors")
    n, sums = _column_sums(fitted)
    if not n:
        return None
    mean = sums / n
    _, spread, directions = np.linalg.svd(triangular_factor(fitted, n, mean))
    variances = spread**2 / n
    kept = min(components, int((spread > LEAST_SPREAD * spread[0]).sum()))
    directions = directions[:kept]
    directions *= np.sign(directions[np.arange(kept), np.abs(directions).argmax(axis=1)])[:, None]
    found = Whitening(n, sums, directions, variances[:kept], variances[:kept] / (variances.sum() or 1), 0.0)
    if kept:
        scaled = directions / np.sqrt(found.variances)[:, None]
        products = _inner_products(fitted, kept, mean, lambda lines: scaled @ lines)
        found.identity_error = float(np.abs(products / n - np.eye(kept)).max())
    return found


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """Replace ``steps`` in ``vectors`` by ``whitened``, its value for each component, and ``deviation``.

    ``deviation`` is the exact squared distance from the mean, times the square of the number of fitted vectors;
    null where it exceeds a long.
    """
    kept = [x for x in vectors.columns if x != "steps"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _rows(batch["steps"]) if batch.num_rows else np.zeros((0, len(fitted.sums)), np.int64)
            values = fitted.project(rows)
            apart = fitted.n * rows - fitted.sums
            fits = (apart.astype(np.float64)**2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * len(values)
            yield pa.RecordBatch.from_pydict({x: batch[x] for x in kept} | {
                "whitened": pa.ListArray.from_arrays(offsets, values.T.ravel()),
                "deviation": pa.array((apart**2).sum(axis=1), mask=~fits)})

    schema = ", ".join(f"`{x}` {vectors.schema[x].dataType.simpleString()}" for x in kept)
    return vectors.mapInArrow(apply, f"{schema}, whitened array<double>, deviation long")


def whitened_embeddings(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector of ``vectors`` (vec_id, embedding) and component.

    Returns vec_id, component (from 1), n (fitted vectors), deviation, whitened, explained (the component's share
    of all variance) and identity_error (largest distance of the whitened covariance from the identity). Vectors
    that are null or empty, or have null or infinite entries, are left out; all others must have one length.
    Repeated vectors are fitted once and returned each. Vectors that are all alike have no component and no row.
    """
    steps = (vectors.select(F.col("vec_id").cast("long"), whole_steps(F.col("embedding")).alias("steps"))
             .filter("steps is not null"))
    fitted = fit_whitening(steps, components)
    if fitted is None:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, "
                "identity_error double")
    explained = F.array(*map(F.lit, fitted.explained.tolist())).cast("array<double>")
    return (whiten(steps, fitted)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"),
                    F.lit(fitted.identity_error).alias("identity_error")))


def whitened_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened embeddings of a folder."""
    return whitened_embeddings(spark.read.parquet(table_path(folder, "embeddings")))
