"""Quality scores learned from preferences: a Bradley-Terry model over text measurements.

Every labelled pair of a good and a poor text is a preference. The chance that one text is preferred
to another is the logistic function of their score difference, so the score's weights follow from
logistic loss on feature differences. A quantile of the labelled scores then separates good from poor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martgraph.llm.frames import read_documents, stored
from martgraph.llm.measures import text_measures
from martgraph.sources.tables import table_path

#: Most labelled rows that a model is fitted on, chosen by a hash of the id.
FIT_ROWS = 20_000
PAIRS_PER_TEXT = 8
#: Score at which a text counts as good.
GOOD_SCORE = 0.3

#: SQL expressions over the measurements; each is finite for an empty text.
FEATURES = (
    "ln(1 + n_words)",
    "n_words < 10",
    "least(2.0, n_symbols / greatest(1, n_words))",
    "10 * n_symbols > n_words",
    "n_upper / greatest(1, n_upper + n_lower)",
    "n_upper > n_lower",
    "n_repeat_words / greatest(1, n_words)",
    "5 * n_repeat_words > n_words",
    "n_dup_lines / greatest(1, n_lines)",
    "least(20.0, word_chars / greatest(1, n_words))",
    "n_digits / greatest(1, word_chars)",
)


@dataclass
class QualityModel:
    """Weights of the features and the raw score that separates good from poor texts."""

    weights: np.ndarray
    threshold: float
    scale: float

    def score(self, features: Column) -> Column:
        """A score from 0 to 1 that reaches ``GOOD_SCORE`` at the threshold."""
        raw = F.lit(-self.threshold)
        for i, weight in enumerate(self.weights.tolist()):
            raw = raw + features[i] * F.lit(weight)
        at = float(np.log(GOOD_SCORE / (1 - GOOD_SCORE)))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-(raw * F.lit(self.scale) + F.lit(at))))


def quality_features(docs: DataFrame) -> DataFrame:
    """doc_id and the array of feature values for each text; null texts count as empty."""
    measured = docs.select("doc_id", text_measures(F.col("text")).alias("m")).select("doc_id", "m.*")
    return measured.select("doc_id", F.array(*[F.expr(x).cast("double") for x in FEATURES])
                           .alias("features"))


def fit_quality(features: np.ndarray, good: np.ndarray, seed: int = 1) -> QualityModel:
    """Fit the model on feature rows and their labels; without both labels every text is good."""
    width = features.shape[1] if features.ndim == 2 else len(FEATURES)
    upper, lower = np.flatnonzero(good == 1), np.flatnonzero(good == 0)
    if not len(upper) or not len(lower):
        return QualityModel(np.zeros(width), 0.0, 1.0)
    rng = np.random.default_rng(seed)
    n = PAIRS_PER_TEXT * max(len(upper), len(lower))
    spread = features.std(axis=0)
    spread[spread == 0] = 1
    x = (features[rng.choice(upper, n)] - features[rng.choice(lower, n)]) / spread
    weights = np.zeros(width)
    for _ in range(30):  # Newton steps on the ridge-penalised logistic loss
        p = 1 / (1 + np.exp(np.clip(x @ weights, -30, 30)))
        slope = x.T @ p - 1e-3 * n * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * n * np.eye(width)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    weights /= spread
    scores = features @ weights
    cuts = np.unique(np.quantile(scores, np.linspace(0, 1, 401)))
    poor_below = np.searchsorted(np.sort(scores[lower]), cuts) / len(lower)
    good_below = np.searchsorted(np.sort(scores[upper]), cuts) / len(upper)
    best = int(np.argmax(poor_below - good_below))
    below = scores[scores < cuts[best]]
    threshold = (cuts[best] + below.max()) / 2 if len(below) else cuts[best]
    return QualityModel(weights, float(threshold), float(2 / max(scores.std(), 1e-9)))


def score_quality(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on ``labels`` (doc_id, quality) and add ``score`` and ``predicted`` to ``features``.

    ``features`` is read twice, so pass a stored table. At most ``FIT_ROWS`` labelled rows are used.
    """
    labelled = (labels.filter(F.col("quality").isNotNull()).select("doc_id", "quality")
                .join(features, "doc_id")
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS)
                .select("quality", "features").toPandas())
    rows = np.array(labelled["features"].tolist(), float).reshape(-1, len(FEATURES))
    model = fit_quality(rows, labelled["quality"].to_numpy())
    scored = features.withColumn("score", model.score(F.col("features")))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a fifth of the labels, by a checksum of the id, is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    features = stored(quality_features(read_documents(spark, folder)), "quality_features")
    labels = spark.read.parquet(table_path(folder, "labels")).filter(~held_out)
    return (score_quality(features, labels)
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))
