"""Language identification by multinomial logistic regression on character n-grams.

Texts become hashed counts of letter n-grams, weighted by inverse document frequency. The weights are
learned by follow-the-regularised-leader with an elastic-net penalty, which leaves most of them at
zero, and a temperature fitted on rows kept aside turns scores into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martgraph.llm.frames import read_documents
from martgraph.llm.words import text_slices

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
#: Labelled texts of each language that the weights are fitted on, chosen by a hash of the id.
FIT_ROWS_PER_LANGUAGE = 600
UNDETERMINED = "und"

_CODES = np.array([2654435761, 2246822519, 3266489917], np.uint32)


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def grams_of(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, number of rows, and the row and bucket of every n-gram, a slice at a time.

    Case is ignored, and every run of other characters than letters counts as one space. Rows without
    letters have no n-grams.
    """
    for part in text_slices(texts):
        codes = [np.frombuffer(part.text(i).decode().lower().encode("utf-32-le", "replace"), np.uint32)
                 for i in range(part.n_rows)]
        of_row = np.repeat(np.arange(part.n_rows), [len(x) + 1 for x in codes])
        chars = np.concatenate([x for code in codes for x in (np.array([32], np.uint32), code)])
        letter = _letters()[chars]
        kept = letter.copy()
        kept[:-1] |= letter[1:] & (of_row[:-1] == of_row[1:])
        kept[1:] |= letter[:-1] & (of_row[:-1] == of_row[1:])
        chars, of_row = np.where(letter, chars, np.uint32(32))[kept], of_row[kept]
        rows, buckets = [], []
        for order in ORDERS:
            n = max(0, len(chars) - order + 1)
            h = np.full(n, order, np.uint32)
            for k in range(order):
                h = (h ^ chars[k:k + n]) * _CODES[k]
                h ^= h >> np.uint32(15)
            own = of_row[:n] == of_row[order - 1:order - 1 + n]
            rows.append(of_row[:n][own])
            buckets.append((h[own] & np.uint32(BUCKETS - 1)).astype(np.int64))
        yield part.first, part.n_rows, np.concatenate(rows), np.concatenate(buckets)


@dataclass
class LanguageModel:
    """Languages and, for each n-gram bucket, their weights times the bucket's document weight."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        scores = np.zeros((len(texts), len(self.languages)))
        grams = np.zeros(len(texts))
        for first, n, rows, buckets in grams_of(texts):
            grams[first:first + n] += np.bincount(rows, minlength=n)
            found = self.weights[buckets]
            for k in range(len(self.languages)):
                scores[first:first + n, k] += np.bincount(rows, found[:, k], minlength=n)
        chances = softmax((scores / np.maximum(grams, 1)[:, None] + self.bias) / self.temperature)
        best = chances.argmax(axis=1)
        names = [self.languages[k] if g else UNDETERMINED for k, g in zip(best, grams)]
        return names, np.where(grams > 0, chances[np.arange(len(best)), best], 0.0)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts of ``docs`` each n-gram bucket occurs; the last entry counts the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            total[-1] += batch.num_rows
            for _, _, rows, buckets in grams_of(batch["text"]):
                seen = np.unique(rows * BUCKETS + buckets)
                total[:-1] += np.bincount(seen % BUCKETS, minlength=BUCKETS)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], names=["bucket", "n"])

    counts = (docs.select("text").mapInArrow(count, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(BUCKETS + 1, np.int64)
    out[counts["bucket"].to_numpy(np.int64)] = counts["n"]
    return out


def _sample_features(docs: DataFrame) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Language, buckets and term frequencies of a bounded number of texts of each language."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .filter(F.col("place") <= FIT_ROWS_PER_LANGUAGE).select("doc_id").distinct())

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].to_pylist()
            out: list[tuple] = []
            for first, _, rows, buckets in grams_of(batch["text"]):
                seen, counts = np.unique(rows * BUCKETS + buckets, return_counts=True)
                ends = np.flatnonzero(np.diff(seen // BUCKETS, append=-1)) + 1
                for start, end in zip(np.append(0, ends[:-1]), ends):
                    share = counts[start:end] / counts[start:end].sum()
                    out.append((langs[first + int(seen[start] // BUCKETS)],
                                (seen[start:end] % BUCKETS).astype(np.int32).tobytes(),
                                share.astype(np.float32).tobytes()))
            if out:
                kinds = (pa.string(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*out), kinds)], names=["lang", "buckets", "shares"])

    # the chosen ids are at most FIT_ROWS_PER_LANGUAGE for each language
    sample = (docs.join(F.broadcast(chosen), "doc_id").select("text", "lang")
              .mapInArrow(features, "lang string, buckets binary, shares binary").collect())
    rows = [(x["lang"], np.frombuffer(x["buckets"], np.int32), np.frombuffer(x["shares"], np.float32))
            for x in sample]
    return sorted(rows, key=lambda x: (x[0], x[1].tobytes(), x[2].tobytes()))


def ftrl(rows: list[tuple[int, np.ndarray, np.ndarray]], n_classes: int, rate: float = 2.0,
         l1: float = 1e-4, l2: float = 1e-4, passes: int = 4, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias of a sparse multinomial logistic regression.

    Each coordinate keeps its summed gradients and their squares; the weight that minimises the summed
    linearised loss with elastic-net and proximal terms follows in closed form, and is zero where the
    summed gradient stays within the L1 penalty.
    """
    z = np.zeros((BUCKETS + 1, n_classes))
    squares = np.zeros_like(z)

    def solve(at: np.ndarray | slice) -> np.ndarray:
        sums = z[at]
        return -np.sign(sums) * np.maximum(np.abs(sums) - l1, 0) / ((1e-3 + np.sqrt(squares[at])) / rate + l2)

    rng = np.random.default_rng(seed)
    for _ in range(passes):
        for i in rng.permutation(len(rows)).tolist():
            label, at, values = rows[i]
            at, values = np.append(at, BUCKETS), np.append(values, 0.01)
            weights = solve(at)
            error = softmax(values @ weights)
            error[label] -= 1
            gradient = values[:, None] * error
            known = squares[at]
            squares[at] = known + gradient ** 2
            z[at] += gradient - (np.sqrt(squares[at]) - np.sqrt(known)) / rate * weights
    weights = solve(slice(None))
    return weights[:-1], 0.01 * weights[-1]


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang); rows without a text or a language are left out.

    Document frequencies cover all rows, the weights a bounded sample. Without rows the model knows no
    language and predicts ``UNDETERMINED``.
    """
    docs = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sample = _sample_features(docs)
    if not sample:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    frequencies = document_frequencies(docs)
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1
    languages = sorted({lang for lang, _, _ in sample})
    rows = [(languages.index(lang), at, shares * idf[at]) for lang, at, shares in sample]
    fit = [x for i, x in enumerate(rows) if i % 5]
    aside = [x for i, x in enumerate(rows) if i % 5 == 0]
    weights, bias = ftrl(fit or aside, len(languages))
    scores = np.array([values @ weights[at] for _, at, values in aside]) + bias
    truth = np.array([label for label, _, _ in aside])
    steps = np.exp(np.linspace(np.log(0.02), np.log(20), 120))
    loss = [-np.log(softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in steps]
    return LanguageModel(languages, (weights * idf[:, None]).astype(np.float32), bias,
                         float(steps[int(np.argmin(loss))]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row; ``und`` and 0 for texts without a letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(predict, "doc_id long, lang_pred string, score double"))


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a quarter, by a checksum of the id, is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_documents(spark, folder)
    model = fit_language_model(docs.filter(~held_out))
    return (identify_languages(docs, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
