"""Benchmark items that turn up in documents, word for word or with edits.

A leak is a run of a document's words within a word edit distance of a benchmark item. Items are found
in item-sized windows of the texts:

1. An item of n words that may differ in k of them keeps one of any k + 1 chosen words. The item's
   k + 1 words that are rarest in the corpus therefore place every window worth a look.
2. A random walk embeds windows and items so that their edit distance shows as Hamming distance: at
   each step the current word is copied, and a random bit that depends on the word and the step decides
   whether to move on. Windows and items that agree on a few sampled positions of one of several
   independent walks become candidates; the number of walks follows from the wanted recall.
3. The exact edit distance decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martgraph.llm.frames import read_documents
from martgraph.llm.words import mix, text_slices, words_of
from martgraph.sources.tables import table_path

#: Share of an item's words that may be inserted, deleted or replaced in a leak.
EDITED_SHARE = 0.2
#: Items with fewer words are found too, but a document may well hold them by chance, so it isn't dropped for them.
LEAST_WORDS = 5
#: Positions of the embedding that must agree, and the chance that two do in a leak.
SAMPLED = 2
AGREEMENT = 0.4
RECALL = 0.995
#: Items that one pass over the documents looks for; more are taken in blocks.
BLOCK_ITEMS = 20_000

_U = np.uint64
_OUTSIDE = _U(0)


def edit_row(item: np.ndarray, text: np.ndarray, anywhere: bool) -> np.ndarray:
    """Edit distance of ``item`` to text[:j] for each j, or to the nearest run that ends at j."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int) if anywhere else steps.copy()
    for i, word in enumerate(item):
        new = row + 1
        new[1:] = np.minimum(new[1:], row[:-1] + (text != word))
        new[0] = i + 1
        row = np.minimum.accumulate(new - steps) + steps
    return row


def nearest_run(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Distance, start and end of the run of ``text`` nearest to ``item``."""
    ends = edit_row(item, text, anywhere=True)
    end = int(ends.argmin())
    back = edit_row(item[::-1], text[:end][::-1], anywhere=False)
    return int(ends[end]), end - int(back.argmin()), end


@dataclass
class Items:
    """Benchmark items as word hashes, padded to one width, with their walks' sampled words."""

    ids: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    allowed: np.ndarray

    @classmethod
    def read(cls, rows: pa.Table) -> Items:
        ids, words = [], []
        for part in text_slices(rows["text"]):
            found = words_of(part, fold_case=True)
            for row, first, n in zip(range(part.n_rows), found.firsts, found.counts):
                if n:
                    ids.append(rows["item_id"][part.first + row].as_py())
                    words.append(found.hashes[first:first + n])
        lengths = np.array([len(x) for x in words], int)
        table = np.zeros((len(words), lengths.max(initial=0)), _U)
        for i, x in enumerate(words):
            table[i, :len(x)] = x
        return cls(np.array(ids, object), table, lengths, (lengths * EDITED_SHARE).astype(int))

    def vocabulary(self) -> np.ndarray:
        return np.unique(self.words[self.words != _OUTSIDE])

    def anchors(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word, item and place of each item's rarest words, sorted by word."""
        rarity = np.full(self.words.shape, np.iinfo(np.int64).max)
        there = self.words != _OUTSIDE
        rarity[there] = counts[np.searchsorted(self.vocabulary(), self.words[there])]
        order = np.argsort(rarity, axis=1, kind="stable")
        chosen = np.arange(order.shape[1]) <= self.allowed[:, None]
        item, rank = np.nonzero(chosen)
        place = order[item, rank]
        word = self.words[item, place]
        by_word = np.argsort(word, kind="stable")
        return word[by_word], item[by_word], place[by_word]


def walks() -> int:
    """Independent walks after which a leak agrees with its item in one with chance ``RECALL``."""
    return math.ceil(math.log(1 - RECALL) / math.log(1 - AGREEMENT ** SAMPLED))


def embed(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each row of words and each walk, a hash of the words at the sampled steps."""
    rng = np.random.default_rng(11)
    n, n_walks = len(words), walks()
    # a walk of n words takes 2n steps on average; samples lie in its first half
    samples = np.floor(rng.random((n_walks, SAMPLED)) * lengths[:, None, None]).astype(int)
    salts = rng.integers(1, 1 << 63, (int(lengths.max(initial=0)), n_walks), dtype=_U)
    padded = np.concatenate([words, np.zeros((n, 1), _U)], axis=1)
    at = np.zeros((n, n_walks), np.int64)
    found = np.zeros((n, n_walks), _U)
    rows = np.arange(n)[:, None]
    for step, salt in enumerate(salts):
        current = padded[rows, np.minimum(at, lengths[:, None])]
        for k in range(SAMPLED):
            found += np.where(samples[:, :, k] == step, current * _U(2 * k + 1), _OUTSIDE)
        at += (mix(current ^ salt) >> _U(63)).astype(np.int64)
    return found


class Membership:
    """Which word hashes belong to a sorted vocabulary, checked by a bitmap first."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.bits = np.zeros(1 << 20, bool)
        self.bits[(values & _U((1 << 20) - 1)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of the hashes that belong, and their places in the vocabulary."""
        maybe = np.flatnonzero(self.bits[(hashes & _U((1 << 20) - 1)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.values, hashes[maybe]), max(len(self.values) - 1, 0))
        sure = self.values[at] == hashes[maybe] if len(self.values) else np.zeros(0, bool)
        return maybe[sure], at[sure]


def _word_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of the vocabulary occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Membership(shared.value)
        total = np.zeros(len(known.values), np.int64)
        for batch in batches:
            for part in text_slices(batch["text"]):
                total += np.bincount(known.find(words_of(part, fold_case=True).hashes)[1], minlength=len(total))
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], names=["word", "n"])

    rows = (docs.select("text").mapInArrow(count, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(len(vocabulary), np.int64)
    out[rows["word"].to_numpy(np.int64)] = rows["n"]
    return out


def _leaks_in(part, items: Items, item_keys: np.ndarray, known: Membership,
              anchors: tuple[np.ndarray, ...]) -> Iterator[tuple[int, int, int, int, int]]:
    """Row, item, distance, and start and end character of the leaks in a slice."""
    words = words_of(part, fold_case=True)
    at, value = known.find(words.hashes)
    if not len(at):
        return
    first = np.searchsorted(anchors[0], known.values[value], "left")
    many = np.searchsorted(anchors[0], known.values[value], "right") - first
    anchor = np.repeat(first, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    at = np.repeat(at, many)
    item = anchors[1][anchor]
    found = np.unique(np.stack([words.rows[at], item, at - anchors[2][anchor]], axis=1), axis=0)
    ends = words.firsts + words.counts
    leaks: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
    for block in np.array_split(found, len(found) // 4096 + 1):
        row, item, start = block.T
        places = start[:, None] + np.arange(items.words.shape[1])
        inside = ((places >= words.firsts[row][:, None]) & (places < ends[row][:, None])
                  & (places < (start + items.lengths[item])[:, None]))
        window = np.where(inside, words.hashes[np.clip(places, 0, len(words.hashes) - 1)], _OUTSIDE)
        alike = (embed(window, items.lengths[item]) == item_keys[item]).any(axis=1)
        for r, i, s in block[alike].tolist():
            extra = int(items.allowed[i])
            low = max(s - extra, int(words.firsts[r]))
            high = min(s + int(items.lengths[i]) + extra, int(ends[r]))
            known_runs = leaks.setdefault((r, i), [])
            if any(a <= s < b for _, a, b in known_runs):
                continue
            distance, a, b = nearest_run(items.words[i, :items.lengths[i]], words.hashes[low:high])
            if distance <= extra and b > a:
                run = (distance, low + a, low + b)
                if run not in known_runs:
                    known_runs.append(run)
    if leaks:
        chars = np.append(0, np.cumsum(part.data & 0xC0 != 0x80))
        for (r, i), runs in leaks.items():
            for distance, a, b in runs:
                begin = chars[part.offsets[r]]
                yield r, i, distance, int(chars[words.starts[a]] - begin), int(chars[words.ends[b - 1]] - begin)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every place where a document holds a benchmark item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Returns doc_id, item_id, distance (words
    inserted, deleted or replaced), and the start and end character of the place. Case and white space are
    ignored. Null and empty texts hold nothing; repeated rows are searched row by row, and repeated items
    are found once each. Items of fewer than five words must match word for word; those without words are not found.
    """
    kind = "doc_id long, item_id long, distance long, start long, end long"
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    rows = benchmark.select(F.col("item_id").cast("long"), "text").filter("text is not null")
    blocks = max(1, math.ceil(rows.count() / BLOCK_ITEMS))
    out = docs.sparkSession.createDataFrame([], kind)
    for block in range(blocks):
        own = rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = Items.read(own.toArrow())
        if len(items.ids):
            out = out.unionByName(_leaks_of(docs, items, kind))
    return out


def _leaks_of(docs: DataFrame, items: Items, kind: str) -> DataFrame:
    anchors = items.anchors(_word_counts(docs, items.vocabulary()))
    shared = docs.sparkSession.sparkContext.broadcast((items, embed(items.words, items.lengths), anchors))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, keys, anchors = shared.value
        known = Membership(np.unique(anchors[0]))
        for batch in batches:
            ids = batch["doc_id"]
            found = [(ids[part.first + row].as_py(), items.ids[item], *rest)
                     for part in text_slices(batch["text"])
                     for row, item, *rest in _leaks_in(part, items, keys, known, anchors)]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in zip(*found)],
                    names=["doc_id", "item_id", "distance", "start", "end"])

    return docs.mapInArrow(search, kind)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item of ``least_words`` words or more, with their columns unchanged."""
    items = benchmark.filter(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) >= least_words)
    leaking = benchmark_leaks(docs, items).select("doc_id").distinct()
    return docs.join(leaking, "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in the documents of the folder."""
    return benchmark_leaks(read_documents(spark, folder),
                           spark.read.parquet(table_path(folder, "benchmark")))
