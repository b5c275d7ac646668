"""Removal of long byte strings that occur earlier in the corpus, exact to the byte.

Equal strings of ``LENGTH`` bytes hold the same short grams, so both have the same least gram (by hash) at
the same place. The least grams are therefore the only suffixes that need sorting: a few percent of all
positions. Ranks are refined step by step, and what is unique at a step drops out:

1. Suffixes are grouped by their least gram. One that occurs once ends there.
2. Within a gram, they are grouped by their whole context, the bytes of all strings that share this least
   gram. A context seen earlier is a repeat from end to end.
3. Only grams with several contexts are compared string by string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martgraph.llm.bitmaps import key_filter, passes_filter
from martgraph.llm.frames import read_documents, stored
from martgraph.llm.words import TextSlice, mix, prefix_sums, substring_hashes, text_slices

#: Bytes that must recur for a string to count as repeated.
LENGTH = 100
GRAM = 37
_WINDOW = LENGTH - GRAM + 1

_U = np.uint64


def _runs(part: TextSlice) -> tuple[np.ndarray, ...]:
    """Runs of string starts with the same least gram: row, first, last start, gram and context hash.

    Starts are bytes of the slice.
    """
    n = len(part.data) - LENGTH + 1
    if n <= 0:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty, empty.view(_U), empty.view(_U)
    sums = prefix_sums(part.data)
    starts = np.arange(len(part.data) - GRAM + 1)
    value = substring_hashes(sums, starts, starts + GRAM)
    place = starts
    width = 1
    while width < _WINDOW:  # least gram, leftmost on ties, of ever wider windows
        step = min(width, _WINDOW - width)
        right = value[step:] < value[:len(value) - step]
        place = np.where(right, place[step:], place[:len(place) - step])
        value = np.minimum(value[step:], value[:len(value) - step])
        width += step
    rows = np.searchsorted(part.offsets, starts[:n], "right") - 1
    inside = starts[:n] + LENGTH <= part.offsets[rows + 1]
    start, place, value, rows = (x[:n][inside] for x in (starts, place, value, rows))
    new = np.ones(len(start), bool)
    new[1:] = (place[1:] != place[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    low, high = start[first], start[last]
    context = substring_hashes(sums, low, high + LENGTH)
    context = mix(context + (place[first] - low).astype(_U) * _U(0x9E3779B97F4A7C15))
    return rows[first], low, high, value[first], context


def _read_runs(docs: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for part in text_slices(batch["text"]):
                rows, low, high, gram, context = _runs(part)
                begin = part.offsets[rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[part.first + rows]), pa.array((low - begin).astype(np.int32)),
                     pa.array((high - begin).astype(np.int32)), pa.array(gram.view(np.int64)),
                     pa.array(context.view(np.int64))], names=["doc_id", "low", "high", "gram", "context"])

    return docs.mapInArrow(read, "doc_id long, low int, high int, gram long, context long")


def _compare_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of contexts sorted by gram, document and start, the runs of strings seen before in their gram."""
    last_gram, seen = None, np.zeros(0, _U)
    for whole in batches:
        for batch in (whole.slice(i, 4096) for i in range(0, whole.num_rows, 4096)):
            grams = batch["gram"].to_numpy()
            for part in text_slices(batch["bytes"], 1 << 30):
                sums = prefix_sums(part.data)
                counts = np.diff(part.offsets) - LENGTH + 1
                rows = np.repeat(np.arange(part.n_rows), counts)
                within = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
                at = part.offsets[rows] + within
                hashes = mix(substring_hashes(sums, at, at + LENGTH) ^ grams[rows].view(_U))
                _, firsts = np.unique(hashes, return_index=True)
                repeated = np.ones(len(hashes), bool)
                repeated[firsts] = False
                if grams[0] == last_gram:
                    repeated |= np.isin(hashes, seen)
                else:
                    seen = np.zeros(0, _U)
                if grams[-1] != grams[0] or grams[0] != last_gram:
                    seen = hashes[grams[rows] == grams[-1]]
                else:
                    seen = np.concatenate([seen, hashes[~repeated]])
                last_gram = grams[-1]
                edge = repeated.copy()
                edge[1:] &= ~repeated[:-1] | (rows[1:] != rows[:-1])
                end = repeated.copy()
                end[:-1] &= ~repeated[1:] | (rows[1:] != rows[:-1])
                first, last = np.flatnonzero(edge), np.flatnonzero(end)
                low = batch["low"].to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(rows[first])), pa.array((low[rows[first]] + within[first]).astype(np.int32)),
                     pa.array((low[rows[last]] + within[last]).astype(np.int32))], names=["doc_id", "low", "high"])


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs (doc_id, low, high) of starts of strings of ``LENGTH`` bytes that also start earlier.

    Earlier means in a document with a smaller id, or before in the same document.
    """
    of_gram = Window.partitionBy("gram")
    of_context = Window.partitionBy("gram", "context")
    places = F.struct("doc_id", "low")
    runs = (_read_runs(docs).repartition("gram")
            .withColumn("first", F.min(places).over(of_context))
            .withColumn("least", F.min("context").over(of_gram))
            .withColumn("most", F.max("context").over(of_gram))
            .withColumn("open", F.col("least") != F.col("most"))
            .withColumn("again", places != F.col("first"))
            .filter("open or again").select("doc_id", "low", "high", "gram", "open", "again"))
    runs = stored(runs, "repeated_grams")
    open_grams = docs.sparkSession.sparkContext.broadcast(
        key_filter(runs.filter("open").select(F.col("gram").alias("key"))))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for part in text_slices(batch["text"]):
                rows, low, high, gram, _ = _runs(part)
                use = passes_filter(open_grams.value, gram.view(np.int64))
                rows, low, high, gram = rows[use], low[use], high[use], gram[use]
                data = part.data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram.view(np.int64)), pa.array(ids[part.first + rows]),
                     pa.array((low - part.offsets[rows]).astype(np.int32)),
                     pa.array([data[a:b + LENGTH] for a, b in zip(low.tolist(), high.tolist())], pa.binary())],
                    names=["gram", "doc_id", "low", "bytes"])

    compared = (docs.mapInArrow(contexts, "gram long, doc_id long, low int, bytes binary")
                .repartition("gram").sortWithinPartitions("gram", "doc_id", "low")
                .mapInArrow(_compare_contexts, "doc_id long, low int, high int"))
    return runs.filter("again").select("doc_id", "low", "high").unionByName(stored(compared, "repeated_strings"))


def _cut(text: bytes, runs: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """What is left of a text without its runs, the bytes removed and the number of maximal runs."""
    kept, at, removed, spans = [], 0, 0, 0
    covered = -1
    for low, high in sorted(runs):
        if low > covered:
            spans += 1
            kept.append(text[at:low])
            covered = low
        if high + LENGTH > covered:
            removed += high + LENGTH - covered
            covered = at = high + LENGTH
    kept.append(text[at:])
    return b"".join(kept), removed, spans


def _cut_texts(docs: DataFrame, checksums: bool) -> DataFrame:
    """What is left of every text, or only its checksum, with the counts of what was removed."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    runs = stored(repeated_runs(docs).groupBy("doc_id")
                  .agg(F.collect_list(F.struct("low", "high")).alias("runs")), "repeated_runs")
    has_runs = docs.sparkSession.sparkContext.broadcast(
        key_filter(runs.select(F.xxhash64("doc_id").alias("key"))))
    marked = docs.withColumn("key", F.xxhash64("doc_id"))
    result, kind = ("kept_sha256", "string") if checksums else ("kept", "binary")

    def chosen(batch: pa.RecordBatch, wanted: bool) -> pa.RecordBatch:
        return batch.filter(pa.array(passes_filter(has_runs.value, batch["key"].to_numpy()) == wanted))

    def with_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield chosen(batch, True).select(["doc_id", "text"])

    def without_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = chosen(batch, False)
            yield from cut([batch.append_column("runs", pa.nulls(batch.num_rows))])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                found = []
                for row, own in enumerate(batch["runs"].slice(part.first, part.n_rows)):
                    text = part.text(row)
                    kept, removed, spans = _cut(text, [(x["low"], x["high"]) for x in own.as_py() or ()])
                    found.append((hashlib.sha256(kept).hexdigest() if checksums else kept, len(text), removed, spans))
                kept, *counts = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(part.first, part.n_rows), pa.array(kept, pa.string() if checksums else pa.binary()),
                     *(pa.array(x, pa.int64()) for x in counts)], names=["doc_id", result, "n_bytes", "n_removed", "n_spans"])

    schema = f"doc_id long, {result} {kind}, n_bytes long, n_removed long, n_spans long"
    rest = marked.mapInArrow(with_runs, "doc_id long, text string").join(runs, "doc_id", "left")
    return (marked.mapInArrow(without_runs, schema)
            .unionByName(rest.select("doc_id", "text", "runs").mapInArrow(cut, schema)))


def drop_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Remove from each text every byte within a string of ``LENGTH`` bytes that also starts earlier.

    Returns doc_id, kept (the remaining UTF-8 bytes, which a cut may leave inside a character), n_bytes,
    n_removed and n_spans for every row of ``docs`` (doc_id, text). Strings are judged on the input. Null
    texts count as empty. ``doc_id`` must be an integer key.
    """
    return _cut_texts(docs, checksums=False)


def drop_repeated_bytes_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from every document of the folder, with a checksum of what is left."""
    return (_cut_texts(read_documents(spark, folder), checksums=True)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"))
