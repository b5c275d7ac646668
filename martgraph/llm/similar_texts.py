"""Exact self-join of texts on the Jaccard similarity of their word shingles.

The join reads an inverted index over each set's first shingles, rarest first: two sets as similar as
the threshold share one of them. Relations between sets keep it short:

- Every entry stores its set's size and its place in the set, which bound the overlap that is still
  possible, so entries too far apart are skipped without looking at the sets.
- A list is first answered for one member, its hub. The other members' overlaps with the hub bound
  their overlaps with one another, which settles most pairs without looking at the sets.
- Members already connected through the hub need no further answer, because components and not pairs
  are asked for; a family of any number of near copies therefore costs one comparison each.
- Every set has a sketch of a few bits per shingle, which proves most of the remaining pairs too
  different before their texts are fetched.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martgraph.llm.bitmaps import key_filter, passes_filter
from martgraph.llm.components import components
from martgraph.llm.frames import read_documents, stored, stored_for_now
from martgraph.llm.words import SLICE_BYTES, mix, shingle_sets, text_slices, words_of

#: Two sets are similar when 100 * overlap >= SIMILARITY * union.
SIMILARITY = 75
#: Shingles ordered by how many texts hold them; all others count as rare. This only sets the order in
#: which a set's shingles are indexed and never the result.
ORDERED_SHINGLES = 1 << 19
#: Texts of one task that must hold a shingle before it can count as frequent.
FREQUENT_IN_TASK = 4
#: Most shingles for each 64-bit word of a set's parity sketch.
SHINGLES_PER_WORD = 32
#: The index is built in so many parts, by token, one after the other. Most entries have a token of their own and
#: are dropped after the shuffle, so only one part of them is on disk at a time.
INDEX_PARTS = 2

WHOLE_SET, COPY = -1, -2


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, and the row and hash of each distinct shingle, for a slice of a batch."""
    ids = batch["doc_id"].to_numpy(zero_copy_only=False)
    for part in text_slices(batch["text"]):
        rows, hashes = shingle_sets(words_of(part, fold_case=True))
        yield ids[part.first:part.first + part.n_rows], rows, hashes


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles that many texts hold, from the rarest to the most frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [hashes for _, _, hashes in _sets(batch)]
            if not held:
                continue
            every = np.sort(np.concatenate(held))
            starts = np.flatnonzero(np.append(True, every[1:] != every[:-1])) if len(every) else np.zeros(0, int)
            counts = np.diff(np.append(starts, len(every)))
            often = counts >= FREQUENT_IN_TASK
            yield pa.RecordBatch.from_arrays(
                [pa.array(every[starts[often]].view(np.int64)), pa.array(counts[often])], names=["shingle", "n"])

    counts = (docs.select("doc_id", "text").mapInArrow(count, "shingle long, n long")
              .groupBy("shingle").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "shingle").limit(ORDERED_SHINGLES))
    return counts.toPandas()["shingle"].to_numpy(np.int64)[::-1].view(np.uint64)


def parity_sketches(sizes: np.ndarray, rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of 64-bit words of each set's sketch, and the words of all sketches in a row.

    Every shingle flips one bit. Common shingles flip the same bits, so two sketches of one length differ
    in at most as many bits as there are shingles in only one of the sets. Lengths are powers of two, and
    the two halves of a sketch combined by exclusive or make the sketch of half its length.
    """
    lengths = np.exp2(np.ceil(np.log2(np.maximum(sizes / SHINGLES_PER_WORD, 1)))).astype(np.int64)
    lengths[sizes == 0] = 0
    starts = np.cumsum(lengths) - lengths
    word = (hashes >> np.uint64(6)).astype(np.int64) & (lengths[rows] - 1)
    sketches = np.zeros(lengths.sum(), np.uint64)
    np.bitwise_xor.at(sketches, starts[rows] + word, np.uint64(1) << (hashes & np.uint64(63)))
    return lengths, sketches


def _index_entries(docs: DataFrame) -> list[DataFrame]:
    """Index entries (token, doc_id, size_and_place, hub, sketch) of every text, in parts that share no token.

    Place counts a set's shingles from the rarest; it shares a number with the set's size, as most of what
    is shuffled are these entries. One entry per text stands for its whole set. Only that has a sketch and a
    hub, the first text of the task with the same set. Only first texts have further entries. If ``docs`` returns
    its rows in another order for each part, these can be different copies, so all copies have sketches.
    """
    frequent = frequent_shingles(docs)
    by_value = np.argsort(frequent)
    shared = docs.sparkSession.sparkContext.broadcast((frequent[by_value], by_value.astype(np.uint64)))

    def index(batches: Iterator[pa.RecordBatch], part: int) -> Iterator[pa.RecordBatch]:
        values, places = shared.value
        seen: dict[tuple[int, int], int] = {}
        for batch in batches:
            for ids, rows, hashes in _sets(batch):
                sizes = np.bincount(rows, minlength=len(ids))
                order = hashes >> np.uint64(1)
                if len(values):
                    at = np.minimum(np.searchsorted(values, hashes), len(values) - 1)
                    known = values[at] == hashes
                    order[known] = places[at[known]] | np.uint64(1 << 63)
                sorted_ = np.lexsort((order, rows))
                hashes = hashes[sorted_]
                ends = np.cumsum(sizes)
                sums = np.append(np.uint64(0), np.cumsum(mix(hashes)))
                keys = mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64))
                copy_of = np.full(len(ids), -1, np.int64)
                for i, (key, size, doc) in enumerate(zip(keys.tolist(), sizes.tolist(), ids.tolist())):
                    first = seen.setdefault((key, size), doc) if size else doc
                    copy_of[i] = first
                first = copy_of == ids
                place = np.arange(len(rows)) - (ends - sizes)[rows]
                prefix = sizes - (sizes * SIMILARITY + 99) // 100 + 1
                use = first[rows] & (place < prefix[rows])
                token = np.concatenate([keys, hashes[use]]).view(np.int64)
                lengths, sketches = parity_sketches(sizes, rows, hashes)
                alone = np.arange(len(token)) >= len(ids)
                ends = np.cumsum(np.concatenate([[0], lengths, np.zeros(use.sum(), np.int64)])).astype(np.int32)
                size = np.concatenate([sizes, sizes[rows[use]]])
                at_place = np.concatenate([np.where(first, WHOLE_SET, COPY), place[use]])
                entries = pa.RecordBatch.from_arrays(
                    [pa.array(token), pa.array(np.concatenate([ids, ids[rows[use]]])), pa.array((at_place << 32) | size),
                     pa.array(np.append(copy_of, np.zeros(use.sum(), np.int64)), mask=alone),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(sketches.view(np.int64)), mask=pa.array(alone))],
                    names=["token", "doc_id", "size_and_place", "hub", "sketch"])
                yield entries.filter(pa.array(token % INDEX_PARTS == part))

    return [docs.select("doc_id", "text").mapInArrow(
        partial(index, part=part), "token long, doc_id long, size_and_place long, hub long, sketch array<long>")
        for part in range(INDEX_PARTS)]


def _unpacked(size_and_place: Column) -> tuple[Column, Column]:
    return (size_and_place.bitwiseAND(0xFFFFFFFF).cast("int").alias("size"),
            F.shiftright(size_and_place, 32).cast("int").alias("place"))


def _similar(overlap: Column, size_a: Column, size_b: Column) -> Column:
    return overlap * (100 + SIMILARITY) >= SIMILARITY * (size_a + size_b)


def _near_by_sketch(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b, size_a, size_b) whose ``sketches`` (doc_id, sketch) allow them to be similar."""

    def shortened(sketch: str, other: str) -> Column:
        """Sets of similar size have sketches of the same length, or one of twice the other's."""
        n = F.size(other)
        halves = F.slice(sketch, F.lit(1), n), F.slice(sketch, n + 1, n)
        return (F.when(F.size(sketch) > n, F.zip_with(*halves, lambda x, y: x.bitwiseXOR(y)))
                .otherwise(F.col(sketch)))

    differing = F.aggregate(
        F.zip_with(shortened("in_a", "in_b"), shortened("in_b", "in_a"), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
        F.lit(0), lambda total, n: total + n)
    most_common = (F.col("size_a") + F.col("size_b") - differing) / 2
    return (pairs.join(sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("in_a")), "a")
            .join(sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("in_b")), "b")
            .filter(_similar(most_common, F.col("size_a"), F.col("size_b")))
            .select("a", "b", "size_a", "size_b").distinct())


def common_shingles(left: pa.Array, right: pa.Array) -> np.ndarray:
    """How many shingles the two texts of each row have in common."""
    counts = [np.zeros(0, np.int64)]
    for part in text_slices(left, SLICE_BYTES // 2):
        n = part.n_rows
        both = pa.concat_arrays([left.slice(part.first, n), right.slice(part.first, n)])
        whole, = text_slices(both, both.nbytes)
        rows, hashes = shingle_sets(words_of(whole, fold_case=True))
        order = np.lexsort((hashes, rows % n))
        pair, hashes = rows[order] % n, hashes[order]
        twice = (pair[1:] == pair[:-1]) & (hashes[1:] == hashes[:-1])
        counts.append(np.bincount(pair[1:][twice], minlength=n))
    return np.concatenate(counts)


def _overlaps(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the exact ``overlap`` of the two sets to each of ``pairs`` (a, b, size_a, size_b).

    The texts travel to their pairs and the sets are built there, as a set takes several times the
    space of its compressed text.
    """

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    needed = docs.sparkSession.sparkContext.broadcast(
        key_filter(ids.select(F.xxhash64("doc_id").alias("key"))))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            use = pa.array(passes_filter(needed.value, batch["key"].to_numpy()))
            yield batch.select(["doc_id", "text"]).filter(use)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            overlap = pa.array(common_shingles(batch["in_a"], batch["in_b"]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(batch[x] for x in ("a", "b", "size_a", "size_b")), overlap],
                names=["a", "b", "size_a", "size_b", "overlap"])

    texts = (docs.select("doc_id", "text", F.xxhash64("doc_id").alias("key"))
             .mapInArrow(pick, "doc_id long, text string"))
    with stored_for_now(texts, "compared_texts") as texts:
        return stored(
            pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("in_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("in_b")), "b")
            .select("a", "b", "size_a", "size_b", "in_a", "in_b")
            .mapInArrow(compare, "a long, b long, size_a int, size_b int, overlap int"), "overlaps")


def _within_reach(size_a: Column, place_a: Column, size_b: Column, place_b: Column) -> Column:
    """Whether two sets can be similar if an entry of these places is the first that they share.

    Each pair of similar sets passes at its first common entry; at later ones it need not.
    """
    return _similar(F.least(size_a - place_a, size_b - place_b), size_a, size_b)


def similar_texts(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    A text's set holds its distinct runs of five words, A-Z lower-cased; a shorter text counts as one
    run. ``component_id`` is the smallest doc_id reached over links between similar sets. Texts that are
    null or have no word have an empty set and form their own component. ``doc_id`` must be an integer
    key without nulls; rows that repeat it with the same text are returned once each.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    of_list = Window.partitionBy("token")
    packed = F.col("size_and_place")
    entries = reduce(DataFrame.unionByName, [stored(
        part.withColumn("first", F.min(F.when(packed >= WHOLE_SET << 32, F.struct("doc_id", "size_and_place"))).over(of_list))
        .withColumn("last", F.max("doc_id").over(of_list))
        .select("token", "doc_id", *_unpacked(packed), "hub", "sketch", "last",
                F.struct("first.doc_id", *_unpacked(F.col("first.size_and_place"))).alias("first"))
        .filter((F.col("place") < 0) | (F.col("first.doc_id") < F.col("last"))), "shingle_index")
        for part in _index_entries(docs)])
    texts = entries.filter("place < 0")
    filled = texts.filter("size > 0")
    copies = (filled.select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
              .unionByName(filled.filter(F.col("place") == WHOLE_SET)
                           .select(F.col("doc_id").alias("a"), F.col("first.doc_id").alias("b")))
              .filter("a <> b"))
    sketches = filled.select("doc_id", "sketch")
    lists = entries.filter("place >= 0")

    to_hub = (lists.filter(F.col("doc_id") != F.col("first.doc_id"))
              .filter(_within_reach(F.col("size"), F.col("place"), F.col("first.size"), F.col("first.place")))
              .select(F.col("doc_id").alias("a"), F.col("first.doc_id").alias("b"),
                      F.col("size").alias("size_a"), F.col("first.size").alias("size_b")).distinct())
    answers = _overlaps(docs, stored(_near_by_sketch(to_hub, sketches), "hub_pairs"))
    links = (answers.filter(_similar(F.col("overlap"), F.col("size_a"), F.col("size_b")))
             .select("a", "b").unionByName(copies))
    links = stored(links, "similar_links")
    joined = stored(components(links), "components")

    placed = (lists.select("token", "doc_id", "size", "place", F.col("first.doc_id").alias("hub"))
              .join(joined, F.col("doc_id") == F.col("node"), "left")
              .withColumn("component", F.coalesce("component", "doc_id")).drop("node")
              .withColumn("low", F.min("component").over(of_list))
              .withColumn("high", F.max("component").over(of_list))
              .filter("low < high").drop("low", "high"))
    placed = stored(placed.join(
        answers.select(F.col("a").alias("doc_id"), F.col("b").alias("hub"), "overlap"),
        ["doc_id", "hub"], "left"), "open_lists")
    a, b = placed.alias("a"), placed.alias("b")
    by_hub = F.when(F.col("a.overlap").isNotNull() & F.col("b.overlap").isNotNull(),
                    F.least("a.overlap", "b.overlap")
                    + F.least(F.col("a.size") - F.col("a.overlap"), F.col("b.size") - F.col("b.overlap")))
    others = (a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.doc_id") > F.col("b.doc_id"))
                     & (F.col("a.component") != F.col("b.component"))
                     & (F.col("b.doc_id") != F.col("b.hub"))
                     & _within_reach(F.col("a.size"), F.col("a.place"), F.col("b.size"), F.col("b.place"))
                     & F.coalesce(_similar(by_hub, F.col("a.size"), F.col("b.size")), F.lit(True)))
              .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"),
                      F.col("a.size").alias("size_a"), F.col("b.size").alias("size_b")).distinct())
    others = stored(_near_by_sketch(others, sketches), "other_pairs")
    if not others.isEmpty():
        late = (_overlaps(docs, others)
                .filter(_similar(F.col("overlap"), F.col("size_a"), F.col("size_b"))).select("a", "b"))
        late = stored(late, "similar_links")
        if not late.isEmpty():
            joined = stored(components(links.unionByName(late)), "components")
    return (texts.select("doc_id", F.col("size").cast("long").alias("n_shingles"))
            .join(joined, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that have the smallest doc_id of their component, columns unchanged."""
    first = similar_texts(docs).filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The similarity component of every document."""
    return similar_texts(read_documents(spark, folder))
