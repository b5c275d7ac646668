"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the text is cut into
groups, the smallest units that both can spell; tokens of one group are linked. Tasks work on whole Arrow
columns: lists of ids are flattened, running sums of token lengths give each token's end, a hash join on
these ends finds the cuts, and each task counts its own pairs before Spark adds the counts up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martgraph.llm.frames import read_documents, stored
from martgraph.llm.tokens import ByteLevelTokenizer, PieceTokenizer, segments, tokenizer_path
from martgraph.llm.words import text_slices

#: Distinct pairs whose counts every task may hold at once (16 bytes each); more are joined instead.
PAIRS_IN_MEMORY = 1 << 23
#: Bytes of text that are aligned at once.
SLICE_BYTES = 1 << 21

_INT, _LONG = pa.int32(), pa.int64()
GROUPS = {"a_ids": _INT, "b_ids": _INT, "a_sizes": _INT, "b_sizes": _INT}
PAIRS = {"link_a": _INT, "link_b": _INT, "links": _LONG}
SUMS = {"n_a": _LONG, "n_b": _LONG, "n_groups": _LONG, "n_links": _LONG}


def _lists(counts: np.ndarray, values: np.ndarray | pa.Array, kind: pa.DataType) -> pa.Array:
    """A list column from its lengths and flat values."""
    offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values).cast(kind))


def _flat(lists: pa.Array) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def _joined(lists: pa.Array) -> pa.Array:
    return pc.binary_join(lists, pa.scalar(b"", pa.large_binary()))


class Aligner:
    """Two tokenizers and what each of their tokens spells."""

    def __init__(self, byte_level_file: str, piece_file: str):
        self.tokenizers = ByteLevelTokenizer(byte_level_file), PieceTokenizer(piece_file)
        self.spelled = [x.token_bytes() for x in self.tokenizers]
        self.signed = pa.array([f"{i}{sign}".encode() for i in range(max(map(len, self.spelled))) for sign in ",|;"],
                               pa.large_binary())

    def of_segments(self, segments: pa.Array) -> dict[str, pa.Array]:
        """For each segment its ids, the tokens of each group, and linked pairs with their number of links.

        All of them are empty where a tokenizer does not keep the segment's bytes.
        """
        ids = [x.plain(segments) for x in self.tokenizers]
        kept = np.ones(len(segments), bool)
        for lists, spelled in zip(ids, self.spelled):
            pieces = pa.ListArray.from_arrays(lists.offsets, spelled.take(pc.list_flatten(lists)))
            kept &= pc.equal(_joined(pieces), segments.cast(pa.large_binary())).to_numpy(zero_copy_only=False)
        if not kept.all():
            ids = [pc.if_else(pa.array(kept), x, pa.scalar([], x.type)) for x in ids]
        sides = []
        for lists, spelled in zip(ids, self.spelled):
            flat = pc.list_flatten(lists)
            sides.append(pa.table({"segment": pc.list_parent_indices(lists).cast(_LONG), "id": flat,
                                   "end": pc.cumulative_sum(pc.binary_length(spelled).take(flat).cast(_LONG))}))
        # both sides spell the same bytes, so their running sums agree at the end of each segment too
        cuts = sides[0].select(["end", "segment"]).join(sides[1].select(["end"]), "end", join_type="inner",
                                                        use_threads=False).sort_by("end")
        ends, owner = cuts["end"].to_numpy(), cuts["segment"].to_numpy()
        of = [np.searchsorted(ends, side["end"].to_numpy()) for side in sides]
        sizes = [np.bincount(x, minlength=len(ends)) for x in of]
        groups = np.bincount(owner, minlength=len(segments))
        linked = _linked(sides, of, owner)
        pairs = np.bincount(linked["segment"].to_numpy(), minlength=len(segments))
        return {"a_ids": ids[0], "b_ids": ids[1], "a_sizes": _lists(groups, sizes[0], _INT),
                "b_sizes": _lists(groups, sizes[1], _INT),
                **{x: _lists(pairs, linked[x].combine_chunks(), kind) for x, kind in PAIRS.items()}}

    def written(self, found: dict[str, pa.Array]) -> pa.Array:
        """Each segment's groups as ``a1,a2|b1;a3|b2;``."""
        a_sizes, b_sizes = (_flat(found[x]) for x in ("a_sizes", "b_sizes"))
        ids = [_flat(found[x]).astype(np.int64) for x in ("a_ids", "b_ids")]
        # a group's first ids come before its second ones, and the last id of either has its own sign
        codes = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
        for k, own, before in ((0, a_sizes, np.cumsum(b_sizes) - b_sizes), (1, b_sizes, np.cumsum(a_sizes))):
            sign = np.zeros(len(ids[k]), np.int64)
            sign[np.cumsum(own) - 1] = k + 1
            codes[np.arange(len(sign)) + np.repeat(before, own)] = 3 * ids[k] + sign
        lengths = sum(pc.list_value_length(found[x]).to_numpy() for x in ("a_ids", "b_ids"))
        offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
        return _joined(pa.ListArray.from_arrays(pa.array(offsets), self.signed.take(pa.array(codes))))


def _linked(sides: list[pa.Table], of: list[np.ndarray], owner: np.ndarray) -> pa.Table:
    """Distinct linked pairs of each segment with their number of links, in order of the segments.

    Equal tokens of a group are counted before they meet, so a long run of one token stays small.
    """
    counted = [pa.table({"group": group, name: side["id"]}).group_by(["group", name], use_threads=False)
               .aggregate([([], "count_all")]).rename_columns(["group", name, f"{name}_n"])
               for side, group, name in zip(sides, of, ("link_a", "link_b"))]
    met = counted[0].join(counted[1], "group", join_type="inner", use_threads=False)
    every = pa.table({"segment": owner[met["group"].to_numpy()], "link_a": met["link_a"], "link_b": met["link_b"],
                      "links": pc.multiply(met["link_a_n"], met["link_b_n"])})
    return _summed(every, "segment")


def _summed(links: pa.Table, owner: str) -> pa.Table:
    """``links`` added up over the rows of one owner and pair, in order of the owners."""
    return (links.group_by([owner, "link_a", "link_b"], use_threads=False).aggregate([("links", "sum")])
            .rename_columns([owner, "link_a", "link_b", "links"]).sort_by(owner))


def _aligned_texts(aligner: Aligner, texts: pa.Array, summary: bool) -> dict[str, pa.Array]:
    """The groups of each text; or, with ``summary``, its distinct pairs, sums and checksum."""
    spaced = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " "))
    part, = text_slices(spaced, max(1, spaced.nbytes))
    words, n_words = segments(part, aligner.tokenizers[1].crosses_words)
    found = aligner.of_segments(words.dictionary)
    at = words.indices
    text = np.repeat(np.arange(len(texts)), n_words)
    lost = pc.equal(pc.list_value_length(found["a_ids"]), 0).to_numpy(zero_copy_only=False)[at.to_numpy()]
    if lost.any():
        bad = np.bincount(text[lost], minlength=len(texts)) > 0
        at, text, n_words = at.filter(pa.array(~bad[text])), text[~bad[text]], np.where(bad, 0, n_words)
    lengths = {x: pc.list_value_length(found[x]).to_numpy()[at.to_numpy()] for x in found}

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values))[np.append(0, np.cumsum(n_words))])

    if not summary:
        return {x: _lists(per_text(lengths[x]), pc.list_flatten(found[x].take(at)), kind)
                for x, kind in GROUPS.items()}
    taken = {x: pc.list_flatten(found[x].take(at)) for x in PAIRS}
    pairs = _summed(pa.table({"text": np.repeat(text, lengths["links"]), **taken}), "text")
    n_pairs = np.bincount(pairs["text"].to_numpy(), minlength=len(texts))
    written = aligner.written(found).take(at)
    places = np.frombuffer(written.buffers()[1], np.int64)[np.append(0, np.cumsum(n_words))].tolist()
    content = memoryview(written.buffers()[2] or b"")
    sums = [hashlib.sha256(content[low:high - 1]).hexdigest() if high > low else ""
            for low, high in zip(places, places[1:])]
    n_links = np.bincount(pairs["text"].to_numpy(), pairs["links"].to_numpy(), len(texts)).astype(np.int64)
    return {**{x: _lists(n_pairs, pairs[x].combine_chunks(), kind) for x, kind in PAIRS.items()},
            "n_a": pa.array(per_text(lengths["a_ids"]), _LONG), "n_b": pa.array(per_text(lengths["b_ids"]), _LONG),
            "n_groups": pa.array(per_text(lengths["a_sizes"]), _LONG), "n_links": pa.array(n_links),
            "groups_sha256": pa.array(sums, pa.string())}


def _aligned(docs: DataFrame, byte_level_file: str, piece_file: str, summary: bool) -> DataFrame:
    """``docs`` with the alignment of each text in its place."""
    kept = [x for x in docs.columns if x != "text"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level_file, piece_file)
        for batch in batches:
            texts = batch["text"].fill_null("")
            for part in text_slices(texts, SLICE_BYTES):
                rows = batch.slice(part.first, part.n_rows)
                yield pa.RecordBatch.from_pydict({x: rows[x] for x in kept} | _aligned_texts(
                    aligner, texts.slice(part.first, part.n_rows), summary))

    names = {_INT: "int", _LONG: "long"}
    new = ([*(f"{x} array<{names[kind]}>" for x, kind in PAIRS.items()), *(f"{x} long" for x in SUMS),
            "groups_sha256 string"] if summary else [f"{x} array<{names[kind]}>" for x, kind in GROUPS.items()])
    return docs.mapInArrow(align, ", ".join(
        [*(f"`{x}` {docs.schema[x].dataType.simpleString()}" for x in kept), *new]))


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """The token groups of each text in place of its ``text`` column; all other columns are kept.

    ``a_ids`` are the ids by the byte-level tokenizer for the text after a space, ``b_ids`` those by the piece
    tokenizer. Group k holds the next ``a_sizes[k]`` of the one and ``b_sizes[k]`` of the other. Special tokens'
    names are plain text. Null and empty texts, and those whose bytes a tokenizer changes, have empty lists.
    """
    return _aligned(docs, byte_level_file, piece_file, False)


def pair_counts(linked: DataFrame) -> DataFrame:
    """In how many rows of ``linked`` (link_a, link_b) each pair stands: a, b, n and whether it is a's best."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pa.table({"a": pc.list_flatten(batch["link_a"]), "b": pc.list_flatten(batch["link_b"])})
            yield from (pairs.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")])
                        .rename_columns(["a", "b", "n"]).to_batches())

    counts = (linked.select("link_a", "link_b").mapInArrow(count, "a int, b int, n long")
              .groupBy("a", "b").agg(F.sum("n").alias("n")))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("a")))


def _scored_in_memory(linked: DataFrame, counts: DataFrame) -> DataFrame:
    table = counts.toArrow()
    keys = (table["a"].to_numpy().astype(np.int64) << 32) | table["b"].to_numpy()
    order = np.argsort(keys)
    known = linked.sparkSession.sparkContext.broadcast(
        (keys[order], table["n"].to_numpy()[order], table["best"].to_numpy()[order]))
    kept = [x for x in linked.columns if x not in PAIRS]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = known.value
        for batch in batches:
            a, b, links = (pc.list_flatten(batch[x]).to_numpy() for x in PAIRS)
            at = np.searchsorted(pairs, (a.astype(np.int64) << 32) | b)
            ends = np.append(0, np.cumsum(pc.list_value_length(batch["links"]).to_numpy()))
            sums = [np.append(0, np.cumsum(links * x[at]))[ends] for x in (best, n)]
            yield pa.RecordBatch.from_arrays([*(batch[x] for x in kept), *(pa.array(np.diff(x)) for x in sums)],
                                             names=[*kept, "n_best", "count_sum"])

    schema = ", ".join(f"`{x}` {linked.schema[x].dataType.simpleString()}" for x in kept)
    return linked.mapInArrow(score, f"{schema}, n_best long, count_sum long")


def _scored_by_join(linked: DataFrame, counts: DataFrame) -> DataFrame:
    each = linked.select("row", F.explode(F.arrays_zip(*PAIRS)).alias("x")).select("row", "x.*")
    sums = (each.join(counts, (F.col("link_a") == F.col("a")) & (F.col("link_b") == F.col("b")))
            .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
                                F.sum(F.col("links") * F.col("n")).alias("count_sum")))
    return linked.drop(*PAIRS).join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])


def alignment_summary(docs: DataFrame, byte_level_file: str, piece_file: str,
                      pairs_in_memory: int = PAIRS_IN_MEMORY) -> DataFrame:
    """How well two tokenizers map onto each other, for each row of ``docs`` (doc_id, text).

    n_a, n_b and n_groups count tokens and groups, n_links all linked token pairs. A pair of ids counts once for
    each text of the corpus that links it: count_sum adds these counts up over the links, n_best is the number of
    links whose count is the highest of their first id, ties included. groups_sha256 is taken over the groups
    written as ``a1,a2|b1;a3|b2``. Texts without tokens have zeros and an empty checksum; repeated rows count once
    each.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), "text")
    linked = stored(_aligned(docs, byte_level_file, piece_file, True), "linked_tokens")
    counts = stored(pair_counts(linked), "token_pairs")
    score = _scored_in_memory if counts.count() <= pairs_in_memory else _scored_by_join
    return score(linked, counts).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                        "groups_sha256")


def alignment_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """The alignment of the folder's documents under the byte-level and the piece tokenizer of TOKENIZER_DIR."""
    return alignment_summary(read_documents(spark, folder), tokenizer_path("byte_bpe_50k.json"),
                             tokenizer_path("piece_bpe_32k.model"))
