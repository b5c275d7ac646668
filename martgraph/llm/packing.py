"""Packing of tokenised documents into fixed-length training sequences.

Documents are tokenised and cut into pieces of at most one sequence. Pieces are dealt at random into
groups of a few thousand, and each group is packed on its own by first-fit decreasing: the largest
piece first, into the first sequence with room for it. A tournament tree over the free room of all
open sequences finds that sequence in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martgraph.llm.frames import free_name, read_documents, stored
from martgraph.llm.tokens import ByteLevelTokenizer, segments, tokenizer_path
from martgraph.llm.words import text_slices

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
#: Mean number of pieces packed together; larger groups pad less and take longer.
GROUP_PIECES = 4096
#: Bytes of text that are tokenised at once.
SLICE_BYTES = 1 << 21


def default_tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return tokenizer_path("byte_bpe_50k.json")


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut each into pieces of at most ``length`` ids.

    Returns doc_id, start (ids of the document before the piece), length, doc_tokens (ids of the whole
    document) and ids (little-endian unsigned 32-bit). Each document ends with an end-of-document id,
    which is all that a null or empty text yields. The tokenizer must be a byte-level BPE.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteLevelTokenizer(tokenizer_file)
        for batch in batches:
            for part in text_slices(batch["text"], SLICE_BYTES):
                words, n_words = segments(part, whole=True)
                known = tokenizer.ids(words.dictionary)
                ids = pc.list_flatten(known.take(words.indices)).to_numpy()
                n_ids = np.append(0, np.cumsum(pc.list_value_length(known).to_numpy()[words.indices.to_numpy()]))
                ends = n_ids[np.append(0, np.cumsum(n_words))]
                ids = np.insert(ids, ends[1:], END_OF_DOCUMENT).astype("<u4")
                ends = ends + np.arange(len(ends))
                tokens = np.diff(ends)
                n_pieces = -(-tokens // length)
                row = np.repeat(np.arange(part.n_rows), n_pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)) * length
                places = np.append(ends[row] + start, len(ids)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].take(pa.array(part.first + row)), "start": start,
                    "length": np.diff(places).astype(np.int64), "doc_tokens": tokens[row],
                    "ids": pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(4 * places), pa.py_buffer(ids)])})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; pieces longer than ``capacity`` are not allowed."""
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        size, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack(pieces: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign every row of ``pieces`` (with a ``length`` column) a ``sequence_id`` and an ``offset``.

    ``pieces`` is counted and read again, so pass a stored table. Other columns are kept. Rows are
    dealt to groups by their place in the table, so repeated rows spread like any others.
    """
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    group = free_name(pieces, "packing_group")
    schema = T.StructType(pieces.schema.fields + [T.StructField("sequence_id", T.LongType()),
                                                  T.StructField("offset", T.LongType())])

    def pack_group(key: tuple, table: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(table["length"].to_numpy(), length)
        return (table.drop([group]).append_column("sequence_id", pa.array((key[0].as_py() << 32) + bins))
                .append_column("offset", pa.array(offsets)))

    dealt = pieces.withColumn(
        group, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy(group).applyInArrow(pack_group, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Pack ``docs`` into sequences; one row per piece, with its ids.

    The pieces of one ``sequence_id``, joined in order of their ``offset``, are the tokens of a sequence.
    """
    return pack(stored(token_pieces(docs, tokenizer_file or default_tokenizer_file()), "token_pieces"))


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document of the folder; the result has a checksum in place of each piece's ids."""
    return pack_documents(read_documents(spark, folder)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
