"""Token alignment against a plain computation, text by text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from martgraph.llm.token_alignment import align_tokens, alignment_summary, alignment_summary_job
from martgraph.llm.tokens import ByteLevelTokenizer, tokenizer_path

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

TEXTS = [None, "", " ", "  ", "a ", "Hello world, hello world", "two  spaces \n\n and\ttabs ", "naïve café à la carte",
         "漢字かな交じり文 и кириллица 🙂🙂", "a  b　 c", "<|endoftext|> is text, <s> too", "▁ is changed",
         "x" * 3000, " " * 500 + "!", "don't we'll 12345 ==== ####", "nul \x00 and \x07 bell", "Hello world, hello world"]


@cache
def reference() -> tuple:
    """Both tokenizers and the bytes of their tokens."""
    level = Tokenizer.from_file(tokenizer_path(FILES[0]))
    level.encode_special_tokens = True
    names = {i: token for token, i in ByteLevelTokenizer(tokenizer_path(FILES[0])).ranks.items()}
    return level, names, SentencePieceProcessor(model_file=tokenizer_path(FILES[1]))


def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Token groups of one text, found by walking along both lists of tokens."""
    if not text:
        return []
    level, names, model = reference()
    a = level.encode(" " + text, add_special_tokens=False).ids
    b = model.encode(text)
    a_bytes = [names[i] for i in a]
    b_bytes = [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
               else model.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return []
    ends = []
    for tokens in (a_bytes, b_bytes):
        at, places = 0, []
        for token in tokens:
            at += len(token)
            places.append(at)
        ends.append(places)
    cuts = set(ends[0]) & set(ends[1])
    sides = []
    for ids, places in zip((a, b), ends):
        sides.append([[]])
        for i, end in zip(ids, places):
            sides[-1][-1].append(i)
            if end in cuts:
                sides[-1].append([])
    return list(zip(sides[0][:-1], sides[1][:-1]))


def plain_summary(texts: list[str | None]) -> list[tuple]:
    groups = [plain_groups(x) for x in texts]
    links = [[(a, b) for left, right in x for a in left for b in right] for x in groups]
    counts = Counter(pair for x in links for pair in set(x))
    best: dict[int, int] = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    rows = []
    for i, (own, pairs) in enumerate(zip(groups, links)):
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in own)
        rows.append((i, sum(len(x) for x, _ in own), sum(len(x) for _, x in own), len(own), len(pairs),
                     sum(counts[p] == best[p[0]] for p in pairs), sum(counts[p] for p in pairs),
                     hashlib.sha256(written.encode()).hexdigest() if own else ""))
    return rows


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


@pytest.mark.parametrize("pairs_in_memory", [0, 1 << 20])
def test_summary_equals_a_plain_computation(docs, pairs_in_memory):
    got = alignment_summary(docs, *map(tokenizer_path, FILES), pairs_in_memory).collect()
    assert sorted(map(tuple, got)) == plain_summary(TEXTS)


def test_groups_are_those_of_the_plain_computation_and_other_columns_stay(docs):
    wide = docs.withColumnRenamed("doc_id", "a_id").selectExpr("a_id", "text", "'kept' as `odd name`")
    for row in align_tokens(wide, *map(tokenizer_path, FILES)).collect():
        a, b, groups = iter(row.a_ids), iter(row.b_ids), []
        for n_a, n_b in zip(row.a_sizes, row.b_sizes):
            groups.append(([next(a) for _ in range(n_a)], [next(b) for _ in range(n_b)]))
        assert groups == plain_groups(TEXTS[row.a_id]) and row["odd name"] == "kept"


def test_no_documents(docs):
    assert alignment_summary(docs.limit(0), *map(tokenizer_path, FILES)).collect() == []


def test_ids_are_those_of_the_tokenizer_file():
    tokenizer = ByteLevelTokenizer(tokenizer_path(FILES[0]))
    texts = [x for x in TEXTS if x]
    expected = Tokenizer.from_file(tokenizer_path(FILES[0])).encode_batch(texts, add_special_tokens=False)
    assert tokenizer.ids(pa.array(texts)).to_pylist() == [x.ids for x in expected]


def test_documents_of_a_folder(spark, sf001):
    got = alignment_summary_job(spark, sf001)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    texts = {x.doc_id: x.text for x in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    ids = sorted(texts)
    expected = plain_summary([texts[i] for i in ids])
    assert sorted(map(tuple, got.collect())) == [(ids[i], *rest) for i, *rest in expected]
