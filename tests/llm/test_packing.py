"""Tokens and packing against plain versions."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

from martgraph.llm.packing import END_OF_DOCUMENT, default_tokenizer_file, first_fit_decreasing, token_pieces

TEXTS = [None, "", " ", "  two  spaces \n\n and\ttabs ", "naïve café à la carte", "漢字 и кириллица 🙂🙂   　  x",
         "end <|endoftext|> of  <|endoftext|>text", "don't we'll 12345 ====", "x y " * 3000, " " * 700, "a b\r\n c   d"]


def test_pieces_hold_the_ids_of_the_tokenizer(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(2)
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    found: dict[int, list] = {}
    for row in sorted(token_pieces(docs, default_tokenizer_file(), 50).collect()):
        ids = found.setdefault(row.doc_id, [])
        assert row.start == len(ids) and row.length == len(row.ids) // 4 <= 50
        ids += np.frombuffer(row.ids, "<u4").tolist()
        expected = tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids + [END_OF_DOCUMENT]
        assert row.doc_tokens == len(expected) and ids == expected[:len(ids)]
    assert sorted(found) == list(range(len(TEXTS)))
    assert sum(map(len, found.values())) == sum(
        1 + len(tokenizer.encode(x or "", add_special_tokens=False).ids) for x in TEXTS)


def test_first_fit_decreasing_equals_a_plain_search():
    rng = random.Random(8)
    for n in (0, 1, 2, 7, 300):
        lengths = np.array([rng.choice([100, rng.randint(1, 100), 40]) for _ in range(n)], np.int64)
        used: list[int] = []
        expected = [None] * n
        for i in sorted(range(n), key=lambda i: -lengths[i]):
            place = next((k for k, x in enumerate(used) if x + lengths[i] <= 100), len(used))
            used += [0] * (place == len(used))
            expected[i] = (place, used[place])
            used[place] += lengths[i]
        bins, offsets = first_fit_decreasing(lengths, 100)
        assert list(zip(bins.tolist(), offsets.tolist())) == expected
