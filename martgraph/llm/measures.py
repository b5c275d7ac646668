"""Per-text measurements that the quality rules and the quality classifier share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martgraph.llm.words import TextSlice, text_slices, window_hashes, words_of

#: Insults whose presence marks abusive text.
FLAGGED_TERMS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid",
                 "trash", "worthless")

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_upper", "n_lower", "n_digits", "n_flagged")

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_CHARACTER = ~_SPACE & (np.arange(256) & 0xC0 != 0x80)
_UPPER = (np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z"))
_LOWER = (np.arange(256) >= ord("a")) & (np.arange(256) <= ord("z"))
_DIGIT = (np.arange(256) >= ord("0")) & (np.arange(256) <= ord("9"))


def _line_counts(text: bytes) -> tuple[int, int]:
    """Lines that hold a word, and those among them equal to an earlier line."""
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines), len(lines) - len(set(lines))


def _repeated_words(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Words per row, and words that lie in a five-word window found twice or more in the row."""
    words = words_of(part)
    at, hashes = window_hashes(words)
    order = np.lexsort((hashes, words.rows[at]))
    at, hashes = at[order], hashes[order]
    same = (hashes[1:] == hashes[:-1]) & (words.rows[at[1:]] == words.rows[at[:-1]])
    twice = np.zeros(len(at), bool)
    twice[1:] |= same
    twice[:-1] |= same
    covered = np.zeros(len(words.rows), bool)
    for k in range(5):
        covered[at[twice] + k] = True
    return words.counts, np.bincount(words.rows[covered], minlength=part.n_rows)


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Every measurement for a column of texts; a null text measures like an empty one."""
    rows: dict[str, list[np.ndarray]] = {name: [] for name in MEASURES if name != "n_flagged"}
    for part in text_slices(texts):
        n_words, n_repeat = _repeated_words(part)
        lines = np.array([_line_counts(part.text(i)) for i in range(part.n_rows)]).reshape(-1, 2)
        found = {"n_words": n_words, "n_repeat_words": n_repeat,
                 "n_lines": lines[:, 0], "n_dup_lines": lines[:, 1]}
        for name, kind in (("word_chars", _CHARACTER), ("n_symbols", _SYMBOL), ("n_upper", _UPPER),
                           ("n_lower", _LOWER), ("n_digits", _DIGIT)):
            found[name] = part.row_sums(kind[part.data])
        for name, values in found.items():
            rows[name].append(values)
    out = {name: np.concatenate(x) if x else np.zeros(0, np.int64) for name, x in rows.items()}
    terms = r"(?i)(?:^|\PL)(?:" + "|".join(FLAGGED_TERMS) + r")(?:\PL|$)"
    out["n_flagged"] = pc.count_substring_regex(texts.fill_null(""), terms).to_numpy(zero_copy_only=False)
    return {name: out[name].astype(np.int64) for name in MEASURES}


def _measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        found = measure_texts(texts)
        yield pa.StructArray.from_arrays([pa.array(found[x]) for x in MEASURES], names=list(MEASURES))


def text_measures(text: Column) -> Column:
    """A struct of ``MEASURES`` for a text column, evaluated once per row."""
    kind = T.StructType([T.StructField(name, T.LongType()) for name in MEASURES])
    return F.arrow_udf(_measures, kind).asNondeterministic()(text)
