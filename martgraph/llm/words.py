"""Words, hashes and per-row sums of a column of texts, computed on whole Arrow buffers.

A word is a maximal run of bytes other than space and the control characters 9 to 13. Hashes are
64 bits wide, so two different words or word windows of a corpus practically never share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
WINDOW_WORDS = 5

_U = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C1B
_MASK = (1 << 64) - 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240607).integers(1, _MASK, 256, dtype=_U, endpoint=True)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_WINDOW_CODES = np.random.default_rng(7).integers(1, _MASK, 64, dtype=_U, endpoint=True) | _U(1)
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 … base**(n-1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=_U)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def prefix_sums(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Running polynomial hash of the bytes, from which any substring's hash follows."""
    out = np.zeros(len(data) + 1, _U)
    codes = _FOLDED_CODES if fold_case else _BYTE_CODES
    np.cumsum(codes[data] * powers(_BASE, len(data)), out=out[1:])
    return out


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of data[start:end], equal for equal strings wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


@dataclass
class TextSlice:
    """Some consecutive rows of a text column as one byte array."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per byte, for each row."""
        total = np.zeros(len(values) + 1, np.int64)
        np.cumsum(values, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row]:self.offsets[row + 1]].tobytes()


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string or binary column into runs of rows of about ``limit`` bytes; null texts become empty.

    A text is never cut, so a longer one makes a slice of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    width = np.int64 if wide else np.int32
    _, places, content = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(places, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        own = offsets[row:end + 1]
        yield TextSlice(row, data[own[0]:own[-1]], own - own[0])
        row = end


@dataclass
class Words:
    """The words of a slice: byte span, row and hash of each, in text order."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    @property
    def firsts(self) -> np.ndarray:
        """Index of each row's first word."""
        return np.cumsum(self.counts) - self.counts


def words_of(part: TextSlice, fold_case: bool = False) -> Words:
    """Split a slice into words; ``fold_case`` hashes A-Z like a-z."""
    inside = ~_SPACE[part.data]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    edges = part.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(part.data))]
    begin[edges] = inside[edges]
    end[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    rows = np.searchsorted(part.offsets, starts, "right") - 1
    sums = prefix_sums(part.data, fold_case)
    return Words(starts, ends, rows, substring_hashes(sums, starts, ends),
                 np.bincount(rows, minlength=part.n_rows))


def window_hashes(words: Words, size: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """First word index and hash of every run of ``size`` words within one row."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, _U)
    total = np.zeros(n, _U)
    for k in range(size):
        total += words.hashes[k:k + n] * _WINDOW_CODES[k]
    at = np.flatnonzero(words.rows[:n] == words.rows[size - 1:])
    return at, mix(total[at])


def shingle_sets(words: Words, size: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each row's distinct shingles, sorted by row and hash.

    A row with fewer words than ``size`` has one shingle, its whole word sequence; a row without
    words has none.
    """
    at, hashes = window_hashes(words, size)
    rows = words.rows[at]
    firsts = words.firsts
    few = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(few):
        whole = np.zeros(len(few), _U)
        for k in range(size - 1):
            there = words.counts[few] > k
            whole[there] += words.hashes[firsts[few[there]] + k] * _WINDOW_CODES[k]
        rows = np.concatenate([rows, few])
        hashes = np.concatenate([hashes, mix(whole + words.counts[few].astype(_U))])
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]
