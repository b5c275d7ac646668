"""Token ids and token bytes of published tokenizers, for many texts at once.

Neither kind of tokenizer merges across a space that follows a visible character. So texts are cut there, and
only the distinct segments of a slice are encoded.
"""

from __future__ import annotations

import json
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from martgraph.llm.words import TextSlice

#: How byte-level BPE tokenizers split a text before merging.
PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_path(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes of Latin-1 stand for themselves, the others for the characters from 256 on.
    """
    own = [b for b in range(256) if chr(b).isprintable() and b != ord(" ")]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


#: Bytes that can end a white-space character in UTF-8; some of them end letters too.
_MAY_END_SPACE = np.zeros(256, bool)
_MAY_END_SPACE[[9, 10, 11, 12, 13, 32, *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True


def segments(part: TextSlice, whole: bool = False) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The segments of all texts of a slice in order, dictionary-encoded, and how many each text has.

    With ``whole`` each text is one segment. Empty texts have none.
    """
    data, offsets = part.data, part.offsets
    cut = np.zeros(len(data), bool)
    if not whole:
        cut[1:] = (data[1:] == 32) & ~_MAY_END_SPACE[data[:-1]]
        cut[offsets[1:][np.diff(offsets) > 0] - 1] = False  # a last space stays with what precedes it
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(cut)
    every = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))),
                                             pa.py_buffer(np.ascontiguousarray(data)))
    return every.dictionary_encode(), np.diff(np.searchsorted(starts, offsets))


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer from its ``tokenizers`` file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        self.path = path
        self.special = {x["content"]: x["id"] for x in described["added_tokens"]}
        as_bytes = _printable_bytes()
        self.ranks = {bytes(map(as_bytes.__getitem__, token)): i
                      for token, i in described["model"]["vocab"].items() if token not in self.special}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=PIECE_PATTERN,
                                          mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def _reference(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def plain(self, texts: pa.Array) -> pa.Array:
        """Ids of each text; names of special tokens are ordinary text."""
        return pa.array(map(self.encoding.encode_ordinary, texts.to_pylist()), pa.list_(pa.int32()))

    def ids(self, texts: pa.Array) -> pa.Array:
        """Ids of each text; special tokens keep their own ids."""
        return pa.array([self._reference.encode(text, add_special_tokens=False).ids
                         if any(x in text for x in self.special) else self.encoding.encode_ordinary(text)
                         for text in texts.to_pylist()], pa.list_(pa.int32()))

    def token_bytes(self) -> pa.Array:
        """The bytes of each id."""
        table = [b""] * (1 + max([*self.ranks.values(), *self.special.values()]))
        for token, i in self.ranks.items():
            table[i] = token
        for token, i in self.special.items():
            table[i] = token.encode()
        return pa.array(table, pa.large_binary())


class PieceTokenizer:
    """A sentencepiece model that puts a space before each text."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        #: Whether a piece has a space behind another character, so that texts can't be cut at spaces.
        self.crosses_words = any("\u2581" in x.lstrip("\u2581") for x in pieces)

    def plain(self, texts: pa.Array) -> pa.Array:
        """Ids of each text; all of them start with a space, which the model would add."""
        return pa.array(self.model.encode([x[1:] for x in texts.to_pylist()], num_threads=1), pa.list_(pa.int32()))

    def token_bytes(self) -> pa.Array:
        """The bytes of each id."""
        model = self.model
        return pa.array([bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
                         else model.id_to_piece(i).replace("\u2581", " ").encode()
                         for i in range(model.get_piece_size())], pa.large_binary())
