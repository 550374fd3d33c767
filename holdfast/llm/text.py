"""Extract characters, words and n-grams from a batch of texts as flat NumPy arrays. Nulls are treated as empty."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.llm.arrays import Ragged, concat_ranges

SPACE = ord(" ")

# Sentinel hashes for the start-of-text and end-of-text tokens.
START = 0x243F6A8885A308D3
END = 0x13198A2E03707344

_CODE_POINT_BITS = 21
_ROTATION = 23


class Words(Ragged):
    """The 64-bit word hashes of each text. ``starts`` and ``sizes`` locate the words in ``symbols``."""

    def __init__(self, texts: Ragged, in_word: np.ndarray) -> None:
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.symbols = texts.values
        self._text_starts = texts.offsets + 1
        self.starts = boundaries[::2]
        self.sizes = boundaries[1::2] - self.starts
        split_offsets = np.concatenate([[0], self.starts, [len(in_word)]])
        positions = np.arange(len(in_word)) - np.repeat(
            split_offsets[:-1], np.diff(split_offsets)
        )
        symbol_hashes = concat_ranges(
            (positions << _CODE_POINT_BITS | self.symbols).view(np.uint64)
        )
        symbol_hashes *= in_word
        super().__init__(
            concat_ranges(np.add.reduceat(symbol_hashes, self.starts)),
            np.searchsorted(self.starts, texts.offsets),
        )

    def character_range(self, first: int, end: int) -> tuple[int, int]:
        """Return the start and end offsets of words ``[first, end)`` within their text."""
        text_start = self._text_starts[self.rows[first]]
        return int(self.starts[first] - text_start), int(
            self.starts[end - 1] + self.sizes[end - 1] - text_start
        )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split on ASCII whitespace and lowercase A-Z. Punctuation stays attached to its word."""
    padded = [b" %b " % text.lower() for text in to_utf8_bytes(texts)]
    symbols = np.frombuffer(b"".join(padded), np.uint8)
    in_word = (symbols != SPACE) & ((symbols < ord("\t")) | (symbols > ord("\r")))
    return Words(Ragged.of_lengths(symbols, list(map(len, padded))), in_word)


def normalize_code_points(texts: pa.Array, categories: str) -> Ragged:
    """Return each text's lowercased code points, padded with a space on each side.

    ``categories`` lists the major Unicode categories to keep. Every other character becomes a space.
    """
    padded = [f" {text.decode(errors='replace')} " for text in to_utf8_bytes(texts)]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    counts = np.bincount(code_points)
    lookup = np.full(len(counts), SPACE, np.uint32)
    for character in map(chr, np.flatnonzero(counts)):
        if unicodedata.category(character)[0] in categories:
            lookup[ord(character)] = ord(character.lower()[0])
    return Ragged.of_lengths(lookup.take(code_points), list(map(len, padded)))


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split into runs of letters and digits in any script, ignoring case, whitespace and punctuation."""
    code_points = normalize_code_points(texts, "LMN")
    return Words(code_points, code_points.values != SPACE)


def extend_ngram_key(key: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Return the key of an n-gram extended by one word. A unigram's key is its word hash."""
    return (key << np.uint64(_ROTATION) | key >> np.uint64(64 - _ROTATION)) ^ word


def extended_column(key: Column, word: Column) -> Column:
    """Return the Spark column expression equivalent to ``extend_ngram_key``."""
    return (
        F.shiftleft(key, _ROTATION)
        .bitwiseOR(F.shiftrightunsigned(key, 64 - _ROTATION))
        .bitwiseXOR(word)
    )


def shingle_keys(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the key of every shingle of ``size`` consecutive words."""
    keys = hashes
    for offset in range(1, size):
        keys = extend_ngram_key(keys[:-1], hashes[offset:])
    return keys
