"""Token ids of texts under a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer

from holdfast.llm.arrays import Ragged, concat_ranges, spans
from holdfast.llm.text import SPACE, to_utf8_bytes

ID_TYPE = np.dtype("<u4")

# About 100 MB together.
_REMEMBERED_WORDS = 1 << 21
_REMEMBERED_IDS = 10_000_000

# A key holds a word's bytes, then zeros, then its length.
_KEY_BYTES = 24
_KEY_MASKS = np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * np.uint8(255)

_WORDS_PER_CALL = 256

_LINE_BREAK = ord("\n")
_PUNCTUATION = b'.,;:!?")'

# The bytes with which white space outside ASCII begins in UTF-8.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class Encoder:
    """Gives the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    No token of a byte-level BPE reaches across the space or line break in front of a word, nor from a
    letter into punctuation. So texts are cut there, and the ids of the parts are remembered. Other kinds
    of tokenizer are given whole texts.
    """

    def __init__(self, definition: str) -> None:
        # A task owns one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _WordCache()
        self._opens_word, self._closes_word = _word_boundary_masks(
            json.loads(definition)
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> Ragged:
        """The ids of each text, which must be valid UTF-8. A null text has none."""
        raw = to_utf8_bytes(texts)
        data = Ragged.of_lengths(
            np.frombuffer(b"".join(raw), np.uint8), list(map(len, raw))
        )
        cuts = self._cuts(data)
        parts = _to_arrow(data.values, cuts).dictionary_encode()
        encoded = (
            self._encoded(parts.dictionary)
            if self._opens_word.any()
            else self._ids(parts.dictionary)
        )
        ids = _from_arrow(encoded.take(parts.indices), ID_TYPE)
        return Ragged(ids.values, ids.offsets[np.searchsorted(cuts, data.offsets)])

    def _cuts(self, data: Ragged) -> np.ndarray:
        """Where the parts of the texts start, and where the last one ends."""
        is_cut = np.zeros(len(data.values) + 1, bool)
        gaps = np.flatnonzero(_is_separator(data.values[:-1]))
        is_cut[gaps] = self._opens_word.take(data.values.take(gaps + 1))
        # A gap that ends a text does not stand in front of the next text's first word.
        is_cut[data.offsets - 1] = False
        lower_case = data.values | 0x20
        is_letter = (ord("a") <= lower_case) & (lower_case <= ord("z"))
        ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:]) + 1
        is_cut[ends.compress(self._closes_word.take(data.values.take(ends)))] = True
        is_cut[data.offsets] = True
        return np.flatnonzero(is_cut)

    def _encoded(self, parts: pa.Array) -> pa.Array:
        """The ids of each distinct part as bytes. Only those that are not remembered go to the tokenizer."""
        keys = _keys(_from_arrow(parts, np.dtype(np.uint8)))
        is_known, known_ids = self._known.find(keys)
        is_word = _is_separator(keys[:, 0]) & self._opens_word[keys[:, 1]]
        words = np.flatnonzero(~is_known & is_word)
        others = np.flatnonzero(~is_known & ~is_word)
        new = np.concatenate([words, others])
        new_ids = pa.concat_arrays(
            [self._word_ids(parts.take(words)), self._ids(parts.take(others))]
        )
        self._known.add(keys[new], _from_arrow(new_ids, ID_TYPE))
        places = np.argsort(
            np.concatenate([np.flatnonzero(is_known), new]), kind="stable"
        )
        return pa.concat_arrays([known_ids, new_ids]).take(places)

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """The same as ``_ids`` for words that start with their gap, of which many can be encoded as one text."""
        data = _from_arrow(words, np.dtype(np.uint8))
        joined = _to_arrow(
            data.values, np.append(data.offsets[:-1:_WORDS_PER_CALL], data.offsets[-1])
        )
        ids = _from_arrow(self._ids(joined), ID_TYPE).values
        return _to_arrow(
            ids,
            np.searchsorted(np.cumsum(self._token_bytes[ids]), data.offsets, "right"),
        )

    def _ids(self, texts: pa.Array) -> pa.Array:
        """The tokenizer's ids of each text as bytes."""
        encode = self._tokenizer.encode_batch_fast
        rows = [
            encode([text.decode()], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        ids = Ragged.of_lengths(
            np.fromiter(chain.from_iterable(rows), ID_TYPE), list(map(len, rows))
        )
        return _to_arrow(ids.values, ids.offsets)


class _WordCache:
    """The ids of short words, in a fixed amount of memory. A word drives out the one that had its slot."""

    def __init__(self) -> None:
        self._keys = np.zeros((_REMEMBERED_WORDS, _KEY_BYTES), np.uint8)
        self._spans = np.zeros((_REMEMBERED_WORDS, 2), np.int32)
        self._ids = np.zeros(_REMEMBERED_IDS, ID_TYPE)
        self._used = 0

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Which of the words are known, and the ids of those as bytes."""
        slots = self._slots(keys)
        differences = self._keys.take(slots, axis=0) ^ keys
        is_known = np.bitwise_or.reduce(list(differences.view(np.uint64).T)) == 0
        starts, lengths = self._spans.take(slots.compress(is_known), axis=0).T
        ids = Ragged.of_lengths(self._ids.take(spans(starts, lengths)), lengths)
        return is_known, _to_arrow(ids.values, ids.offsets)

    def add(self, keys: np.ndarray, ids: Ragged) -> None:
        """Remember the words that their keys hold in full. When the room for ids runs out, start afresh."""
        short = np.flatnonzero(keys[:, -1] < _KEY_BYTES)
        short = short[np.cumsum(ids.lengths[short]) <= len(self._ids)]
        slots, firsts = np.unique(self._slots(keys)[short], return_index=True)
        words = short[firsts]
        lengths = ids.lengths[words]
        values = ids.values.take(spans(ids.offsets[words], lengths))
        if self._used + len(values) > len(self._ids):
            self._keys.fill(0)
            self._used = 0
        self._keys[slots] = keys[words]
        self._spans[slots] = np.column_stack(
            [self._used + np.cumsum(lengths) - lengths, lengths]
        )
        self._ids[self._used : self._used + len(values)] = values
        self._used += len(values)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(keys), np.uint64)
        for column in keys.view(np.uint64).T:
            hashes = concat_ranges(hashes ^ column)
        return (hashes % len(self._keys)).astype(np.intp)


def _keys(words: Ragged) -> np.ndarray:
    """One row per word. Those too long for a key have ``_KEY_BYTES`` for their length, and so match no other."""
    lengths = np.minimum(words.lengths, _KEY_BYTES)
    keys = sliding_window_view(np.pad(words.values, (0, _KEY_BYTES)), _KEY_BYTES)[
        words.offsets[:-1]
    ]
    keys &= _KEY_MASKS.take(lengths, axis=0)
    keys[:, -1] = lengths
    return keys


def _is_separator(symbols: np.ndarray) -> np.ndarray:
    return (symbols == SPACE) | (symbols == _LINE_BREAK)


def _to_arrow(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _from_arrow(rows: pa.Array, dtype: np.dtype) -> Ragged:
    _, ends, values = rows.buffers()
    offsets = np.frombuffer(ends, np.int64, len(rows) + 1) // dtype.itemsize
    return Ragged(np.frombuffer(values, dtype, offsets[-1]), offsets)


def _word_boundary_masks(definition: dict) -> tuple[np.ndarray, np.ndarray]:
    """For each byte, whether a text may be cut before a gap that it follows, and between a letter and it."""
    splitter = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added = definition["added_tokens"]
    opens_word, closes_word = np.zeros((2, 256), bool)
    opens_word[SPACE + 1 :] = closes_word[list(_PUNCTUATION)] = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not definition["normalizer"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            token["content"].isascii() and {" ", "\n"}.isdisjoint(token["content"])
            for token in added
        )
        and not any(token["lstrip"] or token["rstrip"] for token in added)
    )
    opens_word[
        [*_UNICODE_SPACE_LEAD_BYTES, *(token["content"].encode()[0] for token in added)]
    ] = False
    closes_word[[symbol for token in added for symbol in token["content"].encode()]] = (
        False
    )
    return opens_word, closes_word
