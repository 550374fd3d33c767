"""Detect benchmark contamination: exact or near-duplicate copies of benchmark items in a corpus.

Each sliding window with the same word count as a benchmark item gets a SimHash of its word bigrams. A
multi-index returns all items of that length within the Hamming radius. Radius search can miss similar
windows, so those that share enough word shingles with an item are also candidates. Each candidate is
verified by the exact weighted Jaccard similarity of its shingles. The corpus is scanned without a
shuffle. Cost scales with the corpus word count times the number of distinct item lengths.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from holdfast.llm.arrays import Ragged, concat_ranges
from holdfast.llm.batches import apply_text_udf, pieces
from holdfast.llm.hamming import MultiIndex, WindowVotes, window_fingerprints
from holdfast.llm.staging import stage_result
from holdfast.llm.text import Words, tokenize_alphanumeric, shingle_keys

_MATCHES_TYPE = pa.list_(
    pa.struct(
        dict.fromkeys(("item_id", "start", "end"), pa.int64())
        | {"bits": pa.int32(), "similarity": pa.float64()}
    )
)

_WINDOW_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and limits on how much of the benchmark is broadcast per scan."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 10
    items_per_scan: int = 20_000
    bytes_per_scan: int = 16 << 20

    def __post_init__(self) -> None:
        if self.shingle_words < 2 or not 0 <= self.radius < 24:
            raise ValueError(
                "a shingle needs two words, and the radius must be from 0 to 23 bits"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per leak: ``doc_id``, ``item_id``, ``start``, ``end``, ``bits`` and ``similarity``.

    ``benchmark`` must have ``item_id`` and ``text``. Matching ignores case, whitespace and punctuation.
    Character offsets are zero-based and end-exclusive. If overlapping windows match the same item, the
    most similar is reported, with ties going to the earliest. Each shingle is weighted by its letter
    count times its number of occurrences.

    Any window of an item's length that reaches ``min_similarity`` matches, regardless of its Hamming
    distance (``bits``). A document shorter than the item is compared as a single window.

    Documents and items that are null or shorter than one shingle never match. Null ids are preserved.
    Duplicate documents are each reported, while items are deduplicated. Extra columns are ignored.
    """
    scans = (
        docs.select("doc_id", F.inline(matches))
        for matches in _iter_match_columns(benchmark, config)
    )
    return reduce(DataFrame.union, scans)


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` finds a match, leaving the others unchanged."""
    for scan_idx, matches in enumerate(_iter_match_columns(benchmark, config)):
        docs = (stage_result(docs) if scan_idx else docs).where(F.size(matches) == 0)
    return docs


def with_truncated_variants(benchmark: DataFrame, min_words: int = 8) -> DataFrame:
    """Add a variant with only the first and last line for each item of three or more lines.

    An item's inner lines are identical wherever it is quoted, so line deduplication leaves only these two.
    Variants with fewer than ``min_words`` words are not distinctive enough and are skipped.
    """
    items = benchmark.select("item_id", "text")
    lines = F.split("text", "\n")
    outer_lines = F.concat_ws("\n", F.element_at(lines, 1), F.element_at(lines, -1))
    variants = items.where(F.size(lines) > 2).withColumn("text", outer_lines)
    return items.union(
        variants.where(F.regexp_count("text", F.lit(r"\S+")) >= min_words)
    )


def _iter_match_columns(benchmark: DataFrame, config: MatchConfig) -> Iterator[Column]:
    """Split the benchmark into broadcastable shards and yield a column of ``text`` matches for each."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    num_items, num_bytes = items.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    num_shards = max(
        1,
        math.ceil(num_items / config.items_per_scan),
        math.ceil((num_bytes or 0) / config.bytes_per_scan),
    )
    for shard_id in range(num_shards):
        shard = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard_id
        ).toArrow()
        index = _BenchmarkIndex(
            shard["item_id"].to_pylist(), shard["text"].combine_chunks(), config
        )
        yield apply_text_udf(
            index.matches, from_arrow_type(_MATCHES_TYPE).simpleString()
        )


class _BenchmarkIndex:
    """Index of one benchmark shard. Only the raw items are serialized; each task builds the index lazily."""

    def __init__(
        self, ids: list[int | None], texts: pa.Array, config: MatchConfig
    ) -> None:
        self.ids = ids
        self.texts = texts
        self.matching = config

    @cached_property
    def items(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """The word hashes and word lengths of each item."""
        chunks = (
            tokenize_alphanumeric(self.texts[chunk]) for chunk in pieces(self.texts)
        )
        return [
            item
            for words in chunks
            for item in zip(words, Ragged(words.sizes, words.offsets))
        ]

    @cached_property
    def by_pairs(self) -> dict[int, tuple[list[int], MultiIndex]]:
        """Items and their fingerprint index, keyed by bigram count in ascending order."""
        fingerprints = defaultdict(dict)
        for item, (hashes, _) in enumerate(self.items):
            if len(hashes) >= self.matching.shingle_words:
                fingerprints[len(hashes) - 1][item] = _fingerprint(hashes)
        return {
            num_bigrams: (
                list(group),
                MultiIndex(np.array(list(group.values())), self.matching.radius),
            )
            for num_bigrams, group in sorted(fingerprints.items())
        }

    @cached_property
    def anchors(self) -> tuple[np.ndarray, Ragged]:
        """Inverted index for prefix filtering: sorted anchor shingle keys and the items for each key.

        An item's anchors are its shingles, taken rarest in the benchmark first, until the remaining weight
        is too low to match. Every match therefore contains at least one of its item's anchors.
        """
        shingle_size = self.matching.shingle_words
        eligible_items = [
            item
            for item, (hashes, _) in enumerate(self.items)
            if len(hashes) >= shingle_size
        ]
        item_keys = [
            shingle_keys(self.items[item][0], shingle_size) for item in eligible_items
        ]
        unique_keys, counts = np.unique(np.concatenate(item_keys), return_counts=True)
        anchor_keys = []
        for item, keys in zip(eligible_items, item_keys):
            order = np.argsort(counts[np.searchsorted(unique_keys, keys)])
            suffix_weights = np.cumsum(self._letters(self.items[item][1])[order][::-1])[
                ::-1
            ]
            anchor_keys.append(
                keys[order][
                    suffix_weights / suffix_weights[0] >= self.matching.min_similarity
                ]
            )
        keys = np.concatenate(anchor_keys)
        postings = np.repeat(eligible_items, list(map(len, anchor_keys)))
        unique_keys, counts = np.unique(keys, return_counts=True)
        return unique_keys, Ragged.of_lengths(postings[np.argsort(keys)], counts)

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the list of verified matches for each text."""
        words = tokenize_alphanumeric(texts)
        candidates = (
            {*self._within_radius(_bigram_hashes(words.values)), *self._sharing(words)}
            if self.by_pairs
            else ()
        )
        verified = []
        for start, end, item in candidates:
            if words.rows[start] == words.rows[end - 1]:
                window_shingles = self._shingles(
                    words.values[start:end], words.sizes[start:end]
                )
                item_shingles = self._shingles(*self.items[item])
                intersection = (window_shingles & item_shingles).total()
                similarity = intersection / (
                    window_shingles.total() + item_shingles.total() - intersection
                )
                if similarity >= self.matching.min_similarity:
                    verified.append((-similarity, start, end, item))
        matches = [[] for _ in range(len(texts))]
        covered = defaultdict(set)
        for neg_similarity, start, end, item in sorted(verified):
            if covered[item].isdisjoint((start, end - 1)):
                covered[item].update(range(start, end))
                char_start, char_end = words.character_range(start, end)
                distance = int(
                    _fingerprint(words.values[start:end])
                    ^ _fingerprint(self.items[item][0])
                ).bit_count()
                matches[words.rows[start]].append(
                    (self.ids[item], char_start, char_end, distance, -neg_similarity)
                )
        return pa.array(matches, _MATCHES_TYPE)

    def _within_radius(self, bigrams: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (start word, end word, item) for windows within the Hamming radius of an equally long item."""
        max_bigrams = max(self.by_pairs, default=0)
        for offset in range(0, len(bigrams), _WINDOW_BATCH_SIZE):
            batch = bigrams[offset : offset + _WINDOW_BATCH_SIZE + max_bigrams]
            for size, fingerprints in window_fingerprints(batch, list(self.by_pairs)):
                items, index = self.by_pairs[size]
                for window, match_idx, _ in index.search(
                    fingerprints[:_WINDOW_BATCH_SIZE]
                ):
                    yield offset + window, offset + window + size + 1, items[match_idx]

    def _sharing(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (start word, end word, item) for windows with enough shingle overlap to possibly match an item.

        The weight of the window's shingles found in the item, over the item's weight, is an upper bound on similarity.
        """
        shingle_size = self.matching.shingle_words
        keys = shingle_keys(words.values, shingle_size)
        for (row, item), (first_anchor, last_anchor) in self._anchored(
            keys, words
        ).items():
            hashes, word_lengths = self.items[item]
            window_size = min(len(hashes), int(words.lengths[row]))
            start = max(words.offsets[row], first_anchor + shingle_size - window_size)
            stop = min(words.offsets[row + 1], last_anchor + window_size)
            in_item = np.isin(
                keys[start : stop - shingle_size + 1],
                shingle_keys(hashes, shingle_size),
            )
            prefix_sums = np.append(
                0, np.cumsum(self._letters(words.sizes[start:stop]) * in_item)
            )
            num_shingles = window_size - shingle_size + 1
            upper_bound = (
                prefix_sums[num_shingles:] - prefix_sums[:-num_shingles]
            ) / self._letters(word_lengths).sum()
            for window_start in (
                start + np.flatnonzero(upper_bound >= self.matching.min_similarity)
            ).tolist():
                yield window_start, window_start + window_size, item

    def _anchored(
        self, keys: np.ndarray, words: Words
    ) -> dict[tuple[int, int], list[int]]:
        """Map each (row, item) to the word offsets of the item's first and last anchor in that row."""
        anchors, postings = self.anchors
        positions = np.flatnonzero(
            pc.is_in(keys, pa.array(anchors)).to_numpy(zero_copy_only=False)
        )
        anchor_ranges = {}
        for position, anchor in zip(
            positions.tolist(), np.searchsorted(anchors, keys[positions]).tolist()
        ):
            row = int(words.rows[position])
            if row == words.rows[position + self.matching.shingle_words - 1]:
                for item in postings[anchor].tolist():
                    anchor_ranges.setdefault((row, item), [position, position])[
                        1
                    ] = position
        return anchor_ranges

    def _letters(self, word_lengths: np.ndarray) -> np.ndarray:
        return np.convolve(
            word_lengths, np.ones(self.matching.shingle_words, np.int64), "valid"
        )

    def _shingles(self, hashes: np.ndarray, word_lengths: np.ndarray) -> Counter:
        shingle_size = self.matching.shingle_words
        weights = Counter()
        for key, weight in zip(
            shingle_keys(hashes, shingle_size).tolist(),
            self._letters(word_lengths).tolist(),
        ):
            weights[key] += weight
        return weights


def _fingerprint(hashes: np.ndarray) -> np.uint64:
    return WindowVotes.of(_bigram_hashes(hashes), len(hashes) - 1).fingerprints()[0]


def _bigram_hashes(hashes: np.ndarray) -> np.ndarray:
    """Hash word bigrams for fingerprinting, since one edit changes only two bigrams but five shingles."""
    return concat_ranges(shingle_keys(hashes, 2))
