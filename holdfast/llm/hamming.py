"""Sliding-window SimHash fingerprints and a multi-index for Hamming radius search."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import zip_longest

import numpy as np

from holdfast.llm.arrays import Ragged, spans

_BLOCKS, _BLOCK_BITS = 4, 16
_BLOCK_FLAGS = (1 << np.arange(_BLOCKS)).astype(np.uint8)


class WindowVotes:
    """Counts of set bits at each of the 64 bit positions, for every window of ``size`` consecutive hashes.

    The counts are bit-sliced: plane k packs bit k of a window's 64 counts into one machine word.
    Extending a window therefore takes a few bitwise operations instead of 64 additions.
    """

    def __init__(self, size: int, planes: list[np.ndarray]) -> None:
        self.size = size
        self.planes = planes

    @classmethod
    def of(cls, hashes: np.ndarray, size: int) -> WindowVotes:
        """Compute the counts for windows of ``size`` hashes by recursive doubling."""
        if size == 1:
            return cls(1, [hashes])
        half = cls.of(hashes, size // 2)
        doubled = half.followed_by(half)
        return doubled.followed_by(cls(1, [hashes])) if size % 2 else doubled

    def followed_by(self, other: WindowVotes) -> WindowVotes:
        """Add each window's counts to those of the window in ``other`` that immediately follows it."""
        right = [plane[self.size :] for plane in other.planes]
        left = [plane[: len(right[0])] for plane in self.planes]
        planes = [left[0] ^ right[0]]
        carry = left[0] & right[0]
        for a, b in zip_longest(*sorted((left[1:], right[1:]), key=len, reverse=True)):
            partial_sum = a if b is None else a ^ b
            planes.append(partial_sum ^ carry)
            carry &= partial_sum
            if b is not None:
                carry |= a & b
        size = self.size + other.size
        return WindowVotes(size, [*planes, carry][: size.bit_length()])

    def fingerprints(self) -> np.ndarray:
        """Return each window's SimHash: the bits set in more than half of its hashes."""
        majority = np.zeros_like(self.planes[0])
        for bit, plane in enumerate(self.planes):
            combine = np.bitwise_and if self.size // 2 >> bit & 1 else np.bitwise_or
            combine(majority, plane, out=majority)
        return majority


def window_fingerprints(
    hashes: np.ndarray, sizes: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window size with the fingerprints of all its sliding windows. ``sizes`` must be ascending."""
    votes = None
    for size in sizes:
        votes = (
            votes.followed_by(WindowVotes.of(hashes, size - votes.size))
            if votes
            else WindowVotes.of(hashes, size)
        )
        yield size, votes.fingerprints()


class MultiIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet 2012).

    Fingerprints are split into four 16-bit blocks whose distance thresholds sum to ``radius + 1``. Two
    fingerprints within the radius differ by less than the threshold in at least one block. Each is indexed
    under every block value that close to its own, so four exact lookups give no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self.fingerprints = fingerprints
        self.radius = radius
        masks = np.arange(1 << _BLOCK_BITS, dtype=np.int32)
        thresholds = (radius + _BLOCKS - np.arange(_BLOCKS)) // _BLOCKS
        blocks, masks = np.nonzero(np.bitwise_count(masks) < thresholds[:, None])
        neighbors = fingerprints.view(np.uint16).reshape(-1, _BLOCKS)[:, blocks] ^ masks
        keys = (neighbors * _BLOCKS + blocks).astype(np.int32).ravel()
        order = np.argsort(keys)
        self.keys, starts = np.unique(keys[order], return_index=True)
        self.owners = Ragged(
            (order // len(masks)).astype(np.int32),
            np.append(starts, len(order)).astype(np.int32),
        )
        # For each 16-bit value, a bitmask of the blocks that have an index entry for it.
        self.filed = np.zeros(1 << _BLOCK_BITS, np.uint8)
        np.add.at(self.filed, self.keys // _BLOCKS, _BLOCK_FLAGS[self.keys % _BLOCKS])

    def search(self, queries: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Return (query index, fingerprint index, distance) for pairs within the radius, once per matching block."""
        values = queries.view(np.uint16)
        flags = (
            self.filed.take(values).view(np.uint32) & _BLOCK_FLAGS.view(np.uint32)[0]
        )
        hits = np.flatnonzero(flags.view(np.uint8) != 0)
        buckets = np.searchsorted(
            self.keys,
            values[hits].astype(np.int32) * _BLOCKS + (hits % _BLOCKS).astype(np.int32),
        )
        counts = self.owners.lengths[buckets]
        query_idx = np.repeat(hits // _BLOCKS, counts)
        candidate_idx = self.owners.values[spans(self.owners.offsets[buckets], counts)]
        distances = np.bitwise_count(
            queries[query_idx] ^ self.fingerprints[candidate_idx]
        )
        in_radius = distances <= self.radius
        return zip(
            query_idx[in_radius].tolist(),
            candidate_idx[in_radius].tolist(),
            distances[in_radius].tolist(),
        )
