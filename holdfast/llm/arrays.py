"""NumPy building blocks for the code that runs inside tasks."""

from __future__ import annotations

import io
from collections.abc import Sequence
from functools import cached_property

import numpy as np


class Ragged:
    """Rows of different lengths laid end to end: row i is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray) -> None:
        self.values = values
        self.offsets = offsets
        self.lengths = np.diff(offsets)

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> Ragged:
        """Cut the values into rows of these lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @cached_property
    def rows(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, terms: np.ndarray, dtype: type | None = None) -> np.ndarray:
        """Add up one term per value, row by row. An empty row gives 0."""
        totals = np.zeros((len(self), *terms.shape[1:]), dtype or terms.dtype)
        filled = self.lengths > 0
        totals[filled] = np.add.reduceat(terms, self.offsets[:-1][filled], dtype=dtype)
        return totals

    def appended(self, value: int) -> Ragged:
        """The same rows, each with the value added at its end."""
        return Ragged.of_lengths(
            np.insert(self.values, self.offsets[1:], value), self.lengths + 1
        )

    def prepended(self, value: int) -> Ragged:
        """The same rows, each with the value added at its start."""
        return Ragged.of_lengths(
            np.insert(self.values, self.offsets[:-1], value), self.lengths + 1
        )

    def lagged(self, distance: int, fill: int) -> np.ndarray:
        """For each value, the one ``distance`` places earlier in its row, or ``fill`` if there is none."""
        earlier = np.roll(self.values, distance)
        earlier[spans(self.offsets[:-1], np.minimum(self.lengths, distance))] = fill
        return earlier


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges from each start, of the given lengths, one after the other."""
    return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


def concat_ranges(numbers: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit numbers: the output function of SplitMix64."""
    mixed = numbers + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def splitmix64(*arrays: np.ndarray) -> bytes:
    """The arrays as one value of a binary column."""
    buffer = io.BytesIO()
    np.savez(buffer, *arrays)
    return buffer.getvalue()


def from_blob(blob: bytes) -> list[np.ndarray]:
    """The arrays that ``to_blob`` was given."""
    with np.load(io.BytesIO(blob)) as arrays:
        return list(arrays.values())
