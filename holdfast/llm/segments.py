"""Find all maximal-scoring segments of a score sequence in linear time (Ruzzo and Tompa 1999)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """The half-open range ``[first, end)``, over which the cumulative score rises from ``low`` to ``high``."""

    first: int
    end: int
    low: float
    high: float
    lower: int  # Index of the nearest preceding segment that starts at a lower cumulative score, or -1.

    @property
    def score(self) -> float:
        """The sum of the segment's scores."""
        return self.high - self.low


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return, in order, the segments that outscore all their subsegments and are not nested in another such segment."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    positive_indices = np.flatnonzero(scores > 0)
    segments: list[Segment] = []
    for first, low, high in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        end, lower_index = first + 1, len(segments) - 1
        while True:
            while lower_index >= 0 and segments[lower_index].low >= low:
                lower_index = segments[lower_index].lower
            if lower_index < 0 or segments[lower_index].high >= high:
                break
            # Merge with the earlier segment: its score outweighs the loss across the gap.
            merge_index = lower_index
            first, _, low, _, lower_index = segments[merge_index]
            del segments[merge_index:]
        segments.append(Segment(first, end, low, high, lower_index))
    return segments
