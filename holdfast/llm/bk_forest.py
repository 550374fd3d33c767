"""BK-trees over 64-bit fingerprints (Burkhard and Keller 1973), built and searched level by level."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from holdfast.llm.arrays import spans

_NUM_DISTANCES = 65
_VISIT_BATCH_SIZE = 1 << 16


class BKForest(NamedTuple):
    """One BK-tree per key. Each edge is labelled with the Hamming distance between parent and child."""

    keys: np.ndarray  # Sorted; the first node for each key is the root of its tree.
    fingerprints: np.ndarray
    edges: np.ndarray  # Sorted; encoded as parent * 65 + distance.
    children: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, fingerprints: np.ndarray) -> BKForest:
        """Build the trees from unsigned fingerprints, which must be unique within each key."""
        order = np.lexsort((fingerprints, keys))
        keys = keys[order]
        fingerprints = fingerprints[order]
        parents = np.searchsorted(keys, keys)
        pending = np.flatnonzero(parents != np.arange(len(keys)))
        parents = parents[pending]
        edge_to = np.full(len(keys), -1)
        while len(pending):
            candidate_edges = parents * _NUM_DISTANCES + np.bitwise_count(
                fingerprints[pending] ^ fingerprints[parents]
            )
            # Assign each edge to its first candidate node, which becomes the parent of the other candidates.
            unique_edges, first_idx, inverse_idx = np.unique(
                candidate_edges, return_index=True, return_inverse=True
            )
            edge_to[pending[first_idx]] = unique_edges
            parents = pending[first_idx][inverse_idx]
            pending, parents = pending[parents != pending], parents[parents != pending]
        children = np.argsort(edge_to)[np.count_nonzero(edge_to < 0) :]
        return cls(keys, fingerprints, edge_to[children], children)

    def search(
        self, keys: np.ndarray, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (probe, node) indices for all pairs that share a key and are within ``radius``.

        By the triangle inequality, only edges within ``radius`` of a probe's distance to a node can lead to a match.
        """
        roots = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        probes_with_tree = np.flatnonzero(self.keys[roots] == keys)
        stack = [(probes_with_tree, roots[probes_with_tree])]
        while stack:
            probe, node = stack.pop()
            distance = np.bitwise_count(probes[probe] ^ self.fingerprints[node]).astype(
                np.int64
            )
            yield probe[distance <= radius], node[distance <= radius]
            low = np.searchsorted(
                self.edges, node * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            )
            high = np.searchsorted(
                self.edges,
                node * _NUM_DISTANCES
                + np.minimum(distance + radius + 1, _NUM_DISTANCES),
            )
            probe = np.repeat(probe, high - low)
            node = self.children[spans(low, high - low)]
            for start in range(0, len(probe), _VISIT_BATCH_SIZE):
                stack.append(
                    (
                        probe[start : start + _VISIT_BATCH_SIZE],
                        node[start : start + _VISIT_BATCH_SIZE],
                    )
                )
