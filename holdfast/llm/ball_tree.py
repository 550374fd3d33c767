"""A ball tree for exact maximum inner-product search (Ram and Gray 2012), with batched query traversal."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Widen bounds by this fraction of the norms involved so rounding errors never prune a true result.
_BOUND_TOLERANCE = 1e-9


class BallTree(NamedTuple):
    """A balanced tree in heap order. Each node covers a range of points, split evenly between its children."""

    ids: np.ndarray
    points: np.ndarray
    centers: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> BallTree:
        """Build the tree by repeatedly splitting at the median along the axis between two distant points."""
        ids, points = ids.copy(), points.copy()
        num_nodes = 2 ** max(1, (len(ids) // leaf_size).bit_length()) - 1
        centers = np.zeros((num_nodes, points.shape[1]))
        radii = np.zeros(num_nodes)
        ranges = [(0, len(ids))]
        for node, (start, end) in zip(range(num_nodes), ranges):
            subset = points[start:end].astype(np.float64)
            centers[node] = subset.mean(axis=0)
            distances = np.linalg.norm(subset - centers[node], axis=1)
            radii[node] = distances.max() + _BOUND_TOLERANCE * (
                distances.max() + np.linalg.norm(centers[node])
            )
            pivot = subset[distances.argmax()]
            order = start + np.argsort(
                subset
                @ (subset[np.linalg.norm(subset - pivot, axis=1).argmax()] - pivot)
            )
            ids[start:end], points[start:end] = ids[order], points[order]
            ranges += [(start, (start + end) // 2), ((start + end) // 2, end)]
        return cls(ids, points, centers, radii)


class BallTreeSearch:
    """Branch-and-bound search for a batch of queries, each with its own traversal order.

    Scores within a ball are bounded above by ``dot(query, center) + |query| * radius``. Each query visits
    the child with the higher bound first and prunes nodes whose bound is below its current k-th best score.
    That threshold is initialized from ``min_scores``, the scores already reached in other trees.
    """

    def __init__(
        self,
        tree: BallTree,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        own_ids: np.ndarray | None,
    ):
        # Missing dimensions are treated as zeros, so only shared dimensions affect the inner product.
        num_dims = min(queries.shape[1], tree.points.shape[1])
        self.tree = tree._replace(
            points=tree.points[:, :num_dims], centers=tree.centers[:, :num_dims]
        )
        self.queries = queries[:, :num_dims]
        self.own_ids = own_ids
        self.norms = np.linalg.norm(self.queries.astype(np.float64), axis=1)
        self.floors = min_scores.copy()
        self.scores = np.zeros((len(queries), k), queries.dtype)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.is_vacant = np.ones((len(queries), k), bool)
        self.products = 0
        score_bound = (
            self.norms.max()
            * np.linalg.norm(self.tree.points.astype(np.float64), axis=1).max()
        )
        if queries.dtype.kind == "i" and score_bound >= 2**63:
            raise OverflowError("inner products of these vectors may not fit a long")
        # Doubles multiply much faster than longs and represent integers exactly up to 2^53.
        self.factors = self.queries.astype(
            np.float64 if score_bound < 2**52 else queries.dtype
        )

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, point ids and scores for up to k results per query that meet its minimum score."""
        query_idx = np.arange(len(self.queries))
        self._visit(0, 0, len(self.tree.ids), query_idx, self._bounds(query_idx, 0))
        return (
            np.nonzero(~self.is_vacant)[0],
            self.ids[~self.is_vacant],
            self.scores[~self.is_vacant],
        )

    def _bounds(self, query_idx: np.ndarray, node: int) -> np.ndarray:
        return (
            self.factors[query_idx] @ self.tree.centers[node]
            + self.norms[query_idx] * self.tree.radii[node]
        )

    def _visit(
        self, node: int, start: int, end: int, query_idx: np.ndarray, bounds: np.ndarray
    ) -> None:
        query_idx = query_idx[bounds >= self.floors[query_idx]]
        left = 2 * node + 1
        right = 2 * node + 2
        middle = (start + end) // 2
        if not len(query_idx):
            return
        if left >= len(self.tree.radii):
            self._scan(slice(start, end), query_idx)
            return
        left_bounds = self._bounds(query_idx, left)
        right_bounds = self._bounds(query_idx, right)
        left_first = left_bounds >= right_bounds
        self._visit(left, start, middle, query_idx[left_first], left_bounds[left_first])
        self._visit(right, middle, end, query_idx, right_bounds)
        self._visit(
            left, start, middle, query_idx[~left_first], left_bounds[~left_first]
        )

    def _scan(self, leaf: slice, query_idx: np.ndarray) -> None:
        scores = (
            self.factors[query_idx]
            @ self.tree.points[leaf].T.astype(self.factors.dtype)
        ).astype(self.scores.dtype)
        self.products += scores.size
        is_excluded = scores < self.floors[query_idx, None]
        if self.own_ids is not None:
            is_excluded |= self.tree.ids[leaf] == self.own_ids[query_idx, None]
        has_candidates = ~is_excluded.all(axis=1)
        query_idx = query_idx[has_candidates]
        ids = np.hstack(
            [
                self.ids[query_idx],
                np.broadcast_to(self.tree.ids[leaf], scores.shape)[has_candidates],
            ]
        )
        scores = np.hstack([self.scores[query_idx], scores[has_candidates]])
        is_excluded = np.hstack(
            [self.is_vacant[query_idx], is_excluded[has_candidates]]
        )
        top_k = np.lexsort((ids, -scores, is_excluded))[:, : self.ids.shape[1]]
        for results, candidates in (
            (self.ids, ids),
            (self.scores, scores),
            (self.is_vacant, is_excluded),
        ):
            results[query_idx] = np.take_along_axis(candidates, top_k, axis=1)
        queries_with_k_results = query_idx[~self.is_vacant[query_idx, -1]]
        self.floors[queries_with_k_results] = self.scores[queries_with_k_results, -1]
