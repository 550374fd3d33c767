"""Vectorized Arrow UDFs for tree margins and SHAP values.

A single SQL expression for hundreds of trees exceeds the JVM's compilation limits, and Spark has no
built-in SHAP function. Each leaf is therefore represented as a region with one interval per feature.
A row's features are binned once, and lookup tables determine which regions contain the row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.models.model import Model, Tree

# Leaves are evaluated 16 at a time, using one bit per leaf in a 16-bit word.
_WORD = 16

# Process rows in blocks small enough for intermediate arrays to stay in the CPU cache.
_BLOCK_ROWS = 128


class _PathCondition(NamedTuple):
    """The condition on one feature along a leaf's path. ``share`` is the fraction of training rows that met it."""

    low: float = -np.inf
    high: float = np.inf
    takes_missing: bool = True
    share: float = 1.0
    tested: bool = False


class _LeafRegions(NamedTuple):
    """All leaf regions of a model. ``inside[f][bin, leaf]`` is true if feature f's bin meets the leaf's condition."""

    values: np.ndarray
    shares: np.ndarray
    tested: np.ndarray
    edges: list[np.ndarray]
    inside: list[np.ndarray]


def tree_margin(model: Model) -> Column:
    """Return the sum of each row's leaf values across all trees."""
    regions = _build_leaf_regions(model)
    masks = [
        np.packbits(inside, axis=1, bitorder="little").view("<u2")
        for inside in regions.inside
    ]
    # Each word holds leaves from one tree, so at most one bit stays set. An all-zero word maps to the zero padding.
    leaf_values = np.pad(regions.values.reshape(-1, _WORD), ((0, 0), (0, 1)))
    offsets = np.arange(0, leaf_values.size, _WORD + 1)

    def compute_margins(bins: np.ndarray) -> np.ndarray:
        leaf_mask = np.bitwise_and.reduce(
            [mask[row_bins] for mask, row_bins in zip(masks, bins)]
        )
        return leaf_values.take(
            offsets + np.bitwise_count(leaf_mask - np.uint16(1))
        ).sum(axis=1)

    return _apply_binned_udf(model, regions.edges, compute_margins, "double")


def tree_contributions(model: Model) -> Column:
    """Return an array of exact SHAP values, one per input, marginalizing absent features by node cover.

    A leaf's contribution depends only on which of its few feature conditions the row satisfies, so it
    is precomputed for every such pattern (Yang, "Fast TreeSHAP", 2021).
    """
    if not isinstance(model, Model) or any(
        item.weight is not None for item in model.inputs
    ):
        raise ValueError("only a single model made of trees can be explained")
    regions = _build_leaf_regions(model)
    slots = np.where(regions.tested, regions.tested.cumsum(axis=0) - 1, 0)
    shap_values = _leaf_shapley_values(regions, slots)
    pattern_type = np.min_scalar_type(shap_values.shape[2] - 1)
    bits = [
        ((inside & on_path) << slot).astype(pattern_type)
        for inside, on_path, slot in zip(regions.inside, regions.tested, slots)
    ]
    lookups = []
    for on_path, slot in zip(regions.tested, slots):
        leaves = np.flatnonzero(on_path & (regions.values != 0))
        lookups.append(
            (
                leaves,
                np.arange(len(leaves)) * shap_values.shape[2],
                shap_values[slot[leaves], leaves],
            )
        )

    def compute_contributions(bins: np.ndarray) -> np.ndarray:
        patterns = np.bitwise_or.reduce(
            [table[row_bins] for table, row_bins in zip(bits, bins)]
        )
        sums = [
            table.take(offsets + patterns.take(leaves, axis=1)).sum(axis=1)
            for leaves, offsets, table in lookups
        ]
        return np.column_stack(sums)

    return _apply_binned_udf(
        model, regions.edges, compute_contributions, "array<double>"
    )


def mean_margin(model: Model) -> float:
    """Return the SHAP base value: the intercept plus the cover-weighted mean of each tree."""
    regions = _build_leaf_regions(model)
    return model.intercept + float((regions.values * regions.shares.prod(axis=0)).sum())


def _iter_leaves(
    tree: Tree, node_index: int, conditions: dict[str, _PathCondition]
) -> Iterator[tuple[float, dict[str, _PathCondition]]]:
    node = tree[node_index]
    if node.leaf_value is not None:
        yield node.leaf_value, conditions
        return
    low, high, takes_missing, share, _ = conditions.get(node.feature, _PathCondition())
    for child, bounds, is_default in (
        (node.left_child, (low, min(high, node.threshold)), node.missing_left),
        (node.right_child, (max(low, node.threshold), high), not node.missing_left),
    ):
        condition = _PathCondition(
            *bounds,
            takes_missing and is_default,
            share * tree[child].cover / node.cover,
            True,
        )
        yield from _iter_leaves(tree, child, conditions | {node.feature: condition})


def _build_leaf_regions(model: Model) -> _LeafRegions:
    unreachable_leaf = (
        0.0,
        {model.features[0]: _PathCondition(np.inf, -np.inf, False)},
    )
    leaves = []
    for tree in model.trees:
        leaves += _iter_leaves(tree, 0, {})
        leaves += [unreachable_leaf] * (-len(leaves) % _WORD)
    conditions = np.tile(
        np.array(_PathCondition(), float), (len(model.features), len(leaves), 1)
    )
    conditions_by_feature = dict(zip(model.features, conditions))
    for leaf, (_, path) in enumerate(leaves):
        for feature, condition in path.items():
            conditions_by_feature[feature][leaf] = condition
    lows, highs, takes_missing, shares, tested = np.moveaxis(conditions, 2, 0)
    edges, inside = [], []
    for low, high, missing in zip(lows, highs, takes_missing):
        bin_starts = np.unique(np.concatenate([[-np.inf], low, high]))
        # NaN sorts after every number, so missing values fall into the last bin.
        edges.append(np.append(bin_starts[1:], np.nan))
        inside.append(
            np.vstack(
                [
                    (low <= bin_starts[:, None]) & (bin_starts[:, None] < high),
                    missing > 0,
                ]
            )
        )
    return _LeafRegions(
        np.array([value for value, _ in leaves]), shares, tested > 0, edges, inside
    )


def _leaf_shapley_values(regions: _LeafRegions, slots: np.ndarray) -> np.ndarray:
    """Return each leaf's contribution to the feature in each slot of its path, indexed by ``[slot, leaf, pattern]``.

    A leaf's value function is a product with one factor per feature, so its Shapley values are integrals
    of polynomials (Owen, 1972), which Gauss-Legendre quadrature evaluates exactly.
    """
    num_slots = int(regions.tested.sum(axis=0).max(initial=1))
    feature, leaf = np.nonzero(regions.tested)
    used_slots = np.zeros((num_slots, len(regions.values), 1), bool)
    zero_fractions = np.ones(used_slots.shape)
    used_slots[slots[feature, leaf], leaf] = True
    zero_fractions[slots[feature, leaf], leaf, 0] = regions.shares[feature, leaf]
    one_fractions = np.where(
        used_slots,
        (np.arange(2**num_slots) >> np.arange(num_slots)[:, None, None]) & 1,
        1.0,
    )
    integral = np.zeros(one_fractions.shape)
    for point, weight in zip(*np.polynomial.legendre.leggauss(num_slots)):
        factors = zero_fractions + (one_fractions - zero_fractions) * (point + 1) / 2
        integral += weight / 2 * factors.prod(axis=0) / factors
    return regions.values[:, None] * (one_fractions - zero_fractions) * integral


def _apply_binned_udf(
    model: Model, edges: list[np.ndarray], compute: Callable, result_type: str
) -> Column:
    """Apply ``compute`` to binned inputs. It is serialized with the task, so executors do not need this package."""

    def evaluate_batch(*columns: pa.Array) -> pa.Array:
        values = (column.to_numpy(zero_copy_only=False) for column in columns)
        bins = np.array(
            [
                bin_edges.searchsorted(column, side="right")
                for bin_edges, column in zip(edges, values)
            ]
        )
        blocks = np.split(bins, range(_BLOCK_ROWS, bins.shape[1], _BLOCK_ROWS), axis=1)
        result = np.concatenate([compute(block) for block in blocks])
        if result.ndim == 1:
            return pa.array(result)
        return pa.ListArray.from_arrays(
            np.arange(0, result.size + 1, result.shape[1]), result.ravel()
        )

    return F.arrow_udf(evaluate_batch, result_type)(
        *(F.expr(item.filled) for item in model.inputs)
    )
