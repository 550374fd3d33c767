"""Task-local and distributed connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.staging import Store


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each node pair's sets in place. On entry and exit, ``roots`` maps each node to the smallest in its set."""
    while True:
        is_disjoint = roots[left] != roots[right]
        if not is_disjoint.any():
            return
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(edges_df: DataFrame, store: Store) -> DataFrame:
    """Label each ``node`` in the (``a``, ``b``) edge list with its ``component``, identified by one of its nodes.

    Each iteration contracts every node into its first-ranked neighbour under a new random ordering, which
    shrinks even long chains by a constant factor (Lacki, Mirrokni and Wlodarczyk 2018). A high-degree node costs
    a partial aggregation and joins of materialized tables, which Spark splits; its neighbours are never collected.
    """
    mappings = []
    edges_df = store(edges_df)
    while not edges_df.isEmpty():
        neighbours_df = edges_df.select(
            F.explode(F.array("a", "b")).alias("node"), "a", "b"
        )
        rank_a, rank_b = (
            F.xxhash64(F.lit(len(mappings)), endpoint) for endpoint in "ab"
        )
        min_rank_node = F.min_by(
            F.when(rank_a < rank_b, F.col("a")).otherwise(F.col("b")),
            F.least(rank_a, rank_b),
        )
        mappings.append(
            store(neighbours_df.groupBy("node").agg(min_rank_node.alias("component")))
        )
        contracted_df = edges_df.join(mappings[-1].toDF("a", "new_a"), "a").join(
            mappings[-1].toDF("b", "new_b"), "b"
        )
        endpoints = F.least("new_a", "new_b").alias("a"), F.greatest(
            "new_a", "new_b"
        ).alias("b")
        edges_df = store(
            contracted_df.filter("new_a != new_b").select(*endpoints).distinct()
        )
    labels_df = mappings.pop() if mappings else edges_df.toDF("node", "component")
    for mapping_df in reversed(mappings):
        joined_df = mapping_df.join(
            labels_df.toDF("component", "final"), "component", "left"
        )
        labels_df = joined_df.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels_df
