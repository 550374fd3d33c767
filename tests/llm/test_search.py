"""Test exact inner-product search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm.ball_tree import BallTree, BallTreeSearch
from holdfast.llm.search import SearchLayout, top_inner_products
from holdfast.runtime import create_small_table
from tests.support import assert_rows

SMALL_LAYOUT = SearchLayout(shard_rows=70, leaf_rows=4, block_rows=10, wave_growth=3)


def table(spark, rows, element_type="long"):
    vectors_df = create_small_table(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    )
    return vectors_df.withColumns(
        dict.fromkeys(("shard", "block", "score", "rank", "floor"), F.lit("clash"))
    )


def brute_force_knn(queries, vectors, k, exclude_self):
    rows = []
    for query_id, query in queries:
        candidates = (row for row in vectors if not exclude_self or row[0] != query_id)
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def test_multi_round_search_matches_brute_force_with_tied_integer_scores(spark):
    points = np.random.default_rng(1).integers(-2, 3, (400, 5))
    points[::3] = points[0]
    vectors = list(enumerate(points.tolist()))
    actual_df = top_inner_products(
        table(spark, vectors[::10]), table(spark, vectors), 5, True, SMALL_LAYOUT
    )
    assert_rows(actual_df, brute_force_knn(vectors[::10], vectors, 5, True))


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1.5, -2.0]), (2, [0.25]), (3, []), (4, [-1.0, 0.5, 8.0])]
    edge_cases = [
        valid_rows[0],
        (2, [9.0]),
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [1.0]),
    ]
    vectors_df = table(spark, valid_rows + edge_cases, "float")
    assert_rows(
        top_inner_products(vectors_df, vectors_df, 9),
        brute_force_knn(valid_rows, valid_rows, 9, False),
    )


def test_integer_scores_are_exact_beyond_double_precision(spark):
    vectors = [(vec_id, [2**30, vec_id]) for vec_id in range(1, 9)]
    actual_df = top_inner_products(table(spark, vectors[:1]), table(spark, vectors), 3)
    assert_rows(actual_df, brute_force_knn(vectors[:1], vectors, 3, False))


@pytest.mark.parametrize(("queries", "vectors"), [([], [(1, [1])]), ([(1, [1])], [])])
def test_empty_queries_or_vectors_return_no_rows(spark, queries, vectors):
    assert (
        top_inner_products(table(spark, queries), table(spark, vectors), 3).count() == 0
    )


def test_shared_score_threshold_improves_ball_tree_pruning():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(4000, 3))
    queries = rng.normal(size=(20, 3))
    tree = BallTree.build(np.arange(4000), points, 16)
    product_counts = []
    for score_thresholds in (
        np.full(20, -np.inf),
        1.5 * (queries @ points.T).max(axis=1),
    ):
        search = BallTreeSearch(tree, queries, score_thresholds, 5, None)
        search.run()
        product_counts.append(search.products)
    assert product_counts[1] < product_counts[0] / 2 < 20 * 4000 / 8
