"""Approximate targeting using quantile sketches, for datasets where a global sort is too expensive."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numbers import double_array_literal
from holdfast.operators.sketches import (
    compute_bin_edges,
    sketched_landmarks,
    sketched_percentiles,
    with_bin_index,
)
from holdfast.operators.targeting import RANKED_VALUES, blended_score
from holdfast.runtime import broadcast_small, collect_small
from holdfast.settings import Campaign

_RANK_LANDMARKS = 500


def with_sketched_ranks(scores: DataFrame, campaign: Campaign) -> DataFrame:
    """Add approximate loss_rank, clv_rank and blended_score, each within about 0.0015 of the exact value.

    Values are ranked against approximate quantiles instead of all values. Ties are averaged as in the exact ranking.
    """
    unpivoted_df = scores.unpivot([], list(RANKED_VALUES.values()), "name", "value")
    sketches = dict(
        collect_small(
            sketched_landmarks(unpivoted_df, "value", ["name"], _RANK_LANDMARKS)
        )
    )
    for rank_col, value_col in RANKED_VALUES.items():
        quantiles = sketches.get(value_col, [])
        edges = compute_bin_edges(quantiles)
        ranks = double_array_literal(
            (bisect_left(quantiles, e) + bisect_right(quantiles, e))
            / (2 * _RANK_LANDMARKS)
            for e in edges
        )
        scores = with_bin_index(scores, value_col, edges, rank_col).withColumn(
            rank_col, F.get(ranks, rank_col)
        )
    return scores.withColumn("blended_score", blended_score(campaign))


def top_share_thresholds(
    scores: DataFrame, campaign: Campaign, share: float = 0.2
) -> DataFrame:
    """Estimate the expected-loss threshold and prevented loss for the top ``share`` of customers at each cutoff."""
    loss = F.col("expected_loss")
    non_null_df = scores.filter(loss.isNotNull())
    sketches = sketched_percentiles(
        non_null_df.withColumn("value", loss), "cutoff_date", [100 - 100 * share]
    )
    thresholds = sketches.selectExpr("cutoff_date", "values[0] AS threshold")
    targeted_loss = F.when(loss >= F.col("threshold"), loss)
    return (
        non_null_df.join(broadcast_small(thresholds), "cutoff_date")
        .groupBy("cutoff_date")
        .agg(
            F.count("*").alias("customers"),
            F.max("threshold").alias("threshold"),
            F.count(targeted_loss).alias("targeted_customers"),
            (campaign.save_rate * F.sum(targeted_loss)).alias(
                "expected_prevented_loss"
            ),
        )
    )
