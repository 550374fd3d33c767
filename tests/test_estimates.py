"""Tests that sketch-based queries stay within their error bounds, including on data with many ties."""

import numpy as np
import pytest

from holdfast.columns import MODEL_FEATURES
from holdfast.operators import sketches
from holdfast.queries import (
    campaigns,
    campaigns_sql,
    evaluation,
    evaluation_sql,
    features,
    panel,
    panel_sql,
)
from holdfast.queries.predictions_sql import PREDICTION_STORE
from holdfast.runtime import create_small_table
from holdfast.sources.tables import read_snapshots
from tests import brute_force
from tests.support import collect_rows, run_sql


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def zip_with_exact_rows(approx_df, exact_sql, data_dir):
    return zip(
        sorted(collect_rows(approx_df)),
        sorted(run_sql(exact_sql, data_dir)[1]),
        strict=True,
    )


def test_approx_window_profile_within_tolerance(spark, data_dir):
    approx_df = panel.approx_window_profile(spark, data_dir)
    for actual, expected in zip_with_exact_rows(
        approx_df, panel_sql.EXACT_WINDOW_PROFILE, data_dir
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.03)


def test_approx_feature_quantiles_within_tolerance(spark, data_dir):
    snapshots = read_snapshots(spark, data_dir).toPandas()
    train_values = dict(
        zip(
            MODEL_FEATURES,
            brute_force.feature_values(snapshots)[brute_force.is_train(snapshots)].T,
        )
    )
    estimates = collect_rows(features.approx_feature_quantiles(spark, data_dir))
    assert len(estimates) == 50
    for feature, pct, count, value in estimates:
        values = train_values[feature][~np.isnan(train_values[feature])]
        assert count == len(values)
        if not count:
            assert value is None
            continue
        assert value in values
        assert (
            (values < value).sum() - 2
            <= pct / 100 * count
            <= (values <= value).sum() + 2
        )


def test_approx_percentile_rank_within_tolerance(spark, data_dir):
    approx_df = campaigns.approx_percentile_rank(spark, data_dir)
    pairs = list(
        zip_with_exact_rows(approx_df, campaigns_sql.PERCENTILE_RANK, data_dir)
    )
    for actual, expected in pairs:
        assert actual[:3] == expected[:3]
        assert actual[3:5] == pytest.approx(expected[3:], abs=0.0012 + 1 / len(pairs))
    loss_ranks = sorted(
        {(loss, rank) for (_, loss, _, rank, *_), _ in pairs if loss is not None}
    )
    assert len(loss_ranks) == len(dict(loss_ranks))
    assert [rank for _, rank in loss_ranks] == sorted(rank for _, rank in loss_ranks)


def test_approx_top_fraction_within_tolerance(spark, data_dir):
    non_null_source = f"FROM ({PREDICTION_STORE}) WHERE expected_loss IS NOT NULL"
    sql = f"SELECT cutoff_date, list(expected_loss) {non_null_source} GROUP BY ALL"
    for actual, (cutoff, losses) in zip_with_exact_rows(
        campaigns.approx_top_fraction(spark, data_dir), sql, data_dir
    ):
        threshold = actual[2]
        top_losses = [loss for loss in losses if loss >= threshold]
        assert actual == (
            cutoff,
            len(losses),
            min(top_losses),
            len(top_losses),
            pytest.approx(0.15 * sum(top_losses)),
        )
        assert (
            len(top_losses) - top_losses.count(threshold) - 1
            <= 0.2 * len(losses)
            <= len(top_losses) + 1
        )


def test_approx_classifier_metrics_within_tolerance(spark, data_dir):
    approx_df = evaluation.approx_classifier_metrics(spark, data_dir)
    for actual, expected in zip_with_exact_rows(
        approx_df, evaluation_sql.CHURN_QUALITY_BY_CUTOFF, data_dir
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], abs=0.002)


def test_sketched_percentiles_merges_uneven_groups(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_SKETCHES_PER_MERGE", 3)
    df = spark.range(100_000, numPartitions=7).selectExpr(
        "1 AS feature", "double(id) AS value"
    )
    [(_, count, values)] = collect_rows(
        sketches.sketched_percentiles(df, "feature", [1, 50, 99])
    )
    assert (count, values) == (100_000, pytest.approx([1000, 50_000, 99_000], abs=15))


@pytest.mark.parametrize("per_merge", [3, 7])
def test_sketched_landmarks_merges_groups_with_many_ties(spark, monkeypatch, per_merge):
    monkeypatch.setattr(sketches, "_SKETCHES_PER_MERGE", per_merge)
    df = spark.range(90_000, numPartitions=7).selectExpr(
        "1 AS cutoff", "double(greatest(id, 30000)) AS score"
    )
    df = df.union(
        create_small_table(spark, [(1, None), (2, None)], "cutoff int, score double")
    )
    [(_, quantiles)] = collect_rows(
        sketches.sketched_landmarks(df, "score", ["cutoff"], 100)
    )
    assert quantiles == pytest.approx(
        [max(900 * i + 450, 30_000) for i in range(100)], abs=900 / 6 + 10
    )
