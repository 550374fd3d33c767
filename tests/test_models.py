"""Tests comparing fitted models with exact optima and MLlib predictions."""

import numpy as np
import pytest
from holdfast.models.clustering import customer_segments
from holdfast.models.model import Ensemble
from holdfast.models.scoring import probability
from holdfast.queries import customers, evaluation
from holdfast.runtime import create_small_table
from holdfast.sources.model_registry import ModelRegistry
from holdfast.sources.tables import read_snapshots
from tests import brute_force
from tests.support import assert_rows

KEY = ["cutoff_date", "customer_id"]


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_sorted_pandas(df):
    return df.toPandas().sort_values(KEY, ignore_index=True)


def test_recalibration_matches_reference_platt_scaling(spark, data_dir):
    outcomes = (
        evaluation.score_outcomes(spark, data_dir)
        .toPandas()
        .dropna(subset="churn_prob")
    )
    num_churned = outcomes.churn_label.sum()
    num_retained = (1 - outcomes.churn_label).sum()
    targets = np.where(
        outcomes.churn_label == 1,
        (num_churned + 1) / (num_churned + 2),
        1 / (num_retained + 2),
    )
    slope, intercept = brute_force.fit_logistic_newton(
        outcomes[["churn_prob"]].to_numpy(), targets, penalty=0.0
    )
    actual = evaluation.recalibrate_stored_scores(spark, data_dir).toPandas()
    expected = brute_force.sigmoid(slope * actual.churn_prob + intercept)
    np.testing.assert_allclose(actual.calibrated_prob, expected, rtol=1e-10)


def test_registry_loads_last_saved_or_released_version(spark, warehouse, odd_dir):
    registry, (churn_model,) = warehouse.models, ModelRegistry(spark, odd_dir).load(
        "churn"
    )
    for model in (
        churn_model,
        Ensemble((churn_model,) * 3),
        Ensemble((churn_model.rescaled(2.0),) * 2),
    ):
        registry.save({"churn": model})
        assert registry.load("churn") == [model]
    with pytest.raises(TypeError):
        registry.save({"churn": churn_model, "spend": object()})
    assert (registry.load("churn"), registry.versions("churn")) == ([model], [1, 2, 3])
    registry.release("churn", 1)
    assert registry.load("churn") == [churn_model]
    with pytest.raises(LookupError, match="no version 4"):
        registry.release("churn", 4)


def test_clusters_converge_and_are_numbered_by_size(spark, data_dir):
    snapshots = to_sorted_pandas(read_snapshots(spark, data_dir))
    snapshots = snapshots[snapshots.cutoff_date == snapshots.cutoff_date.max()]
    monetary = np.nan_to_num(snapshots.net_revenue_obs, posinf=0, neginf=0).clip(min=0)
    rfm = np.column_stack(
        [
            snapshots.recency_days_obs,
            np.log1p(snapshots.invoice_count_obs),
            np.log1p(monetary),
        ]
    )
    actual = (
        customers.customer_clusters(spark, data_dir)
        .toPandas()
        .sort_values("customer_id")
    )
    points = actual[["recency_z", "frequency_z", "money_z"]]
    np.testing.assert_allclose(
        points, (rfm - rfm.mean(axis=0)) / rfm.std(axis=0), atol=1e-9
    )
    sizes = actual.groupby("segment").size()
    assert list(sizes.index) == [1, 2, 3, 4, 5] and sizes.is_monotonic_decreasing
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - points.groupby(actual.segment).mean().to_numpy(),
        axis=2,
    )
    assert (distances.argmin(axis=1) + 1 == actual.segment).mean() >= 0.99


@pytest.mark.parametrize(
    ("recencies", "segments"),
    [
        ([7, 7], [1, 1]),
        ([9, 1, 1], [2, 1, 1]),
        ([1, 2, 3, 4, *[10**6] * 50], [2, 3, 4, 5, *[1] * 50]),
    ],
    ids=["one point", "two points", "five points"],
)
def test_few_distinct_points_yield_one_segment_each(spark, recencies, segments):
    schema = "customer_id bigint, recency_days_obs bigint, invoice_count_obs bigint, net_revenue_obs double"
    df = create_small_table(
        spark, [(i, days, 1, None) for i, days in enumerate(recencies)], schema
    )
    assert_rows(
        customer_segments(df).select("customer_id", "segment"),
        list(enumerate(segments)),
    )


def test_well_separated_groups_yield_one_segment_each(spark):
    schema = "customer_id bigint, recency_days_obs bigint, invoice_count_obs bigint, net_revenue_obs double"
    groups = [group for group in range(1, 6) for _ in range(12 - group)]
    df = create_small_table(
        spark,
        [(i, 1000 * group + i % 3, 1, 5.0) for i, group in enumerate(groups)],
        schema,
    )
    assert_rows(
        customer_segments(df).select("customer_id", "segment"), list(enumerate(groups))
    )
