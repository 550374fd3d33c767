"""Test the training jobs' holdout metrics and warehouse outputs at their default settings."""

from pathlib import Path

import numpy as np
import pytest

from holdfast import Settings
from holdfast.models.scoring import probability
from holdfast.operators.split import newest_cutoff
from holdfast.operators.targeting import target_lists
from holdfast.plans.promotion import promote_churn
from holdfast.plans.training import (
    train_churn,
    train_on_panel_columns,
    train_revenue,
    tune_churn,
)
from holdfast.sources.model_registry import ModelRegistry
from holdfast.sources.tables import read_snapshots
from tests import brute_force
from tests.support import FEW_TREES_SETTINGS, assert_rows


def quality(scores, labels):
    return pytest.approx(
        (
            brute_force.roc_auc(scores, labels),
            brute_force.average_precision(scores, labels),
        )
    )


def test_promotion_releases_better_model(spark, warehouse, odd_dir):
    panel = read_snapshots(spark, odd_dir)
    registry = warehouse.models
    registry.save({"churn": ModelRegistry(spark, odd_dir).load("churn")[0]})
    comparison = (
        promote_churn(panel, warehouse, FEW_TREES_SETTINGS, share=0.125)
        .orderBy("version")
        .collect()
    )
    for row in comparison:
        predictions = panel.withColumn(
            "p", probability(registry.load_version("churn", row.version))
        ).toPandas()
        test_set = predictions[~brute_force.is_train(predictions)]
        assert (row.roc_auc, row.average_precision) == quality(
            test_set.p, test_set.churn_label
        )
        assert (row.test_rows, row.targeted_customers) == (90, 11)
        assert row.net_uplift == pytest.approx(
            0.15 * (test_set.p * test_set.revenue_pred_window).nlargest(11).sum() - 11
        )
    assert [(row.model, row.released) for row in comparison] == [
        ("incumbent", False),
        ("challenger", True),
    ]
    assert (
        comparison[1].roc_auc > comparison[0].roc_auc
        and registry.released("churn") == 2
    )
    assert_rows(
        promote_churn(panel, warehouse, FEW_TREES_SETTINGS).select(
            "version", "released"
        ),
        [(2, True), (3, False)],
    )
    with pytest.raises(ValueError, match="churned and retained"):
        promote_churn(
            panel.where("churn_label = 1 OR cutoff_date < '2022-01-01'"),
            warehouse,
            FEW_TREES_SETTINGS,
        )


@pytest.mark.parametrize("job", [train_churn, train_revenue, tune_churn])
def test_training_rejects_invalid_panel(spark, warehouse, odd_dir, job):
    panel = read_snapshots(spark, odd_dir)
    for invalid_panel, message in (
        (panel.limit(0), "at least two cutoffs, but the panel is empty"),
        (newest_cutoff(panel), "at least two cutoffs, but the panel has only one"),
        (panel.drop("txn_count_30d"), "missing feature columns: txn_count_30d"),
    ):
        with pytest.raises(ValueError, match=message):
            job(invalid_panel, warehouse, Settings())
