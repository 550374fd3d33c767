import random

import numpy as np
import pytest

from holdfast.columns import MODEL_FEATURES
from holdfast.models.model import Model
from holdfast.queries import scoring
from holdfast.runtime import create_small_table
from holdfast.sources.model_registry import ModelRegistry
from tests import brute_force
from tests.odd_tables import tree_nodes
from tests.support import assert_rows

KEY = ["cutoff_date", "customer_id"]


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def explained(spark, data_dir):
    return scoring.feature_attributions(spark, data_dir).toPandas()


@pytest.fixture(scope="module")
def scores(spark, data_dir):
    return scoring.score_customer_value(spark, data_dir).toPandas().set_index(KEY)


def test_contributions_match_brute_force_shapley_values(spark, data_dir, explained):
    (model,) = ModelRegistry(spark, data_dir).load("churn")
    for _, group in random.Random(1).sample(list(explained.groupby(KEY)), 4):
        expected = brute_force.shapley_values(
            model, dict(zip(group.feature, group.feature_value))
        )
        assert dict(zip(group.feature, group.contribution)) == pytest.approx(
            expected, abs=1e-11
        )


def test_contributions_reconstruct_test_set_scores(explained, scores):
    margins = explained.groupby(KEY).contribution.sum() + explained.base_value[0]
    assert len(margins) == (~brute_force.is_train(scores.reset_index())).sum()
    np.testing.assert_allclose(
        brute_force.sigmoid(margins), scores.churn_prob[margins.index], rtol=1e-10
    )


def test_summary_ranks_features_by_mean_absolute_contribution(
    spark, data_dir, explained
):
    contributions = {
        feature: explained.contribution[explained.feature == feature]
        for feature in MODEL_FEATURES
    }
    ranked = sorted(contributions.items(), key=lambda item: -item[1].abs().mean())
    expected = [
        (name, len(c), c.abs().mean(), c.min(), c.max(), i)
        for i, (name, c) in enumerate(ranked, 1)
    ]
    assert_rows(scoring.attribution_summary(spark, data_dir), expected)


def test_top_risk_explanation_includes_key_of_highest_risk_row(
    spark, data_dir, explained, scores
):
    margins = explained.groupby(KEY).contribution.sum().round(9)
    cutoff, customer = min(
        margins[margins == margins.max()].index, key=lambda key: key[::-1]
    )
    expected = explained[
        (explained.cutoff_date == cutoff) & (explained.customer_id == customer)
    ].copy()
    expected.insert(2, "churn_prob", scores.churn_prob[cutoff, customer])
    assert_rows(
        scoring.top_risk_explanation(spark, data_dir),
        list(expected.replace(np.nan, None).itertuples(index=False)),
    )


def test_reason_codes_are_top_positive_contributions(
    spark, data_dir, explained, scores
):
    cutoff = explained.cutoff_date.max()
    contributions = explained.pivot(
        index=KEY, columns="feature", values="contribution"
    ).loc[cutoff]
    targets = sorted(
        scores.loc[cutoff].itertuples(),
        key=lambda row: (-round(row.expected_loss, 6), row.Index),
    )[:500]
    expected = []
    for rank, row in enumerate(targets, 1):
        shap_values = contributions.loc[row.Index].round(9)
        reasons = sorted(
            (name for name in MODEL_FEATURES if shap_values[name] > 0),
            key=lambda name: -shap_values[name],
        )
        expected.append(
            (rank, row.Index, row.churn_prob, row.expected_loss, reasons[:3])
        )
    assert_rows(scoring.target_reason_codes(spark, data_dir), expected)
