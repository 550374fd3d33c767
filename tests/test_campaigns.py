import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from holdfast import Campaign
from holdfast.operators.targeting import (
    compare_lists,
    list_economics,
    select_targets,
    target_lists,
    weight_sweep,
)
from tests.support import assert_rows, make_scores

# Expected losses are 120, 100, 100, 110, 80 and 0. Customers 3 and 4 tie exactly at weight 0.7.
SCORES = [
    (1, 0.75, 0.5, 320),
    (2, 0.5, 1, 200),
    (3, 0.25, 0.5, 800),
    (4, 1, 0.5, 220),
    (5, 0.125, 1, 640),
    (6, 0.5, 0, 100),
]

TWO_CONTACT_CAMPAIGN = Campaign(budget_eur=25, cost_per_customer=10, max_customers=5)
NOON = datetime(2024, 1, 2, 12)


@pytest.fixture
def scores(spark):
    return make_scores(spark, SCORES)


def test_weight_sweep_trades_off_loss_and_clv_and_breaks_ties_by_id(scores):
    sweep_df = weight_sweep(scores, TWO_CONTACT_CAMPAIGN, [0.0, 0.7, 0.85])
    assert_rows(
        sweep_df,
        [
            (Decimal("0.85"), Decimal("0.15"), 2, 34.5, 0.725, 20, 115, 1),
            (Decimal("0.70"), Decimal("0.30"), 2, 33, 0.65, 170, 110, 0.5),
            (Decimal("0.00"), Decimal("1.00"), 2, 27, 0.35, 430, 90, 0),
        ],
    )
    assert [float(row.w_loss) for row in sweep_df.collect()] == [0.85, 0.7, 0.0]


def test_list_economics_uses_expected_loss_when_ranked_by_clv(scores):
    targets_df = select_targets(scores, TWO_CONTACT_CAMPAIGN, ranked_by="expected_clv")
    assert_rows(targets_df.select("target_rank", "customer_id"), [(1, 5), (2, 3)])
    assert_rows(
        list_economics(targets_df, TWO_CONTACT_CAMPAIGN), [(2, 20, 27, 7, 0.35)]
    )


def test_zero_budget_targets_no_customers_and_has_null_roi(scores):
    campaign = Campaign(budget_eur=0)
    comparison_df = compare_lists(target_lists(scores, campaign), campaign)
    metrics_df = comparison_df.select(
        "strategy", "targeted_customers", "net_uplift", "roi", "overlap_vs_loss_only"
    )
    assert_rows(metrics_df, [("loss_only", 0, 0, None, 0), ("blended", 0, 0, None, 0)])
