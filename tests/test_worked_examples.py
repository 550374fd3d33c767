"""Small test cases with hand-calculated expected results."""

from datetime import date
from decimal import Decimal
from math import log

from pyspark.sql import functions as F

from holdfast import Campaign
from holdfast.operators.activity import cohort_retention, repurchase_curve
from holdfast.operators.monitoring import risk_migration, targeting_backtest
from holdfast.operators.planning import evaluate_plans
from holdfast.operators.transactions import clean
from holdfast.plans.campaigns import plan_blended_campaign, plan_campaign_by_value
from holdfast.runtime import create_small_table
from holdfast.sources.tables import SCHEMAS
from tests.support import assert_rows, make_invoice_lines, make_scores

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)

# Expected losses are 90, 50, 20 and 5, and expected values 10, 50, 180 and 5.
CUSTOMERS = [
    (1, 0.9, 1.0, 100.0),
    (2, 0.5, 1.0, 100.0),
    (3, 0.1, 1.0, 200.0),
    (4, 0.5, 1.0, 10.0),
]


def test_evaluates_campaign_plans(spark):
    raw_plans = [
        (1, "5", "2", 9, "1"),
        (2, "99", "2", 2, "0"),
        (3, "1", "2", 9, "1"),
        (4, "5", "0", 9, "1"),
    ]
    plans = [
        (
            plan_id,
            None,
            Decimal(budget),
            Decimal(cost),
            max_customers,
            0.5,
            Decimal(w_loss),
        )
        for plan_id, budget, cost, max_customers, w_loss in raw_plans
    ]
    assert_rows(
        evaluate_plans(
            make_scores(spark, CUSTOMERS),
            create_small_table(spark, plans, SCHEMAS["campaign_plans"]),
        ),
        [
            (1, "ok", 2, 4, (90 + 50) / 2, 66, 16.5),
            (2, "ok", 2, 4, (20 + 50) / 2, 31, 7.75),
            (3, "ok", 0, 0, 0, 0, None),
            (4, "bad_cost", None, None, None, None, None),
        ],
    )


def test_target_list_financial_metrics_are_persisted(spark, warehouse):
    campaign = Campaign(budget_eur=2, save_rate=0.5, w_loss=0.3, w_clv=0.7)
    assert_rows(
        plan_blended_campaign(
            make_scores(spark, CUSTOMERS), warehouse, campaign
        ).select("customer_id"),
        [(2,), (3,)],
    )
    plan_campaign_by_value(
        make_scores(spark, CUSTOMERS), warehouse, campaign, "expected_loss"
    )
    loss_only_metrics = warehouse.figures("targets")
    blended_metrics = warehouse.figures("blended_targets")
    assert [
        loss_only_metrics[name]
        for name in ("total_cost", "expected_prevented_loss", "net_uplift", "roi")
    ] == [2, 70, 68, 34]
    assert (blended_metrics["net_uplift"], blended_metrics["overlap_vs_loss_only"]) == (
        33,
        0.5,
    )


def test_cohort_retention_and_repurchase_curve(spark):
    sales = [
        (1, "01-01", 1, 10),
        (1, "01-11", 1, 5),
        (1, "03-01", -1, 3),
        (2, "01-21", 2, 4),
        (3, "02-20", 1, 7),
    ]
    lines = clean(
        make_invoice_lines(
            spark,
            [
                ("1", customer_id, f"2024-{day}", *quantity_and_price)
                for customer_id, day, *quantity_and_price in sales
            ],
        )
    )
    assert_rows(
        cohort_retention(lines),
        [
            (JANUARY, 0, 2, 2, 1, 23, 11.5),
            (JANUARY, 1, 2, 0, 0, 0, 11.5),
            (JANUARY, 2, 2, 1, 0.5, -3, 10),
            (FEBRUARY, 0, 1, 1, 1, 7, 7),
            (FEBRUARY, 1, 1, 0, 0, 0, 7),
        ],
    )
    # Two inactivity intervals end after 10 and 50 days. Three are right-censored at 0, 10 and 40 days.
    assert_rows(repurchase_curve(lines), [(10, 4, 1, 0.75), (50, 1, 1, 0)])


def test_risk_migration_and_backtest(spark):
    february_scores = [
        (1, 0.95, 1.0, 100.0),
        (2, 0.2, 1.0, 100.0),
        (5, 0.6, 1.0, 100.0),
    ]
    score_runs = (
        make_scores(spark, CUSTOMERS, JANUARY)
        .union(make_scores(spark, february_scores, FEBRUARY))
        .withColumn("run_id", F.lit(1))
    )
    assert_rows(
        risk_migration(score_runs).drop("from_cutoff", "to_cutoff"),
        [
            (5, 5, 1, 1, 10),
            (3, 2, 1, 0.5, 50),
            (3, 0, 1, 0.5, 5),
            (1, 0, 1, 1, 180),
            (0, 4, 1, 1, 0),
        ],
    )
    label_exprs = (
        "int(customer_id = 1) AS churn_label",
        "10D * (customer_id - 1) AS revenue_pred_window",
    )
    outcomes = score_runs.selectExpr("*", *label_exprs)
    assert_rows(
        targeting_backtest(outcomes, Campaign(budget_eur=2, w_loss=0, w_clv=1)),
        [
            (JANUARY, "loss_only", 2, 1, 2, 140, 10, 0),
            (JANUARY, "blended", 2, 0, 0, 70, 30, 0),
            (FEBRUARY, "loss_only", 2, 1, 1.5, 155, 40, 1),
            (FEBRUARY, "blended", 2, 0, 0, 80, 50, 1),
        ],
    )
