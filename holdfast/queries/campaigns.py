"""Campaign targeting and planning queries based on the latest scores."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import estimates, planning, reach, targeting
from holdfast.operators.predictions import current_scores
from holdfast.plans import reporting
from holdfast.plans.campaigns import plan_blended_campaign, plan_campaign_by_value
from holdfast.queries.predictions import latest_predictions
from holdfast.runtime import new_scratch_path
from holdfast.settings import Campaign, Settings
from holdfast.sources.tables import read_score_runs, read_table
from holdfast.sources.warehouse import Warehouse

_RANK_COLUMNS = (
    "customer_id",
    "expected_loss",
    "expected_clv",
    "loss_rank",
    "clv_rank",
)


def percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's exact percentile ranks for expected loss and expected CLV."""
    return targeting.with_value_ranks(latest_predictions(spark, data_dir)).select(
        *_RANK_COLUMNS
    )


def approx_percentile_rank(
    spark: SparkSession, data_dir: str, campaign: Campaign = Campaign()
) -> DataFrame:
    """Approximate each customer's loss rank, CLV rank and blended score without sorting."""
    ranked = estimates.with_sketched_ranks(
        latest_predictions(spark, data_dir), campaign
    )
    return ranked.select(*_RANK_COLUMNS, "blended_score")


def select_targets(
    spark: SparkSession,
    data_dir: str,
    campaign: Campaign = Campaign(),
    ranked_by: str = "expected_loss",
) -> DataFrame:
    """Select the top customers by ``ranked_by`` within budget, and report the campaign's economics."""
    return plan_campaign_by_value(
        latest_predictions(spark, data_dir),
        Warehouse.scratch(spark),
        campaign,
        ranked_by,
    )


def blended_targets(
    spark: SparkSession, data_dir: str, campaign: Campaign = Campaign()
) -> DataFrame:
    """Select the top customers by blended loss and CLV rank, and report economics and overlap with loss-only."""
    return plan_blended_campaign(
        latest_predictions(spark, data_dir), Warehouse.scratch(spark), campaign
    )


def compare_strategies(
    spark: SparkSession, data_dir: str, campaign: Campaign = Campaign()
) -> DataFrame:
    """Compare loss-only and blended targeting without writing any output."""
    return targeting.compare_lists(
        targeting.target_lists(latest_predictions(spark, data_dir), campaign), campaign
    )


def target_overlap(
    spark: SparkSession, data_dir: str, campaign: Campaign = Campaign()
) -> DataFrame:
    """Return customers on either target list with their rank on each, to show where the strategies differ."""
    return targeting.list_membership(
        targeting.target_lists(latest_predictions(spark, data_dir), campaign)
    )


def weight_sweep(
    spark: SparkSession,
    data_dir: str,
    campaign: Campaign = Campaign(),
    loss_weights: Sequence[float] = targeting.SWEEP_WEIGHTS,
) -> DataFrame:
    """Compare campaign metrics across loss/CLV ranking weights."""
    return targeting.weight_sweep(
        latest_predictions(spark, data_dir), campaign, loss_weights
    )


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each campaign plan and compute its economics from the latest scores."""
    return planning.evaluate_plans(
        latest_predictions(spark, data_dir),
        read_table(spark, data_dir, "campaign_plans"),
    )


def budget_curve(
    spark: SparkSession, data_dir: str, campaign: Campaign = Campaign()
) -> DataFrame:
    """Compute net uplift at each reach percentage, to find where additional budget becomes unprofitable."""
    return reach.budget_curve(latest_predictions(spark, data_dir), campaign)


def approx_top_fraction(
    spark: SparkSession, data_dir: str, campaign: Campaign = Campaign()
) -> DataFrame:
    """Estimate the expected-loss threshold that selects roughly the top 20% of customers per cutoff."""
    return estimates.top_share_thresholds(
        current_scores(read_score_runs(spark, data_dir)), campaign
    )


def export_targets(
    spark: SparkSession, data_dir: str, campaign: Campaign = Campaign()
) -> DataFrame:
    """Write both target lists as CSV and read them back."""
    scores = latest_predictions(spark, data_dir)
    outputs = reporting.export_targets(
        scores, campaign, new_scratch_path(spark, "reports"), datetime.now()
    )
    return reporting.read_targets(spark, outputs)


def run_report(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Write both target lists and the JSON report, and return the report's metrics."""
    scores = latest_predictions(spark, data_dir)
    outputs = reporting.write_report(
        scores, settings, new_scratch_path(spark, "reports"), datetime.now()
    )
    return reporting.read_report(spark, outputs)
