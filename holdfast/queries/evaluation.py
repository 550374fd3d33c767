"""Queries that evaluate delivered scores against observed customer outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.columns import LABELS, MODEL_SCORES, PANEL_KEY
from holdfast.functions.scores import churned
from holdfast.operators import metrics, monitoring, outcomes, reach
from holdfast.plans.training import recalibrate_scores
from holdfast.queries.predictions import latest_predictions
from holdfast.settings import Campaign
from holdfast.sources.tables import read_clean_lines, read_score_runs
from holdfast.sources.warehouse import Warehouse


def score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored predictions with a complete prediction window, joined to their outcomes."""
    return _load_score_outcomes(spark, data_dir).select(
        *PANEL_KEY, "split", *MODEL_SCORES, *LABELS, "risk_score"
    )


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision for churn and spend probabilities on the test set."""
    return metrics.compare_scores(
        _load_score_outcomes(spark, data_dir, test_only=True),
        metrics.probability_targets(),
        "target",
    )


def approx_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate churn ranking metrics per completed cutoff for low-cost monitoring."""
    scored_df = _load_score_outcomes(spark, data_dir).withColumns(
        {"score": F.col("churn_prob"), "positive": churned()}
    )
    return metrics.sketched_ranking_quality(scored_df, ["cutoff_date"])


def revenue_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE and R-squared of revenue predictions for test rows with positive revenue."""
    return metrics.revenue_errors(_load_score_outcomes(spark, data_dir, test_only=True))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed rates to assess calibration."""
    return metrics.calibration_table(_load_score_outcomes(spark, data_dir))


def recalibrate_stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate the latest churn probabilities and expected losses on past outcomes, without retraining."""
    latest_df = latest_predictions(spark, data_dir)
    calibrated_df = recalibrate_scores(
        latest_df, _load_score_outcomes(spark, data_dir), Warehouse.scratch(spark)
    )
    return calibrated_df.select(
        "customer_id", "churn_prob", "calibrated_prob", "calibrated_loss"
    )


def revenue_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of test revenue in the top 10, 20 and 30 percent by churn probability and by risk score."""
    return reach.revenue_capture(_load_score_outcomes(spark, data_dir, test_only=True))


def top_fraction_economics(
    spark: SparkSession, data_dir: str, campaign: Campaign = Campaign()
) -> DataFrame:
    """Estimate campaign cost and ROI for the top test rows by risk score, and save the top 20% target list."""
    ranked_df = reach.rank_by_risk(
        _load_score_outcomes(spark, data_dir, test_only=True)
    )
    Warehouse.scratch(spark).replace(
        "reports/top_fifth_by_risk", reach.top_percent_list(ranked_df)
    )
    return reach.top_percent_economics(ranked_df, campaign)


def targeting_backtest(
    spark: SparkSession, data_dir: str, campaign: Campaign = Campaign()
) -> DataFrame:
    """Backtest each targeting strategy against observed outcomes at every historical cutoff."""
    return monitoring.targeting_backtest(
        _load_score_outcomes(spark, data_dir), campaign
    )


def _load_score_outcomes(
    spark: SparkSession, data_dir: str, test_only: bool = False
) -> DataFrame:
    runs_df = read_score_runs(spark, data_dir)
    lines_df = read_clean_lines(spark, data_dir)
    return outcomes.score_outcomes(runs_df, lines_df, test_only=test_only)
