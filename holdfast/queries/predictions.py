"""Queries that version, serve and monitor delivered scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import monitoring, predictions
from holdfast.plans.scoring import apply_runs, publish_and_audit
from holdfast.settings import Campaign
from holdfast.sources.tables import read_clean_lines, read_score_runs
from holdfast.sources.warehouse import Warehouse


def prediction_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all scoring runs to an empty prediction store and return its contents."""
    store = Warehouse.scratch(spark).predictions
    apply_runs(read_score_runs(spark, data_dir), store)
    return store.read()


def publish_latest_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each scoring run and audit the latest-predictions view from a separate session."""
    return publish_and_audit(
        read_score_runs(spark, data_dir), Warehouse.scratch(spark).predictions
    )


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest scores, one row per customer, with expected revenue, CLV and loss."""
    return predictions.latest_scores(read_score_runs(spark, data_dir))


def dedupe_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate scores across all runs, keeping the latest record per cutoff and customer."""
    return predictions.last_known_scores(read_score_runs(spark, data_dir))


def score_version_diff(
    spark: SparkSession, data_dir: str, campaign: Campaign = Campaign()
) -> DataFrame:
    """Summarize the differences between consecutive scoring runs for each cutoff."""
    return monitoring.version_diff(read_score_runs(spark, data_dir), campaign)


def risk_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer risk band transitions between consecutive cutoffs."""
    return monitoring.risk_migration(read_score_runs(spark, data_dir))


def revenue_by_risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by customer risk band as of the purchase date."""
    scores_df = predictions.current_scores(read_score_runs(spark, data_dir))
    return monitoring.revenue_by_risk_band(read_clean_lines(spark, data_dir), scores_df)
