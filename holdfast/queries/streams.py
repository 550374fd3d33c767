"""Queries that replay an input table through a streaming job and return its output table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.exports import RECORD_FIELDS
from holdfast.operators.preparation import require_features
from holdfast.operators.targeting import select_targets
from holdfast.operators.transactions import DERIVED_COLUMNS
from holdfast.queries.predictions import latest_predictions
from holdfast.runtime import new_scratch_path
from holdfast.settings import Campaign
from holdfast.sources.model_registry import ModelRegistry
from holdfast.sources.tables import read_snapshots
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming import activity, alerts, ingest, targets
from holdfast.streaming.running import replay


def stream_ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all deliveries as a stream and return the resulting fact table."""
    job = partial(ingest.ingest_records, facts=Warehouse.scratch(spark).facts)
    facts = replay(spark, data_dir, "invoice_exports", job)
    return facts.select(
        "record_id",
        F.col("source").alias("file_name"),
        *RECORD_FIELDS,
        *DERIVED_COLUMNS,
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily gross, return and net revenue, updating past days for late-arriving lines."""
    job = partial(activity.daily_revenue, path=new_scratch_path(spark, "daily-revenue"))
    return replay(spark, data_dir, "invoice_lines", job)


def stream_customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running recency, frequency and monetary (RFM) aggregates for each customer."""
    job = partial(
        activity.customer_state, path=new_scratch_path(spark, "customer-state")
    )
    return replay(spark, data_dir, "invoice_lines", job)


def stream_observation_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute sliding-window customer features for each cutoff."""
    job = partial(activity.observation_windows, path=new_scratch_path(spark, "windows"))
    return replay(spark, data_dir, "invoice_lines", job)


def stream_lapse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each time a customer reached 90 days of inactivity, with any reactivation date."""
    job = partial(alerts.lapse_alerts, path=new_scratch_path(spark, "alerts"))
    return replay(spark, data_dir, "invoice_lines", job)


def stream_score_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score snapshots with the released models and return the latest scores for each customer."""
    models = ModelRegistry(spark, data_dir).value_models()
    require_features(read_snapshots(spark, data_dir), models.features)
    job = partial(
        targets.newest_scores,
        models=models,
        path=new_scratch_path(spark, "newest-scores"),
    )
    return replay(spark, data_dir, "customer_snapshots", job)


def stream_target_lists(
    spark: SparkSession, data_dir: str, campaign: Campaign = Campaign()
) -> DataFrame:
    """Stream all scoring runs and return each cutoff's target list, ranked by expected loss only."""
    job = partial(
        targets.target_lists, campaign=campaign, path=new_scratch_path(spark, "lists")
    )
    return replay(spark, data_dir, "score_runs", job)


def stream_target_response(
    spark: SparkSession, data_dir: str, campaign: Campaign = Campaign()
) -> DataFrame:
    """Return the retention status and spend of each customer on the current target list."""
    target_list = select_targets(latest_predictions(spark, data_dir), campaign)
    job = partial(
        targets.target_response,
        targets=target_list,
        path=new_scratch_path(spark, "responses"),
    )
    return replay(spark, data_dir, "invoice_lines", job)
