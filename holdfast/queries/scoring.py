"""Queries that apply and explain the released models stored in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.models import explain
from holdfast.models.model import CHURN, Model
from holdfast.models.scoring import customer_value
from holdfast.operators.split import TimeSplit, newest_cutoff
from holdfast.plans import scoring
from holdfast.runtime import run_concurrently
from holdfast.settings import Campaign, Windows
from holdfast.sources.model_registry import ModelRegistry
from holdfast.sources.tables import read_clean_lines, read_snapshots
from holdfast.sources.warehouse import Warehouse


def score_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every snapshot row's churn probability and revenue at risk."""
    snapshots_df = read_snapshots(spark, data_dir)
    return scoring.score_churn(
        snapshots_df, ModelRegistry(spark, data_dir), Warehouse.scratch(spark)
    )


def score_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot row's expected revenue, CLV and loss for review before publishing."""
    return customer_value(
        read_snapshots(spark, data_dir), ModelRegistry(spark, data_dir).value_models()
    )


def rescore_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every snapshot row's scores, one version per cutoff, and return the stored predictions."""
    store = Warehouse.scratch(spark).predictions
    scoring.rescore(
        read_snapshots(spark, data_dir), ModelRegistry(spark, data_dir), store
    )
    return store.read().drop("run_id")


def live_customer_scores(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Publish and return scores for currently active customers, whose labels are not yet available."""
    store = Warehouse.scratch(spark).predictions
    scoring.score_today(
        read_clean_lines(spark, data_dir),
        ModelRegistry(spark, data_dir),
        store,
        windows,
    )
    return store.latest().drop("run_id")


def feature_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each test row's churn score into per-feature contributions."""
    return explain.attributions(*_get_test_rows_and_model(spark, data_dir))


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize which features contribute most to churn scores on the test set."""
    return explain.attribution_summary(*_get_test_rows_and_model(spark, data_dir))


def top_risk_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the churn score of the highest-risk customer in the test set."""
    return explain.riskiest_row(*_get_test_rows_and_model(spark, data_dir))


def target_reason_codes(
    spark: SparkSession, data_dir: str, campaign: Campaign = Campaign()
) -> DataFrame:
    """Return the latest snapshot's campaign target list with up to three reason codes per customer."""
    latest_df, models = run_concurrently(
        spark,
        lambda: newest_cutoff(read_snapshots(spark, data_dir)),
        ModelRegistry(spark, data_dir).value_models,
    )
    return explain.reason_codes(latest_df, models, campaign)


def _get_test_rows_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Model]:
    snapshots_df = read_snapshots(spark, data_dir)
    split, (model,) = run_concurrently(
        spark,
        lambda: TimeSplit.of_panel(snapshots_df),
        lambda: ModelRegistry(spark, data_dir).load(CHURN),
    )
    return snapshots_df.filter(~split.is_train), model
