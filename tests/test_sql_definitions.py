"""Tests that each query with a reference SQL definition returns the same result as that SQL."""

import pytest

from holdfast.queries import (
    campaigns,
    campaigns_sql,
    customers,
    customers_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    panel,
    panel_sql,
    predictions,
    predictions_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    transactions,
    transactions_sql,
)
from tests.support import assert_matches_sql

SQL_DEFINITIONS = {
    transactions.clean_transactions: transactions_sql.CLEAN_TRANSACTIONS,
    transactions.transaction_profile: transactions_sql.TRANSACTION_PROFILE,
    transactions.validate_exports: transactions_sql.VALIDATE_EXPORTS,
    transactions.ingest_transactions: transactions_sql.INGEST_TRANSACTIONS,
    transactions.merge_export_deliveries: transactions_sql.MERGE_EXPORT_DELIVERIES,
    transactions.compact_fact_table: transactions_sql.MONTHLY_SOURCES,
    panel.refresh_after_redelivery: panel_sql.PANEL_AFTER_REDELIVERY,
    panel.rolling_cutoffs: panel_sql.ROLLING_CUTOFFS,
    panel.latest_windows: panel_sql.LATEST_WINDOWS,
    panel.customer_features: panel_sql.CUSTOMER_FEATURES,
    panel.rfm_features: panel_sql.RFM_FEATURES,
    panel.customer_labels: panel_sql.CUSTOMER_LABELS,
    panel.churn_rate: panel_sql.CHURN_RATE,
    panel.rolling_dataset: panel_sql.ROLLING_DATASET,
    panel.snapshot_dataset: panel_sql.SNAPSHOT_DATASET,
    panel.refresh_rolling_dataset: panel_sql.REFRESH_ROLLING_DATASET,
    panel.window_sensitivity: panel_sql.WINDOW_SENSITIVITY,
    customers.trailing_activity: customers_sql.TRAILING_ACTIVITY,
    customers.purchase_cadence: customers_sql.PURCHASE_CADENCE,
    customers.cohort_retention: customers_sql.COHORT_RETENTION,
    customers.repurchase_curve: customers_sql.REPURCHASE_CURVE,
    customers.rfm_segments: customers_sql.RFM_SEGMENTS,
    features.snapshot_profile: features_sql.SNAPSHOT_PROFILE,
    features.temporal_split: features_sql.TEMPORAL_SPLIT,
    features.hurdle_labels: features_sql.HURDLE_LABELS,
    features.feature_matrix: features_sql.FEATURE_MATRIX,
    features.impute_median: features_sql.IMPUTE_MEDIAN,
    features.standardize_features: features_sql.STANDARDIZE_FEATURES,
    features.missing_value_profile: features_sql.MISSING_VALUE_PROFILE,
    features.correlated_features: features_sql.CORRELATED_FEATURES,
    features.feature_drift: features_sql.FEATURE_DRIFT,
    scoring.score_churn_risk: scoring_sql.SCORE_CHURN_RISK,
    scoring.score_customer_value: scoring_sql.CUSTOMER_VALUE,
    scoring.rescore_saved_models: scoring_sql.CUSTOMER_VALUE,
    scoring.live_customer_scores: scoring_sql.LIVE_CUSTOMER_SCORES,
    predictions.prediction_store: predictions_sql.PREDICTION_STORE,
    predictions.publish_latest_view: predictions_sql.VIEW_AFTER_EACH_RUN,
    predictions.latest_predictions: predictions_sql.LATEST_PREDICTIONS,
    predictions.dedupe_predictions: predictions_sql.DEDUPE_PREDICTIONS,
    predictions.score_version_diff: predictions_sql.SCORE_VERSION_DIFF,
    predictions.risk_migration: predictions_sql.RISK_MIGRATION,
    predictions.revenue_by_risk_band: predictions_sql.REVENUE_BY_RISK_BAND,
    evaluation.score_outcomes: evaluation_sql.SCORE_OUTCOMES,
    evaluation.classifier_metrics: evaluation_sql.CLASSIFIER_METRICS,
    evaluation.revenue_metrics: evaluation_sql.REVENUE_METRICS,
    evaluation.calibration_table: evaluation_sql.CALIBRATION_TABLE,
    evaluation.revenue_capture: evaluation_sql.REVENUE_CAPTURE,
    evaluation.top_fraction_economics: evaluation_sql.TOP_FRACTION_ECONOMICS,
    evaluation.targeting_backtest: evaluation_sql.TARGETING_BACKTEST,
    campaigns.percentile_rank: campaigns_sql.PERCENTILE_RANK,
    campaigns.select_targets: campaigns_sql.SELECT_TARGETS,
    campaigns.blended_targets: campaigns_sql.BLENDED_TARGETS,
    campaigns.compare_strategies: campaigns_sql.COMPARE_STRATEGIES,
    campaigns.target_overlap: campaigns_sql.TARGET_OVERLAP,
    campaigns.weight_sweep: campaigns_sql.WEIGHT_SWEEP,
    campaigns.campaign_summary: campaigns_sql.CAMPAIGN_SUMMARY,
    campaigns.budget_curve: campaigns_sql.BUDGET_CURVE,
    campaigns.export_targets: campaigns_sql.EXPORT_TARGETS,
    campaigns.run_report: campaigns_sql.RUN_REPORT,
    streams.stream_ingest_transactions: streams_sql.INGESTED_RECORDS,
    streams.stream_daily_revenue: streams_sql.DAILY_REVENUE,
    streams.stream_customer_state: streams_sql.CUSTOMER_STATE,
    streams.stream_observation_windows: streams_sql.OBSERVATION_WINDOWS,
    streams.stream_lapse_alerts: streams_sql.LAPSE_ALERTS,
    streams.stream_score_snapshots: streams_sql.LATEST_SCORES,
    streams.stream_target_lists: streams_sql.TARGET_LISTS,
    streams.stream_target_response: streams_sql.TARGET_RESPONSE,
}


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("query", SQL_DEFINITIONS)
def test_query_matches_reference_sql(started, data_dir, query):
    assert_matches_sql(started[query].result(), SQL_DEFINITIONS[query], data_dir)
