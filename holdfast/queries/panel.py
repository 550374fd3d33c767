"""Queries that derive cutoffs, features and labels from invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.dates import timestamp_sql
from holdfast.operators import calendar, panel, sizing
from holdfast.operators.calendar import Calendar
from holdfast.operators.transactions import clean, get_transaction_date_range
from holdfast.plans.ingest import split_initial_and_resent_deliveries, merge_deliveries
from holdfast.plans.panel import build_model_table, refresh_from_facts, refresh_panel
from holdfast.settings import Settings, Windows
from holdfast.sources.tables import read_clean_lines, read_table
from holdfast.sources.warehouse import Warehouse


def rolling_cutoffs(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Return the cutoffs that fit the history, with their observation, gap and prediction window bounds."""
    return calendar.cutoff_bounds(
        spark,
        Calendar.rolling(
            get_transaction_date_range(read_clean_lines(spark, data_dir)), windows
        ),
    )


def latest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest windows ending on or before the last transaction date for each window setting."""
    date_range = get_transaction_date_range(read_clean_lines(spark, data_dir))
    return calendar.latest_bounds(
        read_table(spark, data_dir, "window_settings"), date_range
    )


def customer_features(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Compute features for all currently active customers."""
    lines_df = read_clean_lines(spark, data_dir)
    return panel.customer_features(
        lines_df, Calendar.today(get_transaction_date_range(lines_df), windows)
    )


def rfm_features(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) features per rolling cutoff to track customers over time."""
    lines_df = read_clean_lines(spark, data_dir)
    features_df = panel.customer_features(
        lines_df, Calendar.rolling(get_transaction_date_range(lines_df), windows)
    )
    return features_df.select(
        *features_df.columns[: features_df.columns.index("active_days_obs") + 1]
    )


def customer_labels(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Compute churn and revenue labels for each active customer at every rolling cutoff."""
    lines_df = read_clean_lines(spark, data_dir)
    return panel.customer_labels(
        lines_df, Calendar.rolling(get_transaction_date_range(lines_df), windows)
    )


def churn_rate(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Compute the churn and spend rates of active customers per cutoff."""
    return panel.label_rates(customer_labels(spark, data_dir, windows))


def rolling_dataset(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Build and store the training panel: features from before each cutoff, labels from after it."""
    return build_model_table(
        read_clean_lines(spark, data_dir), Warehouse.scratch(spark), settings
    )


def snapshot_dataset(
    spark: SparkSession, data_dir: str, settings: Settings = Settings(rolling=False)
) -> DataFrame:
    """Build and store features and labels for only the latest cutoff with a complete prediction window."""
    return build_model_table(
        read_clean_lines(spark, data_dir), Warehouse.scratch(spark), settings
    )


def refresh_rolling_dataset(
    spark: SparkSession,
    data_dir: str,
    windows: Windows = Windows(),
    days_back: int = 30,
) -> DataFrame:
    """Store the panel as of ``days_back`` days before the last load, refresh it, and flag changed rows."""
    raw_df = read_table(spark, data_dir, "invoice_lines")
    (watermark,) = raw_df.selectExpr(
        f"max(loaded_at) - INTERVAL {days_back} DAYS"
    ).first()
    table = Warehouse.scratch(spark).panel
    refresh_panel(
        clean(raw_df.filter(f"loaded_at < {timestamp_sql(watermark)}")), table, windows
    )
    previous_attempt = table.state().attempt
    refresh_panel(clean(raw_df), table, windows)
    return table.changes_since(previous_attempt)


def refresh_after_redelivery(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Store the panel for the initial outlet deliveries, refresh it with redeliveries, and flag changed rows."""
    warehouse, states = Warehouse.scratch(spark), []
    warehouse.facts.replace_with_history(read_clean_lines(spark, data_dir))
    for batch_df in split_initial_and_resent_deliveries(
        read_table(spark, data_dir, "outlet_exports")
    ):
        merge_deliveries(batch_df, warehouse.facts)
        refresh_from_facts(warehouse, windows)
        states.append(warehouse.panel.state())
    return warehouse.panel.differences_from(states[0])


def window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute panel size, churn rate and spend rate for each candidate window setting."""
    return sizing.window_sensitivity(
        read_clean_lines(spark, data_dir),
        read_table(spark, data_dir, "window_settings"),
    )


def approx_window_profile(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Count lines and estimate distinct customers and invoices per observation window for low-cost panel sizing."""
    lines_df = read_clean_lines(spark, data_dir)
    return sizing.estimated_window_sizes(
        lines_df, Calendar.rolling(get_transaction_date_range(lines_df), windows)
    )
