"""Queries that profile stored snapshots and preprocess model features."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import preparation, profiling
from holdfast.operators.preparation import ModelInput
from holdfast.operators.split import TimeSplit, split_summary
from holdfast.settings import Settings
from holdfast.sources.tables import read_snapshots, read_table
from holdfast.sources.warehouse import Warehouse


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, cutoffs and customers in the snapshot and score run tables."""
    snapshots_profile_df, runs_profile_df = (
        profiling.key_profile(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("customer_snapshots", "score_runs")
    )
    return snapshots_profile_df.unionByName(runs_profile_df)


def temporal_split(
    spark: SparkSession, data_dir: str, train_share: float = Settings.train_share
) -> DataFrame:
    """Return each cutoff's train/test assignment with row, churner and spender counts."""
    return split_summary(read_snapshots(spark, data_dir), train_share)


def hurdle_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hurdle model's spend and log-revenue labels for each snapshot row."""
    return preparation.hurdle_labels(*_split_snapshots(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each snapshot row's usable features into an array, in the order saved for scoring."""
    return preparation.feature_matrix(
        *_fit_model_inputs(spark, data_dir, preparation.usable_inputs)
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing feature values with the saved training medians."""
    return preparation.prepared_features(
        *_fit_model_inputs(spark, data_dir, preparation.median_inputs)
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardize model features using the saved training statistics."""
    return preparation.prepared_features(
        *_fit_model_inputs(spark, data_dir, preparation.standardized_inputs)
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per model feature, overall and in the training set."""
    return profiling.missing_values(*_split_snapshots(spark, data_dir))


def correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return highly correlated pairs of model features."""
    return profiling.correlated_pairs(read_snapshots(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians, quartiles and tail quantiles of model features in the training set."""
    snapshots_df, split = _split_snapshots(spark, data_dir)
    return profiling.sketched_quantiles(snapshots_df.filter(split.is_train))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model feature's drift (PSI) from its training distribution at each test cutoff."""
    return profiling.feature_drift(*_split_snapshots(spark, data_dir))


def _split_snapshots(spark: SparkSession, data_dir: str) -> tuple[DataFrame, TimeSplit]:
    snapshots_df = read_snapshots(spark, data_dir)
    return snapshots_df, TimeSplit.of_panel(snapshots_df)


def _fit_model_inputs(
    spark: SparkSession, data_dir: str, fit_fn: Callable[[DataFrame], list[ModelInput]]
) -> tuple[DataFrame, TimeSplit, list[ModelInput]]:
    snapshots_df, split = _split_snapshots(spark, data_dir)
    registry = Warehouse.scratch(spark).models
    registry.save_inputs(fit_fn(snapshots_df.filter(split.is_train)))
    return snapshots_df, split, registry.load_inputs()
