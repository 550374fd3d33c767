"""Shared MLlib helpers for preparing and partitioning training data and ranking features."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import NumericType

from holdfast.columns import LABELS, MODEL_FEATURES, NON_FEATURE_COLUMNS, PANEL_KEY
from holdfast.functions.numbers import finite_columns
from holdfast.operators.preparation import ModelInput, require_features
from holdfast.runtime import get_cache_capacity_bytes, materialize, create_small_table

# A fit runs hundreds of short jobs, where task startup costs about as much as processing this many rows.
_ROWS_PER_START = 6000

# Larger partitions do not fit in an executor's cache.
_MAX_TASK_ROWS = 1_000_000

# Concurrent fits in a hyperparameter search already saturate the cores, so each benefits from fewer, longer tasks.
_ROWS_PER_START_IN_SEARCH = 8 * _ROWS_PER_START

# Boosting caches each row's bins, residual and last three margins. This estimate leaves a third of memory as headroom.
_CACHED_ROW_BYTES = 400


def fitting_tasks(row_count: int, *, rows_per_start: int = _ROWS_PER_START) -> int:
    """Return the number of partitions for an iterative fit on ``row_count`` rows.

    MLlib samples per partition, so this depends only on the data size, never on the cluster.
    The same data and seed therefore produce the same model on any cluster.
    """
    return max(
        2,
        math.ceil(math.sqrt(row_count / rows_per_start)),
        math.ceil(row_count / _MAX_TASK_ROWS),
    )


def max_concurrent_fits(spark: SparkSession, row_count: int) -> int:
    """Return how many fits of ``row_count`` rows each can run concurrently without spilling cached data to disk.

    This affects only scheduling, not the fitted models.
    """
    return max(
        1, get_cache_capacity_bytes(spark) // (max(row_count, 1) * _CACHED_ROW_BYTES)
    )


def get_feature_names(df: DataFrame, excluded: Collection[str] = ()) -> list[str]:
    """Return numeric column names in schema order, omitting keys, labels and ``excluded`` columns."""
    numeric_columns = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [
        name for name in numeric_columns if name not in (*PANEL_KEY, *LABELS, *excluded)
    ]


def model_columns(
    panel: DataFrame, excluded: Collection[str] | None = None
) -> DataFrame:
    """Select keys, features and labels, casting features to double and replacing non-finite values with null.

    If ``excluded`` is None, the ten default features are required and any additional features are included.
    """
    if excluded is None:
        require_features(panel, MODEL_FEATURES)
    features = get_feature_names(
        panel, NON_FEATURE_COLUMNS if excluded is None else excluded
    )
    return panel.select(*PANEL_KEY, *finite_columns(features), *LABELS)


def training_rows(
    train_df: DataFrame, excluded: Collection[str] | None = None
) -> DataFrame:
    """Materialize :func:`model_columns` in balanced, sorted partitions for reuse across fits.

    Sorting keeps row sampling deterministic, even when a lost partition is reread.
    """
    model_df = model_columns(train_df, excluded)
    row_count = model_df.count()
    if not row_count:
        raise ValueError("there are no rows to train on")
    return _repartition_and_materialize(model_df, fitting_tasks(row_count))


def search_rows(df: DataFrame, row_count: int) -> DataFrame:
    """Partition a subset of :func:`training_rows` with ``row_count`` rows for a hyperparameter search.

    A filtered DataFrame retains all of its parent's partitions, and each costs two tasks per tree level.
    The subset is therefore repartitioned and materialized if that at least halves the partition count.
    """
    num_partitions = fitting_tasks(row_count, rows_per_start=_ROWS_PER_START_IN_SEARCH)
    return (
        _repartition_and_materialize(df, num_partitions)
        if 2 * num_partitions <= df.rdd.getNumPartitions()
        else df
    )


def _repartition_and_materialize(df: DataFrame, num_partitions: int) -> DataFrame:
    return materialize(
        df.repartition(num_partitions, "customer_id").sortWithinPartitions(*PANEL_KEY)
    )


def labelled_vectors(df: DataFrame, feature_array: Column, label: Column) -> DataFrame:
    """Build the ``features`` vector and ``label`` columns that MLlib estimators expect."""
    return df.select(
        array_to_vector(feature_array).alias("features"),
        label.cast("double").alias("label"),
    )


def require_inputs(inputs: Sequence[ModelInput]) -> None:
    """Raise ValueError if there are no usable features."""
    if not inputs:
        raise ValueError("no feature has a finite value in the training rows")


def ranked_features(
    spark: SparkSession, scores: Mapping[str, float], score_col: str
) -> DataFrame:
    """Rank features by descending score, returned in ``score_col``. Ties keep their input order."""
    sorted_scores = sorted(scores.items(), key=lambda item: -item[1])
    rows = [
        (feature, score, position)
        for position, (feature, score) in enumerate(sorted_scores, 1)
    ]
    return create_small_table(
        spark, rows, f"feature string, {score_col} double, position int"
    )
