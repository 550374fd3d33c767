"""Approximation helpers built on Spark's quantile and distinct-count sketches."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import double_array_literal

# A quantile sketch has a rank error of at most count / ACCURACY.
ACCURACY = 10_000

_SKETCHES_PER_MERGE = 1024

# Must be odd so that a single merge group's summary includes every requested quantile.
_SUMMARY_MARKS_PER_LANDMARK = 3


def merge_group() -> Column:
    """Return a grouping key that limits how many per-partition sketches are merged together in a task."""
    return F.expr(f"spark_partition_id() div {_SKETCHES_PER_MERGE}").alias(
        "merge_group"
    )


def sketched_landmarks(
    rows: DataFrame, value_col: str, by: Sequence[str], count: int
) -> DataFrame:
    """Estimate the medians of ``count`` equal-frequency bins, as sorted ``marks``, per group with non-null values."""
    start_index, end_index = (
        F.expr(f"int(({cumulative_weight}) / whole * {count} + 0.5)")
        for cumulative_weight in ("so_far - rows", "so_far")
    )
    quantiles = _build_sketch_summaries(
        rows, value_col, by, _SUMMARY_MARKS_PER_LANDMARK * count
    ).filter(end_index > start_index)
    repeated_quantiles = F.collect_list(F.array_repeat("mark", end_index - start_index))
    return quantiles.groupBy(*by).agg(
        F.sort_array(F.flatten(repeated_quantiles)).alias("marks")
    )


def sketched_percentiles(
    rows: DataFrame, by: str, percentiles: Sequence[float]
) -> DataFrame:
    """Return each group's ``value_count`` and percentile ``values``, each an input value within 0.015 % rank error."""
    percentile_aggs = (
        F.expr(f"min(IF(so_far / whole >= {percentile} / 100, mark, NULL))")
        for percentile in percentiles
    )
    value_count = F.expr(f"max(whole) div {ACCURACY}")
    summaries = _build_sketch_summaries(rows, "value", [by], ACCURACY)
    return summaries.groupBy(by).agg(
        value_count.alias("value_count"), F.array(*percentile_aggs).alias("values")
    )


def _build_sketch_summaries(
    rows: DataFrame, value_col: str, by: Sequence[str], count: int
) -> DataFrame:
    """Summarize each merge group as ``count`` evenly spaced approximate quantiles, weighted by its ``rows`` count.

    ``so_far`` is the cumulative weight in ascending ``mark`` order, and ``whole`` is the ``by`` group's total weight.
    """
    quantiles = F.percentile_approx(
        value_col,
        double_array_literal((i + 0.5) / count for i in range(count)),
        ACCURACY,
    )
    group_window = Window.partitionBy(*by)
    cumulative_window = group_window.orderBy("mark").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        rows.groupBy(*by, merge_group())
        .agg(F.count(value_col).alias("rows"), quantiles.alias("marks"))
        .select(*by, "rows", F.explode("marks").alias("mark"))
        .withColumns(
            {
                "so_far": F.sum("rows").over(cumulative_window),
                "whole": F.sum("rows").over(group_window),
            }
        )
    )


def with_landmark_bin(df: DataFrame, value_col: str, max_landmarks: int) -> DataFrame:
    """Add the bin index ``cell`` by binary search of each row's sorted ``marks``: odd on a match, otherwise even."""
    search_index = F.col("cell")
    df = df.withColumn("cell", F.lit(0))
    for step in (1 << bit for bit in reversed(range(max_landmarks.bit_length()))):
        exceeds_landmark = F.get("marks", search_index + step - 1) < F.col(value_col)
        df = df.withColumn(
            "cell", search_index + F.when(exceeds_landmark, step).otherwise(0)
        )
    return df.withColumn(
        "cell",
        2 * search_index
        + F.get("marks", search_index).eqNullSafe(F.col(value_col)).cast("int"),
    )


def compute_bin_edges(landmarks: Iterable[float]) -> list[float]:
    """Return lower bin edges, with one bin for each landmark value and one for each interval around them."""
    distinct_values = {value + 0.0 for value in landmarks} or {0.0}
    return sorted(
        {-math.inf}
        | distinct_values
        | {math.nextafter(value, math.inf) for value in distinct_values}
    )


def with_bin_index(
    df: DataFrame, value_col: str, edges: Sequence[float], output_col: str
) -> DataFrame:
    """Add the index of the last edge at or below the value, found by binary search. Nulls are preserved."""
    # Add zero to normalize -0.0 to 0.0; the binary search would otherwise order it below 0.0.
    normalized = df.withColumn("_value", F.col(value_col) + 0.0)
    bucketizer = Bucketizer(
        splits=[*edges, math.inf],
        inputCol="_value",
        outputCol=output_col,
        handleInvalid="keep",
    )
    return (
        bucketizer.transform(normalized)
        .withColumn(output_col, F.col(output_col).cast("int"))
        .drop("_value")
    )
