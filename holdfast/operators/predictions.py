"""Version selection and deduplication for stored scoring runs.

A version is one run's rows for one cutoff. Rows with the same cutoff, run and customer are duplicates.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.columns import MODEL_SCORES, PANEL_KEY
from holdfast.functions.dates import at_cutoffs
from holdfast.functions.numbers import finite_or_null, finite_columns
from holdfast.functions.scores import expected_values
from holdfast.runtime import collect_small, create_small_table


class Version(NamedTuple):
    """Key identifying one scoring run's rows for one cutoff."""

    cutoff_date: date
    run_id: int


def all_versions(runs: DataFrame) -> list[Version]:
    """Return all versions, sorted by cutoff and run ID."""
    return sorted(
        Version(*row) for row in collect_small(runs.select(*Version._fields).distinct())
    )


def current_versions(runs: DataFrame) -> list[Version]:
    """Return the latest version for each cutoff, sorted by cutoff."""
    return [Version(*version) for version in dict(all_versions(runs)).items()]


def get_version_rows(runs: DataFrame, versions: Collection[Version]) -> DataFrame:
    """Return rows for the given versions, keeping duplicates and replacing non-finite scores with null."""
    cutoffs, run_ids = (
        {getattr(version, field) for version in versions} for field in Version._fields
    )
    filtered = runs.filter(at_cutoffs(cutoffs) & F.col("run_id").isin(sorted(run_ids)))
    if len(versions) < len(cutoffs) * len(run_ids):
        version_keys = create_small_table(
            runs.sparkSession, versions, "cutoff_date date, run_id bigint"
        )
        filtered = filtered.join(
            F.broadcast(version_keys), list(Version._fields), "left_semi"
        )
    return filtered.select(*PANEL_KEY, "run_id", *finite_columns(MODEL_SCORES))


def get_version_scores(runs: DataFrame, versions: Collection[Version]) -> DataFrame:
    """Return deduplicated rows for the given versions, with their expected values."""
    one_per_cutoff = len(versions) == len(dict(versions))
    dedup_key = PANEL_KEY if one_per_cutoff else (*PANEL_KEY, "run_id")
    return (
        get_version_rows(runs, versions)
        .dropDuplicates(list(dedup_key))
        .withColumns(expected_values())
    )


def current_scores(runs: DataFrame) -> DataFrame:
    """Return the scores from the latest run for each cutoff."""
    return get_version_scores(runs, current_versions(runs))


def latest_scores(runs: DataFrame) -> DataFrame:
    """Return the current scores for the latest cutoff, one row per customer."""
    return get_version_scores(runs, all_versions(runs)[-1:]).drop("run_id")


def last_known_scores(runs: DataFrame) -> DataFrame:
    """Return one row per cutoff and customer, from the latest run that scored that pair.

    Unlike :func:`current_scores`, this keeps customers missing from a later run for the same cutoff.
    """
    latest_score_aggs = (
        F.max_by(finite_or_null(score), "run_id").alias(score) for score in MODEL_SCORES
    )
    return (
        runs.groupBy(*PANEL_KEY)
        .agg(F.max("run_id").alias("run_id"), *latest_score_aggs)
        .withColumns(expected_values())
    )
