"""Cutoff dates and their observation, gap and prediction windows.

A cutoff ``c`` has the observation window ``[c - observation, c)``, the excluded gap ``[c, c + gap)`` and
the prediction window ``[c + gap, c + gap + prediction)``. All boundaries fall at midnight.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import at_cutoffs, date_sql
from holdfast.operators.transactions import TradingSpan, between
from holdfast.runtime import create_small_table
from holdfast.settings import Windows


@dataclass(frozen=True)
class Calendar:
    """Ascending cutoff dates, spaced by multiples of the step size, and their window lengths."""

    windows: Windows
    cutoffs: tuple[date, ...] = ()

    @classmethod
    def rolling(cls, span: TradingSpan | None, windows: Windows) -> Calendar:
        """Build a calendar with a cutoff at every step where all three windows fit within the history."""
        if span is None:
            return cls(windows)
        last_offset = (span.last - span.first).days - windows.horizon_days
        offsets = range(windows.observation_days, last_offset + 1, windows.step_days)
        return cls(windows, tuple(span.first + timedelta(offset) for offset in offsets))

    @classmethod
    def latest_labelled(cls, span: TradingSpan | None, windows: Windows) -> Calendar:
        """Build a calendar with the latest fully labelled cutoff, excluding the last day as it may be incomplete."""
        return cls(
            windows, (span.last - timedelta(windows.horizon_days),) if span else ()
        )

    @classmethod
    def today(cls, span: TradingSpan | None, windows: Windows) -> Calendar:
        """Build a calendar with one cutoff whose observation window runs through the last day of the history."""
        return cls(windows, (span.last + timedelta(1),) if span else ())

    def only(self, cutoffs: Iterable[date]) -> Calendar:
        """Return a copy restricted to the given cutoffs."""
        return Calendar(self.windows, tuple(sorted(set(cutoffs) & set(self.cutoffs))))

    def without(self, cutoffs: Iterable[date]) -> Calendar:
        """Return a copy excluding the given cutoffs."""
        return self.only(set(self.cutoffs) - set(cutoffs))

    def copies(self, outcomes: bool) -> int:
        """Return the maximum number of rows that :meth:`fan_out` produces per input row."""
        span_days = self.windows.observation_days + self._days_ahead(outcomes)
        return min(len(self.cutoffs), math.ceil(span_days / self.windows.step_days))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per ``cutoff_date``."""
        return create_small_table(
            spark, [(cutoff,) for cutoff in self.cutoffs], "cutoff_date date"
        )

    def relevant_lines(self, lines: DataFrame, outcomes: bool) -> DataFrame:
        """Keep lines from the first observation day to the last cutoff, or to its prediction end if ``outcomes``."""
        if not self.cutoffs:
            return lines.filter(F.lit(False))
        start = self.cutoffs[0] - timedelta(self.windows.observation_days)
        return between(
            lines, start, self.cutoffs[-1] + timedelta(self._days_ahead(outcomes))
        )

    def step_range(self, outcomes: bool) -> tuple[str, str]:
        """Return SQL for the zero-based step indices of the first and last cutoffs whose windows cover ``day``."""
        offset_sql = f"datediff(day, {self._origin()})"
        step_days = self.windows.step_days
        return (
            f"greatest(floor(({offset_sql} - {self._days_ahead(outcomes)}) / {step_days}) + 1, 0)",
            f"least(floor(({offset_sql} + {self.windows.observation_days}) / {step_days}), {self._steps() - 1})",
        )

    def cutoff_at(self, step: str) -> Column:
        """Return the date ``step`` steps after the first cutoff."""
        return F.expr(
            f"date_add({self._origin()}, int({step} * {self.windows.step_days}))"
        )

    def fan_out(self, daily_df: DataFrame, outcomes: bool) -> DataFrame:
        """Explode each row into one per cutoff whose observation (or, with ``outcomes``, prediction) window has ``day``.

        Cutoffs are computed arithmetically, so the per-row cost does not grow with the calendar size.
        Adds ``cutoff_date`` and ``age``, the days until the cutoff (positive in the observation window).
        """
        exploded_df = (
            daily_df.withColumn(
                "step", F.explode(inclusive_range(*self.step_range(outcomes)))
            )
            .withColumn("cutoff_date", self.cutoff_at("step"))
            .withColumn("age", F.datediff("cutoff_date", "day"))
            .filter(f"age > 0 OR age <= {-self.windows.gap_days}")
        )
        has_missing_cutoffs = self._steps() > len(self.cutoffs)
        return (
            exploded_df.filter(at_cutoffs(self.cutoffs))
            if has_missing_cutoffs
            else exploded_df
        )

    def _origin(self) -> str:
        return date_sql(self.cutoffs[0] if self.cutoffs else None)

    def _steps(self) -> int:
        if not self.cutoffs:
            return 0
        return (self.cutoffs[-1] - self.cutoffs[0]).days // self.windows.step_days + 1

    def _days_ahead(self, outcomes: bool) -> int:
        return self.windows.horizon_days if outcomes else 0


def inclusive_range(first: str, last: str) -> Column:
    """Return the integers in ``[first, last]``, or an empty array where ``sequence`` would count down."""
    return F.expr(f"IF({first} <= {last}, sequence({first}, {last}, 1), array())")


def _bounds(
    cutoff: Column,
    observation: Column | int,
    gap: Column | int,
    prediction: Column | int,
) -> list[Column]:
    prediction_start = F.date_add(cutoff, gap)
    return [
        F.date_sub(cutoff, observation).alias("observation_start"),
        cutoff.alias("observation_end"),
        cutoff.alias("gap_start"),
        prediction_start.alias("gap_end"),
        prediction_start.alias("prediction_start"),
        F.date_add(prediction_start, prediction).alias("prediction_end"),
    ]


def cutoff_bounds(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Return each cutoff with the start and end dates of its three windows."""
    windows = calendar.windows
    bounds = _bounds(
        F.col("cutoff_date"),
        windows.observation_days,
        windows.gap_days,
        windows.prediction_days,
    )
    return calendar.table(spark).select("cutoff_date", *bounds)


def valid_periods() -> Column:
    """Return a predicate for window settings with valid observation, gap and prediction lengths."""
    return (
        (F.col("observation_days") > 0)
        & (F.col("gap_days") >= 0)
        & (F.col("prediction_days") > 0)
    )


def latest_bounds(window_settings: DataFrame, span: TradingSpan | None) -> DataFrame:
    """Compute each valid setting's window bounds back from the last day. ``fits`` flags those within the history."""
    first_day, last_day = (
        F.expr(date_sql(day))
        for day in ((span.first, span.last) if span else (None, None))
    )
    observation, gap, prediction = map(
        F.col, ("observation_days", "gap_days", "prediction_days")
    )
    cutoff = F.date_sub(F.date_sub(last_day, prediction), gap)
    return (
        window_settings.filter(valid_periods() & last_day.isNotNull())
        .select("setting_id", *_bounds(cutoff, observation, gap, prediction))
        .withColumn("fits", F.col("observation_start") >= first_day)
    )
