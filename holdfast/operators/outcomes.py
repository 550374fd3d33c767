"""Join stored predictions to actual customer outcomes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.columns import PANEL_KEY
from holdfast.functions.money import net_amount
from holdfast.functions.scores import risk_score
from holdfast.operators.panel import labels
from holdfast.operators.predictions import current_versions, get_version_scores
from holdfast.operators.split import TimeSplit
from holdfast.operators.transactions import (
    between,
    with_invoice_day,
    get_transaction_date_range,
)
from holdfast.runtime import run_concurrently, create_small_table
from holdfast.settings import Settings, Windows


def score_outcomes(
    runs: DataFrame,
    lines: DataFrame,
    settings: Settings = Settings(),
    test_only: bool = False,
) -> DataFrame:
    """Return current scores with ``split``, labels and ``risk_score`` for cutoffs whose prediction window is complete.

    With ``test_only``, scores and lines for training cutoffs are not read.
    """
    date_range, versions = run_concurrently(
        runs.sparkSession,
        lambda: get_transaction_date_range(lines),
        lambda: current_versions(runs),
    )
    horizon_days = settings.windows.horizon_days
    complete_cutoffs = [
        cutoff
        for cutoff, _ in versions
        if date_range and (date_range.last - cutoff).days >= horizon_days
    ]
    split = TimeSplit.of_cutoffs(complete_cutoffs, settings.train_share)
    cutoffs = split.test if test_only else complete_cutoffs
    return (
        get_version_scores(
            runs, [version for version in versions if version.cutoff_date in cutoffs]
        )
        .join(
            realized_labels(lines, cutoffs, settings.windows), list(PANEL_KEY), "left"
        )
        .fillna({"churn_label": 1, "revenue_pred_window": 0.0})
        .withColumns({"split": split.side, "risk_score": risk_score()})
    )


def realized_labels(
    lines: DataFrame, cutoffs: Sequence[date], windows: Windows
) -> DataFrame:
    """Compute labels for customers with at least one line in a cutoff's prediction window.

    Cutoffs can be arbitrary dates: a lookup table of prediction days turns the range join into an equi-join.
    """
    offsets = range(windows.gap_days, windows.horizon_days)
    day_cutoffs = sorted(
        (cutoff + timedelta(offset), cutoff) for cutoff in cutoffs for offset in offsets
    )
    lines_in_range = (
        between(lines, day_cutoffs[0][0], day_cutoffs[-1][0] + timedelta(1))
        if day_cutoffs
        else lines.filter(F.lit(False))
    )
    return (
        with_invoice_day(lines_in_range)
        .withColumn("net", net_amount())
        .join(
            F.broadcast(
                create_small_table(
                    lines.sparkSession, day_cutoffs, "day date, cutoff_date date"
                )
            ),
            "day",
        )
        .groupBy(*PANEL_KEY)
        .agg(*labels("true", "int(invoice_no IS NOT NULL)"))
    )
