"""Streaming jobs that maintain scores, target lists and campaign responses."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.columns import MODEL_SCORES, PANEL_KEY
from holdfast.functions.dates import at_cutoffs, timestamp_sql
from holdfast.functions.money import NET_AMOUNT_SQL
from holdfast.functions.numbers import alias_expressions
from holdfast.functions.scores import expected_values
from holdfast.models.scoring import ValueModels, customer_value
from holdfast.operators.predictions import current_scores
from holdfast.operators.skew import KeySet
from holdfast.operators.split import get_distinct_cutoffs
from holdfast.operators.targeting import select_targets
from holdfast.operators.transactions import between, clean
from holdfast.runtime import materialize
from holdfast.settings import Campaign, Windows
from holdfast.sources.upsert_table import UpsertTable
from holdfast.streaming.running import StreamJob, build_upsert_job

_TARGET_COLUMNS = ("customer_id", "cutoff_date", "target_rank", "expected_loss")

# Response aggregates over a targeted customer's invoice lines, and defaults for customers with none yet.
_RESPONSE_AGGREGATES = {
    "line_count": "count(*)",
    "first_response": "min(invoice_date)",
    "net_revenue": f"double(coalesce(sum({NET_AMOUNT_SQL}), 0))",
    "retained": "count(invoice_no) > 0",
}
_NO_RESPONSE_DEFAULTS = {
    "line_count": "0L",
    "first_response": timestamp_sql(None),
    "net_revenue": "0D",
    "retained": "false",
}


def newest_scores(snapshots: DataFrame, models: ValueModels, path: str) -> StreamJob:
    """Maintain each customer's scores at their latest cutoff. Late, older snapshots only update the count."""
    latest_scores_df = (
        customer_value(snapshots, models)
        .groupBy("customer_id")
        .agg(
            F.max("cutoff_date").alias("newest_cutoff"),
            F.count("*").alias("snapshots_seen"),
            *(F.max_by(score, "cutoff_date").alias(score) for score in MODEL_SCORES),
        )
        .withColumnRenamed("newest_cutoff", "cutoff_date")
        .withColumns(expected_values())
    )
    return build_upsert_job(latest_scores_df, path, ["customer_id"])


def target_lists(runs: DataFrame, campaign: Campaign, path: str) -> StreamJob:
    """Maintain each cutoff's loss-only target list from its latest scoring run.

    The stored lists are the only state needed: a customer already excluded from a run's list
    cannot qualify when more rows from that run arrive.
    """
    table = UpsertTable(
        runs.sparkSession, f"{path}/rows", ["cutoff_date", "target_rank"]
    )
    columns = (*PANEL_KEY, "run_id", *MODEL_SCORES)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = batch_df.select(*columns)
        existing_df = None
        if table.has_batches(before=batch_id):
            existing_df = table.read(before=batch_id).filter(
                at_cutoffs(get_distinct_cutoffs(batch_df))
            )
            candidates_df = candidates_df.unionByName(existing_df.select(*columns))
        # Clear the existing ranks, since a newer run may produce a shorter list.
        table.upsert(
            select_targets(current_scores(candidates_df), campaign, by=["cutoff_date"]),
            batch_id,
            clear=existing_df,
        )

    def read_output() -> DataFrame:
        return table.read().select(
            "cutoff_date", "target_rank", "customer_id", "run_id", "expected_loss"
        )

    return StreamJob(runs, write_batch, read_output, f"{path}/checkpoint")


def target_response(
    lines: DataFrame, targets: DataFrame, path: str, windows: Windows = Windows()
) -> StreamJob:
    """Track whether each customer on a single cutoff's target list returned within its prediction window.

    The list is persisted with no-response defaults on the first start and reused on every restart.
    """
    table = UpsertTable(lines.sparkSession, f"{path}/rows", ["customer_id"])
    if not table.has_batches():
        table.upsert(
            targets.select(*_TARGET_COLUMNS, *alias_expressions(_NO_RESPONSE_DEFAULTS)),
            0,
        )
    targets = table.log(before=1).select(*_TARGET_COLUMNS)
    target_keys = KeySet(targets.select("customer_id"))
    (cutoff,) = get_distinct_cutoffs(targets) or [date.min]
    start, end = (
        cutoff + timedelta(days) for days in (windows.gap_days, windows.horizon_days)
    )
    responses_df = (
        target_keys.keep(between(clean(lines), start, end))
        .groupBy("customer_id")
        .agg(*alias_expressions(_RESPONSE_AGGREGATES))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first: state is committed only once the batch is fully consumed, which a join doesn't guarantee.
        table.upsert(targets.join(materialize(batch_df), "customer_id"), batch_id + 1)

    def read_output() -> DataFrame:
        return table.read().drop("cutoff_date")

    return StreamJob(responses_df, write_batch, read_output, f"{path}/checkpoint")
