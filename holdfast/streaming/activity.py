"""Streaming aggregations of raw invoice lines into revenue and customer tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.columns import PANEL_KEY
from holdfast.functions.money import amount_to_double, net_amount, revenue_totals
from holdfast.functions.numbers import total
from holdfast.operators.transactions import clean, with_invoice_day
from holdfast.settings import Windows
from holdfast.streaming.running import StreamJob, build_upsert_job

_RECENT_DAYS = 30


def daily_revenue(lines: DataFrame, path: str) -> StreamJob:
    """Aggregate line counts and revenue per invoice day, including late lines (over a day to load)."""
    daily_df = (
        with_invoice_day(clean(lines))
        .groupBy(F.col("day").alias("invoice_day"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("is_cancelled").alias("cancelled_lines"),
            F.count_if(F.datediff("loaded_at", "day") > 1).alias("late_lines"),
            *revenue_totals(),
        )
    )
    return build_upsert_job(daily_df, path, ["invoice_day"], few_keys=True)


def customer_state(lines: DataFrame, path: str) -> StreamJob:
    """Track each customer's line, invoice and active-day counts, first and last purchase, and revenue to date.

    Invoices are deduplicated in a separate state store and counted when first seen, so a customer's
    aggregation state holds at most one entry per day, regardless of their invoice count.
    """
    lines = with_invoice_day(clean(lines))
    invoices_df = _deduplicate_per_batch(
        lines.select("customer_id", F.col("invoice_no").alias("new_invoice")).dropna()
    )
    customers_df = (
        lines.unionByName(invoices_df.dropDuplicates(), allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.count("day").alias("txn_count"),
            F.count("new_invoice").alias("invoice_count"),
            F.size(F.collect_set("day")).cast("long").alias("active_days"),
            F.min("invoice_date").alias("first_purchase_date"),
            F.max("invoice_date").alias("last_purchase_date"),
            *revenue_totals(),
        )
    )
    return build_upsert_job(customers_df, path, ["customer_id"])


def observation_windows(
    lines: DataFrame, path: str, windows: Windows = Windows()
) -> StreamJob:
    """Compute core features for every cutoff, including future ones. Cutoffs are aligned to 1970-01-01."""
    # Offset the window starts so that the window ends (the cutoffs) fall on multiples of the step.
    offset_days = -windows.observation_days % windows.step_days
    obs_window = F.window(
        "invoice_date",
        *(
            f"{n} days"
            for n in (windows.observation_days, windows.step_days, offset_days)
        ),
    )
    age_days = F.datediff("cutoff_date", "day")
    is_recent = age_days <= _RECENT_DAYS
    features_df = (
        with_invoice_day(clean(lines))
        .withColumn("cutoff_date", F.to_date(obs_window["end"]))
        .groupBy(*PANEL_KEY)
        .agg(
            F.count("*").alias("txn_count_obs"),
            F.count_if(is_recent).alias("txn_count_30d"),
            F.min(age_days).cast("long").alias("recency_days_obs"),
            F.max(age_days).cast("long").alias("tenure_days_obs"),
            amount_to_double(total(net_amount())).alias("net_revenue_obs"),
            amount_to_double(total(F.when(is_recent, net_amount()))).alias(
                "net_revenue_30d"
            ),
        )
    )
    return build_upsert_job(features_df, path, PANEL_KEY)


def _deduplicate_per_batch(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch before the shuffle, since Spark's streaming deduplication has no map-side step."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
