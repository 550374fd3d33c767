"""Customer inactivity alerts, updated incrementally from a stream of raw invoice lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import date_sql
from holdfast.operators.transactions import clean, with_invoice_day
from holdfast.sources import files
from holdfast.sources.upsert_table import BATCH_COLUMN, UpsertTable
from holdfast.streaming.running import StreamJob


def lapse_alerts(lines: DataFrame, path: str, silent_days: int = 90) -> StreamJob:
    """Emit one alert for each active day followed by ``silent_days`` days of inactivity.

    The event-time clock is the latest active day across all customers. Each micro-batch recomputes
    alerts for customers with new lines, since late data can move, split or retract an alert, and for
    customers who have just reached the inactivity threshold.
    """
    spark = lines.sparkSession
    gaps_table = UpsertTable(spark, f"{path}/silences", ["customer_id"])
    alerts_table = UpsertTable(spark, f"{path}/rows", ["customer_id"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Sort by alert date so that the scan for newly due alerts can skip most older files.
        gaps_table.upsert(
            _find_inactivity_gaps(batch_df, silent_days).sortWithinPartitions(
                "alert_date"
            ),
            batch_id,
        )
        log_df = gaps_table.log()
        alert_date = F.col("alert_date")
        previous_clock = (
            date.fromisoformat(files.read_text(spark, f"{path}/clock/{batch_id - 1}"))
            if batch_id
            else date.min
        )
        (max_active_day,) = (
            log_df.filter(F.col(BATCH_COLUMN) == batch_id)
            .agg(F.max("last_active_day"))
            .first()
        )
        clock = max(previous_clock, max_active_day or previous_clock)
        files.write_text(spark, f"{path}/clock/{batch_id}", str(clock))
        is_due = alert_date <= F.expr(date_sql(clock))
        was_pending = alert_date > F.expr(date_sql(previous_clock))
        affected_keys = (
            log_df.filter((F.col(BATCH_COLUMN) == batch_id) | (is_due & was_pending))
            .select("customer_id")
            .distinct()
        )
        alerts_table.upsert(
            gaps_table.read(keys=affected_keys).filter(is_due),
            batch_id,
            clear=affected_keys,
        )

    # State per customer is bounded by the number of calendar days, regardless of line count.
    active_days_df = (
        with_invoice_day(clean(lines))
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("day")).alias("days"))
    )
    return StreamJob(
        active_days_df, write_batch, alerts_table.read, f"{path}/checkpoint"
    )


def _find_inactivity_gaps(active_days_df: DataFrame, silent_days: int) -> DataFrame:
    """Return each customer's gaps of at least ``silent_days``, plus the open gap since their last active day."""
    next_days = F.slice("days", 2, F.size("days"))
    gaps = F.arrays_zip(
        F.col("days").alias("last_active_day"), next_days.alias("returned_on")
    )
    alert_date = F.date_add("last_active_day", silent_days + 1)
    return (
        active_days_df.select("customer_id", F.inline(gaps))
        .filter(F.col("returned_on").isNull() | (F.col("returned_on") >= alert_date))
        .select(
            "customer_id",
            "last_active_day",
            alert_date.alias("alert_date"),
            "returned_on",
        )
    )
