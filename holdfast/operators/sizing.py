"""Profile a panel before building it: estimated size, and label sensitivity to window lengths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import date_sql
from holdfast.functions.numbers import alias_expressions
from holdfast.operators.calendar import Calendar, inclusive_range, valid_periods
from holdfast.operators.ledger import repartition_by_customer, customer_days
from holdfast.operators.panel import label_rates, labels
from holdfast.operators.sketches import merge_group
from holdfast.operators.transactions import (
    TradingSpan,
    with_invoice_day,
    get_transaction_date_range,
)
from holdfast.runtime import collect_small, create_small_table
from holdfast.settings import Windows

# 2**14 registers give a standard error of about 0.8 %.
_SKETCH_BITS = 14

_WINDOW_LENGTH_COLUMNS = (
    "observation_days",
    "gap_days",
    "prediction_days",
    "step_days",
)


def estimated_window_sizes(lines: DataFrame, calendar: Calendar) -> DataFrame:
    """Count lines and estimate distinct customers and invoices in each cutoff's observation window.

    Lines are grouped by the range of cutoffs that observe them, so each is aggregated into HyperLogLog
    sketches only once. Only the sketches are replicated per cutoff and merged.
    """
    first_step, last_step = calendar.step_range(outcomes=False)
    # Hash invoice numbers because sketches ignore empty strings.
    invoice_hash = F.when(F.col("invoice_no").isNotNull(), F.xxhash64("invoice_no"))
    sizes = (
        with_invoice_day(calendar.relevant_lines(lines, outcomes=False))
        .groupBy(
            *alias_expressions({"first_step": first_step, "last_step": last_step}),
            merge_group(),
        )
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("customers"),
            F.hll_sketch_agg(invoice_hash, _SKETCH_BITS).alias("invoices"),
        )
        .withColumn("step", F.explode(inclusive_range("first_step", "last_step")))
        .groupBy(calendar.cutoff_at("step").alias("cutoff_date"))
        .agg(
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("invoices")).alias("approx_invoices"),
        )
    )
    return (
        calendar.table(lines.sparkSession).join(sizes, "cutoff_date", "left").fillna(0)
    )


def window_sensitivity(lines: DataFrame, window_settings: DataFrame) -> DataFrame:
    """Return the status, resulting panel size and label rates for each row of window settings."""
    date_range = get_transaction_date_range(lines)
    valid_condition = valid_periods() & (F.col("step_days") > 0)
    statuses, calendars = [], {}
    for setting_id, is_valid, *lengths in collect_small(
        window_settings.select("setting_id", valid_condition, *_WINDOW_LENGTH_COLUMNS)
    ):
        if not is_valid:
            statuses.append((setting_id, "invalid", None))
            continue
        calendar = Calendar.rolling(date_range, Windows(*lengths))
        statuses.append(
            (
                setting_id,
                "ok" if calendar.cutoffs else "no_cutoffs",
                len(calendar.cutoffs),
            )
        )
        if calendar.cutoffs:
            calendars[setting_id] = calendar
    rates = label_rates(
        _labels_per_setting(lines, date_range, calendars), by="setting_id"
    )
    panel_rows = F.when(F.col("cutoffs").isNotNull(), F.coalesce("customers", F.lit(0)))
    return (
        create_small_table(
            lines.sparkSession,
            statuses,
            "setting_id bigint, status string, cutoffs bigint",
        )
        .join(rates, "setting_id", "left")
        .select(
            "setting_id",
            "status",
            "cutoffs",
            panel_rows.alias("panel_rows"),
            "churn_rate",
            "spend_rate",
        )
    )


def _labels_per_setting(
    lines: DataFrame, date_range: TradingSpan | None, calendars: dict[int, Calendar]
) -> DataFrame:
    """Compute labels for all calendars with one scan and one shuffle of the daily customer totals.

    A day is replicated for each cutoff where it falls in the prediction window or is the customer's last
    observed day. The task count scales with lines and calendars, so replicated rows do not spill to disk.
    """
    settings_sql = ", ".join(
        f"struct({setting_id}L AS setting_id, {len(calendar.cutoffs)} AS cutoffs, "
        + ", ".join(
            f"{getattr(calendar.windows, name)} AS {name}"
            for name in _WINDOW_LENGTH_COLUMNS
        )
        + ")"
        for setting_id, calendar in (calendars or {0: Calendar(Windows())}).items()
    )

    def get_cutoff_steps(start_offset: str, end_offset: str) -> Column:
        """Return the indices of cutoffs whose offset in days from the row's day is in ``(start_offset, end_offset]``."""
        start_step, end_step = (
            f"floor((day_offset + {offset}) / step_days)"
            for offset in (start_offset, end_offset)
        )
        return inclusive_range(
            f"greatest({start_step} + 1, 0)", f"least({end_step}, cutoffs - 1)"
        )

    prediction_steps = get_cutoff_steps("-gap_days - prediction_days", "-gap_days")
    last_observed_steps = get_cutoff_steps("0", "least(observation_days, days_to_next)")
    next_day = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    fan_out_factor = sum(
        calendar.copies(outcomes=True) for calendar in calendars.values()
    )
    return (
        repartition_by_customer(customer_days(lines), fan_out_factor)
        .withColumn("days_to_next", F.datediff(next_day, "day"))
        .selectExpr("*", f"inline(array({settings_sql}))")
        .selectExpr(
            "*",
            f"datediff(day, {date_sql(date_range and date_range.first)}) - observation_days AS day_offset",
        )
        .withColumn("step", F.explode(F.concat(prediction_steps, last_observed_steps)))
        .selectExpr("*", "step * step_days - day_offset AS age")
        .groupBy("customer_id", "setting_id", "step")
        .agg(F.max("age").alias("oldest"), *labels("age <= 0", "invoiced_lines"))
        .filter(F.col("oldest") > 0)
    )
