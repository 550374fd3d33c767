"""Customer purchase metrics over time: trailing activity, cadence, cohort retention and time to repurchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.columns import TRAILING_DAYS
from holdfast.functions.money import amount_to_double, net_amount
from holdfast.functions.numbers import total
from holdfast.operators.ledger import customer_days, invoice_days
from holdfast.operators.ranking import with_position
from holdfast.operators.transactions import with_invoice_day


def trailing_activity(lines: DataFrame) -> DataFrame:
    """Compute rolling invoice counts, line counts and net revenue for each customer and active day.

    Each metric is the cumulative total that has entered the window minus the total that has left it.
    A multi-day invoice enters on the first and leaves after the last of its days that share a window.
    """
    aggregations = {"lines": F.sum("lines"), "net": total("net")}
    for window_days in TRAILING_DAYS:
        for direction, adjacent_day in (
            ("entering", "previous_day"),
            ("leaving", "next_day"),
        ):
            is_boundary = F.col(adjacent_day).isNull() | (
                F.abs(F.datediff("day", adjacent_day)) >= window_days
            )
            aggregations[f"{direction}_{window_days}"] = F.count(
                F.when(is_boundary, F.col("invoice_no"))
            )
    daily_totals = (
        invoice_days(lines)
        .groupBy("customer_id", "day")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .withColumn("day_number", F.unix_date("day"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day_number")

    def rolling_sum(window_days: int, entry_col: str, exit_col: str) -> Column:
        entered = F.sum(entry_col).over(
            customer_window.rangeBetween(Window.unboundedPreceding, 0)
        )
        exited = F.sum(exit_col).over(
            customer_window.rangeBetween(Window.unboundedPreceding, -window_days)
        )
        return entered - F.coalesce(exited, F.lit(0))

    return daily_totals.select(
        "customer_id",
        F.col("day").alias("activity_date"),
        *(
            rolling_sum(n, f"entering_{n}", f"leaving_{n}").alias(f"invoice_count_{n}d")
            for n in TRAILING_DAYS
        ),
        *(
            rolling_sum(n, "lines", "lines").alias(f"txn_count_{n}d")
            for n in TRAILING_DAYS
        ),
        *(
            amount_to_double(rolling_sum(n, "net", "net")).alias(f"net_revenue_{n}d")
            for n in TRAILING_DAYS
        ),
    )


def purchase_cadence(lines: DataFrame, block_rows: int = 100_000) -> DataFrame:
    """Number each customer's invoices and compute the days since the previous one and the running mean gap.

    Invoices are sorted globally and split into blocks, which bounds the window partition size. For
    customers who span blocks, the state carried over from earlier blocks is joined in.
    """
    invoices = (
        with_invoice_day(lines)
        .groupBy("customer_id", "invoice_no")
        .agg(F.min("day").alias("invoice_day"), F.count("*").alias("line_count"))
    )
    sort_order = [
        F.asc("customer_id"),
        F.asc("invoice_day"),
        F.asc_nulls_first("invoice_no"),
    ]
    ranked_df = with_position(invoices, sort_order).withColumn(
        "block", F.expr(f"position div {block_rows}")
    )
    block_window = Window.partitionBy("customer_id", "block").orderBy("position")
    prior_invoice_count = F.col("position") - F.coalesce(
        "first_position", F.first("position").over(block_window)
    )
    first_day = F.coalesce("first_day", F.first("invoice_day").over(block_window))
    previous_day = F.coalesce(F.lag("invoice_day").over(block_window), "previous_day")
    return ranked_df.join(
        _block_boundary_state(ranked_df), ["customer_id", "block"], "left"
    ).select(
        "customer_id",
        (prior_invoice_count + 1).alias("invoice_seq"),
        "invoice_no",
        "invoice_day",
        "line_count",
        F.datediff("invoice_day", previous_day)
        .cast("long")
        .alias("days_since_previous"),
        F.try_divide(F.datediff("invoice_day", first_day), prior_invoice_count).alias(
            "avg_days_between_invoices"
        ),
    )


def _block_boundary_state(ranked_df: DataFrame) -> DataFrame:
    """For each block, return the previous block's last customer with their first position, first day and latest day."""
    customer_window = Window.partitionBy("customer_id").orderBy("block")
    # The maximum struct is the last customer's first invoice in the block.
    first_invoice = F.max(
        F.struct(
            "customer_id", (-F.col("position")).alias("negated_position"), "invoice_day"
        )
    )
    return (
        ranked_df.groupBy("block")
        .agg(
            first_invoice.alias("opening"),
            F.max_by("invoice_day", "position").alias("previous_day"),
        )
        .select("block", "previous_day", "opening.*")
        .select(
            "customer_id",
            (F.col("block") + 1).alias("block"),
            (-F.first("negated_position").over(customer_window)).alias(
                "first_position"
            ),
            F.first("invoice_day").over(customer_window).alias("first_day"),
            "previous_day",
        )
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute retention and revenue for each monthly cohort and every month since acquisition."""
    cohort_activity = (
        with_invoice_day(lines)
        .groupBy("customer_id", F.trunc("day", "month").alias("month"))
        .agg(total(net_amount()).alias("net"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active"), F.sum("net").alias("net"))
    )
    # At most one row per (cohort_month, month) remains, so an unpartitioned window is safe.
    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    end_month = F.add_months(F.max("month").over(Window.partitionBy()), 1)

    def cohort_age(month_col: str) -> Column:
        return F.months_between(month_col, "cohort_month").cast("int")

    def zero_if_inactive(col_name: str) -> Column:
        return F.when(
            F.col("months_since") == cohort_age("month"), F.col(col_name)
        ).otherwise(0)

    return (
        cohort_activity.withColumn("end", end_month)
        .withColumns(
            {
                "cohort_size": F.first("active").over(cohort_window),
                "net_so_far": F.sum("net").over(cohort_window),
                "next_month": F.coalesce(F.lead("month").over(cohort_window), "end"),
            }
        )
        .withColumn(
            "months_since",
            F.explode(F.sequence(cohort_age("month"), cohort_age("next_month") - 1)),
        )
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            zero_if_inactive("active").alias("active_customers"),
            (zero_if_inactive("active") / F.col("cohort_size")).alias("retention"),
            amount_to_double(zero_if_inactive("net")).alias("net_revenue"),
            (amount_to_double("net_so_far") / F.col("cohort_size")).alias(
                "cumulative_value"
            ),
        )
    )


def repurchase_curve(lines: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for the days between a customer's consecutive active days.

    Intervals still open on the last day of the history are right-censored at that day.
    """
    next_day = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    interval_counts = (
        customer_days(lines)
        .withColumn("ended_after", F.datediff(next_day, "day"))
        .groupBy(
            "ended_after",
            F.when(F.col("ended_after").isNull(), F.col("day")).alias("open_since"),
        )
        .agg(F.count("*").alias("spells"), F.count("ended_after").alias("comebacks"))
    )
    # At most two rows per day of history remain, so unpartitioned windows are safe.
    last_day = F.max("open_since").over(Window.partitionBy())
    conditional_survival = 1 - F.col("comebacks") / F.col("at_risk")
    return (
        interval_counts.withColumn(
            "gap_days",
            F.coalesce("ended_after", F.datediff(last_day, "open_since")).cast("long"),
        )
        .groupBy("gap_days")
        .agg(F.sum("spells").alias("spells"), F.sum("comebacks").alias("comebacks"))
        .withColumn("at_risk", F.sum("spells").over(Window.orderBy(F.desc("gap_days"))))
        .filter(F.col("comebacks") > 0)
        .withColumn(
            "still_away",
            F.product(conditional_survival).over(Window.orderBy("gap_days")),
        )
        .select("gap_days", "at_risk", "comebacks", "still_away")
    )
