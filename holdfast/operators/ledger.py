"""Aggregate invoice lines to a daily grain to limit data skew by customer.

A single account can hold a third of all lines, so data is partitioned by customer only after
pre-aggregation has bounded each customer's row count by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.money import GROSS_AMOUNT_SQL, NET_AMOUNT_SQL
from holdfast.functions.numbers import alias_expressions
from holdfast.operators.skew import salt
from holdfast.operators.transactions import with_invoice_day
from holdfast.runtime import spread, estimate_task_count

# A default-sized task can handle each of its daily rows fanning out to this many cutoffs.
_COPIES_PER_TASK = 10


def repartition_by_customer(daily_df: DataFrame, fan_out_factor: int = 1) -> DataFrame:
    """Repartition daily rows by customer, sizing partitions to aggregate ``fan_out_factor`` copies of each row.

    Spark sizes tasks by their input and ignores downstream fan-out. Sorting within partitions keeps
    the subsequent aggregation within the CPU cache.
    """
    num_partitions = estimate_task_count(
        daily_df, growth=max(1, fan_out_factor / _COPIES_PER_TASK)
    )
    return spread(daily_df, num_partitions, "customer_id").sortWithinPartitions(
        "customer_id"
    )


def customer_days(lines: DataFrame) -> DataFrame:
    """Aggregate ``lines``, ``invoiced_lines`` (those with an invoice number) and ``net`` by customer and day."""
    aggregations = {
        "lines": "count(*)",
        "invoiced_lines": "count(invoice_no)",
        "net": f"sum({NET_AMOUNT_SQL})",
    }
    return (
        with_invoice_day(lines)
        .groupBy("customer_id", "day")
        .agg(*alias_expressions(aggregations))
    )


def invoice_days(lines: DataFrame) -> DataFrame:
    """Aggregate by customer, invoice and day, adding each invoice's ``previous_day`` and ``next_day``.

    These columns let distinct counts be computed as sums: within a period, an invoice is counted only
    on the day whose previous day falls outside it. Salting distributes a large customer's invoices across all tasks.
    """
    aggregations = {
        "lines": "count(*)",
        "valued_lines": "count(quantity)",
        "net": f"sum({NET_AMOUNT_SQL})",
        "gross": f"sum({GROSS_AMOUNT_SQL})",
        "first_time": "min(invoice_date)",
        "last_time": "max(invoice_date)",
    }
    invoice_window = Window.partitionBy("customer_id", "salt", "invoice_no").orderBy(
        "day"
    )
    daily_df = (
        with_invoice_day(lines)
        .groupBy("customer_id", "invoice_no", "day")
        .agg(*alias_expressions(aggregations))
        .withColumn("salt", salt(lines.sparkSession, "invoice_no"))
    )
    adjacent_days = {
        "previous_day": F.lag("day").over(invoice_window),
        "next_day": F.lead("day").over(invoice_window),
    }
    return spread(
        daily_df, estimate_task_count(lines), "customer_id", "salt"
    ).withColumns(adjacent_days)


def customer_ledger(lines: DataFrame, fan_out_factor: int = 1) -> DataFrame:
    """Aggregate :func:`invoice_days` across invoices and apply :func:`repartition_by_customer`.

    ``invoices`` counts numbered invoices. ``baskets`` also counts a customer's unnumbered lines as one
    basket. Each customer has at most one row per day and previous day, regardless of the number of salt buckets.
    """
    aggregations = {
        "invoices": "count(invoice_no)",
        "baskets": "count(*)",
        **{name: f"sum({name})" for name in ("lines", "valued_lines", "net", "gross")},
        "first_time": "min(first_time)",
        "last_time": "max(last_time)",
    }
    return repartition_by_customer(
        invoice_days(lines)
        .groupBy("customer_id", "day", "previous_day")
        .agg(*alias_expressions(aggregations)),
        fan_out_factor,
    )
