"""Clean invoice lines and compute the date range of the cleaned data."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import timestamp_sql
from holdfast.functions.money import NET_AMOUNT_SQL

DERIVED_COLUMNS = (
    "line_revenue",
    "gross_revenue",
    "return_revenue",
    "net_revenue",
    "is_cancelled",
)

# Partition column for stored invoice lines, and the partition value for null invoice dates.
MONTH, UNDATED = "invoice_month", "undated"

_VALID_LINE_CONDITION = (
    "customer_id IS NOT NULL AND unit_price > 0 AND quantity IS DISTINCT FROM 0"
)


@dataclass(frozen=True)
class TradingSpan:
    """Inclusive date range of the cleaned invoice lines."""

    first: date
    last: date


@dataclass(frozen=True)
class Extent:
    """Metadata for cleaned invoice lines: date range, latest load timestamp and table generation."""

    span: TradingSpan | None
    loaded_through: datetime | None
    generation: int = 0


def clean(lines: DataFrame) -> DataFrame:
    """Drop lines with a null customer, a null or non-positive price or zero quantity, and add revenue columns.

    Returns, duplicates and lines with a null quantity, date or invoice number are kept.
    """
    return with_revenue(lines.filter(_VALID_LINE_CONDITION))


def with_revenue(lines: DataFrame) -> DataFrame:
    """Add line, gross, return and net revenue columns, and flag cancellations."""
    amount_sql = f"double({NET_AMOUNT_SQL})"
    return lines.selectExpr(
        "*",
        f"{amount_sql} AS line_revenue",
        f"IF(quantity < 0, 0, {amount_sql}) AS gross_revenue",
        f"IF(quantity > 0, 0, -{amount_sql}) AS return_revenue",
        f"{amount_sql} AS net_revenue",
        "coalesce(invoice_no LIKE 'C%', false) AS is_cancelled",
    )


def with_invoice_day(lines: DataFrame) -> DataFrame:
    """Drop lines with a null ``invoice_date`` and add the calendar date as ``day``."""
    return lines.filter(F.col("invoice_date").isNotNull()).withColumn(
        "day", F.to_date("invoice_date")
    )


def invoice_month() -> Column:
    """Return the invoice month as yyyy-MM, or 'undated' if the date is null."""
    return F.expr(
        f"coalesce(substring_index(string(date(invoice_date)), '-', 2), '{UNDATED}')"
    )


def between(lines: DataFrame, start: date, end: date) -> DataFrame:
    """Filter lines to the date range ``[start, end)``, allowing predicate pushdown and partition pruning."""
    if MONTH in lines.columns:
        lines = lines.filter(
            F.col(MONTH).between(str(start)[:7], str(end - timedelta(1))[:7])
        )
    return lines.filter(
        f"invoice_date >= {timestamp_sql(start)} AND invoice_date < {timestamp_sql(end)}"
    )


def compute_extent(lines: DataFrame) -> Extent:
    """Compute the extent of cleaned lines in one scan. A stored fact table provides its extent without a scan."""
    day = F.to_date("invoice_date")
    min_date, max_date, loaded_through = lines.agg(
        F.min(day), F.max(day), F.max("loaded_at")
    ).first()
    return Extent(min_date and TradingSpan(min_date, max_date), loaded_through)


def get_transaction_date_range(lines: DataFrame) -> TradingSpan | None:
    """Return the date range of the cleaned lines, or None if no line has a date."""
    min_date, max_date = lines.agg(
        F.to_date(F.min("invoice_date")), F.to_date(F.max("invoice_date"))
    ).first()
    return TradingSpan(min_date, max_date) if min_date else None


def profile_transactions(raw_lines: DataFrame) -> DataFrame:
    """Return one row with raw and valid line counts, plus the customer count and time range of the valid lines."""
    is_valid = F.expr(_VALID_LINE_CONDITION)
    valid_invoice_date = F.when(is_valid, F.col("invoice_date"))
    return raw_lines.agg(
        F.count("*").alias("raw_lines"),
        F.count_if(is_valid).alias("clean_lines"),
        F.count_distinct(F.when(is_valid, F.col("customer_id"))).alias("customers"),
        F.min(valid_invoice_date).alias("first_invoice_date"),
        F.max(valid_invoice_date).alias("last_invoice_date"),
    )
