"""Monetary arithmetic on invoice lines.

Amounts are multiplied and summed as decimals, and cast to double only in results. Sums are therefore
exact and order-independent, and a return offsets its purchase to exactly zero. The precision allows
28 digits of whole euros, even with fractional quantities and sub-cent prices.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.numbers import alias_expressions

# The highest-precision quantity and price types whose product fits Spark's 38-digit decimal limit.
HIGH_PRECISION_TYPES = {"quantity": "decimal(23,4)", "unit_price": "decimal(14,6)"}

# Signed net, gross and return amounts of a cleaned invoice line. All are null if the quantity is null.
NET_AMOUNT_SQL = "quantity * unit_price"
GROSS_AMOUNT_SQL = f"IF(quantity < 0, 0, {NET_AMOUNT_SQL})"
RETURN_AMOUNT_SQL = f"IF(quantity > 0, 0, -({NET_AMOUNT_SQL}))"


def net_amount() -> Column:
    """Return an invoice line's signed amount, or null if its quantity is null."""
    return F.expr(NET_AMOUNT_SQL)


def amount_to_double(amount: Column | str) -> Column:
    """Cast a decimal amount to the nearest double."""
    return (F.col(amount) if isinstance(amount, str) else amount).cast("double")


def amount_to_decimal(column_name: str) -> Column:
    """Cast a stored double back to decimal so amounts can be summed without rounding errors."""
    return F.col(column_name).cast("decimal(38,10)")


def revenue_totals(unknown: str = "0") -> list[Column]:
    """Return gross, return and net revenue sums, defaulting to the SQL in ``unknown`` if all quantities are null."""
    amounts = {
        "gross_revenue": GROSS_AMOUNT_SQL,
        "return_revenue": RETURN_AMOUNT_SQL,
        "net_revenue": NET_AMOUNT_SQL,
    }
    return alias_expressions(
        {
            name: f"double(coalesce(sum({amount}), {unknown}))"
            for name, amount in amounts.items()
        }
    )
