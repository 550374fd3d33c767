"""Numeric expressions with explicit handling of missing values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_sql(value: float) -> str:
    """Return SQL for a double without loss of precision. Infinite values are supported."""
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def finite_sql(column_name: str) -> str:
    """Return SQL that casts a column to double, yielding null for null, NaN, infinite or non-numeric values."""
    cast_sql = f"try_cast(`{column_name}` AS DOUBLE)"
    return f"IF(abs({cast_sql}) < {double_sql(float('inf'))}, {cast_sql}, NULL)"


def finite_or_null(column_name: str) -> Column:
    """Return :func:`finite_sql` as a Column."""
    return F.expr(finite_sql(column_name))


def finite_columns(column_names: Iterable[str]) -> list[Column]:
    """Apply :func:`finite_or_null` to each column, preserving its name."""
    return alias_expressions({name: finite_sql(name) for name in column_names})


def alias_expressions(expressions: dict[str, str]) -> list[Column]:
    """Convert SQL expressions to columns, each aliased to its key."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-margin))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def double_array_literal(values: Iterable[float]) -> Column:
    """Build a constant, non-empty array of doubles that adds one literal to the query plan regardless of length."""
    return F.split(F.lit(",".join(repr(float(value)) for value in values)), ",").cast(
        "array<double>"
    )
