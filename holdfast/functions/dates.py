"""Date and time literals that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_sql(day: date | None) -> str:
    """Return a SQL DATE literal, or a typed null for ``None``."""
    return f"DATE '{day}'" if day else "CAST(NULL AS DATE)"


def timestamp_sql(timestamp: datetime | date | str | None) -> str:
    """Return a SQL TIMESTAMP_NTZ literal, or a typed null for ``None``. A date is treated as midnight."""
    return (
        f"TIMESTAMP_NTZ '{timestamp}'" if timestamp else "CAST(NULL AS TIMESTAMP_NTZ)"
    )


def utc_now() -> Column:
    """Return the current UTC time as a literal, captured when this function is called."""
    return F.expr(timestamp_sql(datetime.now(UTC).replace(tzinfo=None)))


def loaded_after(timestamp: datetime | None) -> Column:
    """Return the predicate ``loaded_at > timestamp``, or true if ``timestamp`` is ``None``."""
    return F.expr(f"loaded_at > {timestamp_sql(timestamp)}" if timestamp else "true")


def at_cutoffs(cutoffs: Iterable[date]) -> Column:
    """Return a predicate that checks whether ``cutoff_date`` is one of the given dates."""
    date_literals = ", ".join(map(date_sql, sorted(cutoffs)))
    return F.expr(f"cutoff_date IN ({date_literals})" if date_literals else "false")
