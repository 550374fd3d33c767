"""Validation and parsing of CSV records delivered by branches.

Each record has ``file_name``, ``delivered_at`` and ``record_text`` columns. The first two identify
a delivery, and a later delivery of a file supersedes earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.records import (
    unquote_field,
    matches,
    evaluate_once,
    raw_fields,
    starts_with_field,
)

DELIVERY_KEY = ("file_name", "delivered_at")

# Record schema: field names and types, in CSV column order.
RECORD_FIELDS = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_date": "timestamp_ntz",
    "unit_price": "decimal(10,2)",
    "customer_id": "bigint",
    "country": "string",
}

# Required pattern and failure outcome for each typed field, in validation order.
_FORMATS = {
    "quantity": (r"-?[0-9]{1,9}", "bad_quantity"),
    "invoice_date": (
        r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
        "bad_date",
    ),
    "unit_price": (r"-?[0-9]{1,8}(\.[0-9]{1,2})?", "bad_price"),
    "customer_id": (r"[0-9]{1,18}(\.0)?", "bad_customer"),
}

MALFORMED_OUTCOMES = ("bad_shape", *(outcome for _, outcome in _FORMATS.values()))

# Spreadsheets export the ID 120 as 120.0, and Spark accepts year 0, which is not a valid calendar year.
_PRE_CAST_EXPRESSIONS = {
    "customer_id": "substring_index(_customer_id, '.', 1)",
    "invoice_date": "IF(_invoice_date LIKE '0000%', NULL, _invoice_date)",
}


def _outcome_sql() -> str:
    format_checks = " ".join(
        f"WHEN _{name} IS NOT NULL AND ({name} IS NULL OR NOT {matches(f'_{name}', pattern)}) THEN '{outcome}'"
        for name, (pattern, outcome) in _FORMATS.items()
    )
    return f"""
        CASE WHEN coalesce(record_text, '') = '' THEN 'blank'
             WHEN {starts_with_field("record_text", "invoice_no")} THEN 'header'
             WHEN _fields IS NULL THEN 'bad_shape'
             {format_checks}
             WHEN customer_id IS NULL THEN 'no_customer'
             WHEN quantity = 0 THEN 'zero_quantity'
             WHEN coalesce(unit_price, 0) <= 0 THEN 'no_price'
             ELSE 'kept' END
    """


def parse(records: DataFrame) -> DataFrame:
    """Add the eight typed fields and an ``outcome`` column containing 'kept' or the rejection reason."""
    unquote_exprs = (
        f"{unquote_field(f'_fields[{i}]')} AS _{name}"
        for i, name in enumerate(RECORD_FIELDS)
    )
    cast_exprs = (
        f"try_cast({_PRE_CAST_EXPRESSIONS.get(name, f'_{name}')} AS {dtype}) AS {name}"
        for name, dtype in RECORD_FIELDS.items()
    )
    return (
        records.selectExpr(
            "*", evaluate_once(raw_fields("record_text", len(RECORD_FIELDS)), "_fields")
        )
        .selectExpr("*", *unquote_exprs)
        .selectExpr("*", *cast_exprs)
        .selectExpr(
            *records.columns, *RECORD_FIELDS, evaluate_once(_outcome_sql(), "outcome")
        )
    )


def latest_deliveries(records: DataFrame) -> DataFrame:
    """Return the latest delivery timestamp for each file."""
    return records.groupBy("file_name").agg(F.max("delivered_at").alias("delivered_at"))


def outcome_counts(records: DataFrame) -> DataFrame:
    """Count records by delivery and outcome, including the first record ID for inspection."""
    return (
        parse(records)
        .groupBy("file_name", "delivered_at", "outcome")
        .agg(F.count("*").alias("records"), F.min("record_id").alias("first_record_id"))
    )
