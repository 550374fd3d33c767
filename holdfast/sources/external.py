"""Read invoice lines from external systems with different column names, date formats and precision."""

from __future__ import annotations

import csv
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import utc_now
from holdfast.functions.money import HIGH_PRECISION_TYPES
from holdfast.functions.records import unquote_field, evaluate_once, raw_fields
from holdfast.operators.exports import RECORD_FIELDS
from holdfast.sources.csv_files import read_records

_OPTIONAL_COLUMNS = ("stock_code", "description", "country", "loaded_at")

# Relative tolerance for numeric casts, to allow for binary floating-point error.
_FLOAT_TOLERANCE = 1e-13


def read_lines(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    column_mapping: Mapping[str, str] | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Read invoice lines from Parquet, ORC, JSON or RFC 4180 CSV with a header and apply :func:`conform_to_schema`."""
    raw_df = (
        _read_csv(spark, path)
        if file_format == "csv"
        else spark.read.format(file_format).load(path)
    )
    return conform_to_schema(raw_df, column_mapping, date_format)


def conform_to_schema(
    df: DataFrame,
    column_mapping: Mapping[str, str] | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Rename and cast columns to the invoice_lines schema. An invalid or lossy cast raises an error.

    Column matching ignores case and underscores, so ``CustomerID`` matches ``customer_id``. For other
    differences, ``column_mapping`` maps target names to source names. Extra columns pass through. Dates are
    parsed as ISO unless ``date_format`` gives a Spark pattern such as ``M/d/yyyy H:mm``. Quantities and prices
    that do not already have the target types are cast to decimals with scale 4 and 6, respectively.
    """
    column_lookup = {_letters(column): column for column in df.columns}
    target_types = RECORD_FIELDS | {"loaded_at": "timestamp_ntz"}
    source_cols = {
        name: column_lookup.get(_letters((column_mapping or {}).get(name, name)))
        for name in target_types
    }
    required_cols = [
        name
        for name in target_types
        if name not in _OPTIONAL_COLUMNS or name in (column_mapping or {})
    ]
    missing_cols = [name for name in required_cols if source_cols[name] is None]
    if missing_cols:
        raise ValueError(f"missing invoice line columns: {', '.join(missing_cols)}")
    columns = []
    for name, source_col in source_cols.items():
        if source_col is None:
            value = (utc_now() if name == "loaded_at" else F.lit(None)).cast(
                target_types[name]
            )
        elif target_types[name] in ("string", dict(df.dtypes)[source_col]):
            value = F.col(f"`{source_col}`").cast(target_types[name])
        else:
            column_format = date_format if name == "invoice_date" else None
            value = _cast_strict(
                source_col,
                HIGH_PRECISION_TYPES.get(name, target_types[name]),
                column_format,
            )
        columns.append(value.alias(name))
    return df.select(
        *columns,
        *(f"`{column}`" for column in df.columns if column not in source_cols.values()),
    )


def _cast_strict(source_col: str, target_type: str, date_format: str | None) -> Column:
    text = F.col(f"`{source_col}`").cast("string")
    if target_type == "timestamp_ntz":
        value = (
            F.to_timestamp_ntz(text, F.lit(date_format))
            if date_format
            else text.try_cast(target_type)
        )
        is_lossless = value.isNotNull()
    else:
        # Integers often arrive formatted as floats, such as 17850.0.
        source_value = text.try_cast("decimal(38,18)")
        value = source_value.try_cast(target_type)
        tolerance = 0 if target_type == "bigint" else _FLOAT_TOLERANCE
        is_lossless = F.abs(
            source_value - value.cast("decimal(38,18)")
        ) <= tolerance * F.abs(source_value)
    error_expr = F.raise_error(
        F.concat(
            F.lit(f"{source_col} cannot be read as {target_type} without loss: "), text
        )
    )
    return F.when(text.isNull() | is_lossless, value).otherwise(error_expr)


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV fields verbatim as strings, with empty fields as null. All files must have the same header."""
    header = spark.read.text(path).filter("value != ''").first()
    if header is None:
        raise ValueError(f"{path} holds no CSV header")
    [columns] = csv.reader(header)
    records = read_records(spark, path, len(columns)).filter(
        ~F.col("record_text").isin("", header.value)
    )
    error_expr = (
        f"raise_error('not a CSV record of {len(columns)} fields: ' || record_text)"
    )
    parsed = records.selectExpr(
        evaluate_once(
            f"coalesce({raw_fields('record_text', len(columns))}, {error_expr})",
            "fields",
        )
    )
    return parsed.select(
        *(
            F.expr(unquote_field(f"fields[{i}]")).alias(name)
            for i, name in enumerate(columns)
        )
    )


def _letters(name: str) -> str:
    return "".join(filter(str.isalnum, name)).lower()
