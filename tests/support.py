"""Helpers for building small test inputs and comparing results."""

import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from holdfast.functions.scores import expected_values
from holdfast.runtime import materialize, create_small_table
from holdfast.settings import Boosting, Settings
from holdfast.sources.tables import SCHEMAS

# Small models for testing job outputs and reports. Model quality is tested with the default settings.
FEW_TREES_SETTINGS = Settings(
    churn_boosting=Boosting(trees=4), revenue_boosting=Boosting(trees=4)
)


def collect_rows(df):
    """Collect the DataFrame's rows as tuples."""
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def run_sql(sql, data_dir):
    """Run a DuckDB query on the Parquet tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _values_match(actual, expected):
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(df, expected):
    """Assert that the DataFrame matches the expected rows in any order, with a 1e-9 tolerance for doubles."""
    exact_indices = [
        i for i, (_, dtype) in enumerate(df.dtypes) if "double" not in dtype
    ]

    def get_sort_key(row):
        return [repr(row[i]) for i in exact_indices]

    actual = collect_rows(df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=get_sort_key), sorted(expected, key=get_sort_key)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(df, sql, data_dir):
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_rows(df, expected)


def make_invoice_lines(spark, rows, loaded_at="2012-01-01"):
    """Build raw invoice lines from (invoice_no, customer_id, timestamp, quantity, price) tuples."""
    load_time = datetime.fromisoformat(loaded_at)
    lines = []
    for invoice_no, customer_id, timestamp, quantity, price in rows:
        invoice_date = timestamp and datetime.fromisoformat(timestamp)
        lines.append(
            (
                invoice_no,
                None,
                None,
                quantity,
                invoice_date,
                Decimal(str(price)),
                customer_id,
                None,
                load_time,
            )
        )
    return create_small_table(spark, lines, SCHEMAS["invoice_lines"])


def make_delivery(spark, file_name, day, record_texts):
    """Build the export records for a file delivered on the given day of June 2022."""
    rows = [
        (100 * day + i, file_name, datetime(2022, 6, day), text)
        for i, text in enumerate(record_texts)
    ]
    return create_small_table(spark, rows, SCHEMAS["invoice_exports"])


def make_scores(spark, rows, cutoff=date(2024, 1, 1)):
    """Build scores for one cutoff from (customer_id, churn_prob, spend_prob, pred_revenue_if_spend) tuples."""
    schema = "cutoff_date date, customer_id bigint, churn_prob double, spend_prob double, pred_revenue_if_spend double"
    return create_small_table(
        spark, [(cutoff, *row) for row in rows], schema
    ).withColumns(expected_values())


def get_file_mtimes(directory):
    """Return the modification time of every file under the directory, for detecting rewrites."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def with_failing_column(df, column):
    """Return the DataFrame with `column` set to raise the error 'broken', but only when a job reads that column."""
    failing_expr = F.when(
        F.xxhash64(column) != 0, F.raise_error(F.lit("broken"))
    ).otherwise(F.col(column))
    return materialize(df).withColumn(column, failing_expr)
