"""Jobs that ingest delivered invoice files into the fact table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import timestamp_sql
from holdfast.functions.money import revenue_totals
from holdfast.operators.exports import DELIVERY_KEY, latest_deliveries
from holdfast.operators.skew import KeySet
from holdfast.operators.transactions import clean
from holdfast.sources.external import read_lines
from holdfast.sources.fact_table import FactTable
from holdfast.sources.inbox import list_inbox, read_inbox


def ingest(inbox: str, facts: FactTable) -> DataFrame:
    """Overwrite the fact table with the cleaned lines of each file's latest delivery, and return them.

    Malformed records are quarantined.
    """
    latest_keys = KeySet(latest_deliveries(list_inbox(facts.spark, inbox)))
    facts.replace_with_records(
        latest_keys.keep(read_inbox(facts.spark, inbox)), latest_keys.keys
    )
    return facts.read()


def import_lines(
    path: str,
    facts: FactTable,
    file_format: str = "parquet",
    column_mapping: Mapping[str, str] | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Overwrite the fact table with cleaned lines from an external system's files, and return them.

    Values are not rounded. A missing column or unparseable value fails the job and leaves the table unchanged.
    """
    facts.replace_with_history(
        clean(read_lines(facts.spark, path, file_format, column_mapping, date_format))
    )
    return facts.read()


def merge_inbox(inbox: str, facts: FactTable) -> None:
    """Run :func:`merge_deliveries` on the inbox. An empty file deletes the lines from its earlier deliveries."""
    merge_deliveries(
        read_inbox(facts.spark, inbox), facts, list_inbox(facts.spark, inbox)
    )


def merge_deliveries(
    records: DataFrame, facts: FactTable, deliveries: DataFrame | None = None
) -> None:
    """Upsert complete deliveries by file name. Only a strictly newer delivery replaces a file's stored lines."""
    stored_deliveries = facts.deliveries().withColumnRenamed(
        "delivered_at", "stored_at"
    )
    upsert_keys = KeySet(
        (records if deliveries is None else deliveries)
        .select(*DELIVERY_KEY)
        .unionByName(stored_deliveries, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.max("delivered_at").alias("delivered_at"),
            F.max("stored_at").alias("stored_at"),
        )
        .filter("stored_at IS NULL OR delivered_at > stored_at")
        .select(*DELIVERY_KEY)
    )
    if upsert_keys.count:
        facts.add_records(upsert_keys.keep(records), upsert_keys.keys)


def catch_up(records: DataFrame, facts: FactTable, batches: int = 3) -> None:
    """Merge a backlog in roughly equal batches, oldest first, so an interruption loses at most one batch of work."""
    quantiles = [(batch + 1) / batches for batch in range(batches)]
    batch_ends = records.agg(F.percentile_approx("delivered_at", quantiles)).first()[0]
    for batch_end in dict.fromkeys(batch_ends or []):
        in_batch = F.expr(f"delivered_at <= {timestamp_sql(batch_end)}")
        merge_deliveries(records.filter(in_batch), facts)
        records = records.filter(~in_batch)


def split_initial_and_resent_deliveries(
    records: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Split records into those from each file's first delivery and those from later redeliveries."""
    initial_keys = KeySet(
        records.groupBy("file_name").agg(F.min("delivered_at").alias("delivered_at"))
    )
    return initial_keys.keep(records), initial_keys.drop(records)


def summarize_sources(facts: FactTable, by: tuple[str, ...] = ()) -> DataFrame:
    """Aggregate line count, distinct customers, time range and revenue per source and any ``by`` columns."""
    return (
        facts.read()
        .groupBy(*by, "source")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("customer_id").alias("customers"),
            F.min("invoice_date").alias("first_invoice_date"),
            F.max("invoice_date").alias("last_invoice_date"),
            *revenue_totals(unknown="NULL"),
        )
    )
