"""Queries on invoice lines and the export files they are delivered in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import exports, transactions
from holdfast.plans import ingest
from holdfast.sources.inbox import write_inbox
from holdfast.sources.tables import read_clean_lines, read_table
from holdfast.sources.warehouse import Warehouse


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid invoice lines with gross, return and net revenue and a cancellation flag."""
    return read_clean_lines(spark, data_dir)


def transaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the invoice history (row counts, distinct customers, date range) as a post-load sanity check."""
    return transactions.profile_transactions(
        read_table(spark, data_dir, "invoice_lines")
    )


def validate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's records by validation outcome, so errors can be reported to the sending branch."""
    return exports.outcome_counts(read_table(spark, data_dir, "invoice_exports"))


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived deliveries as files, ingest them, and return the stored fact table."""
    warehouse = Warehouse.scratch(spark)
    inbox_path = warehouse.path("inbox")
    write_inbox(read_table(spark, data_dir, "invoice_exports"), inbox_path)
    return ingest.ingest(inbox_path, warehouse.facts).select(
        *exports.RECORD_FIELDS, *transactions.DERIVED_COLUMNS
    )


def merge_export_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries into a fact table seeded with the invoice history and summarize it by source."""
    facts = Warehouse.scratch(spark).facts
    facts.replace_with_history(read_clean_lines(spark, data_dir))
    ingest.catch_up(read_table(spark, data_dir, "invoice_exports"), facts)
    return ingest.summarize_sources(facts)


def compact_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge initial and then re-sent outlet deliveries, compacting after each, and summarize by month and source."""
    facts = Warehouse.scratch(spark).facts
    facts.replace_with_history(read_clean_lines(spark, data_dir))
    for records in ingest.split_initial_and_resent_deliveries(
        read_table(spark, data_dir, "outlet_exports")
    ):
        ingest.merge_deliveries(records, facts)
        facts.compact()
    return ingest.summarize_sources(facts, by=(transactions.MONTH,)).drop(
        "gross_revenue", "return_revenue"
    )
