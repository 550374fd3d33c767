"""Tests for fact table compaction and metadata."""

from datetime import date
from pathlib import Path

import pytest

from holdfast import Windows
from holdfast.operators.activity import cohort_retention, trailing_activity
from holdfast.operators.transactions import clean
from holdfast.plans.ingest import merge_deliveries, summarize_sources
from holdfast.sources import files
from holdfast.sources.commits import CommitLog
from holdfast.sources.tables import read_clean_lines
from holdfast.streaming.activity import daily_revenue
from tests.support import (
    assert_rows,
    make_delivery,
    make_invoice_lines,
    collect_rows,
    get_file_mtimes,
)

MONTHLY_WINDOWS = Windows(observation_days=30, gap_days=0, prediction_days=30)


def make_sale_record(month, customer_id):
    return f"3,,,1,2011-{month:02}-15 10:00:00,2,{customer_id},"


def list_data_files(facts, month):
    return sorted(Path(facts.path).glob(f"lines/*/invoice_month={month}/*.parquet"))


@pytest.fixture
def facts(spark, warehouse):
    """Return a fact table with January and June history plus one delivery with sales through September."""
    history_rows = [
        ("1", 1, "2011-01-01", 1, 5),
        ("2", 1, "2011-06-01", 1, 5),
        ("3", 1, None, 1, 5),
    ]
    warehouse.facts.replace_with_history(clean(make_invoice_lines(spark, history_rows)))
    merge_deliveries(
        make_delivery(
            spark,
            "a.csv",
            1,
            [
                make_sale_record(1, 2),
                make_sale_record(2, 3),
                make_sale_record(9, 4),
                "cut",
            ],
        ),
        warehouse.facts,
    )
    return warehouse.facts


def test_compaction_is_atomic_and_retains_obsolete_dirs_from_other_runs(
    facts, monkeypatch
):
    def fail_commit(log, state):
        raise OSError("storage went away")

    rows_before = collect_rows(facts.read())
    mtimes_before = get_file_mtimes(facts.path)
    monkeypatch.setattr(files, "_own_folders", set())
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CommitLog, "commit", fail_commit)
        facts.compact()
    assert_rows(facts.read(), rows_before)
    facts.compact()
    assert_rows(facts.read(), rows_before)
    assert (
        mtimes_before.items() <= get_file_mtimes(facts.path).items()
        and len(facts.obsolete()) == 3
    )


def test_compaction_splits_partition_by_target_file_size(spark, warehouse, sample_dir):
    march_df = read_clean_lines(spark, sample_dir).filter(
        "string(invoice_date) LIKE '2024-03%'"
    )
    warehouse.facts.replace_with_history(march_df)
    warehouse.facts.compact(
        sum(path.stat().st_size for path in list_data_files(warehouse.facts, "2024-03"))
        // 3
        + 10
    )
    assert len(list_data_files(warehouse.facts, "2024-03")) == 3
