"""Test that task count, not task size, grows with the input. Task size is scaled down to suit small synthetic tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from holdfast import runtime
from holdfast.operators.sizing import window_sensitivity
from holdfast.operators.transactions import clean
from holdfast.sources import fact_table
from holdfast.sources.tables import SCHEMAS
from tests.support import assert_rows, collect_rows


@pytest.fixture(scope="module")
def lines(spark, tmp_path_factory):
    """Return synthetic invoice lines for 499 customers, unsorted by time. Every tenth line is loaded a day later."""
    path = str(tmp_path_factory.mktemp("lines") / "invoice_lines.parquet")
    spark.range(20_000, numPartitions=1).selectExpr(
        "string(id) AS invoice_no",
        "1 + id % 7 AS quantity",
        "TIMESTAMP_NTZ '2023-01-01' + make_dt_interval(int(id * 37 % 330), 0, int(id % 600)) AS invoice_date",
        "CAST(2.5 AS DECIMAL(10,2)) AS unit_price",
        "id % 499 AS customer_id",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(id % 10 = 1)) AS loaded_at",
    ).write.option("parquet.block.size", 16 << 10).parquet(path)
    return clean(spark.read.schema(SCHEMAS["invoice_lines"]).parquet(path))


@pytest.fixture
def shrink_tasks(monkeypatch):
    return lambda task_bytes=16 << 10: monkeypatch.setattr(
        runtime, "_TASK_BYTES", task_bytes, raising=False
    )


def count_write_tasks(directory, pattern):
    return len(
        {
            path.name.split("-")[1]
            for path in Path(directory).glob(f"{pattern}/*.parquet")
        }
    )


def test_task_count_scales_with_window_settings(spark, lines, shrink_tasks):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    settings = runtime.create_small_table(
        spark, [(i, 90, 7, 30 + i, 14) for i in range(4)], SCHEMAS["window_settings"]
    )
    expected = sorted(collect_rows(window_sensitivity(lines, settings)))
    shrink_tasks()

    def measure_max_stage_tasks(num_settings):
        sc.setLocalProperty("spark.jobGroup.id", f"{num_settings} settings")
        assert_rows(
            window_sensitivity(lines, settings.where(f"setting_id < {num_settings}")),
            expected[:num_settings],
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        jobs = map(
            tracker.getJobInfo, tracker.getJobIdsForGroup(f"{num_settings} settings")
        )
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        return max(stage.numTasks for stage in stages if stage)

    assert measure_max_stage_tasks(4) / 3 >= measure_max_stage_tasks(1) > 8


def test_large_history_is_partitioned_by_month_across_multiple_tasks(
    lines, warehouse, shrink_tasks
):
    shrink_tasks()
    warehouse.facts.replace_with_history(lines)
    assert_rows(warehouse.facts.read().select(lines.columns), collect_rows(lines))
    assert count_write_tasks(warehouse.facts.path, "lines/*/*") > 4


def test_compaction_sorts_each_month_in_chunks_without_shuffle(
    lines, warehouse, monkeypatch
):
    facts = warehouse.facts
    facts.replace_with_history(lines.where("month(invoice_date) <= 2"))
    expected = collect_rows(facts.read())
    monkeypatch.setattr(fact_table, "_SORT_BYTES", 8 << 10, raising=False)
    monkeypatch.setattr(
        type(lines),
        "repartitionByRange",
        lambda *_: pytest.fail("the lines were shuffled"),
    )
    facts.compact()
    assert_rows(facts.read(), expected)
    timestamps_per_file = [
        pq.ParquetFile(path).read()["invoice_date"]
        for path in Path(facts.path).glob("lines/*/*/*.parquet")
    ]
    assert [
        timestamps.to_pandas().is_monotonic_increasing
        for timestamps in timestamps_per_file
    ] == [True, True]
