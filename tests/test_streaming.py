import os
from dataclasses import replace
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from holdfast import Campaign
from holdfast.operators.exports import MALFORMED_OUTCOMES, parse
from holdfast.queries import streams_sql
from holdfast.queries.campaigns import select_targets
from holdfast.queries.streams import stream_score_snapshots
from holdfast.runtime import create_small_table
from holdfast.sources.model_registry import ModelRegistry
from holdfast.sources.tables import read_snapshots, read_table
from holdfast.sources.upsert_table import UpsertTable
from holdfast.streaming import activity, alerts, running, targets
from holdfast.streaming.ingest import ingest_records
from holdfast.streaming.running import replay, read_file_stream
from tests.odd_tables import START, write_rows
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_invoice_lines,
    collect_rows,
)


@pytest.fixture
def shuffled(spark, odd_dir, tmp_path):
    """Return a function that streams an edge-case table with its rows shuffled across three micro-batches."""

    def create_stream(table_name):
        read_table(spark, odd_dir, table_name).repartition(3).write.parquet(
            str(tmp_path / table_name)
        )
        return read_file_stream(
            spark, str(tmp_path / table_name), table_name, batch_bytes=1
        )

    return create_stream


def crash_and_restart(create_job):
    """Fail the job after batch 1 is written but before it is committed, then restart it and return the result."""
    job = create_job()

    def store_then_fail(batch_df, batch_id):
        job.store(batch_df, batch_id)
        if batch_id == 1:
            raise OSError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        replace(job, store=store_then_fail).catch_up()
    return create_job().catch_up()


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (activity.daily_revenue, streams_sql.DAILY_REVENUE),
        (activity.customer_state, streams_sql.CUSTOMER_STATE),
        (activity.observation_windows, streams_sql.OBSERVATION_WINDOWS),
        (alerts.lapse_alerts, streams_sql.LAPSE_ALERTS),
    ],
    ids=["daily revenue", "customer state", "observation windows", "lapse alerts"],
)
def test_invoice_line_streams_recover_from_crash(
    shuffled, odd_dir, tmp_path, job, definition
):
    lines = shuffled("invoice_lines")
    assert_matches_sql(
        crash_and_restart(lambda: job(lines, str(tmp_path))), definition, odd_dir
    )


def test_scoring_recovers_from_crash(spark, shuffled, odd_dir, tmp_path):
    snapshots = shuffled("customer_snapshots")
    models = ModelRegistry(spark, odd_dir).value_models()
    result = crash_and_restart(
        lambda: targets.newest_scores(snapshots, models, str(tmp_path))
    )
    assert_matches_sql(result, streams_sql.LATEST_SCORES, odd_dir)


def test_target_lists_recover_from_crash(shuffled, odd_dir, tmp_path):
    score_runs = shuffled("score_runs")
    result = crash_and_restart(
        lambda: targets.target_lists(score_runs, Campaign(), str(tmp_path))
    )
    assert_matches_sql(result, streams_sql.TARGET_LISTS, odd_dir)


def test_target_response_recovers_from_crash(spark, shuffled, odd_dir, tmp_path):
    lines = shuffled("invoice_lines")
    target_list = select_targets(spark, odd_dir)
    result = crash_and_restart(
        lambda: targets.target_response(lines, target_list, str(tmp_path))
    )
    assert_matches_sql(result, streams_sql.TARGET_RESPONSE, odd_dir)


def test_ingestion_recovers_from_crash_and_quarantines_exactly_once(
    spark, shuffled, odd_dir, warehouse
):
    records = shuffled("invoice_exports")
    result = crash_and_restart(lambda: ingest_records(records, warehouse.facts))
    assert_matches_sql(
        result.select("record_id"),
        f"SELECT record_id FROM ({streams_sql.INGESTED_RECORDS})",
        odd_dir,
    )
    outcomes = collect_rows(
        parse(read_table(spark, odd_dir, "invoice_exports")).select(
            "record_id", "outcome"
        )
    )
    assert_rows(
        warehouse.facts.quarantine().select("record_id", "reason"),
        [r for r in outcomes if r[1] in MALFORMED_OUTCOMES],
    )


def test_alerts_fire_as_event_time_advances_and_are_retracted_by_late_data(
    spark, tmp_path
):
    input_dir = str(tmp_path / "inbox")

    def append_and_collect_alerts(*purchases):
        rows = [("1", customer_id, day, 1, 1) for customer_id, day in purchases]
        make_invoice_lines(spark, rows).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
        return collect_rows(
            alerts.lapse_alerts(
                read_file_stream(spark, input_dir, "invoice_lines"),
                str(tmp_path / "alerts"),
            ).catch_up()
        )

    assert append_and_collect_alerts((1, "2021-01-01"), (2, "2021-04-01")) == []
    assert append_and_collect_alerts((2, "2021-04-02")) == [
        (1, date(2021, 1, 1), date(2021, 4, 2), None)
    ]
    assert append_and_collect_alerts((1, "2021-04-10")) == [
        (1, date(2021, 1, 1), date(2021, 4, 2), date(2021, 4, 10))
    ]
    assert append_and_collect_alerts((1, "2021-02-15")) == []


def test_first_row_of_newer_run_replaces_longer_target_list(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    base_row = {
        "cutoff_date": START.date(),
        "churn_prob": 0.5,
        "spend_prob": 0.5,
        "pred_revenue_if_spend": 8.0,
    }
    for run_id, customer_ids in ((1, [1, 2, 3]), (3, [7]), (2, [4, 5])):
        rows = [
            base_row | {"run_id": run_id, "customer_id": customer_id}
            for customer_id in customer_ids
        ]
        write_rows(input_dir / f"{run_id}.parquet", "score_runs", rows)
        job = targets.target_lists(
            read_file_stream(spark, str(input_dir), "score_runs"),
            Campaign(),
            str(tmp_path / "lists"),
        )
        result = job.catch_up()
    assert_rows(result, [(START.date(), 1, 7, 3, 2.0)])


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    line = {
        "customer_id": 1,
        "quantity": 1,
        "unit_price": 1,
        "invoice_date": START,
        "loaded_at": START,
    }
    for expected_count, filename in enumerate(("new.parquet", "old.parquet"), 1):
        write_rows(input_dir / filename, "invoice_lines", [line])
        if filename == "old.parquet":
            os.utime(input_dir / filename, (START.timestamp(), START.timestamp()))
        daily_revenue = activity.daily_revenue(
            read_file_stream(spark, str(input_dir), "invoice_lines"),
            str(tmp_path / "days"),
        ).catch_up()
        assert daily_revenue.first().line_count == expected_count


def test_replay_runs_multiple_batches_and_preserves_session_config(
    spark, odd_dir, tmp_path
):
    original_conf = spark.conf.getAll
    for job in (activity.daily_revenue, activity.observation_windows):
        replay(
            spark,
            odd_dir,
            "invoice_lines",
            partial(job, path=str(tmp_path / job.__name__)),
        )
        assert len(list((tmp_path / job.__name__ / "rows").iterdir())) == 3
    assert spark.conf.getAll == original_conf


def test_replay_limits_bytes_per_batch(spark, odd_dir, tmp_path, monkeypatch):
    read_table(spark, odd_dir, "invoice_lines").repartition(5).write.parquet(
        str(tmp_path / "invoice_lines.parquet")
    )
    monkeypatch.setattr(running, "BATCH_BYTES", 1)
    daily_revenue = replay(
        spark,
        str(tmp_path),
        "invoice_lines",
        partial(activity.daily_revenue, path=str(tmp_path / "days")),
    )
    assert_matches_sql(daily_revenue, streams_sql.DAILY_REVENUE, odd_dir)
    assert len(list((tmp_path / "days" / "rows").iterdir())) == 5


def test_stream_scoring_reports_missing_features(spark, odd_dir, tmp_path):
    read_snapshots(spark, odd_dir).drop("txn_count_30d").write.parquet(
        str(tmp_path / "customer_snapshots.parquet")
    )
    ModelRegistry(spark, str(tmp_path)).save(
        vars(ModelRegistry(spark, odd_dir).value_models())
    )
    with pytest.raises(ValueError, match="txn_count_30d"):
        stream_score_snapshots(spark, str(tmp_path))


def test_upsert_replaces_all_rows_for_key_across_snapshots(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], snapshot_every=2)
    batches = [[(1, "a"), (1, "b"), (2, "c"), (3, "x")], [(3, "d")], [(1, "e")]]
    for batch_id in (0, 1, 1, 2):
        keys_to_delete = (
            create_small_table(spark, [(2,), (3,)], "key int")
            if batch_id == 1
            else None
        )
        table.upsert(
            create_small_table(spark, batches[batch_id], "key int, value string"),
            batch_id,
            keys_to_delete,
        )
    assert_rows(table.read(before=2), [(1, "a"), (1, "b"), (3, "d")])
    assert_rows(table.read(), [(1, "e"), (3, "d")])
    assert {path.split("/")[-2] for path in table.log().inputFiles()} == {
        "snapshot-1",
        "changes-2",
    }

    table.upsert(create_small_table(spark, [(4, "f")], "key int, value string"), 3)
    assert {path.name for path in tmp_path.iterdir()} == {
        "snapshot-1",
        "changes-2",
        "changes-3",
        "snapshot-3",
    }
    assert_rows(table.read(before=3), [(1, "e"), (3, "d")])
