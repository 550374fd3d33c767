"""Tests for the physical plan properties that the library relies on to scale."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from holdfast import Windows
from holdfast.operators.calendar import Calendar
from holdfast.operators.ledger import customer_ledger, invoice_days
from holdfast.operators.panel import customer_features, labelled_panel
from holdfast.operators.transactions import TradingSpan
from holdfast.queries import (
    campaigns,
    customers,
    evaluation,
    panel,
    predictions,
    scoring,
)
from holdfast.runtime import MAX_SMALL_TABLE_ROWS, collect_small, new_scratch_path
from holdfast.sources.tables import read_clean_lines


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("step_days", [30, 1])
def test_panel_uses_single_pruned_scan_regardless_of_cutoff_count(
    spark, tiny_dir, capsys, step_days
):
    calendar = Calendar.rolling(
        TradingSpan(date(2023, 1, 1), date(2024, 12, 31)), Windows(step_days=step_days)
    )
    plan = get_query_plan(
        labelled_panel(read_clean_lines(spark, tiny_dir), calendar), capsys
    )
    assert (count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, "Exchange")) == (
        1,
        4,
    )
    assert "GreaterThanOrEqual(invoice_date" in plan
    assert not re.search("Join|Expand|Python|description", plan)


@pytest.mark.parametrize(
    "query",
    [
        campaigns.percentile_rank,
        campaigns.target_overlap,
        customers.purchase_cadence,
        customers.trailing_activity,
        evaluation.classifier_metrics,
        evaluation.score_outcomes,
        panel.window_sensitivity,
        predictions.revenue_by_risk_band,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_avoids_single_partition_cross_join_and_python_udf(
    spark, tiny_dir, capsys, query
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python",
        get_query_plan(query(spark, tiny_dir), capsys),
    )


@pytest.mark.parametrize(
    "query", [scoring.score_customer_value, scoring.feature_attributions]
)
def test_inference_uses_single_arrow_eval_without_shuffle(
    spark, tiny_dir, capsys, query
):
    plan = get_query_plan(query(spark, tiny_dir), capsys)
    assert (
        count_plan_nodes(plan, "ArrowEvalPython"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, 0)


def test_latest_predictions_pushes_down_cutoff_and_run_id_filters(
    spark, tiny_dir, capsys
):
    plan = get_query_plan(predictions.latest_predictions(spark, tiny_dir), capsys)
    assert "EqualTo(cutoff_date" in plan and "EqualTo(run_id" in plan


def test_hot_customer_key_does_not_skew_partitions(spark, many_partitions):
    lines_df = spark.range(80_000).selectExpr(
        "IF(id % 2 = 0, -1, id div 20) AS customer_id",
        "string(id) AS invoice_no",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(id % 31)) AS invoice_date",
        "1L AS quantity",
        "2.50 AS unit_price",
    )
    assert largest_partition_share(invoice_days(lines_df)) < 0.2
    assert largest_partition_share(customer_ledger(lines_df)) < 0.2


@pytest.mark.parametrize("partitions", [8, 2000])
def test_ledger_has_one_row_per_day_for_hot_key_regardless_of_shuffle_partitions(
    spark, partitions
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    date_expr = (
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(id % 31)) AS invoice_date"
    )
    columns = (
        "1L AS customer_id",
        "string(id) AS invoice_no",
        date_expr,
        "1L AS quantity",
        "2.50 AS unit_price",
    )
    assert (
        customer_ledger(
            session.range(20_000, numPartitions=2).selectExpr(*columns)
        ).count()
        == 31
    )


def test_live_scoring_prunes_partitions_to_observation_window(
    spark, warehouse, tiny_dir, capsys
):
    warehouse.facts.replace_with_history(read_clean_lines(spark, tiny_dir))
    calendar = Calendar.today(warehouse.facts.extent().span, Windows())
    first_month = str(calendar.cutoffs[0] - timedelta(180))[:7]
    plan = get_query_plan(customer_features(warehouse.facts.read(), calendar), capsys)
    assert re.search(rf"PartitionFilters: .*invoice_month#\d+ >= {first_month}", plan)


def test_collect_small_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="at most"):
        collect_small(spark.range(MAX_SMALL_TABLE_ROWS + 1))


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    paths = {new_scratch_path(spark, "test") for _ in range(2)}
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert len(paths) == 2 and all(path.startswith(checkpoint_dir) for path in paths)
