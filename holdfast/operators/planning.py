"""Batch validation and cost-benefit evaluation of campaign plans with target lists of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.scores import campaign_return
from holdfast.operators.ranking import ranking_order, with_position
from holdfast.operators.targeting import WEIGHT_UNITS, blended_points, with_value_ranks
from holdfast.runtime import (
    broadcast_small,
    collect_small,
    materialize,
    create_small_table,
)

_HISTOGRAM_BINS = 1024


def plan_status() -> Column:
    """Return a plan's first failed validation check, or 'ok' if all pass. A null value fails its check."""
    checks = {
        "bad_cost": F.col("cost_per_customer") > 0,
        "bad_budget": F.col("budget_eur") >= 0,
        "bad_capacity": F.col("max_customers") > 0,
        "bad_save_rate": F.col("save_rate").between(0, 1),
        "bad_weight": F.col("w_loss").between(0, 1),
    }
    return F.coalesce(
        *(
            F.when(~passed.eqNullSafe(True), status)
            for status, passed in checks.items()
        ),
        F.lit("ok"),
    )


def evaluate_plans(scores: DataFrame, plans: DataFrame) -> DataFrame:
    """Return each plan's status and, if valid, its cost and expected return given its limits and loss weight."""
    is_valid = F.col("status") == "ok"
    reach = F.least("max_customers", F.expr("budget_eur div cost_per_customer"))
    plans = plans.withColumn("status", plan_status()).withColumns(
        {
            "units": F.when(is_valid, (F.col("w_loss") * WEIGHT_UNITS).cast("int")),
            "reach": F.when(is_valid, reach),
        }
    )
    weight_reach_pairs = sorted(
        {
            tuple(row)
            for row in collect_small(
                plans.filter(F.col("reach") > 0).select("units", "reach")
            )
        }
    )
    targeted_count = F.when(is_valid, F.coalesce("targeted", F.lit(0)))
    return (
        plans.join(_list_totals(scores, weight_reach_pairs), ["units", "reach"], "left")
        .select(
            "plan_id",
            "status",
            targeted_count.alias("targeted_customers"),
            (targeted_count * F.col("cost_per_customer"))
            .cast("double")
            .alias("total_cost"),
            F.when(is_valid, F.col("save_rate") * F.coalesce("loss", F.lit(0))).alias(
                "expected_prevented_loss"
            ),
        )
        .withColumns(campaign_return())
    )


def _list_totals(
    scores: DataFrame, weight_reach_pairs: list[tuple[int, int]]
) -> DataFrame:
    """Compute target list size and total expected loss for each pair of loss weight ``units`` and ``reach``.

    A histogram of the blended score avoids sorting all customers once per weight. Fully included
    bins contribute their totals directly, and only the boundary bin where a list ends is sorted.
    """
    list_key = ["units", "reach"]
    candidates = _candidates(scores, sorted({units for units, _ in weight_reach_pairs}))
    higher_ranked_count = F.sum("targeted").over(
        Window.partitionBy("units").orderBy(F.desc("cell"))
    ) - F.col("targeted")
    bins = materialize(
        candidates.groupBy("units", "cell")
        .agg(F.count("*").alias("targeted"), F.sum("loss").alias("loss"))
        .withColumn("better", higher_ranked_count)
        .join(
            F.broadcast(
                create_small_table(
                    scores.sparkSession, weight_reach_pairs, "units int, reach bigint"
                )
            ),
            "units",
        )
        .withColumn("room", F.col("reach") - F.col("better"))
    )
    boundary_bins = broadcast_small(
        bins.filter("room BETWEEN 1 AND targeted - 1").select(*list_key, "cell", "room")
    )
    boundary_candidates = with_position(
        candidates.join(boundary_bins, ["units", "cell"]),
        ranking_order("points"),
        list_key,
    )
    return (
        bins.filter("targeted <= room")
        .select(*list_key, "targeted", "loss")
        .unionByName(
            boundary_candidates.filter("position <= room").selectExpr(
                *list_key, "1L AS targeted", "loss"
            )
        )
        .groupBy(*list_key)
        .agg(F.sum("targeted").alias("targeted"), F.sum("loss").alias("loss"))
    )


def _candidates(scores: DataFrame, weights: list[int]) -> DataFrame:
    """Return one row per customer and weight, with the blended score (``points``) and its histogram bin (``cell``)."""
    columns = (
        "customer_id",
        "expected_loss AS loss",
        "loss_rank_points",
        "clv_rank_points",
    )
    ranked = materialize(with_value_ranks(scores).selectExpr(*columns))
    bin_width = 2 * ranked.count() * WEIGHT_UNITS // _HISTOGRAM_BINS + 1
    return (
        ranked.withColumn("units", F.explode(F.lit(weights).cast("array<int>")))
        .withColumn(
            "points", blended_points(F.col("units"), WEIGHT_UNITS - F.col("units"))
        )
        .withColumn("cell", F.expr(f"coalesce(points div {bin_width}, -1)"))
    )
