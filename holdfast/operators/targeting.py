"""Select campaign targets and estimate the expected return.

Scores have one row per customer (and per ``by`` group, where supported). expected_loss and
expected_clv derive from the same three model scores, so either both are null or neither is.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.columns import EXPECTED_VALUES, PANEL_KEY
from holdfast.functions.numbers import total
from holdfast.functions.scores import campaign_return
from holdfast.operators.ranking import ranking_order, top_rows, with_percentile_ranks
from holdfast.runtime import create_small_table
from holdfast.settings import Campaign

LOSS_ONLY, BLENDED = STRATEGIES = ("loss_only", "blended")

LIST_COLUMNS = ("target_rank", *PANEL_KEY, "churn_prob", "spend_prob", *EXPECTED_VALUES)
BLEND_COLUMNS = ("loss_rank", "clv_rank", "blended_score")

SWEEP_WEIGHTS = (1.0, 0.9, 0.8, 0.7, 0.6, 0.5, 0.0)

RANKED_VALUES = {"loss_rank": "expected_loss", "clv_rank": "expected_clv"}

# Scale weights to integer millionths so that tied blended scores compare exactly equal.
WEIGHT_UNITS = 1_000_000


def with_value_ranks(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``loss_rank`` and ``clv_rank``, the exact percentile ranks of expected loss and CLV."""
    return with_percentile_ranks(scores, RANKED_VALUES, by)


def blended_score(campaign: Campaign) -> Column:
    """Return the weighted sum of the loss and CLV ranks, using the campaign's weights."""
    return campaign.w_loss * F.col("loss_rank") + campaign.w_clv * F.col("clv_rank")


def blended_points(loss_units: Column | int, clv_units: Column | int) -> Column:
    """Return an integer sort key for the blended score, so floating-point rounding cannot break ties."""
    return F.col("loss_rank_points") * loss_units + F.col("clv_rank_points") * clv_units


def weight_units(weight: float | Decimal) -> int:
    """Convert a weight to integer millionths."""
    return round(weight * WEIGHT_UNITS)


def select_targets(
    scores: DataFrame,
    campaign: Campaign,
    ranked_by: str = "expected_loss",
    by: Sequence[str] = (),
) -> DataFrame:
    """Select the top-ranked customers within budget and capacity, and add ``target_rank``.

    No break-even filter is applied: customers worth less than the contact cost are included if the limits allow.
    """
    return top_rows(
        scores, campaign.reach, ranking_order(ranked_by), by
    ).withColumnRenamed("position", "target_rank")


def target_lists(
    scores: DataFrame, campaign: Campaign, by: Sequence[str] = ()
) -> DataFrame:
    """Build both target lists, labelled by ``strategy``. ``BLEND_COLUMNS`` are null for the loss-only list."""
    weights = {LOSS_ONLY: (1.0, 0.0), BLENDED: (campaign.w_loss, campaign.w_clv)}
    targets = _weighted_lists(scores, campaign, weights, by).withColumn(
        "blended_score", blended_score(campaign)
    )
    blend_cols = (
        F.when(F.col("strategy") == BLENDED, F.col(name)).alias(name)
        for name in BLEND_COLUMNS
    )
    return targets.select("strategy", "target_rank", *scores.columns, *blend_cols)


def list_membership(targets: DataFrame) -> DataFrame:
    """Pivot :func:`target_lists` to one row per customer, with a rank per strategy and an ``on_both`` flag."""
    ranks = {
        f"{name}_rank": F.max(F.when(F.col("strategy") == name, F.col("target_rank")))
        for name in STRATEGIES
    }
    return targets.groupBy("customer_id", "expected_loss", "expected_clv").agg(
        *(rank.alias(name) for name, rank in ranks.items()),
        (F.count("*") == len(STRATEGIES)).alias("on_both"),
    )


def list_economics(targets: DataFrame, campaign: Campaign) -> DataFrame:
    """Return one row with the target list's contact cost, expected prevented loss, net uplift and ROI."""
    totals = targets.agg(
        F.count("*").alias("targeted_customers"), total("expected_loss").alias("loss")
    )
    return _with_campaign_economics(totals, campaign)


def compare_lists(
    targets: DataFrame, campaign: Campaign, strategies: Sequence[str] = STRATEGIES
) -> DataFrame:
    """Compute economics, mean values and overlap with loss-only per strategy, including those with no targets."""
    on_loss_list = F.max(F.col("strategy") == LOSS_ONLY).over(
        Window.partitionBy("customer_id")
    )
    stats = (
        targets.withColumn("on_loss_list", on_loss_list)
        .groupBy("strategy")
        .agg(
            F.count("*").alias("targeted_customers"),
            F.count_if("on_loss_list").alias("shared_customers"),
            F.sum("expected_loss").alias("loss"),
            F.avg("expected_clv").alias("avg_expected_clv_targeted"),
            F.avg("expected_loss").alias("avg_expected_loss_targeted"),
        )
    )
    strategy_df = create_small_table(
        targets.sparkSession, [(name,) for name in strategies], "strategy string"
    )
    summary = strategy_df.join(stats, "strategy", "left").fillna(
        0, ["targeted_customers", "shared_customers", "loss"]
    )
    overlap = F.col("shared_customers") / F.greatest("targeted_customers", F.lit(1))
    return _with_campaign_economics(summary, campaign).withColumn(
        "overlap_vs_loss_only", overlap
    )


def weight_sweep(
    scores: DataFrame, campaign: Campaign, loss_weights: Sequence[float] = SWEEP_WEIGHTS
) -> DataFrame:
    """Compare ROI, targeted value and overlap across loss/CLV weightings, sorted by descending ROI."""
    if not loss_weights or not all(0 <= weight <= 1 for weight in loss_weights):
        raise ValueError("loss_weights must be one or more numbers between 0 and 1")
    decimal_weights = {str(weight): Decimal(str(weight)) for weight in loss_weights}
    scale = max(
        1, *(-weight.as_tuple().exponent for weight in decimal_weights.values())
    )
    weight_type = f"decimal({scale + 1},{scale})"
    weights = {LOSS_ONLY: (1.0, 0.0)} | {
        name: (weight, 1 - weight) for name, weight in decimal_weights.items()
    }
    w_loss = F.col("strategy").cast(weight_type)
    return (
        compare_lists(
            _weighted_lists(scores, campaign, weights), campaign, list(decimal_weights)
        )
        .select(
            w_loss.alias("w_loss"),
            (1 - w_loss).cast(weight_type).alias("w_clv"),
            F.col("targeted_customers").alias("targeted"),
            "expected_prevented_loss",
            "roi",
            "avg_expected_clv_targeted",
            "avg_expected_loss_targeted",
            "overlap_vs_loss_only",
        )
        .orderBy(F.desc_nulls_last("roi"), F.desc("w_loss"))
    )


def _weighted_lists(
    scores: DataFrame,
    campaign: Campaign,
    weights: dict[str, tuple],
    by: Sequence[str] = (),
) -> DataFrame:
    """Build a target list for each named (loss, CLV) weight pair, computing percentile ranks only once."""
    strategy_structs = (
        F.struct(
            F.lit(name).alias("strategy"),
            blended_points(*map(weight_units, weight_pair)).alias("points"),
        )
        for name, weight_pair in weights.items()
    )
    candidates = with_value_ranks(scores, by).select(
        "*", F.inline(F.array(*strategy_structs))
    )
    return select_targets(candidates, campaign, "points", [*by, "strategy"])


def _with_campaign_economics(totals: DataFrame, campaign: Campaign) -> DataFrame:
    metrics = {
        "total_cost": F.col("targeted_customers") * float(campaign.cost_per_customer),
        "expected_prevented_loss": campaign.save_rate * F.col("loss"),
    }
    return totals.withColumns(metrics).withColumns(campaign_return()).drop("loss")
