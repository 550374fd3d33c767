"""Score monitoring: compare stored scores across versions, across cutoffs and against actual sales."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.columns import PANEL_KEY
from holdfast.functions.money import amount_to_double
from holdfast.functions.numbers import total
from holdfast.functions.scores import churned, expected_values, risk_band
from holdfast.operators.ledger import customer_days
from holdfast.operators.predictions import (
    Version,
    all_versions,
    current_versions,
    get_version_rows,
    get_version_scores,
)
from holdfast.operators.targeting import select_targets, target_lists
from holdfast.runtime import broadcast_small, materialize, create_small_table
from holdfast.settings import Campaign


def version_diff(runs: DataFrame, campaign: Campaign) -> DataFrame:
    """Compare each version's customers, churn probabilities and target list with the version it replaced."""
    version_pairs = [
        (old, new)
        for old, new in pairwise(all_versions(runs))
        if old.cutoff_date == new.cutoff_date
    ]
    versions = {version for pair in version_pairs for version in pair}
    pair_key = ["to_cutoff", "to_run", "from_run"]
    churn_change = F.abs(
        _value_for_side("to", F.col("churn_prob"))
        - _value_for_side("from", F.col("churn_prob"))
    )
    in_old, in_new = F.col("was_in"), F.col("is_in")
    customer_changes = (
        _pair_version_scores(get_version_rows(runs, versions), version_pairs)
        .groupBy(*pair_key, "customer_id")
        .agg(
            F.bool_or(_is_side("from")).alias("was_in"),
            F.bool_or(_is_side("to")).alias("is_in"),
            churn_change.alias("change"),
        )
        .groupBy(*pair_key)
        .agg(
            F.count_if(~in_old).alias("added"),
            F.count_if(~in_new).alias("removed"),
            F.count_if(in_old & in_new).alias("kept"),
            F.avg("change").alias("mean_abs_churn_change"),
            F.max("change").alias("max_abs_churn_change"),
        )
    )
    target_overlap = (
        select_targets(
            _pair_version_scores(get_version_scores(runs, versions), version_pairs),
            campaign,
            by=[*pair_key, "side"],
        )
        .groupBy(*pair_key)
        .agg((F.count("*") - F.count_distinct("customer_id")).alias("shared_targets"))
    )
    renames = {
        "to_cutoff": "cutoff_date",
        "to_run": "run_id",
        "from_run": "previous_run_id",
    }
    return (
        customer_changes.join(target_overlap, pair_key, "left")
        .fillna(0, ["shared_targets"])
        .withColumnsRenamed(renames)
    )


def risk_migration(runs: DataFrame) -> DataFrame:
    """Aggregate customer counts and expected value by risk band transition between consecutive cutoffs.

    Band 0 means the customer is absent or has no churn probability.
    """
    versions = current_versions(runs)
    period_key = ["from_cutoff", "to_cutoff"]
    band_cols = (
        F.coalesce(_value_for_side(side, risk_band()), F.lit(0)).alias(f"{side}_band")
        for side in ("from", "to")
    )
    share = F.col("customers") / F.sum("customers").over(
        Window.partitionBy(*period_key, "from_band")
    )
    return (
        _pair_version_scores(
            get_version_rows(runs, versions).withColumns(expected_values()),
            list(pairwise(versions)),
        )
        .groupBy(*period_key, "customer_id")
        .agg(*band_cols, _value_for_side("from", F.col("expected_clv")).alias("value"))
        .groupBy(*period_key, "from_band", "to_band")
        .agg(F.count("*").alias("customers"), total("value").alias("from_expected_clv"))
        .select(
            *period_key,
            "from_band",
            "to_band",
            "customers",
            share.alias("share"),
            "from_expected_clv",
        )
    )


def revenue_by_risk_band(lines: DataFrame, scores: DataFrame) -> DataFrame:
    """Aggregate monthly revenue by each customer's risk band as of the purchase date.

    The as-of join uses a window over each customer's daily totals and cutoffs, rather than individual lines.
    """
    risk_bands = scores.select(
        "customer_id", F.col("cutoff_date").alias("day"), risk_band().alias("band")
    )
    as_of_window = Window.partitionBy("customer_id").orderBy(
        "day", F.asc_nulls_last("band")
    )
    return (
        customer_days(lines)
        .unionByName(risk_bands, allowMissingColumns=True)
        .withColumn(
            "risk_band",
            F.coalesce(F.last("band", ignorenulls=True).over(as_of_window), F.lit(0)),
        )
        .filter(F.col("lines").isNotNull())
        .groupBy(
            "customer_id", F.trunc("day", "month").alias("invoice_month"), "risk_band"
        )
        .agg(F.sum("lines").alias("lines"), F.sum("net").alias("net"))
        .groupBy("invoice_month", "risk_band")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("customers"),
            amount_to_double(total("net")).alias("net_revenue"),
        )
    )


def targeting_backtest(outcomes: DataFrame, campaign: Campaign) -> DataFrame:
    """Backtest both targeting strategies at every cutoff against the targeted customers' actual outcomes."""
    outcomes = materialize(
        outcomes.select(
            *PANEL_KEY,
            "expected_loss",
            "expected_clv",
            "churn_label",
            "revenue_pred_window",
        )
    )
    cutoff_stats = (
        outcomes.groupBy("cutoff_date")
        .agg(F.avg("churn_label").alias("base_rate"))
        .withColumn(
            "previous_cutoff", F.lag("cutoff_date").over(Window.orderBy("cutoff_date"))
        )
    )
    last_targeted_cutoff = F.lag("cutoff_date").over(
        Window.partitionBy("strategy", "customer_id").orderBy("cutoff_date")
    )
    return (
        target_lists(outcomes, campaign, by=["cutoff_date"])
        .withColumn("last_listed", last_targeted_cutoff)
        .join(broadcast_small(cutoff_stats), "cutoff_date")
        .groupBy("cutoff_date", "strategy")
        .agg(
            F.count("*").alias("targeted"),
            F.count_if(churned()).alias("churned"),
            F.try_divide(F.avg("churn_label"), F.max("base_rate")).alias("churn_lift"),
            total("expected_loss").alias("expected_loss"),
            total("revenue_pred_window").alias("realized_revenue"),
            F.count_if(F.col("last_listed") == F.col("previous_cutoff")).alias(
                "repeat_targets"
            ),
        )
    )


def _pair_version_scores(
    scores: DataFrame, version_pairs: list[tuple[Version, Version]]
) -> DataFrame:
    """Return the scores of both versions in each pair, tagged with the pair and ``side`` ("from" or "to")."""
    pair_lookup = create_small_table(
        scores.sparkSession,
        [
            (*version, side, *old, *new)
            for old, new in version_pairs
            for side, version in (("from", old), ("to", new))
        ],
        "cutoff_date date, run_id bigint, side string, "
        "from_cutoff date, from_run bigint, to_cutoff date, to_run bigint",
    )
    return scores.join(F.broadcast(pair_lookup), list(Version._fields))


def _is_side(side: str) -> Column:
    return F.col("side") == side


def _value_for_side(side: str, value: Column) -> Column:
    return F.max(F.when(_is_side(side), value))
