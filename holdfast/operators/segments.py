"""Recency, frequency and monetary (RFM) segmentation: a targeting baseline that needs no model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numbers import double_sql, alias_expressions
from holdfast.operators.quantiles import order_statistics
from holdfast.runtime import materialize

GRADES = 5

# SQL for the measure behind each RFM score, signed so that higher is better.
_MEASURES = {
    "r_score": "-double(recency_days_obs)",
    "f_score": "double(invoice_count_obs)",
    "m_score": "coalesce(net_revenue_obs, 0)",
}


def rfm_grades(features: DataFrame) -> DataFrame:
    """Assign RFM scores from 1 to 5 (best) by the quintile of each customer's tie-averaged rank.

    Scores are monotonic in the value, so four exact thresholds per measure avoid a global ranking.
    """
    customers = materialize(
        features.select(
            "customer_id", "recency_days_obs", "invoice_count_obs", "net_revenue_obs"
        )
    )
    score_exprs = dict.fromkeys(_MEASURES, "1")
    for name, condition in _quintile_conditions(customers):
        score_exprs[name] += f" + int({condition})"
    return customers.select("*", *alias_expressions(score_exprs)).withColumn(
        "segment", F.concat_ws("", *_MEASURES)
    )


def _quintile_conditions(customers: DataFrame) -> list[tuple[str, str]]:
    """Build a SQL predicate for each measure and quintile boundary that matches customers ranked above it.

    The threshold is the first value past the boundary. Higher values always match and lower values
    never do. Customers tied at the threshold match if their average rank exceeds the boundary.
    """
    boundaries = range(1, GRADES)
    quintiles = order_statistics(
        customers.select(*alias_expressions(_MEASURES)),
        [f"{k} * n div {GRADES} + 1" for k in boundaries],
    )
    cut_points = [
        (name, k, double_sql(threshold))
        for name in _MEASURES
        for k, threshold in zip(boundaries, quintiles[name])
    ]
    if not cut_points:
        return []

    def tied_rank_exceeds_boundary(name: str, k: int, threshold: str) -> str:
        doubled_rank = f"count_if({_MEASURES[name]} < {threshold}) + count_if({_MEASURES[name]} <= {threshold}) + 1"
        return f"{GRADES} * ({doubled_rank}) > 2 * {k} * count(*)"

    inclusive_flags = customers.selectExpr(
        *(tied_rank_exceeds_boundary(*cut_point) for cut_point in cut_points)
    ).first()
    return [
        (name, f"{_MEASURES[name]} {'>=' if is_inclusive else '>'} {threshold}")
        for (name, _, threshold), is_inclusive in zip(cut_points, inclusive_flags)
    ]
