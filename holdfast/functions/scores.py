"""Column expressions for campaign returns and for metrics derived from customer scores and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RISK_BANDS = 5


def expected_values() -> dict[str, Column]:
    """Return expected revenue for one prediction window, and its split into retained value and churn loss."""
    revenue_sql = "(spend_prob * pred_revenue_if_spend)"
    return {
        "expected_revenue": F.expr(revenue_sql),
        "expected_clv": F.expr(f"(1 - churn_prob) * {revenue_sql}"),
        "expected_loss": F.expr(f"churn_prob * {revenue_sql}"),
    }


def risk_score() -> Column:
    """Return realized revenue weighted by churn risk. Requires the actual outcome, so use it only in backtests."""
    return F.col("churn_prob") * F.col("revenue_pred_window")


def risk_band() -> Column:
    """Bucket churn probability into equal-width bands from 1 (lowest risk) to 5, or 0 if it is null."""
    return F.expr(
        f"IF(churn_prob IS NULL, 0, int(least({RISK_BANDS}, 1 + floor({RISK_BANDS} * churn_prob))))"
    )


def churned() -> Column:
    """Return a predicate for customers who churned in the prediction window."""
    return F.col("churn_label") == 1


def has_spend() -> Column:
    """Return a predicate for customers with positive net revenue. Returns alone count as activity, not spend."""
    return F.col("revenue_pred_window") > 0


def log_revenue() -> Column:
    """Return the revenue model's target: ln(1 + revenue) for customers with spend, otherwise null."""
    return F.when(has_spend(), F.log1p("revenue_pred_window"))


def campaign_return(
    prevented_loss_column: str = "expected_prevented_loss",
) -> dict[str, Column]:
    """Compute ``net_uplift`` and ``roi`` from ``total_cost`` and the prevented loss. ``roi`` is null at zero cost."""
    uplift = F.col(prevented_loss_column) - F.col("total_cost")
    return {"net_uplift": uplift, "roi": F.try_divide(uplift, F.col("total_cost"))}
