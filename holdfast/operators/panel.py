"""Point-in-time customer features and labels, for any number of cutoffs in one pass.

The ledger is partitioned by customer before it is fanned out to cutoffs, so the replicated rows are
aggregated within their partition and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.columns import LABELS, PANEL_KEY, TRAILING_DAYS
from holdfast.functions.numbers import alias_expressions
from holdfast.functions.scores import churned, has_spend
from holdfast.operators.calendar import Calendar
from holdfast.operators.ledger import (
    repartition_by_customer,
    customer_days,
    customer_ledger,
)
from holdfast.operators.transactions import with_invoice_day

# SQL for each feature, based on a customer's aggregates over the observation window.
_FEATURES = {
    "txn_count_obs": "lines",
    "invoice_count_obs": "invoices",
    "gross_revenue_obs": "double(gross)",
    "return_revenue_obs": "double(gross - net)",
    "net_revenue_obs": "double(net)",
    "avg_revenue_per_line_obs": "try_divide(double(net), valued_lines)",
    "last_purchase_date_obs": "last_time",
    "first_purchase_date_obs": "first_time",
    "recency_days_obs": "bigint(datediff(cutoff_date, last_time))",
    "tenure_days_obs": "bigint(datediff(cutoff_date, first_time))",
    "active_days_obs": "bigint(active_days)",
    **{f"invoice_count_{days}d": f"invoices_{days}" for days in TRAILING_DAYS},
    **{f"txn_count_{days}d": f"lines_{days}" for days in TRAILING_DAYS},
    **{f"net_revenue_{days}d": f"double(net_{days})" for days in TRAILING_DAYS},
    # The gaps between consecutive baskets sum to the number of days between the first and last basket.
    "avg_days_between_invoices": "try_divide(datediff(last_basket_day, first_time), baskets - 1)",
    "return_ratio_obs": "IF(gross > 0, double(gross - net) / double(gross), 0)",
}


def customer_features(lines: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute the 19 features for every customer with a clean line in a cutoff's observation window."""
    return _build_panel(lines, calendar, labelled=False)


def labelled_panel(lines: DataFrame, calendar: Calendar) -> DataFrame:
    """:func:`customer_features` with ``churn_label`` and ``revenue_pred_window``."""
    return _build_panel(lines, calendar, labelled=True)


def customer_labels(lines: DataFrame, calendar: Calendar) -> DataFrame:
    """Return only the keys and labels of :func:`labelled_panel`, avoiding the cost of counting distinct invoices."""
    daily_totals = repartition_by_customer(
        customer_days(calendar.relevant_lines(lines, outcomes=True)),
        calendar.copies(outcomes=True),
    )
    return (
        calendar.fan_out(daily_totals, outcomes=True)
        .groupBy(*PANEL_KEY)
        .agg(F.max("age").alias("oldest"), *labels("age <= 0", "invoiced_lines"))
        .filter(F.col("oldest") > 0)
        .drop("oldest")
    )


def labels(window_condition: str, invoiced_count_sql: str) -> list[Column]:
    """Build the churn and ``net`` revenue label aggregates over rows matching the SQL ``window_condition``.

    A customer has churned if ``invoiced_count_sql`` is never positive in the window, so a return counts as activity.
    """
    return alias_expressions(
        {
            "churn_label": f"int(count_if({window_condition} AND {invoiced_count_sql} > 0) = 0)",
            "revenue_pred_window": f"double(coalesce(sum(IF({window_condition}, net, NULL)), 0))",
        }
    )


def label_rates(labelled: DataFrame, by: str = "cutoff_date") -> DataFrame:
    """Compute customer, churner and spender counts and the churn and spend rates for each group."""
    return (
        labelled.groupBy(by)
        .agg(
            F.count("*").alias("customers"),
            F.count_if(churned()).alias("churned"),
            F.count_if(has_spend()).alias("spenders"),
        )
        .withColumns(
            {
                "churn_rate": F.col("churned") / F.col("customers"),
                "spend_rate": F.col("spenders") / F.col("customers"),
            }
        )
    )


def affected_keys(lines: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the (cutoff, customer) keys whose features or labels depend on the given lines."""
    active_days = (
        with_invoice_day(calendar.relevant_lines(lines, outcomes=True))
        .select("customer_id", "day")
        .distinct()
    )
    return calendar.fan_out(active_days, outcomes=True).select(*PANEL_KEY).distinct()


def _build_panel(lines: DataFrame, calendar: Calendar, labelled: bool) -> DataFrame:
    ledger = customer_ledger(
        calendar.relevant_lines(lines, labelled), calendar.copies(labelled)
    )
    label_aggs = labels("age <= 0", "invoices") if labelled else []
    totals = (
        calendar.fan_out(ledger, labelled)
        .groupBy(*PANEL_KEY)
        .agg(
            *alias_expressions(_observed_totals(calendar.windows.observation_days)),
            *label_aggs,
        )
        .filter(F.col("lines") > 0)
    )
    return totals.select(
        *PANEL_KEY, *alias_expressions(_FEATURES), *(LABELS if labelled else ())
    )


def _observed_totals(observation_days: int) -> dict[str, str]:
    def is_first_in_window(days: int) -> str:
        """Return a SQL predicate matching the first day the row's invoices appear in the trailing ``days`` days."""
        days = min(days, observation_days)
        return f"age BETWEEN 1 AND {days} AND coalesce(datediff(cutoff_date, previous_day) > {days}, true)"

    # Count active days with a bitmap (one bit per day) to avoid a distinct aggregation.
    bit_count_exprs = (
        f"bit_count(bit_or(IF(age BETWEEN {start_age} AND {start_age + 63}, shiftleft(1L, age - {start_age}), 0L)))"
        for start_age in range(1, observation_days + 1, 64)
    )
    agg_exprs = {
        **{
            name: f"sum(IF(age > 0, {name}, NULL))"
            for name in ("lines", "valued_lines", "net", "gross")
        },
        **{
            name: f"sum(IF({is_first_in_window(observation_days)}, {name}, 0))"
            for name in ("invoices", "baskets")
        },
        "last_basket_day": f"max(IF({is_first_in_window(observation_days)}, day, NULL))",
        "first_time": "min(IF(age > 0, first_time, NULL))",
        "last_time": "max(IF(age > 0, last_time, NULL))",
        "active_days": " + ".join(bit_count_exprs),
    }
    for days in TRAILING_DAYS:
        agg_exprs[f"invoices_{days}"] = (
            f"sum(IF({is_first_in_window(days)}, invoices, 0))"
        )
        for name in ("lines", "net"):
            agg_exprs[f"{name}_{days}"] = (
                f"sum(CASE WHEN age > {days} THEN 0 WHEN age > 0 THEN {name} END)"
            )
    return agg_exprs
