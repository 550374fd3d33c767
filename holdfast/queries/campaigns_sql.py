"""DuckDB reference SQL for the queries in :mod:`holdfast.queries.campaigns`."""

from holdfast.queries.predictions_sql import LATEST_PREDICTIONS

_TARGET_COLUMNS = "target_rank, cutoff_date, customer_id, churn_prob, spend_prob, expected_revenue, expected_clv, expected_loss"

_ROI_COLUMNS = """
    expected_prevented_loss - total_cost AS net_uplift,
    (expected_prevented_loss - total_cost) / nullif(total_cost, 0) AS roi
"""


def _doubled_rank_sql(column: str) -> str:
    min_rank = f"rank() OVER (PARTITION BY cutoff_date ORDER BY {column} NULLS LAST)"
    return f"if({column} IS NULL, NULL, 2 * {min_rank} + count(*) OVER (PARTITION BY cutoff_date, {column}) - 1)"


def _ranked_scores_sql(scores_sql: str) -> str:
    return f"""
SELECT *, loss_points / (2 * known) AS loss_rank, clv_points / (2 * known) AS clv_rank
FROM (
    SELECT *, {_doubled_rank_sql("expected_loss")} AS loss_points, {_doubled_rank_sql("expected_clv")} AS clv_points,
           count(expected_loss) OVER (PARTITION BY cutoff_date) AS known,
           row_number() OVER (PARTITION BY cutoff_date ORDER BY expected_loss DESC NULLS LAST, customer_id)
               AS loss_place
    FROM ({scores_sql})
)
"""


def target_lists_sql(scores_sql: str) -> str:
    """Build the SQL for each cutoff's loss-only and blended target lists, using the default campaign."""
    return f"""
WITH ranked AS ({_ranked_scores_sql(scores_sql)})
SELECT 'loss_only' AS strategy, loss_place AS target_rank, * FROM ranked WHERE loss_place <= 500
UNION ALL
SELECT 'blended', row_number() OVER (
    PARTITION BY cutoff_date ORDER BY 7 * loss_points + 3 * clv_points DESC NULLS LAST, customer_id) AS target_rank, *
FROM ranked QUALIFY target_rank <= 500
"""


_RANKED_SCORES = _ranked_scores_sql(LATEST_PREDICTIONS)
_TARGET_LISTS = target_lists_sql(LATEST_PREDICTIONS)

PERCENTILE_RANK = f"SELECT customer_id, expected_loss, expected_clv, loss_rank, clv_rank FROM ({_RANKED_SCORES})"

EXPORT_TARGETS = f"""
SELECT *, 0.7 * loss_rank + 0.3 * clv_rank AS blended_score
FROM (
    SELECT strategy, {_TARGET_COLUMNS}, if(strategy = 'blended', loss_rank, NULL) AS loss_rank,
           if(strategy = 'blended', clv_rank, NULL) AS clv_rank
    FROM ({_TARGET_LISTS})
)
"""

SELECT_TARGETS = (
    f"SELECT {_TARGET_COLUMNS} FROM ({_TARGET_LISTS}) WHERE strategy = 'loss_only'"
)

BLENDED_TARGETS = (
    f"SELECT * EXCLUDE (strategy) FROM ({EXPORT_TARGETS}) WHERE strategy = 'blended'"
)

TARGET_OVERLAP = f"""
WITH lists AS ({_TARGET_LISTS})
SELECT customer_id, coalesce(a.expected_loss, b.expected_loss) AS expected_loss,
       coalesce(a.expected_clv, b.expected_clv) AS expected_clv,
       a.target_rank AS loss_only_rank, b.target_rank AS blended_rank,
       a.target_rank + b.target_rank IS NOT NULL AS on_both
FROM (FROM lists WHERE strategy = 'loss_only') a FULL JOIN (FROM lists WHERE strategy = 'blended') b USING (customer_id)
"""

COMPARE_STRATEGIES = f"""
SELECT *, {_ROI_COLUMNS}, shared_customers / targeted_customers AS overlap_vs_loss_only
FROM (
    SELECT strategy, count(*) AS targeted_customers, count(*) FILTER (loss_place <= 500) AS shared_customers,
           avg(expected_clv) AS avg_expected_clv_targeted, avg(expected_loss) AS avg_expected_loss_targeted,
           count(*)::DOUBLE AS total_cost, 0.15 * coalesce(sum(expected_loss), 0) AS expected_prevented_loss
    FROM ({_TARGET_LISTS}) GROUP BY strategy
)
"""

RUN_REPORT = f"""
WITH previews AS (
    SELECT strategy, cutoff_date, list(customer_id ORDER BY target_rank) AS preview_ids
    FROM ({_TARGET_LISTS}) WHERE target_rank <= 20 GROUP BY ALL
)
SELECT strategy, cutoff_date, (SELECT count(*) FROM ({LATEST_PREDICTIONS})) AS customers,
       targeted_customers, total_cost,
       expected_prevented_loss, net_uplift, roi, min(overlap_vs_loss_only) OVER () AS overlap_pct, preview_ids
FROM ({COMPARE_STRATEGIES}) JOIN previews USING (strategy)
"""

WEIGHT_SWEEP = f"""
WITH lists AS (
    FROM (SELECT *, unnest([1.0, 0.9, 0.8, 0.7, 0.6, 0.5, 0.0])::DECIMAL(2,1) AS w_loss FROM ({_RANKED_SCORES}))
    QUALIFY row_number() OVER (
        PARTITION BY w_loss
        ORDER BY w_loss * loss_points + (1 - w_loss) * clv_points DESC NULLS LAST, customer_id) <= 500
)
SELECT w_loss, (1 - w_loss)::DECIMAL(2,1) AS w_clv, count(*) AS targeted,
       0.15 * coalesce(sum(expected_loss), 0) AS expected_prevented_loss,
       (expected_prevented_loss - targeted) / targeted AS roi,
       avg(expected_clv) AS avg_expected_clv_targeted, avg(expected_loss) AS avg_expected_loss_targeted,
       count(*) FILTER (loss_place <= 500) / targeted AS overlap_vs_loss_only
FROM lists GROUP BY w_loss
"""

CAMPAIGN_SUMMARY = f"""
WITH plans AS (
    SELECT *, CASE WHEN (cost_per_customer > 0) IS NOT TRUE THEN 'bad_cost'
                   WHEN (budget_eur >= 0) IS NOT TRUE THEN 'bad_budget'
                   WHEN (max_customers > 0) IS NOT TRUE THEN 'bad_capacity'
                   WHEN (save_rate BETWEEN 0 AND 1) IS NOT TRUE OR isnan(save_rate) THEN 'bad_save_rate'
                   WHEN (w_loss BETWEEN 0 AND 1) IS NOT TRUE THEN 'bad_weight'
                   ELSE 'ok' END AS status
    FROM campaign_plans
),
queues AS (
    SELECT *, row_number() OVER (
        PARTITION BY plan_id
        ORDER BY w_loss * loss_points + (1 - w_loss) * clv_points DESC NULLS LAST, customer_id) AS place
    FROM plans JOIN ({_RANKED_SCORES}) ON status = 'ok'
),
lists AS (
    SELECT plan_id, place, expected_loss
    FROM queues WHERE place <= max_customers AND place * cost_per_customer <= budget_eur
),
priced AS (
    SELECT plan_id, count(place) AS targeted_customers, (count(place) * cost_per_customer)::DOUBLE AS total_cost,
           save_rate * coalesce(sum(expected_loss), 0) AS expected_prevented_loss
    FROM plans LEFT JOIN lists USING (plan_id) WHERE status = 'ok' GROUP BY plan_id, cost_per_customer, save_rate
)
SELECT plan_id, status, targeted_customers, total_cost, expected_prevented_loss, {_ROI_COLUMNS}
FROM plans LEFT JOIN priced USING (plan_id)
"""

BUDGET_CURVE = f"""
WITH ranked AS ({_RANKED_SCORES}),
reaches AS (
    SELECT pct::INT AS reach_pct, (SELECT count(*) FROM ranked) * pct // 100 AS targeted_customers
    FROM range(1, 101) t(pct)
),
sums AS (
    SELECT reach_pct, targeted_customers, targeted_customers::DOUBLE AS total_cost,
           0.15 * coalesce(sum(expected_loss), 0) AS expected_prevented_loss,
           max(expected_loss) FILTER (loss_place = targeted_customers) AS last_expected_loss
    FROM reaches LEFT JOIN ranked ON loss_place <= targeted_customers GROUP BY reach_pct, targeted_customers
)
SELECT * EXCLUDE (last_expected_loss), {_ROI_COLUMNS}, last_expected_loss FROM sums
"""
