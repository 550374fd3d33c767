"""DuckDB reference SQL for the queries in :mod:`holdfast.queries.customers`."""

from holdfast.queries.panel_sql import CUSTOMER_FEATURES
from holdfast.queries.transactions_sql import DATED_LINES

TRAILING_ACTIVITY = f"""
WITH lines AS ({DATED_LINES}), days AS (SELECT DISTINCT customer_id, day AS activity_date FROM lines)
SELECT customer_id, activity_date,
       count(DISTINCT invoice_no) FILTER (day > activity_date - 30) AS invoice_count_30d,
       count(DISTINCT invoice_no) AS invoice_count_90d,
       count(*) FILTER (day > activity_date - 30) AS txn_count_30d, count(*) AS txn_count_90d,
       coalesce(sum(net) FILTER (day > activity_date - 30), 0)::DOUBLE AS net_revenue_30d,
       coalesce(sum(net), 0)::DOUBLE AS net_revenue_90d
FROM days JOIN lines USING (customer_id) WHERE day BETWEEN activity_date - 89 AND activity_date
GROUP BY customer_id, activity_date
"""

PURCHASE_CADENCE = f"""
WITH invoices AS (
    SELECT customer_id, invoice_no, min(day) AS invoice_day, count(*) AS line_count FROM ({DATED_LINES}) GROUP BY ALL
),
numbered AS (
    SELECT customer_id, row_number() OVER history AS invoice_seq, invoice_no, invoice_day, line_count,
           invoice_day - lag(invoice_day) OVER history AS days_since_previous
    FROM invoices WINDOW history AS (PARTITION BY customer_id ORDER BY invoice_day, invoice_no NULLS FIRST)
)
SELECT *, avg(days_since_previous) OVER (PARTITION BY customer_id ORDER BY invoice_seq) AS avg_days_between_invoices
FROM numbered
"""

COHORT_RETENTION = f"""
WITH lines AS (
    SELECT *, date_trunc('month', min(day) OVER (PARTITION BY customer_id))::DATE AS cohort_month FROM ({DATED_LINES})
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY ALL),
grid AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(day) FROM lines))))::INT
              AS months_since
    FROM cohorts
),
active AS (
    SELECT cohort_month, date_diff('month', cohort_month, day)::INT AS months_since,
           count(DISTINCT customer_id) AS buyers, sum(net) AS net
    FROM lines GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, coalesce(buyers, 0) AS active_customers,
       active_customers / cohort_size AS retention, coalesce(net, 0)::DOUBLE AS net_revenue,
       coalesce(sum(net) OVER (PARTITION BY cohort_month ORDER BY months_since), 0)::DOUBLE / cohort_size
           AS cumulative_value
FROM grid LEFT JOIN active USING (cohort_month, months_since)
"""

ACTIVE_DAYS = f"""
SELECT *, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next_day, max(day) OVER () AS last_day
FROM (SELECT DISTINCT customer_id, day FROM ({DATED_LINES}))
"""

REPURCHASE_CURVE = f"""
WITH spells AS (SELECT coalesce(next_day, last_day) - day AS days, next_day IS NOT NULL AS ended FROM ({ACTIVE_DAYS})),
endings AS (SELECT days AS gap_days, count(*) AS comebacks FROM spells WHERE ended GROUP BY ALL),
risks AS (SELECT gap_days, (SELECT count(*) FROM spells WHERE days >= gap_days) AS at_risk, comebacks FROM endings)
SELECT *, product(1 - comebacks / at_risk) OVER (ORDER BY gap_days) AS still_away FROM risks
"""


def _quintile_score_sql(expr: str) -> str:
    twice_rank = (
        f"2 * rank() OVER (ORDER BY {expr}) + count(*) OVER (PARTITION BY {expr}) - 1"
    )
    return f"((5 * ({twice_rank}) - 1) // (2 * count(*) OVER ()) + 1)::INT"


RFM_SEGMENTS = f"""
SELECT *, concat(r_score, f_score, m_score) AS segment
FROM (
    SELECT customer_id, recency_days_obs, invoice_count_obs, net_revenue_obs,
           {_quintile_score_sql("-recency_days_obs")} AS r_score, {_quintile_score_sql("invoice_count_obs")} AS f_score,
           {_quintile_score_sql("coalesce(net_revenue_obs, 0)")} AS m_score
    FROM ({CUSTOMER_FEATURES})
)
"""
