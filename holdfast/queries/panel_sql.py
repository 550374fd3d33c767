"""DuckDB reference SQL for the queries in :mod:`holdfast.queries.panel`.

These queries use range joins, distinct counts and ``lag`` to stay independent of the library's optimizations.
"""

from holdfast.queries.transactions_sql import DATED_LINES, merged_lines_sql

_ROLLING_CUTOFF_DATES = """
SELECT unnest(generate_series(first_day + 180, last_day - 104, INTERVAL 30 DAY))::DATE AS cutoff_date
FROM (SELECT min(day) AS first_day, max(day) AS last_day FROM lines)
"""


def _labelled_panel_sql(cutoffs_sql: str, lines_sql: str = DATED_LINES) -> str:
    return f"""
WITH lines AS ({lines_sql}), cutoffs AS ({cutoffs_sql}),
observed AS (SELECT * FROM cutoffs JOIN lines ON day >= cutoff_date - 180 AND day < cutoff_date),
features AS (
    SELECT cutoff_date, customer_id, count(*) AS txn_count_obs, count(DISTINCT invoice_no) AS invoice_count_obs,
           sum(gross)::DOUBLE AS gross_revenue_obs, sum(returned)::DOUBLE AS return_revenue_obs,
           sum(net)::DOUBLE AS net_revenue_obs, sum(net)::DOUBLE / count(net) AS avg_revenue_per_line_obs,
           max(invoice_date) AS last_purchase_date_obs, min(invoice_date) AS first_purchase_date_obs,
           cutoff_date - max(day) AS recency_days_obs, cutoff_date - min(day) AS tenure_days_obs,
           count(DISTINCT day) AS active_days_obs,
           count(DISTINCT invoice_no) FILTER (day >= cutoff_date - 30) AS invoice_count_30d,
           count(DISTINCT invoice_no) FILTER (day >= cutoff_date - 90) AS invoice_count_90d,
           count(*) FILTER (day >= cutoff_date - 30) AS txn_count_30d,
           count(*) FILTER (day >= cutoff_date - 90) AS txn_count_90d,
           sum(if(day >= cutoff_date - 30, net, 0))::DOUBLE AS net_revenue_30d,
           sum(if(day >= cutoff_date - 90, net, 0))::DOUBLE AS net_revenue_90d
    FROM observed GROUP BY cutoff_date, customer_id
),
gaps AS (
    SELECT cutoff_date, customer_id,
           min(day) - lag(min(day)) OVER (PARTITION BY cutoff_date, customer_id ORDER BY min(day)) AS gap
    FROM observed GROUP BY cutoff_date, customer_id, invoice_no
),
cadence AS (SELECT cutoff_date, customer_id, avg(gap) AS avg_days_between_invoices FROM gaps GROUP BY ALL),
future AS (
    SELECT cutoff_date, customer_id, count(invoice_no) AS invoiced, sum(net) AS revenue
    FROM cutoffs JOIN lines ON day >= cutoff_date + 14 AND day < cutoff_date + 104 GROUP BY ALL
)
SELECT features.*, avg_days_between_invoices,
       if(gross_revenue_obs > 0, round(return_revenue_obs * 100) / round(gross_revenue_obs * 100), 0)
           AS return_ratio_obs,
       if(invoiced > 0, 0, 1) AS churn_label, coalesce(revenue, 0)::DOUBLE AS revenue_pred_window
FROM features JOIN cadence USING (cutoff_date, customer_id) LEFT JOIN future USING (cutoff_date, customer_id)
"""


ROLLING_CUTOFFS = f"""
WITH lines AS ({DATED_LINES})
SELECT cutoff_date, cutoff_date - 180 AS observation_start, cutoff_date AS observation_end,
       cutoff_date AS gap_start, cutoff_date + 14 AS gap_end,
       cutoff_date + 14 AS prediction_start, cutoff_date + 104 AS prediction_end
FROM ({_ROLLING_CUTOFF_DATES})
"""

LATEST_WINDOWS = f"""
WITH lines AS ({DATED_LINES}),
placed AS (SELECT *, (SELECT max(day) FROM lines) - prediction_days - gap_days AS cutoff FROM window_settings)
SELECT setting_id, cutoff - observation_days AS observation_start, cutoff AS observation_end,
       cutoff AS gap_start, cutoff + gap_days AS gap_end,
       cutoff + gap_days AS prediction_start, cutoff + gap_days + prediction_days AS prediction_end,
       cutoff - observation_days >= (SELECT min(day) FROM lines) AS fits
FROM placed WHERE observation_days > 0 AND gap_days >= 0 AND prediction_days > 0 AND cutoff IS NOT NULL
"""

ROLLING_DATASET = _labelled_panel_sql(_ROLLING_CUTOFF_DATES)

SNAPSHOT_DATASET = f"""
SELECT * EXCLUDE (cutoff_date) FROM ({_labelled_panel_sql("SELECT max(day) - 104 AS cutoff_date FROM lines")})
"""

CUSTOMER_FEATURES = f"""
SELECT * EXCLUDE (churn_label, revenue_pred_window)
FROM ({_labelled_panel_sql("SELECT max(day) + 1 AS cutoff_date FROM lines")})
"""

RFM_FEATURES = f"""
SELECT cutoff_date, customer_id, COLUMNS('.*_obs$') FROM (SELECT * EXCLUDE (return_ratio_obs) FROM ({ROLLING_DATASET}))
"""

CUSTOMER_LABELS = f"SELECT cutoff_date, customer_id, churn_label, revenue_pred_window FROM ({ROLLING_DATASET})"

CHURN_RATE = f"""
SELECT cutoff_date, count(*) AS customers, sum(churn_label)::BIGINT AS churned,
       count(*) FILTER (revenue_pred_window > 0) AS spenders,
       churned / customers AS churn_rate, spenders / customers AS spend_rate
FROM ({ROLLING_DATASET}) GROUP BY cutoff_date
"""

_PREVIOUS_LOAD_WATERMARK = (
    "(SELECT max(loaded_at) - INTERVAL 30 DAY FROM invoice_lines)"
)

REFRESH_ROLLING_DATASET = f"""
WITH stored AS ({_labelled_panel_sql(_ROLLING_CUTOFF_DATES, f"{DATED_LINES} AND loaded_at < {_PREVIOUS_LOAD_WATERMARK}")}),
arrivals AS ({DATED_LINES} AND loaded_at >= {_PREVIOUS_LOAD_WATERMARK})
SELECT *, CASE
    WHEN NOT EXISTS (FROM stored s WHERE s.cutoff_date = p.cutoff_date AND s.customer_id = p.customer_id)
        THEN 'inserted'
    WHEN EXISTS (
        FROM arrivals a WHERE a.customer_id = p.customer_id
        AND (a.day - p.cutoff_date BETWEEN -180 AND -1 OR a.day - p.cutoff_date BETWEEN 14 AND 103)
    ) THEN 'updated'
    ELSE 'unchanged' END AS change
FROM ({ROLLING_DATASET}) p
"""

PANEL_AFTER_REDELIVERY = f"""
WITH stored AS ({_labelled_panel_sql(_ROLLING_CUTOFF_DATES, merged_lines_sql("outlet_exports", "min"))}),
refreshed AS ({_labelled_panel_sql(_ROLLING_CUTOFF_DATES, merged_lines_sql("outlet_exports"))}),
same AS (FROM stored INTERSECT FROM refreshed)
SELECT cutoff_date, customer_id, refreshed.* EXCLUDE (cutoff_date, customer_id), CASE
    WHEN stored.churn_label IS NULL THEN 'inserted'
    WHEN refreshed.churn_label IS NULL THEN 'deleted'
    WHEN same.churn_label IS NULL THEN 'updated'
    ELSE 'unchanged' END AS change
FROM refreshed FULL JOIN stored USING (cutoff_date, customer_id) LEFT JOIN same USING (cutoff_date, customer_id)
"""

WINDOW_SENSITIVITY = f"""
WITH lines AS ({DATED_LINES}),
valid AS (FROM window_settings WHERE observation_days > 0 AND gap_days >= 0 AND prediction_days > 0 AND step_days > 0),
cutoffs AS (
    SELECT *, unnest(generate_series(
        (SELECT min(day) FROM lines) + observation_days,
        (SELECT max(day) FROM lines) - gap_days - prediction_days,
        to_days(step_days)))::DATE AS cutoff
    FROM valid
),
active AS (
    SELECT DISTINCT setting_id, cutoff, customer_id
    FROM cutoffs JOIN lines ON day >= cutoff - observation_days AND day < cutoff
),
future AS (
    SELECT setting_id, cutoff, customer_id, count(invoice_no) AS invoiced, sum(net) AS revenue
    FROM cutoffs JOIN lines ON day >= cutoff + gap_days AND day < cutoff + gap_days + prediction_days GROUP BY ALL
),
rates AS (
    SELECT setting_id, count(*) AS pairs, avg(if(invoiced > 0, 0, 1)) AS churn_rate,
           avg(if(revenue > 0, 1, 0)) AS spend_rate
    FROM active LEFT JOIN future USING (setting_id, cutoff, customer_id) GROUP BY ALL
),
sizes AS (SELECT setting_id, count(cutoff) AS cutoffs FROM valid LEFT JOIN cutoffs USING (setting_id) GROUP BY ALL)
SELECT setting_id,
       CASE WHEN sizes.cutoffs > 0 THEN 'ok' WHEN sizes.cutoffs = 0 THEN 'no_cutoffs' ELSE 'invalid' END AS status,
       sizes.cutoffs, if(sizes.cutoffs IS NULL, NULL, coalesce(pairs, 0)) AS panel_rows, churn_rate, spend_rate
FROM window_settings LEFT JOIN sizes USING (setting_id) LEFT JOIN rates USING (setting_id)
"""

EXACT_WINDOW_PROFILE = f"""
WITH lines AS ({DATED_LINES})
SELECT cutoff_date, count(day) AS line_count, count(DISTINCT customer_id) AS customers,
       count(DISTINCT invoice_no) AS invoices
FROM ({_ROLLING_CUTOFF_DATES}) LEFT JOIN lines ON day >= cutoff_date - 180 AND day < cutoff_date GROUP BY ALL
"""
