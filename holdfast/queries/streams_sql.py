"""DuckDB SQL for the final results of the queries in :mod:`holdfast.queries.streams`."""

from holdfast.queries.campaigns_sql import SELECT_TARGETS
from holdfast.queries.customers_sql import ACTIVE_DAYS
from holdfast.queries.predictions_sql import PREDICTION_STORE
from holdfast.queries.scoring_sql import CUSTOMER_VALUE
from holdfast.queries.transactions_sql import (
    CURRENT_RECORDS,
    DATED_LINES,
    FIELDS,
    REVENUE_COLUMNS,
)

_REVENUE_TOTALS = """
    coalesce(sum(gross), 0)::DOUBLE AS gross_revenue, coalesce(sum(returned), 0)::DOUBLE AS return_revenue,
    coalesce(sum(net), 0)::DOUBLE AS net_revenue
"""

INGESTED_RECORDS = (
    f"SELECT record_id, file_name, {FIELDS}, {REVENUE_COLUMNS} FROM ({CURRENT_RECORDS})"
)

DAILY_REVENUE = f"""
SELECT day AS invoice_day, count(*) AS line_count, count(*) FILTER (invoice_no LIKE 'C%') AS cancelled_lines,
       count(*) FILTER (loaded_at::DATE > day + 1) AS late_lines, {_REVENUE_TOTALS}
FROM ({DATED_LINES}) GROUP BY day
"""

CUSTOMER_STATE = f"""
SELECT customer_id, count(*) AS txn_count, count(DISTINCT invoice_no) AS invoice_count,
       count(DISTINCT day) AS active_days,
       min(invoice_date) AS first_purchase_date, max(invoice_date) AS last_purchase_date, {_REVENUE_TOTALS}
FROM ({DATED_LINES}) GROUP BY customer_id
"""

OBSERVATION_WINDOWS = f"""
WITH lines AS ({DATED_LINES}),
cutoffs AS (
    FROM (SELECT DISTINCT day + unnest(range(1, 181))::INT AS cutoff_date FROM (SELECT DISTINCT day FROM lines))
    WHERE (cutoff_date - DATE '1970-01-01') % 30 = 0
)
SELECT cutoff_date, customer_id, count(*) AS txn_count_obs, count(*) FILTER (day >= cutoff_date - 30) AS txn_count_30d,
       cutoff_date - max(day) AS recency_days_obs, cutoff_date - min(day) AS tenure_days_obs,
       coalesce(sum(net), 0)::DOUBLE AS net_revenue_obs,
       coalesce(sum(net) FILTER (day >= cutoff_date - 30), 0)::DOUBLE AS net_revenue_30d
FROM cutoffs JOIN lines ON day >= cutoff_date - 180 AND day < cutoff_date GROUP BY cutoff_date, customer_id
"""

LAPSE_ALERTS = f"""
SELECT customer_id, day AS last_active_day, day + 91 AS alert_date, next_day AS returned_on
FROM ({ACTIVE_DAYS}) WHERE day + 91 <= coalesce(next_day, last_day)
"""

LATEST_SCORES = f"""
SELECT customer_id, cutoff_date, count(*) OVER (PARTITION BY customer_id) AS snapshots_seen,
       * EXCLUDE (customer_id, cutoff_date)
FROM ({CUSTOMER_VALUE}) QUALIFY cutoff_date = max(cutoff_date) OVER (PARTITION BY customer_id)
"""

TARGET_LISTS = f"""
SELECT cutoff_date,
       row_number() OVER (PARTITION BY cutoff_date ORDER BY expected_loss DESC NULLS LAST, customer_id) AS target_rank,
       customer_id, run_id, expected_loss
FROM ({PREDICTION_STORE}) QUALIFY target_rank <= 500
"""

TARGET_RESPONSE = f"""
SELECT t.customer_id, target_rank, expected_loss, count(day) AS line_count, min(invoice_date) AS first_response,
       coalesce(sum(net), 0)::DOUBLE AS net_revenue, count(invoice_no) > 0 AS retained
FROM ({SELECT_TARGETS}) t LEFT JOIN ({DATED_LINES}) l
  ON l.customer_id = t.customer_id AND day >= cutoff_date + 14 AND day < cutoff_date + 104
GROUP BY ALL
"""
