"""DuckDB reference SQL for the queries in :mod:`holdfast.queries.predictions`."""

from holdfast.queries.transactions_sql import DATED_LINES

EXPECTED_VALUES = """
    spend_prob * pred_revenue_if_spend AS expected_revenue,
    (1 - churn_prob) * (spend_prob * pred_revenue_if_spend) AS expected_clv,
    churn_prob * (spend_prob * pred_revenue_if_spend) AS expected_loss
"""

_ALL_VERSIONS = f"""
SELECT *, {EXPECTED_VALUES}
FROM (
    SELECT DISTINCT cutoff_date, customer_id, run_id,
           if(isfinite(churn_prob), churn_prob, NULL) AS churn_prob,
           if(isfinite(spend_prob), spend_prob, NULL) AS spend_prob,
           if(isfinite(pred_revenue_if_spend), pred_revenue_if_spend, NULL) AS pred_revenue_if_spend
    FROM score_runs
)
"""

_RISK_BAND = "if(churn_prob IS NULL, 0, least(5, 1 + floor(5 * churn_prob)))::INT"

PREDICTION_STORE = f"SELECT * FROM ({_ALL_VERSIONS}) QUALIFY run_id = max(run_id) OVER (PARTITION BY cutoff_date)"

LATEST_PREDICTIONS = f"""
SELECT * EXCLUDE (run_id) FROM ({PREDICTION_STORE}) WHERE cutoff_date = (SELECT max(cutoff_date) FROM score_runs)
"""

VIEW_AFTER_EACH_RUN = f"""
WITH stored AS (
    SELECT published, versions.*, cutoff_date = max(cutoff_date) OVER (PARTITION BY published) AS served
    FROM (SELECT DISTINCT run_id AS published FROM score_runs) JOIN ({_ALL_VERSIONS}) versions ON run_id <= published
    QUALIFY run_id = max(run_id) OVER (PARTITION BY published, cutoff_date)
)
SELECT published AS run_id, count(DISTINCT cutoff_date) AS stored_cutoffs, count(*) AS stored_rows,
       max(cutoff_date) AS latest_cutoff, max(stored.run_id) FILTER (served) AS served_run_id,
       count(*) FILTER (served) AS customers, coalesce(sum(expected_clv) FILTER (served), 0) AS total_expected_clv,
       coalesce(sum(expected_loss) FILTER (served), 0) AS total_expected_loss
FROM stored GROUP BY published
"""

DEDUPE_PREDICTIONS = f"""
SELECT * FROM ({_ALL_VERSIONS}) QUALIFY run_id = max(run_id) OVER (PARTITION BY cutoff_date, customer_id)
"""

SCORE_VERSION_DIFF = f"""
WITH scores AS (
    SELECT *, row_number() OVER (
        PARTITION BY cutoff_date, run_id ORDER BY expected_loss DESC NULLS LAST, customer_id) AS place
    FROM ({_ALL_VERSIONS})
),
pairs AS (
    SELECT *, lag(run_id) OVER (PARTITION BY cutoff_date ORDER BY run_id) AS previous_run_id
    FROM (SELECT DISTINCT cutoff_date, run_id FROM scores) QUALIFY previous_run_id IS NOT NULL
),
newer AS (SELECT p.*, customer_id, churn_prob, place FROM pairs p JOIN scores USING (cutoff_date, run_id)),
older AS (
    SELECT p.*, customer_id, churn_prob, place
    FROM pairs p JOIN scores s ON s.cutoff_date = p.cutoff_date AND s.run_id = p.previous_run_id
)
SELECT cutoff_date, run_id, previous_run_id,
       count(*) FILTER (older.place IS NULL) AS added, count(*) FILTER (newer.place IS NULL) AS removed,
       count(newer.place + older.place) AS kept,
       avg(abs(newer.churn_prob - older.churn_prob)) AS mean_abs_churn_change,
       max(abs(newer.churn_prob - older.churn_prob)) AS max_abs_churn_change,
       count(*) FILTER (newer.place <= 500 AND older.place <= 500) AS shared_targets
FROM newer FULL JOIN older USING (cutoff_date, run_id, previous_run_id, customer_id) GROUP BY ALL
"""

RISK_MIGRATION = f"""
WITH store AS (SELECT *, {_RISK_BAND} AS band FROM ({PREDICTION_STORE})),
pairs AS (
    SELECT cutoff_date AS from_cutoff, lead(cutoff_date) OVER (ORDER BY cutoff_date) AS to_cutoff
    FROM (SELECT DISTINCT cutoff_date FROM store) QUALIFY to_cutoff IS NOT NULL
),
earlier AS (FROM pairs JOIN store ON cutoff_date = from_cutoff),
later AS (FROM pairs JOIN store ON cutoff_date = to_cutoff),
moves AS (
    SELECT from_cutoff, to_cutoff, coalesce(earlier.band, 0) AS from_band, coalesce(later.band, 0) AS to_band,
           count(*) AS customers, coalesce(sum(earlier.expected_clv), 0) AS from_expected_clv
    FROM earlier FULL JOIN later USING (from_cutoff, to_cutoff, customer_id) GROUP BY ALL
)
SELECT * EXCLUDE (from_expected_clv), customers / sum(customers) OVER (PARTITION BY from_cutoff, from_band) AS share,
       from_expected_clv
FROM moves
"""

REVENUE_BY_RISK_BAND = f"""
SELECT date_trunc('month', day)::DATE AS invoice_month, {_RISK_BAND} AS risk_band, count(*) AS line_count,
       count(DISTINCT l.customer_id) AS customers, coalesce(sum(net), 0)::DOUBLE AS net_revenue
FROM ({DATED_LINES}) l ASOF LEFT JOIN ({PREDICTION_STORE}) s ON l.customer_id = s.customer_id AND day >= cutoff_date
GROUP BY ALL
"""
