"""DuckDB reference SQL for the queries in :mod:`holdfast.queries.evaluation`."""

from holdfast.queries.campaigns_sql import target_lists_sql
from holdfast.queries.features_sql import temporal_split_sql
from holdfast.queries.predictions_sql import PREDICTION_STORE
from holdfast.queries.transactions_sql import DATED_LINES

_OUTCOMES = f"""
WITH lines AS ({DATED_LINES}),
complete AS (FROM ({PREDICTION_STORE}) WHERE cutoff_date + 104 <= (SELECT max(day) FROM lines)),
labelled AS (
    SELECT s.*, if(count(invoice_no) > 0, 0, 1) AS churn_label, coalesce(sum(net), 0)::DOUBLE AS revenue_pred_window
    FROM complete s LEFT JOIN lines l
      ON l.customer_id = s.customer_id AND day >= cutoff_date + 14 AND day < cutoff_date + 104
    GROUP BY ALL
)
SELECT *, churn_prob * revenue_pred_window AS risk_score FROM labelled JOIN ({temporal_split_sql("complete")}) USING (cutoff_date)
"""

_PROBABILITIES = f"""
FROM (
    SELECT cutoff_date, split, unnest(['churn', 'spend']) AS target, unnest([churn_prob, spend_prob]) AS p,
           unnest([churn_label, (revenue_pred_window > 0)::INT]) AS y
    FROM ({_OUTCOMES})
) WHERE p IS NOT NULL
"""


def _ranking_metrics_sql(source_sql: str, group_col: str) -> str:
    return f"""
SELECT {group_col}, count(*) AS row_count, sum(y)::BIGINT AS positives,
       if(min(y) < max(y), sum(y * (negatives_up_to - tied_negatives / 2)) / sum(y) / sum(1 - y), NULL) AS roc_auc,
       if(min(y) < max(y), sum(y * precision) / sum(y), NULL) AS average_precision
FROM (
    SELECT *, sum(1 - y) OVER (PARTITION BY {group_col} ORDER BY p) AS negatives_up_to,
           sum(1 - y) OVER (PARTITION BY {group_col}, p) AS tied_negatives,
           avg(y) OVER (PARTITION BY {group_col} ORDER BY p DESC) AS precision
    FROM ({source_sql})
) GROUP BY {group_col}
"""


def _top_percent_metrics_sql(score_col: str) -> str:
    return f"""
WITH test AS (
    SELECT *, row_number() OVER (ORDER BY {score_col} DESC NULLS LAST, customer_id, cutoff_date) AS place,
           revenue_pred_window::DECIMAL(18,2) AS revenue
    FROM ({_OUTCOMES}) WHERE split = 'test'
),
tops AS (
    SELECT top_pct, (SELECT count(*) FROM test) * top_pct // 100 AS top_rows
    FROM (VALUES (10), (20), (30)) t(top_pct)
)
SELECT '{score_col}' AS ranked_by, top_pct, top_rows, coalesce(sum(revenue), 0)::DOUBLE AS captured_revenue,
       coalesce(sum(revenue), 0) / nullif((SELECT sum(revenue) FROM test), 0) AS capture_share,
       coalesce(sum(risk_score), 0) AS risk
FROM tops LEFT JOIN test ON place <= top_rows GROUP BY top_pct, top_rows
"""


SCORE_OUTCOMES = f"""
SELECT cutoff_date, customer_id, split, churn_prob, spend_prob, pred_revenue_if_spend,
       churn_label, revenue_pred_window, risk_score
FROM ({_OUTCOMES})
"""

CLASSIFIER_METRICS = _ranking_metrics_sql(
    f"{_PROBABILITIES} AND split = 'test'", "target"
)

CHURN_QUALITY_BY_CUTOFF = _ranking_metrics_sql(
    f"{_PROBABILITIES} AND target = 'churn'", "cutoff_date"
)

REVENUE_METRICS = f"""
SELECT count(*) AS spenders, avg(abs(miss)) AS mae,
       if(count(DISTINCT actual) > 1, 1 - sum(miss * miss) / sum((actual - mean) ** 2), NULL) AS r2
FROM (
    SELECT revenue_pred_window AS actual, revenue_pred_window - pred_revenue_if_spend AS miss,
           avg(revenue_pred_window) OVER () AS mean
    FROM ({_OUTCOMES}) WHERE split = 'test' AND revenue_pred_window > 0 AND pred_revenue_if_spend IS NOT NULL
)
"""

CALIBRATION_TABLE = f"""
SELECT target, cutoff_date, least(9, floor(10 * p))::INT AS bin, count(*) AS row_count, sum(y)::BIGINT AS positives,
       avg(p) AS mean_prob, avg(y) AS observed_rate, avg((p - y) ** 2) AS brier
FROM ({_PROBABILITIES}) GROUP BY ALL
"""

REVENUE_CAPTURE = f"""
SELECT * EXCLUDE (risk) FROM (({_top_percent_metrics_sql("churn_prob")}) UNION ALL ({_top_percent_metrics_sql("risk_score")}))
"""

TOP_FRACTION_ECONOMICS = f"""
SELECT top_pct, top_rows AS targeted_customers, 0.15 * risk AS expected_prevented_revenue,
       top_rows::DOUBLE AS total_cost,
       0.15 * risk - top_rows AS net_uplift, (0.15 * risk - top_rows) / nullif(top_rows, 0) AS roi
FROM ({_top_percent_metrics_sql("risk_score")})
"""

TARGETING_BACKTEST = f"""
WITH outcomes AS (
    SELECT *, avg(churn_label) OVER (PARTITION BY cutoff_date) AS base_rate,
           dense_rank() OVER (ORDER BY cutoff_date) AS turn
    FROM ({_OUTCOMES})
),
lists AS ({target_lists_sql("FROM outcomes")})
SELECT a.cutoff_date, a.strategy, count(*) AS targeted, sum(a.churn_label)::BIGINT AS churned,
       avg(a.churn_label) / nullif(max(a.base_rate), 0) AS churn_lift,
       coalesce(sum(a.expected_loss), 0) AS expected_loss,
       sum(a.revenue_pred_window) AS realized_revenue, count(b.customer_id) AS repeat_targets
FROM lists a LEFT JOIN lists b ON b.strategy = a.strategy AND b.customer_id = a.customer_id AND b.turn = a.turn - 1
GROUP BY ALL
"""
