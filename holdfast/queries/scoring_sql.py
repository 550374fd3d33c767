"""DuckDB reference SQL for the queries in :mod:`holdfast.queries.scoring`. Trees are traversed node by node."""

from holdfast.queries.features_sql import FEATURE_NAMES, format_per_feature
from holdfast.queries.panel_sql import CUSTOMER_FEATURES
from holdfast.queries.predictions_sql import EXPECTED_VALUES


def _customer_value_sql(source_sql: str) -> str:
    return f"""
WITH RECURSIVE
cells AS (
    SELECT cutoff_date, customer_id, unnest({FEATURE_NAMES}) AS feature, unnest([{format_per_feature("{0}::DOUBLE")}]) AS raw
    FROM ({source_sql})
),
inputs AS (
    SELECT *, if(isfinite(raw), raw, fill_value) AS value
    FROM cells JOIN (SELECT model_name, intercept, unnest(inputs, recursive := true) FROM saved_models) USING (feature)
),
linear AS (
    SELECT cutoff_date, customer_id, model_name,
           intercept + coalesce(sum(weight * (value - center) / spread), 0) AS term,
           list(value ORDER BY list_position({FEATURE_NAMES}, feature)) AS vector
    FROM inputs GROUP BY cutoff_date, customer_id, model_name, intercept
),
tree_nodes AS (
    SELECT *, list_position({FEATURE_NAMES}, feature) AS slot
    FROM (SELECT tree_id, unnest(range(len(nodes)))::INT AS node, unnest(nodes, recursive := true) FROM saved_trees)
),
walk AS (
    SELECT cutoff_date, customer_id, model_name, vector, tree_id, 0 AS node
    FROM linear JOIN saved_trees USING (model_name)
    UNION ALL
    SELECT cutoff_date, customer_id, model_name, vector, tree_id,
           if(coalesce(vector[slot] < threshold, missing_left), left_child, right_child)
    FROM walk JOIN tree_nodes USING (tree_id, node) WHERE leaf_value IS NULL
),
terms AS (
    SELECT cutoff_date, customer_id, model_name, term FROM linear
    UNION ALL
    SELECT cutoff_date, customer_id, model_name, leaf_value FROM walk JOIN tree_nodes USING (tree_id, node)
    WHERE leaf_value IS NOT NULL
),
scores AS (
    SELECT cutoff_date, customer_id,
           1 / (1 + exp(-sum(term) FILTER (model_name = 'churn'))) AS churn_prob,
           1 / (1 + exp(-sum(term) FILTER (model_name = 'spend'))) AS spend_prob,
           greatest(exp(sum(term) FILTER (model_name = 'revenue')) - 1, 0) AS pred_revenue_if_spend
    FROM terms GROUP BY ALL
)
SELECT *, {EXPECTED_VALUES} FROM scores
"""


CUSTOMER_VALUE = _customer_value_sql("FROM customer_snapshots")

LIVE_CUSTOMER_SCORES = _customer_value_sql(CUSTOMER_FEATURES)

SCORE_CHURN_RISK = f"""
SELECT cutoff_date, customer_id, churn_prob, revenue_pred_window, churn_prob * revenue_pred_window AS risk_score
FROM ({CUSTOMER_VALUE}) JOIN customer_snapshots USING (cutoff_date, customer_id)
"""
