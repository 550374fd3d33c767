"""DuckDB reference SQL for the queries in :mod:`holdfast.queries.features`."""

from holdfast.columns import MODEL_FEATURES

FEATURE_NAMES = str(list(MODEL_FEATURES))


def format_per_feature(template: str) -> str:
    """Format the template with each model feature name as ``{0}`` and join the results with commas."""
    return ", ".join(template.format(feature) for feature in MODEL_FEATURES)


def temporal_split_sql(table: str) -> str:
    """Build SQL that assigns the table's cutoffs to train or test in chronological order."""
    return f"""
    SELECT cutoff_date,
           if(row_number() OVER (ORDER BY cutoff_date) <= count(*) OVER () * 4 // 5, 'train', 'test') AS split
    FROM (SELECT DISTINCT cutoff_date FROM {table})
    """


SPLIT_SNAPSHOTS = f"SELECT * FROM customer_snapshots JOIN ({temporal_split_sql('customer_snapshots')}) USING (cutoff_date)"

FEATURE_VALUES = f"""
SELECT *, if(isfinite(raw), raw, NULL) AS value, list_position({FEATURE_NAMES}, feature) AS feature_order
FROM (
    SELECT cutoff_date, customer_id, split,
           unnest({FEATURE_NAMES}) AS feature, unnest([{format_per_feature("{0}::DOUBLE")}]) AS raw
    FROM ({SPLIT_SNAPSHOTS})
)
"""

_PIVOT_COLUMNS = format_per_feature("max(prepared) FILTER (feature = '{0}') AS {0}")


def _key_profile_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT (cutoff_date, customer_id)) AS distinct_keys,
       count(DISTINCT cutoff_date) AS cutoffs, count(DISTINCT customer_id) AS customers,
       max(cutoff_date) AS latest_cutoff,
       count(DISTINCT customer_id) FILTER (cutoff_date = (SELECT max(cutoff_date) FROM {table})) AS latest_customers
FROM {table}
"""


SNAPSHOT_PROFILE = f"{_key_profile_sql('customer_snapshots')} UNION ALL {_key_profile_sql('score_runs')}"

TEMPORAL_SPLIT = f"""
SELECT cutoff_date, split, count(*) AS row_count, count(*) FILTER (churn_label = 1) AS churned,
       count(*) FILTER (revenue_pred_window > 0) AS spenders
FROM ({SPLIT_SNAPSHOTS}) GROUP BY ALL
"""

HURDLE_LABELS = f"""
SELECT cutoff_date, customer_id, split, (revenue_pred_window > 0)::INT AS spend_label,
       CASE WHEN revenue_pred_window > 0 THEN ln(1 + revenue_pred_window) END AS log_revenue
FROM ({SPLIT_SNAPSHOTS})
"""

FEATURE_MATRIX = f"""
WITH cells AS ({FEATURE_VALUES})
SELECT cutoff_date, customer_id, split, coalesce(list(value ORDER BY feature_order) FILTER (usable), []) AS features
FROM (SELECT *, bool_or(split = 'train' AND value IS NOT NULL) OVER (PARTITION BY feature) AS usable FROM cells)
GROUP BY ALL
"""

_IMPUTED_VALUES = f"""
WITH cells AS ({FEATURE_VALUES})
SELECT cells.*, if(middle IS NULL, NULL, coalesce(value, middle)) AS filled
FROM cells
LEFT JOIN (SELECT feature, median(value) AS middle FROM cells WHERE split = 'train' GROUP BY ALL) USING (feature)
"""

IMPUTE_MEDIAN = f"""
SELECT cutoff_date, customer_id, split, {_PIVOT_COLUMNS}
FROM (SELECT *, filled AS prepared FROM ({_IMPUTED_VALUES})) GROUP BY ALL
"""

STANDARDIZE_FEATURES = f"""
WITH complete AS ({_IMPUTED_VALUES}),
moments AS (
    SELECT feature, avg(filled) AS mean, if(min(filled) < max(filled), stddev_pop(filled), 1) AS deviation
    FROM complete WHERE split = 'train' GROUP BY ALL
)
SELECT cutoff_date, customer_id, split, {_PIVOT_COLUMNS}
FROM (SELECT *, (filled - mean) / deviation AS prepared FROM complete LEFT JOIN moments USING (feature)) GROUP BY ALL
"""

MISSING_VALUE_PROFILE = f"""
WITH cells AS ({FEATURE_VALUES}),
counts AS (
    SELECT 'all' AS scope, feature, count(*) AS row_count, count(*) FILTER (raw IS NULL OR isnan(raw)) AS missing_count
    FROM cells GROUP BY feature
    UNION ALL
    SELECT 'train', feature, count(*) FILTER (split = 'train'), count(*) FILTER (split = 'train' AND value IS NULL)
    FROM cells GROUP BY feature
)
SELECT *, row_number() OVER (PARTITION BY scope ORDER BY missing_count DESC, feature)::INT AS position FROM counts
"""

CORRELATED_FEATURES = f"""
WITH cells AS (FROM ({FEATURE_VALUES}) WHERE value IS NOT NULL)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS pair_rows,
       round(abs(corr(a.value, b.value)), 3) AS abs_correlation
FROM cells a JOIN cells b USING (cutoff_date, customer_id) WHERE a.feature_order < b.feature_order
GROUP BY ALL HAVING abs(corr(a.value, b.value)) > 0.85 AND NOT isnan(corr(a.value, b.value))
"""

FEATURE_DRIFT = f"""
WITH cells AS ({FEATURE_VALUES}),
sorted AS (
    SELECT feature, coalesce(list(value ORDER BY value) FILTER (split = 'train' AND value IS NOT NULL), []) AS known
    FROM cells GROUP BY ALL
),
deciles AS (
    SELECT feature, list_distinct([known[(k * len(known) + 9) // 10] FOR k IN range(1, 10)]) AS edges FROM sorted
),
binned AS (
    SELECT if(split = 'test', cutoff_date, NULL) AS period, feature, len(edges) + 2 AS bins,
           if(value IS NULL, 0, 1 + len([edge FOR edge IN edges IF edge < value])) AS bin
    FROM cells JOIN deciles USING (feature)
),
periods AS (SELECT period, feature, bins, list(bin) AS taken, unnest(range(bins)) AS slot FROM binned GROUP BY 1, 2, 3),
shares AS (
    SELECT period, feature, bins, slot, len(taken) AS n, len([b FOR b IN taken IF b = slot]) AS hits,
           (hits + 0.5) / (n + 0.5 * bins) AS share
    FROM periods
)
SELECT period AS cutoff_date, feature, bins::INT AS bins, sum((share - p) * ln(share / p)) AS psi,
       max(hits / n) FILTER (slot = 0) AS missing_share
FROM (SELECT *, coalesce(max(share) FILTER (period IS NULL) OVER (PARTITION BY feature, slot), 1 / bins) p FROM shares)
WHERE period IS NOT NULL GROUP BY ALL
"""
