"""DuckDB SQL for the queries in :mod:`holdfast.queries.transactions`."""

_VALID_LINE_FILTER = (
    "customer_id IS NOT NULL AND unit_price > 0 AND quantity IS DISTINCT FROM 0"
)

REVENUE_COLUMNS = """
    (quantity * unit_price)::DOUBLE AS line_revenue,
    (CASE WHEN quantity < 0 THEN 0 ELSE quantity * unit_price END)::DOUBLE AS gross_revenue,
    (CASE WHEN quantity > 0 THEN 0 ELSE -quantity * unit_price END)::DOUBLE AS return_revenue,
    (quantity * unit_price)::DOUBLE AS net_revenue,
    coalesce(starts_with(invoice_no, 'C'), false) AS is_cancelled
"""

_EXACT_AMOUNTS = """
    quantity * unit_price AS net,
    CASE WHEN quantity < 0 THEN 0 ELSE quantity * unit_price END AS gross,
    CASE WHEN quantity > 0 THEN 0 ELSE -quantity * unit_price END AS returned
"""

DATED_LINES = f"""
SELECT *, invoice_date::DATE AS day, {_EXACT_AMOUNTS}
FROM invoice_lines WHERE {_VALID_LINE_FILTER} AND invoice_date IS NOT NULL
"""

CLEAN_TRANSACTIONS = (
    f"SELECT *, {REVENUE_COLUMNS} FROM invoice_lines WHERE {_VALID_LINE_FILTER}"
)

TRANSACTION_PROFILE = f"""
SELECT (SELECT count(*) FROM invoice_lines) AS raw_lines, count(*) AS clean_lines,
       count(DISTINCT customer_id) AS customers,
       min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date
FROM invoice_lines WHERE {_VALID_LINE_FILTER}
"""

FIELDS = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"

_RECORD_PATTERN = ",".join([r'("(?:[^"]|"")*"|[^",\r\n]*)'] * 8)
_RAW_FIELDS = ", ".join(
    f"regexp_extract(record_text, '^{_RECORD_PATTERN}$', {i}) AS r{i}"
    for i in range(1, 9)
)
_UNQUOTED_FIELDS = ", ".join(
    f"""nullif(CASE WHEN r{i} LIKE '"%' THEN replace(r{i}[2:-2], '""', '"') ELSE r{i} END, '') AS f{i}"""
    for i in range(1, 9)
)

_PARSED_RECORDS = f"""
WITH raw AS (SELECT *, {_RAW_FIELDS} FROM invoice_exports),
fields AS (SELECT *, {_UNQUOTED_FIELDS} FROM raw),
typed AS (
    SELECT *, f1 AS invoice_no, f2 AS stock_code, f3 AS description, try_cast(f4 AS BIGINT) AS quantity,
           try_strptime(f5, '%Y-%m-%d %H:%M:%S') AS invoice_date, try_cast(f6 AS DECIMAL(10,2)) AS unit_price,
           try_cast(split_part(f7, '.', 1) AS BIGINT) AS customer_id, f8 AS country
    FROM fields
)
SELECT *, delivered_at = max(delivered_at) OVER (PARTITION BY file_name) AS is_latest,
       CASE WHEN coalesce(record_text, '') = '' THEN 'blank'
            WHEN split_part(record_text, ',', 1) IN ('invoice_no', '"invoice_no"') THEN 'header'
            WHEN NOT regexp_full_match(record_text, '{_RECORD_PATTERN}') THEN 'bad_shape'
            WHEN NOT regexp_full_match(f4, '-?[0-9]{{1,9}}') THEN 'bad_quantity'
            WHEN f5 IS DISTINCT FROM strftime(invoice_date, '%Y-%m-%d %H:%M:%S') THEN 'bad_date'
            WHEN NOT regexp_full_match(f6, '-?[0-9]{{1,8}}([.][0-9]{{1,2}})?') THEN 'bad_price'
            WHEN NOT regexp_full_match(f7, '[0-9]{{1,18}}([.]0)?') THEN 'bad_customer'
            WHEN customer_id IS NULL THEN 'no_customer'
            WHEN quantity = 0 THEN 'zero_quantity'
            WHEN coalesce(unit_price, 0) <= 0 THEN 'no_price'
            ELSE 'kept' END AS outcome
FROM typed
"""

CURRENT_RECORDS = (
    f"SELECT * FROM ({_PARSED_RECORDS}) WHERE is_latest AND outcome = 'kept'"
)

VALIDATE_EXPORTS = f"""
SELECT file_name, delivered_at, outcome, count(*) AS records, min(record_id) AS first_record_id
FROM ({_PARSED_RECORDS}) GROUP BY ALL
"""

INGEST_TRANSACTIONS = f"SELECT {FIELDS}, {REVENUE_COLUMNS} FROM ({CURRENT_RECORDS})"


def merged_lines_sql(exports_table: str, delivery_agg: str = "max") -> str:
    """Build SQL that unions the history with valid records from each file's last ('max') or first ('min') delivery."""
    return f"""
    SELECT *, invoice_date::DATE AS day, {_EXACT_AMOUNTS}
    FROM (
        SELECT '(history)' AS source, {FIELDS} FROM invoice_lines WHERE {_VALID_LINE_FILTER}
        UNION ALL
        SELECT file_name, {FIELDS} FROM ({_PARSED_RECORDS.replace("invoice_exports", exports_table)})
        QUALIFY delivered_at = {delivery_agg}(delivered_at) OVER (PARTITION BY file_name) AND outcome = 'kept'
    )
    """


_SOURCE_SUMMARY_COLUMNS = """
    source, count(*) AS line_count, count(DISTINCT customer_id) AS customers,
    min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date
"""

MERGE_EXPORT_DELIVERIES = f"""
SELECT {_SOURCE_SUMMARY_COLUMNS},
       sum(gross)::DOUBLE AS gross_revenue, sum(returned)::DOUBLE AS return_revenue, sum(net)::DOUBLE AS net_revenue
FROM ({merged_lines_sql("invoice_exports")}) GROUP BY source
"""

MONTHLY_SOURCES = f"""
SELECT coalesce(strftime(invoice_date, '%Y-%m'), 'undated') AS invoice_month, {_SOURCE_SUMMARY_COLUMNS},
       sum(net)::DOUBLE AS net_revenue
FROM ({merged_lines_sql("outlet_exports")}) GROUP BY ALL
"""
