"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory under a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.transactions import clean

_EXPORT_SCHEMA = (
    "record_id bigint, file_name string, delivered_at timestamp_ntz, record_text string"
)

SCHEMAS = {
    "invoice_lines": """
        invoice_no string, stock_code string, description string, quantity bigint, invoice_date timestamp_ntz,
        unit_price decimal(10,2), customer_id bigint, country string, loaded_at timestamp_ntz
    """,
    "invoice_exports": _EXPORT_SCHEMA,
    "outlet_exports": _EXPORT_SCHEMA,
    "customer_snapshots": """
        cutoff_date date, customer_id bigint, txn_count_obs bigint, invoice_count_obs bigint,
        gross_revenue_obs double, return_revenue_obs double, net_revenue_obs double, avg_revenue_per_line_obs double,
        last_purchase_date_obs timestamp_ntz, first_purchase_date_obs timestamp_ntz,
        recency_days_obs bigint, tenure_days_obs bigint, active_days_obs bigint,
        invoice_count_30d bigint, invoice_count_90d bigint, txn_count_30d bigint, txn_count_90d bigint,
        net_revenue_30d double, net_revenue_90d double, avg_days_between_invoices double, return_ratio_obs double,
        churn_label int, revenue_pred_window double
    """,
    "score_runs": """
        customer_id bigint, cutoff_date date, run_id bigint, scored_at timestamp_ntz,
        churn_prob double, spend_prob double, pred_revenue_if_spend double
    """,
    "saved_models": """
        model_name string, intercept double,
        inputs array<struct<feature string, fill_value double, center double, spread double, weight double>>
    """,
    "saved_trees": """
        tree_id bigint, model_name string,
        nodes array<struct<feature string, threshold double, missing_left boolean,
                           left_child int, right_child int, cover bigint, leaf_value double>>
    """,
    "campaign_plans": """
        plan_id bigint, plan_name string, budget_eur decimal(12,2), cost_per_customer decimal(10,2),
        max_customers bigint, save_rate double, w_loss decimal(4,2)
    """,
    "window_settings": "setting_id bigint, observation_days int, gap_days int, prediction_days int, step_days int",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean ``invoice_lines``, keeping only valid rows."""
    return clean(read_table(spark, data_dir, "invoice_lines"))


def read_score_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the output of past scoring runs."""
    return read_table(spark, data_dir, "score_runs")


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``customer_snapshots`` with its stored schema. An explicit schema would mask missing features as nulls."""
    return spark.read.parquet(table_path(data_dir, "customer_snapshots"))
