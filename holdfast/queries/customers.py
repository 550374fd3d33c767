"""Queries that describe customer purchasing behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.clustering import customer_segments
from holdfast.operators import activity
from holdfast.operators.segments import rfm_grades
from holdfast.operators.split import newest_cutoff
from holdfast.queries.panel import customer_features
from holdfast.sources.tables import read_clean_lines, read_snapshots


def trailing_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 30- and 90-day invoice counts, line counts and net revenue per customer and active day."""
    return activity.trailing_activity(read_clean_lines(spark, data_dir))


def purchase_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice with the number of days since the customer's previous invoice."""
    return activity.purchase_cadence(read_clean_lines(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative revenue per customer for each monthly acquisition cohort."""
    return activity.cohort_retention(read_clean_lines(spark, data_dir))


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of time between purchases, to validate the churn horizon."""
    return activity.repurchase_curve(read_clean_lines(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score currently active customers on recency, frequency and monetary value (RFM)."""
    return rfm_grades(customer_features(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the customers in the latest snapshot into five behavioural segments."""
    return customer_segments(newest_cutoff(read_snapshots(spark, data_dir)))
