"""Helpers for reading corpus tables, keying documents, distributing rows evenly and sampling training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.ranking import top_rows
from holdfast.runtime import MAX_SMALL_TABLE_ROWS, broadcast_small, collect_small
from holdfast.sources.tables import table_path

_MAX_LONG = 2**63 - 1

# A skewed id accounts for more than 1 / _MAX_SKEWED_IDS of all rows, which bounds the number of skewed ids.
_MAX_SKEWED_IDS = 100_000


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def identity() -> list[Column]:
    """Return ``doc_order`` and ``digest``, which identify and order documents even with duplicate or null ids.

    Documents sort by ``doc_id``, nulls last. Rows with the same ``doc_id`` and ``text`` are treated as
    the same document.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_LONG))
    return [order.alias("doc_order"), F.xxhash64("doc_id", "text").alias("digest")]


DOCUMENT_KEY = ["doc_order", "digest"]


def nest_with_key(docs: DataFrame) -> DataFrame:
    """Select the document key and nest all columns in a ``row`` struct to avoid name collisions in joins."""
    return docs.select(*identity(), F.struct("*").alias("row"))


def distribution_hash(
    docs: DataFrame, *seed: Column, skew_threshold: int = 1024
) -> Column:
    """Return a pseudo-random long column for distributing the rows of ``docs`` evenly.

    The hash is based on id and text, so it is reproducible across clusters. Duplicate rows would all collide,
    so skewed ids (including null) with more than ``skew_threshold`` rows are also salted with the partition id.
    """
    key = F.xxhash64("doc_id")
    threshold = max(skew_threshold, docs.count() / _MAX_SKEWED_IDS)
    skewed_keys = [
        row[0]
        for row in collect_small(
            docs.groupBy(key).count().filter(F.col("count") > threshold)
        )
    ]
    salt = (
        [F.when(key.isin(skewed_keys), F.spark_partition_id())] if skewed_keys else []
    )
    return F.xxhash64(*seed, "doc_id", "text", *salt)


def bounded_sample(
    df: DataFrame, max_rows: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows per group, numbered by ``position``.

    Rows are selected by content hash, so the sample is independent of partitioning.
    A prefilter limits the shuffle to about twice the requested number of rows.
    """
    counts = broadcast_small(df.groupBy(*group_cols).agg(F.count("*").alias("rows")))
    with_counts = (
        df.join(counts, list(group_cols))
        if group_cols
        else df.withColumn("rows", F.lit(counts.first().rows))
    )
    hashed = with_counts.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64(*df.columns), 1)
    )
    candidates = hashed.filter(
        F.col("draw") / _MAX_LONG * F.col("rows") <= 2 * max_rows
    ).distinct()
    return top_rows(candidates, max_rows, [F.asc("draw")], group_cols).select(
        *df.columns, "position"
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, max_labels: int) -> DataFrame:
    """Sample up to ``max_labels`` labels, join them to ``docs`` and return distinct ``text`` and ``label`` pairs.

    ``labels`` must have ``doc_id`` and ``label``; rows with a null in either are dropped. The corpus is not
    shuffled unless ``max_labels`` is too large for a broadcast join.
    """
    sampled_labels = bounded_sample(
        labels.select("doc_id", "label").dropna(), max_labels
    ).drop("position")
    sampled_labels = (
        F.broadcast(sampled_labels)
        if max_labels <= MAX_SMALL_TABLE_ROWS
        else sampled_labels
    )
    return (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("text", "label")
        .distinct()
    )
