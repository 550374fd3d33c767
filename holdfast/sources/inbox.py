"""Delivered CSV files, laid out as ``<inbox>/file_name=<name>/delivered_at=<time>/<any parts>``."""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.exports import DELIVERY_KEY, RECORD_FIELDS
from holdfast.runtime import create_small_table
from holdfast.sources import files
from holdfast.sources.csv_files import read_records

_PARTITION_SCHEMA = "file_name string, delivered_at timestamp_ntz"

# Spark's placeholder for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# An archive stores record boundaries, even for malformed records. To preserve them, a restored inbox has
# one record per line, with these characters percent-encoded, and is identified by this marker file.
_RESTORED = "_restored"
_ESCAPES = (
    ("%", "%25"),
    ("\n", "%0A"),
    ("\r", "%0D"),
    ("\N{ZERO WIDTH NO-BREAK SPACE}", "%EF%BB%BF"),
)


def list_inbox(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """List deliveries using only partition directory names, including deliveries of empty files."""
    partitions = {
        tuple(path.split("/")[-3:-1])
        for path in files.matching(spark, f"{inbox_dir}/*=*/*=*/[^._]*")
    }
    partition_values = (
        [unquote(name.partition("=")[2], "latin-1") for name in dir_names]
        for dir_names in sorted(partitions)
    )
    schema = pa.schema(dict.fromkeys(DELIVERY_KEY, pa.string()))
    deliveries = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(DELIVERY_KEY, values)) for values in partition_values], schema
        )
    )
    return deliveries.selectExpr(
        f"replace(file_name, '{_HIVE_DEFAULT_PARTITION}') AS file_name",
        "CAST(delivered_at AS TIMESTAMP_NTZ)",
    )


def read_inbox(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Read all delivered files, returning one row per record."""
    schema = f"record_text string, {_PARTITION_SCHEMA}"
    if files.exists(spark, inbox_dir) and not files.has_entries(spark, inbox_dir):
        return create_small_table(spark, [], schema)
    if files.exists(spark, f"{inbox_dir}/{_RESTORED}"):
        decoded_text = _replaced(
            (escape, character) for character, escape in reversed(_ESCAPES)
        )
        records = (
            spark.read.schema(schema)
            .text(inbox_dir)
            .withColumn("record_text", decoded_text)
        )
    else:
        records = read_records(spark, inbox_dir, len(RECORD_FIELDS), _PARTITION_SCHEMA)
    return records.fillna("", ["file_name"])


def write_inbox(records: DataFrame, inbox_dir: str) -> None:
    """Restore archived records to a new inbox, partitioned by delivery. Large deliveries span multiple part files."""
    sorted_df = records.repartitionByRange(
        *DELIVERY_KEY, "record_id"
    ).sortWithinPartitions(*DELIVERY_KEY, "record_id")
    sorted_df.select(_replaced(_ESCAPES), *DELIVERY_KEY).write.partitionBy(
        *DELIVERY_KEY
    ).text(inbox_dir)
    files.write_text(records.sparkSession, f"{inbox_dir}/{_RESTORED}", "")


def _replaced(replacements: Iterable[tuple[str, str]]) -> Column:
    text = F.col("record_text")
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
