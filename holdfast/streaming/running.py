"""Helpers for reading file streams and running streaming queries into their output tables."""

from __future__ import annotations

import math
import posixpath
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdfast.runtime import new_scratch_path
from holdfast.sources import files
from holdfast.sources.tables import SCHEMAS, read_table, table_path
from holdfast.sources.upsert_table import UpsertTable

# State that grows with the customer count is kept off-heap in RocksDB, with changelog checkpointing.
_LARGE_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BATCH_BYTES = 64 << 30

_FILES_PER_REPLAYED_BATCH = 4

_query_start_lock = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A stream of ``updates`` with its micro-batch writer and output table reader.

    Spark stores offsets and state under ``checkpoint`` and retries an incomplete micro-batch with the
    same batch ID. Writes are idempotent, so a restart neither loses nor duplicates data. No job
    sets a watermark, so late data is never dropped.

    ``few_keys`` indicates that state is bounded by the number of calendar days and can stay on the heap.
    """

    updates: DataFrame
    store: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    checkpoint: str
    few_keys: bool = False

    def start(
        self, every: str | None = None, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query with the trigger interval ``every`` (e.g. '5 minutes'), or ``availableNow`` if omitted.

        ``state_partitions`` defaults to the session's shuffle partition count and is fixed at the first start.
        """
        spark = self.updates.sparkSession
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.updates.writeStream.outputMode("update").option(
            "checkpointLocation", self.checkpoint
        )
        settings = (
            {}
            if self.few_keys
            else {
                key: spark.conf.get(key, value)
                for key, value in _LARGE_STATE_CONFIG.items()
            }
        )
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with _query_start_lock, _override_session_config(spark, settings):
            return writer.foreachBatch(self.store).trigger(**trigger).start()

    def run(
        self, every: str | None = None, state_partitions: int | None = None
    ) -> None:
        """:meth:`start` the job and block until it terminates."""
        query = self.start(every, state_partitions)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self.run()
        return self.read()


def build_upsert_job(
    updates_df: DataFrame, path: str, key: Sequence[str], few_keys: bool = False
) -> StreamJob:
    """Build a job that upserts a streaming aggregation into the table at ``path`` by ``key``."""
    table = UpsertTable(updates_df.sparkSession, f"{path}/rows", key)
    return StreamJob(
        updates_df, table.upsert, table.read, f"{path}/checkpoint", few_keys
    )


def read_file_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    batch_bytes: int = BATCH_BYTES,
    names: str = "*",
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the schema of the named input table.

    Each micro-batch reads whole files up to ``batch_bytes``, but always at least one file.
    """
    # With the default maxFileAge, Spark would skip files moved in with a modification time over a week old.
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, pathGlobFilter=names, maxFileAge="36500d"
    )
    return reader.schema(SCHEMAS[table]).parquet(folder)


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: Callable[[DataFrame], StreamJob],
    batches: int = 2,
) -> DataFrame:
    """Backfill a job's output table from an entire input table and return the result.

    The first run reads a single file to fail fast on a bad schema or path. The second resumes from its
    checkpoint and reads the remaining files in roughly ``batches`` micro-batches, or more if they would
    exceed ``BATCH_BYTES``. Input files are streamed in place; if there are too few, they are split in a scratch copy.
    """
    source_df = read_table(spark, data_dir, table)
    if len(source_df.inputFiles()) <= batches:
        data_dir = new_scratch_path(spark, "replay")
        rows_per_file = math.ceil(
            source_df.count() / (batches * _FILES_PER_REPLAYED_BATCH)
        )
        source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            table_path(data_dir, table)
        )
        source_df = read_table(spark, data_dir, table)
    folder = table_path(data_dir, table)
    input_files = sorted(source_df.inputFiles())
    job(
        read_file_stream(spark, folder, table, names=posixpath.basename(input_files[0]))
    ).run()
    # Add half a file of headroom so that slightly uneven file sizes don't require an extra micro-batch.
    bytes_per_batch = math.ceil(
        files.size(spark, folder) * (1 / batches + 0.5 / len(input_files))
    )
    return job(
        read_file_stream(spark, folder, table, min(bytes_per_batch, BATCH_BYTES))
    ).catch_up()


@contextmanager
def _override_session_config(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session settings so that a query can copy them at startup."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
