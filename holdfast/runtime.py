"""Spark session setup, shared scratch storage, and size-checked collect and broadcast helpers."""

from __future__ import annotations

import math
import statistics
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum number of rows to collect to the driver or broadcast.
MAX_SMALL_TABLE_ROWS = 500_000

_MAX_CONCURRENT_JOBS = 8

# Target on-disk input size per task. Rows take 20 to 40 times their Parquet size when sorted or aggregated.
_TASK_BYTES = 8 << 20

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to spark-submit applies."""
    builder = SparkSession.builder.appName("holdfast").config(
        map=_SESSION_DEFAULTS | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply Spark settings, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="holdfast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/holdfast-{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_cache_capacity_bytes(spark: SparkSession) -> int:
    """Estimate the total executor memory available for caching, in bytes."""
    memory_status = (
        spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().toList()
    )
    capacities = [
        memory_status.apply(index)._1() for index in range(memory_status.size())
    ]
    # One entry is the driver, which caches data only in local mode.
    return statistics.median_low(capacities) * max(len(capacities) - 1, 1)


def estimate_task_count(frame: DataFrame, growth: float = 1) -> int:
    """Estimate the tasks needed to sort or aggregate without spilling, given a row expansion factor of ``growth``.

    Uses source file sizes and does not trigger a Spark job. Returns 0 if the DataFrame has no file sources.
    """
    leaves = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    relations = (scan.relation() for scan in scans)
    input_bytes = sum(
        rel.sizeInBytes()
        for rel in relations
        if rel.getClass().getSimpleName() == "HadoopFsRelation"
    )
    return math.ceil(input_bytes * growth / _TASK_BYTES)


def spread(frame: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, using ``tasks`` partitions if that exceeds session parallelism, else Spark's default."""
    if _exceeds_session_parallelism(frame.sparkSession, tasks):
        return frame.repartition(tasks, *keys)
    return frame.repartition(*keys)


@contextmanager
def small_tasks(frame: DataFrame) -> Iterator[None]:
    """Temporarily limit scan and shuffle partition sizes so a large DataFrame runs as more, smaller tasks."""
    spark = frame.sparkSession
    num_tasks = estimate_task_count(frame)
    settings = {
        # These two are doubled to allow for file open cost and for shuffle data being less compact.
        "spark.sql.files.maxPartitionBytes": str(2 * _TASK_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(2 * _TASK_BYTES),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            max(num_tasks, get_shuffle_partitions(spark))
        ),
    }
    with session_settings(
        spark, settings if _exceeds_session_parallelism(spark, num_tasks) else {}
    ):
        yield


def _exceeds_session_parallelism(spark: SparkSession, tasks: int) -> bool:
    return tasks > min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )


def collect_small(frame: DataFrame) -> list[Row]:
    """Collect a small DataFrame (settings, calendars, model parameters), raising if it exceeds the row limit."""
    rows = frame.limit(MAX_SMALL_TABLE_ROWS + 1).collect()
    if len(rows) > MAX_SMALL_TABLE_ROWS:
        raise ValueError(
            f"expected at most {MAX_SMALL_TABLE_ROWS} rows of {frame.columns}"
        )
    return rows


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from local rows, raising if there are too many to broadcast."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    if len(records) > MAX_SMALL_TABLE_ROWS:
        raise ValueError(
            f"expected at most {MAX_SMALL_TABLE_ROWS} rows of {struct_type.names}"
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def broadcast_small(frame: DataFrame) -> DataFrame:
    """Collect the DataFrame and return a copy with a broadcast hint, raising if it exceeds the row limit."""
    return F.broadcast(
        create_small_table(frame.sparkSession, collect_small(frame), frame.schema)
    )


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    at_once: int = _MAX_CONCURRENT_JOBS,
) -> list[Any]:
    """Run independent Spark actions concurrently, at most ``at_once`` at a time, and return their results in order."""
    with ThreadPoolExecutor(min(at_once, _MAX_CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
