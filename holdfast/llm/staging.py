"""Stage intermediate tables in shared storage so that they survive executor loss.

Unlike a checkpoint, a Parquet table is compact, supports column pruning, and gives Spark accurate size
statistics for planning the next join, so query plans stay small and efficient in iterative jobs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from holdfast.runtime import new_scratch_path, session_settings
from holdfast.sources.files import temporary_folder

Store = Callable[[DataFrame], DataFrame]

# Shuffle files are never reused once the table is written, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stage_result(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to a scratch table that is retained for later reads."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "table"))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``stage_result`` whose tables are deleted when the context exits."""
    with temporary_folder(spark) as temp_dir:
        yield lambda df: _write_and_reload(df, f"{temp_dir}/{uuid.uuid4().hex}")


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
