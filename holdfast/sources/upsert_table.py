"""Merge-on-read Parquet table for streaming upserts. Write cost scales with the changes, not the table size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.sources import files

BATCH_COLUMN = "_batch"
_PRESENT_COLUMN = "_present"


@dataclass(frozen=True)
class UpsertTable:
    """Keyed table in which each batch writes only changed keys, and reads resolve each key to its latest batch.

    Batch writes are idempotent, which makes the sink exactly-once. A full snapshot is written every
    ``snapshot_every`` batches, and readers skip earlier data. A running stream then deletes the
    :meth:`obsolete` directories that it created. The number of rows per key must be small.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    snapshot_every: int = 30

    def upsert(
        self, df: DataFrame, batch_id: int, clear: DataFrame | None = None
    ) -> None:
        """Replace all rows for the keys in ``df``, and delete the rows for any other keys in ``clear``."""
        changes_df = df.withColumn(_PRESENT_COLUMN, F.lit(True))
        if clear is not None:
            tombstones_df = clear.select(*self.key).withColumn(
                _PRESENT_COLUMN, F.lit(False)
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(
            changes_df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")),
            f"changes-{batch_id}",
        )
        if (batch_id + 1) % self.snapshot_every == 0 and batch_id not in self._finished(
            "snapshot"
        ):
            self._write(
                self._newest(self.log(before=batch_id + 1)), f"snapshot-{batch_id}"
            )
            for path in self.obsolete():
                files.remove_owned_dir(self.spark, path)

    def obsolete(self) -> list[str]:
        """List directories superseded by the second-latest snapshot. Later ones are needed if a batch is replayed."""
        previous_snapshot_id = max(self._finished("snapshot")[:-1], default=-1)
        change_dirs = (
            f"changes-{batch_id}"
            for batch_id in self._finished("changes", before=previous_snapshot_id + 1)
        )
        snapshot_dirs = (
            f"snapshot-{batch_id}"
            for batch_id in self._finished("snapshot", before=previous_snapshot_id)
        )
        return [
            f"{self.path}/{dir_name}" for dir_name in (*change_dirs, *snapshot_dirs)
        ]

    def has_batches(self, before: float = inf) -> bool:
        """Return whether any batch with an ID less than ``before`` has been committed."""
        return bool(self._folders(before))

    def log(self, before: float = inf) -> DataFrame:
        """Read the latest snapshot and subsequent changes with their ``_batch``, including superseded rows."""
        paths = self._folders(before)
        if not paths:
            raise FileNotFoundError(f"no batch has been stored in {self.path}")
        return self.spark.read.parquet(*paths)

    def read(self, before: float = inf, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, or the state just before batch ``before``, optionally filtered to ``keys``."""
        log_df = self.log(before)
        filtered_df = (
            log_df if keys is None else log_df.join(keys, list(self.key), "left_semi")
        )
        return self._newest(filtered_df).select(
            *(
                name
                for name in log_df.columns
                if name not in (BATCH_COLUMN, _PRESENT_COLUMN)
            )
        )

    def _newest(self, log_df: DataFrame) -> DataFrame:
        batch_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc(BATCH_COLUMN))
        )
        return (
            log_df.withColumn("_age", batch_rank)
            .filter((F.col("_age") == 1) & F.col(_PRESENT_COLUMN))
            .drop("_age")
        )

    def _write(self, df: DataFrame, dir_name: str) -> None:
        if not files.exists(self.spark, f"{self.path}/{dir_name}"):
            files.create_owned_dir(self.spark, f"{self.path}/{dir_name}")
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.path}/{dir_name}", mode="overwrite")

    def _finished(
        self, prefix: str, after: float = -inf, before: float = inf
    ) -> list[int]:
        batch_ids = sorted(
            map(int, files.list_entry_names(self.spark, self.path, f"{prefix}-"))
        )
        candidate_ids = (
            batch_id for batch_id in batch_ids if after < batch_id < before
        )
        return [
            batch_id
            for batch_id in candidate_ids
            if files.exists(self.spark, f"{self.path}/{prefix}-{batch_id}/_SUCCESS")
        ]

    def _folders(self, before: float) -> list[str]:
        snapshot_ids = self._finished("snapshot", before=before)[-1:]
        change_ids = self._finished("changes", *snapshot_ids, before=before)
        return [f"{self.path}/snapshot-{batch_id}" for batch_id in snapshot_ids] + [
            f"{self.path}/changes-{batch_id}" for batch_id in change_ids
        ]
