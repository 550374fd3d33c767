"""Commit log for atomic table updates.

A job writes its data to a directory that is not yet visible to readers, then commits a small JSON
state that references it. If the job fails before the commit, readers see no change.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from holdfast.sources import files


@dataclass(frozen=True)
class CommitLog:
    """A directory of sequentially numbered JSON commits, the latest of which holds the current state."""

    spark: SparkSession
    path: str

    def latest(self) -> Any:
        """Return the latest committed state, or None if the log is empty."""
        commit_files = files.list_entry_names(self.spark, self.path)
        return (
            json.loads(files.read_text(self.spark, f"{self.path}/{commit_files[-1]}"))
            if commit_files
            else None
        )

    def commit(self, state: Any) -> None:
        """Atomically commit ``state`` as the next version. Dates and timestamps are serialized as strings."""
        version = len(files.list_entry_names(self.spark, self.path))
        files.write_text_atomic(
            self.spark,
            f"{self.path}/{version:010}.json",
            json.dumps(state, default=str, indent=1),
        )
