"""Storage layout for all job outputs under a single root directory."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.runtime import new_scratch_path
from holdfast.sources.commits import CommitLog
from holdfast.sources.fact_table import FactTable
from holdfast.sources.model_registry import ModelRegistry
from holdfast.sources.panel_table import PanelTable
from holdfast.sources.prediction_store import PredictionStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """Access to the tables under ``root``. Each job overwrites only its own tables."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @property
    def facts(self) -> FactTable:
        return FactTable(self.spark, self.root)

    @property
    def panel(self) -> PanelTable:
        return PanelTable(self.spark, self.root)

    @property
    def models(self) -> ModelRegistry:
        return ModelRegistry(self.spark, self.path("models"))

    @property
    def predictions(self) -> PredictionStore:
        return PredictionStore(self.spark, self.root)

    def path(self, name: str) -> str:
        """Return the path of the named table or file."""
        return f"{self.root}/{name}"

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Commit ``rows`` as a new version of a plain Parquet table and return the stored table."""
        version = uuid.uuid4().hex
        rows.write.parquet(self.path(f"{name}/{version}"))
        self._log(name).commit({"version": version, "schema": rows.schema.jsonValue()})
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table written by :meth:`replace`."""
        latest_commit = self._log(name).latest()
        if not latest_commit:
            raise LookupError(f"no table '{name}' is stored in {self.root}")
        reader = self.spark.read.schema(StructType.fromJson(latest_commit["schema"]))
        return reader.parquet(self.path(f"{name}/{latest_commit['version']}"))

    def report(self, topic: str, **metrics: Any) -> None:
        """Log a job's metrics and persist them as JSON under figures/."""
        log.info("%s: %s", topic, metrics)
        CommitLog(self.spark, self.path(f"figures/{topic}")).commit(metrics)

    def figures(self, topic: str) -> dict[str, Any] | None:
        """Return the latest metrics reported for ``topic``, if any."""
        return CommitLog(self.spark, self.path(f"figures/{topic}")).latest()

    def _log(self, name: str) -> CommitLog:
        return CommitLog(self.spark, self.path(f"{name}/_commits"))
