"""Customer value scores, partitioned by cutoff so that each cutoff can be overwritten independently."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.functions.dates import at_cutoffs
from holdfast.runtime import create_small_table
from holdfast.sources import files
from holdfast.sources.commits import CommitLog

_SCHEMA = """
    cutoff_date date, customer_id bigint, run_id bigint, churn_prob double, spend_prob double,
    pred_revenue_if_spend double, expected_revenue double, expected_clv double, expected_loss double
"""


@dataclass(frozen=True)
class PredictionStore:
    """Parquet table partitioned by ``cutoff_date``, with a materialized view of the latest cutoff at a fixed path.

    Any SQL engine can read both without a catalog. Spark replaces a partition only after all its new files
    are written, so a publish that fails during computation leaves the existing rows intact.
    """

    spark: SparkSession
    folder: str

    @property
    def path(self) -> str:
        """The table's root directory under ``folder``."""
        return f"{self.folder}/predictions"

    @property
    def latest_path(self) -> str:
        """The path of the latest view. ``SELECT * FROM parquet.`<this path>``` works in any session."""
        return f"{self.folder}/prediction_views/view=latest"

    def publish(self, scores: DataFrame) -> None:
        """Overwrite only the cutoff partitions present in ``scores``, then refresh the latest view."""
        _overwrite_partitions(
            scores.to(StructType.fromDDL(_SCHEMA)), self.path, "cutoff_date"
        )
        self._renew_view()

    def cutoffs(self) -> list[date]:
        """List the stored cutoffs in ascending order, using only partition directory names."""
        return [
            date.fromisoformat(name)
            for name in files.list_entry_names(self.spark, self.path, "cutoff_date=")
        ]

    def read(self) -> DataFrame:
        """Read the scores for all cutoffs."""
        schema = StructType.fromDDL(_SCHEMA)
        if not files.exists(self.spark, self.path):
            return create_small_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path).select(*schema.names)

    def latest(self) -> DataFrame:
        """Read the scores for the latest cutoff. Rescoring an older cutoff does not affect the result."""
        return self.read().filter(at_cutoffs(self.cutoffs()[-1:]))

    def _renew_view(self) -> None:
        """Refresh the view from the latest cutoff, unless its source files are unchanged."""
        views_dir = self.latest_path.rpartition("/")[0]
        lineage_log = CommitLog(self.spark, f"{views_dir}/_made_from")
        source_files = [
            files.list_entry_names(self.spark, f"{self.path}/cutoff_date={cutoff}")
            for cutoff in self.cutoffs()[-1:]
        ]
        if source_files and source_files != lineage_log.latest():
            _overwrite_partitions(
                self.latest().withColumn("view", F.lit("latest")), views_dir, "view"
            )
            lineage_log.commit(source_files)


def _overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy=partition_col
    )
