"""Panel storage: one Parquet partition per cutoff and write attempt, with a commit log of the active partitions."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.columns import PANEL_KEY
from holdfast.runtime import (
    create_small_table,
    small_tasks,
    spread,
    estimate_task_count,
)
from holdfast.settings import Windows
from holdfast.sources import files
from holdfast.sources.commits import CommitLog
from holdfast.sources.tables import SCHEMAS

AUDIT_COLUMNS = ("inserted_in", "updated_in")

_SCHEMA = f"{SCHEMAS['customer_snapshots']}, inserted_in int, updated_in int"


@dataclass(frozen=True)
class PanelState:
    """Panel metadata: the latest write attempt, the build inputs, and the attempt that committed each cutoff."""

    attempt: int
    windows: Windows
    loaded_through: datetime | None
    generation: int = 0
    finished: Mapping[date, int] = field(default_factory=dict)

    def keeping(self, cutoffs: Collection[date]) -> PanelState:
        """Return a copy of this state with ``finished`` filtered to the given cutoffs."""
        return replace(
            self,
            finished={
                cutoff: attempt
                for cutoff, attempt in self.finished.items()
                if cutoff in cutoffs
            },
        )


@dataclass(frozen=True)
class PanelTable:
    """Panel table with audit columns recording the attempts that inserted and last updated each row.

    Each attempt writes to its own partitions, which become visible only on commit. Readers therefore
    see the complete previous panel during a rebuild or refresh, and after a failed one.
    """

    spark: SparkSession
    folder: str

    @property
    def path(self) -> str:
        """The table's root directory under ``folder``. Nothing is written outside it."""
        return f"{self.folder}/panel"

    def state(self) -> PanelState | None:
        """Return the latest committed state, or None if no write has been attempted."""
        commit = self._log.latest()
        if not commit:
            return None
        loaded_through = commit["loaded_through"] and datetime.fromisoformat(
            commit["loaded_through"]
        )
        finished = {
            date.fromisoformat(cutoff): attempt
            for cutoff, attempt in commit["finished"].items()
        }
        return PanelState(
            commit["attempt"],
            Windows(**commit["windows"]),
            loaded_through,
            commit["generation"],
            finished,
        )

    def read(self, audited: bool = False, as_of: PanelState | None = None) -> DataFrame:
        """Read the committed cutoffs, as of the current state or an earlier one."""
        paths = [
            path
            for path in self._folders(as_of or self.state())
            if files.exists(self.spark, path)
        ]
        if paths:
            stored_df = (
                self.spark.read.option("basePath", self.path)
                .schema(_SCHEMA)
                .parquet(*paths)
            )
            df = stored_df.select(*StructType.fromDDL(_SCHEMA).names)
        else:
            df = create_small_table(self.spark, [], _SCHEMA)
        return df if audited else df.drop(*AUDIT_COLUMNS)

    def changes_since(self, attempt: int) -> DataFrame:
        """Return all rows with their ``change`` type since ``attempt``: 'inserted', 'updated' or 'unchanged'."""
        change_type = F.when(F.col("inserted_in") > attempt, "inserted").when(
            F.col("updated_in") > attempt, "updated"
        )
        return (
            self.read(audited=True)
            .withColumn("change", change_type.otherwise("unchanged"))
            .drop(*AUDIT_COLUMNS)
        )

    def differences_from(self, previous_state: PanelState) -> DataFrame:
        """Diff row values against an earlier state, returning rows with their ``change`` type, plus 'deleted' keys."""
        current_df = self.read()
        value_struct = F.struct(
            *(name for name in current_df.columns if name not in PANEL_KEY)
        )
        change_sql = """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
                         WHEN old <=> new THEN 'unchanged' ELSE 'updated' END AS change"""
        old_df = self.read(as_of=previous_state).select(
            *PANEL_KEY, value_struct.alias("old")
        )
        new_df = current_df.select(*PANEL_KEY, value_struct.alias("new"))
        num_tasks = max(estimate_task_count(old_df), estimate_task_count(new_df))
        joined_df = spread(new_df, num_tasks, *PANEL_KEY).join(
            spread(old_df, num_tasks, *PANEL_KEY), list(PANEL_KEY), "full"
        )
        return joined_df.selectExpr(*PANEL_KEY, "new.*", change_sql)

    def begin(self, state: PanelState) -> None:
        """Record an attempt before it writes, so later attempts cannot reuse its number or its uncommitted files."""
        self._record(replace(self.state() or state, attempt=state.attempt))

    def store(
        self, df: DataFrame, cutoffs: Collection[date], state: PanelState
    ) -> PanelState:
        """Replace ``cutoffs`` with ``df``, keep the other cutoffs committed in ``state``, and return the new state."""
        output_df = df.withColumn("written_in", F.lit(state.attempt))
        with small_tasks(output_df):
            output_df.write.parquet(
                self.path, mode="append", partitionBy=["cutoff_date", "written_in"]
            )
        return self._record(
            replace(
                state,
                finished={**state.finished, **dict.fromkeys(cutoffs, state.attempt)},
            )
        )

    def obsolete(self) -> list[str]:
        """List directories the current state does not reference. They are safe to delete when no job is running."""
        cutoff_dirs = (
            f"{self.path}/{name}"
            for name in files.list_entry_names(self.spark, self.path)
        )
        partition_dirs = {
            f"{cutoff_dir}/{name}"
            for cutoff_dir in cutoff_dirs
            for name in files.list_entry_names(self.spark, cutoff_dir)
        }
        return sorted(partition_dirs - set(self._folders(self.state())))

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/_commits")

    def _folders(self, state: PanelState | None) -> list[str]:
        finished = sorted(state.finished.items()) if state else []
        return [
            f"{self.path}/cutoff_date={cutoff}/written_in={attempt}"
            for cutoff, attempt in finished
        ]

    def _record(self, state: PanelState) -> PanelState:
        finished = {
            str(cutoff): attempt for cutoff, attempt in sorted(state.finished.items())
        }
        self._log.commit(asdict(state) | {"finished": finished})
        return state
