"""Parquet fact table of cleaned invoice lines."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.functions.dates import loaded_after, timestamp_sql
from holdfast.operators.exports import MALFORMED_OUTCOMES, RECORD_FIELDS, parse
from holdfast.operators.skew import KeySet
from holdfast.operators.transactions import (
    MONTH,
    UNDATED,
    Extent,
    TradingSpan,
    invoice_month,
    with_revenue,
)
from holdfast.runtime import run_concurrently, create_small_table, small_tasks
from holdfast.sources import files
from holdfast.sources.commits import CommitLog

HISTORY_SOURCE = "(history)"

# Malformed records get a partition next to a load's month partitions, so one parsing pass writes both.
_QUARANTINE = "quarantine"

# On-disk bytes that one task sorts at a time. The data is about 30 times larger in memory.
_SORT_BYTES = 16 << 20

_OTHER_COLUMNS = """
    loaded_at timestamp_ntz, line_revenue double, gross_revenue double, return_revenue double, net_revenue double,
    is_cancelled boolean, source string, delivered_at timestamp_ntz, record_id bigint, record_text string, reason string
"""
_SIDE_TABLE_SCHEMAS = {
    "deliveries": "file_name string, delivered_at timestamp_ntz, loaded_at timestamp_ntz",
    "purged": "customer_id bigint, invoice_date timestamp_ntz, loaded_at timestamp_ntz",
}


@dataclass(frozen=True)
class _Manifest:
    """Table state visible to readers. ``generation`` is incremented on every full overwrite."""

    generation: int = 0
    types: dict[str, str] = field(default_factory=RECORD_FIELDS.copy)
    months: dict[str, list[str]] = field(default_factory=dict)
    # Load IDs per side table, uncompacted load IDs, and whether any of those loads may supersede existing lines.
    side_loads: dict[str, list[str]] = field(
        default_factory=lambda: {name: [] for name in _SIDE_TABLE_SCHEMAS}
    )
    loose: list[str] = field(default_factory=list)
    merged: bool = False
    loaded_through: str | None = None
    last_batch: int = -1

    @property
    def columns(self) -> StructType:
        fields_ddl = ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())
        return StructType.fromDDL(f"{fields_ddl}, {_OTHER_COLUMNS}, {MONTH} string")


@dataclass(frozen=True)
class FactTable:
    """Cleaned invoice lines with their ``source`` file, partitioned by load and ``invoice_month``.

    Every change writes a new load and then commits it, so a failed job leaves the table
    unchanged. Each load records its deliveries, and :meth:`read` excludes a delivery's lines
    once a newer delivery of the same file has been loaded.
    """

    spark: SparkSession
    folder: str

    @property
    def path(self) -> str:
        """The table's root directory under ``folder``. Nothing is written outside it."""
        return f"{self.folder}/fact_transactions"

    @property
    def generation(self) -> int:
        """The number of times the table has been fully overwritten."""
        return self._manifest().generation

    def read(self) -> DataFrame:
        """Return the current lines. Filtering on ``invoice_month`` prunes partitions."""
        manifest = self._manifest()
        return self._current(manifest, self._lines(manifest))

    def extent(self) -> Extent:
        """Return the date range, load watermark and generation, scanning only the first and last months."""
        manifest = self._manifest()
        lines = self._current(manifest, self._lines(manifest))
        months = sorted(
            {month for load_months in manifest.months.values() for month in load_months}
            - {UNDATED, _QUARANTINE}
        )

        def find_boundary_date(
            agg_func: Callable[[str], Column], ordered_months: Iterable[str]
        ) -> date | None:
            date_dfs = (
                lines.filter(F.col(MONTH) == month).agg(
                    F.to_date(agg_func("invoice_date"))
                )
                for month in ordered_months
            )
            return next(filter(None, (df.first()[0] for df in date_dfs)), None)

        min_date = find_boundary_date(F.min, months)
        max_date = find_boundary_date(F.max, reversed(months))
        loaded_through = manifest.loaded_through and datetime.fromisoformat(
            manifest.loaded_through
        )
        return Extent(
            min_date and TradingSpan(min_date, max_date),
            loaded_through,
            manifest.generation,
        )

    def withdrawn(self, since: datetime | None) -> DataFrame:
        """Return ``customer_id`` and ``invoice_date`` for lines superseded by deliveries loaded after ``since``."""
        manifest = self._manifest()
        superseded_keys = KeySet(
            self._replaced(manifest).filter(loaded_after(since)).drop("loaded_at")
        )
        purged_df = (
            self._side_table(manifest, "purged")
            .filter(loaded_after(since))
            .drop("loaded_at")
        )
        return (
            superseded_keys.keep(self._lines(manifest))
            .select(*purged_df.columns)
            .union(purged_df)
        )

    def deliveries(self) -> DataFrame:
        """Return all loaded deliveries, including those with no valid lines."""
        return self._side_table(self._manifest(), "deliveries")

    def quarantine(self) -> DataFrame:
        """Return all quarantined malformed records with their raw text and rejection reason."""
        malformed_df = self._stored(self._manifest()).filter(
            F.col(MONTH) == _QUARANTINE
        )
        return malformed_df.selectExpr(
            "record_id", "source AS file_name", "delivered_at", "record_text", "reason"
        )

    def replace_with_history(self, lines: DataFrame) -> None:
        """Overwrite the table with cleaned historical lines that have no source file, preserving their numeric types."""
        types = RECORD_FIELDS | {
            name: dtype
            for name, dtype in lines.dtypes
            if name in ("quantity", "unit_price")
        }
        empty_manifest = _Manifest(self.generation + 1, types)
        rows = lines.withColumns(
            {"source": F.lit(HISTORY_SOURCE), MONTH: invoice_month()}
        )
        manifest = self._with_load(
            empty_manifest, partial(self._write_rows, empty_manifest, rows), {}
        )
        (loaded_through,) = self._lines(manifest).agg(F.max("loaded_at")).first()
        self._commit(
            replace(manifest, loaded_through=loaded_through and str(loaded_through))
        )

    def replace_with_records(self, records: DataFrame, deliveries: DataFrame) -> None:
        """Overwrite the table with records from the given deliveries. Expects at most one delivery per file."""
        self._commit(
            self._with_records(_Manifest(self.generation + 1), records, deliveries)
        )

    def add_records(
        self, records: DataFrame, deliveries: DataFrame, batch_id: int | None = None
    ) -> None:
        """Append records from the given deliveries as a new load. Idempotent for a given streaming ``batch_id``."""
        manifest = self._manifest()
        if batch_id is None or batch_id > manifest.last_batch:
            manifest = replace(
                manifest,
                merged=True,
                last_batch=manifest.last_batch if batch_id is None else batch_id,
            )
            self._commit(self._with_records(manifest, records, deliveries))

    def compact(self, target_file_bytes: int = 256 << 20) -> None:
        """Rewrite each month with added or superseded lines into date-sorted files of about ``target_file_bytes``.

        Superseded lines are purged; only their customer IDs and dates are kept for the next panel refresh.
        Does nothing if there are no new loads. Unreferenced directories created by this process are
        deleted, and :meth:`obsolete` lists the rest.
        """
        manifest = self._manifest()
        if not manifest.loose:
            return
        superseded_keys = KeySet(self._replaced(manifest).drop("loaded_at"))
        superseded_df = superseded_keys.keep(self._lines(manifest))
        months = {
            month for load_id in manifest.loose for month in manifest.months[load_id]
        }
        months |= {
            month for (month,) in superseded_df.select(MONTH).distinct().collect()
        }
        purged_df = superseded_df.selectExpr(
            "customer_id",
            "to_timestamp_ntz(date(invoice_date))",
            timestamp_sql(manifest.loaded_through),
        )
        side_tables = {
            "deliveries": self._side_table(manifest, "deliveries").distinct(),
            "purged": self._side_table(manifest, "purged").union(purged_df).distinct(),
        }
        unchanged_months = {
            load_id: remaining
            for load_id, load_months in manifest.months.items()
            if (remaining := sorted(set(load_months) - months))
        }
        base_manifest = replace(
            manifest, months=unchanged_months, side_loads=_Manifest().side_loads
        )
        write_compacted = partial(
            self._write_folded, manifest, months, superseded_keys, target_file_bytes
        )
        self._commit(
            replace(
                self._with_load(base_manifest, write_compacted, side_tables),
                loose=[],
                merged=False,
            )
        )
        for path in self.obsolete():
            files.remove_owned_dir(self.spark, path)

    def obsolete(self) -> list[str]:
        """List directories the manifest does not reference. They are safe to delete when no job is running."""
        manifest, obsolete_paths = self._manifest(), []
        for load_id in files.list_entry_names(
            self.spark, f"{self.path}/lines", "load="
        ):
            if load_id not in manifest.months:
                obsolete_paths.append(self._folder(load_id))
            else:
                compacted_months = sorted(
                    set(self._months_in(load_id)) - set(manifest.months[load_id])
                )
                obsolete_paths += [
                    self._folder(load_id, month) for month in compacted_months
                ]
        for name, load_ids in manifest.side_loads.items():
            table_dir = f"{self.path}/{name}"
            obsolete_paths += [
                f"{table_dir}/{load_id}"
                for load_id in files.list_entry_names(self.spark, table_dir)
                if load_id not in load_ids
            ]
        return obsolete_paths

    def _manifest(self) -> _Manifest:
        return _Manifest(
            **CommitLog(self.spark, f"{self.path}/_commits").latest() or {}
        )

    def _commit(self, manifest: _Manifest) -> None:
        CommitLog(self.spark, f"{self.path}/_commits").commit(asdict(manifest))

    def _folder(self, load_id: str, month: str | None = None) -> str:
        return f"{self.path}/lines/load={load_id}" + (
            f"/{MONTH}={month}" if month else ""
        )

    def _months_in(self, load_id: str) -> list[str]:
        return files.list_entry_names(self.spark, self._folder(load_id), f"{MONTH}=")

    def _stored(self, manifest: _Manifest) -> DataFrame:
        """Read all lines and malformed records in the manifest, including superseded ones."""
        paths = [
            self._folder(load_id)
            for load_id, months in manifest.months.items()
            if months
        ]
        schema = manifest.columns
        if not paths:
            return create_small_table(self.spark, [], schema)
        reader = self.spark.read.option("basePath", f"{self.path}/lines").schema(
            manifest.columns.add("load", "string")
        )
        partitions_sql = ", ".join(
            f"'{load_id}/{month}'"
            for load_id, months in manifest.months.items()
            for month in months
        )
        return (
            reader.parquet(*paths)
            .filter(f"load || '/' || {MONTH} IN ({partitions_sql})")
            .select(schema.names)
        )

    def _lines(self, manifest: _Manifest) -> DataFrame:
        return (
            self._stored(manifest)
            .filter(F.col(MONTH) != _QUARANTINE)
            .drop("record_text", "reason")
        )

    def _current(self, manifest: _Manifest, lines: DataFrame) -> DataFrame:
        return (
            KeySet(self._replaced(manifest).drop("loaded_at")).drop(lines)
            if manifest.merged
            else lines
        )

    def _side_table(self, manifest: _Manifest, name: str) -> DataFrame:
        paths = [
            f"{self.path}/{name}/{load_id}" for load_id in manifest.side_loads[name]
        ]
        schema = _SIDE_TABLE_SCHEMAS[name]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_table(self.spark, [], schema)
        )

    def _replaced(self, manifest: _Manifest) -> DataFrame:
        """Return superseded deliveries, each with the latest load time of its file."""
        file_window = Window.partitionBy("file_name")
        return (
            self._side_table(manifest, "deliveries")
            .withColumn("latest", F.max("delivered_at").over(file_window))
            .withColumn("loaded_at", F.max("loaded_at").over(file_window))
            .filter("delivered_at < latest")
            .selectExpr("file_name AS source", "delivered_at", "loaded_at")
            .distinct()
        )

    def _write_rows(self, manifest: _Manifest, rows: DataFrame, load_id: str) -> None:
        """Write new rows without a shuffle. Each task sorts its whole input by month, so tasks must be small."""
        columns = (
            F.col(column.name).cast(column.dataType)
            for column in manifest.columns
            if column.name in rows.columns
        )
        with small_tasks(rows):
            rows.select(*columns).write.parquet(
                self._folder(load_id), "append", partitionBy=MONTH
            )

    def _write_folded(
        self,
        manifest: _Manifest,
        months: set[str],
        superseded_keys: KeySet,
        target_file_bytes: int,
        load_id: str,
    ) -> None:
        """Compact the given months into sorted files of about ``target_file_bytes``, dropping superseded lines.

        The data is already partitioned by month, so only months that need multiple files are shuffled.
        """
        stored_df = self._stored(manifest).filter(F.col(MONTH).isin(*months))
        is_valid = F.col(MONTH) != _QUARANTINE
        lines = superseded_keys.drop(stored_df.filter(is_valid)).drop(
            "record_text", "reason"
        )
        malformed_df = stored_df.filter(~is_valid)
        # The hash breaks ties so that lines with identical or null timestamps can span multiple files.
        range_keys = "invoice_date", F.hash(
            "customer_id", "invoice_no", "stock_code", "record_id"
        )

        def write_month(month: str) -> None:
            rows = (
                (malformed_df if month == _QUARANTINE else lines)
                .filter(F.col(MONTH) == month)
                .drop(MONTH)
            )
            source_dirs = (
                self._folder(source_load_id, month)
                for source_load_id, load_months in manifest.months.items()
                if month in load_months
            )
            size_bytes = sum(
                files.size(self.spark, source_dir) for source_dir in source_dirs
            )
            path = self._folder(load_id, month)
            if size_bytes > target_file_bytes:
                _write_sorted(
                    rows.repartitionByRange(
                        math.ceil(size_bytes / target_file_bytes), *range_keys
                    ),
                    path,
                )
            elif size_bytes > _SORT_BYTES and month not in (UNDATED, _QUARANTINE):
                _write_sorted_in_chunks(rows, math.ceil(size_bytes / _SORT_BYTES), path)
            else:
                _write_sorted(rows.coalesce(1), path)

        remaining_months = (
            lines.select(MONTH).union(malformed_df.select(MONTH)).distinct().collect()
        )
        run_concurrently(
            self.spark, *(partial(write_month, month) for (month,) in remaining_months)
        )

    def _with_records(
        self, manifest: _Manifest, records: DataFrame, deliveries: DataFrame
    ) -> _Manifest:
        now = datetime.now(UTC).replace(tzinfo=None)
        if manifest.loaded_through:
            now = max(
                now,
                datetime.fromisoformat(manifest.loaded_through)
                + timedelta(microseconds=1),
            )
        loaded_at = F.expr(timestamp_sql(now))
        is_malformed = F.col("outcome") != "kept"
        columns = {
            "source": F.col("file_name"),
            "loaded_at": loaded_at,
            "record_text": F.when(is_malformed, F.col("record_text")),
            "reason": F.when(is_malformed, F.col("outcome")),
            MONTH: F.when(is_malformed, _QUARANTINE).otherwise(invoice_month()),
        }
        rows = with_revenue(
            parse(records).filter(F.col("outcome").isin("kept", *MALFORMED_OUTCOMES))
        ).withColumns(columns)
        side_tables = {"deliveries": deliveries.withColumn("loaded_at", loaded_at)}
        new_manifest = self._with_load(
            manifest, partial(self._write_rows, manifest, rows), side_tables
        )
        return replace(new_manifest, loaded_through=str(now))

    def _with_load(
        self,
        manifest: _Manifest,
        write_lines: Callable[[str], None],
        side_tables: dict[str, DataFrame],
    ) -> _Manifest:
        """Stage an uncommitted load and return a manifest that includes it."""
        load_id = uuid.uuid4().hex
        writers = {
            f"{self.path}/{name}/{load_id}": df.write
            for name, df in side_tables.items()
        }
        for path in (self._folder(load_id), *writers):
            files.create_owned_dir(self.spark, path)
        side_writes = (
            partial(writer.parquet, path, "append") for path, writer in writers.items()
        )
        run_concurrently(self.spark, partial(write_lines, load_id), *side_writes)
        side_loads = {
            name: load_ids + [load_id] * (name in side_tables)
            for name, load_ids in manifest.side_loads.items()
        }
        months = manifest.months | {load_id: self._months_in(load_id)}
        return replace(
            manifest,
            months=months,
            side_loads=side_loads,
            loose=[*manifest.loose, load_id],
        )


def _write_sorted(rows: DataFrame, path: str) -> None:
    rows.sortWithinPartitions("invoice_date").write.parquet(path)


def _write_sorted_in_chunks(month_df: DataFrame, num_chunks: int, path: str) -> None:
    """Write a month's lines as one date-sorted file, sorting a few days at a time to avoid spilling."""
    spark = month_df.sparkSession
    day_col = F.dayofmonth("invoice_date")
    counts_by_day = dict(month_df.groupBy(day_col).count().collect())
    days_by_chunk, cumulative_count = {}, 0
    for day, count in sorted(counts_by_day.items()):
        days_by_chunk.setdefault(
            cumulative_count * num_chunks // sum(counts_by_day.values()), []
        ).append(day)
        cumulative_count += count
    with files.temporary_folder(spark) as temp_dir:
        chunks_by_path = {
            f"{temp_dir}/{chunk_id}": month_df.filter(day_col.isin(days)).coalesce(1)
            for chunk_id, days in days_by_chunk.items()
        }
        run_concurrently(
            spark,
            *(
                partial(_write_sorted, chunk_df, chunk_path)
                for chunk_path, chunk_df in chunks_by_path.items()
            ),
        )
        sorted_df = reduce(
            lambda left, right: left.union(right),
            map(spark.read.schema(month_df.schema).parquet, chunks_by_path),
        )
        sorted_df.coalesce(1).write.parquet(path)
