"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from holdfast import queries
from holdfast.columns import NON_FEATURE_COLUMNS
from holdfast.models.model import CHURN
from holdfast.operators.preparation import require_features
from holdfast.operators.targeting import SWEEP_WEIGHTS, select_targets, weight_sweep
from holdfast.plans import (
    end_to_end,
    ingest,
    panel,
    promotion,
    reporting,
    scoring,
    training,
)
from holdfast.runtime import build_session, create_small_table
from holdfast.settings import Settings
from holdfast.sources import files
from holdfast.sources.external import read_lines
from holdfast.sources.model_registry import ModelRegistry
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming import activity, alerts, targets
from holdfast.streaming.ingest import ingest_records
from holdfast.streaming.running import BATCH_BYTES, StreamJob, read_file_stream

_MAX_DISPLAY_ROWS = 30

_STREAM_INPUTS = {
    "ingest": "invoice_exports",
    "daily_revenue": "invoice_lines",
    "customer_state": "invoice_lines",
    "observation_windows": "invoice_lines",
    "lapse_alerts": "invoice_lines",
    "newest_scores": "customer_snapshots",
    "target_lists": "score_runs",
    "target_response": "invoice_lines",
}


class Commands:
    """Subcommand handlers. Each returns a DataFrame to display."""

    def __init__(self, args: Namespace) -> None:
        self.args = args
        self.settings = Settings.from_file(args.config) if args.config else Settings()
        self.spark = build_session(args.master)
        self.warehouse = Warehouse(self.spark, args.warehouse)

    def run(self) -> DataFrame:
        """Run the full pipeline, from invoice lines to target lists and the report."""
        lines_df = (
            read_lines(self.spark, self.args.lines, *self._layout())
            if self.args.lines
            else None
        )
        return end_to_end.run_all(
            lines_df,
            self.warehouse,
            self.settings,
            self.args.run_time,
            self.args.all_models,
        )

    def load(self) -> DataFrame:
        """Overwrite the fact table with the cleaned rows of an invoice line table."""
        ingest.import_lines(self.args.lines, self.warehouse.facts, *self._layout())
        return ingest.summarize_sources(self.warehouse.facts).orderBy("source")

    def ingest(self) -> DataFrame:
        """Overwrite the fact table with delivered CSV files, or merge them into it."""
        if self.args.merge:
            ingest.merge_inbox(self.args.inbox, self.warehouse.facts)
        else:
            ingest.ingest(self.args.inbox, self.warehouse.facts)
        return ingest.summarize_sources(self.warehouse.facts).orderBy("source")

    def compact(self) -> DataFrame:
        """Compact the fact table into a few files per month and list the directories that can now be deleted."""
        self.warehouse.facts.compact(self.args.file_mb << 20)
        return self.obsolete()

    def obsolete(self) -> DataFrame:
        """List the fact table and panel directories that are no longer referenced."""
        obsolete_dirs = (
            self.warehouse.facts.obsolete() + self.warehouse.panel.obsolete()
        )
        self.warehouse.report("obsolete", folders=obsolete_dirs)
        return create_small_table(self.spark, zip(obsolete_dirs), "folder string")

    def build_panel(self) -> DataFrame:
        """Rebuild the labelled panel, or the single snapshot if rolling is disabled."""
        facts = self.warehouse.facts
        return panel.build_model_table(
            facts.read(), self.warehouse, self.settings, facts.extent()
        )

    def resume_panel(self) -> DataFrame:
        """Backfill the panel's missing cutoffs, keeping completed ones."""
        facts = self.warehouse.facts
        panel.resume_panel(
            facts.read(),
            self.warehouse.panel,
            self.settings,
            generation=facts.generation,
        )
        return panel.build_summary(self.warehouse.panel).orderBy("cutoff_date")

    def refresh_panel(self) -> DataFrame:
        """Update the panel with the invoice lines loaded or replaced since it was written."""
        panel.refresh_from_facts(self.warehouse, self.settings.windows)
        return panel.build_summary(self.warehouse.panel).orderBy("cutoff_date")

    def train_churn(self) -> DataFrame:
        """Fit, calibrate, evaluate, explain and save the churn models."""
        return training.train_churn(self._panel(), self.warehouse, self.settings)

    def train_columns(self) -> DataFrame:
        """Fit the churn models on all numeric panel columns and show each feature's contribution."""
        return training.train_on_panel_columns(
            self._panel(), self.warehouse, self.settings, self.args.exclude
        )

    def promote_churn(self) -> DataFrame:
        """Retrain the churn model and promote it only if it outperforms the released model on the test period."""
        return promotion.promote_churn(
            self._panel(), self.warehouse, self.settings, self.args.share
        )

    def release(self) -> DataFrame:
        """Mark a saved version of a model as its released version."""
        registry = self.warehouse.models
        model_name = self.args.model
        registry.release(model_name, self.args.version)
        rows = [
            (version, version == registry.released(model_name))
            for version in registry.versions(model_name)
        ]
        return create_small_table(self.spark, rows, "version int, released boolean")

    def train_revenue(self) -> DataFrame:
        """Fit, evaluate and save the spend and revenue models."""
        return training.train_revenue(self._panel(), self.warehouse, self.settings)

    def tune_churn(self) -> DataFrame:
        """Tune the boosted churn model's hyperparameters and save the best model as churn_tuned."""
        return training.tune_churn(self._panel(), self.warehouse, self.settings)

    def score(self) -> DataFrame:
        """Score all panel rows with saved models and publish the results."""
        scoring.rescore(
            self._panel(),
            self._models(),
            self.warehouse.predictions,
            self.args.churn_model,
        )
        return self.warehouse.predictions.latest()

    def score_today(self) -> DataFrame:
        """Score today's active customers with saved models and publish the results."""
        facts = self.warehouse.facts
        store = self.warehouse.predictions
        windows = self.settings.windows
        scoring.score_today(
            facts.read(),
            self._models(),
            store,
            windows,
            self.args.churn_model,
            facts.extent().span,
        )
        return store.latest()

    def report(self) -> DataFrame:
        """Write both target lists and the JSON report for the latest scores."""
        scores_df = self.warehouse.predictions.latest()
        report_dir = self.warehouse.path("reports")
        outputs = reporting.write_report(
            scores_df, self.settings, report_dir, self.args.run_time
        )
        return reporting.read_report(self.spark, outputs)

    def sweep(self) -> DataFrame:
        """Compare ranking weights on the latest scores."""
        return weight_sweep(
            self.warehouse.predictions.latest(),
            self.settings.campaign,
            self.args.weights,
        )

    def stream(self) -> DataFrame:
        """Run a streaming job that updates a table from Parquet files arriving in a directory."""
        df = read_file_stream(
            self.spark,
            self.args.source,
            _STREAM_INPUTS[self.args.job],
            self.args.batch_mb << 20,
        )
        job = self._stream_job(df)
        job.run(self.args.every, self.args.state_partitions)
        return job.read()

    def query(self) -> DataFrame:
        """Run a built-in query on a directory of input tables and write its result under results/."""
        name = self.args.query
        return self.warehouse.replace(
            f"results/{name}", get_builtin_queries()[name](self.spark, self.args.data)
        )

    def _layout(self) -> tuple[str, dict[str, str], str | None]:
        """Return the file format, column mapping and date format of the raw invoice lines."""
        return (
            self.args.format,
            dict(pair.split("=", 1) for pair in self.args.columns),
            self.args.date_format,
        )

    def _panel(self) -> DataFrame:
        return (
            self.spark.read.parquet(self.args.panel)
            if self.args.panel
            else self.warehouse.panel.read()
        )

    def _models(self) -> ModelRegistry:
        return (
            ModelRegistry(self.spark, self.args.models)
            if self.args.models
            else self.warehouse.models
        )

    def _stream_job(self, stream_df: DataFrame) -> StreamJob:
        path = self.warehouse.path(f"streams/{self.args.job}")
        campaign = self.settings.campaign
        match self.args.job:
            case "ingest":
                return ingest_records(stream_df, self.warehouse.facts)
            case "daily_revenue":
                return activity.daily_revenue(stream_df, path)
            case "customer_state":
                return activity.customer_state(stream_df, path)
            case "observation_windows":
                return activity.observation_windows(
                    stream_df, path, self.settings.windows
                )
            case "lapse_alerts":
                return alerts.lapse_alerts(stream_df, path)
            case "newest_scores":
                models = self._models().value_models()
                if files.has_entries(self.spark, self.args.source):
                    require_features(
                        self.spark.read.parquet(self.args.source), models.features
                    )
                return targets.newest_scores(stream_df, models, path)
            case "target_lists":
                return targets.target_lists(stream_df, campaign, path)
            case _:
                targets_df = select_targets(
                    self.warehouse.predictions.latest(), campaign
                )
                return targets.target_response(
                    stream_df, targets_df, path, self.settings.windows
                )


def get_builtin_queries() -> dict[str, Callable]:
    """Return the public query functions in :mod:`holdfast.queries`, keyed by name."""
    modules = (
        import_module(f"{queries.__name__}.{module.name}")
        for module in iter_modules(queries.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and "data_dir" in function.__annotations__
        and name[0] != "_"
    }


def _build_parser() -> ArgumentParser:
    argument_specs = {
        "lines": {"help": "file or folder of raw invoice lines"},
        "--lines": {
            "help": "raw invoice lines to start from (default: the stored fact table)"
        },
        "--format": {
            "choices": ("parquet", "csv", "orc", "json"),
            "default": "parquet",
        },
        "--columns": {
            "nargs": "+",
            "default": [],
            "metavar": "OURS=THEIRS",
            "help": "such as unit_price=Price",
        },
        "--date-format": {"help": "such as 'M/d/yyyy H:mm' (default: ISO)"},
        "--file-mb": {
            "type": int,
            "default": 256,
            "help": "size of the files to aim for",
        },
        "--exclude": {
            "nargs": "*",
            "default": NON_FEATURE_COLUMNS,
            "help": "columns not to learn from",
        },
        "--share": {
            "type": float,
            "default": 0.025,
            "help": "of the test rows that a campaign would target",
        },
        "model": {"help": "such as churn"},
        "version": {"type": int},
        "--batch-mb": {
            "type": int,
            "default": BATCH_BYTES >> 20,
            "help": "most input in one batch",
        },
        "--state-partitions": {
            "type": int,
            "help": "fixed at the first start (default: the shuffle partitions)",
        },
        "--all-models": {
            "action": "store_true",
            "help": "run the full training jobs with all their reports",
        },
        "inbox": {"help": "folder of file_name=.../delivered_at=.../ deliveries"},
        "--merge": {
            "action": "store_true",
            "help": "add to the table instead of replacing it",
        },
        "--panel": {"help": "Parquet panel to use (default: the warehouse's)"},
        "--models": {"help": "folder of saved models (default: the warehouse's)"},
        "--churn-model": {
            "default": CHURN,
            "help": "churn, churn_calibrated, churn_logistic or churn_tuned",
        },
        "--run-time": {
            "type": datetime.fromisoformat,
            "default": datetime.now(),
            "help": "names the outputs",
        },
        "--weights": {
            "type": float,
            "nargs": "+",
            "default": SWEEP_WEIGHTS,
            "help": "weights of expected loss",
        },
        "job": {"choices": _STREAM_INPUTS},
        "source": {"help": "folder to watch"},
        "--every": {"help": "such as '5 minutes' (default: stop when caught up)"},
        "query": {
            "choices": sorted(get_builtin_queries()),
            "metavar": "QUERY",
            "help": "one of %(choices)s",
        },
        "data": {"help": "folder of input tables"},
    }
    command_arguments = {
        Commands.run: (
            "--lines",
            "--format",
            "--columns",
            "--date-format",
            "--all-models",
            "--run-time",
        ),
        Commands.load: ("lines", "--format", "--columns", "--date-format"),
        Commands.ingest: ("inbox", "--merge"),
        Commands.compact: ("--file-mb",),
        Commands.obsolete: (),
        Commands.build_panel: (),
        Commands.resume_panel: (),
        Commands.refresh_panel: (),
        Commands.train_churn: ("--panel",),
        Commands.train_columns: ("--panel", "--exclude"),
        Commands.promote_churn: ("--panel", "--share"),
        Commands.release: ("model", "version"),
        Commands.train_revenue: ("--panel",),
        Commands.tune_churn: ("--panel",),
        Commands.score: ("--panel", "--models", "--churn-model"),
        Commands.score_today: ("--models", "--churn-model"),
        Commands.report: ("--run-time",),
        Commands.sweep: ("--weights",),
        Commands.stream: (
            "job",
            "source",
            "--every",
            "--batch-mb",
            "--state-partitions",
            "--models",
        ),
        Commands.query: ("query", "data"),
    }
    parser = ArgumentParser(
        prog="holdfast", description="Customer value and retention analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, argument_names in command_arguments.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in argument_names:
            subparser.add_argument(name, **argument_specs[name])
        subparser.add_argument(
            "--warehouse", required=True, help="folder that holds all stored tables"
        )
        subparser.add_argument("--config", help="TOML file of settings")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    args.command(Commands(args)).show(_MAX_DISPLAY_ROWS, truncate=False)
