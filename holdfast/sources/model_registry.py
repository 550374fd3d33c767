"""Model registry that tracks the versions of each named model and which one is released."""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import starmap

from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from holdfast.models.model import CHURN, REVENUE, SPEND, Ensemble, Model, Node
from holdfast.models.scoring import ValueModels
from holdfast.operators.preparation import ModelInput
from holdfast.runtime import collect_small, run_concurrently
from holdfast.sources import files
from holdfast.sources.commits import CommitLog
from holdfast.sources.tables import read_table, table_path


@dataclass(frozen=True)
class ModelRegistry:
    """File-based model registry. Each model includes its ordered features with imputation and scaling parameters.

    Each version is an immutable JSON file. Unregistered names fall back to the ``saved_models`` and
    ``saved_trees`` tables in ``folder``, the format in which external systems export models.
    """

    spark: SparkSession
    folder: str

    def save(
        self, models: Mapping[str, Model | Ensemble], release: bool = True
    ) -> None:
        """Register a new version of each model in one atomic commit, releasing them unless ``release`` is False."""
        catalog = self._catalog()
        for name, model in models.items():
            relative_path = f"versions/{uuid.uuid4().hex}.json"
            files.write_text(
                self.spark,
                f"{self.folder}/{relative_path}",
                json.dumps(model, default=vars),
            )
            entry = catalog.setdefault(name, {"versions": [], "released": None})
            entry["versions"].append(relative_path)
            if release:
                entry["released"] = len(entry["versions"])
        self._log.commit(catalog)

    def versions(self, name: str) -> list[int]:
        """Return the model's version numbers, starting at 1."""
        return list(
            range(1, len(self._catalog().get(name, {}).get("versions", [])) + 1)
        )

    def released(self, name: str) -> int | None:
        """Return the released version number used by :meth:`load`, or None if there is none."""
        return self._catalog().get(name, {}).get("released")

    def release(self, name: str, version: int) -> None:
        """Set the model's released version."""
        self._require(name, version)
        catalog = self._catalog()
        catalog[name]["released"] = version
        self._log.commit(catalog)

    def load(self, *names: str) -> list[Model | Ensemble]:
        """Load the released version of each named model, in the order requested."""
        released_versions = {
            name: entry["released"]
            for name, entry in self._catalog().items()
            if name in names
        }
        models = {
            name: self.load_version(name, version)
            for name, version in released_versions.items()
            if version
        }
        models |= self._handed_over([name for name in names if name not in models])
        missing_names = [name for name in names if name not in models]
        if missing_names:
            raise LookupError(
                f"no model '{missing_names[0]}' is saved in {self.folder}"
            )
        return [models[name] for name in names]

    def load_version(self, name: str, version: int) -> Model | Ensemble:
        """Load a specific model version, whether or not it is released."""
        self._require(name, version)
        relative_path = self._catalog()[name]["versions"][version - 1]
        return _from_json(
            json.loads(files.read_text(self.spark, f"{self.folder}/{relative_path}"))
        )

    def value_models(self, churn_model_name: str = CHURN) -> ValueModels:
        """Load the named churn model together with the spend and revenue models."""
        return ValueModels(*self.load(churn_model_name, SPEND, REVENUE))

    def save_inputs(self, inputs: Iterable[ModelInput]) -> None:
        """Save an ordered feature list, with any imputation and scaling parameters, for use at scoring time."""
        CommitLog(self.spark, f"{self.folder}/inputs").commit(list(map(vars, inputs)))

    def load_inputs(self) -> list[ModelInput]:
        """Load the latest feature list saved by :meth:`save_inputs`."""
        return [
            ModelInput(**item)
            for item in CommitLog(self.spark, f"{self.folder}/inputs").latest() or []
        ]

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.folder}/_commits")

    def _catalog(self) -> dict[str, dict]:
        return self._log.latest() or {}

    def _require(self, name: str, version: int) -> None:
        if version not in self.versions(name):
            raise LookupError(
                f"model '{name}' has no version {version} in {self.folder}"
            )

    def _handed_over(self, names: list[str]) -> dict[str, Model]:
        read_tasks = (
            partial(self._rows, table_name, names)
            for table_name in ("saved_models", "saved_trees")
        )
        model_rows, tree_rows = run_concurrently(self.spark, *read_tasks)
        trees_by_model = defaultdict(list)
        for row in sorted(tree_rows, key=lambda row: row.tree_id):
            trees_by_model[row.model_name].append(tuple(starmap(Node, row.nodes)))
        return {
            row.model_name: Model(
                row.intercept,
                tuple(starmap(ModelInput, row.inputs)),
                tuple(trees_by_model[row.model_name]),
            )
            for row in model_rows
        }

    def _rows(self, table_name: str, names: list[str]) -> list[Row]:
        if not names or not files.exists(
            self.spark, table_path(self.folder, table_name)
        ):
            return []
        return collect_small(
            read_table(self.spark, self.folder, table_name).filter(
                F.col("model_name").isin(names)
            )
        )


def _from_json(saved: dict) -> Model | Ensemble:
    if "members" in saved:
        return Ensemble(tuple(map(_from_json, saved["members"])))
    trees = tuple(tuple(Node(**node) for node in tree) for tree in saved["trees"])
    return Model(
        saved["intercept"], tuple(ModelInput(**item) for item in saved["inputs"]), trees
    )
