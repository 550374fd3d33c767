"""Validated job settings and TOML configuration loading."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from fractions import Fraction
from pathlib import Path
from typing import Any


def to_exact_fraction(number: float) -> Fraction:
    """Convert a float via its decimal string to avoid rounding error, so 500 / 0.1 is exactly 5000."""
    return Fraction(str(number))


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class Windows:
    """Lengths in days of the observation, gap and prediction windows around a cutoff, and the step between cutoffs."""

    observation_days: int = 180
    gap_days: int = 14
    prediction_days: int = 90
    step_days: int = 30

    def __post_init__(self) -> None:
        _require(self.observation_days > 0, "observation_days must be above 0")
        _require(self.gap_days >= 0, "gap_days must not be negative")
        _require(self.prediction_days > 0, "prediction_days must be above 0")
        _require(self.step_days > 0, "step_days must be above 0")

    @property
    def horizon_days(self) -> int:
        """Number of days from a cutoff to the end of its prediction window."""
        return self.gap_days + self.prediction_days


@dataclass(frozen=True)
class Campaign:
    """Budget, capacity, save rate and ranking weights for a retention campaign."""

    budget_eur: float = 500.0
    cost_per_customer: float = 1.0
    max_customers: int = 2000
    save_rate: float = 0.15
    w_loss: float = 0.7
    w_clv: float = 0.3

    def __post_init__(self) -> None:
        _require(self.cost_per_customer > 0, "cost_per_customer must be above 0")
        _require(self.budget_eur >= 0, "budget_eur must not be negative")
        _require(self.max_customers > 0, "max_customers must be above 0")
        for field_name in ("save_rate", "w_loss", "w_clv"):
            _require(
                0 <= getattr(self, field_name) <= 1,
                f"{field_name} must lie between 0 and 1",
            )

    @property
    def reach(self) -> int:
        """Maximum number of customers that can be targeted within both budget and capacity."""
        return min(
            self.max_customers,
            to_exact_fraction(self.budget_eur)
            // to_exact_fraction(self.cost_per_customer),
        )


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted trees. The defaults are for the churn model."""

    trees: int = 200
    depth: int = 4
    learning_rate: float = 0.1
    row_share: float = 0.8
    feature_share: float = 0.8
    min_leaf_rows: int = 5
    bins: int = 64
    seed: int = 42

    def __post_init__(self) -> None:
        for field_name in ("trees", "depth", "min_leaf_rows"):
            _require(getattr(self, field_name) > 0, f"{field_name} must be above 0")
        for rate_field in ("learning_rate", "row_share", "feature_share"):
            _require(
                0 < getattr(self, rate_field) <= 1,
                f"{rate_field} must be above 0 and at most 1",
            )
        _require(self.bins > 1, "bins must be above 1")


REVENUE_BOOSTING = Boosting(
    trees=100,
    learning_rate=0.08,
    row_share=1.0,
    feature_share=1.0,
    min_leaf_rows=20,
    bins=255,
)


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a full pipeline run."""

    rolling: bool = True
    min_cutoffs: int = 1
    train_share: float = 0.8
    preview_rows: int = 20
    windows: Windows = Windows()
    churn_boosting: Boosting = Boosting()
    revenue_boosting: Boosting = REVENUE_BOOSTING
    campaign: Campaign = Campaign()

    def __post_init__(self) -> None:
        _require(self.min_cutoffs > 0, "min_cutoffs must be above 0")
        _require(
            0 < self.train_share < 1, "train_share must lie strictly between 0 and 1"
        )
        _require(self.preview_rows >= 0, "preview_rows must not be negative")

    @classmethod
    def from_file(cls, path: str | Path) -> Settings:
        """Load settings from a TOML file that mirrors this class. Omitted keys keep their defaults."""
        return _apply_overrides(
            cls(), tomllib.loads(Path(path).read_text(encoding="utf-8"))
        )


def _apply_overrides(defaults: Any, overrides: Mapping[str, Any]) -> Any:
    unknown_keys = overrides.keys() - {field.name for field in fields(defaults)}
    _require(not unknown_keys, f"unknown settings: {', '.join(sorted(unknown_keys))}")
    changes = {}
    for name, value in overrides.items():
        default = getattr(defaults, name)
        changes[name] = (
            _apply_overrides(default, value) if is_dataclass(default) else value
        )
    return replace(defaults, **changes)
