"""Time-based train/test split of a panel: train on earlier cutoffs and test on later ones."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import at_cutoffs, date_sql
from holdfast.operators.panel import label_rates
from holdfast.runtime import collect_small
from holdfast.settings import Settings, to_exact_fraction


def get_distinct_cutoffs(panel: DataFrame) -> list[date]:
    """Return the panel's distinct cutoff dates in ascending order."""
    return sorted(
        row.cutoff_date for row in collect_small(panel.select("cutoff_date").distinct())
    )


def newest_cutoff(panel: DataFrame) -> DataFrame:
    """Filter the panel to its latest cutoff date."""
    return panel.filter(at_cutoffs(get_distinct_cutoffs(panel)[-1:]))


@dataclass(frozen=True)
class TimeSplit:
    """Chronological train/test split of cutoff dates. Rows with the same cutoff are always in the same set."""

    train: tuple[date, ...]
    test: tuple[date, ...]

    @classmethod
    def of_cutoffs(
        cls, cutoffs: Iterable[date], train_share: float = Settings.train_share
    ) -> TimeSplit:
        """Assign the earliest ``train_share`` of the cutoffs, rounded down, to the training set."""
        if not 0 < train_share < 1:
            raise ValueError("train_share must lie strictly between 0 and 1")
        sorted_cutoffs = tuple(sorted(cutoffs))
        split_index = math.floor(to_exact_fraction(train_share) * len(sorted_cutoffs))
        return cls(sorted_cutoffs[:split_index], sorted_cutoffs[split_index:])

    @classmethod
    def of_panel(
        cls, panel: DataFrame, train_share: float = Settings.train_share
    ) -> TimeSplit:
        """Build a split from the panel's distinct cutoff dates."""
        return cls.of_cutoffs(get_distinct_cutoffs(panel), train_share)

    def checked(self) -> TimeSplit:
        """Validate that there are enough cutoffs for training and testing, and return this split."""
        if len(self.train + self.test) < 2:
            reason = "has only one" if self.test else "is empty"
            raise ValueError(
                f"a forward split needs at least two cutoffs, but the panel {reason}"
            )
        if not self.train:
            raise ValueError(
                f"train_share leaves none of the {len(self.test)} cutoffs to train on"
            )
        return self

    @property
    def is_train(self) -> Column:
        """Boolean column that is true for rows in the training set."""
        return F.expr(
            f"cutoff_date <= {date_sql(self.train[-1])}" if self.train else "false"
        )

    @property
    def side(self) -> Column:
        """The ``split`` column, labelling each row as 'train' or 'test'."""
        return F.when(self.is_train, "train").otherwise("test").alias("split")


def split_summary(
    panel: DataFrame, train_share: float = Settings.train_share
) -> DataFrame:
    """Return each cutoff's train/test assignment with its row, churner and spender counts."""
    split = TimeSplit.of_panel(panel, train_share).checked()
    row_count = F.col("customers").alias("row_count")
    return label_rates(panel).select(
        "cutoff_date", split.side, row_count, "churned", "spenders"
    )
