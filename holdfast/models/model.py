"""Common model representation for persistence, scoring and explainability."""

from __future__ import annotations

from dataclasses import dataclass, replace

from holdfast.operators.preparation import ModelInput

CHURN = "churn"
SPEND = "spend"
REVENUE = "revenue"
CHURN_LOGISTIC = "churn_logistic"
CHURN_CALIBRATED = "churn_calibrated"


@dataclass(frozen=True)
class Node:
    """A split node, or a leaf if ``leaf_value`` is set. ``cover`` counts the training rows that reached it.

    Values below the threshold go left, and missing values go left if ``missing_left`` is true.
    Children are indices into the tree, with the root at index 0.
    """

    feature: str | None = None
    threshold: float | None = None
    missing_left: bool | None = None
    left_child: int | None = None
    right_child: int | None = None
    cover: int = 1
    leaf_value: float | None = None


Tree = tuple[Node, ...]


@dataclass(frozen=True)
class Model:
    """An additive model whose margin is the sum of the intercept, weighted inputs and one leaf value per tree.

    Margins are log-odds, except for the revenue model, whose margin is ln(1 + revenue).
    """

    intercept: float
    inputs: tuple[ModelInput, ...]
    trees: tuple[Tree, ...] = ()

    @property
    def features(self) -> list[str]:
        """Feature names, in input order."""
        return [item.feature for item in self.inputs]

    def rescaled(self, slope: float, offset: float = 0.0) -> Model:
        """Return a copy of the model with its margin transformed to ``slope * margin + offset``."""
        inputs = (
            i if i.weight is None else replace(i, weight=slope * i.weight)
            for i in self.inputs
        )
        trees = (
            tuple(
                (
                    n
                    if n.leaf_value is None
                    else replace(n, leaf_value=slope * n.leaf_value)
                )
                for n in tree
            )
            for tree in self.trees
        )
        return Model(slope * self.intercept + offset, tuple(inputs), tuple(trees))


@dataclass(frozen=True)
class Ensemble:
    """A soft-voting ensemble that averages its classifiers' probabilities."""

    members: tuple[Model, ...]

    @property
    def features(self) -> list[str]:
        """Distinct feature names across all members, in first-seen order."""
        return list(
            dict.fromkeys(
                feature for member in self.members for feature in member.features
            )
        )
