"""Feature selection, imputation and scaling to convert panel rows into model inputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.columns import MODEL_FEATURES, PANEL_KEY
from holdfast.functions.numbers import (
    double_sql,
    finite_columns,
    finite_sql,
    alias_expressions,
)
from holdfast.functions.scores import log_revenue, has_spend
from holdfast.operators.quantiles import medians
from holdfast.operators.split import TimeSplit


@dataclass(frozen=True)
class ModelInput:
    """A model feature with its imputation value, scaling parameters and weight."""

    feature: str
    fill_value: float | None = None
    center: float | None = None
    spread: float | None = None
    weight: float | None = None

    @property
    def filled(self) -> str:
        """SQL for the feature as a double, with missing values imputed if ``fill_value`` is set."""
        value_sql = finite_sql(self.feature)
        return (
            value_sql
            if self.fill_value is None
            else f"coalesce({value_sql}, {double_sql(self.fill_value)})"
        )

    @property
    def prepared(self) -> str:
        """SQL for the imputed feature, centred and scaled if scaling parameters are set."""
        if self.center is None:
            return self.filled
        return (
            f"(({self.filled} - {double_sql(self.center)}) / {double_sql(self.spread)})"
        )


def require_features(df: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> None:
    """Raise a ``ValueError`` listing any feature columns missing from the DataFrame."""
    missing = [feature for feature in features if feature not in df.columns]
    if missing:
        raise ValueError(f"missing feature columns: {', '.join(missing)}")


def feature_values(
    df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Select the feature columns as doubles, with null for missing or non-finite values."""
    require_features(df, features)
    return df.select(*finite_columns(features))


def usable_inputs(
    train: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> list[ModelInput]:
    """Return inputs for the features with at least one finite training value, preserving their order."""
    counts = feature_values(train, features).agg(*map(F.count, features)).first()
    return [ModelInput(feature) for feature, count in zip(features, counts) if count]


def median_inputs(
    train: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> list[ModelInput]:
    """Return inputs for the usable features, each imputed with its exact training median."""
    return [
        ModelInput(feature, median)
        for feature, median in medians(feature_values(train, features)).items()
    ]


def standardized_inputs(
    train: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> list[ModelInput]:
    """Return median-imputed inputs scaled to training mean 0 and variance 1. Constant features are only centred."""
    inputs = median_inputs(train, features)
    if not inputs:
        return []
    imputed = train.select(
        *alias_expressions(
            {f"x{i}": model_input.filled for i, model_input in enumerate(inputs)}
        )
    )
    return [
        replace(model_input, center=mean, spread=scale)
        for model_input, (mean, scale) in zip(inputs, scales(imputed))
    ]


def scales(df: DataFrame) -> list[tuple[float, float]]:
    """Return each column's mean and population standard deviation, or ``(value, 1.0)`` for a constant column."""
    stats = df.selectExpr(
        *(f"array(avg({c}), stddev_pop({c}), min({c}), max({c}))" for c in df.columns)
    )
    return [
        (min_value, 1.0) if min_value == max_value else (mean, stddev)
        for mean, stddev, min_value, max_value in stats.first()
    ]


def feature_array(inputs: Sequence[ModelInput]) -> Column:
    """Assemble the preprocessed inputs into one array column, preserving their order."""
    return F.array(*(F.expr(model_input.prepared) for model_input in inputs)).cast(
        "array<double>"
    )


def feature_matrix(
    panel: DataFrame, split: TimeSplit, inputs: Sequence[ModelInput]
) -> DataFrame:
    """Select each panel row's key, split assignment and ``features`` array."""
    return panel.select(*PANEL_KEY, split.side, feature_array(inputs).alias("features"))


def prepared_features(
    panel: DataFrame,
    split: TimeSplit,
    inputs: Sequence[ModelInput],
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Select each panel row's key, split assignment and preprocessed features (null if not in ``inputs``)."""
    feature_exprs = dict.fromkeys(features, "double(NULL)") | {
        model_input.feature: model_input.prepared for model_input in inputs
    }
    return panel.select(*PANEL_KEY, split.side, *alias_expressions(feature_exprs))


def hurdle_labels(panel: DataFrame, split: TimeSplit) -> DataFrame:
    """Compute the hurdle model's two targets for each row: a binary spend label and log revenue."""
    spend_label = has_spend().cast("int").alias("spend_label")
    return panel.select(
        *PANEL_KEY, split.side, spend_label, log_revenue().alias("log_revenue")
    )
