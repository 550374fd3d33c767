"""Batch model scoring. Scoring is a projection, so it requires no joins or shuffles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.columns import EXPECTED_VALUES, MODEL_SCORES, PANEL_KEY
from holdfast.functions.numbers import double_sql, sigmoid
from holdfast.functions.scores import expected_values, risk_score
from holdfast.models.model import Ensemble, Model
from holdfast.models.trees import tree_margin
from holdfast.operators.preparation import require_features


@dataclass(frozen=True)
class ValueModels:
    """The three models used to compute a customer's expected revenue, value and loss."""

    churn: Model | Ensemble
    spend: Model
    revenue: Model

    @property
    def features(self) -> list[str]:
        """Distinct feature columns required by the three models."""
        return list(
            dict.fromkeys(
                self.churn.features + self.spend.features + self.revenue.features
            )
        )


def margin(model: Model) -> Column:
    """Return the model's raw prediction."""
    terms = (
        f"{double_sql(item.weight)} * {item.prepared}"
        for item in model.inputs
        if item.weight is not None
    )
    linear_margin = F.expr(" + ".join([double_sql(model.intercept), *terms]))
    return linear_margin + tree_margin(model) if model.trees else linear_margin


def probability(model: Model | Ensemble) -> Column:
    """Return the predicted probability of the positive class (label 1)."""
    if isinstance(model, Ensemble):
        return sum(map(probability, model.members)) / len(model.members)
    return sigmoid(margin(model))


def predicted_revenue(model: Model) -> Column:
    """Return predicted revenue in currency units, clipped at zero and without bias correction."""
    return F.greatest(F.expm1(margin(model)), F.lit(0.0))


def churn_risk(panel: DataFrame, churn_model: Model | Ensemble) -> DataFrame:
    """Compute each labelled row's churn probability and probability-weighted actual revenue."""
    require_features(panel, churn_model.features)
    scored_df = panel.select(
        *PANEL_KEY, probability(churn_model).alias("churn_prob"), "revenue_pred_window"
    )
    return scored_df.withColumn("risk_score", risk_score())


def with_customer_value(df: DataFrame, models: ValueModels) -> DataFrame:
    """Add the three model scores and the derived expected revenue, value and loss."""
    require_features(df, models.features)
    scores = (
        probability(models.churn),
        probability(models.spend),
        predicted_revenue(models.revenue),
    )
    return df.withColumns(dict(zip(MODEL_SCORES, scores))).withColumns(
        expected_values()
    )


def customer_value(df: DataFrame, models: ValueModels) -> DataFrame:
    """Return the panel key and the six score columns from :func:`with_customer_value`."""
    return with_customer_value(df, models).select(
        *PANEL_KEY, *MODEL_SCORES, *EXPECTED_VALUES
    )
