"""Champion/challenger promotion of the churn model, with support for rollback."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.columns import LABELS, PANEL_KEY
from holdfast.functions.scores import churned, risk_score
from holdfast.models.boosting import fit_boosted_churn
from holdfast.models.model import CHURN
from holdfast.models.scoring import probability
from holdfast.operators.metrics import compare_scores
from holdfast.operators.preparation import require_features
from holdfast.operators.reach import rank_by_risk, top_percent_economics
from holdfast.plans.training import prepare_training_data
from holdfast.runtime import materialize, create_small_table
from holdfast.settings import Settings
from holdfast.sources.warehouse import Warehouse

COMPARISON_TABLE = "reports/churn/promotion"

_COMPARISON_SCHEMA = """
    model string, version int, test_rows bigint, roc_auc double, average_precision double,
    targeted_customers bigint, net_uplift double
"""


def promote_churn(
    panel: DataFrame, warehouse: Warehouse, settings: Settings, share: float = 0.025
) -> DataFrame:
    """Retrain, and release the challenger if its test ROC-AUC beats the incumbent's. Returns the comparison.

    Each model's net uplift is also computed on its top ``share`` of test rows by revenue at risk. Both
    remain registered as versions of 'churn', so :meth:`ModelRegistry.release` can roll back the decision.
    """
    if not 0 <= share <= 1:
        raise ValueError("the targeted share must lie between 0 and 1")
    split, train = prepare_training_data(panel, settings, warehouse)
    test = panel.filter(~split.is_train)
    registry = warehouse.models
    if test.select("churn_label").distinct().count() < 2:
        raise ValueError(
            "comparing models needs churned and retained rows in the test period"
        )
    if not registry.released(CHURN):
        registry.save({CHURN: registry.load(CHURN)[0]})
    registry.save(
        {CHURN: fit_boosted_churn(train, settings.churn_boosting).model}, release=False
    )

    def evaluate(role: str, version: int) -> tuple:
        model = registry.load_version(CHURN, version)
        require_features(test, model.features)
        predictions = test.select(
            *PANEL_KEY, *LABELS, probability(model).alias("churn_prob")
        )
        scores = materialize(predictions.withColumn("risk_score", risk_score()))
        metrics = compare_scores(
            scores, {role: (F.col("churn_prob"), churned())}, "model"
        ).first()
        economics = top_percent_economics(
            rank_by_risk(scores), settings.campaign, [100 * Decimal(str(share))]
        ).first()
        metric_values = metrics.row_count, metrics.roc_auc, metrics.average_precision
        return (
            role,
            version,
            *metric_values,
            economics.targeted_customers,
            economics.net_uplift,
        )

    rows = [
        evaluate("incumbent", registry.released(CHURN)),
        evaluate("challenger", registry.versions(CHURN)[-1]),
    ]
    results = create_small_table(warehouse.spark, rows, _COMPARISON_SCHEMA)
    best_version = results.orderBy(F.desc("roc_auc"), "version").first().version
    comparison = warehouse.replace(
        COMPARISON_TABLE,
        results.withColumn("released", F.col("version") == best_version),
    )
    registry.release(CHURN, best_version)
    return comparison
