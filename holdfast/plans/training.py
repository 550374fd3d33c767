"""Jobs that fit, save and evaluate the models. Evaluation metrics are computed from the reloaded models."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.columns import LABELS, NON_FEATURE_COLUMNS, PANEL_KEY
from holdfast.functions.scores import churned, has_spend
from holdfast.models.boosting import fit_boosted_churn, fit_revenue
from holdfast.models.calibration import (
    FOLDS,
    fit_calibrated_churn,
    fit_sigmoid,
    recalibrate,
)
from holdfast.models.explain import attribution_summary, riskiest_row
from holdfast.models.fitting import (
    get_feature_names,
    max_concurrent_fits,
    ranked_features,
    training_rows,
)
from holdfast.models.logistic import coefficients, fit_logistic
from holdfast.models.model import (
    CHURN,
    CHURN_CALIBRATED,
    CHURN_LOGISTIC,
    REVENUE,
    SPEND,
)
from holdfast.models.scoring import predicted_revenue, probability, with_customer_value
from holdfast.models.validation import Grid, search_boosting
from holdfast.operators.metrics import (
    compare_scores,
    probability_targets,
    revenue_errors,
)
from holdfast.operators.profiling import correlated_pairs, missing_values
from holdfast.operators.reach import (
    rank_by_risk,
    revenue_capture,
    top_percent_economics,
)
from holdfast.operators.split import TimeSplit
from holdfast.plans.scoring import score_churn, score_with
from holdfast.runtime import run_concurrently, create_small_table
from holdfast.settings import Settings
from holdfast.sources.warehouse import Warehouse

CHURN_TUNED = "churn_tuned"
CHURN_RECALIBRATION = "churn_recalibration"

_COLUMN_REPORT_SCHEMA = "column_name string, role string, feature_position int, coefficient double, importance double"

_REVENUE_REPORT_SCHEMA = """
    train_rows bigint, test_rows bigint, train_spenders bigint, test_spenders bigint, feature_names array<string>,
    spend_roc_auc double, spend_average_precision double, revenue_mae double, revenue_r2 double
"""


def prepare_training_data(
    panel: DataFrame,
    settings: Settings,
    warehouse: Warehouse | None = None,
    excluded: Collection[str] | None = None,
) -> tuple[TimeSplit, DataFrame]:
    """Validate and split the panel, and prepare the training set. Writes the 'split' report if given a warehouse."""
    split = TimeSplit.of_panel(panel, settings.train_share).checked()
    train = training_rows(panel.filter(split.is_train), excluded)
    if warehouse:
        warehouse.report("split", train_cutoffs=split.train, test_cutoffs=split.test)
    return split, train


def train_churn(
    panel: DataFrame, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Fit and save the three churn models, score every row, and write the reports under reports/churn.

    Returns each model's test ROC-AUC and average precision.
    """
    spark = warehouse.spark
    split, train = prepare_training_data(panel, settings, warehouse)
    train_count = train.count()
    logistic, boosted, calibrated = run_concurrently(
        spark,
        lambda: fit_logistic(train, churned()),
        lambda: fit_boosted_churn(train, settings.churn_boosting),
        lambda: fit_calibrated_churn(train, settings.churn_boosting),
        # Size concurrency for calibration, the largest of the three jobs: each row is used in FOLDS - 1 fits.
        at_once=max_concurrent_fits(spark, (FOLDS - 1) * train_count),
    )
    fitted_models = {
        CHURN_LOGISTIC: logistic,
        CHURN: boosted.model,
        CHURN_CALIBRATED: calibrated,
    }
    warehouse.models.save(fitted_models)
    loaded_models = dict(
        zip(
            ("logistic", "boosted", "calibrated"), warehouse.models.load(*fitted_models)
        )
    )
    test = panel.filter(~split.is_train)
    test_scores = score_churn(panel, warehouse.models, warehouse).filter(
        ~split.is_train
    )

    def evaluate_models() -> DataFrame:
        scores = {
            name: (probability(model), churned())
            for name, model in loaded_models.items()
        }
        return compare_scores(test, scores, "model").select(
            "model",
            F.lit(train_count).cast("long").alias("train_rows"),
            F.col("row_count").alias("test_rows"),
            F.lit(len(logistic.features)).cast("long").alias("feature_count"),
            "roc_auc",
            "average_precision",
        )

    report_builders = {
        "quality": evaluate_models,
        "correlated_features": lambda: correlated_pairs(
            panel, features=get_feature_names(train)
        ),
        "missing_values": lambda: missing_values(
            panel, split, get_feature_names(train)
        ),
        "coefficients": lambda: coefficients(spark, loaded_models["logistic"]),
        "importances": lambda: ranked_features(
            spark, boosted.importances, "importance"
        ),
        "revenue_capture": lambda: revenue_capture(test_scores),
        "top_fifth_economics": lambda: top_percent_economics(
            rank_by_risk(test_scores), settings.campaign, [20]
        ),
        "attribution_summary": lambda: attribution_summary(
            test, loaded_models["boosted"]
        ),
        "riskiest_customer": lambda: riskiest_row(test, loaded_models["boosted"]),
    }
    return _write_reports(warehouse, "churn", report_builders)["quality"]


def train_on_panel_columns(
    panel: DataFrame,
    warehouse: Warehouse,
    settings: Settings,
    excluded: Collection[str] = NON_FEATURE_COLUMNS,
) -> DataFrame:
    """Fit and save the logistic and boosted churn models on all numeric columns not in ``excluded``.

    Writes both models' scores for every row to 'churn_model_scores'. Returns each column's role:
    'excluded', 'not_numeric', 'empty' in the training set, or 'feature' with its coefficient and importance.
    """
    _, train = prepare_training_data(panel, settings, warehouse, excluded)
    logistic, boosted = run_concurrently(
        warehouse.spark,
        lambda: fit_logistic(train, churned()),
        lambda: fit_boosted_churn(train, settings.churn_boosting),
    )
    warehouse.models.save({CHURN_LOGISTIC: logistic, CHURN: boosted.model})
    score_with(panel, warehouse, CHURN_LOGISTIC, CHURN)
    roles = dict.fromkeys(panel.columns, "not_numeric") | dict.fromkeys(
        get_feature_names(train), "empty"
    )
    roles |= {
        name: "excluded"
        for name in panel.columns
        if name in (*PANEL_KEY, *LABELS, *excluded)
    }
    rows = {name: (name, role, None, None, None) for name, role in roles.items()}
    for position, term in enumerate(logistic.inputs, 1):
        rows[term.feature] = (
            term.feature,
            "feature",
            position,
            term.weight,
            boosted.importances[term.feature],
        )
    return warehouse.replace(
        "reports/churn/columns",
        create_small_table(warehouse.spark, rows.values(), _COLUMN_REPORT_SCHEMA),
    )


def train_revenue(
    panel: DataFrame, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Fit and save the spend classifier and revenue regressor, and return one row of test metrics."""
    spark = warehouse.spark
    split, train = prepare_training_data(panel, settings, warehouse)
    fitted_models = run_concurrently(
        spark,
        lambda: fit_logistic(train, has_spend()),
        lambda: fit_revenue(train, settings.revenue_boosting),
    )
    warehouse.models.save(dict(zip((SPEND, REVENUE), fitted_models)))
    spend_model, revenue_model = warehouse.models.load(SPEND, REVENUE)
    warehouse.models.save_inputs(spend_model.inputs)
    test = panel.filter(~split.is_train)
    (train_count, train_spenders), spend_metrics, errors = run_concurrently(
        spark,
        train.agg(F.count("*"), F.count_if(has_spend())).first,
        lambda: compare_scores(
            test, {SPEND: (probability(spend_model), has_spend())}, "model"
        ).first(),
        revenue_errors(
            test.withColumn("pred_revenue_if_spend", predicted_revenue(revenue_model))
        ).first,
    )
    counts = (
        train_count,
        spend_metrics.row_count,
        train_spenders,
        spend_metrics.positives,
    )
    row = (
        *counts,
        spend_model.features,
        spend_metrics.roc_auc,
        spend_metrics.average_precision,
        errors.mae,
        errors.r2,
    )
    return warehouse.replace(
        "reports/revenue/quality",
        create_small_table(spark, [row], _REVENUE_REPORT_SCHEMA),
    )


def train_value_models(
    panel: DataFrame, warehouse: Warehouse, settings: Settings
) -> None:
    """Fit and save only the three models needed for scoring, and write their test metrics under reports/value."""
    split, train = prepare_training_data(panel, settings, warehouse)
    fitted_models = run_concurrently(
        warehouse.spark,
        lambda: fit_boosted_churn(train, settings.churn_boosting).model,
        lambda: fit_logistic(train, has_spend()),
        lambda: fit_revenue(train, settings.revenue_boosting),
        at_once=max_concurrent_fits(warehouse.spark, train.count()),
    )
    warehouse.models.save(dict(zip((CHURN, SPEND, REVENUE), fitted_models)))
    test = with_customer_value(
        panel.filter(~split.is_train), warehouse.models.value_models()
    )
    report_builders = {
        "probabilities": lambda: compare_scores(test, probability_targets(), "target"),
        "revenue": lambda: revenue_errors(test),
    }
    _write_reports(warehouse, "value", report_builders)


def tune_churn(
    panel: DataFrame, warehouse: Warehouse, settings: Settings, grid: Grid = Grid()
) -> DataFrame:
    """Grid-search hyperparameters within the training period, then refit the best model on the full training set.

    The model is saved as 'churn_tuned', and the test period is held out. Returns the trials.
    """
    _, train = prepare_training_data(panel, settings, warehouse)
    trials = search_boosting(
        train, settings.churn_boosting, grid, settings.windows.horizon_days
    )
    trials = warehouse.replace("reports/churn/tuning", trials)
    best = trials.filter(F.col("position") == 1).first()
    best_params = replace(
        settings.churn_boosting,
        depth=best.depth,
        learning_rate=best.learning_rate,
        trees=best.trees,
    )
    warehouse.models.save({CHURN_TUNED: fit_boosted_churn(train, best_params).model})
    return trials


def recalibrate_scores(
    scores: DataFrame, outcomes: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Recalibrate churn probabilities using the outcomes of past predictions, and save the calibrator as a model."""
    calibrator = fit_sigmoid(outcomes, F.col("churn_prob"), churned())
    warehouse.models.save({CHURN_RECALIBRATION: calibrator.as_model("churn_prob")})
    return recalibrate(scores, calibrator)


def _write_reports(
    warehouse: Warehouse, subdir: str, builders: dict[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build and write the reports concurrently, and return the stored tables by report name."""

    def write_report(name: str) -> DataFrame:
        return warehouse.replace(f"reports/{subdir}/{name}", builders[name]())

    return dict(
        zip(
            builders,
            run_concurrently(
                warehouse.spark, *(partial(write_report, name) for name in builders)
            ),
        )
    )
