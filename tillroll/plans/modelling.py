"""Jobs that train the churn and spend models and use them to predict customer lifetime value (CLV)."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.models import churn, spend, tuning
from tillroll.models.correction import fit_correction
from tillroll.models.lifetime_value import predict_value
from tillroll.models.training import ModelSelectionResult, Ensemble, TrainingSettings
from tillroll.operators import metrics, sampling, value
from tillroll.operators.labels import spenders
from tillroll.operators.marketing import Playbook
from tillroll.operators.segments import current_segments
from tillroll.plans.warehouse import (
    CHURN_MODEL,
    CORRECTED_VALUES,
    CORRECTION_MODEL,
    FORWARD_PREDICTIONS,
    LABELS,
    PREDICTIONS,
    SPEND_MODEL,
    Warehouse,
)
from tillroll.session import run_concurrently, materialize


def train_churn(
    warehouse: Warehouse, settings: TrainingSettings = TrainingSettings()
) -> ModelSelectionResult:
    """Train churn classifiers on the stored labels, report their test metrics and save the best model."""
    split = sampling.stratified_split(
        warehouse.read(LABELS), settings.test_share, settings.seed
    )
    selection = churn.compare(split, settings.candidates(churn.CANDIDATES))
    test_predictions = selection.test_rows
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.save_model(CHURN_MODEL, selection.best_model),
        lambda: warehouse.report("churn_split", sampling.summarize_split(split)),
        lambda: warehouse.report("churn_leaderboard", selection.leaderboard),
        lambda: warehouse.report(
            "churn_classification",
            metrics.classification_report(test_predictions, "prob_churn"),
        ),
        lambda: warehouse.report(
            "churn_roc_curve", metrics.compute_roc_curve(test_predictions, "prob_churn")
        ),
    )
    if forest := selection.models.get("forest"):
        warehouse.report(
            "churn_feature_importance",
            churn.feature_importance(warehouse.spark, forest),
        )
    return selection


def train_spend(
    warehouse: Warehouse, settings: TrainingSettings = TrainingSettings()
) -> ModelSelectionResult:
    """Train spend regressors on customers with holdout spend, report their test errors and save the best model."""
    split = sampling.random_split(
        spenders(warehouse.read(LABELS)), settings.test_share, settings.seed
    )
    selection = spend.compare(split, settings.candidates(spend.CANDIDATES))
    warehouse.save_model(SPEND_MODEL, selection.best_model)
    warehouse.report("spend_leaderboard", selection.leaderboard)
    return selection


def train_models(
    warehouse: Warehouse, settings: TrainingSettings = TrainingSettings()
) -> None:
    """Train the churn and spend models concurrently, since they are independent."""
    run_concurrently(
        warehouse.spark,
        lambda: train_churn(warehouse, settings),
        lambda: train_spend(warehouse, settings),
    )


def tune_models(
    warehouse: Warehouse,
    candidates: Sequence[Ensemble] = tuning.CANDIDATES,
    folds: int = tuning.FOLDS,
    test_share: Fraction | float = sampling.TEST_SHARE,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Cross-validate ``candidates`` for churn and spend, report their rankings and save the best model for each.

    Returns every candidate's prediction for every customer, by ``task``.
    """
    labelled = warehouse.read(LABELS)

    def tune(
        task_name: str, task: tuning.PredictionTask, split: DataFrame, model_name: str
    ) -> DataFrame:
        cv_result = tuning.cross_validate(task, split, candidates, folds, seed)
        warehouse.report(f"{task_name}_tuning", cv_result.standings)
        warehouse.save_model(model_name, cv_result.best_model)
        return cv_result.predictions.select(F.lit(task_name).alias("task"), "*")

    churn_predictions, spend_predictions = run_concurrently(
        warehouse.spark,
        lambda: tune(
            "churn",
            tuning.CHURN_TASK,
            sampling.stratified_split(labelled, test_share, seed),
            CHURN_MODEL,
        ),
        lambda: tune(
            "spend",
            tuning.SPEND_TASK,
            sampling.random_split(spenders(labelled), test_share, seed),
            SPEND_MODEL,
        ),
    )
    return churn_predictions.union(spend_predictions)


def train_correction(warehouse: Warehouse, predictions: DataFrame) -> DataFrame:
    """Fit and save the correction model on labelled ``predictions`` with a non-null CLV; write the corrected rows."""
    score_columns = ["customer_id", "prob_active", "conditional_spend", "predicted_clv"]
    scored = materialize(
        predictions.dropna(subset="predicted_clv").select(
            *score_columns, "is_churned", "holdout_monetary"
        )
    )
    warehouse.save_model(CORRECTION_MODEL, fit_correction(scored))
    return warehouse.write(
        CORRECTED_VALUES, apply_clv_correction(warehouse, scored.select(*score_columns))
    )


def apply_clv_correction(warehouse: Warehouse, scores: DataFrame) -> DataFrame:
    """Apply the saved correction model to any DataFrame with ``prob_active`` and ``conditional_spend`` columns."""
    return warehouse.load_model(CORRECTION_MODEL).transform(scores)


def build_lifetime_value(
    warehouse: Warehouse, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Train the spend model, then predict CLV with it and the churn model saved by :func:`train_churn`."""
    train_spend(warehouse, settings)
    return build_predictions(warehouse)


def build_predictions(warehouse: Warehouse) -> DataFrame:
    """Write and export CLV predictions for every labelled customer using the saved churn and spend models.

    Training rows are scored too, so the output describes the past holdout period and is not a forecast.
    """
    predictions = warehouse.write(
        PREDICTIONS, _predict_with_saved_models(warehouse, warehouse.read(LABELS))
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.export("customer_predictions", predictions),
        lambda: warehouse.report("clv_by_persona", value.clv_by_persona(predictions)),
        lambda: warehouse.report(
            "at_risk_customers", value.at_risk_customers(predictions)
        ),
    )
    return predictions


def build_forward_predictions(
    warehouse: Warehouse, facts: DataFrame, playbook: Playbook = Playbook()
) -> DataFrame:
    """Write current customers' predicted CLV for the period after ``facts`` ends, without retraining."""
    predictions = _predict_with_saved_models(
        warehouse, current_segments(facts, playbook.levels, playbook.personas)
    )
    return warehouse.write(
        FORWARD_PREDICTIONS,
        predictions.select(
            "customer_id",
            "persona",
            "prob_active",
            "conditional_spend",
            "predicted_clv",
        ),
    )


def _predict_with_saved_models(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    churn_model, spend_model = run_concurrently(
        warehouse.spark,
        lambda: warehouse.load_model(CHURN_MODEL),
        lambda: warehouse.load_model(SPEND_MODEL),
    )
    return predict_value(churn_model, spend_model, customers)
