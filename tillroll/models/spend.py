"""Regression models for a customer's holdout spend, conditional on making a purchase.

Spend is heavily skewed, so the models are trained on ``log(1 + spend)``. Errors are measured in currency units.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.models.boosting import BoostedRegressor
from tillroll.models.training import (
    TREE_BINS,
    ModelSelectionResult,
    FitFn,
    TrainingSet,
    apply_model,
    select_best_model,
)
from tillroll.operators.metrics import compute_regression_metrics
from tillroll.operators.sampling import SEED, TRAIN


def log_spend() -> Column:
    """Return the regression target, ``log(1 + holdout_monetary)``."""
    return F.log1p("holdout_monetary").alias("log_spend")


def training_set(spenders: DataFrame) -> TrainingSet:
    """Build the training set from customers with holdout spend."""
    return TrainingSet.of(spenders, log_spend(), F.lit(1.0))


def fit_ridge(train: TrainingSet, *, penalty: float = 1.0) -> PipelineModel:
    """Fit ridge regression in one pass, minimizing total squared error plus ``penalty`` times the squared L2 norm."""
    # MLlib averages the errors and divides the penalty by the label's standard deviation; rescale to undo both.
    label_stddev = train.rows.agg(F.stddev_pop("label")).first()[0]
    estimator = LinearRegression(
        solver="normal",
        regParam=penalty * label_stddev / train.size,
        standardization=False,
        maxIter=1000,
        tol=1e-15,
    )
    return train.fit(estimator)


def fit_forest(
    train: TrainingSet, *, trees: int = 150, depth: int = 6, seed: int = SEED
) -> PipelineModel:
    """Fit a random forest without feature subsampling, clipping predictions to the training label range.

    MLlib can draw an empty bootstrap sample, whose tree predicts 0. This is the only cause of out-of-range predictions.
    """
    estimator = RandomForestRegressor(
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy="all",
        maxBins=TREE_BINS,
        seed=seed,
    )
    min_label, max_label = train.rows.agg(F.min("label"), F.max("label")).first()
    clip_sql = (
        f"least(greatest(prediction, {min_label!r}D), {max_label!r}D) AS prediction"
    )
    clip_stage = SQLTransformer(
        statement=f"SELECT * EXCEPT (prediction), {clip_sql} FROM __THIS__"
    )
    return PipelineModel([*train.fit(estimator).stages, clip_stage])


def fit_boosting(
    train: TrainingSet,
    *,
    trees: int = 100,
    depth: int = 4,
    rate: float = 0.05,
    seed: int = SEED,
) -> PipelineModel:
    """Fit gradient-boosted trees with squared error loss."""
    return train.fit(
        BoostedRegressor(
            maxIter=trees, maxDepth=depth, stepSize=rate, maxBins=TREE_BINS, seed=seed
        )
    )


CANDIDATES: Mapping[str, FitFn] = {
    "ridge": fit_ridge,
    "forest": fit_forest,
    "boosting": fit_boosting,
}


def score(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Add ``predicted_log_spend`` and ``predicted_spend``, without a lower bound or bias correction."""
    prediction_cols = [
        F.col("prediction").alias("predicted_log_spend"),
        F.expm1("prediction").alias("predicted_spend"),
    ]
    return apply_model(model, customers).select(*customers.columns, *prediction_cols)


def compare(
    split: DataFrame, candidates: Mapping[str, FitFn] = CANDIDATES
) -> ModelSelectionResult:
    """Fit the candidates on the spenders in the training split and rank them by test R2 on untransformed spend."""
    return select_best_model(
        training_set(split.filter(F.col("split") == TRAIN)),
        candidates,
        predict=lambda model: score(model, split).select(
            "customer_id", "split", "holdout_monetary", "predicted_spend"
        ),
        evaluate=lambda test_predictions: compute_regression_metrics(
            test_predictions, "predicted_spend"
        ),
        criterion="r2",
    )
