"""Churn classifiers that predict the probability that a customer places no order in the holdout period."""

from __future__ import annotations

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.models.boosting import BoostedClassifier
from tillroll.models.training import (
    TREE_BINS,
    ModelSelectionResult,
    FitFn,
    TrainingDataError,
    TrainingSet,
    apply_model,
    select_best_model,
)
from tillroll.operators.metrics import DECISION_THRESHOLD, roc_auc
from tillroll.operators.sampling import SEED, TEST, TRAIN, with_class_weights

TOP_FEATURES = 10
# A linear model does so little work per row that overhead would dominate smaller tasks.
MIN_ROWS_PER_LINEAR_TASK = 10_000


def training_set(labelled: DataFrame) -> TrainingSet:
    """Build a class-weighted training set from a materialized DataFrame, which must contain both classes."""
    _require_both_classes(labelled, "training")
    return TrainingSet.of(
        with_class_weights(labelled), F.col("is_churned"), F.col("weight")
    )


def fit_logistic(
    train: TrainingSet, *, penalty: float = 1.0, max_iterations: int = 1000
) -> PipelineModel:
    """Fit a logistic regression with an L2 penalty.

    The objective is the class-weighted sum of log losses plus ``penalty / 2`` times the sum of squared coefficients.
    """
    # MLlib averages the loss over the weights, which sum to the row count, so scale the penalty to match.
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=penalty / train.size,
        standardization=False,
        maxIter=max_iterations,
        tol=1e-10,
    )
    return train.fit(
        estimator, max_tasks=math.ceil(train.size / MIN_ROWS_PER_LINEAR_TASK)
    )


def fit_forest(
    train: TrainingSet, *, trees: int = 200, depth: int = 8, seed: int = SEED
) -> PipelineModel:
    """Fit a class-weighted random forest that considers sqrt(number of features) candidates at each split."""
    estimator = RandomForestClassifier(
        weightCol="weight",
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy="sqrt",
        maxBins=TREE_BINS,
        seed=seed,
    )
    # Cache each row's node ids to avoid traversing every tree from the root at each level.
    return train.fit(estimator.setCacheNodeIds(True))


def fit_boosting(
    train: TrainingSet,
    *,
    trees: int = 150,
    depth: int = 5,
    rate: float = 0.05,
    seed: int = SEED,
) -> PipelineModel:
    """Fit gradient-boosted trees with log loss and no class weights."""
    return train.fit(
        BoostedClassifier(
            maxIter=trees, maxDepth=depth, stepSize=rate, maxBins=TREE_BINS, seed=seed
        )
    )


CANDIDATES: Mapping[str, FitFn] = {
    "logistic": fit_logistic,
    "forest": fit_forest,
    "boosting": fit_boosting,
}


def score(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Add ``prob_active``, ``prob_churn`` and the 0 or 1 ``prediction`` to segmented customers."""
    prob_active = vector_to_array("probability")[0]
    return (
        apply_model(model, customers)
        .select(*customers.columns, prob_active.alias("prob_active"))
        .withColumn("prob_churn", 1 - F.col("prob_active"))
        .withColumn(
            "prediction", (F.col("prob_churn") > DECISION_THRESHOLD).cast("int")
        )
    )


def compare(
    split: DataFrame, candidates: Mapping[str, FitFn] = CANDIDATES
) -> ModelSelectionResult:
    """Fit the candidate models on the training split of labelled customers and rank them by exact test AUC."""
    train = training_set(split.filter(F.col("split") == TRAIN))
    _require_both_classes(split.filter(F.col("split") == TEST), "test")
    return select_best_model(
        train,
        candidates,
        predict=lambda model: score(model, split).select(
            "customer_id", "split", "is_churned", "prob_churn"
        ),
        evaluate=lambda test_df: roc_auc(test_df, "prob_churn"),
        criterion="auc",
    )


def feature_importance(
    spark: SparkSession, forest: PipelineModel, top: int = TOP_FEATURES
) -> DataFrame:
    """Return the ``top`` features of a random forest, ranked by mean decrease in impurity (normalized per tree)."""
    preprocessor, classifier = forest.stages
    importance_by_feature = dict(
        zip(
            preprocessor.feature_names(),
            classifier.featureImportances.toArray().tolist(),
            strict=True,
        )
    )
    top_features = sorted(
        importance_by_feature,
        key=lambda feature: (-importance_by_feature[feature], feature),
    )[:top]
    ranks = pa.array(range(1, len(top_features) + 1), pa.int32())
    importances = [importance_by_feature[feature] for feature in top_features]
    return spark.createDataFrame(
        pa.table(
            {"position": ranks, "feature": top_features, "importance": importances}
        )
    )


def _require_both_classes(customers: DataFrame, side: str) -> None:
    if not customers.selectExpr("min(is_churned) < max(is_churned)").first()[0]:
        raise TrainingDataError(
            f"The {side} customers must include both churned and active ones"
        )
