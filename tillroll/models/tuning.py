"""Tune ensembles by cross-validation on the training split. The test split is not used for model selection."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product
from threading import Semaphore

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.models import churn, spend
from tillroll.models.training import Ensemble, FitFn, TrainingDataError, TrainingSet
from tillroll.operators.metrics import compute_regression_metrics, roc_auc
from tillroll.operators.sampling import SEED, TEST_FOLD, with_folds
from tillroll.session import run_concurrently, materialize_as_parquet

FOLDS = 3
CANDIDATES = (
    Ensemble("forest", 50, 4),
    Ensemble("forest", 100, 8),
    Ensemble("boosting", 30, 3, rate=0.2),
)

# Fitting a forest caches several bytes per row and tree, so concurrent fits are limited to about this many tasks
# per core. Additional fits would find no idle cores and would evict each other's cached rows.
_FOREST_TASKS_PER_CORE = 4

_LEADERBOARD_SCHEMA = "candidate int, kind string, trees int, depth int, rate double, cv_score double, test_score double, is_best boolean"


@dataclass(frozen=True)
class PredictionTask:
    """A target column (``actual``), its number of ``classes`` (0 for regression), and how to fit and score models."""

    actual: str
    classes: int
    kinds: Mapping[str, FitFn]
    training_set: Callable[[DataFrame], TrainingSet]
    predict: Callable[[PipelineModel, DataFrame], DataFrame]
    measure: Callable[[DataFrame], DataFrame]


CHURN_TASK = PredictionTask(
    actual="is_churned",
    classes=2,
    kinds=churn.CANDIDATES,
    training_set=churn.training_set,
    predict=lambda model, df: churn.score(model, df).withColumnRenamed(
        "prob_churn", "predicted"
    ),
    measure=lambda scored: roc_auc(scored, "predicted").select("model", "auc"),
)
SPEND_TASK = PredictionTask(
    actual="holdout_monetary",
    classes=0,
    kinds=spend.CANDIDATES,
    training_set=spend.training_set,
    predict=lambda model, df: spend.score(model, df).withColumnRenamed(
        "predicted_spend", "predicted"
    ),
    measure=lambda scored: compute_regression_metrics(scored, "predicted").select(
        "model", "r2"
    ),
)


@dataclass(frozen=True)
class TuningResult:
    """Predictions per candidate and customer, the leaderboard, and the best model fitted on all training rows."""

    predictions: DataFrame
    standings: DataFrame
    best_model: PipelineModel


def cross_validate(
    task: PredictionTask,
    split: DataFrame,
    candidates: Sequence[Ensemble] = CANDIDATES,
    folds: int = FOLDS,
    seed: int = SEED,
) -> TuningResult:
    """Compute out-of-fold predictions for every candidate, fitting the preprocessor and model separately per fold.

    Candidates are numbered from 1. The best has the highest ``cv_score``, the metric pooled over all training rows.
    Missing scores rank last, and ties go to the first candidate. Test rows are fold 0 and are scored by models
    fitted on all training rows.
    """
    if folds < 2 or not candidates:
        raise ValueError("Cross-validation needs at least two folds and one candidate")
    spark = split.sparkSession
    strata = [task.actual] if task.classes else []
    customers = with_folds(split, folds, strata, seed)
    fold_col = F.col("fold")
    if customers.select("fold", *strata).distinct().count() < (folds + 1) * max(
        task.classes, 1
    ):
        raise TrainingDataError(
            f"One of the {folds} folds, or the test side, is empty or lacks a class"
        )

    train_dfs = [
        customers.filter(~fold_col.isin(TEST_FOLD, fold_id))
        for fold_id in range(folds + 1)
    ]
    training_sets = run_concurrently(
        spark, *[partial(task.training_set, train_df) for train_df in train_dfs]
    )
    target_tasks = _FOREST_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    forest_semaphore = Semaphore(
        math.ceil(target_tasks / training_sets[TEST_FOLD].rows.rdd.getNumPartitions())
    )

    def run_trial(candidate_id: int, fold_id: int) -> tuple[PipelineModel, DataFrame]:
        cfg = candidates[candidate_id - 1]
        with forest_semaphore if cfg.kind == "forest" else nullcontext():
            model = cfg.fitter(task.kinds, seed)(training_sets[fold_id])
        scored = task.predict(model, customers.filter(fold_col == fold_id)).withColumn(
            "candidate", F.lit(candidate_id)
        )
        return model, materialize_as_parquet(
            scored.select("candidate", "customer_id", "fold", task.actual, "predicted")
        )

    candidate_ids = range(1, len(candidates) + 1)
    grid = list(product(candidate_ids, range(folds + 1)))
    trials = dict(
        zip(
            grid,
            run_concurrently(spark, *[partial(run_trial, *args) for args in grid]),
            strict=True,
        )
    )
    scored = reduce(
        DataFrame.union, [predictions for _, predictions in trials.values()]
    )

    score_key = F.expr(
        f"concat(if(fold = {TEST_FOLD}, 'test ', 'cv '), string(candidate))"
    )
    scores = dict(task.measure(scored.withColumn("model", score_key)).collect())
    valid_scores = {
        name: score
        for name, score in scores.items()
        if score is not None and math.isfinite(score)
    }
    best_id = max(candidate_ids, key=lambda i: valid_scores.get(f"cv {i}", -math.inf))
    leaderboard_rows = [
        (
            i,
            cfg.kind,
            cfg.trees,
            cfg.depth,
            cfg.rate,
            scores[f"cv {i}"],
            scores[f"test {i}"],
        )
        for i, cfg in zip(candidate_ids, candidates, strict=True)
    ]
    leaderboard = spark.createDataFrame(
        [(*row, row[0] == best_id) for row in leaderboard_rows], _LEADERBOARD_SCHEMA
    )
    predictions = scored.join(F.broadcast(leaderboard), "candidate").selectExpr(
        "candidate",
        "customer_id",
        "fold",
        f"double({task.actual}) AS actual",
        "predicted",
        "cv_score",
        "is_best",
    )
    return TuningResult(predictions, leaderboard, trials[best_id, TEST_FOLD][0])
