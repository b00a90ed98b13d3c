"""Shared utilities for the churn and spend models: training sets, model selection and persistence."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from fractions import Fraction
from functools import partial, reduce

import pyarrow as pa
from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.models.preparation import FeaturePreprocessor, select_model_features
from tillroll.operators.sampling import SEED, TEST, TEST_SHARE, TRAIN
from tillroll.session import run_concurrently, materialize, materialize_as_parquet
from tillroll.sources import files
from tillroll.sources.tables import SUCCESS_MARKER, IncompleteTableError, is_complete

# Maximum number of bins per feature when searching for tree splits.
TREE_BINS = 64

MAX_ROWS_PER_TASK = 1_000_000


class TrainingDataError(ValueError):
    """Raised when the data is insufficient to train or evaluate the requested model."""


@dataclass(frozen=True)
class TrainingSet:
    """Materialized training rows with ``label``, ``weight`` and ``features``, plus the fitted preprocessor."""

    rows: DataFrame
    size: int
    preparation: FeaturePreprocessor

    @classmethod
    def of(cls, customers: DataFrame, label: Column, weight: Column) -> TrainingSet:
        examples = select_model_features(
            customers, label.alias("label"), weight.alias("weight")
        )
        num_rows = examples.count()
        if num_rows == 0:
            raise TrainingDataError("There are no customers to train on")
        preprocessor = FeaturePreprocessor.learn(examples)
        # The square root balances per-task overhead against per-row cost, until partitions reach MAX_ROWS_PER_TASK.
        num_partitions = math.ceil(
            max(math.sqrt(num_rows / 400), num_rows / MAX_ROWS_PER_TASK)
        )
        # Partition and sort by ID only, so that seeded fits are reproducible.
        partitioned = examples.repartition(
            num_partitions, "customer_id"
        ).sortWithinPartitions("customer_id")
        return cls(
            materialize(preprocessor.transform(partitioned)), num_rows, preprocessor
        )

    def fit(self, estimator: Estimator, max_tasks: int | None = None) -> PipelineModel:
        """Fit ``estimator`` on the full training set, with one row per customer."""
        train_df = self.rows if max_tasks is None else self.rows.coalesce(max_tasks)
        return PipelineModel([self.preparation, estimator.fit(train_df)])


FitFn = Callable[[TrainingSet], PipelineModel]
PredictFn = Callable[[PipelineModel], DataFrame]


@dataclass(frozen=True)
class Ensemble:
    """Hyperparameters for ``forest`` or ``boosting``. Unset values use model defaults; ``rate`` is boosting only."""

    kind: str
    trees: int | None = None
    depth: int | None = None
    rate: float | None = None

    def __post_init__(self) -> None:
        if self.kind not in ("forest", "boosting") or (
            self.kind == "forest" and self.rate is not None
        ):
            raise ValueError(f"{self} is neither a forest nor boosting")

    def fitter(self, fit_fns: Mapping[str, FitFn], seed: int) -> FitFn:
        """Return this ensemble's function from ``fit_fns`` with the hyperparameters and seed bound."""
        params = {
            name: value for name, value in asdict(self).items() if value is not None
        }
        return partial(fit_fns[params.pop("kind")], seed=seed, **params)


@dataclass(frozen=True)
class TrainingSettings:
    """Train/test split settings and ensemble hyperparameters. ``seed`` applies to both splitting and fitting."""

    test_share: Fraction | float = TEST_SHARE
    seed: int = SEED
    forest: Ensemble = Ensemble("forest")
    boosting: Ensemble = Ensemble("boosting")

    def candidates(self, fit_fns: Mapping[str, FitFn]) -> dict[str, FitFn]:
        """Return ``fit_fns`` in the same order, with these settings applied to the ensembles."""
        return {
            **fit_fns,
            **{
                cfg.kind: cfg.fitter(fit_fns, self.seed)
                for cfg in (self.forest, self.boosting)
            },
        }


@dataclass(frozen=True)
class ModelSelectionResult:
    """Candidate models trained and evaluated on the same train/test split."""

    models: dict[str, PipelineModel]
    predict: PredictFn
    test_rows: DataFrame
    leaderboard: DataFrame
    winner: str

    @property
    def best_model(self) -> PipelineModel:
        return self.models[self.winner]

    def results(self, *metrics: str) -> DataFrame:
        """Return one prediction per model and customer, joined with the model's ``metrics`` and ``is_best``."""
        train_predictions = [
            _select_split(self.predict(model), name, TRAIN)
            for name, model in self.models.items()
        ]
        scored = reduce(DataFrame.unionByName, train_predictions, self.test_rows)
        return scored.join(
            F.broadcast(self.leaderboard.select("model", *metrics, "is_best")), "model"
        )


def select_best_model(
    train: TrainingSet,
    candidates: Mapping[str, FitFn],
    predict: PredictFn,
    evaluate: Callable[[DataFrame], DataFrame],
    criterion: str,
) -> ModelSelectionResult:
    """Fit all candidates concurrently and select the one with the highest ``criterion`` on the test set.

    ``predict`` returns scored customers with a ``split`` column, and ``evaluate`` aggregates them to one row per
    model. Null and non-finite scores rank last, ties go to the first candidate, and no model is refitted.
    """
    spark = train.rows.sparkSession

    def fit_and_predict(name: str) -> tuple[PipelineModel, DataFrame]:
        model = candidates[name](train)
        # A checkpoint would retain its input's filter constraints, which make Spark fail on a union with that input.
        return model, materialize_as_parquet(_select_split(predict(model), name, TEST))

    fitted, predictions = zip(
        *run_concurrently(
            spark, *[partial(fit_and_predict, name) for name in candidates]
        ),
        strict=True,
    )
    models = dict(zip(candidates, fitted, strict=True))
    test_predictions = reduce(DataFrame.unionByName, predictions)

    metrics_table = evaluate(test_predictions).toArrow()
    scores = {row["model"]: row[criterion] for row in metrics_table.to_pylist()}
    valid_scores = {
        name: score
        for name, score in scores.items()
        if score is not None and math.isfinite(score)
    }
    best_name = max(models, key=lambda name: valid_scores.get(name, -math.inf))
    is_best = pa.array([name == best_name for name in scores], pa.bool_())
    leaderboard = spark.createDataFrame(metrics_table.append_column("is_best", is_best))
    return ModelSelectionResult(
        models, predict, test_predictions, leaderboard, best_name
    )


def apply_model(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Score materialized customers on all cores, as ensemble inference costs far more than the data size suggests."""
    num_cores = customers.sparkSession.sparkContext.defaultParallelism
    if customers.rdd.getNumPartitions() < num_cores:
        customers = customers.repartition(num_cores, "customer_id")
    return model.transform(customers)


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model with its preprocessor, overwriting any existing model at ``path``."""
    model.write().overwrite().save(path)
    files.touch(spark, f"{path}/{SUCCESS_MARKER}")


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved model, raising ``IncompleteTableError`` if it is missing or partially written."""
    if not is_complete(spark, path):
        raise IncompleteTableError(
            f"No finished model at {path}; run the job that trains it"
        )
    return PipelineModel.load(path)


def _select_split(
    predictions: DataFrame, model_name: str, split_name: str
) -> DataFrame:
    return predictions.filter(F.col("split") == split_name).select(
        F.lit(model_name).alias("model"), "*"
    )
