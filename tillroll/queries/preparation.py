"""Training data preparation: train/test splits, targets, scaling, encoding and class weights."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import preparation
from tillroll.models.preparation import FEATURES, NUMERIC_FEATURES, FeaturePreprocessor
from tillroll.models.spend import log_spend
from tillroll.operators import sampling
from tillroll.operators.labels import spenders
from tillroll.queries.shared import WITH_CUSTOMERS, QueryInputs
from tillroll.session import materialize

_Z_SCORES = [
    f"({name} - (SELECT avg({name}) FROM train))"
    f" / (SELECT if(min({name}) = max({name}), 1, stddev_pop({name})) FROM train)"
    for name in NUMERIC_FEATURES
]
_WITH_CATEGORIES = "(SELECT *, (SELECT list_sort(list(DISTINCT persona))[2:] FROM train) AS categories FROM labelled)"
_INDICATORS = (
    "[CAST(category = persona AS INTEGER) FOR category IN coalesce(categories, [])]"
)
_WITH_SPENDERS = (
    f"{WITH_CUSTOMERS}, train AS (SELECT * FROM labelled WHERE holdout_monetary > 0)"
)


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eight allowed model features and the churn label."""
    return preparation.select_model_features(
        QueryInputs(spark, data_dir).labelled, "is_churned"
    )


MODEL_FEATURES_SQL = f"{WITH_CUSTOMERS} SELECT customer_id, {', '.join(FEATURES)}, is_churned FROM labelled"


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an exact, deterministic 80/20 train/test split of labelled customers, stratified by churn label."""
    return sampling.stratified_split(_load_churn_labels(spark, data_dir))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and churn rate of the stratified train and test splits."""
    return sampling.summarize_split(stratified_split(spark, data_dir))


SPLIT_SUMMARY_SQL = f"""{WITH_CUSTOMERS},
sizes AS (
    SELECT count(*) AS n, count(*) FILTER (is_churned = 1) AS churned, (n + 4) // 5 AS tested,
           (2 * churned * tested + n - 1) // nullif(2 * n, 0) AS churned_tested
    FROM labelled
)
SELECT 'test' AS split, tested AS n_rows, churned_tested / tested AS churn_rate FROM sizes WHERE tested > 0
UNION ALL
SELECT 'train', n - tested, (churned - churned_tested) / (n - tested) FROM sizes WHERE n > tested"""


def spend_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the features and log spend target for customers with positive holdout spend."""
    return preparation.select_model_features(
        spenders(QueryInputs(spark, data_dir).labelled), log_spend()
    )


SPEND_TRAINING_SET_SQL = f"""{_WITH_SPENDERS}
SELECT customer_id, {", ".join(FEATURES)}, ln(1 + holdout_monetary) AS log_spend FROM train"""


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an exact, deterministic 80/20 train/test split of holdout spenders."""
    return sampling.random_split(
        materialize(spenders(QueryInputs(spark, data_dir).outcomes).drop("is_churned"))
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize every customer's numeric features to z-scores, using statistics fitted on holdout spenders only."""
    labelled_df = QueryInputs(spark, data_dir).labelled
    return labelled_df.select(
        "customer_id", *FeaturePreprocessor.learn(spenders(labelled_df)).z_scores()
    )


STANDARDIZE_SQL = f"""{_WITH_SPENDERS}
SELECT customer_id, {", ".join(f"{z} AS z_{name}" for name, z in zip(NUMERIC_FEATURES, _Z_SCORES, strict=True))}
FROM labelled"""


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode every customer's persona, using categories fitted on holdout spenders only."""
    labelled_df = QueryInputs(spark, data_dir).labelled
    indicators = FeaturePreprocessor.learn(spenders(labelled_df)).indicators()
    return labelled_df.select("customer_id", "persona", indicators.alias("indicators"))


ONE_HOT_SQL = f"{_WITH_SPENDERS} SELECT customer_id, persona, {_INDICATORS} AS indicators FROM {_WITH_CATEGORIES}"


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each labelled customer's feature vector: z-scores followed by the one-hot encoded persona."""
    labelled_df = QueryInputs(spark, data_dir).labelled
    return labelled_df.select(
        "customer_id",
        "is_churned",
        FeaturePreprocessor.learn(labelled_df).values().alias("features"),
    )


FEATURE_VECTORS_SQL = f"""{WITH_CUSTOMERS}, train AS (SELECT * FROM labelled)
SELECT customer_id, is_churned, [{", ".join(_Z_SCORES)}] || CAST({_INDICATORS} AS DOUBLE[]) AS features
FROM {_WITH_CATEGORIES}"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add class weights that balance churned and active customers."""
    return sampling.with_class_weights(_load_churn_labels(spark, data_dir))


CLASS_WEIGHTS_SQL = f"""{WITH_CUSTOMERS}
SELECT customer_id, is_churned,
       count(*) OVER () / (count(DISTINCT is_churned) OVER () * count(*) OVER (PARTITION BY is_churned)) AS weight
FROM labelled"""


def _load_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        QueryInputs(spark, data_dir).outcomes.select("customer_id", "is_churned")
    )
