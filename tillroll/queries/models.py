"""Training, selection, persistence and scoring for the churn and spend models."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.incremental.ledger import split_into_batches
from tillroll.models import churn, spend
from tillroll.models.training import FitFn
from tillroll.operators import sampling
from tillroll.operators.labels import spenders
from tillroll.operators.segments import current_segments
from tillroll.plans import modelling
from tillroll.plans.warehouse import CHURN_MODEL, LABELS, Warehouse
from tillroll.plans.weekly import WeeklyCampaigns
from tillroll.queries.shared import QueryInputs, create_scratch_warehouse


def churn_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on all labelled customers and predict their probability of staying active."""
    labelled_df = QueryInputs(spark, data_dir).labelled
    model = churn.fit_logistic(churn.training_set(labelled_df))
    return churn.score(model, labelled_df).select(
        "customer_id", "is_churned", "prob_active"
    )


def churn_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training split and predict each customer's churn probability."""
    return _predict_churn(*_fit_churn_model(spark, data_dir, churn.fit_forest))


def churn_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on the training split and predict each customer's churn probability."""
    return _predict_churn(*_fit_churn_model(spark, data_dir, churn.fit_boosting))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most important features of the random forest churn model."""
    model, _ = _fit_churn_model(spark, data_dir, churn.fit_forest)
    return churn.feature_importance(spark, model)


def score_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the logistic regression model, then score current customers."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    warehouse.save_model(
        CHURN_MODEL, churn.fit_logistic(churn.training_set(inputs.labelled))
    )
    scored_df = churn.score(
        warehouse.load_model(CHURN_MODEL), current_segments(inputs.facts)
    )
    return scored_df.select("customer_id", "prob_active", "prob_churn", "prediction")


def churn_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three churn classifiers on the same split, save the best, and return predictions from all three."""
    return modelling.train_churn(
        _build_labelled_warehouse(QueryInputs(spark, data_dir))
    ).results("auc")


def spend_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression on all holdout spenders and predict log spend for every customer."""
    labelled_df = QueryInputs(spark, data_dir).labelled
    model = spend.fit_ridge(spend.training_set(spenders(labelled_df)))
    scored_df = spend.score(model, labelled_df)
    return scored_df.selectExpr(
        "customer_id", "holdout_monetary > 0 AS is_spender", "predicted_log_spend"
    )


def spend_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training split and predict log spend for each holdout spender."""
    return _fit_predict_spend(spark, data_dir, spend.fit_forest)


def spend_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on the training split and predict log spend for each holdout spender."""
    return _fit_predict_spend(spark, data_dir, spend.fit_boosting)


def best_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three spend regressors on the same split, save the best, and return predictions from all three."""
    return modelling.train_spend(
        _build_labelled_warehouse(QueryInputs(spark, data_dir))
    ).results("mae", "rmse", "r2")


def lifetime_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the best churn and spend models, then write each labelled customer's predicted 90-day CLV."""
    warehouse = _build_labelled_warehouse(QueryInputs(spark, data_dir))
    modelling.train_models(warehouse)
    return modelling.build_predictions(warehouse)


def forward_clv_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the best churn and spend models, then predict current customers' CLV for the next 90 days."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = _build_labelled_warehouse(inputs)
    modelling.train_models(warehouse)
    return modelling.build_forward_predictions(warehouse, inputs.facts)


def model_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate three ensembles for churn and for spend, save the best of each, and return all predictions."""
    return modelling.tune_models(
        _build_labelled_warehouse(QueryInputs(spark, data_dir))
    )


def weekly_campaign_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train once on historical data, then rescore all customers and reassign campaigns after each feed batch."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = _build_labelled_warehouse(inputs)
    modelling.train_models(warehouse)
    weekly_campaigns = WeeklyCampaigns(warehouse)
    batches = split_into_batches(inputs.table("transaction_feed"))
    weekly_campaigns.load(inputs.lines)
    for batch in [*batches, *batches[-1:]]:
        weekly_campaigns.merge(batch)
    return weekly_campaigns.read()


def _build_labelled_warehouse(inputs: QueryInputs) -> Warehouse:
    warehouse = create_scratch_warehouse(inputs.spark)
    warehouse.write(LABELS, inputs.labelled)
    return warehouse


def _fit_churn_model(
    spark: SparkSession, data_dir: str, fit_fn: FitFn
) -> tuple[PipelineModel, DataFrame]:
    split_df = sampling.stratified_split(QueryInputs(spark, data_dir).labelled)
    return (
        fit_fn(churn.training_set(split_df.filter(F.col("split") == sampling.TRAIN))),
        split_df,
    )


def _predict_churn(model: PipelineModel, split_df: DataFrame) -> DataFrame:
    return churn.score(model, split_df).select(
        "customer_id", "split", "is_churned", "prob_churn", "prediction"
    )


def _fit_predict_spend(spark: SparkSession, data_dir: str, fit_fn: FitFn) -> DataFrame:
    split_df = sampling.random_split(spenders(QueryInputs(spark, data_dir).labelled))
    model = fit_fn(
        spend.training_set(split_df.filter(F.col("split") == sampling.TRAIN))
    )
    return spend.score(model, split_df).select(
        "customer_id", "split", spend.log_spend(), "predicted_log_spend"
    )
