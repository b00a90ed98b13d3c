"""Read the log of customer scores produced by external models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import finite_or_null
from tillroll.operators.value import with_expected_clv

LIVE_MODEL = "live"
CANDIDATE_MODEL = "candidate"


def latest_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest record per model and customer, even if scoring failed. Non-finite scores become null.

    Uses an aggregate rather than a window to allow partial aggregation before the shuffle and support streaming.
    """
    latest = F.max(F.struct("scored_ts", "score_id", "churn_score", "spend_score"))
    df = (
        score_log.groupBy("model", "customer_id")
        .agg(latest.alias("entry"))
        .select("model", "customer_id", "entry.*")
    )
    return df.withColumns(
        {name: finite_or_null(name) for name in ("churn_score", "spend_score")}
    )


def join_scores_to_outcomes(
    score_log: DataFrame, outcomes: DataFrame, score_col: str
) -> DataFrame:
    """Join each model's latest scores to actual customer outcomes, dropping rows where ``score_col`` is null."""
    scores = (
        latest_scores(score_log)
        .select("model", "customer_id", score_col)
        .filter(F.col(score_col).isNotNull())
    )
    return scores.join(outcomes, "customer_id")


def get_latest_clv(score_log: DataFrame, model: str = LIVE_MODEL) -> DataFrame:
    """Return the expected CLV of each customer scored by ``model``, based on their latest record."""
    latest = latest_scores(score_log.filter(F.col("model") == model))
    clv_factors = ("1 - churn_score AS prob_active", "spend_score AS conditional_spend")
    return with_expected_clv(latest.selectExpr("customer_id", "score_id", *clv_factors))


def with_latest_clv(
    customers: DataFrame, score_log: DataFrame, model: str = LIVE_MODEL
) -> DataFrame:
    """Add ``model``'s latest predictions to ``customers``, with nulls for unscored customers."""
    return customers.join(
        get_latest_clv(score_log, model).drop("score_id"), "customer_id", "left"
    )


def compare_model_clv(
    customers: DataFrame, score_log: DataFrame, old_model: str, new_model: str
) -> DataFrame:
    """Add ``old_clv`` and ``new_clv``, each customer's expected CLV under the two models."""
    for output_col, model in (("old_clv", old_model), ("new_clv", new_model)):
        model_clv = get_latest_clv(score_log, model).select(
            "customer_id", F.col("predicted_clv").alias(output_col)
        )
        customers = customers.join(model_clv, "customer_id", "left")
    return customers
