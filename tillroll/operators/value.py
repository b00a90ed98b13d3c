"""Expected customer lifetime value (CLV) over the holdout horizon, and the reports built on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import sum_or_zero
from tillroll.functions.personas import is_lapsing
from tillroll.operators.ordering import Ranking, rank_rows

DECILES = 10


def with_expected_clv(scored: DataFrame) -> DataFrame:
    """Add ``predicted_clv``: the probability of staying active times conditional spend, not clipped at zero."""
    return scored.withColumn("predicted_clv", F.expr("prob_active * conditional_spend"))


def clv_descending_order() -> list[Column]:
    return [F.desc("predicted_clv"), F.asc("customer_id")]


def rank_by_value(predictions: DataFrame) -> Ranking:
    """Rank customers by descending CLV in a ``position`` column, breaking ties by customer ID."""
    return rank_rows(predictions, clv_descending_order(), "position")


def clv_by_persona(predictions: DataFrame) -> DataFrame:
    """Return the mean predicted CLV per persona, highest first."""
    means = predictions.groupBy("persona").agg(F.avg("predicted_clv").alias("avg_clv"))
    return means.orderBy(F.desc_nulls_last("avg_clv"), "persona")


def at_risk_customers(predictions: DataFrame) -> DataFrame:
    """Return all lapsing high-frequency customers, regardless of predicted CLV."""
    return predictions.filter(is_lapsing()).select(
        "customer_id", "persona", "recency", "monetary", "predicted_clv"
    )


def executive_summary(predictions: DataFrame) -> DataFrame:
    """Summarize customer count, mean recency and CLV (total, mean, share) per persona, highest total first."""
    totals = predictions.groupBy("persona").agg(
        F.count("*").alias("customers"),
        F.avg("recency").alias("avg_recency"),
        sum_or_zero("predicted_clv").alias("total_clv"),
        F.avg("predicted_clv").alias("avg_clv"),
    )
    return with_clv_share(totals).orderBy(F.desc("total_clv"), "persona")


def with_clv_share(persona_totals: DataFrame) -> DataFrame:
    """Add each persona's percentage of ``total_clv``; null if the totals sum to 0."""
    return persona_totals.selectExpr(
        "*", "try_divide(100 * total_clv, sum(total_clv) OVER ()) AS clv_share_pct"
    )


def compute_decile_gains(predictions: DataFrame) -> DataFrame:
    """Compute the cumulative share of actual holdout spend by predicted CLV decile, highest CLV first."""
    scored = predictions.filter("predicted_clv IS NOT NULL").select(
        "customer_id", "predicted_clv", "holdout_monetary"
    )
    ranking = rank_by_value(scored)
    decile = F.expr(f"int({DECILES} * (position - 1) div {max(ranking.size, 1)}) + 1")
    deciles = ranking.rows.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("customers"),
        F.avg("predicted_clv").alias("avg_predicted_clv"),
        F.avg("holdout_monetary").alias("avg_actual_spend"),
        F.sum("holdout_monetary").alias("spend"),
    )
    cumulative_share = F.expr(
        "try_divide(sum(spend) OVER (ORDER BY decile), "
        "sum(spend) OVER (ORDER BY decile ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))"
    )
    return deciles.withColumn("cumulative_spend_share", cumulative_share).drop("spend")
