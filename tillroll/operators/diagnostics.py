"""Diagnostics for validating the assumptions behind the features and labels."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import Day, start_of_day
from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.quantiles import OrderStatistics
from tillroll.operators.rfm import MEASURES, compute_customer_history
from tillroll.session import materialize

DRIFT_BINS = 10


def compute_feature_drift(
    sales: DataFrame, training_cutoff: Day, scoring_cutoff: Day
) -> DataFrame:
    """Compute each RFM measure's training mean, scoring mean and population stability index (``psi``).

    Both populations are binned by the training deciles, and empty bins use a pseudocount of 0.5.
    By convention, a PSI below 0.1 is stable, and one above 0.25 calls for retraining.
    """
    history = compute_customer_history(sales, [training_cutoff, scoring_cutoff])
    customers = materialize(history.select("fold", "customer_id", *MEASURES))
    training_stats = OrderStatistics(customers.filter("fold = 0"), MEASURES)
    deciles = training_stats.quantiles(
        [Fraction(i, DRIFT_BINS) for i in range(1, DRIFT_BINS)]
    )

    feature_structs = []
    for measure, cut_points in zip(MEASURES, deciles, strict=True):
        decile_sql = (
            " + ".join(
                f"int({cut_point.exceeded_by(measure)})" for cut_point in cut_points
            )
            or "0"
        )
        feature_structs.append(
            F.expr(
                f"struct('{measure}' AS feature, double({measure}) AS value, {decile_sql} AS bin)"
            )
        )
    bin_stats = (
        customers.select("fold", F.inline(F.array(*feature_structs)))
        .groupBy("feature", "bin")
        .agg(
            F.expr("count_if(fold = 0) AS training"),
            F.expr("count_if(fold = 1) AS scoring"),
            F.expr("sum(value) FILTER (WHERE fold = 0) AS training_total"),
            F.expr("sum(value) FILTER (WHERE fold = 1) AS scoring_total"),
        )
    )
    share_cols = {
        f"{dataset}_share": F.expr(
            f"try_divide(greatest({dataset}, 0.5D), sum({dataset}) OVER (PARTITION BY feature))"
        )
        for dataset in ("training", "scoring")
    }
    return (
        bin_stats.withColumns(share_cols)
        .groupBy("feature")
        .agg(
            F.expr("try_divide(sum(training_total), sum(training)) AS training_mean"),
            F.expr("try_divide(sum(scoring_total), sum(scoring)) AS scoring_mean"),
            F.expr(
                "sum((scoring_share - training_share) * ln(scoring_share / training_share)) AS psi"
            ),
        )
    )


def compute_cancellation_exposure(
    facts: DataFrame, segmented: DataFrame, cutoff: Day
) -> DataFrame:
    """Aggregate spend and cancellations before the cutoff by persona. The model features ignore cancellations."""
    customer_totals = (
        facts.filter(F.col("invoice_ts") < start_of_day(cutoff))
        .groupBy("customer_id")
        .agg(
            F.expr(
                "sum(total_price) FILTER (WHERE is_cancelled = 0 AND quantity > 0) AS spend"
            ),
            F.expr(
                "sum(abs(total_price)) FILTER (WHERE is_cancelled = 1) AS cancelled"
            ),
        )
    )
    persona_totals = (
        customer_totals.join(segmented.select("customer_id", "persona"), "customer_id")
        .groupBy("persona")
        .agg(
            F.count("*").alias("customers"),
            F.expr("count_if(cancelled > 0) AS cancelling_customers"),
            F.sum("spend").alias("spend"),
            sum_or_zero("cancelled").alias("cancelled"),
        )
    )
    return persona_totals.selectExpr(
        "*", "double(cancelled) / double(spend) AS cancelled_share"
    )


def compute_repurchase_intervals(sales: DataFrame) -> DataFrame:
    """Compute the frequency and cumulative distribution of days between a customer's consecutive purchases.

    The share of intervals longer than the holdout shows how many would be mislabeled as churn. Window partitions
    contain at most one row per calendar day, regardless of how often a customer buys.
    """
    days = (
        sales.filter("invoice_ts IS NOT NULL")
        .select("customer_id", F.to_date("invoice_ts").alias("day"))
        .distinct()
    )
    previous_day = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    intervals = days.select(F.datediff("day", previous_day).alias("gap_days")).dropna()
    counts = intervals.groupBy("gap_days").agg(F.count("*").alias("repurchases"))
    return counts.selectExpr(
        "*",
        "sum(repurchases) OVER (ORDER BY gap_days) / sum(repurchases) OVER () AS cumulative_share",
    )
