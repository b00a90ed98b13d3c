"""Compute customer activity in the holdout window and derive churn labels from it.

Only customers with a sale before the cutoff are labelled. They count as churned unless they have a
non-null invoice in the holdout; spend on lines with a null invoice does not count as activity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import Day, add_days, date_literal, start_of_day
from tillroll.functions.numbers import sum_or_zero, round_to_cents
from tillroll.operators.periods import HOLDOUT_DAYS, filter_holdout_window
from tillroll.operators.rfm import compute_customer_history
from tillroll.operators.segments import SEGMENT_COLUMNS, segment, with_persona
from tillroll.session import materialize

LABELLED_COLUMNS = (
    *SEGMENT_COLUMNS,
    "holdout_orders",
    "holdout_monetary",
    "is_churned",
)

HORIZONS = (30, 60, 90, 180)
BACKTEST_FOLDS = 4


def compute_holdout_activity(sales: DataFrame, cutoff: Day) -> DataFrame:
    """Return the distinct invoice count and total spend per customer for sales on or after the cutoff."""
    return (
        filter_holdout_window(sales, cutoff)
        .groupBy("customer_id")
        .agg(
            F.count_distinct("invoice").alias("holdout_orders"),
            round_to_cents(F.sum("total_price")).alias("holdout_monetary"),
        )
    )


def labelled_dataset(segmented: DataFrame, holdout_activity: DataFrame) -> DataFrame:
    """Join segmented customers to the output of :func:`compute_holdout_activity` and add the churn label."""
    joined = segmented.join(holdout_activity, "customer_id", "left").fillna(
        0, ["holdout_orders", "holdout_monetary"]
    )
    return _with_churn_label(joined).select(*LABELLED_COLUMNS)


def segment_and_label(sales: DataFrame, cutoff: Day) -> DataFrame:
    """Build the same rows as :func:`labelled_dataset` directly from sales, with one scan and no join."""
    history = materialize(
        compute_customer_history(sales, [cutoff]).drop("fold", "cutoff_date")
    )
    return _with_churn_label(segment(history)).select(*LABELLED_COLUMNS)


def build_labelled_personas(
    sales: DataFrame, cutoffs: Sequence[Day], holdout_days: int | None = None
) -> DataFrame:
    """Assign personas and ``is_churned`` per fold of :func:`compute_customer_history`, scoring folds independently."""
    history = materialize(
        compute_customer_history(sales, cutoffs, holdout_days, with_spend=False)
    )
    return _with_churn_label(with_persona(history, folds=len(cutoffs)))


def outcomes(sales: DataFrame, cutoff: Day) -> DataFrame:
    """Return only ``is_churned`` and ``holdout_monetary`` per customer, avoiding distinct counts and ranking."""
    in_holdout = F.col("invoice_ts") >= start_of_day(cutoff)
    customers = sales.groupBy("customer_id").agg(
        F.bool_or(~in_holdout).alias("is_observed"),
        F.bool_or(in_holdout & F.col("invoice").isNotNull()).alias("is_active"),
        round_to_cents(sum_or_zero(F.when(in_holdout, F.col("total_price")))).alias(
            "holdout_monetary"
        ),
    )
    return customers.filter("is_observed").selectExpr(
        "customer_id", "int(NOT is_active) AS is_churned", "holdout_monetary"
    )


def spenders(labelled: DataFrame) -> DataFrame:
    """Return customers with positive holdout spend, regardless of their churn label."""
    return labelled.filter("holdout_monetary > 0")


def churn_rate(labelled: DataFrame) -> DataFrame:
    """Return one row with the labelled customer count and churn rate."""
    return labelled.agg(
        F.count("*").alias("customers"), F.avg("is_churned").alias("churn_rate")
    )


def churn_by_persona(labelled: DataFrame) -> DataFrame:
    """Return the customer count, churned count and churn rate per persona, highest rate first."""
    return _aggregate_churn(labelled, "persona").orderBy(
        F.desc("churn_rate"), "persona"
    )


def backtest_churn(
    sales: DataFrame,
    cutoff: Day,
    folds: int = BACKTEST_FOLDS,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Compute churn per persona at ``cutoff`` and earlier cutoffs, segmenting each fold on its own history.

    All folds share one scan of the sales.
    """
    cutoffs = [add_days(cutoff, -fold * holdout_days) for fold in range(folds)]
    return _aggregate_churn(
        build_labelled_personas(sales, cutoffs, holdout_days),
        "fold",
        "persona",
        "cutoff_date",
    )


def compare_horizons(
    sales: DataFrame, end_date: Day, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return customer count, churn and holdout revenue per horizon, measured in days before ``end_date``."""
    cutoffs = {days: add_days(end_date, -days) for days in horizons}
    invoice_ts = F.col("invoice_ts")
    customers = sales.groupBy("customer_id").agg(
        F.min(invoice_ts).alias("first_sale_ts"),
        F.max(F.when(F.col("invoice").isNotNull(), invoice_ts)).alias("last_order_ts"),
        *[
            F.sum(
                F.when(invoice_ts >= start_of_day(cutoff), F.col("total_price"))
            ).alias(f"spend_{days}")
            for days, cutoff in cutoffs.items()
        ],
    )

    def summarize_horizon(days: int, cutoff: Day) -> Column:
        is_observed = F.col("first_sale_ts") < start_of_day(cutoff)
        is_inactive = F.col("last_order_ts").isNull() | (
            F.col("last_order_ts") < start_of_day(cutoff)
        )
        return F.struct(
            F.lit(days).alias("holdout_days"),
            date_literal(cutoff).alias("cutoff_date"),
            F.count_if(is_observed).alias("customers"),
            F.count_if(is_observed & is_inactive).alias("churned"),
            F.avg(F.when(is_observed, is_inactive.cast("int"))).alias("churn_rate"),
            sum_or_zero(F.when(is_observed, F.col(f"spend_{days}"))).alias(
                "holdout_revenue"
            ),
        )

    summaries = F.array(
        *[summarize_horizon(days, cutoff) for days, cutoff in cutoffs.items()]
    )
    return customers.agg(summaries.alias("horizons")).select(F.inline("horizons"))


def _with_churn_label(customers: DataFrame) -> DataFrame:
    return customers.withColumn("is_churned", F.expr("int(holdout_orders = 0)"))


def _aggregate_churn(labelled: DataFrame, *group_cols: str) -> DataFrame:
    return labelled.groupBy(*group_cols).agg(
        F.count("*").alias("customers"),
        F.sum("is_churned").alias("churned"),
        F.avg("is_churned").alias("churn_rate"),
    )
