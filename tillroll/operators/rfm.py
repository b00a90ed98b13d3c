"""Recency, frequency and monetary value (RFM) per customer.

Sales are aggregated in two stages: by customer and invoice, then by customer. This distributes skewed
customers across tasks, and no task has to hold a customer's full set of invoices in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import Day, date_sql, start_of_day, whole_days_between
from tillroll.functions.numbers import sum_or_zero, round_to_cents
from tillroll.operators.periods import filter_observation_window

MEASURES = ("recency", "frequency", "monetary")
RFM_SCHEMA = "customer_id bigint, recency bigint, frequency bigint, monetary double"


def rfm_features(sales: DataFrame, cutoff: Day) -> DataFrame:
    """Compute whole days since the last sale, distinct invoice count and spend per customer before the cutoff."""
    return (
        filter_observation_window(sales, cutoff)
        .groupBy("customer_id")
        .agg(
            whole_days_between(F.max("invoice_ts"), start_of_day(cutoff)).alias(
                "recency"
            ),
            F.count_distinct("invoice").alias("frequency"),
            round_to_cents(F.sum("total_price")).alias("monetary"),
        )
    )


def compute_customer_history(
    sales: DataFrame,
    cutoffs: Sequence[Day],
    holdout_days: int | None = None,
    *,
    with_spend: bool = True,
) -> DataFrame:
    """Compute RFM and holdout activity at multiple cutoffs in one pass over the sales.

    Returns one row per ``fold`` (the index into ``cutoffs``) and customer with a sale before that cutoff.
    Each holdout ends ``holdout_days`` after its cutoff date, or at the end of the data by default.
    Exact monetary sums dominate task memory, so disable ``with_spend`` when they are not needed.
    """
    invoice_aggs = [
        agg
        for fold, cutoff in enumerate(cutoffs)
        for agg in _build_invoice_aggregates(fold, cutoff, holdout_days)
    ]
    fold_aggs = F.array(
        *[
            _build_customer_aggregates(fold, cutoff, with_spend)
            for fold, cutoff in enumerate(cutoffs)
        ]
    )
    invoices = sales.groupBy("customer_id", "invoice").agg(*invoice_aggs)
    customers = (
        invoices.groupBy("customer_id")
        .agg(fold_aggs.alias("folds"))
        .select("customer_id", F.inline("folds"))
    )
    key_cols = ["fold", "cutoff_date", "customer_id"]
    return customers.filter("recency IS NOT NULL").select(
        *key_cols, *customers.drop(*key_cols).columns
    )


def _build_invoice_aggregates(
    fold: int, cutoff: Day, holdout_days: int | None
) -> list[Column]:
    """Build invoice-level aggregates for one cutoff's observation and holdout windows. Spark prunes unused ones."""
    cutoff_ts = f"CAST({date_sql(cutoff)} AS timestamp_ntz)"
    in_holdout = f"invoice_ts >= {cutoff_ts}"
    if holdout_days is not None:
        in_holdout += (
            f" AND invoice_ts < {cutoff_ts} + INTERVAL {holdout_days + 1} DAYS"
        )
    return [
        F.expr(
            f"max(invoice_ts) FILTER (WHERE invoice_ts < {cutoff_ts}) AS last_sale_ts_{fold}"
        ),
        F.expr(f"bool_or({in_holdout}) AS is_held_out_{fold}"),
        F.expr(
            f"sum(total_price) FILTER (WHERE invoice_ts < {cutoff_ts}) AS spend_{fold}"
        ),
        F.expr(f"sum(total_price) FILTER (WHERE {in_holdout}) AS holdout_spend_{fold}"),
    ]


def _build_customer_aggregates(fold: int, cutoff: Day, with_spend: bool) -> Column:
    """Build a struct of customer-level aggregates for one cutoff's observation and holdout windows."""
    fields = {
        "fold": F.lit(fold),
        "cutoff_date": F.expr(date_sql(cutoff)),
        "recency": whole_days_between(
            F.max(f"last_sale_ts_{fold}"), start_of_day(cutoff)
        ),
        "frequency": F.expr(
            f"count_if(invoice IS NOT NULL AND last_sale_ts_{fold} IS NOT NULL)"
        ),
        "monetary": round_to_cents(F.sum(f"spend_{fold}")),
        "holdout_orders": F.expr(
            f"count_if(invoice IS NOT NULL AND is_held_out_{fold})"
        ),
        "holdout_monetary": round_to_cents(sum_or_zero(f"holdout_spend_{fold}")),
    }
    excluded_fields = () if with_spend else ("monetary", "holdout_monetary")
    return F.struct(
        *[
            expr.alias(name)
            for name, expr in fields.items()
            if name not in excluded_fields
        ]
    )
