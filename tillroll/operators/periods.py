"""Split history at a cutoff into an observation window for features and a holdout window for labels.

The cutoff is collected once and used as a literal, which enables partition pruning and keeps
features and labels on the same boundary. A ``None`` cutoff means the fact table has no timestamped rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import Day, add_days, start_of_day

HOLDOUT_DAYS = 90


def build_cutoff_table(facts: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Return one row with the latest timestamp, including cancellations, and the date ``holdout_days`` before it."""
    latest = facts.agg(F.max("invoice_ts").alias("max_ts"))
    return latest.withColumn(
        "cutoff_date", F.date_sub(F.to_date("max_ts"), holdout_days)
    )


def last_day(facts: DataFrame) -> Day:
    """Return the latest invoice date in the fact table."""
    return facts.agg(F.to_date(F.max("invoice_ts"))).first()[0]


def find_cutoff(facts: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> Day:
    """Return the first day of the holdout window."""
    return add_days(last_day(facts), -holdout_days)


def find_scoring_cutoff(facts: DataFrame) -> Day:
    """Return the day after the latest invoice, for scoring customers on their full history with no holdout."""
    return add_days(last_day(facts), 1)


def filter_observation_window(sales: DataFrame, cutoff: Day) -> DataFrame:
    """Return sales strictly before the cutoff, using each line's own timestamp rather than its invoice's."""
    observed_sales = sales.filter(F.col("invoice_ts") < start_of_day(cutoff))
    return observed_sales.select("customer_id", "invoice", "invoice_ts", "total_price")


def filter_holdout_window(sales: DataFrame, cutoff: Day) -> DataFrame:
    """Return sales on or after the cutoff."""
    holdout_sales = sales.filter(F.col("invoice_ts") >= start_of_day(cutoff))
    return holdout_sales.select("customer_id", "invoice", "invoice_ts", "total_price")
