"""Incremental RFM table, refreshed as new lines arrive and the cutoff advances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import (
    Day,
    add_days,
    date_literal,
    start_of_day,
    whole_days_between,
)
from tillroll.functions.lines import is_fact, is_sale, line_total
from tillroll.functions.numbers import round_to_cents
from tillroll.incremental.ledger import (
    INITIAL_LOAD_BATCH,
    LineLedger,
    require_initial_load,
)
from tillroll.operators.joins import build_bloom_filter
from tillroll.operators.periods import (
    HOLDOUT_DAYS,
    filter_holdout_window,
    last_day,
    filter_observation_window,
)
from tillroll.operators.rfm import RFM_SCHEMA
from tillroll.schemas import AMOUNT_TYPE
from tillroll.session import materialize
from tillroll.sources.commits import AppendTable, KeyedTable

_TOTALS_SCHEMA = f"customer_id bigint, last_sale_ts timestamp_ntz, frequency bigint, spend {AMOUNT_TYPE}"

_CHANGE_TYPE_SQL = """
    CASE
        WHEN initial IS NULL THEN 'inserted'
        WHEN initial.frequency != frequency OR initial.monetary != monetary THEN 'updated'
        WHEN initial.recency != recency THEN 'recency_only'
        ELSE 'unchanged'
    END
"""


class RfmTable:
    """RFM features, with a ``change`` column that compares each row with the initial load.

    Stores each customer's last sale timestamp and unrounded spend; recency is derived from the cutoff at read time.
    A refresh only updates customers with sales entering the observation window: newly ingested sales, and existing
    sales that now fall before the cutoff. One narrow row per invoice is kept to find the latter and to detect
    invoices that were already counted.
    """

    def __init__(
        self, spark: SparkSession, path: str, holdout_days: int = HOLDOUT_DAYS
    ):
        self._spark = spark
        self._holdout_days = holdout_days
        schema = f"customer_id bigint, invoice string, invoice_ts timestamp_ntz, total_price {AMOUNT_TYPE}"
        self._activity = LineLedger(spark, f"{path}/activity", schema)
        self._last_days = AppendTable(spark, f"{path}/last_days", "last_day date")
        self._totals = KeyedTable(
            spark,
            f"{path}/totals",
            f"{_TOTALS_SCHEMA}, initial struct<{RFM_SCHEMA}>",
            ["customer_id"],
        )

    def load(self, lines: DataFrame) -> None:
        invoices = _activity(lines).groupBy("customer_id", "invoice", "invoice_ts")
        self._activity.load(
            invoices.agg(
                F.sum("total_price").alias("total_price")
            ).sortWithinPartitions("invoice_ts")
        )
        history = self._activity.read([INITIAL_LOAD_BATCH])
        cutoff = self._advance(INITIAL_LOAD_BATCH, last_day(history))
        totals = _aggregate_customer_totals(
            _sales_before(history, cutoff), F.count_distinct("invoice")
        )
        self._totals.upsert(
            totals.withColumn("initial", F.struct(*_features(cutoff))),
            INITIAL_LOAD_BATCH,
        )

    def merge(self, batch: DataFrame) -> None:
        """Ingest the batch. If any line is new, advance the cutoff and add sales entering the observation window."""
        require_initial_load(self._totals)
        self._activity.merge(_activity(batch))
        last_commit = self._totals.commits()[-1]
        pending_commits = [
            commit for commit in self._activity.commits() if commit > last_commit
        ]
        old_activity = self._activity.read(range(last_commit + 1))
        new_activity = self._activity.read(pending_commits)
        old_last_day = self._last_day(last_commit)
        new_last_day = last_day(new_activity)
        if new_last_day is None:
            return
        old_cutoff = add_days(old_last_day, -self._holdout_days)
        cutoff = self._advance(
            pending_commits[-1], max(new_last_day, old_last_day or new_last_day)
        )

        new_sales = filter_holdout_window(
            _sales_before(old_activity, cutoff), old_cutoff
        ).union(_sales_before(new_activity, cutoff))
        updated = self._totals.compare(
            _compute_customer_deltas(new_sales, _sales_before(old_activity, old_cutoff))
        ).selectExpr(
            "customer_id",
            "greatest(stored.last_sale_ts, incoming.last_sale_ts) AS last_sale_ts",
            "coalesce(stored.frequency, 0) + incoming.frequency AS frequency",
            "coalesce(stored.spend, 0) + incoming.spend AS spend",
            "stored.initial",
        )
        self._totals.upsert(updated, pending_commits[-1])

    def read(self) -> DataFrame:
        require_initial_load(self._totals)
        cutoff = add_days(
            self._last_day(self._totals.commits()[-1]), -self._holdout_days
        )
        features = self._totals.read().select(*_features(cutoff), "initial")
        return features.withColumn("change", F.expr(_CHANGE_TYPE_SQL)).drop("initial")

    def _last_day(self, commit: int) -> Day:
        return self._last_days.read([commit]).first().last_day

    def _advance(self, commit: int, day: Day) -> Day:
        """Record the date of the latest fact for a commit that is about to be written, and return its cutoff."""
        self._last_days.append(
            self._spark.range(0, 1, 1, 1).select(date_literal(day).alias("last_day")),
            commit,
        )
        return add_days(day, -self._holdout_days)


def _compute_customer_deltas(
    new_sales: DataFrame, counted_sales: DataFrame
) -> DataFrame:
    """Aggregate ``new_sales`` per customer. Invoices already in ``counted_sales`` do not increase the frequency."""
    join_keys = ["customer_id", "invoice"]
    new_sales = materialize(new_sales)
    known_invoices = (
        counted_sales.select(*join_keys)
        .transform(build_bloom_filter(new_sales, join_keys))
        .distinct()
        .withColumn("is_known", F.lit(True))
    )
    new_order_count = F.expr("count(DISTINCT if(is_known, NULL, invoice))")
    return _aggregate_customer_totals(
        new_sales.join(known_invoices, join_keys, "left"), new_order_count
    )


def _aggregate_customer_totals(sales: DataFrame, order_count: Column) -> DataFrame:
    return sales.groupBy("customer_id").agg(
        F.max("invoice_ts").alias("last_sale_ts"),
        order_count.alias("frequency"),
        F.sum("total_price").alias("spend"),
    )


def _features(cutoff: Day) -> list[Column | str]:
    recency = whole_days_between(F.col("last_sale_ts"), start_of_day(cutoff))
    return [
        "customer_id",
        recency.alias("recency"),
        "frequency",
        round_to_cents("spend").alias("monetary"),
    ]


def _sales_before(activity: DataFrame, cutoff: Day) -> DataFrame:
    return filter_observation_window(activity.filter("total_price IS NOT NULL"), cutoff)


def _activity(lines: DataFrame) -> DataFrame:
    """Return fact rows that have a timestamp. Non-sales get a null ``total_price`` but can still advance the cutoff."""
    dated_facts = lines.filter(is_fact() & F.col("invoice_ts").isNotNull())
    return dated_facts.withColumn("total_price", F.when(is_sale(), line_total()))
