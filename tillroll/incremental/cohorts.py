"""Incremental cohort counts that handle new and late-arriving sales, reassigning customers to earlier cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import months_since
from tillroll.operators.cohorts import CELL_KEYS, active_months
from tillroll.operators.joins import build_bloom_filter
from tillroll.session import materialize
from tillroll.sources.commits import DELETED_COLUMN, AppendTable, KeyedTable

COUNTS_SCHEMA = "cohort_month date, cohort_index int, active_customers bigint"


class CohortCounts:
    """Distinct customer counts per cohort cell, backed by a table of each customer's active months."""

    def __init__(self, spark: SparkSession, path: str):
        self._months = AppendTable(
            spark, f"{path}/active_months", "customer_id bigint, month date"
        )
        self._counts = KeyedTable(spark, f"{path}/counts", COUNTS_SCHEMA, key=CELL_KEYS)

    def merge(self, sales: DataFrame) -> None:
        """Insert, update and delete the cells affected by ``sales``. Previously merged sales have no effect.

        New months are appended first and then applied under the same commit number, so the next merge
        recovers from a crash between the two writes.
        """
        batch_months = materialize(active_months(sales))
        existing_months = self._months.read().transform(
            build_bloom_filter(batch_months, batch_months.columns)
        )
        self._months.append(
            batch_months.join(existing_months, batch_months.columns, "left_anti")
        )
        for commit in sorted(set(self._months.commits()) - set(self._counts.commits())):
            new_months = self._months.read([commit])
            # Bloom filter false positives are harmless: their decrements and increments cancel out.
            prior_months = self._months.read(range(commit)).transform(
                build_bloom_filter(new_months, ["customer_id"])
            )
            months = prior_months.withColumn("is_new", F.lit(False)).unionByName(
                new_months.withColumn("is_new", F.lit(True))
            )
            self._counts.upsert(compute_count_changes(self._counts, months), commit)

    def read(self) -> DataFrame:
        return self._counts.read()


def compute_count_changes(counts: KeyedTable, months: DataFrame) -> DataFrame:
    """Return the upserts and deletes for ``counts`` that move customers from their old cells to their new ones.

    ``months`` contains every active month of the affected customers; ``is_new`` flags those not yet counted.
    """
    customer_window = Window.partitionBy("customer_id")
    was_counted = ~F.col("is_new")
    old_cohort = F.min(F.when(was_counted, F.col("month"))).over(customer_window)
    decrement = F.when(
        was_counted, F.struct(old_cohort.alias("cohort_month"), F.lit(-1).alias("gain"))
    )
    increment = F.struct(
        F.min("month").over(customer_window).alias("cohort_month"),
        F.lit(1).alias("gain"),
    )
    deltas = (
        months.withColumn("moves", F.array_compact(F.array(decrement, increment)))
        .select("month", F.inline("moves"))
        .groupBy(
            "cohort_month", months_since("cohort_month", "month").alias("cohort_index")
        )
        .agg(F.sum("gain").alias("gain"))
        .filter("gain != 0")
    )
    updated_counts = counts.compare(deltas).selectExpr(
        *CELL_KEYS,
        "coalesce(stored.active_customers, 0) + incoming.gain AS active_customers",
    )
    return updated_counts.withColumn(DELETED_COLUMN, F.expr("active_customers = 0"))


def compare_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of the counts cell by cell, treating missing cells as 0."""
    before_counts = before.withColumnRenamed("active_customers", "customers_before")
    after_counts = after.withColumnRenamed("active_customers", "customers_after")
    cells = before_counts.join(after_counts, list(CELL_KEYS), "full").fillna(
        0, ["customers_before", "customers_after"]
    )
    return cells.withColumn("difference", F.expr("customers_after - customers_before"))
