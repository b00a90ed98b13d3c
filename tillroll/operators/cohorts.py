"""Retention and revenue analysis for monthly acquisition cohorts.

Sales are aggregated to one row per customer and month before partitioning by customer, so large
accounts do not cause skew. Sales with a null timestamp are excluded from cohorts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start, months_since
from tillroll.operators.joins import salted_join_customers, find_skewed_customers
from tillroll.session import materialize_as_parquet

CELL_KEYS = ("cohort_month", "cohort_index")

# 2**14 registers per sketch give a standard error of about 0.8%.
SKETCH_PRECISION = 14


def get_first_purchases(sales: DataFrame) -> DataFrame:
    """Return each customer's first purchase timestamp, or null if all their sales are undated."""
    return sales.groupBy("customer_id").agg(
        F.min("invoice_ts").alias("first_purchase_ts")
    )


def cohort_index(sales: DataFrame) -> DataFrame:
    """Return each dated sale with its customer's cohort month and its offset in calendar months."""
    dated_sales = _filter_dated_sales(sales).select(
        "customer_id", "invoice", "invoice_ts"
    )
    first_month = month_start(F.min("invoice_ts")).alias("cohort_month")
    cohorts = materialize_as_parquet(
        dated_sales.groupBy("customer_id").agg(first_month, F.count("*").alias("count"))
    )
    with_cohort = salted_join_customers(
        dated_sales, cohorts.drop("count"), find_skewed_customers(cohorts)
    )
    return with_cohort.withColumn(
        "cohort_index", months_since("cohort_month", "invoice_ts")
    )


def active_months(sales: DataFrame) -> DataFrame:
    """Return the distinct (``customer_id``, ``month``) pairs with at least one sale."""
    return (
        _filter_dated_sales(sales)
        .select("customer_id", month_start("invoice_ts").alias("month"))
        .distinct()
    )


def assign_cohort_cells(customer_months: DataFrame) -> DataFrame:
    """Add the cohort month and index to :func:`active_months` rows, which must cover each customer's full history."""
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    with_cohort = customer_months.withColumn("cohort_month", cohort_month)
    return with_cohort.withColumn("cohort_index", months_since("cohort_month", "month"))


def cohort_counts(sales: DataFrame) -> DataFrame:
    """Count distinct customers per cohort and month offset. Empty cells are omitted."""
    return (
        assign_cohort_cells(active_months(sales))
        .groupBy(*CELL_KEYS)
        .agg(F.count("*").alias("active_customers"))
    )


def cohort_sketches(sales: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of each cell's customers, with its approximate distinct count.

    Unlike counts, sketches can be merged with ``hll_union_agg``, so a dashboard can roll months up
    into quarters or years without rescanning the sales.
    """
    sketch = F.hll_sketch_agg("customer_id", SKETCH_PRECISION)
    cells = (
        assign_cohort_cells(active_months(sales))
        .groupBy(*CELL_KEYS)
        .agg(sketch.alias("buyers"))
    )
    return cells.withColumn(
        "active_customers", _estimate_distinct_count(F.col("buyers"))
    )


def cohort_rollups(sketches: DataFrame) -> DataFrame:
    """Merge :func:`cohort_sketches` to estimate each cohort's distinct customers over every range of active months."""
    cohort_window = Window.partitionBy("cohort_month").orderBy("cohort_index")
    month_ranges = sketches.withColumn(
        "starts", F.collect_list("cohort_index").over(cohort_window)
    ).selectExpr(
        "cohort_month",
        "explode(starts) AS from_index",
        "cohort_index AS to_index",
        "buyers",
    )
    merged_sketch = F.hll_union_agg("buyers").over(
        Window.partitionBy("cohort_month", "from_index").orderBy("to_index")
    )
    cohort_size = F.first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("from_index", "to_index")
    )
    return (
        month_ranges.withColumn("buyers", merged_sketch)
        .withColumn("active_customers", _estimate_distinct_count(F.col("buyers")))
        .drop("buyers")
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.expr("least(active_customers / cohort_size, 1D)"))
    )


def compute_cohort_retention(counts: DataFrame) -> DataFrame:
    """Add the cohort size and retention rate. The rate is capped at 1 because counts may be approximate."""
    with_size = counts.select(
        *CELL_KEYS, "active_customers", _cohort_size().alias("cohort_size")
    )
    return with_size.withColumn(
        "retention", F.expr("least(active_customers / cohort_size, 1D)")
    )


def cohort_revenue(sales: DataFrame) -> DataFrame:
    """Compute each cell's revenue and the cohort's cumulative revenue per acquired customer."""
    by_customer_month = _filter_dated_sales(sales).groupBy(
        "customer_id", month_start("invoice_ts").alias("month")
    )
    cells = (
        assign_cohort_cells(
            by_customer_month.agg(F.sum("total_price").alias("revenue"))
        )
        .groupBy(*CELL_KEYS)
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("cohort_month").orderBy("cohort_index")
    )
    with_size = cells.select(*CELL_KEYS, _cohort_size().alias("cohort_size"), "revenue")
    return with_size.withColumn(
        "cumulative_per_customer",
        cumulative_revenue.cast("double") / F.col("cohort_size"),
    )


def collect_month_offsets(cells: DataFrame) -> list[int]:
    """Collect the distinct month offsets in ascending order. There is at most one per month of history."""
    return sorted(
        offset for (offset,) in cells.select("cohort_index").distinct().collect()
    )


def build_cohort_matrix(
    cells: DataFrame, measure: str, offsets: Sequence[int]
) -> DataFrame:
    """Pivot ``measure`` to one row per cohort and one column per offset. Empty cells are null, not 0."""
    return (
        cells.groupBy("cohort_month")
        .pivot("cohort_index", list(offsets))
        .agg(F.first(measure))
    )


def build_cohort_series(retention: DataFrame, offsets: Sequence[int]) -> DataFrame:
    """Return each cohort's counts and retention as arrays aligned with ``offsets``, so the schema stays fixed."""
    cell_map = F.expr(
        "map_from_entries(collect_list(struct(cohort_index, struct(active_customers, retention))))"
    )
    return (
        retention.groupBy("cohort_month")
        .agg(cell_map.alias("cells"))
        .withColumn("offsets", F.lit(list(offsets)).cast("array<int>"))
        .selectExpr(
            "cohort_month",
            "offsets",
            "transform(offsets, i -> try_element_at(cells, i).active_customers) AS active_customers",
            "transform(offsets, i -> try_element_at(cells, i).retention) AS retention",
        )
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count. The self-union discards the sketch's order-dependent running estimate."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def _filter_dated_sales(sales: DataFrame) -> DataFrame:
    return sales.filter("invoice_ts IS NOT NULL")


def _cohort_size() -> Column:
    return F.min_by("active_customers", "cohort_index").over(
        Window.partitionBy("cohort_month")
    )
