"""Build the fact table, its two dimensions and the data quality audit from raw invoice lines."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.lines import is_cancellation, is_fact, is_sale, line_total
from tillroll.functions.numbers import mean_to_cents, sum_or_zero
from tillroll.schemas import AMOUNT_TYPE, PRICE_TYPE

LINE_COLUMNS = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "price",
    "customer_id",
)

FACT_SCHEMA = (
    "invoice string, stock_code string, description string, quantity bigint, invoice_ts timestamp_ntz, "
    f"price {PRICE_TYPE}, customer_id bigint, total_price {AMOUNT_TYPE}, is_cancelled int"
)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def fact_orders(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return lines with a customer ID and a positive price, adding the line total and a cancellation flag.

    ``keep`` lists extra columns to pass through, such as a line ID.
    """
    return lines.filter(is_fact()).select(
        *keep,
        *LINE_COLUMNS,
        line_total().alias("total_price"),
        is_cancellation().cast("int").alias("is_cancelled"),
    )


def filter_valid_sales(facts: DataFrame) -> DataFrame:
    """Return non-cancelled fact rows with a positive quantity. Cancellations are never netted against sales."""
    return facts.filter("is_cancelled = 0 AND quantity > 0").drop("is_cancelled")


def dim_customer(lines: DataFrame) -> DataFrame:
    """Return the earliest invoice timestamp per customer and country, across all line types."""
    customer_lines = lines.filter("customer_id IS NOT NULL")
    return customer_lines.groupBy("customer_id", "country").agg(
        F.min("invoice_ts").alias("first_acquisition_ts")
    )


def compute_product_totals(lines: DataFrame) -> DataFrame:
    """Return the lexicographic max description and the exact sum and count of prices per stock code."""
    # max() on a string column forces a sort aggregate, so hash-aggregate the lines by description first.
    totals_by_description = (
        lines.filter("stock_code IS NOT NULL")
        .groupBy("stock_code", "description")
        .agg(
            F.sum("price").alias("price_total"), F.count("price").alias("priced_lines")
        )
    )
    return combine_product_totals(totals_by_description)


def combine_product_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates from :func:`compute_product_totals` into one row per stock code."""
    return totals.groupBy("stock_code").agg(
        F.max("description").alias("description"),
        F.sum("price_total").cast(AMOUNT_TYPE).alias("price_total"),
        F.sum("priced_lines").alias("priced_lines"),
    )


def mean_unit_price() -> Column:
    """Return the unweighted mean price for a :func:`compute_product_totals` row, rounded to the cent."""
    return mean_to_cents("price_total", "priced_lines").alias("avg_unit_price")


def dim_product(lines: DataFrame) -> DataFrame:
    """Return one description and the mean unit price per stock code, across all line types."""
    return compute_product_totals(lines).select(
        "stock_code", "description", mean_unit_price()
    )


def build_audit_checks() -> dict[str, Column]:
    """Map each audit metric to its row predicate. A line can match more than one predicate."""
    return {
        "total_raw_rows": F.lit(True),
        "missing_customer_rows": F.col("customer_id").isNull(),
        "cancelled_rows": is_cancellation(),
        "valid_sales_rows": is_sale(),
    }


def quality_audit(lines: DataFrame) -> DataFrame:
    """Return one row of total, missing-customer, cancelled and valid sales line counts, in a single scan."""
    return lines.agg(
        *[F.count_if(check).alias(name) for name, check in build_audit_checks().items()]
    )


def compute_monthly_control_totals(
    facts: DataFrame, *extra_counts: Column
) -> DataFrame:
    """Return the line count and net amount per invoice month for reconciliation. Null dates form one group."""
    return facts.groupBy(month_start("invoice_ts").alias("invoice_month")).agg(
        F.count("*").alias("line_count"),
        *extra_counts,
        sum_or_zero("total_price").alias("amount"),
    )
