"""Numeric helpers for monetary amounts and scores. Amounts remain exact decimals until a single final rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def round_to_cents(amount: Column | str) -> Column:
    """Round a decimal amount half up to two places and cast it to double."""
    return F.round(amount, 2).cast("double")


def mean_to_cents(total_col: str, count_col: str) -> Column:
    """Return ``total_col / count_col`` rounded half away from zero to two places, or null if the count is 0.

    Uses integer division to avoid double rounding: decimal division rounds its result before ``round``
    is applied, so a mean just below half a cent could be incorrectly rounded up.
    """
    count_sql = f"CAST(nullif({count_col}, 0) AS decimal(19,0))"
    cents = F.expr(
        f"(abs(CAST({total_col} AS decimal(33,4))) * 200 + {count_sql}) div ({count_sql} * 2)"
    )
    return (
        F.when(F.col(total_col) < 0, -cents).otherwise(cents) * F.expr("0.01")
    ).cast("double")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in the column with null."""
    return F.expr(f"CASE WHEN abs({col_name}) < double('inf') THEN {col_name} END")


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
