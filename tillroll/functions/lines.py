"""Column expressions that classify invoice lines as facts, cancellations or sales."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import AMOUNT_TYPE


def is_cancellation() -> Column:
    """Check whether the untrimmed invoice number starts with C or c. A null invoice yields false."""
    return F.expr(
        "coalesce(startswith(invoice, 'C') OR startswith(invoice, 'c'), false)"
    )


def is_fact() -> Column:
    """Check whether the line has a non-null customer ID and a positive price."""
    return F.expr("customer_id IS NOT NULL AND price > 0")


def is_sale() -> Column:
    """Check whether the line is a fact with a positive quantity and is not a cancellation."""
    return is_fact() & F.expr("quantity > 0") & ~is_cancellation()


def line_total() -> Column:
    """Return quantity times price as an exact decimal."""
    return F.expr(f"CAST(quantity * price AS {AMOUNT_TYPE})")
