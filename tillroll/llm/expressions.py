"""Helpers for operators implemented entirely with native Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it at every use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def named_struct(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def shift_left(value: Column, bits: Column) -> Column:
    """Return ``value << bits``, where the shift amount is also a column."""
    return F.call_function("shiftleft", value, bits)


def powers_of_two(limit: Column) -> Column:
    """Return descending powers of two down to 1, enough to represent any integer from 0 to ``limit``."""
    exponents = F.sequence(F.ceil(F.log2(limit + 1)).cast("int"), F.lit(0), F.lit(-1))
    return F.transform(exponents, lambda exponent: shift_left(F.lit(1), exponent))


def prefix_sums(numbers: Column) -> Column:
    """Return the running totals of an array.

    Uses a doubling scan, because appending to an accumulator would copy it once per element.
    """

    def add_shifted(sums: Column, offset: Column) -> Column:
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - offset), F.lit(0))
        )

    return let(
        numbers,
        lambda values: F.aggregate(powers_of_two(F.size(values)), values, add_shifted),
    )
