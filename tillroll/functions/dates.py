"""Date arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Day = date | np.datetime64 | None


def add_days(day: Day, days: int) -> Day:
    """Add ``days`` to ``day`` using NumPy, which unlike ``datetime`` supports dates past the 9999-12-31 sentinel."""
    return None if day is None else np.datetime64(day, "D") + days


def date_sql(day: Day) -> str:
    """Format ``day`` as a SQL date literal, or as a typed null if it is None."""
    return "date(NULL)" if day is None else f"DATE '{day}'"


def date_literal(day: Day) -> Column:
    return F.expr(date_sql(day))


def start_of_day(day: Day) -> Column:
    """Return 00:00 on ``day``, or null if ``day`` is None so that comparisons match no rows."""
    return F.expr(f"CAST({date_sql(day)} AS timestamp_ntz)")


def month_start(timestamp: Column | str) -> Column:
    return F.trunc(F.to_date(timestamp), "month")


def months_since(start_col: str, end_col: str) -> Column:
    """Count calendar months from ``start_col`` to ``end_col``; for example, 31 January to 1 February is 1."""
    return F.expr(
        f"(year({end_col}) - year({start_col})) * 12 + month({end_col}) - month({start_col})"
    )


def whole_days_between(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods; for example, 10:00 to the following midnight is 0."""
    return F.extract(F.lit("DAY"), end - start).cast("bigint")
