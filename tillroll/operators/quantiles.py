"""Compute exact quantiles of customer measures without a global sort.

Spark's exact ``percentile`` gathers every distinct value in one task, and a global sort shuffles every
row. Instead, a histogram locates the bucket containing each target position. Oversized buckets are subdivided,
by ``customer_id`` if all their values are tied, and only the few remaining small buckets are sorted.
This takes two passes for thousands of customers and about five for a trillion.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROWS_TO_SORT = 10_000
SUBDIVISIONS = 1024

# The value range is unknown on the first pass, so use log-scale buckets that grow by about 1% each.
_COARSE_BUCKET = "floor(signum(value) * log1p(abs(value)) * 100)"


class CutPoint(NamedTuple):
    """The value and customer id at a given position in a series ordered by value, then id."""

    value: float
    customer_id: int | None = None

    def exceeded_by(self, series: str) -> str:
        """Return a SQL predicate for rows where ``series`` is greater than this cut point's value."""
        return f"({series} > {self.value!r}D)"

    def followed_by(self, series: str) -> str:
        """Return a SQL predicate for rows of ``series`` that sort after this cut point, breaking ties by id."""
        return f"({self.exceeded_by(series)} OR {series} = {self.value!r}D AND customer_id > {self.customer_id}L)"


class _Bucket(NamedTuple):
    """A histogram bucket of one series, with its start position, row count, and value and id bounds."""

    series: int
    start: int
    rows: int
    coarse: int
    low: float
    high: float
    low_id: int
    high_id: int


class OrderStatistics:
    """Compute exact order statistics for multiple series at once.

    A series is a SQL expression that is a finite number for the customers it includes and null otherwise.
    ``customers`` is scanned once per pass and should be materialized.
    """

    def __init__(
        self,
        customers: DataFrame,
        series: Sequence[str],
        max_rows_to_sort: int = MAX_ROWS_TO_SORT,
    ):
        unpivot_sql = f"posexplode(CAST(array({', '.join(series)}) AS array<double>)) AS (series, value)"
        unpivoted = customers.selectExpr("customer_id", unpivot_sql).filter(
            "value IS NOT NULL"
        )
        self._values = unpivoted.selectExpr("*", f"{_COARSE_BUCKET} AS coarse")
        self._max_rows_to_sort = max_rows_to_sort
        histograms = _histograms(
            self._values.selectExpr("*", "0L AS start", "coarse AS part")
        )
        self._histograms = [histograms[index, 0] for index in range(len(series))]
        self.sizes = [
            sum(bucket.rows for bucket in histogram) for histogram in self._histograms
        ]

    def at(self, positions: Sequence[Sequence[int]]) -> list[list[CutPoint]]:
        """Return the cut points at the given zero-based ``positions`` of each series."""
        buckets = {
            (series, position): _find_bucket(self._histograms[series], position)
            for series, targets in enumerate(positions)
            for position in targets
        }
        while oversized := {
            bucket for bucket in buckets.values() if self._needs_dividing(bucket)
        }:
            sub_buckets = self._divide(oversized)
            for (series, position), bucket in buckets.items():
                if bucket in oversized:
                    buckets[series, position] = _find_bucket(
                        sub_buckets[series, bucket.start], position
                    )
        cut_points = self._sort_out(buckets) if buckets else {}
        return [
            [cut_points[series, position] for position in targets]
            for series, targets in enumerate(positions)
        ]

    def quantiles(self, probabilities: Sequence[Fraction]) -> list[list[CutPoint]]:
        """Return each series' quantile cut points, rounding positions down. An empty series gives an empty list."""
        return self.at(
            [
                [int(p * (size - 1)) for p in probabilities if size]
                for size in self.sizes
            ]
        )

    def interpolated_quantiles(
        self, probabilities: Sequence[Fraction]
    ) -> list[list[float]]:
        """Return each series' linearly interpolated quantiles. An empty series gives an empty list."""
        positions = [
            [divmod(p * (size - 1), 1) for p in probabilities if size]
            for size in self.sizes
        ]
        bounds = self.at(
            [
                [i + offset for i, frac in targets for offset in (0, frac > 0)]
                for targets in positions
            ]
        )
        return [
            [
                lower.value + frac * (upper.value - lower.value)
                for (_, frac), lower, upper in zip(
                    targets, cut_points[::2], cut_points[1::2], strict=True
                )
            ]
            for targets, cut_points in zip(positions, bounds, strict=True)
        ]

    def _needs_dividing(self, bucket: _Bucket) -> bool:
        return bucket.rows > self._max_rows_to_sort and (bucket.low, bucket.low_id) != (
            bucket.high,
            bucket.high_id,
        )

    def _divide(
        self, buckets: Collection[_Bucket]
    ) -> Mapping[tuple[int, int], list[_Bucket]]:
        """Split each bucket into equal-width value ranges, or id ranges if all its values are equal."""
        by_value = f"floor((value - low) / (high - low) * {SUBDIVISIONS})"
        by_id = f"customer_id div greatest(high_id div {SUBDIVISIONS} - low_id div {SUBDIVISIONS}, 1)"
        return _histograms(
            self._rows_of(buckets).selectExpr(
                "*", f"if(low < high, {by_value}, {by_id}) AS part"
            )
        )

    def _sort_out(
        self, buckets: Mapping[tuple[int, int], _Bucket]
    ) -> dict[tuple[int, int], CutPoint]:
        """Sort within each bucket and collect the cut point for each requested ``(series, position)``."""
        position_sql = "start + row_number() OVER (PARTITION BY series, start ORDER BY value, customer_id) - 1 AS position"
        ranked = self._rows_of(set(buckets.values())).selectExpr(
            "series", position_sql, "value", "customer_id"
        )
        targets_sql = ", ".join(
            f"({series}, {position}L)" for series, position in buckets
        )
        rows = ranked.filter(f"(series, position) IN ({targets_sql})").collect()
        return {
            (row.series, row.position): CutPoint(row.value, row.customer_id)
            for row in rows
        }

    def _rows_of(self, buckets: Collection[_Bucket]) -> DataFrame:
        """Return the rows in ``buckets``. At most one bucket is broadcast per target position."""
        bounds = self._values.sparkSession.createDataFrame(
            pa.Table.from_pylist([b._asdict() for b in buckets])
        )
        return self._values.join(F.broadcast(bounds), ["series", "coarse"]).filter(
            "value BETWEEN low AND high AND customer_id BETWEEN low_id AND high_id"
        )


def _histograms(df: DataFrame) -> Mapping[tuple[int, int], list[_Bucket]]:
    """Build an ordered histogram for each ``(series, start)``, with one bucket per ``part``."""
    stats_expr = F.expr(
        "struct(count(*), min(coarse), min(value), max(value), min(customer_id), max(customer_id))"
    )
    histograms = defaultdict(list)
    for series, start, _, stats in sorted(
        df.groupBy("series", "start", "part").agg(stats_expr).collect()
    ):
        buckets = histograms[series, start]
        buckets.append(
            _Bucket(
                series,
                buckets[-1].start + buckets[-1].rows if buckets else start,
                *stats,
            )
        )
    return histograms


def _find_bucket(buckets: Sequence[_Bucket], position: int) -> _Bucket:
    return buckets[bisect_right(buckets, position, key=lambda bucket: bucket.start) - 1]
