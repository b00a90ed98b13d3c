"""Compute global ranks and running totals without an unpartitioned window.

The table is range-partitioned into ordered partitions of similar size. Each is numbered or summed
independently, then offset by the totals of the preceding partitions. Range boundaries are sampled,
so the partitions are materialized to keep them stable across downstream steps and retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

_SLICE = "_slice"
_SERIAL = "_serial"
_OPENING = "_opening"


class Ranking(NamedTuple):
    """Rows numbered from 1 to ``size``."""

    rows: DataFrame
    size: int


def rank_rows(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> Ranking:
    """Add a global row number ``rank_col``, ordered by ``order_by``. Only one row per partition is collected.

    ``order_by`` should end in a unique column, which also lets the sort spread large groups of ties across tasks.
    """
    id_cols = {_SLICE: F.spark_partition_id(), _SERIAL: F.monotonically_increasing_id()}
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_cols))
    offsets, total_rows = {}, 0
    for partition, min_id, row_count in sorted(
        sorted_df.groupBy(_SLICE).agg(F.min(_SERIAL), F.count("*")).collect()
    ):
        offsets[partition] = total_rows + 1 - min_id
        total_rows += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition, 0)}L"
        for partition in range(max(offsets, default=0) + 1)
    )
    rank = F.expr(f"{_SERIAL} + array({offsets_sql})[{_SLICE}]")
    return Ranking(
        sorted_df.withColumn(rank_col, rank).drop(_SLICE, _SERIAL), total_rows
    )


def with_running_totals(
    df: DataFrame, group_col: str, order_by: Column, measures: Mapping[str, Column]
) -> DataFrame:
    """Add each measure's inclusive running total (``<name>_so_far``) and overall total (``<name>_in_all``) per group.

    Groups may be of any number and size. ``group_col`` must be non-null and ``order_by`` unique within a group.
    """
    running_cols = [f"{name}_so_far" for name in measures]
    total_cols = [f"{name}_in_all" for name in measures]
    ranged = materialize(
        df.repartitionByRange(F.col(group_col), order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )
    data_rows = ranged.withColumns(
        dict(zip(running_cols, measures.values(), strict=True))
    )

    # For each group and partition, prepend an offset row holding the sums of the preceding partitions.
    subtotals = ranged.groupBy(group_col, _SLICE).agg(
        *[F.sum(expr).alias(name) for name, expr in measures.items()]
    )
    group_window = Window.partitionBy(group_col)
    offset_rows = subtotals.select(
        group_col,
        _SLICE,
        F.lit(True).alias(_OPENING),
        *[
            (F.sum(name).over(group_window.orderBy(_SLICE)) - F.col(name)).alias(
                f"{name}_so_far"
            )
            for name in measures
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_in_all") for name in measures],
    )

    partition_window = Window.partitionBy(group_col, _SLICE).orderBy(
        F.desc_nulls_last(_OPENING), order_by
    )
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        data_rows.unionByName(offset_rows, allowMissingColumns=True)
        .repartitionById(max(ranged.rdd.getNumPartitions(), 1), _SLICE)
        .withColumns(
            {
                name: F.sum(name).over(running_window)
                for name in (*running_cols, *total_cols)
            }
        )
        .filter(F.col(_OPENING).isNull())
        .drop(_SLICE, _OPENING)
    )
