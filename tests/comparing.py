"""Helpers for computing independent reference results and comparing them with Spark output."""

from __future__ import annotations

import csv
import math
import sys
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.queries import get_query_catalog
from tillroll.schemas import INPUT_SCHEMAS

QUERIES = get_query_catalog()

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


def run_duckdb_query(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{pattern}')"
                )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert _is_close(left, right), f"{left} != {right}"


def pairwise_auc(is_churned, scores) -> float:
    """Compute ROC AUC by comparing every churned customer's score with every active customer's."""
    is_churned = np.asarray(is_churned)
    scores = np.asarray(scores)
    return (
        np.sign(scores[is_churned == 1, None] - scores[is_churned == 0]).mean() + 1
    ) / 2


def read_csv_records(export_dir: str | Path) -> list[dict]:
    """Read all records of an export in file order, using the standard library's CSV reader."""
    records = []
    for path in sorted(Path(export_dir).glob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as handle:
            records.extend(csv.DictReader(handle))
    return records


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list of {field.type.value_type}"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(
        zip(*[column.to_pylist() for column in sorted_table.columns], strict=True)
    )


def _is_close(left, right) -> bool:
    if left == right:
        return True
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    are_doubles = isinstance(left, float) and isinstance(right, float)
    return are_doubles and math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-13)
