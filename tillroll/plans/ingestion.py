"""Jobs that load invoice lines and build the star schema from them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import star_schema
from tillroll.plans.warehouse import (
    CUSTOMERS,
    PRODUCTS,
    QUARANTINE,
    RAW_LINES,
    Warehouse,
)
from tillroll.session import run_concurrently, materialize_as_parquet
from tillroll.sources import workbooks as spreadsheets
from tillroll.sources.workbooks import YEARLY_SHEETS


def ingest_folder(
    spark: SparkSession,
    workbook_folder: str,
    output_folder: str,
    sheets: Sequence[str] = YEARLY_SHEETS,
) -> DataFrame:
    """Load a folder of ``.xlsx`` files into a warehouse at ``output_folder`` and return the quality audit."""
    return ingest(
        Warehouse(spark, output_folder),
        spreadsheets.read_workbook_folder(spark, workbook_folder),
        sheets,
    )


def ingest(
    warehouse: Warehouse, workbooks: DataFrame, sheets: Sequence[str] = YEARLY_SHEETS
) -> DataFrame:
    """Overwrite the raw, fact and dimension tables with data from ``workbooks`` and return the quality audit."""
    lines = load_lines(warehouse, workbooks, sheets=sheets)
    builders = (build_facts, build_customers, build_products)
    run_concurrently(
        warehouse.spark, *[partial(build, warehouse, lines) for build in builders]
    )
    return audit(warehouse)


def load_lines(
    warehouse: Warehouse,
    workbooks: DataFrame,
    loaded_lines: Sequence[DataFrame] = (),
    sheets: Sequence[str] = YEARLY_SHEETS,
) -> DataFrame:
    """Write the workbook lines and any ``loaded_lines``, report each file's status and quarantine rejected files."""
    decoded = materialize_as_parquet(spreadsheets.decode_workbooks(workbooks, sheets))
    lines = star_schema.union_batches(
        *loaded_lines, spreadsheets.get_invoice_lines(decoded)
    )
    raw_lines, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(RAW_LINES, lines.select(*spreadsheets.HEADERS)),
        lambda: _record_validation_results(warehouse, decoded),
    )
    return raw_lines


def validate_workbooks(
    warehouse: Warehouse, workbooks: DataFrame, sheets: Sequence[str] = YEARLY_SHEETS
) -> DataFrame:
    """Report each file's status and quarantine rejected files, without loading any lines."""
    decoded = spreadsheets.decode_workbooks(workbooks, sheets)
    return _record_validation_results(
        warehouse, materialize_as_parquet(decoded.drop(*spreadsheets.HEADERS))
    )


def build_facts(warehouse: Warehouse, lines: DataFrame) -> None:
    warehouse.write_facts(star_schema.fact_orders(lines))


def build_customers(warehouse: Warehouse, lines: DataFrame) -> None:
    warehouse.write(CUSTOMERS, star_schema.dim_customer(lines))


def build_products(warehouse: Warehouse, lines: DataFrame) -> None:
    warehouse.write(PRODUCTS, star_schema.dim_product(lines))


def audit(warehouse: Warehouse) -> DataFrame:
    """Report data quality metrics for the stored raw lines and the row count of each derived table."""
    tables = {
        "fact_rows": warehouse.read_facts(),
        "dim_customer_rows": warehouse.read(CUSTOMERS),
        "dim_product_rows": warehouse.read(PRODUCTS),
        "rejected_workbooks": warehouse.read(QUARANTINE),
    }
    counts = [
        table.agg(F.count("*")).scalar().alias(name) for name, table in tables.items()
    ]
    return warehouse.report(
        "quality_audit",
        star_schema.quality_audit(warehouse.read(RAW_LINES)).select("*", *counts),
    )


def _record_validation_results(warehouse: Warehouse, decoded: DataFrame) -> DataFrame:
    warehouse.write(QUARANTINE, spreadsheets.rejected_workbooks(decoded))
    return warehouse.report("workbook_load", spreadsheets.build_load_report(decoded))
