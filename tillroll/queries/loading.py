"""Ingestion and export of invoice lines: workbooks, warehouse tables and CSV."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import star_schema
from tillroll.plans import ingestion
from tillroll.queries.shared import (
    WITH_CUSTOMERS,
    QueryInputs,
    create_scratch_warehouse,
)
from tillroll.session import scratch_folder
from tillroll.sources import csv_exports, workbooks


def ingest_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded workbooks into a star schema and audit the stored tables."""
    return ingestion.ingest(
        create_scratch_warehouse(spark), QueryInputs(spark, data_dir).table("workbooks")
    )


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse typed invoice lines from both yearly sheets of every readable workbook."""
    return workbooks.get_invoice_lines(
        workbooks.decode_workbooks(QueryInputs(spark, data_dir).table("workbooks"))
    )


def workbook_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's status, line count and unparseable cells, and quarantine rejected files with a reason."""
    return ingestion.validate_workbooks(
        create_scratch_warehouse(spark), QueryInputs(spark, data_dir).table("workbooks")
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the loaded invoice lines and the feed by column name, without filtering or deduplicating."""
    inputs = QueryInputs(spark, data_dir)
    return star_schema.union_batches(inputs.lines, inputs.table("transaction_feed"))


UNION_BATCHES_SQL = (
    "SELECT * FROM raw_transactions UNION ALL BY NAME SELECT * FROM transaction_feed"
)


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed to the fact table, overwrite it with the full history, and return monthly control totals."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    ingestion.build_facts(warehouse, inputs.table("transaction_feed"))
    ingestion.build_facts(warehouse, inputs.lines)
    return star_schema.compute_monthly_control_totals(warehouse.read_facts())


WRITE_TABLE_SQL = f"""{WITH_CUSTOMERS}
SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS invoice_month, count(*) AS line_count,
       coalesce(sum(total_price), 0) AS amount
FROM facts GROUP BY ALL"""


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact rows to CSV and read them back as a downstream consumer would."""
    lines_df = QueryInputs(spark, data_dir).facts.select(*star_schema.LINE_COLUMNS)
    export_dir = f"{scratch_folder(spark, 'export')}/fact_orders"
    csv_exports.export_csv(lines_df, export_dir)
    return csv_exports.read_csv(spark, export_dir, lines_df.schema)


EXPORT_CSV_SQL = f"""{WITH_CUSTOMERS}
SELECT nullif(invoice, '') AS invoice, nullif(stock_code, '') AS stock_code, nullif(description, '') AS description,
       quantity, invoice_ts, price, customer_id
FROM facts"""
