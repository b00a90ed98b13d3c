"""Queries that replay stored tables through the streaming jobs, with a restart halfway through."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.queries.cohorts import COHORT_COUNTS_SQL
from tillroll.queries.shared import WITH_CUSTOMERS, WITH_SCORES, QueryInputs
from tillroll.session import scratch_folder
from tillroll.sources.workbooks import summarize_sheets
from tillroll.streaming import jobs
from tillroll.streaming.replay import replay

_SALE_COLUMNS = ("invoice", "quantity", "invoice_ts", "price", "customer_id")


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest workbooks as they arrive and summarise the rows stored from each sheet."""
    job = jobs.WorkbookStream(spark, scratch_folder(spark, "stream"))
    return summarize_sheets(
        replay(job, QueryInputs(spark, data_dir).table("workbooks"))
    )


def stream_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction feed into a deduplicated fact table."""
    job = jobs.FactStream(spark, scratch_folder(spark, "stream"))
    return replay(job, QueryInputs(spark, data_dir).table("transaction_feed"))


STREAM_FACT_ORDERS_SQL = """
SELECT DISTINCT line_id, invoice, stock_code, description, quantity, invoice_ts, price, customer_id,
       CAST(quantity * price AS DECIMAL(38, 4)) AS total_price, if(left(invoice, 1) IN ('C', 'c'), 1, 0) AS is_cancelled
FROM transaction_feed WHERE customer_id IS NOT NULL AND price > 0"""


def stream_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction feed to maintain data quality counts per sent date."""
    job = jobs.QualityAuditStream(spark, scratch_folder(spark, "stream"))
    return replay(job, QueryInputs(spark, data_dir).table("transaction_feed"))


STREAM_QUALITY_AUDIT_SQL = """
WITH lines AS (
    SELECT line_id, CAST(sent_ts AS DATE) AS sent_date, customer_id, price, quantity,
           coalesce(left(invoice, 1) IN ('C', 'c'), false) AS cancelled, count(*) AS copies
    FROM transaction_feed GROUP BY ALL
)
SELECT sent_date, CAST(sum(copies) AS BIGINT) AS delivered_rows, count(*) AS total_raw_rows,
       count(*) - count(customer_id) AS missing_customer_rows, count(*) FILTER (cancelled) AS cancelled_rows,
       count(customer_id) FILTER (NOT cancelled AND price > 0 AND quantity > 0) AS valid_sales_rows
FROM lines GROUP BY sent_date"""


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream invoice lines to maintain each customer's first and last purchase times, order count and spend."""
    job = jobs.CustomerTotalsStream(spark, scratch_folder(spark, "stream"))
    return replay(job, QueryInputs(spark, data_dir).lines, _SALE_COLUMNS)


STREAM_CUSTOMER_TOTALS_SQL = f"""{WITH_CUSTOMERS}
SELECT customer_id, min(invoice_ts) AS first_purchase_ts, max(invoice_ts) AS last_purchase_ts,
       count(DISTINCT invoice) AS frequency, CAST(round(sum(total_price), 2) AS DOUBLE) AS monetary
FROM dated_sales GROUP BY customer_id"""


def stream_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream invoice lines to maintain cohort counts, allowing for out-of-order arrival."""
    job = jobs.CohortStream(spark, scratch_folder(spark, "stream"))
    return replay(job, QueryInputs(spark, data_dir).lines, _SALE_COLUMNS)


STREAM_COHORT_COUNTS_SQL = COHORT_COUNTS_SQL


def stream_campaign_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream model scores to maintain each scored customer's campaign and win-back list membership."""
    inputs = QueryInputs(spark, data_dir)
    job = jobs.CampaignStream(spark, scratch_folder(spark, "stream"), inputs.personas())
    return replay(job, inputs.table("model_scores"))


STREAM_CAMPAIGN_UPDATES_SQL = f"""{WITH_SCORES}
SELECT customer_id, persona, score_id, predicted_clv, campaign,
       coalesce(is_lapsing AND predicted_clv > 300, false) AS on_winback_list
FROM assigned WHERE score_id IS NOT NULL"""
