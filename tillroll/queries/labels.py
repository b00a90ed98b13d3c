"""Holdout activity, churn labels and validation of personas against those labels."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import labels, periods
from tillroll.plans import analysis
from tillroll.queries.shared import (
    WITH_CUSTOMERS,
    QueryInputs,
    rfm_sql,
    create_scratch_warehouse,
    segments_sql,
)

_CHURN_COUNTS = "count(*) AS customers, count(*) FILTER (is_churned = 1) AS churned, avg(is_churned) AS churn_rate"


def holdout_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate holdout orders and spend per customer, including customers acquired during the holdout."""
    inputs = QueryInputs(spark, data_dir)
    return labels.compute_holdout_activity(inputs.sales, inputs.cutoff)


HOLDOUT_ACTIVITY_SQL = f"{WITH_CUSTOMERS} SELECT * FROM holdout"


def labelled_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segmented customers with holdout activity and churn labels, computed from raw invoice lines."""
    return QueryInputs(spark, data_dir).labelled


LABELLED_DATASET_SQL = f"{WITH_CUSTOMERS} SELECT * FROM labelled"


def holdout_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write facts, features and segments, then build and export the labelled table from them."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.write_facts(QueryInputs(spark, data_dir).facts)
    analysis.build_rfm(warehouse)
    analysis.build_segments(warehouse)
    return analysis.build_labels(warehouse)


HOLDOUT_LABELS_JOB_SQL = LABELLED_DATASET_SQL


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled customer count and overall churn rate."""
    return labels.churn_rate(QueryInputs(spark, data_dir).outcomes)


CHURN_RATE_SQL = f"{WITH_CUSTOMERS} SELECT count(*) AS customers, avg(is_churned) AS churn_rate FROM labelled"


def churn_by_persona(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn counts and rates by persona, highest rate first."""
    inputs = QueryInputs(spark, data_dir)
    return labels.churn_by_persona(
        labels.build_labelled_personas(inputs.sales, [inputs.cutoff])
    )


CHURN_BY_PERSONA_SQL = (
    f"{WITH_CUSTOMERS} SELECT persona, {_CHURN_COUNTS} FROM labelled GROUP BY persona"
)


def churn_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest churn by persona at four cutoffs 90 days apart to check stability over time."""
    inputs = QueryInputs(spark, data_dir)
    return labels.backtest_churn(inputs.sales, inputs.cutoff)


_BACKTEST_FOLD = f"""
SELECT {{fold}} AS fold, persona, (SELECT cutoff_date - 90 * {{fold}} FROM bounds) AS cutoff_date,
       CAST(customer_id NOT IN (
           SELECT customer_id FROM dated_sales
           WHERE invoice IS NOT NULL AND CAST(invoice_ts AS DATE) - (cutoff_date - 90 * {{fold}}) BETWEEN 0 AND 90
       ) AS INTEGER) AS is_churned
FROM ({segments_sql("(" + rfm_sql("cutoff_date - 90 * {fold}") + ")")})"""

CHURN_BACKTEST_SQL = f"""{WITH_CUSTOMERS}
SELECT fold, persona, cutoff_date, {_CHURN_COUNTS}
FROM ({" UNION ALL ".join(_BACKTEST_FOLD.format(fold=fold) for fold in range(4))}) GROUP BY ALL"""


def horizon_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn and revenue across holdout periods of 30, 60, 90 and 180 days."""
    inputs = QueryInputs(spark, data_dir)
    return labels.compare_horizons(inputs.sales, periods.last_day(inputs.facts))


HORIZON_COMPARISON_SQL = f"""{WITH_CUSTOMERS},
horizons AS (
    SELECT holdout_days, CAST(max_ts AS DATE) - holdout_days AS start
    FROM (SELECT max_ts, unnest([30, 60, 90, 180]) AS holdout_days FROM bounds)
),
earlier AS (SELECT DISTINCT holdout_days, customer_id FROM horizons JOIN sales ON invoice_ts < start),
later AS (
    SELECT holdout_days, customer_id, count(invoice) AS numbered, sum(total_price) AS spend
    FROM horizons JOIN sales ON invoice_ts >= start GROUP BY ALL
)
SELECT holdout_days, start AS cutoff_date, count(customer_id) AS customers,
       count(customer_id) FILTER (coalesce(numbered, 0) = 0) AS churned,
       churned / nullif(customers, 0) AS churn_rate, coalesce(sum(spend), 0) AS holdout_revenue
FROM horizons LEFT JOIN earlier USING (holdout_days) LEFT JOIN later USING (holdout_days, customer_id)
GROUP BY holdout_days, start"""
