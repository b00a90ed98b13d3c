"""Retention and revenue of monthly acquisition cohorts."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cohorts
from tillroll.plans import analysis
from tillroll.plans.warehouse import RETENTION
from tillroll.queries.shared import (
    WITH_CUSTOMERS,
    QueryInputs,
    create_scratch_warehouse,
)


def first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of each customer's first valid purchase."""
    return cohorts.get_first_purchases(QueryInputs(spark, data_dir).sales)


FIRST_PURCHASE_SQL = f"""{WITH_CUSTOMERS}
SELECT customer_id, min(invoice_ts) AS first_purchase_ts FROM sales GROUP BY ALL"""


def cohort_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated sale with the customer's acquisition month and months since acquisition."""
    return cohorts.cohort_index(QueryInputs(spark, data_dir).sales)


COHORT_INDEX_SQL = f"""{WITH_CUSTOMERS}
SELECT customer_id, invoice, invoice_ts, cohort_month, cohort_index FROM cohort_sales"""


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active customers, grouped and sorted by acquisition month and month offset."""
    return cohorts.cohort_counts(QueryInputs(spark, data_dir).sales).orderBy(
        *cohorts.CELL_KEYS
    )


COHORT_COUNTS_SQL = f"{WITH_CUSTOMERS} SELECT * FROM cohort_cells"


def cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, then build the retention table from it."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.write_facts(QueryInputs(spark, data_dir).facts)
    return analysis.build_retention(warehouse)


COHORT_RETENTION_JOB_SQL = f"""{WITH_CUSTOMERS}
SELECT cell.*, start.active_customers AS cohort_size, cell.active_customers / start.active_customers AS retention
FROM cohort_cells cell JOIN cohort_cells start ON start.cohort_month = cell.cohort_month AND start.cohort_index = 0"""


def cohort_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the count and retention matrices, and return each cohort's counts and retention rates as arrays."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.write(
        RETENTION,
        cohorts.compute_cohort_retention(
            cohorts.cohort_counts(QueryInputs(spark, data_dir).sales)
        ),
    )
    return analysis.report_cohort_matrices(warehouse)


COHORT_PIVOT_SQL = f"""
WITH cells AS ({COHORT_RETENTION_JOB_SQL}),
grid AS (
    SELECT cohort_month, unnest((SELECT list(DISTINCT cohort_index) FROM cells)) AS cohort_index
    FROM (SELECT DISTINCT cohort_month FROM cells)
)
SELECT cohort_month, list(cohort_index ORDER BY cohort_index) AS offsets,
       list(active_customers ORDER BY cohort_index) AS active_customers,
       list(retention ORDER BY cohort_index) AS retention
FROM grid LEFT JOIN cells USING (cohort_month, cohort_index) GROUP BY cohort_month"""


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's monthly revenue and cumulative revenue per acquired customer."""
    return cohorts.cohort_revenue(QueryInputs(spark, data_dir).sales)


COHORT_REVENUE_SQL = f"""{WITH_CUSTOMERS},
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM cohort_sales GROUP BY ALL),
cells AS (SELECT cohort_month, cohort_index, sum(total_price) AS revenue FROM cohort_sales GROUP BY ALL)
SELECT cohort_month, cohort_index, cohort_size, revenue,
       CAST(sum(revenue) OVER (PARTITION BY cohort_month ORDER BY cohort_index) AS DOUBLE) / cohort_size
           AS cumulative_per_customer
FROM cells JOIN sizes USING (cohort_month)"""


def approx_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write mergeable distinct-customer sketches per cohort and month offset, then estimate retention from them."""
    sketches_df = analysis.build_cohort_sketches(
        create_scratch_warehouse(spark), QueryInputs(spark, data_dir).sales
    )
    return cohorts.compute_cohort_retention(sketches_df)


def cohort_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cohort sketches, then estimate distinct customers per cohort and month range from the sketches alone."""
    warehouse = create_scratch_warehouse(spark)
    analysis.build_cohort_sketches(warehouse, QueryInputs(spark, data_dir).sales)
    return analysis.report_cohort_rollups(warehouse)
