"""Incremental updates to stored tables from the transaction feed or a new model.

Producers retry when they miss an acknowledgement, so the merges here replay their last batch to simulate redelivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.personas import is_lapsing
from tillroll.incremental.cohorts import CohortCounts, compare_counts
from tillroll.incremental.ledger import FedTable, split_into_batches
from tillroll.incremental.rfm import RfmTable
from tillroll.incremental.star_schema import (
    CustomerDimension,
    FactTable,
    ProductDimension,
)
from tillroll.incremental.winback import WinbackList
from tillroll.operators.scores import CANDIDATE_MODEL, LIVE_MODEL, compare_model_clv
from tillroll.operators.star_schema import (
    fact_orders,
    compute_monthly_control_totals,
    filter_valid_sales,
)
from tillroll.queries.cohorts import COHORT_COUNTS_SQL
from tillroll.queries.rfm import RFM_FEATURES_SQL
from tillroll.queries.shared import WITH_SCORES, QueryInputs, customer_ctes_sql
from tillroll.queries.star_schema import DIM_CUSTOMER_SQL, AVG_PRICE_SQL
from tillroll.session import materialize, scratch_folder

_ALL_LINES = "(SELECT * FROM raw_transactions UNION ALL BY NAME SELECT DISTINCT * FROM transaction_feed)"


def fact_orders_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deduplicated feed lines into the fact table and return its monthly control totals."""
    facts_df = _merge_feed_batches(
        FactTable(spark, scratch_folder(spark, "facts")), QueryInputs(spark, data_dir)
    )
    return compute_monthly_control_totals(
        facts_df, F.count("line_id").alias("feed_lines")
    )


FACT_ORDERS_MERGE_SQL = f"""
SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS invoice_month, count(*) AS line_count,
       count(line_id) AS feed_lines, coalesce(sum(quantity * price), 0) AS amount
FROM {_ALL_LINES} WHERE customer_id IS NOT NULL AND price > 0 GROUP BY ALL"""


def dim_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the customer dimension, flagging inserted rows and backdated acquisition timestamps."""
    return _merge_feed_batches(
        CustomerDimension(spark, scratch_folder(spark, "customers")),
        QueryInputs(spark, data_dir),
    )


DIM_CUSTOMER_UPSERT_SQL = f"""
WITH earlier AS ({DIM_CUSTOMER_SQL}),
later AS (
    SELECT customer_id, country, min(invoice_ts) AS first_acquisition_ts
    FROM {_ALL_LINES} WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT later.*, CASE
           WHEN earlier.customer_id IS NULL THEN 'inserted'
           WHEN earlier.first_acquisition_ts IS DISTINCT FROM later.first_acquisition_ts THEN 'updated'
           ELSE 'unchanged'
       END AS change
FROM later LEFT JOIN earlier
    ON earlier.customer_id = later.customer_id AND earlier.country IS NOT DISTINCT FROM later.country"""


def dim_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the product dimension, keeping average prices exact."""
    return _merge_feed_batches(
        ProductDimension(spark, scratch_folder(spark, "products")),
        QueryInputs(spark, data_dir),
    )


DIM_PRODUCT_UPSERT_SQL = f"""
SELECT stock_code, max(description) AS description, {AVG_PRICE_SQL} AS avg_unit_price, count(price) AS priced_lines
FROM {_ALL_LINES} WHERE stock_code IS NOT NULL GROUP BY stock_code"""


def rfm_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the RFM table as the feed advances the cutoff, reporting each customer's change type."""
    inputs = QueryInputs(spark, data_dir)
    table = RfmTable(spark, scratch_folder(spark, "rfm"))
    table.load(inputs.lines)
    for _ in range(2):
        table.merge(inputs.table("transaction_feed"))
    return table.read()


RFM_REFRESH_SQL = f"""
WITH earlier AS ({RFM_FEATURES_SQL}), later AS (WITH {customer_ctes_sql(_ALL_LINES)} SELECT * FROM rfm)
SELECT later.*, CASE
           WHEN earlier.customer_id IS NULL THEN 'inserted'
           WHEN earlier.frequency != later.frequency OR earlier.monetary != later.monetary THEN 'updated'
           WHEN earlier.recency != later.recency THEN 'recency_only'
           ELSE 'unchanged'
       END AS change
FROM later LEFT JOIN earlier ON earlier.customer_id = later.customer_id"""


def cohort_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored cohort counts before and after merging new and late-arriving sales from the feed."""
    inputs = QueryInputs(spark, data_dir)
    table = CohortCounts(spark, scratch_folder(spark, "cohorts"))
    table.merge(inputs.sales)
    previous_counts_df = table.read()
    table.merge(filter_valid_sales(fact_orders(inputs.table("transaction_feed"))))
    return compare_counts(previous_counts_df, table.read())


COHORT_RESTATEMENT_SQL = f"""
WITH earlier AS ({COHORT_COUNTS_SQL}), later AS (WITH {customer_ctes_sql(_ALL_LINES)} SELECT * FROM cohort_cells)
SELECT cohort_month, cohort_index, coalesce(earlier.active_customers, 0) AS customers_before,
       coalesce(later.active_customers, 0) AS customers_after, customers_after - customers_before AS difference
FROM earlier FULL JOIN later USING (cohort_month, cohort_index)"""


def winback_list_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win-back list's add, keep and remove actions when the candidate model replaces the live model."""
    inputs = QueryInputs(spark, data_dir)
    table = WinbackList(spark, scratch_folder(spark, "winback"))
    lapsing_df = inputs.personas().filter(is_lapsing()).select("customer_id", "persona")
    clv_df = materialize(
        compare_model_clv(
            lapsing_df, inputs.table("model_scores"), LIVE_MODEL, CANDIDATE_MODEL
        )
    )
    table.sync(clv_df.withColumnRenamed("old_clv", "predicted_clv"))
    candidate_clv_df = clv_df.withColumnRenamed("new_clv", "predicted_clv")
    actions_df = table.sync(candidate_clv_df)
    table.sync(candidate_clv_df)
    return clv_df.drop("persona").join(actions_df, "customer_id")


WINBACK_LIST_SYNC_SQL = f"""{WITH_SCORES}
SELECT customer_id, predicted_clv AS old_clv, (1 - churn_score) * spend_score AS new_clv,
       CASE WHEN old_clv > 300 AND new_clv > 300 THEN 'keep' WHEN new_clv > 300 THEN 'add' ELSE 'remove' END AS action
FROM valued LEFT JOIN (SELECT * FROM latest_scores WHERE model = 'candidate') USING (customer_id)
WHERE is_lapsing AND (old_clv > 300 OR new_clv > 300)"""


def _merge_feed_batches(table: FedTable, inputs: QueryInputs) -> DataFrame:
    table.load(inputs.lines)
    batches = split_into_batches(inputs.table("transaction_feed"))
    for batch in [*batches, *batches[-1:]]:
        table.merge(batch)
    return table.read()
