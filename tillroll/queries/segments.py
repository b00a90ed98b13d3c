"""Queries for quintile scores and personas, as of the cutoff and the end of the data."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import segments
from tillroll.operators.ordering import rank_rows
from tillroll.plans import analysis
from tillroll.plans.warehouse import RFM
from tillroll.queries.shared import (
    WITH_CUSTOMERS,
    WITH_TODAY,
    QueryInputs,
    create_scratch_warehouse,
)
from tillroll.session import materialize


def ordinal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a unique rank by order count, breaking ties by customer ID."""
    frequency_df = QueryInputs(spark, data_dir).rfm.select("customer_id", "frequency")
    return rank_rows(frequency_df, ["frequency", "customer_id"], "frequency_rank").rows


ORDINAL_RANK_SQL = f"""{WITH_CUSTOMERS}
SELECT customer_id, frequency, row_number() OVER (ORDER BY frequency, customer_id) AS frequency_rank FROM rfm"""


def recency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers by recency quintile, with 5 for the most recent buyers."""
    return _score_measure(spark, data_dir, "recency")


RECENCY_SCORE_SQL = (
    f"{WITH_CUSTOMERS} SELECT customer_id, recency, r_score FROM segmented"
)


def frequency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers in five equal-sized buckets by order count, breaking ties by customer ID."""
    return _score_measure(spark, data_dir, "frequency")


FREQUENCY_SCORE_SQL = (
    f"{WITH_CUSTOMERS} SELECT customer_id, frequency, f_score FROM segmented"
)


def monetary_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers by spend quintile, with 5 for the highest spenders."""
    return _score_measure(spark, data_dir, "monetary")


MONETARY_SCORE_SQL = (
    f"{WITH_CUSTOMERS} SELECT customer_id, monetary, m_score FROM segmented"
)


def personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores, composite scores and personas directly from raw invoice lines."""
    return segments.segment(materialize(QueryInputs(spark, data_dir).rfm))


PERSONAS_SQL = f"{WITH_CUSTOMERS} SELECT * FROM segmented"


def rfm_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the RFM table, then build and export the segment table from it."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.write(RFM, QueryInputs(spark, data_dir).rfm)
    return analysis.build_segments(warehouse)


RFM_SEGMENTATION_JOB_SQL = PERSONAS_SQL


def persona_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of customers in each persona."""
    return segments.persona_distribution(QueryInputs(spark, data_dir).personas())


PERSONA_DISTRIBUTION_SQL = f"""{WITH_CUSTOMERS}
SELECT persona, count(*) AS customers, 100 * count(*) / (SELECT count(*) FROM rfm) AS pct
FROM segmented GROUP BY persona"""


def current_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's segment as of the end of the data, for current marketing campaigns."""
    return segments.current_segments(QueryInputs(spark, data_dir).facts)


CURRENT_SEGMENTS_SQL = f"{WITH_TODAY} SELECT * FROM segmented_today"


def persona_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise customer transitions between personas from the cutoff to the end of the data."""
    inputs = QueryInputs(spark, data_dir)
    return segments.compute_persona_migration(inputs.sales, inputs.cutoff, inputs.today)


PERSONA_MIGRATION_SQL = f"""{WITH_TODAY},
moves AS (
    SELECT coalesce(earlier.persona, 'Not Yet Acquired') AS from_persona, later.persona AS to_persona,
           count(*) AS customers
    FROM segmented_today later LEFT JOIN segmented earlier USING (customer_id) GROUP BY ALL
)
SELECT *, customers / sum(customers) OVER (PARTITION BY from_persona) AS share FROM moves"""


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recency and spend using approximate quintile boundaries computed in a single pass."""
    return segments.with_approximate_scores(
        materialize(QueryInputs(spark, data_dir).rfm.drop("frequency"))
    )


def _score_measure(spark: SparkSession, data_dir: str, measure: str) -> DataFrame:
    return segments.with_quantile_scores(
        materialize(QueryInputs(spark, data_dir).rfm.select("customer_id", measure)),
        [measure],
    )
