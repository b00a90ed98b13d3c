"""Queries for the holdout cutoff, pre-cutoff RFM features and their distributions."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import distributions, periods
from tillroll.plans import analysis
from tillroll.queries.shared import (
    WITH_CUSTOMERS,
    QueryInputs,
    measures_sql,
    create_scratch_warehouse,
)
from tillroll.session import materialize

_WITH_MEASURES = f"{WITH_CUSTOMERS}, measures AS ({measures_sql('rfm')})"


def cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fact timestamp and the holdout start date, 90 days earlier."""
    return periods.build_cutoff_table(QueryInputs(spark, data_dir).facts)


CUTOFF_SQL = f"{WITH_CUSTOMERS} SELECT * FROM bounds"


def observation_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales before the cutoff, which features can use without leaking holdout data."""
    inputs = QueryInputs(spark, data_dir)
    return periods.filter_observation_window(inputs.sales, inputs.cutoff)


OBSERVATION_WINDOW_SQL = f"""{WITH_CUSTOMERS}
SELECT customer_id, invoice, invoice_ts, total_price FROM dated_sales WHERE invoice_ts < cutoff_date"""


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM features per customer from raw invoice lines, without writing any tables."""
    return QueryInputs(spark, data_dir).rfm


RFM_FEATURES_SQL = f"{WITH_CUSTOMERS} SELECT * FROM rfm"


def rfm_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, then build and export the RFM table from it."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.write_facts(QueryInputs(spark, data_dir).facts)
    return analysis.build_rfm(warehouse)


RFM_FEATURES_JOB_SQL = RFM_FEATURES_SQL


def rfm_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per histogram bin for each RFM feature, using automatic bin widths."""
    return distributions.compute_histogram(
        materialize(QueryInputs(spark, data_dir).rfm)
    )


RFM_HISTOGRAM_SQL = f"""{_WITH_MEASURES},
shapes AS (
    SELECT feature, count(*) AS n, min(value) AS smallest, max(value) - min(value) AS extent,
           quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
    FROM measures GROUP BY feature
),
layouts AS (
    SELECT feature, if(extent = 0, smallest - 0.5, smallest) AS low, if(extent = 0, 1, extent) AS span,
           CAST(if(extent = 0, 1, ceil(greatest(
               least(2 * sqrt(n), extent * pow(n, 1 / 3) / (2 * nullif(iqr, 0))), log2(n) + 1))) AS INTEGER) AS k
    FROM shapes
),
bins AS (
    SELECT feature, CAST(bin AS INTEGER) AS bin, k,
           low + bin * span / k AS lower_edge, low + (bin + 1) * span / k AS upper_edge
    FROM (SELECT *, unnest(range(k)) AS bin FROM layouts)
)
SELECT bins.feature, bin, lower_edge, upper_edge, count(value) AS customers
FROM bins LEFT JOIN measures
    ON measures.feature = bins.feature AND value >= lower_edge AND (value < upper_edge OR bin = k - 1)
GROUP BY ALL"""


def rfm_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a kernel density estimate of each RFM feature at 200 points."""
    return distributions.density(QueryInputs(spark, data_dir).rfm)


RFM_DENSITY_SQL = f"""{_WITH_MEASURES},
shapes AS (
    SELECT feature, min(value) AS low, max(value) - min(value) AS span, stddev_samp(value) * pow(count(*), -0.2) AS h
    FROM measures GROUP BY feature HAVING span > 0
),
grid AS (
    SELECT feature, h, CAST(point AS INTEGER) AS point, low + point * span / 199 AS x
    FROM (SELECT *, unnest(range(200)) AS point FROM shapes)
),
heights AS (
    SELECT feature, point, x, avg(exp(-0.5 * pow((x - value) / h, 2)) / (h * sqrt(2 * pi()))) AS height
    FROM grid JOIN measures USING (feature) GROUP BY ALL
)
SELECT feature, point, x, if(height < 1e-100, 0, height) AS density FROM heights"""
