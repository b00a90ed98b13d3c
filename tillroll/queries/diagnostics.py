"""Diagnostics for validating the model features and churn label."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import diagnostics
from tillroll.queries.shared import (
    WITH_CUSTOMERS,
    WITH_TODAY,
    QueryInputs,
    measures_sql,
)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training population and current customers."""
    inputs = QueryInputs(spark, data_dir)
    return diagnostics.compute_feature_drift(inputs.sales, inputs.cutoff, inputs.today)


FEATURE_DRIFT_SQL = f"""{WITH_TODAY},
training AS ({measures_sql("rfm")}),
scoring AS ({measures_sql("rfm_today")}),
deciles AS (
    SELECT feature, [sorted[step * (len(sorted) - 1) // 10 + 1] FOR step IN range(1, 10)] AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM training GROUP BY feature)
),
binned AS (
    SELECT *, len([edge FOR edge IN edges IF edge < value]) AS bin
    FROM (SELECT *, true AS trained FROM training UNION ALL SELECT *, false FROM scoring)
    LEFT JOIN deciles USING (feature)
),
bins AS (SELECT feature, bin, count(*) FILTER (trained) AS a, count(*) - a AS b FROM binned GROUP BY feature, bin),
shares AS (
    SELECT feature, greatest(a, 0.5) / nullif(sum(a) OVER (PARTITION BY feature), 0) AS p,
           greatest(b, 0.5) / sum(b) OVER (PARTITION BY feature) AS q
    FROM bins
)
SELECT feature, avg(value) FILTER (trained) AS training_mean, avg(value) FILTER (NOT trained) AS scoring_mean, psi
FROM binned JOIN (SELECT feature, sum((q - p) * ln(q / p)) AS psi FROM shares GROUP BY feature) USING (feature)
GROUP BY feature, psi"""


def cancellation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cancelled spend per persona, since the monetary feature does not deduct cancellations."""
    inputs = QueryInputs(spark, data_dir)
    return diagnostics.compute_cancellation_exposure(
        inputs.facts, inputs.personas(), inputs.cutoff
    )


CANCELLATION_EXPOSURE_SQL = f"""{WITH_CUSTOMERS}
SELECT persona, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (is_cancelled = 1 AND quantity != 0) AS cancelling_customers,
       sum(total_price) FILTER (is_cancelled = 0 AND quantity > 0) AS spend,
       coalesce(sum(abs(total_price)) FILTER (is_cancelled = 1), 0) AS cancelled,
       CAST(cancelled AS DOUBLE) / CAST(spend AS DOUBLE) AS cancelled_share
FROM facts JOIN segmented USING (customer_id)
WHERE invoice_ts < (SELECT cutoff_date FROM bounds) GROUP BY persona"""


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of days between repeat purchases to validate the 90-day churn threshold."""
    return diagnostics.compute_repurchase_intervals(QueryInputs(spark, data_dir).sales)


REPURCHASE_INTERVALS_SQL = f"""{WITH_CUSTOMERS},
gaps AS (
    SELECT CAST(date_diff('day', invoice_ts, lead(invoice_ts) OVER (PARTITION BY customer_id ORDER BY invoice_ts))
                AS INTEGER) AS gap_days
    FROM dated_sales QUALIFY gap_days > 0
)
SELECT gap_days, count(*) AS repurchases, cumulative_share
FROM (SELECT gap_days, cume_dist() OVER (ORDER BY gap_days) AS cumulative_share FROM gaps) GROUP BY ALL"""
