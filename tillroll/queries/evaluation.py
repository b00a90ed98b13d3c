"""Evaluation of external models' logged scores against holdout outcomes."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import metrics
from tillroll.operators.labels import spenders
from tillroll.operators.scores import join_scores_to_outcomes
from tillroll.queries.shared import WITH_SCORES, QueryInputs

_WITH_PREDICTIONS = f"""{WITH_SCORES},
guesses AS (
    SELECT model, churn_score, is_churned FROM latest_scores JOIN labelled USING (customer_id)
    WHERE churn_score IS NOT NULL
)"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    return metrics.roc_auc(_load_churn_predictions(spark, data_dir), "churn_score")


ROC_AUC_SQL = f"""{_WITH_PREDICTIONS},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model ORDER BY churn_score)
              + (count(*) OVER (PARTITION BY model, churn_score) - 1) / 2 AS mid_rank
    FROM guesses
)
SELECT model, count(*) AS customers,
       (sum(mid_rank * is_churned) - sum(is_churned) * (sum(is_churned) + 1) / 2)
           / nullif(sum(is_churned) * sum(1 - is_churned), 0) AS auc
FROM ranked GROUP BY model"""


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.003 without sorting the scores."""
    return metrics.approximate_roc_auc(
        _load_churn_predictions(spark, data_dir), "churn_score"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve, with a point for every distinct score."""
    return metrics.compute_roc_curve(
        _load_churn_predictions(spark, data_dir), "churn_score"
    )


ROC_CURVE_SQL = f"""{_WITH_PREDICTIONS},
steps AS (
    SELECT model, churn_score AS threshold, sum(is_churned) AS hits, sum(1 - is_churned) AS alarms
    FROM guesses GROUP BY ALL
    UNION ALL SELECT DISTINCT model, NULL, 0, 0 FROM guesses
)
SELECT model, row_number() OVER so_far - 1 AS point, threshold,
       sum(alarms) OVER so_far / nullif(sum(alarms) OVER (PARTITION BY model), 0) AS fpr,
       sum(hits) OVER so_far / nullif(sum(hits) OVER (PARTITION BY model), 0) AS tpr
FROM steps WINDOW so_far AS (PARTITION BY model ORDER BY threshold DESC NULLS FIRST)"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's accuracy and its per-class and averaged precision, recall and F1."""
    return metrics.classification_report(
        _load_churn_predictions(spark, data_dir), "churn_score"
    )


CLASSIFICATION_REPORT_SQL = f"""{_WITH_PREDICTIONS},
tallies AS (
    SELECT model, class, count(*) FILTER (predicted = class AND is_churned = class) AS hits,
           count(*) FILTER (predicted = class) AS claimed, count(*) FILTER (is_churned = class) AS support
    FROM (SELECT *, CAST(churn_score > 0.5 AS INTEGER) AS predicted, unnest([0, 1]) AS class FROM guesses)
    GROUP BY ALL
),
classes AS (
    SELECT *, if(hits = 0, 0, hits / claimed) AS p, if(hits = 0, 0, hits / support) AS r,
           if(hits = 0, 0, 2 * p * r / (p + r)) AS f, CAST(sum(support) OVER (PARTITION BY model) AS BIGINT) AS n
    FROM tallies
)
SELECT model, CAST(class AS VARCHAR) AS label, p AS "precision", r AS recall, f AS f1, support FROM classes
UNION ALL SELECT model, 'macro avg', avg(p), avg(r), avg(f), n FROM classes GROUP BY model, n
UNION ALL SELECT model, 'weighted avg', sum(p * support) / n, sum(r * support) / n, sum(f * support) / n, n
          FROM classes GROUP BY model, n
UNION ALL SELECT model, 'accuracy', sum(hits) / n, sum(hits) / n, sum(hits) / n, n FROM classes GROUP BY model, n"""


def churn_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's mean score with the observed churn rate across ten score bins."""
    return metrics.compute_calibration_curve(
        _load_churn_predictions(spark, data_dir), "churn_score"
    )


CHURN_CALIBRATION_SQL = f"""{_WITH_PREDICTIONS}
SELECT model, CAST(least(greatest(floor(10 * churn_score), 0), 9) AS INTEGER) AS band, count(*) AS customers,
       avg(churn_score) AS avg_score, avg(is_churned) AS churn_rate
FROM guesses GROUP BY ALL"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's MAE, RMSE and R2 on the currency scale for customers with positive holdout spend."""
    inputs = QueryInputs(spark, data_dir)
    predictions_df = join_scores_to_outcomes(
        inputs.table("model_scores"), spenders(inputs.outcomes), "spend_score"
    )
    return metrics.compute_regression_metrics(predictions_df, "spend_score")


REGRESSION_METRICS_SQL = f"""{WITH_SCORES},
errors AS (
    SELECT model, holdout_monetary, spend_score - holdout_monetary AS miss
    FROM latest_scores JOIN labelled USING (customer_id) WHERE spend_score IS NOT NULL AND holdout_monetary > 0
)
SELECT model, count(*) AS spenders, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       CASE WHEN count(DISTINCT holdout_monetary) > 1 THEN 1 - avg(miss * miss) / var_pop(holdout_monetary) END AS r2
FROM errors GROUP BY model"""


def _load_churn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = QueryInputs(spark, data_dir)
    return join_scores_to_outcomes(
        inputs.table("model_scores"), inputs.outcomes, "churn_score"
    )
