"""Calibrate predicted customer values against observed outcomes, so that they sum to actual spend."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_correction(outcomes_df: DataFrame) -> PipelineModel:
    """Fit a calibration model that adds ``corrected_prob``, ``spend_factor`` and ``corrected_clv`` to scores.

    ``outcomes_df`` is a materialized DataFrame of customers with ``prob_active``, ``conditional_spend``,
    ``is_churned`` and ``holdout_monetary``. The fitted model does not need the outcome columns at scoring time.

    Probabilities are calibrated by isotonic regression, which pools each range partition of the sorted scores in
    its own task. A single factor then scales the expected total to the actual total. The factor and the corrected
    value are null unless the expected total is positive.
    """
    estimator = IsotonicRegression(
        featuresCol="prob_active", labelCol="is_active", predictionCol="corrected_prob"
    )
    calibrator = estimator.fit(
        outcomes_df.withColumn("is_active", 1.0 - F.col("is_churned"))
    )
    agg_exprs = F.sum("holdout_monetary"), F.expr(
        "coalesce(sum(corrected_prob * conditional_spend), 0)"
    )
    actual_total, expected_total = (
        calibrator.transform(outcomes_df).agg(*agg_exprs).first()
    )
    factor_sql = (
        f"double('{actual_total / expected_total!r}')"
        if expected_total > 0
        else "double(NULL)"
    )
    columns_sql = f"{factor_sql} AS spend_factor, corrected_prob * conditional_spend * {factor_sql} AS corrected_clv"
    return PipelineModel(
        [calibrator, SQLTransformer(statement=f"SELECT *, {columns_sql} FROM __THIS__")]
    )
