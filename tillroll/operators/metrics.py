"""Model evaluation metrics. Each function evaluates multiple models, grouped by the ``model`` column.

Churn metrics compare a non-null score column with ``is_churned``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import ratio_or_zero
from tillroll.operators.ordering import with_running_totals

DECISION_THRESHOLD = 0.5
CALIBRATION_BANDS = 10


def roc_auc(scored: DataFrame, score_col: str) -> DataFrame:
    """Compute exact ROC AUC per model: the fraction of churned-active pairs ranked correctly, ties counting half.

    Uses cumulative class counts at each distinct score instead of generating pairs. The AUC is null
    if either class is missing.
    """
    return _compute_auc(
        _compute_roc_counts(scored, score_col),
        F.sum(F.col("churned") + F.col("active")),
    )


def compute_roc_curve(scored: DataFrame, score_col: str) -> DataFrame:
    """Return the origin and one ROC point per distinct score, highest first. A missing class has a null rate."""
    point = "struct(steps_so_far AS point, threshold, active_so_far AS false_alarms, churned_so_far AS hits)"
    origin = (
        "struct(0L AS point, double(NULL) AS threshold, 0L AS false_alarms, 0L AS hits)"
    )
    points = f"inline(if(steps_so_far = 1, array({origin}, {point}), array({point})))"
    return (
        _compute_roc_counts(scored, score_col)
        .selectExpr("model", "active_in_all", "churned_in_all", points)
        .selectExpr(
            "model",
            "point",
            "threshold",
            "try_divide(false_alarms, active_in_all) AS fpr",
            "try_divide(hits, churned_in_all) AS tpr",
        )
    )


def approximate_roc_auc(
    scored: DataFrame, score_col: str, num_quantiles: int = 500
) -> DataFrame:
    """Estimate ROC AUC from one quantile sketch per model and class, in a single pass without sorting the input.

    Each class is represented by ``num_quantiles`` evenly spaced quantiles. This changes its CDF by at most
    ``0.75 / num_quantiles``, so the AUC error is at most ``1.5 / num_quantiles`` for any score distribution.
    """
    midpoints = f"array({', '.join(f'{(i + 0.5) / num_quantiles}D' for i in range(num_quantiles))})"

    def build_sketch_sql(label: int) -> str:
        sketch = f"percentile_approx(if(is_churned = {label}, {score_col}, NULL), {midpoints}, {4 * num_quantiles})"
        return f"transform(coalesce({sketch}, array()), x -> struct(x AS threshold, {label} AS is_churned))"

    sketches = scored.groupBy("model").agg(
        F.count("*").alias("customers"),
        F.expr(f"concat({build_sketch_sql(0)}, {build_sketch_sql(1)}) AS stand_ins"),
    )
    counts = _count_classes(
        sketches.selectExpr("model", "customers", "inline(stand_ins)"),
        "customers",
        "threshold",
    )
    cumulative_churned = F.sum("churned").over(
        Window.partitionBy("model").orderBy(F.desc("threshold"))
    )
    return _compute_auc(
        counts.withColumn("churned_so_far", cumulative_churned), F.max("customers")
    )


def classification_report(
    scored: DataFrame, score_col: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return precision, recall, F1 and support per class, plus macro and weighted averages and accuracy.

    A score above ``threshold`` predicts churn. Metrics with a zero denominator are reported as 0.
    """
    predicted = (F.col(score_col) > threshold).cast("int")
    actual = F.col("is_churned")

    def build_class_row(label: int) -> Column:
        tp = F.count_if((predicted == label) & (actual == label))
        n_predicted = F.count_if(predicted == label)
        support = F.count_if(actual == label)
        return _build_report_row(
            str(label),
            [
                ratio_or_zero(tp, n_predicted),
                ratio_or_zero(tp, support),
                ratio_or_zero(2 * tp, n_predicted + support),
            ],
            support,
        )

    model_metrics = scored.groupBy("model").agg(
        build_class_row(0).alias("active"),
        build_class_row(1).alias("churned"),
        F.avg((predicted == actual).cast("int")).alias("accuracy"),
        F.count("*").alias("customers"),
    )
    macro_avg = [
        F.expr(f"(active.{name} + churned.{name}) / 2") for name in _REPORT_METRICS
    ]
    weighted_avg = [
        F.expr(
            f"(active.{name} * active.support + churned.{name} * churned.support) / customers"
        )
        for name in _REPORT_METRICS
    ]
    total_support = F.col("customers")
    report_rows = F.array(
        "active",
        "churned",
        _build_report_row(
            "accuracy", [F.col("accuracy")] * len(_REPORT_METRICS), total_support
        ),
        _build_report_row("macro avg", macro_avg, total_support),
        _build_report_row("weighted avg", weighted_avg, total_support),
    )
    return model_metrics.select("model", F.inline(report_rows))


def compute_calibration_curve(
    scored: DataFrame, score_col: str, num_bins: int = CALIBRATION_BANDS
) -> DataFrame:
    """Return the mean score and actual churn rate per equal-width score bin; they match for a calibrated model."""
    bin_index = F.expr(
        f"int(floor(least(greatest({num_bins} * {score_col}, 0), {num_bins - 1})))"
    )
    return scored.groupBy("model", bin_index.alias("band")).agg(
        F.count("*").alias("customers"),
        F.avg(score_col).alias("avg_score"),
        F.avg("is_churned").alias("churn_rate"),
    )


def compute_regression_metrics(
    scored: DataFrame, pred_col: str, label_col: str = "holdout_monetary"
) -> DataFrame:
    """Compute MAE, RMSE and R2 per model. R2 is null if all actual values are equal."""
    error = F.col(pred_col) - F.col(label_col)
    mse = F.avg(error * error)
    return scored.groupBy("model").agg(
        F.count("*").alias("spenders"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        F.when(
            F.min(label_col) < F.max(label_col),
            1 - F.try_divide(mse, F.var_pop(label_col)),
        ).alias("r2"),
    )


_REPORT_METRICS = ("precision", "recall", "f1")


def _build_report_row(label: str, metrics: list[Column], support: Column) -> Column:
    metric_cols = [
        metric.alias(name)
        for name, metric in zip(_REPORT_METRICS, metrics, strict=True)
    ]
    return F.struct(F.lit(label).alias("label"), *metric_cols, support.alias("support"))


def _count_classes(scored: DataFrame, *group_cols: Column | str) -> DataFrame:
    return scored.groupBy("model", *group_cols).agg(
        F.expr("count_if(is_churned = 1) AS churned"),
        F.expr("count_if(is_churned = 0) AS active"),
    )


def _compute_roc_counts(scored: DataFrame, score_col: str) -> DataFrame:
    """Return one row per model and distinct score, with class counts accumulated in descending score order."""
    counts = _count_classes(scored, F.col(score_col).alias("threshold"))
    measures = {
        "steps": F.lit(1),
        "churned": F.col("churned"),
        "active": F.col("active"),
    }
    return with_running_totals(counts, "model", F.desc("threshold"), measures)


def _compute_auc(roc_counts: DataFrame, customer_count: Column) -> DataFrame:
    auc = F.expr(
        "try_divide(sum(active * (churned_so_far - churned / 2)), double(sum(active)) * sum(churned))"
    )
    return roc_counts.groupBy("model").agg(
        customer_count.alias("customers"), auc.alias("auc")
    )
