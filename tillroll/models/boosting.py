"""MLlib gradient-boosted trees trained on pre-aggregated data, avoiding a full scan for every level of every tree.

MLlib bins each feature once, and its trees use only the bin indices. Rows with identical bins form a cell, and
share every leaf and every prediction. A split depends only on the count and the sum of residuals on either side, so
per-cell aggregates give the same trees as the original rows, up to rounding. The bins bound the number of cells.
"""

from __future__ import annotations

import math
import re
from functools import partial
from itertools import pairwise

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillroll.session import run_concurrently, materialize

# Below this size, most rows fall into their own cell, so aggregation costs more than it saves.
MIN_ROWS_TO_AGGREGATE = 100_000
CELLS_PER_TASK = 25_000

# MLlib derives its thresholds from a sample of about 10,000 rows, which will not miss a value this frequent.
_FREQUENT_VALUE_SHARE = 0.003
_MAX_TREE_DEPTH = 30


class FeatureBinner(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that replaces each entry of ``features`` with its bin index (the number of thresholds below it)."""

    thresholds = Param(
        Params._dummy(),
        "thresholds",
        "where each feature may be split",
        TypeConverters.toListListFloat,
    )

    @classmethod
    def learn(
        cls, rows: DataFrame, row_count: int, bins: int, seed: int
    ) -> FeatureBinner:
        """Fit a binner with the candidate split thresholds that MLlib's trees would use for the materialized ``rows``."""
        values_df = rows.select(
            F.posexplode(vector_to_array("features")).alias("feature", "value")
        )
        summaries_df = (
            values_df.groupBy("feature", "value")
            .count()
            .groupBy("feature")
            .agg(
                F.count("*").alias("distinct"),
                F.percentile_approx("value", 0.5, 100).alias("middle"),
                F.collect_list(
                    F.when(
                        F.col("count") >= _FREQUENT_VALUE_SHARE * row_count,
                        F.col("value"),
                    )
                ).alias("common"),
            )
        )
        threshold_jobs = [
            partial(_find_bin_thresholds, rows, summary, bins, seed)
            for summary in sorted(summaries_df.collect())
        ]
        binner = cls()
        binner.set(
            binner.thresholds, run_concurrently(rows.sparkSession, *threshold_jobs)
        )
        return binner

    def with_numbers(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the array column ``output_col`` with each feature's bin index, found by binary search."""
        feature_thresholds = self.getOrDefault(self.thresholds)
        bins_sql = ", ".join(
            _build_binary_search_sql(f"entries[{i}]", thresholds)
            for i, thresholds in enumerate(feature_thresholds)
        )
        # Outside a lambda, so many branches would make the stage's generated method too long for the JVM to compile.
        bin_indices = F.expr(
            f"transform(array({output_col}), entries -> array({bins_sql}))[0]"
        )
        return rows.withColumn(output_col, vector_to_array("features")).withColumn(
            output_col, bin_indices
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.with_numbers(dataset, "features").withColumn(
            "features", array_to_vector("features")
        )


class BoostedClassifier(GBTClassifier):
    """A ``GBTClassifier`` for unweighted rows that trains on the row count of each class in each cell."""

    def _fit(self, dataset: DataFrame) -> Model:
        return _fit_on_aggregates(
            GBTClassifier(**_get_explicit_params(self)), dataset, ["cell", "label"]
        )


class BoostedRegressor(GBTRegressor):
    """A ``GBTRegressor`` for unweighted rows and squared error that trains on each cell's row count and mean label."""

    def _fit(self, dataset: DataFrame) -> Model:
        return _fit_on_aggregates(
            GBTRegressor(**_get_explicit_params(self)), dataset, ["cell"]
        )


def _build_binary_search_sql(
    value_sql: str, thresholds: list[float], offset: int = 0
) -> str:
    """Build a SQL expression for ``offset`` plus the number of ascending ``thresholds`` below ``value_sql``."""
    if not thresholds:
        return str(offset)
    mid = len(thresholds) // 2
    lower_sql = _build_binary_search_sql(value_sql, thresholds[:mid], offset)
    upper_sql = _build_binary_search_sql(
        value_sql, thresholds[mid + 1 :], offset + mid + 1
    )
    return f"if(double('{thresholds[mid]!r}') < {value_sql}, {upper_sql}, {lower_sql})"


def _get_explicit_params(estimator: Estimator) -> dict[str, object]:
    return {
        param.name: value
        for param, value in estimator.extractParamMap().items()
        if estimator.isSet(param)
    }


def _fit_on_aggregates(
    estimator: GBTClassifier | GBTRegressor, rows: DataFrame, group_cols: list[str]
) -> Model:
    row_count = rows.count()
    if row_count < MIN_ROWS_TO_AGGREGATE:
        return estimator.fit(rows)
    binner = FeatureBinner.learn(
        rows, row_count, estimator.getMaxBins(), estimator.getSeed()
    )
    grouped = binner.with_numbers(rows, "cell").groupBy(*group_cols)
    aggregated_df = materialize(
        grouped.agg(F.avg("label").alias("mean"), F.count("*").alias("size"))
    )
    num_groups = aggregated_df.count()
    partitioned_df = aggregated_df.repartition(
        math.ceil(num_groups / CELLS_PER_TASK), "cell"
    ).sortWithinPartitions(*group_cols)
    train_df = materialize(
        partitioned_df.select(array_to_vector("cell").alias("features"), "mean", "size")
    )
    # MLlib samples maxBins squared rows to find thresholds. The sample must cover all cells, or it could miss a rare bin.
    max_bins = max(estimator.getMaxBins(), math.isqrt(num_groups) + 1)
    return PipelineModel(
        [
            binner,
            estimator.setParams(
                labelCol="mean", weightCol="size", maxBins=max_bins
            ).fit(train_df),
        ]
    )


def _find_bin_thresholds(
    rows: DataFrame, summary: Row, bins: int, seed: int
) -> list[float]:
    """Return the bin thresholds for one feature.

    If the feature has few distinct values and all are frequent, use the midpoints between them. Otherwise, use the
    splits of a decision tree trained to predict the feature from itself.
    """
    if len(summary.common) == summary.distinct < bins:
        return [(low + high) / 2 for low, high in pairwise(sorted(summary.common))]
    values_df = rows.select(vector_to_array("features")[summary.feature].alias("value"))
    # Use a log scale so that outliers do not mask the differences between the other values.
    offset = F.col("value") - summary.middle
    label = F.signum(offset) * F.log1p(F.abs(offset) * 1e12)
    train_df = values_df.select(
        array_to_vector(F.array("value")).alias("features"), label.alias("label")
    )
    tree = DecisionTreeRegressor(maxDepth=_MAX_TREE_DEPTH, maxBins=bins, seed=seed).fit(
        train_df
    )
    return sorted(
        float(threshold) for threshold in re.findall(r"<= (\S+)\)", tree.toDebugString)
    )
