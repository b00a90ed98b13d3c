"""Build model features from segmented customers, using statistics fitted on the training set only."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Feature allowlist. IDs, labels and holdout columns are excluded to prevent data leakage.
NUMERIC_FEATURES = (
    "recency",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "rfm_score_sum",
)
FEATURES = (*NUMERIC_FEATURES, "persona")


def select_model_features(customers: DataFrame, *targets: Column | str) -> DataFrame:
    """Select ``customer_id``, the allowed features and the given target columns."""
    return customers.select("customer_id", *FEATURES, *targets)


class FeaturePreprocessor(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that adds ``features``: standardized numeric features, then the one-hot encoded persona.

    This intentionally differs from chaining MLlib's built-in stages. Scaling uses the population standard
    deviation, and both the first persona and personas unseen in training are encoded as all zeros.
    """

    means = Param(
        Params._dummy(),
        "means",
        "training mean of each numeric feature",
        TypeConverters.toList,
    )
    scales = Param(
        Params._dummy(),
        "scales",
        "divisor of each numeric feature",
        TypeConverters.toListFloat,
    )
    personas = Param(
        Params._dummy(),
        "personas",
        "personas that have an indicator",
        TypeConverters.toListString,
    )

    @classmethod
    def learn(cls, train_df: DataFrame) -> FeaturePreprocessor:
        """Fit the preprocessor in a single aggregation. Constant features get a scale of 1."""
        means_sql = ", ".join(
            f"if(min({name}) < max({name}), avg({name}), min({name}))"
            for name in NUMERIC_FEATURES
        )
        scales_sql = ", ".join(
            f"if(min({name}) < max({name}), stddev_pop({name}), 1)"
            for name in NUMERIC_FEATURES
        )
        stats = train_df.selectExpr(
            f"array({means_sql}) AS means",
            f"array({scales_sql}) AS scales",
            "collect_set(persona) AS personas",
        ).first()
        preprocessor = cls()
        preprocessor.set(preprocessor.means, stats.means)
        preprocessor.set(preprocessor.scales, stats.scales)
        preprocessor.set(preprocessor.personas, sorted(stats.personas)[1:])
        return preprocessor

    def feature_names(self) -> list[str]:
        """Return the feature names in vector order."""
        return [
            *NUMERIC_FEATURES,
            *[f"persona_{persona}" for persona in self.getOrDefault(self.personas)],
        ]

    def z_scores(self) -> list[Column]:
        """Return one ``z_`` column per numeric feature. Values are null if the training set was empty."""
        stats = zip(
            NUMERIC_FEATURES,
            self.getOrDefault(self.means),
            self.getOrDefault(self.scales),
            strict=True,
        )
        return [
            ((F.col(name) - F.lit(mean)) / scale).alias(f"z_{name}")
            for name, mean, scale in stats
        ]

    def indicators(self) -> Column:
        """Return the persona as a one-hot array, or all zeros if it has no indicator."""
        matches = [
            F.col("persona").eqNullSafe(persona)
            for persona in self.getOrDefault(self.personas)
        ]
        return F.array(*matches).cast("array<int>")

    def values(self) -> Column:
        """Return the full feature vector as an array of doubles."""
        return F.concat(
            F.array(*self.z_scores()), self.indicators().cast("array<double>")
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("features", array_to_vector(self.values()))
