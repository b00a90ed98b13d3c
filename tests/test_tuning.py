"""Test how cross-validation limits concurrent model fits on the cluster."""

import time
from dataclasses import replace

from pyspark.sql import functions as F

from tillroll.models import tuning
from tillroll.models.preparation import FeaturePreprocessor
from tillroll.models.training import Ensemble, TrainingSet


def test_forests_that_saturate_cores_are_fit_sequentially(spark):
    n_partitions = 4 * spark.sparkContext.defaultParallelism
    active_fits = []
    observed_concurrency = []

    def fit(train, **kwargs):
        active_fits.append(train)
        time.sleep(0.2)
        observed_concurrency.append(len(active_fits))
        active_fits.pop()

    task = replace(
        tuning.SPEND_TASK,
        kinds={"forest": fit},
        training_set=lambda df: TrainingSet(
            df.repartition(n_partitions), df.count(), FeaturePreprocessor()
        ),
        predict=lambda _, df: df.withColumn("predicted", F.lit(1.0)),
    )
    split_df = spark.range(40).selectExpr(
        "id AS customer_id",
        "double(id) AS holdout_monetary",
        "if(id < 8, 'test', 'train') AS split",
    )
    cv_result = tuning.cross_validate(
        task, split_df, [Ensemble("forest", 5), Ensemble("forest", 9)], folds=2
    )
    assert observed_concurrency == [1] * 6
    assert cv_result.predictions.count() == 2 * 40
