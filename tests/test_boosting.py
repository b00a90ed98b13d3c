"""Compare gradient boosting on binned aggregates with MLlib's boosting on individual rows."""

import numpy as np
import pytest
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor

from tests.samples import columns
from tillroll.models import churn, spend
from tillroll.models.boosting import FeatureBinner
from tillroll.models.training import TREE_BINS, load_model, save_model
from tillroll.operators.segments import segment
from tillroll.session import materialize

CUSTOMERS, TRAINED = 110_000, 100_000


@pytest.fixture(scope="module")
def crowd(spark):
    """Generate synthetic customers with distinct spend values, including one extreme outlier."""
    rng = np.random.default_rng(5)
    recency = rng.integers(0, 600, CUSTOMERS)
    monetary = rng.lognormal(6, 1, CUSTOMERS)
    customers = columns(
        spark,
        customer_id=range(CUSTOMERS),
        recency=recency,
        frequency=rng.geometric(0.7, CUSTOMERS),
        monetary=np.append(1e14, monetary[1:]),
        is_churned=(
            recency + rng.normal(0, 60, CUSTOMERS) > 70 * np.log(monetary)
        ).astype("int32"),
        holdout_monetary=monetary * rng.lognormal(-1, 0.3, CUSTOMERS),
    )
    return materialize(segment(customers))


@pytest.mark.parametrize(
    ("task", "booster", "result"),
    [
        (churn, GBTClassifier, "prob_churn"),
        (spend, GBTRegressor, "predicted_log_spend"),
    ],
)
def test_boosting_on_aggregates_matches_row_level_boosting(
    spark, crowd, monkeypatch, tmp_path, task, booster, result
):
    train = task.training_set(crowd.filter(f"customer_id < {TRAINED}"))
    reference_model = train.fit(
        booster(maxIter=3, maxDepth=4, stepSize=0.05, maxBins=TREE_BINS, seed=7)
    )
    original_fit, fit_inputs = Estimator.fit, {}

    def spy_on_fit(estimator, df):
        fit_inputs[type(estimator)] = df
        return original_fit(estimator, df)

    monkeypatch.setattr(Estimator, "fit", spy_on_fit)
    save_model(
        spark,
        task.fit_boosting(train, trees=3, depth=4, seed=7),
        str(tmp_path / "model"),
    )
    assert fit_inputs[booster].count() < TRAINED / 2
    assert fit_inputs[booster].selectExpr("sum(size)").first()[0] == TRAINED
    actual, expected = (
        task.score(model, crowd)
        .select("customer_id", result)
        .toArrow()
        .sort_by("customer_id")[result]
        .to_numpy()
        for model in (load_model(spark, str(tmp_path / "model")), reference_model)
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-9)


def test_binning_matches_searchsorted_without_linear_scan(spark, capsys):
    feature_thresholds = [
        [],
        [0.0],
        [-1e-300, 0.1 + 0.2],
        np.linspace(-3, 3, TREE_BINS - 1).tolist(),
    ]
    edges = np.concatenate(feature_thresholds)
    values = [
        *edges,
        *np.nextafter(edges, np.inf),
        *np.nextafter(edges, -np.inf),
        -0.0,
        -np.inf,
        np.inf,
        np.nan,
    ]
    binner = FeatureBinner()
    binner.set(binner.thresholds, feature_thresholds)
    df = columns(
        spark,
        value=values,
        entries=[[value] * len(feature_thresholds) for value in values],
    )
    binned_df = binner.transform(df.withColumn("features", array_to_vector("entries")))
    for row in binned_df.collect():
        assert list(row.features) == [
            np.searchsorted(thresholds, row.value) for thresholds in feature_thresholds
        ]
    binned_df.explain(extended=True)
    assert "filter(" not in capsys.readouterr().out
