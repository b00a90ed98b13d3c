"""Test linear models against closed-form solutions and tree models by held-out accuracy."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from tests.comparing import QUERIES, STATEMENTS, pairwise_auc, run_duckdb_query
from tests.samples import columns, to_sorted_tuples
from tillroll.models import churn, spend
from tillroll.models.preparation import FEATURES, NUMERIC_FEATURES, FeaturePreprocessor
from tillroll.models.training import (
    Ensemble,
    TrainingDataError,
    TrainingSettings,
    select_best_model,
    load_model,
    save_model,
)
from tillroll.operators import sampling
from tillroll.operators.segments import segment
from tillroll.plans import modelling
from tillroll.plans.warehouse import LABELS
from tillroll.session import run_concurrently, materialize
from tillroll.sources.tables import IncompleteTableError


def to_pandas_by_customer(table):
    return table.to_pandas().sort_values("customer_id", ignore_index=True)


def result(name, spark, data_dir):
    return to_pandas_by_customer(QUERIES[name](spark, data_dir).toArrow())


def exact(name, data_dir):
    return to_pandas_by_customer(run_duckdb_query(STATEMENTS[name], data_dir))


def design_matrix(train, customers):
    """Build a matrix of standardized numeric features, one-hot personas and a trailing intercept column."""
    numeric_cols = list(NUMERIC_FEATURES)
    scaled = (customers[numeric_cols] - train[numeric_cols].mean()) / train[
        numeric_cols
    ].std(ddof=0).replace(0, 1)
    indicators = [
        customers.persona == persona for persona in sorted(set(train.persona))[1:]
    ]
    return np.column_stack([scaled, *indicators, np.ones(len(customers))])


def penalty_matrix(design):
    return np.diag([1.0] * (design.shape[1] - 1) + [0.0])


def newton_prob_active(train, customers):
    design = design_matrix(train, train)
    churned = train.is_churned.to_numpy()
    weights = len(churned) / (2 * np.bincount(churned)[churned])
    coefficients = np.zeros(design.shape[1])
    penalty = penalty_matrix(design)
    for _ in range(50):
        prob = (1 + np.tanh(design @ coefficients / 2)) / 2
        gradient = design.T @ (weights * (prob - churned)) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            (design.T * weights * prob * (1 - prob)) @ design + penalty, gradient
        )
    return (1 - np.tanh(design_matrix(train, customers) @ coefficients / 2)) / 2


def ridge_log_spend(train, customers):
    design = design_matrix(train, train)
    target = np.log1p(train.holdout_monetary)
    coefficients = np.linalg.solve(
        design.T @ design + penalty_matrix(design), design.T @ target
    )
    return design_matrix(train, customers) @ coefficients


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic customers whose churn depends only on recency and whose spend depends on past spend."""
    rng = np.random.default_rng(11)
    recency = rng.integers(0, 600, 2500)
    monetary = rng.lognormal(6, 1, 2500).round(2)
    customers = columns(
        spark,
        customer_id=range(2500),
        recency=recency,
        frequency=rng.geometric(0.3, 2500),
        monetary=monetary,
        is_churned=(recency + rng.normal(0, 60, 2500) > 420).astype("int32"),
        holdout_monetary=monetary * rng.lognormal(-1, 0.3, 2500),
    )
    return materialize(segment(customers))


def test_preprocessor_drops_first_persona_and_handles_unseen_personas(spark):
    numeric_data = {name: [1, 2, 3, 10] for name in NUMERIC_FEATURES} | {
        "monetary": [0.1, 0.1, 0.1, 2.1]
    }
    customers = columns(spark, persona=["b", "B", "it's", "unseen"], **numeric_data)
    preprocessor = FeaturePreprocessor.learn(customers.where("persona != 'unseen'"))
    vectors = np.array(
        [row.features.toArray() for row in preprocessor.transform(customers).collect()]
    )
    assert preprocessor.feature_names()[-3:] == [
        "rfm_score_sum",
        "persona_b",
        "persona_it's",
    ]
    assert vectors[:, -2:].tolist() == [[1, 0], [0, 0], [0, 1], [0, 0]]
    assert vectors[:, 0] == pytest.approx(np.array([-1, 0, 1, 8]) / np.sqrt(2 / 3))
    assert vectors[:, 2].tolist() == [0, 0, 0, 2]


def test_churn_logistic_matches_newton_solution(spark, small_dir):
    labelled = exact("labelled_dataset", small_dir)
    actual = result("churn_logistic", spark, small_dir)
    np.testing.assert_allclose(
        actual.prob_active, newton_prob_active(labelled, labelled), atol=1e-5
    )


def test_score_churn_applies_training_statistics_to_current_customers(
    spark, awkward_dir
):
    expected = newton_prob_active(
        exact("labelled_dataset", awkward_dir), exact("current_segments", awkward_dir)
    )
    actual = result("score_churn", spark, awkward_dir)
    np.testing.assert_allclose(actual.prob_active, expected, atol=1e-5)
    assert (actual.prob_churn == 1 - actual.prob_active).all() and (
        actual.prediction == (actual.prob_churn > 0.5)
    ).all()


def test_spend_ridge_matches_closed_form_solution(spark, awkward_dir):
    labelled = exact("labelled_dataset", awkward_dir)
    actual = result("spend_ridge", spark, awkward_dir)
    is_spender = labelled.holdout_monetary > 0
    assert (actual.is_spender == is_spender).all()
    np.testing.assert_allclose(
        actual.predicted_log_spend,
        ridge_log_spend(labelled[is_spender], labelled),
        atol=1e-9,
    )


@pytest.mark.parametrize(
    "chosen", ["customer_id = 0", "customer_id < 3", "frequency = 1 AND r_score = 5"]
)
def test_spend_models_handle_few_rows_and_constant_features(planted, chosen, few_trees):
    train = spend.training_set(planted.where(chosen))
    train_pdf = planted.where(chosen).toPandas()
    actual = {
        name: spend.score(fit(train), planted).toPandas()
        for name, fit in spend.CANDIDATES.items()
    }
    np.testing.assert_allclose(
        actual["ridge"].predicted_log_spend,
        ridge_log_spend(train_pdf, actual["ridge"]),
        atol=1e-6,
    )
    min_target, max_target = np.log1p(train_pdf.holdout_monetary).agg(["min", "max"])
    assert (
        actual["forest"]
        .predicted_log_spend.between(min_target - 1e-12, max_target + 1e-12)
        .all()
    )
    assert np.isfinite(actual["boosting"].predicted_log_spend).all()


def test_classifiers_learn_synthetic_signal_and_round_trip_through_storage(
    spark, planted, tmp_path, few_trees
):
    comparison = churn.compare(sampling.stratified_split(planted))
    auc_by_model = dict(to_sorted_tuples(comparison.leaderboard, "model", "auc"))
    assert min(auc_by_model.values()) > 0.93 and auc_by_model[comparison.winner] == max(
        auc_by_model.values()
    )
    assert churn.feature_importance(
        spark, comparison.models["forest"]
    ).first().feature in ("recency", "r_score")
    for model in comparison.models.values():
        save_model(spark, model, str(tmp_path / "model"))
        loaded = load_model(spark, str(tmp_path / "model"))
        assert to_sorted_tuples(churn.score(loaded, planted)) == to_sorted_tuples(
            churn.score(model, planted)
        )


def test_regressors_learn_synthetic_signal(planted, few_trees):
    comparison = spend.compare(sampling.random_split(planted))
    assert all(r2 > 0.6 for (r2,) in to_sorted_tuples(comparison.leaderboard, "r2"))


def test_model_comparison_on_filtered_customers_returns_both_splits(
    planted, warehouse, few_trees
):
    spenders = warehouse.write(LABELS, planted).where("holdout_monetary > 0")
    comparison = spend.compare(sampling.random_split(spenders))
    assert len(set(to_sorted_tuples(comparison.results("r2")))) == 3 * 2500


def test_forest_is_independent_of_input_partitioning(planted):
    forests = [
        churn.fit_forest(churn.training_set(df), trees=10)
        for df in (planted, planted.repartition(3))
    ]
    first, second = (
        to_sorted_tuples(churn.score(forest, planted), "customer_id", "prob_churn")
        for forest in forests
    )
    np.testing.assert_allclose(first, second)


def test_churn_forest_caches_node_ids_without_changing_predictions(planted):
    train = churn.training_set(planted)
    forest = churn.fit_forest(train, trees=10)
    params = {
        "numTrees": 10,
        "maxDepth": 8,
        "featureSubsetStrategy": "sqrt",
        "maxBins": 64,
        "seed": 42,
    }
    baseline = train.fit(RandomForestClassifier(weightCol="weight", **params))
    assert forest.stages[1].getCacheNodeIds()
    actual, expected = (
        to_sorted_tuples(churn.score(model, planted), "customer_id", "prob_churn")
        for model in (forest, baseline)
    )
    np.testing.assert_allclose(actual, expected)


@pytest.mark.parametrize("copies", [1, 48])
def test_ensembles_train_on_all_rows_unchanged_with_default_hyperparameters(
    spark, planted, monkeypatch, copies
):
    customers = planted.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))
    )
    customers = materialize(
        customers.withColumn("customer_id", F.expr("customer_id * 100 + copy"))
    )
    monkeypatch.setattr(Estimator, "fit", lambda estimator, df: (estimator, df))
    churn_train = churn.training_set(customers)
    spend_train = spend.training_set(customers)
    cases = [
        (
            churn.fit_forest(churn_train),
            "double(is_churned)",
            {"numTrees": 200, "maxDepth": 8, "weightCol": "weight"},
        ),
        (
            churn.fit_boosting(churn_train),
            "double(is_churned)",
            {"maxIter": 150, "maxDepth": 5, "stepSize": 0.05},
        ),
        (
            spend.fit_forest(spend_train),
            "log1p(holdout_monetary)",
            {"numTrees": 150, "maxDepth": 6, "bootstrap": True},
        ),
        (
            spend.fit_boosting(spend_train),
            "log1p(holdout_monetary)",
            {"maxIter": 100, "maxDepth": 4, "stepSize": 0.05},
        ),
    ]

    def compute_checksum(df, label):
        return df.selectExpr(
            "count(*)",
            f"bit_xor(xxhash64(customer_id, {', '.join(FEATURES)}, {label}))",
        ).first()

    for model, label, expected in cases:
        estimator, df = model.stages[1]
        params = {"weightCol": None} | {
            param.name: value for param, value in estimator.extractParamMap().items()
        }
        assert params.items() >= ({"seed": 42, "weightCol": None} | expected).items()
        assert compute_checksum(df, "double(label)") == compute_checksum(
            customers, label
        )
        assert df.rdd.getNumPartitions() == {1: 3, 48: 18}[copies]


def test_training_settings_propagate_to_ensembles_and_split(planted, warehouse):
    warehouse.write(LABELS, planted)
    settings = TrainingSettings(
        0.3, 7, Ensemble("forest", 3, 2), Ensemble("boosting", 4, 1, rate=0.5)
    )
    for train in (modelling.train_churn, modelling.train_spend):
        comparison = train(warehouse, settings)
        forest, boosting = (
            comparison.models[kind].stages[1] for kind in ("forest", "boosting")
        )
        assert (len(forest.trees), forest.getMaxDepth(), forest.getSeed()) == (3, 2, 7)
        assert (
            len(boosting.trees),
            boosting.getMaxDepth(),
            boosting.getStepSize(),
        ) == (4, 1, 0.5)
        assert comparison.test_rows.count() == 3 * 750
    expected_test_df = sampling.random_split(planted, 0.3, seed=7).where(
        "split = 'test'"
    )
    assert to_sorted_tuples(
        comparison.test_rows.where("model = 'ridge'"), "customer_id"
    ) == to_sorted_tuples(expected_test_df, "customer_id")


def test_full_ensembles_are_competitive_with_baselines_on_over_10k_customers(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.1"
    names = ("churn_forest", "churn_boosting", "spend_forest", "spend_boosting")
    labelled = exact("labelled_dataset", data_dir)
    results = run_concurrently(
        spark, *[partial(result, name, spark, data_dir) for name in names]
    )
    assert len(labelled) > 10_000
    for actual in (
        pdf.merge(labelled, how="outer", validate="1:1") for pdf in results[:2]
    ):
        test_pdf = actual[actual.split == "test"]
        assert (
            actual.prob_churn.between(0, 1).all()
            and (actual.prediction == (actual.prob_churn > 0.5)).all()
        )
        assert (
            pairwise_auc(test_pdf.is_churned, test_pdf.prob_churn)
            > pairwise_auc(test_pdf.is_churned, test_pdf.recency) - 0.02
        )
    for actual in results[2:]:
        np.testing.assert_allclose(
            actual.log_spend, exact("spend_training_set", data_dir).log_spend
        )
        test_pdf = actual[actual.split == "test"]
        train_mean = actual[actual.split == "train"].log_spend.mean()
        assert ((test_pdf.predicted_log_spend - test_pdf.log_spend) ** 2).sum() < (
            (train_mean - test_pdf.log_spend) ** 2
        ).sum()


@pytest.mark.parametrize(
    ("merits", "winner"),
    [
        ([0.2, 0.7, 0.7], "b"),
        ([float("nan"), float("inf"), -5.0], "c"),
        ([None, float("-inf"), float("nan")], "a"),
    ],
)
def test_selects_first_model_with_best_finite_metric(spark, planted, merits, winner):
    comparison = select_best_model(
        spend.training_set(planted),
        {name: partial(lambda name, _: name, name) for name in "abc"},
        predict=lambda _: columns(spark, split=["test"]),
        evaluate=lambda _: columns(spark, model=list("cba"), merit=merits[::-1]),
        criterion="merit",
    )
    assert comparison.best_model == winner
    assert to_sorted_tuples(comparison.leaderboard.where("is_best"), "model") == [
        (winner,)
    ]


def test_insufficient_data_and_missing_model_raise_clear_errors(
    spark, planted, tmp_path
):
    with pytest.raises(TrainingDataError, match="training customers must include both"):
        churn.training_set(planted.where("is_churned = 1"))
    with pytest.raises(TrainingDataError, match="test customers must include both"):
        churn.compare(
            planted.selectExpr("*", "if(customer_id = 0, 'test', 'train') AS split")
        )
    with pytest.raises(TrainingDataError, match="no customers"):
        spend.compare(sampling.random_split(planted.where("customer_id = 0")))
    with pytest.raises(IncompleteTableError, match="No finished model"):
        load_model(spark, str(tmp_path))


@pytest.mark.parametrize("name", ["churn_forest", "churn_boosting"])
def test_churn_ensemble_held_out_auc_is_comparable_to_recency_baseline(
    spark, small_dir, name
):
    actual = result(name, spark, small_dir).merge(
        exact("labelled_dataset", small_dir), how="outer", validate="1:1"
    )
    test_pdf = actual[actual.split == "test"]
    assert (
        actual.prob_churn.between(0, 1).all()
        and (actual.prediction == (actual.prob_churn > 0.5)).all()
    )
    assert (
        pairwise_auc(test_pdf.is_churned, test_pdf.prob_churn)
        > pairwise_auc(test_pdf.is_churned, test_pdf.recency) - 0.05
    )


@pytest.mark.parametrize("name", ["spend_forest", "spend_boosting"])
def test_spend_ensemble_outperforms_mean_baseline_on_held_out_customers(
    spark, small_dir, name
):
    actual = result(name, spark, small_dir)
    np.testing.assert_allclose(
        actual.log_spend, exact("spend_training_set", small_dir).log_spend
    )
    test_pdf = actual[actual.split == "test"]
    train_mean = actual[actual.split == "train"].log_spend.mean()
    assert ((test_pdf.predicted_log_spend - test_pdf.log_spend) ** 2).sum() < (
        (train_mean - test_pdf.log_spend) ** 2
    ).sum()


def test_feature_importance(spark, tiny_dir):
    ranks, features, importances = zip(
        *to_sorted_tuples(QUERIES["feature_importance"](spark, tiny_dir)), strict=True
    )
    assert ranks == tuple(range(1, 11)) and len(set(features)) == 10
    assert (
        list(importances) == sorted(importances, reverse=True)
        and 10 / 15 <= sum(importances) <= 1 + 1e-12
    )


def test_churn_training_job_reports_auc_on_test_split(spark, awkward_dir, few_trees):
    actual = result("churn_training_job", spark, awkward_dir)
    assert (actual.groupby(["customer_id", "split"]).size() == 3).all()
    for _, test_pdf in actual[actual.split == "test"].groupby("model"):
        np.testing.assert_allclose(
            test_pdf.auc, pairwise_auc(test_pdf.is_churned, test_pdf.prob_churn)
        )
    assert (
        actual[actual.is_best].model.nunique() == 1
        and (actual[actual.is_best].auc == actual.auc.max()).all()
    )


def test_best_regressor_reports_metrics_on_test_split(spark, awkward_dir, few_trees):
    actual = result("best_regressor", spark, awkward_dir)
    for _, test_pdf in actual[actual.split == "test"].groupby("model"):
        errors = test_pdf.predicted_spend - test_pdf.holdout_monetary
        mse = (errors**2).mean()
        expected = [
            errors.abs().mean(),
            mse**0.5,
            1 - mse / test_pdf.holdout_monetary.var(ddof=0),
        ]
        np.testing.assert_allclose(test_pdf[["mae", "rmse", "r2"]].iloc[0], expected)
    assert (
        actual[actual.is_best].model.nunique() == 1
        and (actual[actual.is_best].r2 == actual.r2.max()).all()
    )


def test_lifetime_value_job(spark, small_dir, few_trees):
    actual = result("lifetime_value_job", spark, small_dir)
    labelled = exact("labelled_dataset", small_dir)
    pd.testing.assert_frame_equal(actual[labelled.columns], labelled)
    assert (actual.predicted_clv == actual.prob_active * actual.conditional_spend).all()
    assert (
        pairwise_auc(actual.is_churned, -actual.prob_active)
        > pairwise_auc(actual.is_churned, actual.recency) - 0.02
    )
    spenders = actual[actual.holdout_monetary > 0]
    assert (
        spenders.conditional_spend.rank().corr(spenders.holdout_monetary.rank()) > 0.3
    )


def test_forward_clv_scoring(spark, tiny_dir, few_trees):
    actual = result("forward_clv_scoring", spark, tiny_dir)
    current_segments = exact("current_segments", tiny_dir)
    pd.testing.assert_frame_equal(
        actual[["customer_id", "persona"]], current_segments[["customer_id", "persona"]]
    )
    assert (actual.predicted_clv == actual.prob_active * actual.conditional_spend).all()
    mean_prob_active = actual.groupby("persona").prob_active.mean()
    assert mean_prob_active["Champions"] > mean_prob_active["Hibernating / Lost"]
