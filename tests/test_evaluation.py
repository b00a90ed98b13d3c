"""Tests for train/test splits, model metrics and the error bounds of approximate queries."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import QUERIES, STATEMENTS, pairwise_auc, run_duckdb_query
from tests.samples import columns, to_sorted_tuples
from tillroll.operators import cohorts, metrics, sampling, segments


def exact(query_name, data_dir):
    return run_duckdb_query(STATEMENTS[query_name], data_dir).to_pandas()


@given(st.lists(st.integers(0, 10**12), min_size=1, max_size=4))
def test_sample_sizes_sum_to_target_and_are_proportional(sizes):
    quotas = sampling.allocate_sample_sizes(sizes, Fraction(1, 5))
    total = sum(sizes)
    sample_size = -(-total // 5)
    assert sum(quotas) == sample_size
    assert all(
        abs(quota * total - size * sample_size) <= total
        for quota, size in zip(quotas, sizes, strict=True)
    )


def test_sample_allocation_breaks_ties_by_class_order():
    assert sampling.allocate_sample_sizes([7, 7], Fraction(1, 5)) == [2, 1]


def test_stratified_split_depends_on_seed_but_not_row_or_id_order(spark):
    customers_df = spark.range(3001).selectExpr(
        "id AS customer_id", "int(id % 3 = 0) AS is_churned"
    )

    def collect_test_rows(df, **options):
        return to_sorted_tuples(
            sampling.stratified_split(df, **options).where("split = 'test'")
        )

    test_rows = collect_test_rows(customers_df)
    assert (len(test_rows), sum(row[1] for row in test_rows)) == (601, 200)
    assert np.mean([row[0] for row in test_rows]) == pytest.approx(1500, abs=120)
    assert collect_test_rows(customers_df.repartition(5)) == test_rows
    assert collect_test_rows(customers_df, seed=1) != test_rows


def test_split_queries_keep_every_customer(spark, awkward_dir):
    labelled_pdf = exact("labelled_dataset", awkward_dir)
    populations = {
        "stratified_split": labelled_pdf,
        "random_split": labelled_pdf[labelled_pdf.holdout_monetary > 0],
    }
    for query_name, customers_pdf in populations.items():
        split_pdf = QUERIES[query_name](spark, awkward_dir).toPandas()
        assert (
            len(split_pdf) == len(split_pdf.merge(customers_pdf)) == len(customers_pdf)
        )
        assert (split_pdf.split == "test").sum() == math.ceil(len(customers_pdf) / 5)


def test_tied_scores_share_one_roc_point_and_get_half_weight_in_auc(spark):
    scored_df = columns(
        spark,
        model=[*"mmmm", "one class"],
        is_churned=[0, 0, 1, 1, 1],
        p=[0.1, 0.5, 0.5, 0.9, 0.2],
    )
    assert to_sorted_tuples(metrics.roc_auc(scored_df, "p")) == [
        ("m", 4, 0.875),
        ("one class", 1, None),
    ]
    assert to_sorted_tuples(metrics.approximate_roc_auc(scored_df, "p")) == [
        ("m", 4, 0.875),
        ("one class", 1, None),
    ]
    assert to_sorted_tuples(metrics.compute_roc_curve(scored_df, "p")) == [
        ("m", 0, None, 0.0, 0.0),
        ("m", 1, 0.9, 0.0, 0.5),
        ("m", 2, 0.5, 0.5, 1.0),
        ("m", 3, 0.1, 1.0, 1.0),
        ("one class", 0, None, None, 0.0),
        ("one class", 1, 0.2, None, 1.0),
    ]


def test_classification_metrics_are_zero_for_unpredicted_class(spark):
    scored_df = columns(
        spark, model=["m"] * 4, is_churned=[0, 0, 0, 1], p=[0.1, 0.2, 0.5, 0.5]
    )
    report = {
        row[1]: row[2:]
        for row in to_sorted_tuples(metrics.classification_report(scored_df, "p"))
    }
    assert report["1"] == (0.0, 0.0, 0.0, 1)
    assert report["accuracy"] == (0.75, 0.75, 0.75, 4)
    assert report["macro avg"] == pytest.approx((0.375, 0.5, 3 / 7, 4))


def test_approximate_auc_is_within_error_bound_across_score_distributions(
    spark, as_on_a_cluster
):
    rng = np.random.default_rng(5)
    churned = (rng.random(12_000) < 0.2).astype(int)
    signal = churned + rng.normal(size=len(churned))
    scores = {
        "narrow": 0.5 + signal * 1e-9,
        "wide": np.exp(signal * 9),
        "tied": signal.round(),
    }
    scored_pdf = pd.concat(
        pd.DataFrame({"model": name, "is_churned": churned, "p": p})
        for name, p in scores.items()
    )
    assert to_sorted_tuples(
        metrics.approximate_roc_auc(columns(spark, **scored_pdf), "p")
    ) == [
        (
            name,
            len(churned),
            pytest.approx(pairwise_auc(churned, scores[name]), abs=0.003),
        )
        for name in sorted(scores)
    ]


def test_approx_roc_auc(spark, awkward_dir):
    approx_pdf = QUERIES["approx_roc_auc"](spark, awkward_dir).toPandas()
    joined_pdf = exact("roc_auc", awkward_dir).merge(
        approx_pdf, on=["model", "customers"], how="outer"
    )
    assert ((joined_pdf.auc_x - joined_pdf.auc_y).abs() <= 0.003).all()


def assert_near_quintiles(scored_pdf):
    for feature, quintile in (
        ("monetary", scored_pdf.m_score),
        ("recency", 6 - scored_pdf.r_score),
    ):
        values = np.sort(scored_pdf[feature])
        size = len(scored_pdf)
        for boundary in range(1, 5):
            lower_bound = values[max(math.floor((boundary / 5 - 0.001) * size), 1) - 1]
            upper_bound = values[
                min(math.ceil((boundary / 5 + 0.001) * size + 1), size) - 1
            ]
            assert (quintile[scored_pdf[feature] <= lower_bound] <= boundary).all()
            assert (quintile[scored_pdf[feature] > upper_bound] > boundary).all()


def test_approximate_scores_are_close_to_exact_quintiles(spark, awkward_dir):
    large_df = spark.range(200_000).selectExpr(
        "id AS customer_id", "id % 700 AS recency", "exp(randn(1)) AS monetary"
    )
    assert_near_quintiles(
        segments.with_approximate_scores(large_df).toArrow().to_pandas()
    )

    scored_pdf = QUERIES["approx_rfm_scores"](spark, awkward_dir).toPandas()
    rfm_pdf = exact("rfm_features", awkward_dir)
    assert len(scored_pdf) == len(scored_pdf.merge(rfm_pdf)) == len(rfm_pdf)
    assert_near_quintiles(scored_pdf)


def test_approximate_retention_is_within_error_bound(spark, awkward_dir):
    large_df = spark.range(300_000).selectExpr(
        "id % 100000 AS customer_id",
        "TIMESTAMP_NTZ '2011-01-01' + make_dt_interval(pmod(hash(id), 150)) AS invoice_ts",
    )
    cases = [
        (
            cohorts.compute_cohort_retention(cohorts.cohort_sketches(large_df)),
            cohorts.cohort_counts(large_df).toPandas(),
        ),
        (
            QUERIES["approx_cohort_retention"](spark, awkward_dir),
            exact("cohort_counts", awkward_dir),
        ),
    ]
    for approx_df, exact_pdf in cases:
        joined_pdf = approx_df.toPandas().merge(
            exact_pdf, on=list(cohorts.CELL_KEYS), how="outer", suffixes=("", "_exact")
        )
        abs_errors = (
            joined_pdf.active_customers - joined_pdf.active_customers_exact
        ).abs()
        assert (abs_errors <= 0.03 * joined_pdf.active_customers_exact).all()
        assert joined_pdf.retention.between(0, 1, inclusive="right").all()


@pytest.mark.parametrize(
    "name",
    ["approx_rfm_scores", "approx_cohort_retention", "approx_roc_auc", "random_split"],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
