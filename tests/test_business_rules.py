"""Business rule tests using hand-computed results and pandas and NumPy reference implementations."""

import itertools
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from tests.samples import columns, create_df, line, score, to_sorted_tuples
from tillroll.functions.campaigns import campaign, on_winback_list
from tillroll.functions.personas import persona
from tillroll.operators import (
    cohorts,
    distributions,
    labels,
    periods,
    segments,
    star_schema,
)
from tillroll.operators.rfm import rfm_features
from tillroll.operators.scores import get_latest_clv

CUTOFF = date(2011, 9, 10)


@pytest.fixture(scope="module")
def lines(spark):
    first_sale = line(1, "2011-01-31 10:00", "1001", 2, "2.50")
    lamp = {"stock_code": "B", "description": "LAMP"}
    return create_df(
        spark,
        [
            first_sale,
            first_sale,
            line(1, "2011-02-01 09:00", "1002", 1, "10", country="Abroad", **lamp),
            line(2, "2011-09-09 10:00", "1003", 1, "1.005", description="mug"),
            line(
                2, "2011-09-10 00:00", "1004", 3, "10", stock_code="B", description=None
            ),
            line(1, "2011-12-09 12:00", "C1005", -1, "10", **lamp),
            line(1, "2011-03-01 08:00", "c1006", 1, "2.50"),
            line(None, "2012-04-01 08:00", "1007", 5, "2.50"),
            line(2, "2010-12-15 08:00", "1008", 1, "0", **lamp),
            line(1, "2011-05-01 08:00", "1009", -4, "2.50"),
            line(3, "2011-10-01 08:00", "1010", 1, "10", stock_code=None),
        ],
    )


@pytest.fixture(scope="module")
def sales(lines):
    return star_schema.filter_valid_sales(star_schema.fact_orders(lines))


def test_quality_audit_categories_overlap(lines):
    assert to_sorted_tuples(star_schema.quality_audit(lines)) == [(11, 1, 2, 6)]


def test_dimensions_include_non_sale_lines(lines):
    assert to_sorted_tuples(star_schema.dim_product(lines)) == [
        ("A", "mug", 2.25),
        ("B", "LAMP", 7.5),
    ]
    assert (2, "Home", datetime(2010, 12, 15, 8)) in to_sorted_tuples(
        star_schema.dim_customer(lines)
    )


def test_average_price_just_below_half_cent_rounds_down(spark):
    prices_df = spark.range(300_000).selectExpr(
        "string(id % 3) AS stock_code",
        "'MUG' AS description",
        "CAST(CASE WHEN id = 0 THEN 1.0049 WHEN id % 3 = 2 THEN -1.005 ELSE 1.005 END AS decimal(18,4)) AS price",
    )
    assert to_sorted_tuples(star_schema.dim_product(prices_df)) == [
        ("0", "MUG", 1.0),
        ("1", "MUG", 1.01),
        ("2", "MUG", -1.01),
    ]


def test_cohort_offsets_are_calendar_months(sales):
    assert to_sorted_tuples(cohorts.cohort_counts(sales)) == [
        (date(2011, 1, 1), 0, 1),
        (date(2011, 1, 1), 1, 1),
        (date(2011, 9, 1), 0, 1),
        (date(2011, 10, 1), 0, 1),
    ]


def test_cohort_matrix_has_only_observed_offsets_and_null_for_empty_cells(spark):
    sales_df = create_df(
        spark, [line(1, "2001-01-05"), line(1, "2011-01-05"), line(2, "2001-02-05")]
    )
    counts_df = cohorts.cohort_counts(sales_df)
    matrix_df = cohorts.build_cohort_matrix(
        counts_df, "active_customers", cohorts.collect_month_offsets(counts_df)
    )
    assert matrix_df.columns == ["cohort_month", "0", "120"]
    assert to_sorted_tuples(matrix_df) == [
        (date(2001, 1, 1), 1, 1),
        (date(2001, 2, 1), 1, None),
    ]


def test_cutoff_includes_cancellations_and_ignores_guest_lines(lines):
    assert periods.find_cutoff(star_schema.fact_orders(lines)) == CUTOFF


def test_feature_and_label_windows_split_at_midnight_on_cutoff(sales):
    rfm_df = rfm_features(sales, CUTOFF)
    assert to_sorted_tuples(rfm_df) == [(1, 220, 2, 20.0), (2, 0, 1, 1.01)]
    labelled_df = labels.labelled_dataset(
        segments.segment(rfm_df), labels.compute_holdout_activity(sales, CUTOFF)
    )
    assert [row[-3:] for row in to_sorted_tuples(labelled_df)] == [
        (0, 0.0, 1),
        (1, 30.0, 0),
    ]
    assert to_sorted_tuples(
        labels.segment_and_label(sales, CUTOFF)
    ) == to_sorted_tuples(labelled_df)


def test_single_customer_with_only_null_invoices_is_churned_despite_holdout_spend(
    spark,
):
    null_invoice_df = create_df(
        spark, [line(5, "2011-09-01", None), line(5, "2011-10-01", None, price="8")]
    )
    labelled_df = labels.segment_and_label(
        star_schema.fact_orders(null_invoice_df), CUTOFF
    )
    assert to_sorted_tuples(labelled_df) == [
        (5, 9, 0, 1.0, 5, 1, 1, "511", 7, "New Customers", 0, 8.0, 1)
    ]


def test_current_segments_handles_max_date_sentinel(spark):
    facts_df = star_schema.fact_orders(
        create_df(spark, [line(1, "9999-12-31 10:00"), line(2, "9999-12-01")])
    )
    assert to_sorted_tuples(
        segments.current_segments(facts_df), "customer_id", "recency"
    ) == [(1, 0), (2, 31)]


@pytest.mark.parametrize("size", [2, 7, 503])
def test_quantile_scores_match_pandas_qcut(spark, size):
    rng = np.random.default_rng(size)
    rfm_pdf = pd.DataFrame(
        {
            "customer_id": np.arange(size) * 3,
            "recency": rng.permutation(size) % 90,
            "frequency": rng.geometric(0.5, size),
            "monetary": rng.lognormal(5, 2, size).round(2),
        }
    )
    scored_pdf = (
        segments.with_quantile_scores(columns(spark, **rfm_pdf))
        .toPandas()
        .sort_values("customer_id")
    )
    assert list(scored_pdf.r_score) == list(
        5 - pd.qcut(rfm_pdf.recency, 5, labels=False)
    )
    assert list(scored_pdf.f_score) == list(
        1 + pd.qcut(rfm_pdf.frequency.rank(method="first"), 5, labels=False)
    )
    assert list(scored_pdf.m_score) == list(
        1 + pd.qcut(rfm_pdf.monetary, 5, labels=False)
    )


def test_boundary_values_and_duplicate_bin_edges_use_lower_quintile(spark):
    rfm_df = columns(
        spark,
        customer_id=range(6),
        recency=[3] * 5 + [9],
        frequency=[1] * 6,
        monetary=range(10, 70, 10),
    )
    codes = to_sorted_tuples(segments.segment(rfm_df), "customer_id", "rfm_segment")
    assert [code for _, code in codes] == ["511", "511", "522", "533", "544", "155"]


def test_score_combinations_map_to_expected_personas(spark):
    r_scores, f_scores = zip(*itertools.product(range(1, 6), repeat=2), strict=True)
    grid_df = columns(spark, r_score=np.int32(r_scores), f_score=np.int32(f_scores))
    scores_by_persona = {}
    for r_score, f_score, name in to_sorted_tuples(
        grid_df.withColumn("persona", persona())
    ):
        scores_by_persona.setdefault(name, []).append(10 * r_score + f_score)
    assert scores_by_persona == {
        "Champions": [44, 45, 54, 55],
        "Loyal Customers": [33, 34, 35, 43, 53],
        "New Customers": [41, 51],
        "Promising / Potential": [32, 42, 52],
        "At Risk": [23, 24, 25],
        "Can't Lose Them": [14, 15],
        "About to Sleep": [21, 22],
        "Hibernating / Lost": [11, 12],
        "Others / Need Attention": [13, 31],
    }


def test_campaign_and_winback_clv_thresholds_are_exclusive_and_independent(spark):
    cases = [
        ("At Risk", None, "Standard Retention Push", False),
        ("At Risk", 300.0, "Standard Retention Push", False),
        ("At Risk", 300.01, "Standard Retention Push", True),
        ("At Risk", 500.0, "Standard Retention Push", True),
        ("At Risk", 500.01, "High-Value Win-Back", True),
        ("Can't Lose Them", -1.0, "Executive Outreach", False),
        ("Can't Lose Them", 900.0, "Executive Outreach", True),
        ("Champions", 900.0, "VIP Loyalty Program", False),
        ("Hibernating / Lost", 900.0, "Suppress / Low-Cost Ads", False),
    ]
    customers_df = columns(
        spark,
        persona=[case[0] for case in cases],
        predicted_clv=[case[1] for case in cases],
    )
    assert (
        to_sorted_tuples(customers_df.select("*", campaign(), on_winback_list()))
        == cases
    )


def test_clv_uses_latest_score_even_if_invalid(spark):
    score_records = [
        score(9, 1, 0.1, when="2011-08-01"),
        score(1, 1, None, when="2011-08-02"),
        score(2, 2, 0.5),
        score(3, 2, 0.75, -8.0),
        score(4, 2, 0.0, model="Live"),
        score(5, 3, 0.5, float("inf")),
    ]
    assert to_sorted_tuples(
        get_latest_clv(create_df(spark, score_records, "model_scores"))
    ) == [
        (1, 1, None, 100.0, None),
        (2, 3, 0.25, -8.0, -2.0),
        (3, 5, 0.5, None, None),
    ]


@pytest.fixture(scope="module")
def measures():
    rng = np.random.default_rng(3)
    spend = np.append(rng.lognormal(4, 1, 799), 1e6)
    return {
        "even": rng.uniform(0, 700, 800),
        "outlier": spend,
        "mostly_one": np.where(spend > 300, 7.5, 1.0),
    }


def test_histograms_match_numpy(spark, measures):
    customers_df = columns(
        spark, customer_id=range(800), constant=[4] * 800, **measures
    )
    bins_pdf = (
        distributions.compute_histogram(customers_df, [*measures, "constant"])
        .toPandas()
        .sort_values("bin")
    )
    for name, values in (measures | {"constant": [4.0] * 800}).items():
        counts, edges = np.histogram(values, "auto")
        assert list(bins_pdf[bins_pdf.feature == name].customers) == list(counts)
        assert list(bins_pdf[bins_pdf.feature == name].upper_edge) == pytest.approx(
            edges[1:]
        )


def test_densities_match_exact_gaussian_kde_including_tails(spark, measures):
    customers_df = columns(spark, constant=[4] * 800, **measures)
    kde_pdf = (
        distributions.density(customers_df, [*measures, "constant"])
        .toPandas()
        .sort_values("point")
    )
    assert set(kde_pdf.feature) == set(measures)
    for name, values in measures.items():
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        distances = (
            np.linspace(values.min(), values.max(), 200)[:, None] - values
        ) / bandwidth
        expected = np.exp(-(distances**2) / 2).mean(axis=1) / (
            bandwidth * np.sqrt(2 * np.pi)
        )
        np.testing.assert_allclose(
            kde_pdf[kde_pdf.feature == name].density,
            expected * (expected >= 1e-100),
            rtol=1e-9,
        )
