"""Test reports on small synthetic datasets against manually calculated results."""

import math
from datetime import date

import pytest

from tests.samples import columns, create_df, line, to_sorted_tuples
from tillroll.operators import (
    cohorts,
    diagnostics,
    labels,
    marketing,
    metrics,
    sales_reports,
    sampling,
    segments,
    value,
)
from tillroll.operators.distributions import compute_histogram
from tillroll.operators.star_schema import (
    dim_customer,
    fact_orders,
    union_batches,
    filter_valid_sales,
)

JANUARY = date(2011, 1, 1)
FEBRUARY = date(2011, 2, 1)
MARCH = date(2011, 3, 1)


def create_sales_df(spark, *lines):
    return filter_valid_sales(fact_orders(create_df(spark, list(lines))))


@pytest.fixture(scope="module")
def predictions(spark):
    return columns(
        spark,
        customer_id=[1, 2, 3, 4, 5],
        persona=["At Risk", "At Risk", "Champions", "Champions", "About to Sleep"],
        recency=[100, 200, 2, 5, 90],
        monetary=[10.0, 20.0, 30.0, 40.0, 50.0],
        predicted_clv=[600.0, 150.0, 250.0, None, None],
        holdout_monetary=[0.0, 100.0, 300.0, 77.0, 0.0],
        is_churned=[1, 0, 0, 0, 1],
        split=["train", "train", "train", "train", "test"],
    )


def test_frequency_feature_drift(spark):
    first_orders = [line(customer_id, "2011-01-10") for customer_id in (1, 2, 3, 4)]
    repeat_orders = [
        line(4, "2011-01-11", "2"),
        line(2, "2011-02-10", "2"),
        line(3, "2011-02-10", "2"),
    ]
    drift_df = diagnostics.compute_feature_drift(
        create_sales_df(spark, *first_orders, *repeat_orders), FEBRUARY, MARCH
    )
    # One-time buyers fall from 3/4 to 1/4, so PSI = (1/4 - 3/4) ln(1/3) + (3/4 - 1/4) ln 3.
    assert to_sorted_tuples(drift_df.filter("feature = 'frequency'")) == [
        ("frequency", 1.25, 1.75, pytest.approx(math.log(3)))
    ]


def test_cancellations_count_before_the_cutoff_only(spark):
    cancellations = [
        line(1, invoice="c1", quantity=-2, price="10"),
        line(2, "2011-02-01", "C2", quantity=-1),
    ]
    facts_df = fact_orders(
        create_df(
            spark,
            [
                line(1, price="50"),
                line(2, price="30"),
                line(3, price="7"),
                *cancellations,
            ],
        )
    )
    segments_df = columns(spark, customer_id=[1, 2, 3], persona=["a", "a", "b"])
    expected = [("a", 2, 1, 80, 20, 0.25), ("b", 1, 0, 7, 0, 0.0)]
    assert (
        to_sorted_tuples(
            diagnostics.compute_cancellation_exposure(facts_df, segments_df, FEBRUARY)
        )
        == expected
    )


def test_repurchase_intervals_use_calendar_days(spark):
    times = {
        1: ["01-01 09:00", "01-01 23:59", "01-02 00:01", "01-12"],
        2: ["03-01", "03-11", "03-21"],
        3: ["01-01"],
    }
    sales_df = create_sales_df(
        spark,
        *[
            line(customer_id, f"2011-{ts}")
            for customer_id, ts_list in times.items()
            for ts in ts_list
        ],
    )
    assert to_sorted_tuples(diagnostics.compute_repurchase_intervals(sales_df)) == [
        (1, 1, 0.25),
        (10, 3, 1.0),
    ]


def test_backtest_holdout_ends_on_day_91_inclusive(spark):
    pre_cutoff_lines = [line(customer_id, "2010-12-31") for customer_id in (1, 2, 3)]
    sales_df = create_sales_df(
        spark,
        *pre_cutoff_lines,
        line(1, "2011-04-01 23:59", "2"),
        line(2, "2011-04-02", "2"),
    )
    backtest_df = labels.backtest_churn(sales_df, date(2011, 4, 1), folds=2)
    totals_df = backtest_df.groupBy("fold", "cutoff_date").sum("customers", "churned")
    assert to_sorted_tuples(totals_df) == [
        (0, date(2011, 4, 1), 3, 1),
        (1, JANUARY, 3, 2),
    ]


def test_longer_horizon_includes_fewer_customers(spark):
    sales_df = create_sales_df(
        spark,
        line(1, "2011-01-05"),
        line(1, "2011-02-10", "2", price="8"),
        line(2, "2011-02-12"),
    )
    expected = [(10, date(2011, 2, 19), 2, 2, 1.0, 0), (28, FEBRUARY, 1, 0, 0.0, 8)]
    assert (
        to_sorted_tuples(labels.compare_horizons(sales_df, MARCH, horizons=(10, 28)))
        == expected
    )


def test_top_products_are_ranked_by_buyers_then_revenue_then_code(spark):
    purchases = [
        (1, "wide", "1"),
        (2, "wide", "1"),
        (1, "dear", "9"),
        (1, "b", "2"),
        (1, "b", "3"),
        (2, "B", "5"),
    ]
    sales_df = create_sales_df(
        spark,
        *[
            line(customer_id, stock_code=code, price=price)
            for customer_id, code, price in purchases
        ],
        line(1, stock_code=None, price="99"),
        line(2, "2011-02-01", stock_code="b"),
    )
    top_df = sales_reports.get_top_products_by_persona(
        sales_df, columns(spark, customer_id=[1, 2], persona=["p", "p"]), FEBRUARY, 3
    )
    assert to_sorted_tuples(top_df, "position", "stock_code", "buyers", "revenue") == [
        (1, "wide", 2, 2),
        (2, "dear", 1, 9),
        (3, "B", 1, 5),
    ]


def test_revenue_uses_acquisition_country_with_ties_broken_by_name_nulls_last(spark):
    lines = [
        *[
            line(1, "2011-01-05", country=country)
            for country in ("Spain", None, "France")
        ],
        line(1, "2011-02-05", "2", price="10", country="Austria"),
        line(2, "2011-01-01", "C3", country=None),
        line(2, "2011-01-09", "4", price="5", country="France"),
    ]
    report_df = sales_reports.compute_revenue_by_acquisition_country(
        create_sales_df(spark, *lines), dim_customer(create_df(spark, lines))
    )
    assert to_sorted_tuples(report_df) == [
        (JANUARY, None, 1, 1, 5),
        (JANUARY, "France", 1, 1, 3),
        (FEBRUARY, "France", 1, 1, 10),
    ]


def test_cohort_revenue_and_retention_are_normalized_by_cohort_size(spark):
    sales_df = create_sales_df(
        spark,
        line(1, "2011-01-31", price="6"),
        line(2, "2011-01-01", price="4"),
        line(1, "2011-03-01"),
    )
    assert to_sorted_tuples(cohorts.cohort_revenue(sales_df)) == [
        (JANUARY, 0, 2, 10, 5.0),
        (JANUARY, 2, 2, 1, 5.5),
    ]
    assert to_sorted_tuples(
        cohorts.compute_cohort_retention(cohorts.cohort_counts(sales_df)),
        "cohort_index",
        "retention",
    ) == [(0, 1), (2, 0.5)]
    assert to_sorted_tuples(
        cohorts.cohort_index(sales_df), "customer_id", "cohort_index"
    ) == [(1, 0), (1, 2), (2, 0)]


def test_persona_migration_breaks_frequency_ties_by_higher_customer_id(spark):
    sales_df = create_sales_df(spark, line(1, "2011-01-05"), line(2, "2011-02-05"))
    expected = [
        ("New Customers", "Hibernating / Lost", 1, 1.0),
        ("Not Yet Acquired", "Champions", 1, 1.0),
    ]
    assert (
        to_sorted_tuples(segments.compute_persona_migration(sales_df, FEBRUARY, MARCH))
        == expected
    )


def test_clv_reports(predictions):
    assert list(map(tuple, value.executive_summary(predictions).collect())) == [
        ("At Risk", 2, 150.0, 750.0, 375.0, 75.0),
        ("Champions", 2, 3.5, 250.0, 250.0, 25.0),
        ("About to Sleep", 1, 90.0, 0.0, None, 0.0),
    ]
    assert value.clv_by_persona(predictions).collect() == [
        ("At Risk", 375),
        ("Champions", 250),
        ("About to Sleep", None),
    ]
    assert to_sorted_tuples(value.at_risk_customers(predictions), "customer_id") == [
        (1,),
        (2,),
    ]
    assert to_sorted_tuples(value.compute_decile_gains(predictions)) == [
        (1, 1, 600, 0, 0),
        (4, 1, 250, 300, 0.75),
        (7, 1, 150, 100, 1),
    ]


def test_clv_share_is_null_when_total_is_zero(spark):
    customers_df = columns(
        spark, persona=["a", "b"], recency=[1, 2], predicted_clv=[5.0, -5.0]
    )
    assert to_sorted_tuples(
        value.executive_summary(customers_df), "total_clv", "clv_share_pct"
    ) == [(-5.0, None), (5.0, None)]


def test_campaign_outcomes_compare_only_scored_customers(predictions):
    assert to_sorted_tuples(marketing.summarize_campaign_outcomes(predictions)) == [
        ("High-Value Win-Back", 1, 1.0, 1, 600.0, 0.0),
        ("Standard Retention Push", 1, 0.0, 1, 150.0, 100.0),
        ("Suppress / Low-Cost Ads", 1, 1.0, 0, 0.0, 0.0),
        ("VIP Loyalty Program", 2, 0.0, 1, 250.0, 300.0),
    ]


def test_counts_and_rates(predictions):
    assert to_sorted_tuples(labels.churn_rate(predictions)) == [(5, 0.4)]
    assert to_sorted_tuples(
        labels.churn_by_persona(predictions), "customers", "churned"
    ) == [(1, 1), (2, 0), (2, 1)]
    assert to_sorted_tuples(segments.persona_distribution(predictions), "pct") == [
        (20.0,),
        (40.0,),
        (40.0,),
    ]
    assert to_sorted_tuples(sampling.summarize_split(predictions)) == [
        ("test", 1, 1.0),
        ("train", 4, 0.25),
    ]
    assert to_sorted_tuples(compute_histogram(predictions, ["monetary"], bins=2)) == [
        ("monetary", 0, 10, 30, 2),
        ("monetary", 1, 30, 50, 3),
    ]


def test_out_of_range_scores_fall_into_outer_calibration_bins(spark):
    scored_df = columns(
        spark,
        model=["m"] * 5,
        score=[-0.5, 0.0, 0.5, 1.0, 1.5],
        is_churned=[0, 1, 0, 1, 1],
    )
    assert to_sorted_tuples(metrics.compute_calibration_curve(scored_df, "score")) == [
        ("m", 0, 2, -0.25, 0.5),
        ("m", 5, 1, 0.5, 0),
        ("m", 9, 2, 1.25, 1),
    ]


def test_batches_are_unioned_by_name_and_keep_duplicates(spark):
    combined_df = union_batches(
        columns(spark, a=[1, 1], b=["x", "x"]), columns(spark, c=[True], a=[2])
    )
    assert to_sorted_tuples(combined_df) == [
        (1, "x", None),
        (1, "x", None),
        (2, None, True),
    ]
