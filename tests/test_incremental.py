"""Tests that incremental merges match a full rebuild regardless of order, batching, replays and crashes."""

from datetime import date

import pytest

from tests.comparing import STATEMENTS, assert_same_rows, run_duckdb_query
from tests.samples import columns, feed_line, create_df, line, to_sorted_tuples
from tillroll.incremental.cohorts import CohortCounts
from tillroll.incremental.rfm import RfmTable
from tillroll.incremental.star_schema import (
    CustomerDimension,
    FactTable,
    ProductDimension,
)
from tillroll.incremental.winback import WinbackList
from tillroll.sources.commits import KeyedTable
from tillroll.sources.tables import IncompleteTableError, read_input


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def crash(*_):
    raise SimulatedCrash


@pytest.mark.parametrize(
    ("table_type", "query"),
    [
        (CustomerDimension, "dim_customer_upsert"),
        (ProductDimension, "dim_product_upsert"),
        (RfmTable, "rfm_refresh"),
    ],
)
def test_overlapping_out_of_order_batches_match_full_rebuild(
    spark, awkward_dir, tmp_path, table_type, query
):
    feed_df = read_input(spark, awkward_dir, "transaction_feed")
    table_type(spark, str(tmp_path)).load(
        read_input(spark, awkward_dir, "raw_transactions")
    )
    for batch_filter in ("batch_no = 5 OR line_id % 2 = 0", "batch_no < 5"):
        table_type(spark, str(tmp_path)).merge(feed_df.filter(batch_filter))
    assert_same_rows(
        table_type(spark, str(tmp_path)).read(),
        run_duckdb_query(STATEMENTS[query], awkward_dir),
    )


def test_fact_table_deduplicates_by_line_id_only(spark, tmp_path):
    table = FactTable(spark, str(tmp_path))
    for _ in range(2):
        table.load(create_df(spark, [line(), line()]))
    for line_ids in ([5, 5, 9], [], [1, 9, 12]):
        table.merge(
            create_df(
                spark, [feed_line(line_id) for line_id in line_ids], "transaction_feed"
            )
        )
    assert [line_id for (line_id,) in to_sorted_tuples(table.read(), "line_id")] == [
        None,
        None,
        1,
        5,
        9,
        12,
    ]


@pytest.mark.parametrize(
    "table_type", [FactTable, CustomerDimension, ProductDimension, RfmTable]
)
def test_merge_before_initial_load_raises(spark, tmp_path, table_type):
    with pytest.raises(IncompleteTableError, match="initial load"):
        table_type(spark, str(tmp_path)).merge(
            create_df(spark, [feed_line(1)], "transaction_feed")
        )


def test_prices_recorded_before_crash_are_applied_exactly_once(
    spark, tmp_path, monkeypatch
):
    table = ProductDimension(spark, str(tmp_path))
    table.load(create_df(spark, [line(price="1")]))
    first_line = feed_line(1, price="2")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(KeyedTable, "upsert", crash)
        table.merge(create_df(spark, [first_line], "transaction_feed"))
    assert to_sorted_tuples(table.read()) == [("A", "MUG", 1.0, 1)]

    table.merge(
        create_df(spark, [first_line, feed_line(2, price="6")], "transaction_feed")
    )
    assert to_sorted_tuples(table.read()) == [("A", "MUG", 3.0, 3)]


def test_replayed_batch_completes_interrupted_rfm_refresh(spark, tmp_path, monkeypatch):
    table = RfmTable(spark, str(tmp_path), holdout_days=10)
    table.load(
        create_df(spark, [line(1, "2011-01-01", "1"), line(1, "2011-01-21", "2")])
    )
    cancellation_df = create_df(
        spark, [feed_line(1, when="2011-02-10", invoice="C2")], "transaction_feed"
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(KeyedTable, "upsert", crash)
        table.merge(cancellation_df)
    assert to_sorted_tuples(table.read()) == [(1, 10, 1, 1.0, "unchanged")]

    table.merge(cancellation_df)
    assert to_sorted_tuples(table.read()) == [(1, 10, 2, 2.0, "updated")]


def test_rfm_refresh_writes_only_customers_with_new_sales_in_feature_window(
    spark, tmp_path
):
    table = RfmTable(spark, str(tmp_path), holdout_days=10)
    initial_lines = [line(customer_id, "2011-01-01") for customer_id in range(1, 5)]
    table.load(
        create_df(
            spark,
            [
                *initial_lines,
                line(2, "2011-01-15", "2", price="0.004"),
                line(4, "2011-01-21", "2"),
            ],
        )
    )
    new_lines = [
        feed_line(1, when="2011-01-02", price="0.005"),
        feed_line(2, customer_id=5, when="2011-01-30"),
    ]
    table.merge(create_df(spark, new_lines, "transaction_feed"))
    assert to_sorted_tuples(table.read()) == [
        (1, 18, 1, 1.01, "updated"),
        (2, 5, 2, 1.0, "updated"),
        (3, 19, 1, 1.0, "recency_only"),
        (4, 19, 1, 1.0, "recency_only"),
    ]
    assert to_sorted_tuples(
        spark.read.parquet(str(max(tmp_path.glob("totals/changes/*")))), "customer_id"
    ) == [(1,), (2,)]


def test_late_arriving_sale_reassigns_customer_and_removes_empty_cohort(
    spark, tmp_path, monkeypatch
):
    counts = CohortCounts(spark, str(tmp_path))
    counts.merge(
        create_df(
            spark, [line(1, "2011-03-05"), line(1, "2011-04-05"), line(2, "2011-01-05")]
        )
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(KeyedTable, "upsert", crash)
        counts.merge(create_df(spark, [line(1, "2011-02-28")]))
    counts.merge(create_df(spark, [line(1, "2011-01-31"), line(1, "2011-03-06")]))
    january = date(2011, 1, 1)
    assert to_sorted_tuples(counts.read()) == [
        (january, 0, 2),
        (january, 1, 1),
        (january, 2, 1),
        (january, 3, 1),
    ]


def test_winback_list_syncs_with_latest_predictions(spark, tmp_path):
    def create_predictions_df(*clv_values):
        return columns(
            spark,
            customer_id=range(4),
            persona=["At Risk"] * 4,
            predicted_clv=clv_values,
        )

    winback_list = WinbackList(spark, str(tmp_path))
    winback_list.sync(create_predictions_df(400.0, 500.0, 300.0, 700.0))
    latest_df = create_predictions_df(None, 550.0, 301.0, 700.0)
    assert to_sorted_tuples(winback_list.sync(latest_df)) == [
        (0, "remove"),
        (1, "keep"),
        (2, "add"),
        (3, "keep"),
    ]
    assert to_sorted_tuples(winback_list.sync(latest_df)) == [
        (1, "keep"),
        (2, "keep"),
        (3, "keep"),
    ]
    assert to_sorted_tuples(winback_list.read()) == [(1, 550.0), (2, 301.0), (3, 700.0)]
