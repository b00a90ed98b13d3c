"""Test that streams process records exactly once across restarts and crashes between batches."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests import samples
from tests.samples import columns, feed_line, create_df, line, score, to_sorted_tuples
from tillroll.schemas import INPUT_SCHEMAS
from tillroll.sources.commits import AppendTable
from tillroll.streaming import jobs
from tillroll.streaming.base import STATE_STORE_SETTINGS, read_parquet_stream


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Append rows to the source and run the job. With ``crash``, fail right after its next write, then restart."""
    source_dir = str(tmp_path / "inbox")
    original_append = AppendTable.append

    def append_then_crash(*args):
        original_append(*args)
        raise RuntimeError("made-up crash")

    def run(job, table, rows, crash=False):
        create_df(spark, rows, table).write.mode("append").parquet(source_dir)
        source = read_parquet_stream(spark, source_dir, INPUT_SCHEMAS[table])
        if crash:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up crash"
            ):
                patch.setattr(AppendTable, "append", append_then_crash)
                job.start(source).awaitTermination()
        job.start(source).awaitTermination()

    return run


def test_invoice_spanning_batches_counts_as_one_order_and_spend_is_rounded_once(
    spark, tmp_path, deliver
):
    job = jobs.CustomerTotalsStream(spark, str(tmp_path / "job"))
    deliver(
        job,
        "raw_transactions",
        [line(1, "2011-06-01", "7", price="0.004"), line(2, "2011-06-01", None)],
    )
    deliver(
        job,
        "raw_transactions",
        [line(1, "2009-01-01", "8", price="0.004"), line(3, None)],
        crash=True,
    )
    deliver(
        job,
        "raw_transactions",
        [
            line(1, "2011-05-01", "7", price="0.004"),
            line(1, "2010-01-01", "8", price="1"),
        ],
    )
    assert to_sorted_tuples(job.read()) == [
        (1, datetime(2009, 1, 1), datetime(2011, 6, 1), 2, 1.01),
        (2, datetime(2011, 6, 1), datetime(2011, 6, 1), 0, 1.0),
    ]
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_SETTINGS)


def test_fact_stream_deduplicates_arbitrarily_late_redeliveries(
    spark, tmp_path, deliver
):
    job = jobs.FactStream(spark, str(tmp_path / "job"))
    old_line = feed_line(1, sent="2001-01-01", when=None)
    deliver(job, "transaction_feed", [old_line, feed_line(2, sent="2030-01-01")])
    deliver(
        job,
        "transaction_feed",
        [old_line, feed_line(3, sent="2001-01-01"), feed_line(4, price="0")],
    )
    assert to_sorted_tuples(job.read(), "line_id") == [(1,), (2,), (3,)]


def test_quality_audit_counts_all_deliveries_and_distinct_lines(
    spark, tmp_path, deliver
):
    job = jobs.QualityAuditStream(spark, str(tmp_path / "job"))
    guest_line = feed_line(1, customer_id=None, invoice="c1")
    deliver(job, "transaction_feed", [guest_line, guest_line, feed_line(2)], crash=True)
    deliver(job, "transaction_feed", [guest_line, feed_line(3)])
    assert to_sorted_tuples(job.read()) == [(date(2012, 1, 2), 5, 3, 1, 1, 2)]


def test_customer_is_reassigned_to_earlier_cohort_exactly_once_despite_crash(
    spark, tmp_path, deliver
):
    job = jobs.CohortStream(spark, str(tmp_path / "job"))
    deliver(
        job, "raw_transactions", [line(1, "2011-03-01"), line(1, "2010-01-01", "C1")]
    )
    deliver(job, "raw_transactions", [line(1, "2011-01-31")], crash=True)
    assert to_sorted_tuples(job.read()) == [
        (date(2011, 1, 1), 0, 1),
        (date(2011, 1, 1), 2, 1),
    ]
    deliver(job, "raw_transactions", [line(1, "2011-01-02")])
    deliver(job, "raw_transactions", [line(1, "2010-12-31"), line(2, "2011-01-02")])
    december = date(2010, 12, 1)
    assert to_sorted_tuples(job.read()) == [
        (december, 0, 1),
        (december, 1, 1),
        (december, 3, 1),
        (date(2011, 1, 1), 0, 1),
    ]


def test_stale_score_does_not_overwrite_newer_score(spark, tmp_path, deliver):
    job = jobs.CampaignStream(
        spark,
        str(tmp_path / "job"),
        columns(spark, customer_id=[1, 2], persona=["At Risk"] * 2),
    )
    deliver(
        job,
        "model_scores",
        [score(1, 1, 0.5, 2000.0), score(2, 2, 0.5, 2000.0), score(3, 99, 0.5)],
    )
    deliver(
        job,
        "model_scores",
        [score(4, 1, 0.9, when="2011-07-01"), score(5, 2, None)],
        crash=True,
    )
    assert to_sorted_tuples(job.read()) == [
        (1, "At Risk", 1, 1000.0, "High-Value Win-Back", True),
        (2, "At Risk", 5, None, "Standard Retention Push", False),
    ]


def test_workbooks_are_loaded_or_quarantined_exactly_once(spark, tmp_path, deliver):
    job = jobs.WorkbookStream(spark, str(tmp_path / "job"))
    valid_workbook = samples.build_workbook(
        [[1001, "85A", "MUG", 2, 40544.5, 2.55, 17, "Home"]]
    )
    # The second file is intentionally truncated.
    deliver(
        job,
        "workbooks",
        samples.uploads(valid_workbook, valid_workbook[:100]),
        crash=True,
    )
    deliver(job, "workbooks", samples.uploads(valid_workbook, first_id=3))
    assert to_sorted_tuples(job.read(), "workbook_id", "invoice") == [
        (1, "1001"),
        (3, "1001"),
    ]
    assert to_sorted_tuples(job.rejected(), "workbook_id", "status") == [
        (2, "unreadable")
    ]
