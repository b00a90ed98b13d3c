"""Exactly-once storage for a feed with at-least-once delivery."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import build_bloom_filter
from tillroll.sources.commits import AppendTable, KeyedTable
from tillroll.sources.tables import IncompleteTableError

INITIAL_LOAD_BATCH = 0


class FedTable(Protocol):
    """A table that is loaded once from historical data and then updated incrementally from feed batches."""

    def load(self, lines: DataFrame) -> None: ...

    def merge(self, batch: DataFrame) -> None: ...

    def read(self) -> DataFrame: ...


class LineLedger(AppendTable):
    """Append-only table deduplicated on ``line_id``. The first commit holds historical rows, which have no line id."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, f"line_id bigint, {schema}")

    def load(self, history: DataFrame) -> None:
        """Load the rows that predate the feed, including duplicates. Subsequent calls are no-ops."""
        self.append(
            history.withColumn("line_id", F.lit(None).cast("bigint")),
            INITIAL_LOAD_BATCH,
        )

    def merge(self, batch: DataFrame) -> None:
        """Append the lines whose ``line_id`` is not already stored."""
        self.append(
            self.unseen(batch).sortWithinPartitions("line_id"),
            max(self.next_commit(), INITIAL_LOAD_BATCH + 1),
        )

    def unseen(self, batch: DataFrame) -> DataFrame:
        """Deduplicate ``batch`` on ``line_id`` and return the rows that are not already stored.

        A range predicate prunes stored ids at scan time, and a Bloom filter reduces the rest before the anti join.
        """
        lines = batch.select(*self.columns).dropDuplicates(["line_id"])
        feed_commits = [
            commit for commit in self.commits() if commit != INITIAL_LOAD_BATCH
        ]
        if not feed_commits:
            return lines
        existing = (
            self.read(feed_commits)
            .filter(_build_id_range_predicate(batch))
            .transform(build_bloom_filter(batch, ["line_id"]))
        )
        return lines.join(existing, "line_id", "left_anti")


def require_initial_load(table: AppendTable | KeyedTable) -> None:
    """Raise if the initial load is missing, since merging without it would silently produce incorrect rows."""
    if INITIAL_LOAD_BATCH not in table.commits():
        raise IncompleteTableError(
            f"The table at {table.path} needs its initial load before any merge"
        )


def split_into_batches(feed: DataFrame) -> list[DataFrame]:
    """Split the feed into its weekly batches, oldest first."""
    batch_numbers = sorted(
        batch_no for (batch_no,) in feed.select("batch_no").distinct().collect()
    )
    return [feed.filter(F.col("batch_no") == batch_no) for batch_no in batch_numbers]


def _build_id_range_predicate(batch: DataFrame) -> str:
    """Build a SQL predicate covering the batch's ids, with one range per log2 bucket of distance from the max id."""
    distance_from_max = batch.agg(F.max("line_id").cast("double")).scalar() - F.col(
        "line_id"
    )
    buckets = batch.select(
        "line_id", F.floor(F.log2(distance_from_max + 1)).alias("band")
    ).groupBy("band")
    ranges = buckets.agg(F.min("line_id"), F.max("line_id")).collect()
    return (
        " OR ".join(f"line_id BETWEEN {low}L AND {high}L" for _, low, high in ranges)
        or "false"
    )
