"""Incremental Parquet tables stored as numbered commit directories.

A commit becomes visible once its success marker exists, and completed commits are immutable. Readers
therefore never see partial writes, and failed writes can be retried. A commit writes and shuffles only its
own rows; existing rows are scanned and filtered without a shuffle. Each table assumes one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators.joins import build_bloom_filter, null_safe_join
from tillroll.session import materialize
from tillroll.sources import files
from tillroll.sources.tables import SUCCESS_MARKER, write_table

DELETED_COLUMN = "_deleted"
_COMMIT_COLUMN = "_commit"


class AppendTable:
    """An append-only table, read as the union of its commits."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).fieldNames()

    def commits(self) -> list[int]:
        """Return the completed commit numbers in ascending order."""
        success_markers = files.find(
            self.spark, self.path, f"commit-*/{SUCCESS_MARKER}"
        )
        return sorted(
            int(commit_dir.removeprefix("commit-")) for commit_dir, _ in success_markers
        )

    def next_commit(self) -> int:
        return max(self.commits(), default=-1) + 1

    def append(self, df: DataFrame, commit: int | None = None) -> bool:
        """Append ``df`` as the given or next commit. Return False if that commit already exists."""
        if commit is None:
            commit = self.next_commit()
        elif files.exists(self.spark, f"{self._folder(commit)}/{SUCCESS_MARKER}"):
            return False
        write_table(df.select(*self.columns), self._folder(commit))
        return True

    def read(self, commits: Iterable[int] | None = None) -> DataFrame:
        """Read the given commits, defaulting to all commits completed at call time."""
        commit_dirs = [
            self._folder(commit)
            for commit in (self.commits() if commits is None else commits)
        ]
        df = self.spark.read.schema(self.schema).parquet(*commit_dirs)
        return df if commit_dirs else df.limit(0)

    def _folder(self, commit: int) -> str:
        return f"{self.path}/commit-{commit:010d}"


class KeyedTable:
    """A merge-on-read table with one row per key, where later commits replace or delete earlier rows.

    A full snapshot is written every ``snapshot_every`` commits, so a read merges one large snapshot
    with a limited number of small changes. Key comparisons are null-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        snapshot_every: int = 20,
    ):
        self.path = path
        self.key = list(key)
        self.snapshot_every = snapshot_every
        self._changes = AppendTable(
            spark,
            f"{path}/changes",
            f"{schema}, {DELETED_COLUMN} boolean, {_COMMIT_COLUMN} bigint",
        )
        self._snapshots = AppendTable(spark, f"{path}/snapshots", schema)
        self.columns = self._snapshots.columns

    def commits(self) -> list[int]:
        return self._changes.commits()

    def upsert(self, df: DataFrame, commit: int | None = None) -> bool:
        """Upsert ``df``, which must have at most one row per key. Rows where ``_deleted`` is true delete their key.

        Return False without modifying the table if the commit already exists.
        """
        commit = self._changes.next_commit() if commit is None else commit
        is_deleted = (
            F.col(DELETED_COLUMN) if DELETED_COLUMN in df.columns else F.lit(False)
        )
        changes_df = df.withColumns(
            {DELETED_COLUMN: is_deleted, _COMMIT_COLUMN: F.lit(commit).cast("bigint")}
        )
        written = self._changes.append(changes_df, commit)
        if (
            written
            and commit
            >= max(self._snapshots.commits(), default=0) + self.snapshot_every
        ):
            self._snapshots.append(self.read(), commit)
        return written

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current table state. Later commits do not affect the returned DataFrame.

        ``key_filter`` optionally filters rows by key and is applied immediately after each scan.
        """
        commits = self.commits()
        snapshots = self._snapshots.commits()
        if snapshots:
            base_df = self._snapshots.read(snapshots[-1:])
            newer_commits = [commit for commit in commits if commit > snapshots[-1]]
        else:
            base_df = self._alive(self._changes.read(commits[:1]))
            newer_commits = commits[1:]
        base_df = key_filter(base_df)
        if not newer_commits:
            return base_df
        changes_df = key_filter(self._changes.read(newer_commits))
        unchanged_df = null_safe_join(
            base_df, changes_df.select(*self.key), self.key, "left_anti"
        )
        if len(newer_commits) > 1:
            latest_change = F.max_by(F.struct(*changes_df.columns), _COMMIT_COLUMN)
            changes_df = (
                changes_df.groupBy(*self.key)
                .agg(latest_change.alias("newest"))
                .select("newest.*")
            )
        return unchanged_df.unionByName(self._alive(changes_df))

    def compare(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the table, returning the key plus ``incoming`` and ``stored`` structs (null if absent)."""
        if how == "left":
            df = materialize(df)
            stored_df = self.read(build_bloom_filter(df, self.key))
        else:
            stored_df = self.read()
        return null_safe_join(
            self._packed(df, "incoming"),
            self._packed(stored_df, "stored"),
            self.key,
            how,
        )

    def _packed(self, df: DataFrame, struct_name: str) -> DataFrame:
        value_columns = [column for column in df.columns if column not in self.key]
        return df.select(*self.key, F.struct(*value_columns).alias(struct_name))

    def _alive(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.filter(f"NOT {DELETED_COLUMN}").select(*self.columns)
