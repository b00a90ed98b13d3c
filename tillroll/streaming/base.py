"""Shared components for streaming jobs: the file source, checkpointing, state store settings and the upsert sink."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillroll.session import unless_set
from tillroll.sources import files
from tillroll.sources.commits import KeyedTable

# Lines may be duplicated or arrive years late, so no watermark could evict state without data loss.
# State is therefore kept on disk in RocksDB, checkpoints upload only changes, and row count tracking is disabled.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local disk, Spark's default checkpoint file manager spawns several processes per file rename
# unless Hadoop's native library is installed. Hadoop also already checksums every local file.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

MAX_BYTES_PER_BATCH = 128 << 30

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, processing any backlog in size-limited micro-batches."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes_per_batch)
        .parquet(folder)
    )


def deduplicate_stream(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep the first row per key across all micro-batches. Rows that match on ``key_columns`` must be identical.

    On a stream, ``dropDuplicates`` shuffles every row by key. Deduplicating within each
    Arrow batch first avoids most state lookups and prevents skew from heavily duplicated rows.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(
        list(key_columns)
    )


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        """Transform ``source_df`` and return a stream writer for the job's sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(
        self,
        source_df: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start from the checkpoint. Triggers a micro-batch every ``interval``, or by default runs until caught up.

        ``state_partitions`` is fixed on the first run for the lifetime of the checkpoint, so choose it for the
        expected state size. It defaults to the session's number of shuffle partitions.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.writer(source_df)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with unless_set(
            self.spark, self._default_settings()
        ), _override_state_partitions(self.spark, state_partitions):
            return writer.start()

    def _default_settings(self) -> dict[str, str]:
        if not files.is_local(self.spark, self.folder):
            return STATE_STORE_SETTINGS
        # The core count is only fixed on a single machine, where it is a better partition count than Spark's default.
        return (
            STATE_STORE_SETTINGS
            | LOCAL_DISK_SETTINGS
            | {_SHUFFLE_PARTITIONS_KEY: str(self.spark.sparkContext.defaultParallelism)}
        )


class UpsertJob(StreamJob):
    """A streaming aggregation whose changed rows are upserted into a keyed table."""

    schema: str
    key: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/table", self.schema, self.key)

    @abstractmethod
    def updates(self, source_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    def rows_to_upsert(self, updates_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for a micro-batch, one per key. Defaults to ``updates_df`` unchanged."""
        return updates_df

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        return (
            self.updates(source_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._upsert)
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        if not self.table.upsert(self.rows_to_upsert(updates_df), commit=batch_id):
            # The batch was already committed before a crash. It must still run, or Spark would not save its state.
            updates_df.write.format("noop").mode("append").save()


@contextmanager
def _override_state_partitions(
    spark: SparkSession, count: int | None
) -> Iterator[None]:
    """Temporarily override shuffle partitions, which set a stream's state partition count on its first run."""
    previous_count = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, count or previous_count)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, previous_count)
