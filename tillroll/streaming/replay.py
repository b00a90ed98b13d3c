"""Backfill a streaming job from a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.streaming.base import StreamJob, read_parquet_stream


def replay(
    job: StreamJob,
    source_df: DataFrame,
    columns: Sequence[str] = ("*",),
    num_batches: int = 2,
) -> DataFrame:
    """Replay every row of the Parquet-backed ``source_df`` through ``job`` and return the job's stored result.

    The rows are written unchanged to the job's ``inbox`` folder in ``num_batches`` batches. The job stops after each
    one and resumes from its checkpoint for the next; afterwards it can continue streaming from that folder.
    """
    inbox_path = f"{job.folder}/inbox"
    for batch_index in range(num_batches):
        batch_df = source_df.filter(
            F.col("_metadata.row_index") % num_batches == batch_index
        ).select(*columns)
        batch_df.write.mode("append").parquet(inbox_path)
        job.start(
            read_parquet_stream(job.spark, inbox_path, batch_df.schema)
        ).awaitTermination()
    return job.read()
