"""Readers and writers for Parquet tables that are fully overwritten on each write."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.schemas import INPUT_SCHEMAS
from tillroll.sources import files

SUCCESS_MARKER = "_SUCCESS"
MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class IncompleteTableError(RuntimeError):
    """Raised when a table is missing or its last write did not complete."""


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the table at ``path``, removing any existing partitions absent from ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option(MARK_SUCCESS_KEY, "true")
        .parquet(path, partitionBy=list(partition_by) or None)
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the last write to ``path`` completed, based on its success marker."""
    return files.exists(spark, f"{path}/{SUCCESS_MARKER}")


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table, raising :class:`IncompleteTableError` if it is missing or partially written."""
    if not is_complete(spark, path):
        raise IncompleteTableError(
            f"No finished table at {path}; run the job that writes it"
        )
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
