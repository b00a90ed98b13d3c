"""Checkpoint intermediate results as Parquet on shared storage, so that losing an executor reruns only one step."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import (
    scratch_folder,
    materialize_as_parquet,
    ship_package,
    unless_set,
)
from tillroll.sources import files

_STEP_SPARK_CONF = {
    # Once a step's result is materialized, its shuffle files are no longer needed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Spark's default batch of 10,000 rows is far too large for whole documents.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_INTERMEDIATE_DIRS: ContextVar[list[str]] = ContextVar("interim_folders")


def step_context(spark: SparkSession) -> AbstractContextManager[None]:
    """Run the enclosed writes with small Arrow batches, and clean up their shuffle files when they finish."""
    ship_package(spark)
    return unless_set(spark, _STEP_SPARK_CONF)


def stored(df: DataFrame) -> DataFrame:
    """Compute ``frame`` once into the folder named by ``spark.checkpoint.dir`` and read it back."""
    path = scratch_folder(df.sparkSession, "table")
    _INTERMEDIATE_DIRS.get([]).append(path)
    with step_context(df.sparkSession):
        return materialize_as_parquet(df, path)


def materialize_with_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df``, then delete the intermediate tables it wrote with :func:`stored`."""
    intermediate_dirs: list[str] = []
    context_token = _INTERMEDIATE_DIRS.set(intermediate_dirs)
    try:
        df = build_df()
    finally:
        _INTERMEDIATE_DIRS.reset(context_token)
    result_df = stored(df)
    for path in intermediate_dirs:
        files.remove_temporary_folder(df.sparkSession, path)
    return result_df
