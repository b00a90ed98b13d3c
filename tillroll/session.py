"""SparkSession helpers for default configuration, shared scratch storage and concurrent actions."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_PACKAGE_ARCHIVE = "tillroll-sources.zip"
_PACKAGE_UPLOAD_LOCK = threading.Lock()

T = TypeVar("T")


def build_session(app_name: str = "tillroll") -> SparkSession:
    """Build the SparkSession for the CLI. Master, memory and scratch directory come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, making it the checkpoint directory if none is set.

    Uses ``spark.checkpoint.dir`` or the existing checkpoint directory. Only a local session may omit both,
    in which case a temporary directory is created and then deleted when the application exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = files.make_temporary_folder(
            spark, tempfile.gettempdir(), f"tillroll-{uuid.uuid4().hex}"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return files.make_temporary_folder(
        spark, shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to shared storage so it is cheap to reuse and survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_parquet(
    frame: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Materialize ``frame`` as Parquet, which is far more compact than :func:`materialize` for wide invoice lines."""
    path = f"{output_dir or scratch_folder(frame.sparkSession, 'table')}/rows"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once, so their Python workers can import it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _PACKAGE_UPLOAD_LOCK:
        # If the package is not a directory, it came from a spark-submit archive that the executors already have.
        if not package_dir.is_dir() or any(
            name.endswith(_PACKAGE_ARCHIVE) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        path = f"{scratch_folder(spark, 'package')}/{_PACKAGE_ARCHIVE}"
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        files.create(spark, path, buffer.getvalue())
        sc.addPyFile(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def unless_set(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
