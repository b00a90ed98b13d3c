"""File and directory helpers that use the Hadoop FileSystem API to support any path Spark can read."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    fs, _ = _get_filesystem_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    create(spark, path, b"")


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def find(spark: SparkSession, base_dir: str, pattern: str) -> list[list[str]]:
    """Return paths matching the glob ``pattern``, each as a list of components relative to ``base_dir``."""
    escaped_dir = _GLOB_CHARACTERS.sub(r"\\\g<0>", base_dir)
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{escaped_dir}/{pattern}")
    depth = pattern.count("/") + 1
    return [
        status.getPath().toString().split("/")[-depth:]
        for status in fs.globStatus(hadoop_path) or ()
    ]


def walk(spark: SparkSession, base_dir: str) -> Iterator[tuple[str, int]]:
    """Recursively yield the URI and size of each file under ``base_dir``, including files Spark treats as hidden."""
    fs, hadoop_path = _get_filesystem_and_path(spark, base_dir)
    pending_dirs = [hadoop_path]
    while pending_dirs:
        for status in fs.listStatus(pending_dirs.pop()):
            if status.isDirectory():
                pending_dirs.append(status.getPath())
            else:
                yield status.getPath().toUri().toString(), status.getLen()


def make_temporary_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create the directory ``parent/name`` and register it for deletion when the application exits."""
    path = f"{parent.rstrip('/')}/{name}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete ``path`` immediately, but only if :func:`make_temporary_folder` created it in this application."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)
