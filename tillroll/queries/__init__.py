"""Predefined queries over a directory of input tables.

Each takes ``(spark, data_dir)``, reads whole ``<table>.parquet`` inputs and returns a DataFrame. Queries
that run a job use a scratch directory on shared storage. Where a result can be expressed in SQL, a ``*_SQL``
constant in DuckDB's dialect follows the query, and the tests check that both return the same result.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "loading",
    "star_schema",
    "cohorts",
    "rfm",
    "segments",
    "labels",
    "diagnostics",
    "preparation",
    "models",
    "evaluation",
    "campaigns",
    "offers",
    "incremental",
    "streams",
    "runs",
)


def get_query_catalog() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
