"""Document keys and helpers for passing input columns through the operators.

``doc_id`` may be null or non-unique, so a document is identified by its id and text together. Rows that match on
both are duplicates. Documents are ordered by id with nulls last, and then by a hash of the text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY = ["doc_order", "doc_version"]

_NULLS_LAST_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` columns, which are never null and sort in document order."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(_NULLS_LAST_SENTINEL)).alias(DOC_KEY[0]),
        F.xxhash64(doc_id, "text").alias(DOC_KEY[1]),
    ]


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Add the ``DOC_KEY`` columns and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*key_columns(), F.struct("*").alias("row"))


def unwrap_rows(
    wrapped_df: DataFrame, result_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_columns``, replacing any input columns of the same name."""
    row = F.col("row")
    for name, column in (result_columns or {}).items():
        row = row.withField(name, column)
    return wrapped_df.select(row.alias("row")).select("row.*")


def sample_documents(
    docs: DataFrame, ids: DataFrame, limit: int, seed: int
) -> DataFrame:
    """Sample up to ``limit`` documents listed in ``ids``, returning their ``text`` with the columns of ``ids``.

    The ids with the smallest hashes are selected, so the sample does not depend on partitioning. Only those
    ``limit`` ids are broadcast, and only their texts are shuffled. If several texts share an id, only one is kept.
    """
    sampled_ids = (
        ids.filter(F.col("doc_id").isNotNull())
        .orderBy(F.xxhash64("doc_id", F.lit(seed)))
        .limit(limit)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_ids), "doc_id"
    )
    return texts.groupBy(*ids.columns).agg(F.max("text").alias("text"))
