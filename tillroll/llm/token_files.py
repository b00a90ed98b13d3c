"""Sharded token id storage with Re-Pair grammar compression and random access.

The files are Parquet with one row per shard, so they are written through Spark's commit protocol to any
storage that Spark supports. A row holds the shard's grammar (see :meth:`Grammar.to_bytes`), the ids and
lengths of its documents, and its position: ``part`` is the partition id, in document order, and
``part_start`` is the shard's token offset within that partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import sizes_to_offsets, from_matrix, to_lists
from tillroll.llm.documents import DOC_KEY, key_columns, text_or_empty
from tillroll.llm.grammar import MIN_USES, Grammar, compress
from tillroll.llm.steps import step_context
from tillroll.llm.tokenizing import END_ID, encoder, resolve_vocabulary_path
from tillroll.session import ship_package

SHARD_TOKENS = 1 << 18

SHARD_SCHEMA = (
    "part long, part_start long, n_tokens long, first_doc_id long, last_doc_id long, "
    "doc_ids array<long>, doc_tokens array<long>, grammar binary"
)
# Shards are large rows. Small row groups limit reader memory and let a lookup skip most of a file.
_WRITE_OPTIONS = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1}

PerDocumentFn = Callable[[np.ndarray, np.ndarray], pa.Array]


def write_token_files(
    docs: DataFrame,
    path: str,
    *,
    vocabulary: str | None = None,
    end_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
    min_uses: int = MIN_USES,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the ids in ``doc_id`` order to the new directory ``path``.

    A shard is flushed after the document that brings it to ``shard_tokens``, so documents are never split.
    A null or empty text produces only the end id. Every row is written: duplicates are adjacent, and null ids
    sort last. Other columns are ignored, and empty input produces files with no shards.
    """
    sorted_df = (
        docs.select(
            *key_columns(), F.col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        .orderBy(*DOC_KEY)
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
    )
    encode_partition = partial(
        _encode_shards,
        vocabulary=resolve_vocabulary_path(vocabulary),
        end_id=end_id,
        shard_tokens=shard_tokens,
        min_uses=min_uses,
    )
    with step_context(docs.sparkSession):
        sorted_df.mapInArrow(encode_partition, SHARD_SCHEMA).write.options(
            **_WRITE_OPTIONS
        ).parquet(path)


class TokenFiles:
    """Reader for the output of :func:`write_token_files`. The constructor collects one token count per partition."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        ship_package(spark)
        shards_df = spark.read.schema(SHARD_SCHEMA).parquet(path)
        totals = (
            shards_df.groupBy("part")
            .agg(F.sum("n_tokens").alias("tokens"))
            .toArrow()
            .sort_by("part")
        )
        partition_offsets = pa.table(
            {
                "part": totals["part"],
                "before": sizes_to_offsets(totals["tokens"].to_numpy())[:-1],
            }
        )
        with_offsets_df = shards_df.join(
            F.broadcast(spark.createDataFrame(partition_offsets)), "part"
        )
        self.shards = with_offsets_df.withColumn(
            "start", F.col("before") + F.col("part_start")
        ).drop("before")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for each document."""
        return self.summaries(
            "ids array<int>",
            lambda ids, offsets: to_lists(ids.astype(np.int32), offsets),
        )

    def summaries(self, column_ddl: str, summary_fn: PerDocumentFn) -> DataFrame:
        """Like :meth:`documents`, but replace ``ids`` with the column defined by ``column_ddl`` (a name and a type).

        ``summary_fn`` takes a shard's decoded token ids and document offsets, and returns one value per document.
        """

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in _iter_rows(batches):
                offsets = sizes_to_offsets(shard["doc_tokens"])
                values = summary_fn(
                    Grammar.from_bytes(shard["grammar"]).expand(), offsets
                )
                columns = [
                    pa.array(shard["doc_ids"], pa.int64()),
                    shard["start"] + offsets[:-1],
                    np.diff(offsets),
                    values,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "n_tokens", column_ddl.split()[0]]
                )

        shards_df = self.shards.select("start", "doc_ids", "doc_tokens", "grammar")
        return shards_df.mapInArrow(
            decode, f"doc_id long, start long, n_tokens long, {column_ddl}"
        )

    def document(self, doc_id: int) -> DataFrame:
        """Return ``start`` and ``ids`` for each document with this id, without decoding the rest of its shard."""

        def get_ranges(shard: dict) -> list[tuple[int, int]]:
            offsets = sizes_to_offsets(shard["doc_tokens"])
            return [
                (offsets[i], offsets[i + 1])
                for i, candidate_id in enumerate(shard["doc_ids"])
                if candidate_id == doc_id
            ]

        return _extract_token_ranges(
            self.shards.filter(
                F.lit(doc_id).between(F.col("first_doc_id"), F.col("last_doc_id"))
            ),
            get_ranges,
        )

    def window(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in ``[start, stop)``, as one row of ``start`` and ``ids`` per overlapping shard."""
        overlapping_df = self.shards.filter(
            (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
        )
        return _extract_token_ranges(
            overlapping_df,
            lambda shard: [(max(start - shard["start"], 0), stop - shard["start"])],
        )


def _encode_shards(
    batches: Iterator[pa.RecordBatch],
    vocabulary: str,
    end_id: int,
    shard_tokens: int,
    min_uses: int,
) -> Iterator[pa.RecordBatch]:
    partition_id = 0
    shard_offset = 0
    buffered_tokens = 0
    documents = []
    for batch in batches:
        partition_id = batch["part"][0].as_py()
        token_ids, offsets = encoder(vocabulary).encode(batch["text"], end_id)
        for doc_id, doc_tokens in zip(
            batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1]), strict=True
        ):
            documents.append((doc_id, doc_tokens))
            buffered_tokens += len(doc_tokens)
            if buffered_tokens >= shard_tokens:
                yield _build_shard_row(partition_id, shard_offset, documents, min_uses)
                shard_offset = shard_offset + buffered_tokens
                buffered_tokens = 0
                documents = []
    if documents:
        yield _build_shard_row(partition_id, shard_offset, documents, min_uses)


def _build_shard_row(
    partition_id: int, shard_offset: int, documents: list[tuple], min_uses: int
) -> pa.RecordBatch:
    doc_ids, doc_tokens = zip(*documents, strict=True)
    token_ids = np.concatenate(doc_tokens)
    non_null_doc_ids = [doc_id for doc_id in doc_ids if doc_id is not None] or [None]
    return pa.record_batch(
        {
            "part": [partition_id],
            "part_start": [shard_offset],
            "n_tokens": [len(token_ids)],
            "first_doc_id": pa.array(non_null_doc_ids[:1], pa.int64()),
            "last_doc_id": pa.array(non_null_doc_ids[-1:], pa.int64()),
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "doc_tokens": [list(map(len, doc_tokens))],
            "grammar": [compress(token_ids, min_uses).to_bytes()],
        }
    )


def _extract_token_ranges(
    shards_df: DataFrame, get_ranges: Callable[[dict], list[tuple[int, int]]]
) -> DataFrame:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            grammar = Grammar.from_bytes(shard["grammar"])
            for start, stop in get_ranges(shard):
                token_ids = grammar.expand(start, stop).astype(np.int32)
                yield pa.record_batch(
                    {
                        "start": [shard["start"] + start],
                        "ids": from_matrix(token_ids[None]),
                    }
                )

    return shards_df.mapInArrow(decode, "start long, ids array<int>")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
