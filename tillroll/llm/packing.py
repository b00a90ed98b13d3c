"""Pack documents into fixed-size training sequences using bulk-synchronous best-fit bin packing.

Each pass range-sorts the pending chunks together with the gaps (free space in sequences), largest first. Treating a gap
as an opening bracket and a chunk as a closing one, bracket matching pairs each chunk with the smallest gap that fits
and that no larger chunk has taken. Bracket depth is a prefix sum, so all sorted partitions are scanned in parallel,
and chunks competing for the same gap get different depths by rank. The gaps are then updated.

Only counts are collected to the driver: one per size, plus one per partition of the sort.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import sizes_to_offsets, to_binary
from tillroll.llm.documents import unwrap_rows, text_or_empty
from tillroll.llm.steps import stored
from tillroll.llm.tokenizing import END_ID, encoder, resolve_vocabulary_path
from tillroll.session import ship_package

MAX_SEQUENCE_LENGTH = 2048


def tokenize_and_chunk(
    docs: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    *,
    vocabulary: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into chunks of ``capacity``; only the first can be shorter.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian 32-bit integers). A null or empty text yields only the end id. Every row is treated as a
    document, including duplicates and rows with a null id. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    vocabulary_path = resolve_vocabulary_path(vocabulary)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, doc_offsets = encoder(vocabulary_path).encode(batch["text"], end_id)
            chunk_counts = -(-np.diff(doc_offsets) // capacity)
            row_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
            chunk_idx = (
                np.arange(len(row_idx)) - sizes_to_offsets(chunk_counts)[row_idx]
            )
            chunk_offsets = np.append(
                0,
                doc_offsets[row_idx + 1]
                - (chunk_counts[row_idx] - 1 - chunk_idx) * capacity,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_offsets[:-1] - doc_offsets[row_idx],
                    "length": np.diff(chunk_offsets),
                    "ids": to_binary(ids, 4 * chunk_offsets).cast(pa.binary()),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (contiguous from 0) to rows with a ``length`` from 1 to ``capacity``.

    Every row is placed, however many share a length; ties are broken by input order. Any other length raises an error.
    Input columns with the same names as the output columns are overwritten, and empty input produces empty output.
    """
    spark = chunks.sparkSession
    size = F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("size")
    indexed = stored(
        chunks.select(
            F.monotonically_increasing_id().alias("id"),
            size,
            F.struct("*").alias("row"),
        )
    )
    pending = indexed.select("id", "size")
    gaps = spark.range(0).selectExpr("id AS sequence_id", "id AS gap")
    placements = [spark.range(0).selectExpr("id", "id AS sequence_id", "id AS offset")]
    n_sequences = 0
    while True:
        chunk_counts, gap_counts = _histograms(pending, gaps, capacity)
        if not chunk_counts.any():
            break
        n_new = _min_new_sequences(chunk_counts, gap_counts)
        gaps = gaps.union(
            spark.range(n_sequences, n_sequences + n_new).select("id", F.lit(capacity))
        )
        gap_counts[capacity] += n_new
        n_sequences += n_new

        result = stored(
            _apply_placements(
                _match_chunks_to_gaps(
                    pending, _find_usable_gaps(gaps, chunk_counts, gap_counts)
                ),
                capacity,
            )
        )
        placements.append(
            result.filter("is_piece AND sequence_id IS NOT NULL").select(
                "id", "sequence_id", "offset"
            )
        )
        pending = result.filter("sequence_id IS NULL").select("id", "size")
        gaps = result.filter("NOT is_piece").select("sequence_id", "gap")
    output_cols = {"sequence_id": F.col("sequence_id"), "offset": F.col("offset")}
    return unwrap_rows(
        indexed.join(reduce(DataFrame.union, placements), "id"), output_cols
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` per ``sequence_id``, with the chunk ``lengths`` for an attention mask."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("parts.length").alias("lengths")
    )


def _histograms(pending: DataFrame, gaps: DataFrame, capacity: int) -> np.ndarray:
    """Count the pending chunks and the gaps of each size from 0 to ``capacity``."""
    valid_size = F.when(F.col("size").between(1, capacity), F.col("size"))
    sizes = pending.select(F.lit(0).alias("side"), valid_size.alias("size")).union(
        gaps.select(F.lit(1), "gap")
    )
    counts = np.zeros((2, capacity + 1), np.int64)
    for side, size, count in sizes.groupBy("side", "size").count().collect():
        if size is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        counts[side, size] = count
    return counts


def _min_new_sequences(chunk_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed to pack the pending chunks."""
    capacity = len(chunk_counts) - 1
    sizes = np.arange(len(chunk_counts))
    if n_over_half := chunk_counts[capacity // 2 + 1 :].sum():
        return int(n_over_half)
    # Chunks of at least a given size must fit into gaps of at least that size, by both token count and chunk count.
    thresholds = np.flatnonzero(chunk_counts)
    spare_tokens = _suffix_sums((gap_counts - chunk_counts) * sizes)[thresholds]
    spare_slots = (
        np.array([gap_counts @ (sizes // size) for size in thresholds])
        - _suffix_sums(chunk_counts)[thresholds]
    )
    return -int(
        min(
            0,
            (spare_tokens // capacity).min(),
            (spare_slots // (capacity // thresholds)).min(),
        )
    )


def _find_usable_gaps(
    gaps: DataFrame, chunk_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Return the gaps that fit a chunk, split into slots if the largest fitting chunk would fit several times."""
    sizes = np.arange(len(chunk_counts))
    largest_fit = np.maximum.accumulate(np.where(chunk_counts > 0, sizes, 0))
    usable_sizes = np.flatnonzero((largest_fit > 0) & (gap_counts > 0))
    slots_needed = -(-chunk_counts.sum() // _suffix_sums(gap_counts)[usable_sizes])
    n_slots = np.minimum(usable_sizes // largest_fit[usable_sizes], slots_needed)
    slot_layout = pa.table(
        {"gap": usable_sizes, "largest": largest_fit[usable_sizes], "parts": n_slots}
    )
    return (
        gaps.join(F.broadcast(gaps.sparkSession.createDataFrame(slot_layout)), "gap")
        .selectExpr("*", "explode(sequence(1, parts)) AS id")
        .selectExpr(
            "id",
            "IF(id = 1, gap - (parts - 1) * largest, largest) AS size",
            "sequence_id",
            "gap",
        )
    )


def _match_chunks_to_gaps(pending: DataFrame, slots: DataFrame) -> DataFrame:
    """Return slot and chunk rows, giving each chunk the ``sequence_id`` and ``gap`` of its matched slot, if any."""
    combined = slots.unionByName(pending, allowMissingColumns=True).withColumn(
        "is_piece", F.col("gap").isNull()
    )
    ranked = stored(
        combined.orderBy(F.desc("size"), "is_piece", "sequence_id", "id").withColumns(
            {"slice": F.spark_partition_id(), "rank": F.monotonically_increasing_id()}
        )
    )
    run_keys = ["slice", "size", "is_piece"]
    runs = (
        ranked.groupBy(*run_keys)
        .agg(F.min("rank").alias("first"), F.count("*").alias("rows"))
        .toArrow()
        .sort_by("first")
    )
    depth_deltas = (
        np.where(runs["is_piece"].to_numpy(), -1, 1) * runs["rows"].to_numpy()
    )
    start_depths = pending.sparkSession.createDataFrame(
        runs.append_column("carried", pa.array(sizes_to_offsets(depth_deltas)[:-1]))
    )

    # Each depth is crossed at most twice per size, so window partitions stay small even when chunk sizes are skewed.
    depth_window = Window.partitionBy(
        F.expr("carried + IF(is_piece, first - rank, rank - first + 1)")
    ).orderBy("rank")
    matched_cols = [
        F.when(F.col("is_piece"), F.lag(name).over(depth_window))
        .otherwise(F.col(name))
        .alias(name)
        for name in ("sequence_id", "gap")
    ]
    return ranked.join(F.broadcast(start_depths), run_keys).select(
        "is_piece", "id", "size", *matched_cols
    )


def _apply_placements(matched: DataFrame, capacity: int) -> DataFrame:
    """Return the chunks, with an ``offset`` if placed, plus one row per sequence with a remaining ``gap``."""
    sequence_window = Window.partitionBy(F.expr("coalesce(sequence_id, -1 - id)"))
    placed_tokens = F.sum(F.expr("IF(is_piece, size, 0)"))
    running_total = placed_tokens.over(
        sequence_window.orderBy(F.desc("size"), "id").rowsBetween(
            Window.unboundedPreceding, 0
        )
    )
    return matched.withColumns(
        {
            "offset": capacity - F.col("gap") + running_total - F.col("size"),
            "gap": F.col("gap") - placed_tokens.over(sequence_window),
        }
    ).filter("is_piece OR (id = 1 AND gap > 0)")


def _suffix_sums(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values[::-1])[::-1]
