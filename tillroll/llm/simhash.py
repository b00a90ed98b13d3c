"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

Every distinct fingerprint gets a row of Hamming distances to fixed pivot fingerprints. By the triangle
inequality, two fingerprints within ``max_distance`` bits differ by at most that much in every column, so any
pair with a larger difference is pruned, and exact distances are computed only for the remaining candidates.

Comparisons are limited to fingerprints in the same cell (bucket). When the bits are split into
``max_distance + 1`` bands, a near-duplicate pair matches on at least one band, and so shares that band's cell.
Oversized cells are split recursively on their remaining bits, with the same guarantee. No matching pair is
missed, and no task holds more than a few small cells in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import apply_text_udf
from tillroll.llm.components import component_roots
from tillroll.llm.documents import DOC_KEY, key_columns, unwrap_rows, wrap_rows
from tillroll.llm.forests import merge_trees
from tillroll.llm.steps import stored

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
PIVOTS = 32
MAX_CELL = 1024


def near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    pivots: int = PIVOTS,
    max_cell: int = MAX_CELL,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and the document key for each input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the
    smallest id in the connected component, and ``kept`` flags the first document of each component. ``pivots``
    and ``max_cell`` affect performance only.

    Null texts and texts without words have fingerprint 0 and are matched like any other. Duplicate rows get
    identical results. Null ids sort last, so ``component_id`` is null only if every id in the component is null.
    Other columns are ignored.
    """
    fingerprint = apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )
    hashed_df = stored(
        docs.select("doc_id", *key_columns(), fingerprint.alias("fingerprint"))
    )
    sort_key = F.struct(*DOC_KEY, "doc_id")
    distinct_df = stored(
        hashed_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    roots_df = component_roots(
        find_fingerprint_edges(distinct_df, max_distance, pivots, max_cell)
    )
    members_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members_df = stored(
        members_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    canonical_df = stored(
        members_df.groupBy("root").agg(F.min("first").alias("leader"))
    )
    result_cols = [
        F.col("leader.doc_id").alias("component_id"),
        (sort_key == F.col("leader")).alias("kept"),
    ]
    return hashed_df.join(members_df.join(canonical_df, "root"), "fingerprint").select(
        "doc_id", "fingerprint", *result_cols, *DOC_KEY
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep exactly one row of each component of :func:`near_duplicates`, with all its columns.

    The row with the smallest id is kept. Exact duplicates of that document are reduced to one row as well, as are
    all null texts and texts without words. Empty input returns an empty DataFrame.
    """
    canonical_keys_df = (
        near_duplicates(docs, **options).filter("kept").select(*DOC_KEY).distinct()
    )
    dedup_window = Window.partitionBy(*DOC_KEY).orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    deduplicated_df = (
        wrap_rows(docs)
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter("repeat = 1")
    )
    return unwrap_rows(deduplicated_df.join(canonical_keys_df, DOC_KEY))


def find_fingerprint_edges(
    distinct_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    pivots: int = PIVOTS,
    max_cell: int = MAX_CELL,
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values that belong to the same connected component.

    The edges give the same components as all pairs within ``max_distance`` would. Each cell emits only a spanning
    forest, so a cluster of near-duplicates produces one row per member rather than one per pair.
    """
    if not 0 <= max_distance < BITS or max_cell < 2**max_distance or pivots < 1:
        raise ValueError(
            "Need 0 <= max_distance < 64, max_cell >= 2 ** max_distance and at least one pivot"
        )
    pivot_fingerprints = np.random.default_rng(HASH_SEED).integers(
        0, 2**BITS, pivots, dtype=np.uint64
    )
    cells_df = _cells(distinct_df.select("fingerprint"), max_distance + 1, max_cell)
    sorted_df = cells_df.repartition("mask", "value").sortWithinPartitions(
        "mask", "value"
    )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell_ids, fingerprints in _rebatch_by_cell(batches):
            roots = fingerprints[
                _find_component_roots(
                    cell_ids,
                    fingerprints.view(np.uint64),
                    pivot_fingerprints,
                    max_distance,
                )
            ]
            yield pa.record_batch(
                {
                    "fingerprint": fingerprints[roots != fingerprints],
                    "linked": roots[roots != fingerprints],
                }
            )

    return sorted_df.mapInArrow(generate_edges, "fingerprint long, linked long")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), BITS), bool)
    for row_idx, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        # On bytes, lower() and split() only handle ASCII letters and ASCII whitespace.
        words = text.lower().split()
        shingles = zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ]
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
            "<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
        majority_bits[row_idx] = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return pa.array(np.packbits(majority_bits).view("<i8"))


def _cells(fingerprints_df: DataFrame, num_bands: int, max_cell: int) -> DataFrame:
    """Assign fingerprints to cells keyed by ``mask`` and the masked ``value``, splitting oversized cells."""
    pending_df = fingerprints_df.withColumn(
        "finer", F.lit(_refine_masks(0, num_bands)).cast("array<long>")
    )
    completed_dfs = []
    while True:
        exploded_df = pending_df.select("fingerprint", F.explode("finer").alias("mask"))
        cells_df = exploded_df.selectExpr(
            "mask", "fingerprint & mask AS value", "fingerprint"
        )
        oversized_keys_df = stored(
            cells_df.groupBy("mask", "value")
            .count()
            .filter(F.col("count") > max_cell)
            .drop("count")
        )
        # The possible masks depend only on the depth. Splitting ends once the free bits allow at most ``max_cell`` values.
        masks = [
            mask for (mask,) in oversized_keys_df.select("mask").distinct().collect()
        ]
        if not masks:
            return reduce(DataFrame.unionByName, completed_dfs, cells_df)
        completed_dfs.append(
            cells_df.join(oversized_keys_df, ["mask", "value"], "anti")
        )
        oversized_cells_df = stored(
            cells_df.join(oversized_keys_df, ["mask", "value"], "semi")
        )
        refined_masks = pa.table(
            {"mask": masks, "finer": [_refine_masks(mask, num_bands) for mask in masks]}
        )
        pending_df = oversized_cells_df.join(
            F.broadcast(fingerprints_df.sparkSession.createDataFrame(refined_masks)),
            "mask",
        )


def _refine_masks(mask: int, num_bands: int) -> list[int]:
    """Return ``mask`` extended by each of ``num_bands`` disjoint bands of its free bits, as signed 64-bit integers."""
    free_bits = [
        bit
        for bit in (*(1 << position for position in range(BITS - 1)), -(1 << BITS - 1))
        if not mask & bit
    ]
    return [mask | sum(free_bits[band::num_bands]) for band in range(num_bands)]


def _rebatch_by_cell(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield cell ids and fingerprints from sorted batches, regrouped so that no cell spans two batches."""
    buffered_rows = np.empty((0, 3), np.int64)
    for batch in batches:
        rows = np.concatenate(
            [
                buffered_rows,
                np.column_stack(
                    [batch[name] for name in ("mask", "value", "fingerprint")]
                ),
            ]
        )
        cell_ids = np.cumsum(
            (rows[:, :2] != np.roll(rows[:, :2], 1, axis=0)).any(axis=1)
        )
        is_complete = cell_ids < cell_ids[-1]
        yield cell_ids[is_complete], rows[is_complete, 2]
        buffered_rows = rows[~is_complete]
    yield np.zeros(len(buffered_rows), np.int64), buffered_rows[:, 2].copy()


def _find_component_roots(
    cell_ids: np.ndarray,
    fingerprints: np.ndarray,
    pivots: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return, for each row, the index of the root of its connected component within its cell."""
    pivot_distances = np.stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in pivots]
    ).astype(np.int8)
    # Sort by cell and distance to the first pivot, so that each row's candidate matches directly follow it.
    sort_key = cell_ids * 2 * BITS + pivot_distances[0]
    order = np.argsort(sort_key)
    window_ends = np.searchsorted(
        sort_key[order], sort_key[order] + max_distance, side="right"
    )
    roots = np.arange(len(fingerprints))
    positions = np.arange(len(fingerprints))
    offset = 1
    while len(positions := positions[positions + offset < window_ends[positions]]):
        left = order[positions]
        right = order[positions + offset]
        for distances in pivot_distances[1:]:
            is_candidate = np.abs(distances[left] - distances[right]) <= max_distance
            left = left[is_candidate]
            right = right[is_candidate]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        roots = merge_trees(roots, left[is_match], right[is_match])
        offset += 1
    return roots
