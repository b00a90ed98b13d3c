"""Segment blocking keys for an edit distance threshold that scales with line length, using only Spark expressions.

All lines in a length band are split at the same offsets. A line therefore probes once per band, segment and shift,
rather than once more per possible match length, so the probe count is quadratic in the threshold instead of cubic.

Probes far outnumber segments, so they are pruned with a Bloom filter before the shuffle. Segments are processed in
batches that fit the filter's capacity, which keeps it selective at any corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import bloom
from tillroll.llm.edit_distance import MAX_THRESHOLD
from tillroll.llm.expressions import named_struct

BAND_EDITS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 25, MAX_THRESHOLD)
KEYS_PER_SHARE = bloom.CAPACITY

_LONGEST = 2**31 - 1


class LengthBand(NamedTuple):
    """Lines of ``least`` to ``most`` characters, which match lines of equal or greater length within ``edits``."""

    least: int
    most: int
    edits: int


class SegmentBatch(NamedTuple):
    """Segment indices per band (``segments``), one hash partition of their keys (``part``) and its estimated size."""

    segments: dict[LengthBand, list[int]]
    keys: int
    part: int = 0
    parts: int = 1


def length_bands(chars_per_edit: int, base_edits: int) -> list[LengthBand]:
    """Return the bands that allow more than ``base_edits`` edits. Each starts at length ``edits * chars_per_edit``."""
    if chars_per_edit < 2:
        raise ValueError("chars_per_edit must be at least 2")
    thresholds = [edits for edits in BAND_EDITS if edits > base_edits]
    max_lengths = [*(edits * chars_per_edit - 1 for edits in thresholds[1:]), _LONGEST]
    return [
        LengthBand(edits * chars_per_edit, max_length, edits)
        for edits, max_length in zip(thresholds, max_lengths)
    ]


def allowed_edits(length: Column, bands: Sequence[LengthBand]) -> Column:
    """Return the edit threshold of the band that contains ``length``."""
    return F.coalesce(*[F.when(length <= band.most, band.edits) for band in bands])


def shares(lines: DataFrame, bands: Sequence[LengthBand]) -> list[SegmentBatch]:
    """Split the segments of all ``lines`` into batches of at most ``KEYS_PER_SHARE`` keys."""
    line_counts = dict(
        lines.groupBy(allowed_edits(F.col("length"), bands)).count().collect()
    )
    batches, split_batches = [], []
    for band in (band for band in bands if band.edits in line_counts):
        size = line_counts[band.edits]
        n_parts = math.ceil(size / KEYS_PER_SHARE)
        for segment in range(band.edits + 1):
            if n_parts > 1:
                split_batches += [
                    SegmentBatch(
                        {band: [segment]}, math.ceil(size / n_parts), part, n_parts
                    )
                    for part in range(n_parts)
                ]
                continue
            last = (
                batches.pop()
                if batches and batches[-1].keys + size <= KEYS_PER_SHARE
                else SegmentBatch({}, 0)
            )
            batches.append(
                SegmentBatch(
                    last.segments | {band: [*last.segments.get(band, []), segment]},
                    last.keys + size,
                )
            )
    return batches + split_batches


def filter_by_band_length(lines: DataFrame, batch: SegmentBatch) -> DataFrame:
    """Keep the lines whose ``length`` allows a match with a line in the bands of ``batch``."""
    first_band = min(batch.segments)
    last_band = max(batch.segments)
    return lines.filter(
        F.col("length").between(
            first_band.least, min(last_band.most + last_band.edits, _LONGEST)
        )
    )


def build_segment_buckets(lines: DataFrame, batch: SegmentBatch) -> DataFrame:
    """Return one row per candidate bucket ``key`` and line ``id``, with whether the line ``is_indexed`` there.

    Near-duplicates share many segments. Buckets are keyed by their minimum id, which merges most of these buckets.
    """
    segments = _explode_segments(filter_by_band_length(lines, batch), batch)
    index_keys = segments.filter("length <= most").select(_key("0"))
    probes = segments.selectExpr("*", "explode(sequence(low, high)) AS shift").select(
        "id",
        "length",
        "edits",
        _key("shift"),
        F.expr("shift = 0 AND length <= most AS is_indexed"),
    )
    if batch.parts > 1:
        index_keys, probes = (
            df.filter(f"pmod(xxhash64(key), {batch.parts}) = {batch.part}")
            for df in (index_keys, probes)
        )
    by_length = Window.partitionBy("key").orderBy("length", "id")
    bucket_window = by_length.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    length = F.col("length")
    length_diff = F.least(
        length - F.lag(length).over(by_length), F.lead(length).over(by_length) - length
    )
    min_id = F.min("id").over(bucket_window)
    max_id = F.max("id").over(bucket_window)
    is_candidate = (
        F.max("is_indexed").over(bucket_window)
        & (min_id < max_id)
        & (length_diff <= F.col("edits"))
    )
    filtered_probes = bloom.bloom_filter_by_hash(probes, index_keys, "key", batch.keys)
    hits = filtered_probes.select(
        "id", "is_indexed", min_id.alias("key"), is_candidate.alias("met")
    )
    return (
        hits.filter("met")
        .groupBy("key", "id")
        .agg(F.max("is_indexed").alias("is_indexed"))
    )


def _explode_segments(lines: DataFrame, batch: SegmentBatch) -> DataFrame:
    """Emit a row per line and ``segment`` of each band it can match, with ``start`` and shifts ``low`` to ``high``.

    In any match, some unchanged segment has no more edits than segments on either side of it. Each segment is
    anchored to the nearer end of the line, so only the few edits on that side can shift it, regardless of the
    other line's length.
    """
    band_rows = [
        band._asdict() | {"segments": segments}
        for band, segments in batch.segments.items()
    ]
    band_structs = F.array(
        *[
            named_struct(**{name: F.lit(value) for name, value in row.items()})
            for row in band_rows
        ]
    )
    affix_len = max(
        (band.edits // 2 + 1) * (band.least // (band.edits + 1) + 1)
        for band in batch.segments
    )
    affixes_sql = f"IF(length > {2 * affix_len}, concat(left(line, {affix_len}), substring(line, length - {affix_len - 1})), line)"
    # substring() scans a string from the start. Fixed-width UTF-32 allows direct access by byte offset.
    characters = F.expr(f"encode({affixes_sql}, 'UTF-32') AS characters")
    return (
        lines.select("id", "length", characters)
        .select("*", F.inline(band_structs))
        .filter("length >= least AND length - edits <= most")
        .selectExpr(
            "*", "int(least DIV (edits + 1)) AS width", "explode(segments) AS segment"
        )
        .selectExpr("*", "least(segment, edits - segment) AS outside")
        .selectExpr(
            "*",
            "least(outside, edits - outside - greatest(length - most, 0)) AS outward",
        )
        .selectExpr(
            "*",
            f"IF(segment = outside, 0, least(length, {2 * affix_len}) - (edits + 1) * width) + segment * width AS start",
            "-IF(segment = outside, outward, outside) AS low",
            "IF(segment = outside, outside, outward) AS high",
        )
    )


def _key(shift: str) -> Column:
    substring = f"substring(characters, 4 * (start + {shift}) + 1, 4 * width)"
    return F.expr(
        f"xxhash64(edits * {MAX_THRESHOLD + 1} + segment, {substring}) AS key"
    )
