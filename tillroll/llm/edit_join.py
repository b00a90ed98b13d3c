"""Find lines within a small edit distance of an earlier line, using a segment-partition join (Li et al., 2011).

If a line is split into ``max_edits + 1`` segments, any line within ``max_edits`` contains one of them unchanged at a
nearby offset. Lines are therefore indexed by length, segment number and segment text, and each line probes the index
with the few substrings that could match. Candidates are verified with a banded bit-parallel edit distance.

Near duplicates and templated lines both create hot buckets. Near duplicates of a bucket's earliest line are resolved
with one comparison each, and resolved lines are never compared with each other (``is_open`` marks unresolved lines).
Two templated lines match only if they still match after removing the text common to the whole bucket, so a bucket with
many unresolved lines is split again on the remaining text. If splitting would not help, it is divided into tiles.

When the threshold grows with line length, the blocking keys come from ``length_bands``, one segment batch at a time.
Hot buckets are resolved and tiled, and the remaining lines are verified inside a semi join, so their pairs are never
materialized or shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bloom import bloom_filter_by_key
from tillroll.llm.edit_distance import (
    COUNTED_LETTERS,
    banded_distance,
    common_prefix_length,
    letter_counts,
    letter_pair_sketch,
    letter_sketch,
    strip_common_affixes,
)
from tillroll.llm.expressions import let, named_struct
from tillroll.llm.length_bands import (
    LengthBand,
    SegmentBatch,
    allowed_edits,
    build_segment_buckets,
    shares,
    filter_by_band_length,
)
from tillroll.llm.steps import stored, materialize_with_cleanup

# A hot bucket is split again only if its candidate pair count grows by at most this factor.
MAX_PAIR_GROWTH = 1.1
# For wide bands, Spark's compiled edit distance is faster than the interpreted bit-parallel one up to this line length.
COMPILED_CHARS = 5000

_LATER_IS_OPEN = "a < b AND IF(a.place > b.place, a_is_open, is_open)"
_FLIPS = " + ".join(
    f"bit_count(a.letters.word_{i} ^ b.letters.word_{i})"
    for i in range(len(COUNTED_LETTERS))
)
# An insertion changes at most one letter count, and a substitution at most two.
_COUNTS_AGREE = (
    "abs(b.length - a.length) <= least(a.edits, b.edits)"
    f" AND {_FLIPS} + abs(b.length - a.length) <= 2 * least(a.edits, b.edits)"
)


class Probe(NamedTuple):
    """A substring of ``line`` that may match a ``segment`` of a line ``shorter_by`` characters, offset by ``shift``."""

    segments: int
    shorter_by: int
    segment: int
    shift: int

    @property
    def is_own(self) -> bool:
        """Whether this is one of the line's own segments, under which it is indexed."""
        return self.shorter_by == self.shift == 0

    def key(self) -> Column:
        start, end = self._edge(0), self._edge(1)
        substring = f"substring(line, {start} + 1, {end} - {start})"
        return F.expr(
            f"xxhash64(length - {self.shorter_by}, {self.segment}, {substring})"
        )

    def rest(self) -> Column:
        """Return the line with this substring removed."""
        return F.expr(
            f"concat(left(line, {self._edge(0)}), substring(line, {self._edge(1)} + 1))"
        )

    def _edge(self, side: int) -> str:
        return f"(int((length - {self.shorter_by}L) * {self.segment + side} DIV {self.segments}) + {self.shift})"


def generate_probes(max_edits: int) -> list[Probe]:
    """Return all probes for a line.

    Shifts are bounded because, for at least one unchanged segment, each side has no more edits than segments.
    """
    return [
        Probe(max_edits + 1, shorter_by, segment, shift)
        for shorter_by in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(shorter_by - shift) <= max_edits - segment
    ]


def find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, tile_lines: int
) -> DataFrame:
    """Return the ``place`` of each line within ``max_edits`` of a line with a smaller ``place``.

    ``lines`` must contain distinct rows of ``place`` and ``line``. One verified match resolves a line, so the cheapest
    checks run first: the earliest line of a hot bucket, then the best candidate, selected as candidates are generated.
    Only lines that are still unresolved are compared with all their candidates.
    """
    line = F.col("line")
    entry = named_struct(
        length=F.length(line),
        place=F.col("place"),
        letters=letter_sketch(line),
        pairs=letter_pair_sketch(line),
    )
    lines = stored(lines.select(entry.alias("entry"), "line"))
    join_condition = F.col("entry.place") == F.col("place")
    duplicates = stored(
        _verify_pairs(
            _hot_bucket_candidates(lines, max_edits, tile_lines), lines, max_edits
        ).distinct()
    )

    flagged = lines.join(duplicates, join_condition, "left").selectExpr(
        "entry", "line", "place IS NULL AS is_open"
    )
    buckets = stored(_build_buckets(flagged, max_edits, tile_lines))
    generate_candidates = partial(
        _generate_candidate_pairs, max_edits=max_edits, tile_lines=tile_lines
    )
    return duplicates.union(
        _match_unresolved_lines(
            buckets,
            generate_candidates,
            partial(_verify_pairs, lines=lines, max_edits=max_edits),
        )
    )


def find_near_duplicate_lines_in_bands(
    lines: DataFrame, bands: Sequence[LengthBand], tile_lines: int
) -> DataFrame:
    """Like :func:`find_near_duplicate_lines` for lines within ``bands``, using the shorter line's threshold per pair.

    Intermediate tables for each segment batch are removed before the next batch is searched.
    """
    lines = stored(
        lines.withColumns(
            {"length": F.length("line"), "id": F.monotonically_increasing_id()}
        )
    )
    results = lines.selectExpr("place", "true AS is_open", "id AS key").limit(0)
    for batch in shares(lines, bands):
        resolved = results.filter("key IS NULL").select("place")
        results = results.union(
            materialize_with_cleanup(
                partial(
                    _search_segment_batch, lines, resolved, batch, bands, tile_lines
                )
            )
        )
    states = results.groupBy("place").agg(
        F.bool_and("is_open").alias("is_open"), F.collect_set("key").alias("keys")
    )
    states = stored(states.filter("size(keys) > 0"))
    lines_with_state = bloom_filter_by_key(lines, states, ["place"]).join(
        states, "place"
    )
    candidate_lines = stored(
        lines_with_state.select(
            "id", _entry_with_letter_counts(bands), "line", "is_open", "keys"
        )
    )
    return (
        results.filter("key IS NULL")
        .select("place")
        .union(_verify_candidate_lines(candidate_lines, bands, tile_lines))
    )


def _search_segment_batch(
    lines: DataFrame,
    settled: DataFrame,
    share: SegmentBatch,
    bands: Sequence[LengthBand],
    tile_lines: int,
) -> DataFrame:
    """Return the :func:`_find_candidate_lines` rows for one segment batch, plus its confirmed duplicates.

    Confirmed duplicates are lines that match a bucket's earliest line. They have a null ``key``.
    """
    segment_buckets = stored(build_segment_buckets(lines, share))
    prefiltered = bloom_filter_by_key(
        filter_by_band_length(lines, share), segment_buckets, ["id"]
    )
    entries = stored(prefiltered.select("id", _entry_with_letter_counts(bands), "line"))
    keyed = stored(segment_buckets.join(entries.drop("line"), "id").drop("id"))

    # Repetitive lines of very different lengths share segments, so also pick an earliest line per length range.
    length_buckets = keyed.withColumn(
        "key", F.expr("xxhash64(key, entry.length DIV entry.edits)")
    )
    best_candidates = _select_best_candidates(
        _prefilter_by_letter_counts(
            _pair_with_earliest(keyed.union(length_buckets)), "a < b"
        )
    )
    duplicates = stored(
        _make_band_verifier(entries, bands)(
            best_candidates.join(settled.toDF("later"), "later", "anti")
        )
    )
    joined = keyed.join(
        settled.union(duplicates), F.col("entry.place") == F.col("place"), "left"
    )
    flagged = joined.withColumn("is_open", F.col("place").isNull()).drop("place")
    buckets = stored(
        flagged.join(_find_hot_keys(segment_buckets, tile_lines), "key", "left").fillna(
            False, "is_crowded"
        )
    )
    return _find_candidate_lines(buckets, tile_lines).union(
        duplicates.selectExpr("place", "false", "bigint(NULL)")
    )


def _entry_with_letter_counts(bands: Sequence[LengthBand]) -> Column:
    length = F.col("length")
    letters = letter_counts(F.col("line"))
    entry = named_struct(
        length=length,
        place=F.col("place"),
        edits=allowed_edits(length, bands),
        letters=letters,
    )
    return entry.alias("entry")


def _find_candidate_lines(buckets: DataFrame, tile_lines: int) -> DataFrame:
    """Return ``place``, ``is_open`` and ``key`` for both lines of candidate pairs whose later line is unresolved."""
    indexed, probing = _build_tiled_join_sides(buckets, tile_lines)
    is_candidate = F.expr(f"{_COUNTS_AGREE} AND {_LATER_IS_OPEN}")
    shorter = _semi_join_within_tile(indexed, probing, is_candidate).selectExpr(
        "a.place", "a_is_open AS is_open", "key"
    )
    return shorter.union(
        _semi_join_within_tile(probing, indexed, is_candidate).select(
            "b.place", "is_open", "key"
        )
    ).distinct()


def _verify_candidate_lines(
    candidate_lines: DataFrame, bands: Sequence[LengthBand], tile_lines: int
) -> DataFrame:
    """Return the ``place`` of each unresolved line that matches an earlier line under one of its ``keys``.

    Each pair is verified under only one of its common keys, and the semi join stops at a line's first match in a tile.
    """
    rows = candidate_lines.withColumn("key", F.explode("keys"))
    # Verification is expensive, so spread a large bucket over many tasks well before its tiles are full.
    num_partitions = 4 * candidate_lines.sparkSession.sparkContext.defaultParallelism
    min_tiles = F.count("*") / tile_lines
    num_tiles = F.ceil(
        F.greatest(min_tiles, F.least(10 * min_tiles, F.lit(num_partitions)))
    )
    rows = rows.join(stored(rows.groupBy("key").agg(num_tiles.alias("tiles"))), "key")
    line_struct = "struct(entry.*, id, keys, line)"
    earlier = rows.selectExpr(
        "key", "pmod(xxhash64(id), tiles) AS tile", f"{line_struct} AS a"
    )
    later = rows.filter("is_open").selectExpr(
        "key", "explode(sequence(0, tiles - 1)) AS tile", f"{line_struct} AS b"
    )
    common_keys = "array_intersect(a.keys, b.keys)"
    is_assigned_key = (
        f"key = get({common_keys}, pmod(hash(a.id, b.id), size({common_keys})))"
    )
    texts = [
        F.expr(f"IF(a.length {op} b.length, a.line, b.line)") for op in ("<=", ">")
    ]
    is_match = F.when(
        F.expr(f"{_COUNTS_AGREE} AND a.place < b.place AND {is_assigned_key}"),
        _is_within_edit_threshold(*texts, bands),
    )
    later, earlier = (
        side.repartition(num_partitions, "key", "tile") for side in (later, earlier)
    )
    return _semi_join_within_tile(later, earlier, is_match).select("b.place").distinct()


def _semi_join_within_tile(
    rows: DataFrame, other_rows: DataFrame, condition: Column
) -> DataFrame:
    """Semi join ``rows`` to ``other_rows`` on ``key``, ``tile`` and ``condition``."""
    other_rows = other_rows.withColumnsRenamed(
        {"key": "other_key", "tile": "other_tile"}
    ).hint("merge")
    return rows.join(
        other_rows, F.expr("key = other_key AND tile = other_tile") & condition, "semi"
    )


def _match_unresolved_lines(
    buckets: DataFrame,
    candidates: Callable[[DataFrame], DataFrame],
    verify: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the ``place`` of each unresolved line with a verified match, trying its best candidate first."""
    best_candidates = stored(_select_best_candidates(candidates(buckets)))
    resolved = stored(verify(best_candidates))

    unresolved = stored(
        best_candidates.filter("has_others")
        .selectExpr("later AS place")
        .join(resolved, "place", "anti")
    )
    join_condition = F.col("entry.place") == F.col("place")
    flagged = buckets.join(unresolved, join_condition, "left").withColumn(
        "is_open", F.col("place").isNotNull()
    )
    remaining_pairs = candidates(
        bloom_filter_by_key(
            flagged, stored(flagged.filter("is_open").select("key")), ["key"]
        )
    )
    return resolved.union(verify(remaining_pairs.distinct()).distinct())


def _build_buckets(lines: DataFrame, max_edits: int, tile_lines: int) -> DataFrame:
    """Return a row for each ``entry`` and each ``key`` it probes, with ``is_indexed`` and ``is_crowded`` flags."""
    rows = _assign_single_bucket(lines)
    final_buckets = []
    while True:
        keyed = _explode_blocking_keys(rows, max_edits)
        hot_keys = _find_hot_keys(keyed.filter("is_indexed"), tile_lines)
        flagged = (
            keyed.join(hot_keys, "key", "left")
            .fillna(False, "is_crowded")
            .drop("parent", "rest")
        )
        if hot_keys.isEmpty():
            return reduce(DataFrame.unionByName, final_buckets, flagged)
        hot_rows = _filter_by_keys(keyed, hot_keys).selectExpr(
            "entry", "rest AS line", "key AS parent", "is_indexed", "is_open"
        )
        rows = _strip_bucket_affixes(stored(hot_rows))
        splittable = stored(_find_splittable_buckets(rows, max_edits, tile_lines))
        final_buckets.append(flagged.join(splittable.toDF("key"), "key", "anti"))
        rows = stored(rows.join(splittable, "parent", "semi"))


def _assign_single_bucket(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("*", "0L AS parent", "true AS is_indexed")


def _find_hot_keys(keyed: DataFrame, tile_lines: int) -> DataFrame:
    key_flags = keyed.groupBy("key").agg(
        (F.count("*") > tile_lines).alias("is_crowded")
    )
    return stored(key_flags.filter("is_crowded"))


def _filter_by_keys(keyed: DataFrame, keys: DataFrame) -> DataFrame:
    return bloom_filter_by_key(keyed, keys, ["key"]).join(keys, "key", "semi")


def _explode_blocking_keys(rows: DataFrame, max_edits: int) -> DataFrame:
    keys = [
        named_struct(
            key=F.xxhash64("parent", probe.key()),
            is_indexed=F.col("is_indexed") & probe.is_own,
            rest=probe.rest(),
        )
        for probe in generate_probes(max_edits)
    ]
    passthrough_cols = rows.drop("line", "is_indexed").columns
    return rows.withColumn("length", F.length("line")).select(
        *passthrough_cols, F.inline(F.array(*keys))
    )


def _strip_bucket_affixes(rows: DataFrame) -> DataFrame:
    """Strip the prefix and suffix common to all lines in each ``parent`` bucket."""
    line = F.col("line")
    min_length = F.min(F.length("line"))
    prefix_length, suffix_length = (
        common_prefix_length(F.min(text), F.max(text))
        for text in (line, F.reverse(line))
    )
    affix_lengths = (
        rows.groupBy("parent")
        .agg(F.least(prefix_length, min_length), suffix_length, min_length)
        .toDF("parent", "head", "tail", "least")
    )
    stripped = F.expr(
        "substring(line, head + 1, length(line) - least(head + tail, least))"
    )
    return (
        rows.join(stored(affix_lengths), "parent")
        .withColumn("line", stripped)
        .select(*rows.columns)
    )


def _find_splittable_buckets(
    rows: DataFrame, max_edits: int, tile_lines: int
) -> DataFrame:
    """Return the ``parent`` buckets that are worth splitting again.

    A bucket qualifies if it has more than ``tile_lines`` unresolved lines, all its lines are long enough to segment,
    and splitting multiplies its pair count by at most ``MAX_PAIR_GROWTH``.
    """
    pair_count = F.expr("double(count_if(is_indexed)) * count(*) AS pairs")
    after_split = (
        _explode_blocking_keys(rows, max_edits)
        .groupBy("parent", "key")
        .agg(pair_count)
        .groupBy("parent")
        .agg(F.sum("pairs"))
    )
    is_eligible = (F.min(F.length("line")) > max_edits) & (
        F.count_if("is_open") > tile_lines
    )
    before_split = rows.groupBy("parent").agg(
        pair_count, is_eligible.alias("is_worth_it")
    )
    bucket_stats = before_split.join(
        after_split.toDF("parent", "pairs_after"), "parent"
    )
    return bucket_stats.filter(
        f"is_worth_it AND pairs_after <= {MAX_PAIR_GROWTH} * pairs"
    ).select("parent")


def _hot_bucket_candidates(
    lines: DataFrame, max_edits: int, tile_lines: int
) -> DataFrame:
    """Generate candidates by pairing each line in a hot bucket with the bucket's earliest line."""
    keyed = _explode_blocking_keys(_assign_single_bucket(lines), max_edits)
    hot_buckets = stored(
        _filter_by_keys(keyed, _find_hot_keys(keyed, tile_lines)).select("key", "entry")
    )
    return _prefilter_by_sketch(
        _pair_with_earliest(hot_buckets), max_edits, "a < b"
    ).distinct()


def _pair_with_earliest(buckets: DataFrame) -> DataFrame:
    earliest = stored(
        buckets.groupBy("key").agg(F.min_by("entry", "entry.place").alias("earliest"))
    )
    return buckets.join(earliest, "key").selectExpr(
        "least(entry, earliest) AS a", "greatest(entry, earliest) AS b"
    )


def _generate_candidate_pairs(
    buckets: DataFrame, max_edits: int, tile_lines: int
) -> DataFrame:
    """Generate candidate pairs of indexed and probing lines in each bucket, where the later line is unresolved."""
    return _prefilter_by_sketch(
        _meetings(buckets, tile_lines), max_edits, _LATER_IS_OPEN
    )


def _meetings(buckets: DataFrame, tile_lines: int) -> DataFrame:
    """Join indexed entries ``a`` to probing entries ``b`` on ``key`` and ``tile``."""
    indexed, probing = _build_tiled_join_sides(buckets, tile_lines)
    return indexed.join(probing, ["key", "tile"])


def _build_tiled_join_sides(
    buckets: DataFrame, tile_lines: int
) -> tuple[DataFrame, DataFrame]:
    """Return the indexed side ``a`` and the probing side ``b`` of the join, salted by ``tile``.

    Unresolved lines are indexed in the first tiles, and resolved lines probe only those tiles.
    """
    line_counts = {
        "open_tiles": F.count_if("is_open"),
        "other_tiles": F.count_if(~F.col("is_open")),
    }
    tile_counts = [
        F.greatest(F.ceil(count / tile_lines), F.lit(1)).alias(name)
        for name, count in line_counts.items()
    ]
    layouts = stored(
        buckets.filter("is_crowded AND is_indexed").groupBy("key").agg(*tile_counts)
    )
    tiled = (
        buckets.join(layouts, "key", "left")
        .fillna(1, list(line_counts))
        .withColumn("draw", F.xxhash64("entry.place"))
    )
    indexed = tiled.filter("is_indexed").selectExpr(
        "key",
        "IF(is_open, pmod(draw, open_tiles), open_tiles + pmod(draw, other_tiles)) AS tile",
        "entry AS a",
        "is_open AS a_is_open",
    )
    probed_tiles = (
        "explode(sequence(0, open_tiles + IF(is_open, other_tiles, 0) - 1)) AS tile"
    )
    return indexed, tiled.selectExpr("key", probed_tiles, "entry AS b", "is_open")


def _prefilter_by_sketch(pairs: DataFrame, max_edits: int, predicate: str) -> DataFrame:
    """Filter pairs by sketch distance and return the positions of their ``shorter``, ``longer`` and ``later`` lines.

    Sketches are compared inside the join, so rejected pairs are never materialized. A length difference requires
    insertions, which flip fewer bits than substitutions can.
    """
    return (
        pairs.filter(
            f"bit_count(a.letters ^ b.letters) + b.length - a.length <= {2 * max_edits}"
        )
        .filter(
            f"bit_count(a.pairs ^ b.pairs) + b.length - a.length <= {4 * max_edits}"
        )
        .filter(predicate)
        .selectExpr(
            "greatest(a.place, b.place) AS later",
            "bit_count(a.letters ^ b.letters) + bit_count(a.pairs ^ b.pairs) AS flips",
            "a.place AS shorter",
            "b.place AS longer",
        )
    )


def _prefilter_by_letter_counts(pairs: DataFrame, predicate: str) -> DataFrame:
    """Like :func:`_prefilter_by_sketch`, but compare letter counts."""
    return (
        pairs.filter(_COUNTS_AGREE)
        .filter(predicate)
        .selectExpr(
            "greatest(a.place, b.place) AS later",
            f"{_FLIPS} AS flips",
            "a.place AS shorter",
            "b.place AS longer",
        )
    )


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Select each ``later`` line's closest candidate by sketch distance, and set ``has_others`` if there are more."""
    sort_key = F.struct("flips", "shorter", "longer")
    extremes = candidates.groupBy("later").agg(
        F.min(sort_key).alias("best"), F.max(sort_key).alias("worst")
    )
    return extremes.selectExpr("later", "best.*", "best <> worst AS has_others")


def _verify_pairs(pairs: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    distance = banded_distance(F.col("shorter_line"), F.col("longer_line"), max_edits)
    return _later_where(pairs, lines, distance <= max_edits)


def _make_band_verifier(
    lines: DataFrame, bands: Sequence[LengthBand]
) -> Callable[[DataFrame], DataFrame]:
    """Return a verifier like :func:`_verify_pairs` that uses the shorter line's threshold."""
    is_close = _is_within_edit_threshold(
        F.col("shorter_line"), F.col("longer_line"), bands
    )
    # Pairs are small but expensive to verify, so Spark would use too few partitions by default.
    num_partitions = lines.sparkSession.sparkContext.defaultParallelism
    return lambda pairs: _later_where(
        pairs.repartition(num_partitions), lines, is_close
    )


def _is_within_edit_threshold(
    shorter: Column, longer: Column, bands: Sequence[LengthBand]
) -> Column:
    max_edits = allowed_edits(F.length(shorter), bands)
    # Spark's levenshtein is quadratic in the line length, so strip the common prefix and suffix first.
    stripped = strip_common_affixes(shorter, longer)
    distance = let(
        stripped,
        lambda pair: F.call_function("levenshtein", pair[0], pair[1], max_edits),
    )
    compiled_check = F.when(F.length(longer) <= COMPILED_CHARS, distance >= 0)
    return compiled_check.otherwise(
        banded_distance(shorter, longer, bands[-1].edits) <= max_edits
    )


def _later_where(pairs: DataFrame, lines: DataFrame, is_close: Column) -> DataFrame:
    for side in ("shorter", "longer"):
        pairs = pairs.join(
            lines.selectExpr(f"entry.place AS {side}", f"line AS {side}_line"), side
        )
    return pairs.filter(is_close).select(F.col("later").alias("place"))
