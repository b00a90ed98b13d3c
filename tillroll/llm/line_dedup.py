"""Corpus-wide removal of exact and near-duplicate lines by edit distance, using only Spark expressions.

Exact duplicates are removed first. The distinct lines then go through the segment-partition join in ``edit_join``.
That join's index is first probed with hashes only, which rules out most lines without shuffling their text.
Lines long enough for a higher threshold are deduplicated on their full text and joined by length band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bloom import bloom_filter_by_key
from tillroll.llm.documents import DOC_KEY, key_columns, unwrap_rows, wrap_rows
from tillroll.llm.edit_join import (
    find_near_duplicate_lines,
    find_near_duplicate_lines_in_bands,
    generate_probes,
)
from tillroll.llm.expressions import let, named_struct
from tillroll.llm.length_bands import LengthBand, length_bands
from tillroll.llm.steps import stored, materialize_with_cleanup

MAX_EDITS = 2
# For prose: near-duplicate paragraphs differ by whole words, so about 5% of the characters may change.
CHARS_PER_EDIT = 20
# Below this length, one or two edits produce a different line rather than a duplicate: "Chapter 3", "Chapter 14".
MIN_CHARS = 12
# Approximate per-task limit on how many lines with a shared segment each line is compared against.
TILE_LINES = 1000


def dedup_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_chars: int = MIN_CHARS,
    tile_lines: int = TILE_LINES,
    *,
    chars_per_edit: int | None = None,
) -> DataFrame:
    """Remove from ``text`` every line that equals an earlier line or is within ``max_edits`` of one.

    Lines are split on ``\\n`` and ordered by ``doc_id`` (nulls last), then by position. Fuzzy matching applies only
    between lines of at least ``min_chars`` characters; an earlier line counts even if it is itself removed. Adds
    ``n_lines`` and the removal counts ``n_exact_lines`` and ``n_near_lines``. ``tile_lines`` only affects performance.

    With ``chars_per_edit``, the threshold rises above ``max_edits`` to one edit per that many characters of the shorter
    line, rounded down to a value in ``length_bands.BAND_EDITS`` (at most 30).

    Every row is returned. Blank lines are neither counted nor removed, so null and empty texts are unchanged.
    Rows with the same id and text are treated as one document and get the same result. Input columns with the same
    names as the count columns are overwritten.
    """
    output_cols = {
        name: F.col("result")[name]
        for name in ("text", "n_lines", "n_exact_lines", "n_near_lines")
    }
    return unwrap_rows(
        _rewrite_documents(docs, max_edits, min_chars, tile_lines, chars_per_edit),
        output_cols,
    )


def drop_repeated_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_chars: int = MIN_CHARS,
    tile_lines: int = TILE_LINES,
    *,
    chars_per_edit: int | None = None,
) -> DataFrame:
    """Apply :func:`dedup_lines` without adding columns, update ``n_chars``, and drop rows that lose all lines."""
    rewritten = _rewrite_documents(
        docs, max_edits, min_chars, tile_lines, chars_per_edit
    )
    updates = {"text": F.col("result.text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.length("result.text").cast(
            docs.schema["n_chars"].dataType
        )
    has_remaining_lines = F.coalesce(F.size("kept") > 0, F.lit(False))
    had_lines = F.coalesce(_is_non_blank(F.col("row.text")), F.lit(False))
    return unwrap_rows(rewritten.filter(has_remaining_lines | ~had_lines), updates)


def _rewrite_documents(
    docs: DataFrame,
    max_edits: int,
    min_chars: int,
    tile_lines: int,
    chars_per_edit: int | None,
) -> DataFrame:
    decisions = materialize_with_cleanup(
        lambda: _decisions(docs, max_edits, min_chars, tile_lines, chars_per_edit)
    )
    kept_indices = F.coalesce("kept", F.array().cast("array<int>"))
    n_near = F.coalesce("n_near", F.lit(0))

    def rewrite_text(lines: Column) -> Column:
        def build_result(blank_indices: Column) -> Column:
            kept_lines = F.transform(
                F.sort_array(F.concat(kept_indices, blank_indices)), lambda i: lines[i]
            )
            n_lines = F.coalesce(F.size(lines) - F.size(blank_indices), F.lit(0)).cast(
                "long"
            )
            n_exact = n_lines - F.size(kept_indices) - n_near
            return named_struct(
                text=F.array_join(kept_lines, "\n"),
                n_lines=n_lines,
                n_exact_lines=n_exact,
                n_near_lines=n_near,
            )

        index_if_blank = F.transform(
            lines, lambda line, i: F.when(~_is_non_blank(line), i)
        )
        return let(F.filter(index_if_blank, lambda i: i.isNotNull()), build_result)

    joined = wrap_rows(docs).join(decisions, DOC_KEY, "left")
    return joined.withColumn("result", let(F.split("row.text", "\n"), rewrite_text))


def _decisions(
    docs: DataFrame,
    max_edits: int,
    min_chars: int,
    tile_lines: int,
    chars_per_edit: int | None,
) -> DataFrame:
    """Return each document's line numbers to keep (``kept``) and its near-duplicate count (``n_near``)."""
    bands = [] if chars_per_edit is None else length_bands(chars_per_edit, max_edits)
    # A line just below the first band can match a line just inside it.
    lines = stored(
        _distinct_lines(
            docs, max_edits, bands[0].least - 1 + max_edits if bands else None
        )
    )
    keyed_lines = lines.filter(
        (F.col("length") >= min_chars) & F.col("key_0").isNotNull()
    )
    near_dups = _find_near_duplicates(docs, keyed_lines, max_edits, tile_lines)
    near_dups = stored(
        near_dups.union(
            _find_long_near_duplicates(docs, bands, min_chars, tile_lines)
        ).distinct()
        if bands
        else near_dups
    )
    first_occurrences = lines.select("place").join(
        near_dups.withColumn("is_near", F.lit(True)), "place", "left"
    )
    return first_occurrences.groupBy(*[f"place.{name}" for name in DOC_KEY]).agg(
        F.collect_list(F.when(F.col("is_near").isNull(), F.col("place.number"))).alias(
            "kept"
        ),
        F.count("is_near").alias("n_near"),
    )


def _is_non_blank(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\n\x0b\f\r")) != ""


def _explode_non_blank_lines(docs: DataFrame) -> DataFrame:
    return (
        docs.select(*key_columns(), "text")
        .select(*DOC_KEY, F.posexplode(F.split("text", "\n")).alias("number", "line"))
        .filter(_is_non_blank(F.col("line")))
        .select(
            F.struct(*DOC_KEY, "number").alias("place"),
            "line",
            F.length("line").alias("length"),
        )
    )


def _distinct_lines(
    docs: DataFrame, max_edits: int, max_keyed_length: int | None
) -> DataFrame:
    """Deduplicate lines by 128-bit hash, returning each one's first occurrence (``place``), ``length`` and keys.

    The probe keys are null for lines longer than ``max_keyed_length`` characters.
    """
    is_keyed = (
        F.lit(True) if max_keyed_length is None else F.col("length") <= max_keyed_length
    )
    hashed = _explode_non_blank_lines(docs).select(
        F.xxhash64("line").alias("line_hash"),
        F.xxhash64("length", "line").alias("second_hash"),
        "length",
        *[
            F.when(is_keyed, probe.key()).alias(f"key_{i}")
            for i, probe in enumerate(generate_probes(max_edits))
        ],
        "place",
    )
    return (
        hashed.groupBy(*hashed.columns[:-1])
        .agg(F.min("place").alias("place"))
        .drop("second_hash")
    )


def _find_near_duplicates(
    docs: DataFrame, lines: DataFrame, max_edits: int, tile_lines: int
) -> DataFrame:
    """Return the ``place`` of each distinct line that is within ``max_edits`` of an earlier one."""
    return find_near_duplicate_lines(
        _fetch_line_text(docs, _find_candidate_line_numbers(lines, max_edits)),
        max_edits,
        tile_lines,
    )


def _find_long_near_duplicates(
    docs: DataFrame, bands: list[LengthBand], min_chars: int, tile_lines: int
) -> DataFrame:
    """Return the ``place`` of each distinct line in ``bands`` that has an earlier near-duplicate in ``bands``."""
    lines = _explode_non_blank_lines(docs).filter(
        F.col("length") >= max(min_chars, bands[0].least)
    )
    # Sort by length so that a scan of some bands can skip the stored pages of the others.
    first_occurrences = (
        lines.groupBy("length", "line")
        .agg(F.min("place").alias("place"))
        .sortWithinPartitions("length")
    )
    return find_near_duplicate_lines_in_bands(first_occurrences, bands, tile_lines)


def _find_candidate_line_numbers(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return, per document, the ``numbers`` of the lines on either side of an index match with another line.

    The index has one row per key, so the join never enumerates pairs. When a key has several entries, each of them
    detects the match with its own probe.
    """
    probes_by_col = {
        f"key_{i}": probe for i, probe in enumerate(generate_probes(max_edits))
    }
    index_cols = [name for name, probe in probes_by_col.items() if probe.is_own]
    entries = lines.select("line_hash", F.explode(F.array(*index_cols)).alias("key"))
    index = stored(
        entries.groupBy("key").agg(
            F.count("*").alias("entries"), F.min("line_hash").alias("owner")
        )
    )
    hits = lines.select(
        "line_hash", F.explode(F.array(*probes_by_col)).alias("key")
    ).join(index, "key")
    non_self_hits = hits.filter("entries > 1 OR owner <> line_hash")
    candidate_hashes = non_self_hits.selectExpr(
        "explode(array(line_hash, owner)) AS line_hash"
    )
    positions = lines.join(candidate_hashes.distinct(), "line_hash", "semi").select(
        "place.*"
    )
    return stored(
        positions.groupBy(*DOC_KEY).agg(F.collect_list("number").alias("numbers"))
    )


def _fetch_line_text(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``place`` and ``line`` for the ``candidates``, without shuffling the text of other documents."""

    def select_lines(lines: Column) -> Column:
        return F.transform("numbers", lambda i: named_struct(number=i, line=lines[i]))

    texts = bloom_filter_by_key(
        docs.select(*key_columns(), "text"), candidates, DOC_KEY
    ).join(candidates, DOC_KEY)
    selected = texts.select(
        *DOC_KEY, F.inline(let(F.split("text", "\n"), select_lines))
    ).distinct()
    return selected.select(F.struct(*DOC_KEY, "number").alias("place"), "line")
