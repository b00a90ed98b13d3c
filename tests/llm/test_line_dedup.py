import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    row_multiset,
    create_documents_df,
    generate_text,
    write_tables,
)
from tillroll.llm import edit_join, length_bands, line_dedup, queries
from tillroll.llm.edit_distance import (
    banded_distance,
    letter_pair_sketch,
    letter_sketch,
)
from tillroll.session import scratch_folder
from tillroll.sources import files


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def add_random_edits(rng, line, n_edits, alphabet="abé😀"):
    """Simulate typos by applying up to ``n_edits`` random insertions, deletions or substitutions."""
    for _ in range(n_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos] + rng.choice(["", *alphabet]) + line[pos + rng.randint(0, 1) :]
        )
    return line


def brute_force_line_dedup(texts, max_edits, min_chars):
    seen, results = set(), Counter()
    for doc_id, text in enumerate(texts):
        retained_lines, counts = [], Counter()
        for line in text.split("\n"):
            candidates = (
                other for other in seen if min(len(line), len(other)) >= min_chars
            )
            if not line.strip():
                retained_lines.append(line)
                continue
            if line in seen:
                counts["exact"] += 1
            elif any(
                abs(len(line) - len(other)) <= max_edits >= levenshtein(line, other)
                for other in candidates
            ):
                counts["near"] += 1
            else:
                counts["kept"] += 1
                retained_lines.append(line)
            seen.add(line)
        results[
            doc_id,
            "\n".join(retained_lines),
            counts.total(),
            counts["exact"],
            counts["near"],
        ] += 1
    return results


@pytest.mark.parametrize("threshold", [0, 1, 2, 5])
def test_banded_distance_and_sketch_bounds_agree_with_levenshtein(spark, threshold):
    rng = random.Random(threshold)
    lines = [
        "".join(
            rng.choices(
                "abé😀"[: rng.randint(1, 4)], k=rng.choice([0, 1, 3, 8, 20, 90])
            )
        )
        for _ in range(1500)
    ]
    pairs = [
        sorted(
            (line, add_random_edits(rng, line, rng.randint(0, 2 * threshold + 2))),
            key=len,
        )
        for line in lines
    ]
    shorter = F.col("shorter")
    longer = F.col("longer")
    hamming_distances = [
        F.bit_count(sketch(shorter).bitwiseXOR(sketch(longer)))
        for sketch in (letter_sketch, letter_pair_sketch)
    ]
    pairs_df = spark.createDataFrame(pairs, "shorter string, longer string")
    rows = pairs_df.select(
        "*", banded_distance(shorter, longer, threshold), *hamming_distances
    ).collect()
    for left, right, actual, unigram_hamming, bigram_hamming in rows:
        distance = levenshtein(left, right)
        assert actual == min(distance, threshold + 1), (left, right)
        assert not left or unigram_hamming + len(right) - len(left) <= 2 * distance
        assert not left or bigram_hamming + len(right) - len(left) <= 4 * distance


@pytest.mark.parametrize(
    ("max_edits", "min_chars", "tile_lines"), [(2, 12, 1000), (1, 1, 1000), (3, 1, 4)]
)
def test_edit_join_matches_brute_force(spark, max_edits, min_chars, tile_lines):
    rng = random.Random(max_edits)
    base_lines = [
        "",
        " ",
        "ab",
        "abab",
        "a" * 14,
        *(generate_text(seed, 4) for seed in range(25)),
    ]
    lines = [
        add_random_edits(rng, rng.choice(base_lines), rng.randint(0, 4))
        for _ in range(300)
    ]
    texts = ["\n".join(lines[i : i + 5]) for i in range(0, 300, 5)]
    expected = brute_force_line_dedup(texts, max_edits, min_chars)
    assert sum(row[4] for row in expected) > 40
    assert (
        row_multiset(
            line_dedup.dedup_lines(
                create_documents_df(spark, texts), max_edits, min_chars, tile_lines
            )
        )
        == expected
    )


def generate_log_line(seed, n_digits):
    """Generate a synthetic log line with two random numeric fields."""
    user, visit = (
        random.Random(f"{seed} {field}").randrange(10**n_digits) for field in range(2)
    )
    return f"User {user} has signed in again, visit {visit}."


def test_repartitioning_templated_lines_preserves_all_matches(spark):
    texts = [generate_log_line(seed, 3) for seed in range(150)]
    expected = brute_force_line_dedup(texts, 2, 12)
    assert 5 < sum(row[4] for row in expected) < 100
    assert (
        row_multiset(
            line_dedup.dedup_lines(create_documents_df(spark, texts), tile_lines=20)
        )
        == expected
    )


def test_bucket_size_is_bounded_for_templated_lines(spark):
    lines_df = spark.createDataFrame(
        [(seed, generate_log_line(seed, 9)) for seed in range(5000)],
        "entry long, line string",
    )
    buckets_df = edit_join._build_buckets(
        lines_df.withColumn("is_open", F.lit(True)), 2, 100
    )
    bucket_sizes_df = buckets_df.filter("is_indexed").groupBy("key").count()
    assert bucket_sizes_df.agg(F.max("count")).first()[0] <= 100


def test_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(0)
    original = generate_text(0, 12)
    variants = list(
        dict.fromkeys(
            [original, *(add_random_edits(rng, original, 2) for _ in range(4000))]
        )
    )
    # The outliers share a segment with the cluster, but are near duplicates only of each other.
    outliers = [f"{original[:-6]}######", f"{original[:-6]}#####?"]
    generate_pairs = edit_join._meetings
    pair_counts = []

    def record_pair_count(*args):
        pairs_df = generate_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(edit_join, "_meetings", record_pair_count)
    deduped_df = line_dedup.drop_repeated_lines(
        create_documents_df(spark, [*variants, *outliers]), tile_lines=20
    )
    assert row_multiset(deduped_df, "text") == Counter([(original,), (outliers[0],)])
    assert sum(pair_counts) < 20 * len(variants)


def test_handles_edits_at_both_ends_of_very_long_line(spark):
    line = LONG_TEXT.replace("\n", " ")
    docs = create_documents_df(
        spark, [line, f"#{line[:-1]}!", f"?{line[1:500]}?{line[500:]}?"]
    )
    assert row_multiset(
        line_dedup.dedup_lines(docs), "doc_id", "n_near_lines"
    ) == Counter([(0, 0), (1, 1), (2, 0)])


def test_paragraph_with_one_word_replaced_is_near_duplicate(spark, tmp_path):
    words = generate_text(0, 80).split()
    texts = [
        " ".join(words),
        " ".join([*words[:40], "otherwise", *words[41:]]),
        "Posted on 1 May",
        "Posted on 1 June",
    ]
    data_dir = write_tables(
        tmp_path, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)], []
    )
    actual = row_multiset(
        queries.deduplicated_lines(spark, data_dir), "doc_id", "n_near_lines"
    )
    assert actual == Counter([(0, 0), (1, 1), (2, 0), (3, 0)])
    deduped_df = corpus_pipeline.remove_repeated_lines(
        spark, create_documents_df(spark, texts), data_dir
    )
    assert row_multiset(deduped_df, "doc_id") == Counter([(0,), (2,), (3,)])


def test_length_scaled_threshold_matches_brute_force_at_band_boundaries(
    spark, monkeypatch
):
    # Set the cutoff so that both pair verification code paths are exercised.
    monkeypatch.setattr(edit_join, "COMPILED_CHARS", 610)
    rng = random.Random(0)
    thresholds = [2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 25, 30]
    lines = []
    for edits in thresholds:
        for length_offset in (-1, 0, 2 * edits):
            line = generate_text(len(lines), 200)[: 20 * edits + length_offset]
            variants = [
                line,
                *(
                    add_random_edits(rng, line, rng.randint(1, edits + 3))
                    for _ in range(4)
                ),
            ]
            variants += ["#" * edits + line, line + "?" * (edits + 1), line[edits:]]
            lines += rng.sample(variants, len(variants))
    docs = create_documents_df(spark, list(dict.fromkeys(lines)))
    shorter_length = F.least(F.length("text"), F.length("earlier"))
    max_edits = F.greatest(
        F.lit(2), *[F.when(shorter_length >= 20 * edits, edits) for edits in thresholds]
    )
    pairs_df = docs.join(
        docs.toDF("other", "earlier"),
        F.expr("other < doc_id AND abs(len(text) - len(earlier)) <= 30"),
    )
    expected = row_multiset(
        pairs_df.filter(F.levenshtein("text", "earlier") <= max_edits)
        .select("doc_id")
        .distinct()
    )
    assert 100 < len(expected) < 240
    result_df = line_dedup.dedup_lines(docs, tile_lines=5, chars_per_edit=20)
    assert row_multiset(result_df.filter("n_near_lines = 1"), "doc_id") == expected


def test_edit_distance_skips_common_prefix_and_suffix(spark, monkeypatch):
    original_call_function = F.call_function
    line = generate_text(0, 400)[:1000]

    def call_with_length_check(name, *args):
        result = original_call_function(name, *args)
        if name != "levenshtein":
            return result
        return F.when(F.length(args[1]) <= 31, result).otherwise(
            F.raise_error("Shared text was compared")
        )

    monkeypatch.setattr(F, "call_function", call_with_length_check)
    # Build synthetic corrupted copies by substituting characters in the middle of the line.
    pairs = [
        (edits, line, line[:500] + "😀" * edits + line[500 + edits :])
        for edits in (0, 1, 30, 31)
    ]
    is_within_threshold = edit_join._is_within_edit_threshold(
        F.col("shorter"), F.col("longer"), length_bands.length_bands(20, 2)
    )
    pairs_df = spark.createDataFrame(pairs, "edits int, shorter string, longer string")
    assert row_multiset(pairs_df.filter(is_within_threshold), "edits") == Counter(
        [(0,), (1,), (30,)]
    )


def generate_paragraph_variants(spark, n_variants):
    """Return synthetic variants of one paragraph and the ids of those within 10 edits of an earlier variant."""
    rng = random.Random(0)
    words = generate_text(0, 60)[:220].split()
    texts = [
        " ".join(word[::-1] if rng.random() < 0.12 else word for word in words)
        for _ in range(n_variants)
    ]
    docs = create_documents_df(spark, list(dict.fromkeys(texts)))
    pairs_df = docs.join(
        docs.toDF("other", "earlier"),
        F.expr("other < doc_id AND levenshtein(text, earlier, 10) >= 0"),
    )
    return docs, row_multiset(pairs_df.select("doc_id").distinct())


def test_batches_cover_each_segment_once_within_filter_capacity(spark, monkeypatch):
    monkeypatch.setattr(length_bands, "KEYS_PER_SHARE", 100)
    lines_df = spark.range(320).selectExpr(
        "CASE WHEN id < 30 THEN 60 WHEN id < 70 THEN 99 ELSE 100 END AS length"
    )
    batches = length_bands.shares(lines_df, length_bands.length_bands(20, 2))
    assignments = [
        (band.edits, i, batch.part)
        for batch in batches
        for band, indices in batch.segments.items()
        for i in indices
    ]
    n_partitions = {3: 1, 4: 1, 5: 3}
    assert assignments == [
        (edits, i, part)
        for edits in n_partitions
        for i in range(edits + 1)
        for part in range(n_partitions[edits])
    ]
    assert max(batch.keys for batch in batches) <= 100


def test_batched_search_finds_all_matches(spark, monkeypatch):
    band = length_bands.length_bands(20, 2)[0]
    lines = [generate_text(seed, 20)[:60] for seed in range(40)]
    split_batches = [
        length_bands.SegmentBatch({band: [3]}, 40, part, 2) for part in range(2)
    ]
    monkeypatch.setattr(
        edit_join,
        "shares",
        lambda *_: [length_bands.SegmentBatch({band: [0, 1, 2]}, 240), *split_batches],
    )
    # Synthetic typos leave only one of the four segments intact in each variant.
    variants = [
        "".join(
            "#" if pos % 15 == 7 and pos // 15 != i % 4 else char
            for pos, char in enumerate(line)
        )
        for i, line in enumerate(lines)
    ]
    lines_df = spark.createDataFrame(
        list(enumerate([*lines, *variants])), "place long, line string"
    )
    assert row_multiset(
        edit_join.find_near_duplicate_lines_in_bands(lines_df, [band], 1000)
    ) == Counter((i,) for i in range(40, 80))


def test_long_line_probe_window_is_bounded_by_edits_at_nearer_end(spark):
    batch = length_bands.SegmentBatch(
        {length_bands.length_bands(20, 2)[-1]: list(range(31))}, 31
    )
    lines_df = spark.createDataFrame(
        [(0, generate_text(0, 400)[:1000], 1000)], "id long, line string, length int"
    )
    assert (
        length_bands._explode_segments(lines_df, batch)
        .selectExpr("sum(high - low + 1)")
        .first()[0]
        == 16**2 + 15**2
    )


@pytest.mark.parametrize("chars_per_edit", [2, 20])
def test_any_intact_segment_matches_at_maximum_shift(spark, chars_per_edit):
    bands = [
        band
        for band in length_bands.length_bands(chars_per_edit, 0)
        if band.edits in (1, 3, 4, 25, 30)
    ]
    rng, alphabet, texts = (
        random.Random(0),
        [chr(code) for code in range(0x20000, 0x110000)],
        [],
    )
    for band in bands:
        width = band.least // (band.edits + 1)
        lengths = (band.least, band.least + band.edits, min(band.most, 2000))
        for length, intact_segment, repeats_before, repeats_after in product(
            lengths, range(band.edits + 1), (0, 2), (0, 2)
        ):
            line = rng.sample(alphabet, length)
            variant = list(line)
            # Synthetic typos delete or duplicate one character in every segment but one.
            for segment in set(range(band.edits + 1)) - {intact_segment}:
                start = (
                    segment * width
                    if 2 * segment <= band.edits
                    else length - (band.edits + 1 - segment) * width
                )
                variant[start + width // 2] *= (
                    repeats_before if segment < intact_segment else repeats_after
                )
            if band.least <= min(length, len("".join(variant))) <= band.most:
                texts += ["".join(line), "".join(variant)]
    lines_df = spark.createDataFrame(
        list(enumerate(texts)), "id long, line string"
    ).withColumn("length", F.length("line"))
    batch = length_bands.SegmentBatch(
        {band: list(range(band.edits + 1)) for band in bands}, 31 * len(texts)
    )
    grouped_buckets = length_bands.build_segment_buckets(lines_df, batch).groupBy(
        "key", F.expr("id DIV 2 AS pair")
    )
    matched_df = grouped_buckets.agg(
        F.expr("count(*) = 2 AND bool_or(is_indexed) AS met")
    ).filter("met")
    assert set(row_multiset(matched_df, "pair")) == {
        (pair,) for pair in range(len(texts) // 2)
    }


@pytest.fixture
def broadcasts(monkeypatch):
    """Record each broadcast DataFrame's row count and the number of 64-bit words in its ``array<bigint>`` pages."""
    original_broadcast, sizes = F.broadcast, []

    def record_broadcast_size(df):
        size_exprs = [
            f"size({name})" for name, dtype in df.dtypes if dtype == "array<bigint>"
        ]
        sizes.append(
            df.selectExpr(
                "count(*) AS rows", f"sum({' + '.join(size_exprs) or 0}) AS words"
            ).first()
        )
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", record_broadcast_size)
    return sizes


def test_broadcast_filter_for_full_batch_is_under_8_mib(spark, broadcasts):
    band = length_bands.length_bands(20, 2)[0]
    line = generate_text(0, 20)[:60]
    rows = [(0, line, 60), (1, f"{line}!", 61), (2, "#" * 60, 60)]
    lines_df = spark.createDataFrame(rows, "id long, line string, length int")
    batch = length_bands.SegmentBatch({band: [0, 1, 2, 3]}, length_bands.KEYS_PER_SHARE)
    assert row_multiset(
        length_bands.build_segment_buckets(lines_df, batch), "key", "id"
    ) == Counter([(0, 0), (0, 1)])
    assert 0 < 8 * max(size.words for size in broadcasts) < 8 * 2**20


def test_broadcast_row_count_does_not_grow_with_near_duplicates(spark, broadcasts):
    lines_df = spark.range(2000).selectExpr(
        "id AS place", "concat(sha2(string(id DIV 2), 256), id % 2) AS line"
    )
    duplicates_df = edit_join.find_near_duplicate_lines_in_bands(
        lines_df, length_bands.length_bands(20, 2)[:1], 1000
    )
    assert row_multiset(duplicates_df) == Counter((i,) for i in range(1, 2000, 2))
    assert max(size.rows for size in broadcasts) <= 2


def test_loose_cluster_is_searched_without_materializing_all_pairs(spark, monkeypatch):
    docs, expected = generate_paragraph_variants(spark, 300)
    original_later_where = edit_join._later_where
    pair_counts = []

    def record_pair_count(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_later_where(pairs_df, *args)

    monkeypatch.setattr(edit_join, "_later_where", record_pair_count)
    duplicates_df = edit_join.find_near_duplicate_lines_in_bands(
        docs.toDF("place", "line"), length_bands.length_bands(20, 2), 50
    )
    assert 20 < len(expected) < 250
    assert row_multiset(duplicates_df) == expected
    assert sum(pair_counts) <= 300


def test_cleanup_removes_only_intermediate_scratch_dirs(spark, monkeypatch, tmp_path):
    scratch_dirs = []

    def record_scratch_dir(*args):
        scratch_dirs.append(scratch_folder(*args))
        return scratch_dirs[-1]

    monkeypatch.setattr("tillroll.llm.steps.scratch_folder", record_scratch_dir)
    result_df = line_dedup.dedup_lines(
        create_documents_df(spark, [generate_text(0, 40), f"{generate_text(0, 40)}!"]),
        chars_per_edit=20,
    )
    assert row_multiset(result_df, "doc_id", "n_near_lines") == Counter(
        [(0, 0), (1, 1)]
    )
    assert [path for path in scratch_dirs if files.exists(spark, path)] == scratch_dirs[
        -1:
    ]
    files.remove_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_deduplicated_sample_corpus_has_no_duplicate_lines(spark, small_dir, corpus):
    rows = queries.deduplicated_lines(spark, small_dir).collect()
    input_lines, output_lines = (
        [line for row in dataset for line in row["text"].split("\n") if line.strip()]
        for dataset in (corpus, rows)
    )
    assert (
        len(output_lines)
        == len(set(output_lines))
        == len(set(input_lines)) - sum(row.n_near_lines for row in rows)
    )
    assert sum(row.n_exact_lines for row in rows) == len(input_lines) - len(
        set(input_lines)
    )


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, vacant_dir):
    result_df = line_dedup.dedup_lines(odd_docs)
    assert row_multiset(result_df, "doc_id", "text") == Counter(
        (doc_id, "" if doc_id == 2 else text) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert set(
        row_multiset(
            result_df.filter("doc_id IN (3, 4, 5)"),
            "n_lines",
            "n_exact_lines",
            "n_near_lines",
        )
    ) == {(0, 0, 0)}
    assert_extra_columns_preserved(result_df, replaced=("n_lines",))
    assert queries.deduplicated_lines(spark, vacant_dir).count() == 0


def test_filter_drops_emptied_documents_and_updates_n_chars(spark):
    docs = create_documents_df(
        spark,
        ["Posted on 1 May", "Posted on 12 May\n\nNew", "Posted on 1 May\n", None, " "],
    )
    deduped_df = line_dedup.drop_repeated_lines(
        docs.withColumn("n_chars", F.length("text"))
    )
    assert row_multiset(deduped_df) == Counter(
        [(0, "Posted on 1 May", 15), (1, "\nNew", 4), (3, None, None), (4, " ", 1)]
    )
