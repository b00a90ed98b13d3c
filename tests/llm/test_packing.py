import bisect
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    row_multiset,
    create_documents_df,
    generate_text,
)
from tests.llm.test_token_files import checksum
from tillroll.llm import packing, queries
from tillroll.llm.tokenizing import resolve_vocabulary_path


def reference_chunks(rows):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path())
    chunks = Counter()
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        ends = sorted(range(len(ids), 0, -2048))
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            chunks[
                doc_id, chunk_index, start, end - start, checksum(ids[start:end])
            ] += 1
    return chunks


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def validated_sequence_lengths(packed_df, capacity):
    """Return each sequence's chunk lengths, asserting that the chunks are contiguous and fit within ``capacity``."""
    chunks_by_sequence = defaultdict(list)
    for row in packed_df.collect():
        chunks_by_sequence[row.sequence_id].append((row.offset, row.length))
    lengths_per_sequence = []
    for offsets, lengths in (
        zip(*sorted(chunks)) for chunks in chunks_by_sequence.values()
    ):
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
        lengths_per_sequence.append(sorted(lengths, reverse=True))
    return sorted(lengths_per_sequence, reverse=True)


def pack_lengths(spark, lengths, capacity):
    chunks_df = spark.createDataFrame([(length,) for length in lengths], "length long")
    return validated_sequence_lengths(packing.pack(chunks_df, capacity), capacity)


def test_packs_all_chunks_within_one_percent_of_sequential_best_fit(
    spark, small_dir, corpus, as_on_a_cluster
):
    packed_df = queries.packed_chunks(spark, small_dir)
    expected = reference_chunks([(row["doc_id"], row["text"]) for row in corpus])
    assert (
        row_multiset(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert len(
        validated_sequence_lengths(packed_df, 2048)
    ) <= 1.01 * best_fit_decreasing([chunk[3] for chunk in expected.elements()], 2048)


def test_assigns_chunks_by_best_fit_decreasing(spark):
    assert pack_lengths(spark, [90, 80, 70, 60, 30, 25, 10, 9], 100) == [
        [90, 10],
        [80, 9],
        [70, 30],
        [60, 25],
    ]


def test_many_small_equal_length_chunks_fill_whole_sequences(spark, as_on_a_cluster):
    assert len(pack_lengths(spark, [1] * 5000 + [51] * 20, 100)) == 61


@pytest.mark.parametrize("length", [0, 101, None])
def test_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError, match="no length"):
        pack_lengths(spark, [5, length], 100)


def test_handles_edge_case_rows_and_empty_input(spark, odd_dir, odd_docs, vacant_dir):
    packed_df = queries.packed_chunks(spark, odd_dir)
    assert row_multiset(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == reference_chunks(EDGE_CASE_ROWS)
    assert validated_sequence_lengths(packed_df, 2048)
    fixed_length_df = odd_docs.drop("length").selectExpr("*", "7 AS length")
    assert_extra_columns_preserved(
        packing.pack(fixed_length_df), replaced=("length", "offset")
    )
    assert queries.packed_chunks(spark, vacant_dir).count() == 0


def test_assembled_sequences_contain_each_chunk_at_its_offset(spark):
    packed_df = packing.pack(
        packing.tokenize_and_chunk(
            create_documents_df(
                spark, [generate_text(seed, 5 * seed) for seed in range(8)]
            ),
            64,
        ),
        64,
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        assert (
            sequences[chunk.sequence_id].ids[4 * chunk.offset :].startswith(chunk.ids)
        )
    assert all(
        len(np.frombuffer(row.ids, "<u4")) == sum(row.lengths) <= 64
        for row in sequences.values()
    )
