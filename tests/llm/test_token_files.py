import os
import zlib
from collections import Counter
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    create_documents_df,
    generate_text,
)
from tillroll.llm import grammar, queries
from tillroll.llm.grammar import Grammar, compress
from tillroll.llm.token_files import TokenFiles, write_token_files
from tillroll.llm.tokenizing import Encoder, encoder, resolve_vocabulary_path

FRAGMENTS = [
    *"aZ7 \n\t\r.,!'é×ß中😀\x85\xa0 　\x1c\x00",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
POSITIONS = st.integers(0, 300)


@pytest.fixture(scope="module")
def tokenize():
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@settings(max_examples=1500, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(tokenize, texts):
    ids, offsets = encoder(resolve_vocabulary_path()).encode(
        pa.array(["skipped", *texts])[1:], 0
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        tokenize(text) for text in texts
    ]


def test_latin_characters_within_words_match_reference_tokenizer(tokenize):
    texts = [f"to a{chr(code_point)}b {chr(code_point)}" for code_point in range(0x180)]
    ids, offsets = encoder(resolve_vocabulary_path()).encode(pa.array(texts), 0)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        tokenize(text) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "It's  SPLIT, otherwise.!"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert Encoder(path).encode(pa.array([text]))[0].tolist() == expected


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 1, 70_000]), max_size=300),
    st.integers(2, 4),
    POSITIONS,
    POSITIONS,
)
def test_serialized_grammar_round_trips_any_range(ids, min_uses, start, stop):
    deserialized = Grammar.from_bytes(
        compress(np.array(ids, np.uint32), min_uses).to_bytes()
    )
    assert deserialized.expand().tolist() == ids
    assert deserialized.expand(start, stop).tolist() == ids[start:stop]


def test_most_frequent_pair_becomes_first_rule():
    compressed = compress(np.array([5, 6, 7, 5, 6, 7, 9, 5, 6]), min_uses=2)
    assert compressed.alphabet.tolist() == [5, 6, 7, 9]
    assert compressed.rules.tolist() == [[0, 1], [4, 2]]
    assert compressed.rule_lengths.tolist() == [2, 3]
    assert compressed.sequence.tolist() == [5, 5, 3, 4]


def test_compresses_runs_and_repeated_sequences():
    assert len(compress(np.zeros(100_001, np.uint32)).to_bytes()) < 200
    assert len(compress(np.tile(np.arange(5000), 6)).sequence) < 20


def test_fallback_sort_for_wide_pairs_matches_packed_sort():
    pairs = np.array([7, 3, 7, 1])
    positions = np.arange(4)
    assert np.array_equal(
        grammar._sort_by_pair(pairs, positions, 2**62),
        grammar._sort_by_pair(pairs, positions, 8),
    )


def test_token_files_round_trip_all_documents_in_order(
    spark, small_dir, corpus, tokenize, as_on_a_cluster
):
    encoded = [tokenize(row["text"]) for row in corpus]
    start_offsets = accumulate(map(len, encoded), initial=0)
    expected = Counter(
        (row["doc_id"], start, len(ids), checksum(ids))
        for row, ids, start in zip(corpus, encoded, start_offsets)
    )
    assert row_multiset(queries.token_file_checksums(spark, small_dir)) == expected


def test_handles_edge_case_rows_and_empty_table(spark, odd_dir, vacant_dir, tokenize):
    rows = sorted(
        queries.token_file_checksums(spark, odd_dir).collect(),
        key=lambda row: row.start,
    )
    encoded = [(doc_id, tokenize(text)) for doc_id, text, *_ in EDGE_CASE_ROWS]
    expected = Counter((doc_id, len(ids), checksum(ids)) for doc_id, ids in encoded)
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in rows) == expected
    )
    assert [row.doc_id for row in rows] == [
        -5,
        1,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        10,
        10,
        None,
        None,
    ]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    assert queries.token_file_checksums(spark, vacant_dir).count() == 0


def test_random_access_by_document_and_by_position(spark, tmp_path, tokenize):
    texts = [generate_text(seed, 100) for seed in range(30)]
    write_token_files(
        create_documents_df(spark, texts), str(tmp_path / "ids"), shard_tokens=2000
    )
    files = TokenFiles(spark, str(tmp_path / "ids"))
    token_stream = list(chain.from_iterable(map(tokenize, texts)))
    assert {row.doc_id: row.ids for row in files.documents().collect()} == dict(
        enumerate(map(tokenize, texts))
    )
    assert [row.ids for row in files.document(17).collect()] == [tokenize(texts[17])]
    parts = sorted(files.window(1500, 5000).collect())
    assert len(parts) > 1 and parts[0].start == 1500
    assert [token for part in parts for token in part.ids] == token_stream[1500:5000]


def test_default_size_shards_are_smaller_than_16_bit_encoding(
    spark, small_dir, tmp_path
):
    write_token_files(
        queries.read(spark, small_dir, "documents"), str(tmp_path / "ids")
    )
    shards = TokenFiles(spark, str(tmp_path / "ids")).shards
    assert shards.selectExpr("sum(length(grammar)) / sum(n_tokens)").first()[0] < 1.5
