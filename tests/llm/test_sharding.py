import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    row_multiset,
)
from tillroll.llm import queries, sharding


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_published_algorithm(spark):
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(random.Random(seed).getrandbits(64) - 2**63 for seed in range(500)),
    ]
    shard_counts = (1, 2, 3, 24, 1000, 1_000_000)
    df = spark.createDataFrame([(key,) for key in keys], "key long")
    for key, *shards in df.select(
        "key", *[sharding.jump_hash(F.col("key"), count) for count in shard_counts]
    ).collect():
        assert shards == [reference_jump_hash(key, count) for count in shard_counts]


def test_adding_shards_moves_minimal_rows_and_only_to_new_shards(spark):
    df = spark.range(30_000).withColumnRenamed("id", "doc_id")
    moved_counts = row_multiset(sharding.rows_to_move(df, 24, 30), "grown_shard")
    assert set(moved_counts) == {(shard,) for shard in range(24, 30)}
    assert all(
        count == pytest.approx(1000, rel=0.12) for count in moved_counts.values()
    )


def test_slots_are_contiguous_and_ordered_by_doc_id(
    spark, small_dir, corpus, as_on_a_cluster
):
    rows = queries.shard_assignment(spark, small_dir).collect()
    assert_contiguous_slots(rows)
    assert sorted(rows, key=lambda row: (row.shard, row.slot)) == sorted(
        rows, key=lambda row: (row.shard, row.doc_id)
    )
    assert all(row.grown_shard in (row.shard, 24) for row in rows)
    assert {row.shard for row in rows} == set(range(24)) and len(rows) == len(corpus)


def test_handles_edge_case_rows_and_empty_table(spark, odd_dir, odd_docs, vacant_dir):
    assignments_df = queries.shard_assignment(spark, odd_dir)
    contents = [(doc_id, (text or "").encode()) for doc_id, text, *_ in EDGE_CASE_ROWS]
    expected = Counter(
        (doc_id, len(content) + 8, zlib.crc32(content)) for doc_id, content in contents
    )
    assert row_multiset(assignments_df, "doc_id", "size", "text_crc32") == expected
    assert len(row_multiset(assignments_df, "doc_id", "shard")) == len(
        row_multiset(assignments_df, "doc_id")
    )
    assert_contiguous_slots(assignments_df.collect())
    assert_extra_columns_preserved(
        sharding.assign_shards(odd_docs, 3), replaced=("shard", "slot")
    )
    assert queries.shard_assignment(spark, vacant_dir).count() == 0


def test_writes_every_row_to_its_shard_partition(spark, odd_docs, tmp_path):
    docs = odd_docs.select("doc_id", "text")
    path = str(tmp_path / "shards")
    sharding.write_shards(docs, path, 4)
    assert row_multiset(spark.read.parquet(path)) == row_multiset(
        sharding.assign_shards(docs, 4).drop("slot")
    )
