import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.conftest import settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    row_multiset,
    reference_component_roots,
)
from tillroll.llm import queries, simhash
from tillroll.llm.components import component_roots


def reference_fingerprint(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def all_pairs_components(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return reference_component_roots(
        len(fingerprints),
        np.argwhere(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
        ),
    )


def expected_rows(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    roots = all_pairs_components(fingerprints, 3)
    return Counter(
        (row[0], f"{fingerprint:016x}", rows[root][0])
        for row, fingerprint, root in zip(rows, fingerprints, roots)
    )


def test_components_match_all_pairs_reference(spark, small_dir, corpus):
    actual = row_multiset(
        queries.simhash_components(spark, small_dir),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == expected_rows([(row["doc_id"], row["text"]) for row in corpus])


def test_handles_edge_case_rows_and_empty_table(spark, odd_dir, vacant_dir):
    actual = row_multiset(
        queries.simhash_components(spark, odd_dir),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == expected_rows(EDGE_CASE_ROWS)
    assert queries.simhash_components(spark, vacant_dir).count() == 0


def test_deduplication_keeps_one_row_per_component(odd_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert row_multiset(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (-5, 1, 3, 6, 7, 8, 9, 10, 10, None)
    )
    assert_extra_columns_preserved(deduplicated_df)


@pytest.mark.parametrize(("max_distance", "max_cell"), [(3, 100), (1, 8), (5, 1024)])
def test_splitting_oversized_buckets_preserves_connectivity(
    spark, max_distance, max_cell
):
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(64) for _ in range(2)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, max_distance + 2)))
        for _ in range(900)
    ]
    fingerprints = np.array(
        sorted({rng.choice(centres) ^ mask for mask in flip_masks}), np.uint64
    )
    index_by_fingerprint = {
        fingerprint: i
        for i, fingerprint in enumerate(fingerprints.view(np.int64).tolist())
    }
    df = spark.createDataFrame(pa.table({"fingerprint": fingerprints.view(np.int64)}))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        edges = simhash.find_fingerprint_edges(
            df, max_distance, max_cell=max_cell
        ).collect()
    expected = all_pairs_components(fingerprints, max_distance)
    assert 2 < len(set(expected)) < len(fingerprints)
    assert (
        reference_component_roots(
            len(fingerprints),
            [
                (index_by_fingerprint[left], index_by_fingerprint[right])
                for left, right in edges
            ],
        )
        == expected
    )


def test_finds_components_of_long_paths_and_large_star_graph(spark):
    shuffled = random.Random(0).sample(range(40, 80), 40)
    edges = [
        *zip(range(39), range(1, 40)),
        *zip(shuffled, shuffled[1:]),
        *((299, leaf) for leaf in range(80, 300)),
    ]
    roots = dict(
        component_roots(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert [roots.get(node, node) for node in range(300)] == reference_component_roots(
        300, edges
    )
