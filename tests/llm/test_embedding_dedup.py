from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import row_multiset, reference_component_roots
from tillroll.llm import embedding_dedup, proximity_graph, queries
from tillroll.llm.batches import from_matrix
from tillroll.llm.cluster_shards import overlapping_shards
from tillroll.llm.proximity_graph import normalize_rows


def rotate_vectors(rng, vectors, cosines):
    """Rotate each unit vector in a random direction so it has the given cosine similarity to the original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def search_and_compare(spark, vectors, labels, **options):
    """Return the search results sorted by id, along with brute-force link counts and component roots."""
    vectors = vectors.astype(np.float32)
    table = pa.table(
        {
            "vec_id": range(len(vectors)),
            "embedding": from_matrix(vectors),
            "label": labels,
        }
    )
    rows = (
        embedding_dedup.find_near_duplicate_vectors(
            spark.createDataFrame(table), **options
        )
        .orderBy("vec_id")
        .collect()
    )
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    return (
        rows,
        adjacency.sum(axis=1) - 1,
        reference_component_roots(len(vectors), np.argwhere(adjacency)),
    )


def test_robust_prune_keeps_nearest_neighbour_in_each_direction():
    angles = np.radians([0, 10, 20, 30, -15, -25])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    candidates = np.arange(6)[None] > 0
    assert np.flatnonzero(
        proximity_graph.robust_prune(points, np.array([0]), candidates, 4)
    ).tolist() == [1, 4]


def test_greedy_search_finds_neighbours_of_unindexed_queries_in_sparse_graph():
    rng = np.random.default_rng(0)
    points = normalize_rows(rng.normal(size=(1000, 64)))
    edges = proximity_graph.build_graph(points, 16, 16)
    query_vectors = rotate_vectors(rng, points, np.full(1000, 0.93))
    expanded = proximity_graph.greedy_search(
        points, edges, query_vectors, proximity_graph.find_medoids(points), 16
    )
    assert edges.sum(axis=1).max() <= 16 and not edges.diagonal().any()
    assert expanded.diagonal().mean() > 0.9 and expanded.mean() < 0.05


def test_recalls_near_threshold_pairs_across_shards_without_false_positives(spark):
    rng = np.random.default_rng(1)
    originals = normalize_rows(rng.normal(size=(1500, 64)))
    vectors = np.vstack(
        [originals, 3 * rotate_vectors(rng, originals, rng.uniform(0.92, 0.96, 1500))]
    )
    rows, n_links, roots = search_and_compare(
        spark, vectors, (rng.random(3000) < 0.1).astype(int), max_shard=200
    )
    actual_n_links = np.array([row.n_links for row in rows])
    assert (
        actual_n_links <= n_links
    ).all() and actual_n_links.sum() >= 0.95 * n_links.sum()
    assert all(roots[row.component_id] == roots[row.vec_id] for row in rows)
    assert rows[0].audit_recall == pytest.approx(
        actual_n_links.sum() / n_links.sum(), abs=0.02
    )


@pytest.mark.parametrize("rim", [0, 60])
def test_dense_cluster_larger_than_shard_keeps_all_links(spark, rim):
    rng = np.random.default_rng(2)
    background = normalize_rows(rng.normal(size=(500, 32)))
    cluster = rotate_vectors(
        rng,
        np.tile(background[0], (400, 1)),
        np.append(np.full(400 - rim, 0.995), np.full(rim, 0.975)),
    )
    vectors = rng.permutation(
        np.vstack([background, cluster, np.tile(cluster[0], (300, 1))])
    )
    rows, n_links, roots = search_and_compare(
        spark, vectors, np.zeros(len(vectors), int), max_shard=150
    )
    assert [row.n_links for row in rows] == n_links.tolist()
    assert [(row.component_id, row.kept) for row in rows] == [
        (root, root == vec_id) for vec_id, root in enumerate(roots)
    ]


def test_blockwise_search_finds_all_links_in_loose_cluster(spark):
    rng = np.random.default_rng(5)
    vectors = rotate_vectors(rng, np.tile(np.eye(32)[0], (400, 1)), np.full(400, 0.98))
    rows, n_links, _ = search_and_compare(
        spark, vectors, np.zeros(400, int), max_shard=150
    )
    assert [row.n_links for row in rows] == n_links.tolist()


def test_search_cost_is_linear_in_dense_cluster_size(spark):
    rng = np.random.default_rng(6)
    background = normalize_rows(rng.normal(size=(2000, 16)))
    vectors = np.vstack(
        [
            background,
            rotate_vectors(
                rng, np.tile(background[0], (20_000, 1)), np.full(20_000, 0.995)
            ),
        ]
    )
    nodes_df = spark.createDataFrame(
        pa.table({"node": range(len(vectors)), "vector": from_matrix(vectors)})
    )
    shards_df = overlapping_shards(
        nodes_df.selectExpr("*", "xxhash64(node) AS draw", "'all' AS cluster"),
        0.93,
        1.0,
        200,
    )
    assert shards_df.agg(F.sum("meets")).first()[0] < 3 * len(vectors)


def test_transitive_links_form_one_component(spark):
    angles = 0.3 * np.random.default_rng(4).permutation(12)
    rows, n_links, _ = search_and_compare(
        spark, np.column_stack([np.cos(angles), np.sin(angles)]), np.zeros(12, int)
    )
    assert [row.n_links for row in rows] == n_links.tolist() and max(n_links) == 2
    assert {row.component_id for row in rows} == {0}


def test_failed_recall_audit_widens_search_or_raises(spark, monkeypatch):
    rng = np.random.default_rng(3)
    originals = normalize_rows(rng.normal(size=(400, 64)))
    vectors = np.vstack(
        [originals, rotate_vectors(rng, originals, np.full(400, 0.935))]
    )
    labels = np.zeros(800, int)
    # Fit on a small sample: centroids fitted on both vectors of a pair would rarely split it across shards.
    narrow_search = partial(
        search_and_compare,
        spark,
        vectors,
        labels,
        max_shard=400,
        overlap=0.25,
        fit_vectors=60,
    )
    rows, _, _ = narrow_search(min_recall=0)
    assert (
        pytest.approx(rows[0].audit_recall)
        == np.mean([row.n_links for row in rows])
        < 0.9
    )
    assert np.mean([row.n_links for row in narrow_search()[0]]) >= 0.95
    monkeypatch.setattr(embedding_dedup, "MAX_ATTEMPTS", 1)
    with pytest.raises(embedding_dedup.RecallError):
        narrow_search()


def test_link_missed_by_first_shard_and_found_by_two_others_counts_once(
    spark, monkeypatch
):
    def replicate_to_three_shards(*args):
        return overlapping_shards(*args).withColumn(
            "cluster", F.explode(F.lit(["a", "b", "c"]))
        )

    original_search = embedding_dedup._search
    monkeypatch.setattr(
        embedding_dedup, "overlapping_shards", replicate_to_three_shards
    )
    monkeypatch.setattr(
        embedding_dedup,
        "_search",
        lambda shards_df, *args: original_search(
            shards_df.filter("cluster > 'a'"), *args
        ),
    )
    vectors = np.array([[1, 0], [1, 0.1], [1, 0.1], [0, 1]])
    rows, _, _ = search_and_compare(spark, vectors, np.zeros(4, int), min_recall=0)
    assert [(row.n_links, row.component_id) for row in rows] == [
        (2, 0),
        (2, 0),
        (2, 0),
        (0, 3),
    ]


def test_audit_sample_grows_until_it_includes_rare_link(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "AUDIT_BLOCK", 100)
    rng = np.random.default_rng(7)
    background = normalize_rows(rng.normal(size=(300, 64)))
    vectors = np.vstack(
        [background, rotate_vectors(rng, background[:1], np.array([0.99]))]
    )
    rows, n_links, _ = search_and_compare(
        spark, vectors, np.zeros(301, int), audit_queries=5
    )
    assert [row.n_links for row in rows] == n_links.tolist() and rows[
        0
    ].audit_recall == 1


def test_audit_recall_is_null_without_links(spark):
    orthogonal_df = spark.createDataFrame(
        pa.table(
            {"vec_id": range(3), "embedding": from_matrix(np.eye(3)), "label": [0] * 3}
        )
    )
    assert row_multiset(
        embedding_dedup.find_near_duplicate_vectors(orthogonal_df),
        "n_links",
        "audit_recall",
    ) == Counter({(0, None): 3})


def test_handles_edge_case_rows_and_empty_input(spark, vacant_dir):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ] * 2
    rows = [
        *[(5, [1.0, 0.0], 1)] * 2,
        (None, [1e300, 1e299], 1),
        (7, [1e-300, -0.0], 1),
        (1, [1.0, 0.0], 2),
        (2, [1.0, 0.0], None),
        (3, [1.0, 0.0], None),
        (4, [1.0, 0.0, 0.0], 1),
        *((10 + i, vector, 1) for i, vector in enumerate(invalid_vectors)),
    ]
    extra_columns = dict.fromkeys(
        ["vector", "cluster", "node", "draw", "kept", "n_links"], F.lit("theirs")
    )
    df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    ).withColumns(extra_columns)
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (1, 2, 3, 4, *range(10, 22))]
    expected = Counter(
        [
            (5, 3, 5, True),
            (5, 3, 5, True),
            (None, 3, 5, False),
            (7, 3, 5, False),
            *singletons,
        ]
    )
    assert (
        row_multiset(
            embedding_dedup.find_near_duplicate_vectors(df).drop("audit_recall")
        )
        == expected
    )
    assert queries.embedding_components(spark, vacant_dir).count() == 0
