"""Find near-duplicate embeddings by range search on a robust-pruned proximity graph.

Identical vectors are deduplicated into one node. Nodes are assigned to overlapping cluster shards, a graph is built
per shard, and each node's adjacency lists are merged across shards. Every node then runs a greedy search from the
medoids of its shards and expands it while it finds vectors in range. Matches are verified in double precision.

Each task emits a spanning forest of its links and counts the links that no other shard can find. Only links that
several shards could find are emitted as pairs, so that they can be deduplicated and counted once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import sizes_to_offsets, to_lists
from tillroll.llm.cluster_shards import (
    FIT_VECTORS,
    overlapping_shards,
    extract_unit_vectors,
)
from tillroll.llm.components import component_roots
from tillroll.llm.forests import merge_trees
from tillroll.llm.proximity_graph import (
    build_graph,
    greedy_search,
    find_medoids,
    pair_cosines,
    range_search,
)
from tillroll.llm.steps import stored

THRESHOLD = 0.93
MIN_RECALL = 0.95
AUDIT_QUERIES = 2000
AUDIT_SHARE = 0.01
# The audit sample grows until this many of its vectors have a link, or it includes all vectors.
MIN_AUDIT_LINKED = 200
AUDIT_BLOCK = 2048
MAX_ATTEMPTS = 5

# The search runs in single precision, so its threshold is lowered by this tolerance ahead of verification.
_ROUNDING = 1e-4


class RecallError(RuntimeError):
    """Raised when recall against brute force is still too low after the last search attempt."""


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    *,
    degree: int = 16,
    beam: int = 16,
    overlap: float = 1.0,
    max_shard: int = 1024,
    fit_vectors: int = FIT_VECTORS,
    audit_queries: int = AUDIT_QUERIES,
    min_recall: float = MIN_RECALL,
) -> DataFrame:
    """Group rows of ``vec_id``, ``embedding`` and ``label`` into connected components of near duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audit_recall`` for each input row. Rows are linked
    if their labels are equal and their cosine similarity is at least ``threshold``; there are no false positives.
    ``component_id`` is the smallest id in the component, and the row with that id is marked ``kept``.

    ``audit_recall`` is the mean per-vector recall on a sample that is compared with all other vectors. The sample
    starts at about ``audit_queries`` or 1% of the vectors, whichever is larger, and grows until 200 of them have a
    link. Recall is null only if all vectors were compared and no two distinct ones are linked. While it is below
    ``min_recall``, the search is retried with twice the ``overlap`` and ``beam``. Clusters larger than ``max_shard``
    are split around centroids fitted on about ``fit_vectors`` of their vectors; every vector is then indexed.

    A row has no links if its label is null, or its vector is null, empty, zero, or contains a null or non-finite
    value. Vectors of different dimensions are never linked. Exact duplicates are linked to each other. A null id is
    never kept, and never identifies a component that has a non-null id. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be from -1 to 1")
    rows = _assign_initial_clusters(embeddings)
    dedup_keys = ["draw", "cluster", "vector"]
    nodes = stored(
        rows.dropna(subset="cluster")
        .groupBy(*dedup_keys)
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    ground_truth = _sample_ground_truth(nodes, audit_queries, threshold)
    for multiplier in (2**attempt for attempt in range(MAX_ATTEMPTS)):
        shards = stored(
            overlapping_shards(
                nodes, threshold, multiplier * overlap, max_shard, fit_vectors
            )
        )
        graph = _build_union_graph(shards, nodes, degree, multiplier * beam)
        search_results = _search(shards, graph, threshold, multiplier * beam)
        links = stored(
            search_results.unionByName(_core_links(graph), allowMissingColumns=True)
        )
        degrees = stored(_compute_degrees(links, nodes))
        node_recall = F.least(
            F.coalesce("found", F.lit(0)) / F.col("expected"), F.lit(1.0)
        )
        recall = (
            ground_truth.join(degrees, "node", "left")
            .agg(F.avg(node_recall))
            .first()[0]
        )
        if recall is None or recall >= min_recall:
            break
    else:
        raise RecallError(
            f"The audit found a recall of {recall:.3f}; raise degree or max_shard"
        )

    members = nodes.join(
        component_roots(links.select("node", "linked")), "node", "left"
    )
    members = stored(
        members.join(degrees, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    components = stored(
        members.groupBy("root").agg(F.min("least_id").alias("component"))
    )
    component_id = F.coalesce("component", "vec_id")
    return rows.join(members.join(components, "root"), dedup_keys, "left").select(
        "vec_id",
        F.expr("coalesce(copies - 1, 0) + coalesce(rows, 0)").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
        F.lit(recall).cast("double").alias("audit_recall"),
    )


def _assign_initial_clusters(embeddings: DataFrame) -> DataFrame:
    """Assign an initial ``cluster`` by label and vector dimension. Rows that cannot be linked get a null cluster."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = is_finite & F.exists(vector, lambda x: x != 0)
    cluster = F.when(
        is_valid, F.concat(F.size(vector), F.lit(":"), F.col("label").cast("string"))
    )
    rows = embeddings.select("vec_id", vector.alias("vector"), cluster.alias("cluster"))
    return rows.withColumn("draw", F.xxhash64("cluster", "vector"))


def _build_union_graph(
    shards: DataFrame, nodes: DataFrame, degree: int, beam: int
) -> DataFrame:
    """Build and merge the shard graphs, returning ``neighbours``, ``clusters``, ``core`` and ``copies`` per node."""

    def build_shard_graph(members: pa.Table) -> pa.Table:
        members = members.sort_by("draw")
        edges = build_graph(
            extract_unit_vectors(members).astype(np.float32), degree, beam
        )
        neighbours = to_lists(
            members["node"].to_numpy()[np.nonzero(edges)[1]],
            sizes_to_offsets(edges.sum(axis=1)),
        )
        return members.select(["node"]).append_column("neighbours", neighbours)

    indexed_blocks = shards.filter("block < meets").groupBy("cluster", "block")
    adjacency_lists = indexed_blocks.applyInArrow(
        build_shard_graph, "node long, neighbours array<long>"
    )
    memberships = shards.select("node", "cluster", "core")
    merged = (
        memberships.unionByName(adjacency_lists, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias(
                "neighbours"
            ),
            F.collect_list("cluster").alias("clusters"),
            F.min("core").alias("core"),
        )
    )
    return stored(merged.join(nodes.select("node", "copies"), "node"))


def _core_links(graph: DataFrame) -> DataFrame:
    """Return rows like those of :func:`_search` for the links within each core, implied by the triangle inequality."""
    cores = (
        graph.dropna(subset="core")
        .groupBy("core")
        .agg(F.min("node"), F.count("*"), F.sum("copies"))
    )
    members = graph.join(
        stored(cores.toDF("core", "linked", "all_nodes", "all_rows")), "core"
    )
    return members.selectExpr(
        "node", "linked", "all_nodes - 1 AS nodes", "all_rows - copies AS rows"
    )


def _compute_degrees(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each ``node``, count the distinct linked nodes (``found``) and the input ``rows`` they represent."""
    pairs = stored(
        links.select("node", F.explode("partners").alias("partner")).distinct()
    )
    copies = nodes.selectExpr("node AS partner", "copies")
    multi_shard_counts = pairs.join(copies, "partner").selectExpr(
        "node", "1L", "copies"
    )
    counts = links.select("node", "nodes", "rows").union(multi_shard_counts)
    return counts.groupBy("node").agg(
        F.sum("nodes").alias("found"), F.sum("rows").alias("rows")
    )


def _search(
    shards: DataFrame, graph: DataFrame, threshold: float, beam: int
) -> DataFrame:
    """Search each pair of blocks and return one row per linked ``node`` and block pair.

    ``nodes`` and ``rows`` count the node's links, and ``linked`` is its root in the spanning forest. Matches that also
    share another cluster with the node are listed in ``partners`` instead of being counted.
    """

    def search_tile(members: pa.Table) -> pa.Table:
        members = members.sort_by([("block", "ascending"), ("draw", "ascending")])
        left, right = _find_verified_links(members, threshold, beam)
        nodes = members["node"].to_numpy()
        copies = members["copies"].to_numpy()
        links = np.zeros((len(nodes), len(nodes)), bool)
        links[left, right] = links[right, left] = True
        multi_shard_links = links & _shares_other_cluster(members)
        sources, targets = np.nonzero(links & ~multi_shard_links)
        columns = {
            "node": nodes,
            "linked": nodes[merge_trees(np.arange(len(nodes)), left, right)],
            "nodes": np.bincount(sources, minlength=len(nodes)),
            "rows": np.bincount(sources, copies[targets], len(nodes)).astype(np.int64),
            "partners": to_lists(
                nodes[np.nonzero(multi_shard_links)[1]],
                sizes_to_offsets(multi_shard_links.sum(axis=1)),
            ),
        }
        return pa.table(columns).filter(links.any(axis=1))

    tile_members = (
        shards.filter("meets > 0")
        .join(graph.drop("core"), "node")
        .selectExpr("*", "explode(sequence(0, meets - 1)) AS other")
        .withColumns(
            {"host": F.least("block", "other"), "guest": F.greatest("block", "other")}
        )
    )
    tiles = tile_members.groupBy("cluster", "host", "guest")
    return tiles.applyInArrow(
        search_tile,
        "node long, linked long, nodes long, rows long, partners array<long>",
    )


def _find_verified_links(
    members: pa.Table, threshold: float, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Query the ``host`` block's graph with the ``guest`` block's vectors and return verified pairs of row indices."""
    point_indices, query_indices = (
        np.flatnonzero(pc.equal(members["block"], members[role]))
        for role in ("host", "guest")
    )
    if not len(point_indices) or not len(query_indices):
        return point_indices[:0], point_indices[:0]
    vectors = extract_unit_vectors(members)
    points = vectors[point_indices].astype(np.float32)
    queries = vectors[query_indices].astype(np.float32)

    adjacency_lists = members["neighbours"].take(point_indices).combine_chunks()
    targets = pc.index_in(
        adjacency_lists.flatten(), members["node"].take(point_indices)
    ).fill_null(len(point_indices))
    edges = np.zeros((len(point_indices), len(point_indices) + 1), bool)
    edges[pc.list_parent_indices(adjacency_lists), targets] = True
    edges = edges[:, :-1]

    entry_points = greedy_search(points, edges, queries, find_medoids(points), beam) | (
        query_indices[:, None] == point_indices
    )
    in_range = np.zeros((len(vectors), len(vectors)), bool)
    in_range[np.ix_(query_indices, point_indices)] = range_search(
        points, edges, queries, entry_points, threshold - _ROUNDING
    )
    left, right = np.nonzero(
        np.triu(in_range | in_range.T, 1) & ~_in_same_core(members)
    )
    is_match = pair_cosines(vectors, vectors, left, right) >= threshold
    return left[is_match], right[is_match]


def _in_same_core(members: pa.Table) -> np.ndarray:
    """Return a mask of the pairs in the same core, which :func:`_core_links` already links and counts."""
    cores = (
        members["core"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    return (cores[:, None] == cores) & (cores >= 0)


def _shares_other_cluster(members: pa.Table) -> np.ndarray:
    """Return a mask of the pairs that share a cluster besides the current one."""
    cluster_lists = members["clusters"].combine_chunks()
    clusters = cluster_lists.flatten().dictionary_encode()
    membership = np.zeros((len(members), len(clusters.dictionary)), np.float32)
    membership[pc.list_parent_indices(cluster_lists), clusters.indices] = 1
    return membership @ membership.T > 1


def _sample_ground_truth(
    nodes: DataFrame, audit_queries: int, threshold: float
) -> DataFrame:
    """Run :func:`_count_links_brute_force` on a sample that grows until it has enough links to estimate recall."""
    num_nodes = nodes.count()
    sample_key = F.pmod(F.xxhash64("draw"), F.lit(max(num_nodes, 1)))
    sample_size = max(audit_queries, math.ceil(AUDIT_SHARE * num_nodes))
    ground_truth = stored(
        _count_links_brute_force(nodes, sample_key < sample_size, threshold)
    )
    while sample_size < num_nodes and ground_truth.count() < MIN_AUDIT_LINKED:
        ground_truth = ground_truth.union(
            stored(
                _count_links_brute_force(
                    nodes,
                    sample_key.between(sample_size, 4 * sample_size - 1),
                    threshold,
                )
            )
        )
        sample_size *= 4
    return ground_truth


def _count_links_brute_force(
    nodes: DataFrame, is_sampled: Column, threshold: float
) -> DataFrame:
    """Return the exact link count (``expected``) of each sampled node, omitting nodes with no links."""

    def count_tile_links(tile: pa.Table) -> pa.Table:
        points = extract_unit_vectors(tile)
        ids = tile["node"].to_numpy()
        is_query = tile["is_query"].to_numpy()
        links = (points[is_query] @ points[~is_query].T >= threshold) & (
            ids[is_query, None] != ids[~is_query]
        )
        return pa.table({"node": ids[is_query], "links": links.sum(axis=1)})

    block_counts = nodes.groupBy("cluster").agg(
        F.ceil(F.count_if(is_sampled) / AUDIT_BLOCK).alias("down"),
        F.ceil(F.count("*") / AUDIT_BLOCK).alias("across"),
    )
    rows = nodes.join(stored(block_counts.filter("down > 0")), "cluster")
    columns = ["cluster", "node", "vector"]
    queries = rows.filter(is_sampled).selectExpr(
        *columns,
        "true AS is_query",
        "pmod(draw, down) AS row",
        "explode(sequence(0, across - 1)) AS column",
    )
    candidates = rows.selectExpr(
        *columns, "false", "explode(sequence(0, down - 1))", "pmod(draw, across)"
    )
    counts = (
        queries.union(candidates)
        .groupBy("cluster", "row", "column")
        .applyInArrow(count_tile_links, "node long, links long")
    )
    return (
        counts.filter("links > 0").groupBy("node").agg(F.sum("links").alias("expected"))
    )
