"""Partition vectors into overlapping shards of bounded size so that similar vectors are likely to share a shard.

Oversized clusters are split with k-means. Each vector is assigned to its nearest centroid, and to every other
centroid whose cluster boundary is within a margin of it.

K-means cannot split a dense group of near-duplicates. However, the vectors within half the threshold angle of its
centroid (the core) all match each other, so they only need to be compared with the vectors around the core. Any
remaining cluster that is too dense to split is divided into blocks that are compared pairwise. Neither fallback
misses a matching pair.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import to_matrix
from tillroll.llm.proximity_graph import normalize_rows
from tillroll.llm.steps import stored

MAX_CENTROIDS = 64
# Approximate sample size for fitting a cluster's centroids. All of its vectors are then assigned.
FIT_VECTORS = 2048
ASSIGN_VECTORS = 8192
# Maximum fraction of a cluster's pairs that may remain in the same child cluster after a split.
MAX_PAIR_SHARE = 0.9
# Minimum fraction of a cluster that a core must contain to be split off.
MIN_CORE_SHARE = 0.5


def extract_unit_vectors(table: pa.Table) -> np.ndarray:
    """Return the ``vector`` column of a non-empty table as a matrix of unit vectors."""
    return normalize_rows(to_matrix(table["vector"], len(table["vector"][0])))


def overlapping_shards(
    nodes: DataFrame,
    threshold: float,
    overlap: float,
    max_shard: int,
    fit_vectors: int = FIT_VECTORS,
) -> DataFrame:
    """Return one row per ``node`` and final ``cluster``, with the node's ``draw`` and ``vector``.

    Each row also has the node's single ``core``, if any, and its ``block`` within the cluster, which must be compared
    with all blocks numbered below ``meets``. ``nodes`` must include an initial ``cluster`` and a hash column ``draw``.
    The margin is ``overlap`` times the typical distance along one axis between two vectors at similarity ``threshold``.
    """

    def fit(sample: pa.Table) -> pa.Table:
        return _fit_centroids(sample, threshold, overlap, max_shard)

    members = nodes.selectExpr(
        "node", "draw", "vector", "cluster", "false AS in_crowd", "false AS in_core"
    )
    completed_dfs = []
    while True:
        cluster_sizes = (
            members.filter("NOT in_crowd")
            .groupBy("cluster")
            .agg(F.count("*").alias("size"))
        )
        oversized = stored(cluster_sizes.filter(F.col("size") > max_shard))
        if oversized.isEmpty():
            return _assign_blocks(
                reduce(DataFrame.unionByName, completed_dfs, members), max_shard
            )
        sample = members.join(oversized, "cluster").filter(
            F.pmod(F.xxhash64("draw", "cluster"), "size") < fit_vectors
        )
        splits = stored(
            sample.groupBy("cluster").applyInArrow(
                fit, "cluster string, size long, centres binary"
            )
        )
        completed_dfs.append(members.join(splits, "cluster", "anti"))
        members = stored(_split_clusters(members, splits, threshold, overlap))


def _assign_blocks(members: DataFrame, max_shard: int) -> DataFrame:
    """Split each cluster into blocks. Blocks of its largest core come last and are not compared with each other."""
    cores = stored(
        members.filter("in_core").groupBy("node").agg(F.min("cluster").alias("core"))
    )
    members = members.join(cores, "node", "left")
    node_counts = members.groupBy("cluster", "core").agg(
        F.count("*").alias("nodes"), F.count("core").alias("core_nodes")
    )
    block_counts = node_counts.groupBy("cluster").agg(
        F.expr("max(struct(core_nodes, core)).core AS main_core"),
        F.expr(f"ceil(max(core_nodes) / {max_shard}) AS core_blocks"),
        F.expr(f"ceil((sum(nodes) - max(core_nodes)) / {max_shard}) AS other_blocks"),
    )
    return members.join(stored(block_counts), "cluster").selectExpr(
        *("cluster", "node", "draw", "vector", "core"),
        "IF(core = main_core, other_blocks + pmod(draw, core_blocks), pmod(draw, other_blocks)) AS block",
        "other_blocks + IF(core = main_core, 0, core_blocks) AS meets",
    )


def _split_clusters(
    members: DataFrame, splits: DataFrame, threshold: float, overlap: float
) -> DataFrame:
    """Assign vectors to child clusters in hash buckets, replicating each cluster's centroids to all its buckets."""
    num_buckets = F.ceil(F.col("size") / ASSIGN_VECTORS)
    bucketed = members.join(splits.drop("centres"), "cluster").withColumn(
        "portion", F.pmod("draw", num_buckets)
    )
    bucket_ids = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    replicated_centroids = splits.select(
        F.col("cluster").alias("parent"), "centres", bucket_ids.alias("number")
    )

    def assign_clusters(bucket: pa.Table, split: pa.Table) -> pa.Table:
        if not len(bucket):
            return bucket.select(columns)
        points = extract_unit_vectors(bucket)
        parent = split["parent"][0].as_py()
        centroids = np.frombuffer(split["centres"][0].as_py()).reshape(
            -1, points.shape[1]
        )
        if is_core_split := len(centroids) == 1:
            memberships = _core_split_masks(points, centroids[0], threshold)
        else:
            memberships = _compute_memberships(points, centroids, threshold, overlap)
        row_idx, child_idx = np.nonzero(memberships)
        child_names = pa.array([f"{i}/{parent}" for i in range(memberships.shape[1])])
        in_dense_group = is_core_split & (child_idx == 0)
        node_columns = bucket.select(["node", "draw", "vector"]).take(row_idx).columns
        return pa.table(
            [
                *node_columns,
                child_names.take(child_idx),
                in_dense_group,
                in_dense_group & ~memberships[row_idx, 1],
            ],
            columns,
        )

    columns = members.columns
    cogrouped = bucketed.groupBy("cluster", "portion").cogroup(
        replicated_centroids.groupBy("parent", "number")
    )
    return cogrouped.applyInArrow(assign_clusters, members.schema)


def _fit_centroids(
    sample: pa.Table, threshold: float, overlap: float, max_shard: int
) -> pa.Table:
    """Fit centroids on a cluster's sample and return them as a single row.

    The row holds one centroid if the cluster has a dominant core, or several if k-means splits it effectively.
    Returns an empty table if neither applies.
    """
    points = extract_unit_vectors(sample.sort_by("draw"))
    centroids = _select_diverse_points(
        points,
        threshold,
        min(MAX_CENTROIDS, math.ceil(4 * sample["size"][0].as_py() / max_shard)),
    )
    for _ in range(5):
        sums = np.eye(len(centroids))[(points @ centroids.T).argmax(axis=1)].T @ points
        centroids = _select_diverse_points(
            normalize_rows(np.where(sums.any(axis=1)[:, None], sums, centroids)),
            threshold,
            len(centroids),
        )
    core_shares = [
        1 - _core_split_masks(points, centroid, threshold)[:, 1].mean()
        for centroid in centroids
    ]
    if should_split := max(core_shares) >= MIN_CORE_SHARE:
        centroids = centroids[np.argmax(core_shares)]
    else:
        should_split = (
            _compute_memberships(points, centroids, threshold, overlap).mean(axis=0)
            ** 2
        ).sum() <= MAX_PAIR_SHARE
    row = (
        sample.select(["cluster", "size"])
        .slice(0, 1)
        .append_column("centres", pa.array([centroids.tobytes()]))
    )
    return row.slice(0, int(should_split))


def _core_split_masks(
    points: np.ndarray, centroid: np.ndarray, threshold: float
) -> np.ndarray:
    """Return two flags per point: whether it could match a vector in the core, and whether it is outside the core."""
    angles = np.arccos(np.clip(points @ centroid, -1, 1))
    threshold_angle = math.acos(threshold)
    epsilon = 1e-6
    return np.column_stack(
        [
            angles <= 1.5 * threshold_angle + epsilon,
            angles > threshold_angle / 2 - epsilon,
        ]
    )


def _select_diverse_points(
    points: np.ndarray, threshold: float, limit: int
) -> np.ndarray:
    """Greedily select up to ``limit`` dissimilar points, so that a group of near-duplicates gets a single centroid."""
    selected = []
    is_candidate = np.ones(len(points), bool)
    while len(selected) < limit and is_candidate.any():
        selected.append(is_candidate.argmax())
        is_candidate &= points @ points[selected[-1]] < threshold
        is_candidate[selected[-1]] = False
    return points[selected]


def _compute_memberships(
    points: np.ndarray, centroids: np.ndarray, threshold: float, overlap: float
) -> np.ndarray:
    margin = overlap * math.sqrt((2 - 2 * threshold) / points.shape[1])
    similarities = points @ centroids.T
    centroid_distances = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))
    return (
        similarities.max(axis=1, keepdims=True) - similarities
        <= margin * centroid_distances[similarities.argmax(axis=1)]
    )
