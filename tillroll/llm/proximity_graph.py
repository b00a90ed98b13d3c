"""A flat proximity graph with robust pruning (Subramanya et al., 2019) over the unit vectors of one bounded shard.

The graph is a boolean adjacency matrix, and searches are vectorised across each batch of queries.
"""

from __future__ import annotations

import numpy as np

MEDOIDS = 4
# An edge is pruned if a selected neighbour is closer to its target by this factor (alpha in the paper).
PRUNING_SLACK = 1.2
# Approximate number of elements in each temporary array of gathered vectors.
_CHUNK_ELEMENTS = 1 << 20


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit L2 norm in double precision, avoiding overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def pair_cosines(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of ``left[rows[i]]`` and ``right[columns[i]]`` for each ``i``."""
    cosines = np.empty(len(rows), left.dtype)
    chunk_size = _CHUNK_ELEMENTS // left.shape[1] + 1
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        cosines[chunk] = np.einsum(
            "ij,ij->i",
            left.take(rows[chunk], axis=0),
            right.take(columns[chunk], axis=0),
        )
    return cosines


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Find the medoids of a few well-separated clusters, so one cluster of duplicates cannot trap every search."""
    centres = [0]
    for _ in range(MEDOIDS - 1):
        centres.append((points @ points[centres].T).max(axis=1).argmin())
    cluster_ids = (points @ points[centres].T).argmax(axis=1)
    clusters = [
        np.flatnonzero(cluster_ids == cluster_id)
        for cluster_id in np.unique(cluster_ids)
    ]
    return np.array(
        [
            members[(points[members] @ points[members].sum(axis=0)).argmax()]
            for members in clusters
        ]
    )


def build_graph(points: np.ndarray, max_degree: int, beam_width: int) -> np.ndarray:
    """Insert the points in growing batches: search, prune the expanded nodes, add reverse edges, and prune again."""
    medoids = find_medoids(points)
    edges = np.zeros((len(points), len(points)), bool)
    edges[np.ix_(medoids, medoids)] = ~np.eye(len(medoids), dtype=bool)
    pending = np.setdiff1d(np.arange(len(points)), medoids)
    n_inserted = 0
    while n_inserted < len(pending):
        batch = pending[n_inserted : n_inserted + n_inserted // 2 + 1]
        edges[batch] = robust_prune(
            points,
            batch,
            greedy_search(points, edges, points[batch], medoids, beam_width),
            max_degree,
        )
        edges[:, batch] |= edges[batch].T
        over_limit = np.flatnonzero(edges.sum(axis=1) > max_degree)
        edges[over_limit] = robust_prune(
            points, over_limit, edges[over_limit], max_degree
        )
        n_inserted += len(batch)
    return edges


def greedy_search(
    points: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return a per-query mask of the points expanded by beam search, which takes the nearest unexpanded one first."""
    neighbours = _mask_to_padded_indices(edges)
    sentinel = len(points)
    seen, expanded = np.zeros((2, len(queries), sentinel + 1), bool)
    seen[:, sentinel] = True
    active = np.arange(len(queries))
    frontier = np.tile(entry_points, (len(queries), 1))
    beam = np.full((len(queries), beam_width), sentinel)
    cosines = np.full((len(queries), beam_width), -np.inf, points.dtype)
    while len(active):
        rows, columns = np.nonzero(~seen[active[:, None], frontier])
        seen[active[:, None], frontier] = True
        frontier_cosines = np.full(frontier.shape, -np.inf, points.dtype)
        frontier_cosines[rows, columns] = pair_cosines(
            queries, points, active[rows], frontier[rows, columns]
        )
        beam = np.hstack([beam, frontier])
        cosines = np.hstack([cosines, frontier_cosines])
        top_k = np.argpartition(-cosines, beam_width - 1, axis=1)[:, :beam_width]
        beam = np.take_along_axis(beam, top_k, axis=1)
        cosines = np.take_along_axis(cosines, top_k, axis=1)

        unexpanded_cosines = np.where(expanded[active[:, None], beam], -np.inf, cosines)
        unfinished = np.flatnonzero(unexpanded_cosines.max(axis=1) > -np.inf)
        nearest = beam[unfinished, unexpanded_cosines.argmax(axis=1)[unfinished]]
        active = active[unfinished]
        beam = beam[unfinished]
        cosines = cosines[unfinished]
        frontier = neighbours[nearest]
        expanded[active, nearest] = True
    return expanded[:, :sentinel]


def range_search(
    points: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    start_mask: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a per-query mask of matches (cosine >= ``threshold``) reachable from ``start_mask`` via other matches."""
    undirected_edges = (edges | edges.T).astype(np.float32)
    matches = np.zeros_like(start_mask)
    seen = start_mask.copy()
    active = np.arange(len(queries))
    frontier = start_mask.copy()
    while len(active):
        rows, columns = np.nonzero(frontier)
        frontier[rows, columns] = (
            pair_cosines(queries, points, active[rows], columns) >= threshold
        )
        matches[active] |= frontier
        unfinished = frontier.any(axis=1)
        active = active[unfinished]
        frontier = (
            frontier[unfinished].astype(np.float32) @ undirected_edges > 0
        ) & ~seen[active]
        seen[active] |= frontier
    return matches


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
) -> np.ndarray:
    """Select up to ``max_degree`` diverse neighbours per node from the ``candidates`` mask, nearest first.

    The first pass prunes candidates that are closer to a selected neighbour than to the node. The second relaxes
    that test by ``PRUNING_SLACK`` to fill the remaining capacity.
    """
    padded = _mask_to_padded_indices(candidates)
    selected = np.zeros((len(nodes), len(points) + 1), bool)
    chunk_size = _CHUNK_ELEMENTS // (padded.shape[1] * points.shape[1]) + 1
    for chunk in np.split(
        np.argsort(candidates.sum(axis=1)), range(chunk_size, len(nodes), chunk_size)
    ):
        indices = padded[chunk, : candidates[chunk].sum(axis=1).max(initial=1)]
        vectors = points.take(indices, axis=0, mode="clip")
        rows = np.arange(len(chunk))
        node_dists = np.where(
            indices < len(points),
            _squared_distances(vectors, points[nodes[chunk]]),
            np.inf,
        )
        neighbour_dists = np.full(indices.shape, np.inf)
        capacity = np.full(len(chunk), max_degree)
        for alpha in (1.0, PRUNING_SLACK):
            while (
                is_eligible := (neighbour_dists * alpha**2 > node_dists)
                & (capacity > 0)[:, None]
            ).any():
                nearest = np.where(is_eligible, node_dists, np.inf).argmin(axis=1)
                active = is_eligible.any(axis=1)
                selected[chunk[active], indices[rows, nearest][active]] = True
                node_dists[rows[active], nearest[active]] = np.inf
                neighbour_dists[active] = np.minimum(
                    neighbour_dists, _squared_distances(vectors, vectors[rows, nearest])
                )[active]
                capacity -= active
    return selected[:, :-1]


def _squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum(2 - 2 * (vectors @ centres[:, :, None])[:, :, 0], 0)


def _mask_to_padded_indices(mask: np.ndarray) -> np.ndarray:
    """Return the indices of each row's true columns, padded with the column count as a sentinel."""
    rows, columns = np.nonzero(mask)
    positions = np.arange(len(rows)) - np.searchsorted(rows, rows)
    indices = np.full((len(mask), positions.max(initial=0) + 1), mask.shape[1])
    indices[rows, positions] = columns
    return indices
