"""Array-based union-find, used within a task to reduce its links to a spanning forest with one link per node."""

from __future__ import annotations

import numpy as np


def merge_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the trees linked by ``left`` and ``right``, and return each node's root: the smallest index in its tree."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
