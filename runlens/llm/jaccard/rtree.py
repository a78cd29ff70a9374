"""A packed R-tree over count vectors."""

from typing import NamedTuple

import numpy as np

from runlens.llm.jaccard.shingles import SimilaritySettings, hash_bucket

FAN_OUT = 16


def count_vector(shingles: np.ndarray, dimensions: int) -> np.ndarray:
    """Count the shingles in each hash bucket."""
    return np.bincount(hash_bucket(shingles, dimensions), minlength=dimensions).astype(
        np.int32
    )


class _Boxes(NamedTuple):
    """One tree level: each node's bounding box and the minimum set size in its subtree."""

    low: np.ndarray
    high: np.ndarray
    smallest: np.ndarray

    def parents(self) -> "_Boxes":
        offsets = np.arange(0, len(self.low), FAN_OUT)
        return _Boxes(
            np.minimum.reduceat(self.low, offsets),
            np.maximum.reduceat(self.high, offsets),
            np.minimum.reduceat(self.smallest, offsets),
        )


class CountTree:
    """A packed R-tree with points as leaves. The children of node i start at ``i * FAN_OUT`` in the next level."""

    def __init__(self, points: np.ndarray):
        self._rows = _bulk_load_order(points, np.arange(len(points)))
        leaves = points[self._rows]
        self._levels = [_Boxes(leaves, leaves, leaves.sum(axis=1))]
        while len(self._levels[0].low) > FAN_OUT:
            self._levels.insert(0, self._levels[0].parents())

    def search(self, point: np.ndarray, similarity: SimilaritySettings) -> np.ndarray:
        """Return candidate row indices for ``point`` by descending similarity upper bound, with no false negatives."""
        size, nodes = point.sum(), np.zeros(1, np.intp)
        for low, high, min_sizes in self._levels:
            nodes = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            nodes = nodes[nodes < len(low)]
            max_intersection = np.minimum(high[nodes], point).sum(axis=1)
            min_union = size + min_sizes[nodes] - max_intersection
            if low is not high:
                min_union = np.maximum(
                    min_union, np.maximum(low[nodes], point).sum(axis=1)
                )
            is_candidate = similarity.is_met(max_intersection, min_union)
            nodes = nodes[is_candidate]
            upper_bounds = (max_intersection / min_union)[is_candidate]
        return self._rows[nodes[np.argsort(-upper_bounds, kind="stable")]]


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order rows by recursively splitting on the highest-variance dimension, so that nearby points share a node."""
    if len(indices) <= FAN_OUT:
        return indices
    subset = points[indices]
    indices = indices[np.argsort(subset[:, subset.var(axis=0).argmax()], kind="stable")]
    split = 1 << ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        (
            _bulk_load_order(points, indices[:split]),
            _bulk_load_order(points, indices[split:]),
        )
    )
