"""An inverted index over the prefixes of one block of integer vectors."""

from collections.abc import Iterator

import numpy as np

MAX_SCORE = 2**63 - 1

# Number of dimensions per posting list. Grouping them lets a single matrix product accumulate their scores.
_BAND_SIZE = 16
_ACCUMULATORS = 1 << 19
# Bounds are computed in double precision and widened by a margin far larger than the rounding error.
_TOLERANCE = 1e-9


class PrefixIndex:
    """Generates the candidate rows for each query's score range. The queries must be known in advance.

    By Cauchy-Schwarz, a row's suffix contributes at most its norm times the query norm. Each row is therefore indexed
    only up to where that bound falls below every query's threshold. Rows whose full norm is too small are not indexed.
    """

    def __init__(self, rows: np.ndarray, queries: np.ndarray, thresholds: np.ndarray):
        # Sort dimensions by descending sum of squares to maximize the length of the unindexed suffixes.
        dimension_order = np.argsort(
            -np.square(rows, dtype=float).sum(axis=0), kind="stable"
        )
        weights, self._queries = (
            vectors[:, dimension_order].astype(float) for vectors in (rows, queries)
        )
        self._query_ends = _suffix_norms(self._queries)
        row_suffix_norms = _suffix_norms(weights)
        self._thresholds = _scores_to_bounds(thresholds)
        self._margins = (
            _TOLERANCE * self._query_ends[:, 0] * row_suffix_norms[:, 0].max()
        )

        # Clamping is safe: nonzero integer vectors have norm >= 1, and a zero vector never meets a positive threshold.
        min_norm = (
            (self._thresholds - self._margins) / np.maximum(self._query_ends[:, 0], 1)
        ).min()
        prefix_lengths = (row_suffix_norms[:, :-1] >= min_norm).sum(axis=1)
        # Sort rows by descending prefix length so that each posting list is a leading slice of the indexed rows.
        self._rows = np.argsort(-prefix_lengths, kind="stable")[
            : np.count_nonzero(prefix_lengths)
        ]
        self._cuts = prefix_lengths[self._rows]
        self._omitted_norms = row_suffix_norms[self._rows, self._cuts]
        prefixes = np.where(
            np.arange(rows.shape[1]) < self._cuts[:, None], weights[self._rows], 0
        )
        self._postings = {
            band_start: prefixes[
                : np.count_nonzero(self._cuts > band_start),
                band_start : band_start + _BAND_SIZE,
            ].T.copy()
            for band_start in range(0, self._cuts.max(initial=0), _BAND_SIZE)
        }

    @property
    def indexed_values(self) -> int:
        """The number of vector components in the index."""
        return int(self._cuts.sum())

    def candidates(self, max_scores: np.ndarray) -> Iterator[np.ndarray]:
        """For each query, yield indices of rows that may score in ``[threshold, max_score]``. No false negatives."""
        max_scores = _scores_to_bounds(max_scores)
        batch_size = max(1, _ACCUMULATORS // max(1, len(self._rows)))
        for start in range(0, len(self._queries), batch_size):
            batch = slice(start, start + batch_size)
            prefix_scores = np.zeros((len(self._queries[batch]), len(self._rows)))
            for band_start, weights in self._postings.items():
                prefix_scores[:, : weights.shape[1]] += (
                    self._queries[batch, band_start : band_start + _BAND_SIZE] @ weights
                )
            suffix_bounds = (
                self._query_ends[batch].take(self._cuts, axis=1) * self._omitted_norms
            )
            lower = self._thresholds[batch] - self._margins[batch]
            upper = max_scores[batch] + self._margins[batch]
            is_candidate = (prefix_scores + suffix_bounds >= lower[:, None]) & (
                prefix_scores - suffix_bounds <= upper[:, None]
            )
            yield from (self._rows[mask] for mask in is_candidate)


def exact_scores(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Return the inner product of each row with the query, saturating at +/- ``MAX_SCORE`` on 64-bit overflow."""
    max_abs_value = max(int(rows.max(initial=0)), -int(rows.min(initial=0)))
    if max_abs_value * np.abs(query.astype(float)).sum() < MAX_SCORE / 2:
        return rows @ query
    return np.clip(
        rows.astype(object) @ query.astype(object), -MAX_SCORE, MAX_SCORE
    ).astype(np.int64)


def _scores_to_bounds(scores: np.ndarray) -> np.ndarray:
    """Map saturated scores to signed infinity, since they represent any score beyond the limit."""
    return np.where(np.abs(scores) == MAX_SCORE, np.copysign(np.inf, scores), scores)


def _suffix_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of every suffix of each vector, with a final column of zeros for the empty suffix."""
    squares = np.pad(np.square(vectors), ((0, 0), (0, 1)))
    return np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1])
