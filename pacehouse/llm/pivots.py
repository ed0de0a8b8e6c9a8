"""Pivot-based upper bounds on inner products, used to prune candidates in `top_k` tasks.

By the triangle inequality, the distance between two vectors is at least the difference between
their distances to any pivot. The largest of these lower bounds gives an upper bound on their inner
product, which is ``(|q|^2 + |x|^2 - distance^2) / 2``.
"""

import numpy as np

NO_LOWER_BOUND = np.iinfo(np.int64).min
# Upper bounds are computed in double precision and loosened by far more than their rounding error.
_TOLERANCE = 1e-9


def select_farthest_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, with the origin as the first pivot."""
    pivots = [np.zeros(sample.shape[1], np.int64)]
    min_distances = np.inf
    while len(pivots) < min(num_pivots, len(sample) + 1):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        pivots.append(sample[min_distances.argmax()])
    return np.array(pivots)


def pivot_distances(pivots: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the vector-by-pivot distance matrix, zero-padding pivots to the vectors' dimension."""
    padded = np.pad(pivots, [(0, 0), (0, vectors.shape[1] - pivots.shape[1])])
    return np.column_stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in padded]
    )


def block_upper_bounds(
    distances: np.ndarray, block_min: np.ndarray, block_max: np.ndarray
) -> np.ndarray:
    """Return an upper bound on a query's score in each block, given the block's distance ranges.

    The pivots must come from `select_farthest_pivots`, so that the first one is the origin.
    """
    distance_bounds = np.maximum(block_min - distances, distances - block_max).max(
        axis=1, initial=0
    )
    slack = _TOLERANCE * (block_max.max(axis=1) + distances.max()) ** 2
    return (distances[0] ** 2 + block_max[:, 0] ** 2 - distance_bounds**2) / 2 + slack


class PivotTable:
    """A block of candidate vectors with precomputed distances to the pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._distances = np.ascontiguousarray(distances.T)
        self._squares = np.square(vectors, dtype=np.float64).sum(axis=1)
        self._farthest = distances.max()
        self.scored = 0

    def best(
        self,
        query_id: int,
        query: np.ndarray,
        distances: np.ndarray,
        k: int,
        min_score: int = NO_LOWER_BOUND,
    ) -> np.ndarray:
        """Return the top ``k`` candidates scoring at least ``min_score`` as two rows: ids and scores."""
        distance_bounds = np.abs(self._distances - distances[:, None]).max(axis=0)
        slack = _TOLERANCE * (self._farthest + distances.max()) ** 2
        max_scores = (
            np.square(query, dtype=np.float64).sum()
            + self._squares
            - distance_bounds**2
        ) / 2 + slack
        candidates = np.flatnonzero((max_scores >= min_score) & (self._ids != query_id))
        candidates = candidates[np.argsort(-max_scores[candidates])]

        top_k = np.zeros((2, 0), np.int64)
        batch_size = 8 * k
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            scored = np.stack([self._ids[batch], self._vectors[batch] @ query])
            self.scored += len(batch)
            top_k = np.hstack([top_k, scored[:, scored[1] >= min_score]])
            top_k = top_k[:, np.lexsort((top_k[0], -top_k[1]))[:k]]
            min_score = top_k[1, -1] if top_k.shape[1] == k else min_score
            candidates = candidates[max_scores[candidates] >= min_score]
            batch_size = batch_size * 2
        return top_k
