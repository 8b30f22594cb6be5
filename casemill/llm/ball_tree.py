"""A ball tree over integer vectors for branch-and-bound maximum inner product search.

No vector in a ball with centre ``c`` and radius ``r`` scores more than ``q.c + r |q|`` against a query
``q``. Nodes are visited in descending order of that bound, and pruned for queries whose current k-th score
exceeds it. See Ram and Gray, "Maximum inner-product search using cone trees" (KDD 2012).
"""

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 256

# Sentinel lower than any valid score.
NO_SCORE = np.iinfo(np.int64).min

# Relative margin added to the floating-point bounds, so that rounding never prunes a valid result.
_MARGIN = 1e-9


def exact_inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, clipping int64 overflow to the valid score range."""
    left = queries.astype(np.float64)
    right = vectors.astype(np.float64)
    if (
        np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
        < 2**53
    ):
        return (left @ right.T).astype(np.int64)
    products = queries.astype(object) @ vectors.astype(object).T
    return np.clip(products, NO_SCORE + 1, np.iinfo(np.int64).max).astype(np.int64)


class _Ball(NamedTuple):
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    halves: tuple["_Ball", ...]


class BallTree:
    """An index of ``vectors`` keyed by ``ids``. ``products_computed`` counts inner products to measure pruning."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_SIZE
    ):
        self.ids = ids
        self.vectors = vectors
        self._leaf_rows = leaf_rows
        self.products_computed = 0
        self._root = self._ball(np.arange(len(ids))) if len(ids) else None

    def _ball(self, row_indices: np.ndarray) -> _Ball:
        """Build the subtree for ``row_indices``, splitting at the median along the axis between two distant pivots."""
        points = self.vectors[row_indices].astype(np.float64)
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        radius = distances.max() + _MARGIN * (distances.max() + np.linalg.norm(centre))
        if len(row_indices) <= self._leaf_rows:
            return _Ball(centre, radius, row_indices, ())
        pivot_a = points[distances.argmax()]
        pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
        child_indices = np.array_split(
            row_indices[np.argsort(points @ (pivot_a - pivot_b))], 2
        )
        return _Ball(centre, radius, row_indices, tuple(map(self._ball, child_indices)))

    def search(
        self,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray,
        excluded_ids: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores per query, breaking ties by smaller id and padding with ``NO_SCORE``.

        Each query skips scores below its ``min_scores`` entry (a k-th score found elsewhere) and its ``excluded_ids`` entry.
        """
        best_ids = np.zeros((len(queries), k), np.int64)
        best_scores = np.full((len(queries), k), NO_SCORE)
        points = queries.astype(np.float64)
        min_scores = min_scores.copy()
        norms = np.linalg.norm(points, axis=1)
        heap = []
        tie_breaker = count()

        def push_node(node: _Ball, query_indices: np.ndarray) -> None:
            bounds = np.maximum(
                points[query_indices] @ node.centre
                + norms[query_indices] * node.radius,
                NO_SCORE,
            )
            heapq.heappush(
                heap,
                (
                    -bounds.max(initial=NO_SCORE),
                    next(tie_breaker),
                    node,
                    query_indices,
                    bounds,
                ),
            )

        if self._root is not None:
            push_node(self._root, np.arange(len(queries)))
        while heap:
            *_, node, query_indices, bounds = heapq.heappop(heap)
            query_indices = query_indices[bounds >= min_scores[query_indices]]
            if not len(query_indices):
                continue
            for child in node.halves:
                push_node(child, query_indices)
            if node.halves:
                continue
            ids = self.ids[node.rows]
            scores = exact_inner_products(
                queries[query_indices], self.vectors[node.rows]
            )
            self.products_computed += scores.size
            scores[scores < min_scores[query_indices, None]] = NO_SCORE
            if excluded_ids is not None:
                scores[excluded_ids[query_indices, None] == ids] = NO_SCORE
            _merge_top_k(best_ids, best_scores, query_indices, ids, scores)
            min_scores[query_indices] = np.maximum(
                min_scores[query_indices], best_scores[query_indices, -1]
            )
        return best_ids, best_scores


def _merge_top_k(
    best_ids: np.ndarray,
    best_scores: np.ndarray,
    query_indices: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
):
    k = best_ids.shape[1]
    rows, columns = np.nonzero(scores > NO_SCORE)
    updated_queries = query_indices[np.unique(rows)]
    candidate_queries = np.concatenate(
        [query_indices[rows], np.repeat(updated_queries, k)]
    )
    candidate_ids = np.concatenate([ids[columns], best_ids[updated_queries].ravel()])
    candidate_scores = np.concatenate(
        [scores[rows, columns], best_scores[updated_queries].ravel()]
    )
    order = np.lexsort((candidate_ids, ~candidate_scores, candidate_queries))
    top_k_indices = order[
        np.searchsorted(candidate_queries[order], updated_queries)[:, None]
        + np.arange(k)
    ]
    best_ids[updated_queries], best_scores[updated_queries] = (
        candidate_ids[top_k_indices],
        candidate_scores[top_k_indices],
    )
