"""An M-tree (Ciaccia, Patella and Zezula, 1997) over one block of integer vectors, for exact inner-product search.

Vectors are augmented with an extra coordinate so that they all have the same norm. With that coordinate set to 0 in the
query, maximizing the inner product is equivalent to minimizing Euclidean distance (Bachrach et al., 2014), so whole
pages can be pruned using the triangle inequality.
"""

import heapq
import itertools
import math
from dataclasses import dataclass

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
# Relax bounds by this fraction of the vector magnitude so that rounding errors never prune a tied result.
BOUND_TOLERANCE = 1e-6
QUERIES_PER_TRAVERSAL = 256


@dataclass(frozen=True)
class Page:
    """An M-tree node.

    Each entry holds a vector's row index and its distance to the parent entry. In internal nodes, each entry also
    covers a child page.
    """

    rows: np.ndarray
    parent_distances: np.ndarray
    covering_radii: np.ndarray
    children: tuple["Page", ...] = ()


class _TopK:
    """Running top ``k`` scores and row indices for each query. Ties go to the lower row index."""

    def __init__(self, num_queries: int, k: int):
        self.scores = np.full((num_queries, k), NO_SCORE)
        self.rows = np.full((num_queries, k), -1)

    def offer(
        self, query_ids: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        can_improve = (scores >= self.scores[query_ids, -1:]).any(axis=1)
        query_ids, scores = query_ids[can_improve], scores[can_improve]
        rows = np.hstack([self.rows[query_ids], np.broadcast_to(rows, scores.shape)])
        scores = np.hstack([self.scores[query_ids], scores])
        order = np.lexsort((rows, ~scores))[:, : self.scores.shape[1]]
        self.scores[query_ids], self.rows[query_ids] = (
            np.take_along_axis(array, order, 1) for array in (scores, rows)
        )


class MetricTree:
    """An M-tree bulk-loaded from at least one vector. ``computed`` counts the inner products evaluated by searches."""

    def __init__(self, vectors: np.ndarray, page_size: int = 64):
        self._vectors = vectors
        self._reals = vectors.astype(float)
        self._page_size = page_size
        squared_norms = np.square(self._reals).sum(axis=1)
        self._square_radius = squared_norms.max()
        self._lifted = np.column_stack(
            [self._reals, np.sqrt(self._square_radius - squared_norms)]
        )
        self.root = self._load(np.random.default_rng(0).permutation(len(vectors)), 0)[0]
        self.computed = 0

    def _load(self, rows: np.ndarray, parent_row: int) -> tuple[Page, float]:
        """Build a page from randomly ordered ``rows`` and return it with its covering radius around ``parent_row``."""
        distances = np.linalg.norm(
            self._lifted[rows] - self._lifted[parent_row], axis=1
        )
        if len(rows) <= self._page_size:
            return Page(rows, distances, np.zeros(len(rows))), distances.max()
        fanout = min(self._page_size, math.ceil(2 * len(rows) / self._page_size))
        assignments = (self._lifted[rows] @ self._lifted[rows[:fanout]].T).argmax(
            axis=1
        )
        assignments[:fanout] = np.arange(fanout)
        if np.bincount(assignments[fanout:]).max() > 0.95 * (len(rows) - fanout):
            assignments = np.arange(len(rows)) % fanout
        children, radii = zip(
            *(
                self._load(rows[assignments == entry], rows[entry])
                for entry in range(fanout)
            )
        )
        return (
            Page(rows[:fanout], distances[:fanout], np.array(radii), children),
            distances.max(),
        )

    def search(
        self, queries: np.ndarray, k: int, excluded_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` rows and scores in descending score order, skipping its excluded row.

        Results with fewer than ``k`` matches are padded with row -1. Queries are batched by nearest root entry and
        traverse the tree together, with one vectorized operation per page.
        """
        top_k = _TopK(len(queries), k)
        query_order = np.argsort(
            (queries @ self._reals[self.root.rows].T).argmax(axis=1), kind="stable"
        )
        for start in range(0, len(queries), QUERIES_PER_TRAVERSAL):
            batch_ids = query_order[start : start + QUERIES_PER_TRAVERSAL]
            batch_top_k = self._walk(queries[batch_ids], k, excluded_rows[batch_ids])
            top_k.rows[batch_ids], top_k.scores[batch_ids] = (
                batch_top_k.rows,
                batch_top_k.scores,
            )
        return top_k.rows, top_k.scores

    def _walk(self, queries: np.ndarray, k: int, excluded_rows: np.ndarray) -> _TopK:
        """Run a best-first search, visiting pages in order of their lower bound on distance."""
        top_k = _TopK(len(queries), k)
        float_queries = queries.astype(float)
        squared_norm_sums = (
            np.square(float_queries).sum(axis=1, keepdims=True) + self._square_radius
        )
        tolerance = BOUND_TOLERANCE * np.sqrt(squared_norm_sums)

        def to_distance(query_ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(squared_norm_sums[query_ids] - 2.0 * scores, 0))

        all_ids = np.arange(len(queries))
        tiebreaker = itertools.count()
        queue = [
            (
                0.0,
                next(tiebreaker),
                self.root,
                all_ids,
                to_distance(all_ids, float_queries @ self._reals[:1].T),
            )
        ]
        while queue:
            *_, page, active_ids, dist_to_parent = heapq.heappop(queue)
            search_radii = (
                to_distance(active_ids, top_k.scores[active_ids, -1:])
                + tolerance[active_ids]
            )
            # Prune entries using the stored distances before computing any inner products.
            is_candidate = (
                np.abs(dist_to_parent - page.parent_distances) - page.covering_radii
                <= search_radii
            )
            has_candidate = is_candidate.any(axis=1)
            entries = np.flatnonzero(is_candidate.any(axis=0))
            active_ids = active_ids[has_candidate]
            search_radii = search_radii[has_candidate]
            rows = page.rows[entries]
            self.computed += len(active_ids) * len(rows)
            if not page.children:
                scores = queries[active_ids] @ self._vectors[rows].T
                top_k.offer(
                    active_ids,
                    rows,
                    np.where(rows == excluded_rows[active_ids, None], NO_SCORE, scores),
                )
                continue
            dist_to_entries = to_distance(
                active_ids, float_queries[active_ids] @ self._reals[rows].T
            )
            lower_bounds = dist_to_entries - page.covering_radii[entries]
            for column, in_range in enumerate((lower_bounds <= search_radii).T):
                if in_range.any():
                    child = page.children[entries[column]]
                    dist_to_child = dist_to_entries[in_range, column, None]
                    heapq.heappush(
                        queue,
                        (
                            lower_bounds[in_range, column].min(),
                            next(tiebreaker),
                            child,
                            active_ids[in_range],
                            dist_to_child,
                        ),
                    )
        return top_k
