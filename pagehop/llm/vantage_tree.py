"""A vantage-point tree for batched nearest-neighbour search over one shard of vectors.

The tree is implicit in the order of its rows. A node is a range whose first row is the vantage
point; the nearer half of the other rows follows, then the farther half. The vantage point's radius
separates the two (Yianilos, "Data structures and algorithms for nearest neighbor search", 1993).
"""

from dataclasses import dataclass

import numpy as np

LEAF_SIZE = 64

# Relative tolerance, so rounding errors never prune a row that ties with the current best.
EPSILON = 1e-9

NO_ROW = -1


def build_tree_layout(vectors: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the permutation that puts vectors in tree order, and the radius at each position."""
    rng = np.random.default_rng(seed)
    order = np.arange(len(vectors))
    radii = np.zeros(len(vectors))
    nodes = [(0, len(vectors))]
    while nodes:
        start, end = nodes.pop()
        if end - start <= LEAF_SIZE:
            continue
        pivot = rng.integers(start, end)
        order[[start, pivot]] = order[[pivot, start]]
        descendants = order[start + 1 : end]
        middle = _split_index(start, end)
        distances = _distances(vectors[descendants], vectors[order[start]])
        split_order = np.argpartition(distances, middle - start - 1)
        order[start + 1 : end] = descendants[split_order]
        radii[start] = distances[split_order[middle - start - 1]]
        nodes += [(start + 1, middle), (middle, end)]
    return order, radii


def _split_index(start: int, end: int) -> int:
    return (start + 1 + end) // 2


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(left - right).sum(axis=-1))


@dataclass(frozen=True)
class VantagePointTree:
    """Ids, vectors and radii in the order returned by :func:`build_tree_layout`."""

    ids: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray

    def nearest(
        self, query_ids: np.ndarray, queries: np.ndarray, factors: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, row ids and distances for each query's ``k`` nearest neighbours.

        A subtree is pruned when its triangle-inequality lower bound, multiplied by the query's
        factor, exceeds the query's current k-th nearest distance.
        """
        return _BatchSearch(self, query_ids, queries, factors, k).run()


class _BatchSearch:
    """Tracks the top-k neighbours for a batch of queries during tree traversal."""

    def __init__(
        self,
        tree: VantagePointTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        factors: np.ndarray,
        k: int,
    ):
        self._ids = tree.ids
        self._vectors = tree.vectors
        self._radii = tree.radii
        self._own_ids = query_ids
        self._queries = queries
        self._factors = factors
        self._k = k
        self._squares = np.square(tree.vectors).sum(axis=1)
        self._query_squares = np.square(queries).sum(axis=1)
        self._best = np.full((len(queries), k), np.inf)
        self._best_rows = np.full((len(queries), k), NO_ROW)

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        all_queries = np.arange(len(self._queries))
        zero_bounds = np.zeros(len(self._queries))
        # The first pass visits the leaf containing each query to get an initial pruning distance.
        for first_pass in (True, False):
            self._visit(0, len(self._ids), all_queries, zero_bounds, first_pass)
        query_idx, rank = np.nonzero(self._best_rows != NO_ROW)
        return (
            query_idx,
            self._ids[self._best_rows[query_idx, rank]],
            self._best[query_idx, rank],
        )

    def _visit(
        self,
        start: int,
        end: int,
        query_idx: np.ndarray,
        bound: np.ndarray,
        first_pass: bool,
    ):
        kth_distance = self._best[query_idx, -1]
        should_visit = (
            bound == 0
            if first_pass
            else bound * self._factors[query_idx] <= kth_distance
        )
        query_idx = query_idx[should_visit]
        bound = bound[should_visit]
        if not len(query_idx):
            return
        if end - start <= LEAF_SIZE:
            self._offer(start, end, query_idx if first_pass else query_idx[bound > 0])
            return
        self._offer(start, start + 1, query_idx if first_pass else query_idx[bound > 0])
        radius = self._radii[start]
        middle = _split_index(start, end)
        distance = _distances(self._queries[query_idx], self._vectors[start])
        tol = EPSILON * (distance + radius)
        self._visit(
            start + 1,
            middle,
            query_idx,
            np.fmax(bound, distance - radius - tol),
            first_pass,
        )
        self._visit(
            middle, end, query_idx, np.fmax(bound, radius - distance - tol), first_pass
        )

    def _offer(self, start: int, end: int, query_idx: np.ndarray) -> None:
        """Prefilter rows with a matrix product, then update the top k using exact distances."""
        rows = np.arange(start, end)
        sq_norm_sums = self._query_squares[query_idx, None] + self._squares[start:end]
        approx_sq_dist = (1 - EPSILON) * sq_norm_sums - 2 * self._queries[
            query_idx
        ] @ self._vectors[start:end].T
        is_candidate = ~(approx_sq_dist > np.square(self._best[query_idx, -1:]))
        is_candidate &= self._own_ids[query_idx, None] != self._ids[start:end]
        has_candidates = is_candidate.any(axis=1)
        if not has_candidates.any():
            return
        query_idx = query_idx[has_candidates]
        is_candidate = is_candidate[has_candidates]
        query, row = np.nonzero(is_candidate)
        exact_dist = np.full(is_candidate.shape, np.inf)
        exact_dist[query, row] = _distances(
            self._queries[query_idx[query]], self._vectors[rows[row]]
        )
        distances = np.hstack([self._best[query_idx], exact_dist])
        merged_rows = np.hstack(
            [self._best_rows[query_idx], np.where(is_candidate, rows, NO_ROW)]
        )
        order = np.lexsort((self._ids[merged_rows], merged_rows == NO_ROW, distances))[
            :, : self._k
        ]
        self._best[query_idx] = np.take_along_axis(distances, order, axis=1)
        self._best_rows[query_idx] = np.take_along_axis(merged_rows, order, axis=1)
