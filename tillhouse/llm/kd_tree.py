"""A KD-tree for exact maximum inner product search over integer vectors."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

LEAF_ROWS = 256

# Nearby queries traverse the tree as a batch, so each leaf is scored with one matrix product.
GROUP_ROWS = 128

NO_SCORE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class Node:
    """A tree node holding row indices (`rows`) and their bounding box. A leaf has no `children`."""

    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: tuple["Node", ...]

    def leaves(self) -> Iterator["Node"]:
        """Yield the leaves of this subtree."""
        if not self.children:
            yield self
        for child in self.children:
            yield from child.leaves()

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's inner product with any point in the box."""
        return np.maximum(queries, 0) @ self.high + np.minimum(queries, 0) @ self.low


def build(points: np.ndarray, leaf_rows: int, rows: np.ndarray | None = None) -> Node:
    """Build a KD-tree by recursively splitting at the median of the widest dimension.

    Leaves hold at most `leaf_rows` points, even when the points are duplicates.
    """
    rows = np.arange(len(points)) if rows is None else rows
    node_points = points[rows]
    low = node_points.min(axis=0)
    high = node_points.max(axis=0)
    if len(rows) <= leaf_rows:
        return Node(np.sort(rows), low, high, ())
    middle = len(rows) // 2
    order = np.argpartition(node_points[:, np.argmax(high - low)], middle)
    halves = rows[order[:middle]], rows[order[middle:]]
    return Node(
        rows, low, high, tuple(build(points, leaf_rows, half) for half in halves)
    )


class Search:
    """Finds the top `k` points per query, as `found` IDs and `scores` padded with `NO_SCORE`.

    Ties go to the smaller ID, and a query never matches its own ID. A node is pruned if its upper
    bound is below the query's current k-th best score or its entry in `floors`, a k-th best score
    already known from elsewhere.
    """

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int
    ):
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._to_reach = floors.copy()
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.found = np.zeros((len(queries), k), np.int64)
        self.products = 0

    def run(
        self, ids: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS
    ) -> "Search":
        """Build a KD-tree over the given points and search it."""
        id_order = np.argsort(ids)
        dtype = _select_exact_dtype(points, self._queries)
        ids = ids[id_order]
        points = points[id_order].astype(dtype)
        queries = self._queries.astype(dtype)
        root = build(points, leaf_rows)
        tiebreaker = count()
        for batch in build(queries, GROUP_ROWS).leaves():
            heap = [
                (
                    0,
                    next(tiebreaker),
                    root,
                    batch.rows,
                    root.bounds(queries[batch.rows]),
                )
            ]
            while heap:
                _, _, node, query_rows, bounds = heapq.heappop(heap)
                query_rows = query_rows[bounds >= self._to_reach[query_rows]]
                if not len(query_rows):
                    continue
                for child in node.children:
                    bounds = child.bounds(queries[query_rows])
                    heapq.heappush(
                        heap,
                        (-bounds.max(), next(tiebreaker), child, query_rows, bounds),
                    )
                if not node.children:
                    scores = (queries[query_rows] @ points[node.rows].T).astype(
                        np.int64
                    )
                    self._offer(query_rows, scores, ids[node.rows])
        return self

    def _offer(
        self, query_rows: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge a leaf's scores into the running top k. `ids` must be in ascending order."""
        self.products += scores.size
        scores[self._query_ids[query_rows, None] == ids] = NO_SCORE
        can_improve = scores.max(axis=1) >= self._to_reach[query_rows]
        query_rows = query_rows[can_improve]
        scores = scores[can_improve]
        scores[scores < self._to_reach[query_rows, None]] = NO_SCORE
        # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
        leaf_top_k = np.argsort(~scores, axis=1, kind="stable")[:, : self._k]
        scores = np.hstack(
            [self.scores[query_rows], np.take_along_axis(scores, leaf_top_k, axis=1)]
        )
        candidate_ids = np.hstack([self.found[query_rows], ids[leaf_top_k]])
        top_k = np.lexsort((candidate_ids, ~scores))[:, : self._k]
        self.scores[query_rows] = np.take_along_axis(scores, top_k, axis=1)
        self.found[query_rows] = np.take_along_axis(candidate_ids, top_k, axis=1)
        self._to_reach[query_rows] = np.maximum(
            self._to_reach[query_rows], self.scores[query_rows, -1]
        )


def _select_exact_dtype(points: np.ndarray, queries: np.ndarray) -> type:
    """Return `float64` (fastest) if every sum stays exact, otherwise `object` for Python ints."""
    max_abs_sum = (
        points.shape[1] * int(np.abs(points).max()) * int(np.abs(queries).max())
    )
    return np.float64 if max_abs_sum < 2**53 else object
