"""A vantage-point tree for batched maximum inner product search over one shard of vectors.

An extra coordinate maps all of a shard's vectors onto a sphere, where a larger inner product with a query means a
smaller Euclidean distance (Bachrach et al., 2014), so the triangle inequality applies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from panelcast.llm.ragged import concat_ranges, runs

# Floating-point tolerances for cosines and the distances derived from them.
_COSINE_TOLERANCE = 1e-12
_DISTANCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class _SplitNode:
    """An internal node that splits points at ``radius`` from the ``vantage`` point. Leaves are row index arrays."""

    vantage: np.ndarray
    radius: float
    inner: _SplitNode | np.ndarray
    outer: _SplitNode | np.ndarray


class VantageTree:
    """An index of non-zero, finite ``vectors`` with distinct ``ids``, for ``k``-nearest-neighbour search."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, k: int, leaf_rows: int = 128
    ) -> None:
        # Ties are broken by smaller id, so keep only the first k copies of a vector, plus one for the query itself.
        group_ids = np.unique(vectors, axis=0, return_inverse=True)[1]
        order = np.lexsort((ids, group_ids))
        rows = order[concat_ranges(0, runs(group_ids[order])[1]) <= k]
        self.ids = ids[rows]
        self.vectors = vectors[rows]
        self.k = k

        scaled = self.vectors / np.abs(self.vectors).max()
        sq_norms = np.einsum("ij,ij->i", scaled, scaled)
        self.points = np.column_stack(
            (scaled, np.sqrt(sq_norms.max() - sq_norms))
        ) / np.sqrt(sq_norms.max())
        self.root = self._grow(np.arange(len(rows)), leaf_rows)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, relaxation: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query id, neighbour id, inner product) for each query's top ``k`` rows, excluding its own id."""
        query_idx, row_idx = _BatchSearch(
            self, query_ids, queries, relaxation
        ).candidates()
        scores = np.zeros(len(query_idx))
        # Sum in a fixed order so that equal vectors tie exactly, regardless of their shard.
        for query_values, values in zip(queries.T, self.vectors.T):
            scores += query_values[query_idx] * values[row_idx]
        order = np.lexsort((self.ids[row_idx], -scores, query_idx))
        top_k = order[concat_ranges(0, runs(query_idx[order])[1]) < self.k]
        return query_ids[query_idx[top_k]], self.ids[row_idx[top_k]], scores[top_k]

    def _grow(self, rows: np.ndarray, leaf_rows: int) -> _SplitNode | np.ndarray:
        if len(rows) <= leaf_rows:
            return rows
        # Rows are sorted by distance from the parent's vantage point; a distant point gives the best split.
        vantage = self.points[rows[-1]]
        distances = _cosine_to_distance(self.points[rows] @ vantage)
        order = np.argsort(distances, kind="stable")
        mid = len(rows) // 2
        inner, outer = (
            self._grow(rows[side], leaf_rows) for side in (order[:mid], order[mid:])
        )
        return _SplitNode(vantage, distances[order[mid]], inner, outer)


class _BatchSearch:
    """Tree traversal state for a batch of queries."""

    def __init__(
        self,
        tree: VantageTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        relaxation: float,
    ) -> None:
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        self.points = np.pad(
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, 1))
        )
        self.tree = tree
        self.ids = query_ids
        self.relaxation = relaxation
        # Each query's top k cosines so far, with the smallest in column 0.
        self.best = np.full((len(queries), tree.k), -np.inf)
        self.first_leaf = np.zeros(len(queries), np.int64)
        self.found: list[tuple[np.ndarray, ...]] = []

    def candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and row indices of the top matches found, including ties within tolerance."""
        all_queries = np.arange(len(self.points))
        self._descend(self.tree.root, all_queries)
        self._backtrack(self.tree.root, all_queries, np.zeros(len(all_queries)))
        query_idx, row_idx, cosines = map(np.concatenate, zip(*self.found))
        is_candidate = cosines >= self.best[query_idx, 0] - _COSINE_TOLERANCE
        return query_idx[is_candidate], row_idx[is_candidate]

    def _descend(self, node: _SplitNode | np.ndarray, query_idx: np.ndarray) -> None:
        """Scan the leaf each query falls in to get its initial pruning radius."""
        if isinstance(node, _SplitNode):
            is_inside = self._beyond(node, query_idx) < 0
            self._descend(node.inner, query_idx[is_inside])
            self._descend(node.outer, query_idx[~is_inside])
        else:
            self.first_leaf[query_idx] = node[0]
            self._scan(node, query_idx)

    def _backtrack(
        self,
        node: _SplitNode | np.ndarray,
        query_idx: np.ndarray,
        lower_bounds: np.ndarray,
    ) -> None:
        """Visit ``node`` for the queries that cannot prune it, given ``lower_bounds`` on the distance to its points."""
        is_active = (
            lower_bounds - _DISTANCE_TOLERANCE
        ) * self.relaxation <= _cosine_to_distance(self.best[query_idx, 0])
        query_idx = query_idx[is_active]
        lower_bounds = lower_bounds[is_active]
        if not len(query_idx):
            return
        if isinstance(node, _SplitNode):
            signed_distances = self._beyond(node, query_idx)
            self._backtrack(
                node.inner, query_idx, np.maximum(lower_bounds, signed_distances)
            )
            self._backtrack(
                node.outer, query_idx, np.maximum(lower_bounds, -signed_distances)
            )
        else:
            self._scan(node, query_idx[self.first_leaf[query_idx] != node[0]])

    def _beyond(self, node: _SplitNode, query_idx: np.ndarray) -> np.ndarray:
        return _cosine_to_distance(self.points[query_idx] @ node.vantage) - node.radius

    def _scan(self, rows: np.ndarray, query_idx: np.ndarray) -> None:
        cosines = self.points[query_idx] @ self.tree.points[rows].T
        cosines[self.ids[query_idx, None] == self.tree.ids[rows]] = -np.inf
        top_k = np.partition(
            np.hstack((self.best[query_idx], cosines)), len(rows), axis=1
        )[:, len(rows) :]
        self.best[query_idx] = top_k
        query_pos, row_pos = np.divmod(
            np.flatnonzero(cosines > top_k[:, :1] - _COSINE_TOLERANCE), len(rows)
        )
        self.found.append(
            (query_idx[query_pos], rows[row_pos], cosines[query_pos, row_pos])
        )


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
