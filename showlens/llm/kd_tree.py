"""A KD-tree for exact maximum inner product search over integer vectors."""

from __future__ import annotations

import io
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np

LEAF_ROWS = 128
LEAST, GREATEST = -(2**63), 2**63 - 1
# Sentinel score for an empty slot in a top-k list.
NO_SCORE = LEAST


class KdTree(NamedTuple):
    """An array-backed balanced tree: the children of node i are 2i + 1 and 2i + 2."""

    ids: np.ndarray
    points: np.ndarray
    # Per-node row range, tight bounding box and minimum ID.
    spans: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    least_ids: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, leaf_size: int = LEAF_ROWS
    ) -> KdTree:
        """Split at the widest dimension's median until each leaf has at most ``leaf_size`` rows."""
        num_leaves = 2 ** ((len(ids) - 1) // max(leaf_size, 2)).bit_length()
        order = np.argsort(ids)
        spans = [(0, len(ids))]
        node_stats = []
        for node, (start, end) in enumerate(spans):
            rows = order[start:end]
            low = points[rows].min(axis=0)
            high = points[rows].max(axis=0)
            node_stats.append((low, high, ids[rows].min()))
            if node < num_leaves - 1:
                split_dim = np.argmax(high.astype(np.float64) - low)
                order[start:end] = rows[
                    np.argsort(points[rows, split_dim], kind="stable")
                ]
                middle = (start + end) // 2
                spans += [(start, middle), (middle, end)]
        return cls(
            ids[order], points[order], np.array(spans), *map(np.array, zip(*node_stats))
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> KdTree:
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        min_dtype = np.min_scalar_type(max(-_max_abs(self.points) - 1, LEAST))
        buffer = io.BytesIO()
        np.savez(
            buffer, **self._replace(points=self.points.astype(min_dtype))._asdict()
        )
        return buffer.getvalue()

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Update the top-k ``scores`` and ``ids`` in place (one row per query, best first).

        Queries traverse the tree as a batch in best-first order. A subtree is pruned for a query
        once the upper bound from its bounding box cannot beat the query's current k-th result.
        """
        num_dims = min(queries.shape[1], self.points.shape[1])
        # float64 is fast, and exact as long as no sum can exceed 2 ** 53.
        fits_float64 = _max_abs(queries) * _max_abs(self.points) * num_dims < 2**53
        dtype = np.float64 if fits_float64 else object
        queries = queries[:, :num_dims].astype(dtype)
        corners = np.hstack((self.highs[:, :num_dims], self.lows[:, :num_dims])).astype(
            dtype
        )
        signed_parts = np.hstack((np.maximum(queries, 0), np.minimum(queries, 0)))

        query_indices = np.arange(len(queries))
        queue = [(0, 0, query_indices, _as_scores(signed_parts @ corners[0]))]
        while queue:
            _, node, active, upper_bounds = heappop(queue)
            kth_best = scores[active, -1], ids[active, -1]
            active = active[
                _ranks_higher(upper_bounds, self.least_ids[node], *kth_best)
            ]
            if not len(active):
                continue
            if 2 * node + 1 < len(self.spans):
                children = [2 * node + 1, 2 * node + 2]
                child_bounds = _as_scores(corners[children] @ signed_parts[active].T)
                for child, upper_bounds in zip(children, child_bounds):
                    heappush(
                        queue, (-int(upper_bounds.max()), child, active, upper_bounds)
                    )
            else:
                rows = slice(*self.spans[node])
                leaf_scores = _as_scores(
                    queries[active] @ self.points[rows, :num_dims].astype(dtype).T
                )
                leaf_scores[query_ids[active, None] == self.ids[rows]] = NO_SCORE
                _merge(scores, ids, active, leaf_scores, self.ids[rows])


def _merge(
    scores: np.ndarray,
    ids: np.ndarray,
    queries: np.ndarray,
    found: np.ndarray,
    leaf: np.ndarray,
) -> None:
    """Merge a leaf's scores (``found``) and IDs (``leaf``) into the queries' top-k lists."""
    improves_top_k = _ranks_higher(
        found, leaf, scores[queries, -1:], ids[queries, -1:]
    ).any(axis=1)
    queries = queries[improves_top_k]
    found = found[improves_top_k]
    all_scores = np.hstack((scores[queries], found))
    all_ids = np.hstack((ids[queries], np.broadcast_to(leaf, found.shape)))
    top_k = np.lexsort((all_ids, ~all_scores))[:, : scores.shape[1]]
    scores[queries] = np.take_along_axis(all_scores, top_k, axis=1)
    ids[queries] = np.take_along_axis(all_ids, top_k, axis=1)


def _ranks_higher(score, vec_id, other_score, other_id) -> np.ndarray:
    return (score > other_score) | ((score == other_score) & (vec_id < other_id))


def _as_scores(products: np.ndarray) -> np.ndarray:
    if products.dtype == object:
        products = np.clip(products, NO_SCORE + 1, GREATEST)
    return products.astype(np.int64)


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()))
