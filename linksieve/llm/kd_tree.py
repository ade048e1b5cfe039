"""Per-shard KD-tree (Friedman, Bentley and Finkel 1977) with best-first search (Hjaltason and Samet 1999).

Vectors are integer-valued, so scores, bounds and ties are exact. Candidates are ranked by descending score, with
ties broken by ascending id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from linksieve.llm.arrays import concat_ranges, find_runs

# Sentinel that ranks below every real candidate.
NO_SCORE, NO_ID = -(2**63 - 1), 2**63 - 1


class SimilarityMeasure(NamedTuple):
    """``scores`` compares queries with vectors; ``bounds`` gives each query's maximum score within a bounding box."""

    scores: Callable[[np.ndarray, np.ndarray], np.ndarray]
    bounds: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return queries @ vectors.T


def _inner_product_upper_bound(
    queries: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return queries @ low + np.maximum(queries, 0) @ (high - low)


def _negative_squared_distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return negated squared distances, so that a higher score means a closer match, as with inner products."""
    return (
        2 * queries @ vectors.T
        - np.square(queries).sum(axis=1)[:, None]
        - np.square(vectors).sum(axis=1)
    )


def _euclidean_upper_bound(
    queries: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return -np.square(queries - np.clip(queries, low, high)).sum(axis=1)


MEASURES = {
    "inner_product": SimilarityMeasure(_inner_products, _inner_product_upper_bound),
    "euclidean": SimilarityMeasure(_negative_squared_distances, _euclidean_upper_bound),
}


class TopK:
    """Running top-k candidates for each query, sorted best first.

    All k slots are initialized to the query's kth best from other shards, so only better candidates are accepted.
    """

    def __init__(
        self,
        k: int,
        kth_scores: np.ndarray,
        kth_ids: np.ndarray,
        excluded_ids: np.ndarray | None,
    ) -> None:
        self._scores = np.repeat(kth_scores[:, None], k, axis=1)
        self._ids = np.repeat(kth_ids[:, None], k, axis=1)
        self._elsewhere = (kth_scores[:, None], kth_ids[:, None])
        self._excluded = excluded_ids

    def would_take(
        self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates that outrank their query's current kth best."""
        kth_scores = self._scores[queries, -1]
        return (scores > kth_scores) | (
            (scores == kth_scores) & (ids < self._ids[queries, -1])
        )

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Update the top k from a score matrix with one row per given query and one column per id."""
        rows, columns = np.nonzero(
            scores >= self._scores[queries, -1:].astype(scores.dtype)
        )
        scores = scores[rows, columns].astype(np.int64)
        ids = ids[columns]
        accepted = self.would_take(queries[rows], scores, ids)
        if self._excluded is not None:
            accepted &= ids != self._excluded[queries[rows]]
        if len(rows := rows[accepted]):
            starts, counts = find_runs(rows)
            updated = queries[rows[starts]]
            k = self._scores.shape[1]
            scores = np.append(self._scores[updated], scores[accepted])
            ids = np.append(self._ids[updated], ids[accepted])
            order = np.lexsort(
                (ids, -scores, np.append(np.repeat(rows[starts], k), rows))
            )
            top_indices = order[concat_ranges(0, counts + k) < k].reshape(-1, k)
            self._scores[updated], self._ids[updated] = (
                scores[top_indices],
                ids[top_indices],
            )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of each accepted candidate that is still in the top k."""
        is_new = (self._scores != self._elsewhere[0]) | (
            self._ids != self._elsewhere[1]
        )
        return np.nonzero(is_new)[0], self._ids[is_new], self._scores[is_new]


@dataclass(frozen=True)
class KdTree:
    """An array-backed complete binary tree in which node ``n`` has children ``2n + 1`` and ``2n + 2``.

    Vectors are ordered so that each leaf is the slice between two consecutive ``leaf_edges``. For each node, ``lows``
    and ``highs`` are the corners of its minimum bounding box, and ``least_ids`` is the minimum id in its subtree.
    """

    vectors: np.ndarray
    ids: np.ndarray
    leaf_edges: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    least_ids: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, ids: np.ndarray, leaf_size: int) -> KdTree:
        """Split each node at the median of its widest dimension until no leaf exceeds ``leaf_size`` vectors.

        Ties are broken by id, so duplicate vectors form a balanced subtree in which a search only needs to visit
        the leaves with the smallest ids.
        """
        order, edges = np.arange(len(ids)), np.array([0, len(ids)])
        while np.diff(edges).max() > max(leaf_size, 2):
            for start, end in pairwise(edges):
                indices = order[start:end]
                node_vectors = vectors[indices]
                order[start:end] = indices[
                    np.lexsort(
                        (
                            ids[indices],
                            node_vectors[:, np.ptp(node_vectors, axis=0).argmax()],
                        )
                    )
                ]
            edges = np.union1d(edges, (edges[:-1] + edges[1:]) // 2)
        vectors, ids = vectors[order], ids[order]

        def reduce_per_node(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
            levels = [reducer.reduceat(values, edges[:-1])]
            while len(levels[0]) > 1:
                levels.insert(0, reducer(levels[0][0::2], levels[0][1::2]))
            return np.concatenate(levels)

        boxes = reduce_per_node(np.minimum, vectors), reduce_per_node(
            np.maximum, vectors
        )
        return cls(vectors, ids, edges, *boxes, reduce_per_node(np.minimum, ids))

    def search(
        self, queries: np.ndarray, top_k: TopK, measure: SimilarityMeasure
    ) -> int:
        """Update ``top_k`` from every leaf that could improve it, and return the total leaf reads across queries.

        Each query has a priority queue of nodes ordered by upper bound, and prunes a node as soon as its bound cannot
        beat the kth best. All queries advance in lockstep. Each pops one node per step at first, then a quarter of
        the number popped so far, so that a search that cannot prune still operates on large matrices.
        """
        first_leaf, leaves_read = len(self.lows) // 2, 0
        dtype = _select_exact_dtype(queries, self.lows[:1], self.highs[:1])
        queries = queries.astype(dtype)

        def build_entries(query_indices: np.ndarray, node: int) -> np.ndarray:
            bounds = measure.bounds(
                queries[query_indices],
                self.lows[node].astype(dtype),
                self.highs[node].astype(dtype),
            )
            return np.stack(
                (
                    query_indices,
                    np.full_like(query_indices, node),
                    _clip_to_int64(bounds).astype(np.int64),
                )
            )

        queues = build_entries(np.arange(len(queries)), 0)
        num_popped = 0
        while queues.size:
            query_index, node, bound = queues = queues[
                :, top_k.would_take(queues[0], queues[2], self.least_ids[queues[1]])
            ]
            queues = queues[:, np.lexsort((self.least_ids[node], -bound, query_index))]
            batch_size = num_popped // 4 + 1
            is_next = concat_ranges(0, find_runs(queues[0])[1]) < batch_size
            pending = [queues[:, ~is_next]]
            num_popped = num_popped + batch_size
            for node, query_indices, bounds in _group_by_node(queues[:, is_next]):
                query_indices = query_indices[
                    top_k.would_take(query_indices, bounds, self.least_ids[node])
                ]
                if node < first_leaf:
                    pending += [
                        build_entries(query_indices, 2 * node + 1),
                        build_entries(query_indices, 2 * node + 2),
                    ]
                elif len(query_indices):
                    leaf = slice(*self.leaf_edges[node - first_leaf :][:2])
                    scores = measure.scores(
                        queries[query_indices], self.vectors[leaf].astype(dtype)
                    )
                    top_k.offer(query_indices, _clip_to_int64(scores), self.ids[leaf])
                    leaves_read += len(query_indices)
            queues = np.hstack(pending)
        return leaves_read


def _group_by_node(entries: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Group queue entries by node, yielding each node with its query indices and bounds."""
    query_indices, nodes, bounds = entries[:, np.argsort(entries[1], kind="stable")]
    for start, length in zip(*find_runs(nodes)):
        yield nodes[start], query_indices[start : start + length], bounds[
            start : start + length
        ]


def _select_exact_dtype(*matrices: np.ndarray) -> type:
    """Return the fastest dtype in which dot products of these vectors, or of their differences, are exact."""
    stacked = np.vstack(matrices)
    max_magnitude = 4 * sum(
        max(-low, high) ** 2
        for low, high in zip(stacked.min(0).tolist(), stacked.max(0).tolist())
    )
    for dtype, bits in ((np.float32, 24), (np.float64, 53), (np.int64, 63)):
        if max_magnitude < 2**bits:
            return dtype
    return object


def _clip_to_int64(values: np.ndarray) -> np.ndarray:
    """Clip values that would overflow to the int64 range."""
    return (
        np.clip(values, NO_SCORE + 1, 2**63 - 1).astype(np.int64)
        if values.dtype == object
        else values
    )
