"""Per-shard hierarchical navigable small world (HNSW) graph for inner-product search (Malkov and Yashunin 2018).

Searches are vectorised across queries, and nodes are inserted in batches that grow with the graph (Manohar et al.
2024). Construction is deterministic: the same vectors in the same order produce the same graph.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from linksieve.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
)

NO_NODE = -1
_WORKING_MEMORY_BYTES = 32 * 1024 * 1024
# Nodes in the same batch cannot link to each other, so cap each batch at this fraction of the current graph size.
_BATCH_GROWTH_RATE = 1 / 8


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW graph stored as flat arrays.

    Layer ``l`` contains the first ``layer_sizes[l]`` nodes, so the input vectors must be in random order.

    ``neighbours`` concatenates the adjacency lists of all layers, bottom layer first. Each node has ``2 * degree``
    slots in the bottom layer and ``degree`` in upper layers, padded with :data:`NO_NODE`. Node 0 is the entry point.
    """

    vectors: np.ndarray
    degree: int
    layer_sizes: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Build the graph, selecting each vector's neighbours from its top ``beam`` search results."""
        sizes = [len(vectors)]
        while sizes[-1] > degree:
            sizes.append(math.ceil(sizes[-1] / degree))
        graph = cls(
            vectors,
            degree,
            np.array(sizes),
            np.full(degree * (sizes[0] + sum(sizes)), NO_NODE, np.int32),
        )
        inserted = 1
        while inserted < len(vectors):
            count = min(
                math.ceil(inserted * _BATCH_GROWTH_RATE),
                graph._batch_size(beam),
                len(vectors) - inserted,
            )
            graph._insert(np.arange(inserted, inserted + count), beam)
            inserted += count
        return graph

    def layer(self, level: int) -> np.ndarray:
        """Return a 2D view of a layer's adjacency lists, with one row per node."""
        slot_counts = self.layer_sizes * self.degree
        slot_counts[0] *= 2
        start, end = lengths_to_offsets(slot_counts)[level : level + 2]
        return self.neighbours[start:end].reshape(self.layer_sizes[level], -1)

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the top ``beam`` nodes found per query, by descending score and padded with :data:`NO_NODE`."""
        results = []
        for batch in np.array_split(
            queries, math.ceil(len(queries) / self._batch_size(beam))
        ):
            nodes = np.zeros((len(batch), 1), np.int32)
            for level in reversed(range(len(self.layer_sizes))):
                nodes = self._search_layer(
                    batch, nodes, level, self.degree if level else beam
                )
            results.append(nodes)
        return np.concatenate(results)

    def _batch_size(self, beam: int) -> int:
        width = max(beam, 4 * self.degree)
        return max(
            _WORKING_MEMORY_BYTES
            // (len(self.vectors) + 4 * width * (width + self.vectors.shape[1])),
            1,
        )

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        scores = (self.vectors[nodes] @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_NODE, -np.inf, scores)

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, level: int, beam: int
    ) -> np.ndarray:
        """Run beam search on one layer, expanding each query's best unexpanded node until none remain."""
        layer = self.layer(level)
        results = np.empty((len(queries), beam), np.int32)
        nodes = np.full_like(results, NO_NODE)
        nodes[:, : entry_points.shape[1]] = entry_points[:, :beam]
        scores = self._scores(queries, nodes)
        in_frontier = nodes != NO_NODE
        active = np.arange(len(queries))
        # The extra last column is a sentinel indexed by NO_NODE (-1).
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[active[:, None], nodes] = visited[:, NO_NODE] = True
        while len(active):
            rows = np.arange(len(active))
            best = in_frontier.argmax(axis=1)
            in_frontier[rows, best] = False
            candidates = layer[nodes[rows, best]]
            candidates[visited[active[:, None], candidates]] = NO_NODE
            visited[active[:, None], candidates] = True

            scores = np.hstack((scores, self._scores(queries[active], candidates)))
            top_idx = (
                rows[:, None],
                np.argsort(-scores, axis=1, kind="stable")[:, :beam],
            )
            scores = scores[top_idx]
            nodes = np.hstack((nodes, candidates))[top_idx]
            in_frontier = np.hstack((in_frontier, candidates != NO_NODE))[top_idx]

            is_active = in_frontier.any(axis=1)
            if not is_active.all():
                results[active[~is_active]] = nodes[~is_active]
                active = active[is_active]
                nodes = nodes[is_active]
                scores = scores[is_active]
                in_frontier = in_frontier[is_active]
        return results

    def _insert(self, new_nodes: np.ndarray, beam: int) -> None:
        nearest = np.zeros((len(new_nodes), 1), np.int32)
        for level in reversed(range(len(self.layer_sizes))):
            layer = self.layer(level)
            in_layer = new_nodes < self.layer_sizes[level]
            nearest = self._search_layer(
                self.vectors[new_nodes],
                nearest,
                level,
                beam if in_layer.any() else self.degree // 2,
            )
            if in_layer.any():
                selected = self._select(
                    new_nodes[in_layer], nearest[in_layer], self.degree
                )
                layer[new_nodes[in_layer], : selected.shape[1]] = selected
                self._link_back(layer, new_nodes[in_layer], selected)

    def _link_back(
        self, layer: np.ndarray, new_nodes: np.ndarray, selected: np.ndarray
    ) -> None:
        """Add reverse edges from the selected neighbours to the new nodes, pruning adjacency lists that overflow."""
        max_degree = layer.shape[1]
        order = np.argsort(selected, axis=None, kind="stable")
        order = order[selected.ravel()[order] != NO_NODE]
        targets = selected.ravel()[order]
        sources = new_nodes[order // selected.shape[1]]
        while len(targets):
            starts, counts = find_runs(targets)
            nodes = targets[starts]
            positions = concat_ranges(0, counts)
            in_round = positions < self.degree
            reverse_edges = np.full(
                (len(nodes), min(counts.max(), self.degree)), NO_NODE, np.int32
            )
            reverse_edges[
                lengths_to_segment_ids(counts)[in_round], positions[in_round]
            ] = sources[in_round]
            candidates = np.sort(np.hstack((layer[nodes], reverse_edges)), axis=1)[
                :, ::-1
            ]
            layer[nodes] = candidates[:, :max_degree]
            overflow_idx = np.flatnonzero(candidates[:, max_degree] != NO_NODE)
            for start in range(
                0,
                len(overflow_idx),
                batch_size := self._batch_size(candidates.shape[1]),
            ):
                batch = overflow_idx[start : start + batch_size]
                layer[nodes[batch]] = self._select(
                    nodes[batch], candidates[batch], max_degree
                )
            targets = targets[~in_round]
            sources = sources[~in_round]

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select neighbours using the HNSW diversity heuristic.

        A candidate is pruned if it is closer to an already selected, higher-scoring candidate than to the node.
        Pruned candidates backfill any remaining slots.
        """
        scores = self._scores(self.vectors[nodes], candidates)
        order = np.arange(len(nodes))[:, None], np.argsort(
            -scores, axis=1, kind="stable"
        )
        candidates = candidates[order]
        scores = scores[order]
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        is_pruned = candidates == NO_NODE
        for i in range(candidates.shape[1] - 1):
            is_pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~is_pruned[:, i, None]
        return np.take_along_axis(
            candidates,
            np.argsort(is_pruned, axis=1, kind="stable")[:, :max_neighbours],
            axis=1,
        )
