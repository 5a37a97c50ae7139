"""A per-shard hierarchical navigable small-world (HNSW) index for inner product search (Malkov and Yashunin, 2016).

Nodes are numbered from the highest level down, so layer l holds the first ``layer_sizes[l]`` nodes and node 0 is the
entry point. Adjacency lists have a fixed width and are stored in one flat array. Searches are batched, so each
traversal step takes only a few vectorised operations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from curbflow.llm.batches import lengths_to_offsets

NO_NODE = -1
_SEARCH_BATCH_SIZE = 256
_EXPANDED_PER_STEP = 4


class Graph(NamedTuple):
    layer_sizes: np.ndarray
    neighbours: np.ndarray

    def layers(self) -> list[np.ndarray]:
        """Return a view of each layer's adjacency lists, one row per node. Bottom-layer rows are twice as wide."""
        slots = self.layer_sizes * np.where(np.arange(len(self.layer_sizes)), 1, 2)
        parts = np.split(
            self.neighbours,
            lengths_to_offsets(slots)[1:-1] * (len(self.neighbours) // slots.sum()),
        )
        return [part.reshape(size, -1) for part, size in zip(parts, self.layer_sizes)]


def build_graph(vectors: np.ndarray, degree: int, beam: int) -> Graph:
    """Index ``vectors``, which must be distinct and in random order. Layers shrink by a factor of ``degree``."""
    sizes = [len(vectors)]
    while sizes[-1] >= 2 * degree:
        sizes.append(sizes[-1] // degree)
    graph = Graph(
        np.array(sizes), np.full((sum(sizes) + sizes[0]) * degree, NO_NODE, np.int32)
    )
    layers = graph.layers()
    points = _scale_to_float32(vectors, None)

    num_inserted = 1
    while num_inserted < len(points):
        top_level = sum(size > num_inserted for size in sizes) - 1
        new_nodes = np.arange(
            num_inserted,
            min(sizes[top_level], 2 * num_inserted, num_inserted + _SEARCH_BATCH_SIZE),
        )
        peer_scores = points[new_nodes] @ points[new_nodes].T
        np.fill_diagonal(peer_scores, -np.inf)
        candidates = np.zeros((len(new_nodes), 1), np.int32)
        for level in reversed(range(len(layers))):
            candidates, scores = _search_layer(
                layers[level],
                points,
                points[new_nodes],
                candidates,
                beam if level <= top_level else 1,
            )
            if level <= top_level:
                peers = np.where(np.isfinite(peer_scores), new_nodes, NO_NODE)
                nearest = _select_top_k(
                    np.hstack([candidates, peers]),
                    np.hstack([scores, peer_scores]),
                    beam,
                )
                _connect(
                    layers[level],
                    points,
                    new_nodes,
                    _select_diverse_neighbours(points, *nearest, degree),
                )
        num_inserted += len(new_nodes)

    # Low-norm vectors are not selected as nearest neighbours, so link all nodes in a ring to keep them reachable.
    successors = np.roll(np.arange(len(points)), -1)
    unlinked = (layers[0] != successors[:, None]).all(axis=1)
    layers[0][unlinked, -1] = successors[unlinked]
    return graph


def search_graph(
    graph: Graph, vectors: np.ndarray, queries: np.ndarray, beam: int
) -> np.ndarray:
    """Return the top ``beam`` nodes found for each query, unordered and padded with ``NO_NODE``."""
    layers = graph.layers()
    points = _scale_to_float32(vectors, None)
    results = []
    for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
        batch = _scale_to_float32(queries[start : start + _SEARCH_BATCH_SIZE], 1)
        candidates = np.zeros((len(batch), 1), np.int32)
        for level in reversed(range(len(layers))):
            candidates, _ = _search_layer(
                layers[level],
                points,
                batch,
                candidates,
                _EXPANDED_PER_STEP if level else beam,
            )
        results.append(candidates)
    return np.vstack(results)


def _scale_to_float32(vectors: np.ndarray, axis: int | None) -> np.ndarray:
    """Apply max-abs scaling so products cannot overflow, then cast to float32, which is enough for graph traversal."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _search_layer(
    adjacency: np.ndarray,
    points: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run beam search on one layer, expanding the best unexpanded nodes until none remain in the beam."""
    rows = np.arange(len(queries))[:, None]
    visited = np.zeros((len(queries), len(adjacency) + 1), bool)
    visited[:, NO_NODE] = True
    nodes = np.full((len(queries), beam), NO_NODE, np.int32)
    scores = np.full(nodes.shape, -np.inf, np.float32)
    frontier_scores = scores.copy()
    neighbour_lists = [entry_points]
    while True:
        unvisited = []
        for neighbours in neighbour_lists:
            unvisited.append(np.where(visited[rows, neighbours], NO_NODE, neighbours))
            visited[rows, neighbours] = True
        candidates = np.hstack(unvisited)
        valid_indices = np.nonzero(candidates != NO_NODE)
        candidate_scores = np.full(candidates.shape, -np.inf, np.float32)
        candidate_scores[valid_indices] = np.einsum(
            "ij,ij->i", points[candidates[valid_indices]], queries[valid_indices[0]]
        )

        top_indices = np.argpartition(
            -np.hstack([scores, candidate_scores]), beam - 1, axis=1
        )[:, :beam]
        pairs = (
            (nodes, candidates),
            (scores, candidate_scores),
            (frontier_scores, candidate_scores),
        )
        nodes, scores, frontier_scores = (
            np.hstack(pair)[rows, top_indices] for pair in pairs
        )

        num_to_expand = min(beam, _EXPANDED_PER_STEP)
        to_expand = np.argpartition(-frontier_scores, num_to_expand - 1, axis=1)[
            :, :num_to_expand
        ]
        in_frontier = np.isfinite(frontier_scores[rows, to_expand])
        if not in_frontier.any():
            return nodes, scores
        frontier_scores[rows, to_expand] = -np.inf
        neighbour_lists = np.where(
            in_frontier[..., None], adjacency[nodes[rows, to_expand]], NO_NODE
        ).swapaxes(0, 1)


def _select_top_k(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=1)[:, :k]
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)


def _select_diverse_neighbours(
    points: np.ndarray, nodes: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """From sorted candidates, select up to ``k`` that are closer to the row's node than to any already selected."""
    rows = np.arange(len(nodes))
    candidate_vectors = points[nodes]
    pairwise_scores = candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
    eligible = nodes != NO_NODE
    selected = np.empty((len(nodes), k), np.int32)
    for slot in range(k):
        best_index = eligible.argmax(axis=1)
        selected[:, slot] = np.where(
            eligible[rows, best_index], nodes[rows, best_index], NO_NODE
        )
        eligible &= pairwise_scores[rows, best_index] <= scores
        eligible[rows, best_index] = False
    return selected


def _connect(
    adjacency: np.ndarray,
    points: np.ndarray,
    new_nodes: np.ndarray,
    neighbours: np.ndarray,
) -> None:
    """Add bidirectional edges between new nodes and their neighbours, pruning adjacency lists that overflow."""
    max_degree = adjacency.shape[1]
    adjacency[new_nodes, : neighbours.shape[1]] = neighbours
    needs_reverse_edge = (neighbours != NO_NODE) & (
        adjacency[neighbours] != new_nodes[:, None, None]
    ).all(axis=2)
    sources = new_nodes[np.nonzero(needs_reverse_edge)[0]]
    targets = neighbours[needs_reverse_edge]
    order = np.lexsort(
        (-np.einsum("ij,ij->i", points[sources], points[targets]), targets)
    )
    unique_targets, starts, row = np.unique(
        targets[order], return_index=True, return_inverse=True
    )
    slot = (
        (adjacency[unique_targets] != NO_NODE).sum(axis=1)[row]
        + np.arange(len(order))
        - starts[row]
    )

    extended = np.full(
        (len(unique_targets), max_degree + max_degree // 2), NO_NODE, np.int32
    )
    extended[:, :max_degree] = adjacency[unique_targets]
    in_bounds = slot < extended.shape[1]
    extended[row[in_bounds], slot[in_bounds]] = sources[order][in_bounds]
    adjacency[unique_targets] = extended[:, :max_degree]

    overflows = extended[:, max_degree] != NO_NODE
    to_prune = unique_targets[overflows]
    candidates = extended[overflows]
    scores = np.where(
        candidates != NO_NODE,
        np.einsum("ijk,ik->ij", points[candidates], points[to_prune]),
        -np.inf,
    )
    adjacency[to_prune] = _select_diverse_neighbours(
        points, *_select_top_k(candidates, scores, candidates.shape[1]), max_degree
    )
