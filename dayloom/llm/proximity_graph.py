"""A Vamana-style proximity graph over one shard's unit vectors (Subramanya et al., 2019).

A graph is stored as a matrix with one adjacency list per row. Empty slots hold the node count as
a sentinel. All steps are vectorised across nodes.
"""

from collections.abc import Iterator

import numpy as np

from dayloom.llm.arrays import offsets_to_row_indices, runs

_ALPHA = 1.2

# Gather vectors in blocks small enough to stay in the CPU cache until they are multiplied.
_GATHER_BLOCK_BYTES = 2**19


def build_graph(vectors: np.ndarray, degree: int, beam: int) -> np.ndarray:
    """Build the graph in batches that double in size. The vectors should be in random order.

    Each new node is linked to its pruned search results. Those neighbours get reverse edges, and
    their adjacency lists are pruned again.
    """
    num_nodes = len(vectors)
    padded = _pad_vectors(vectors)
    medoid = _find_medoid(vectors)
    graph = np.full((num_nodes + 1, degree), num_nodes)
    pending_nodes = np.delete(np.arange(num_nodes), medoid)
    for batch in filter(
        len, np.split(pending_nodes, 2 ** np.arange(num_nodes.bit_length()))
    ):
        results, _ = _greedy_search(
            padded, graph, batch, np.full((len(batch), 1), medoid), beam
        )
        graph[batch] = _robust_prune(padded, batch, results, degree)
        reverse_edges = edges_to_graph(
            num_nodes, graph[batch].ravel(), np.repeat(batch, degree)
        )[:, :degree]
        affected_nodes = np.flatnonzero(reverse_edges[:num_nodes, 0] < num_nodes)
        candidates = np.hstack([graph[affected_nodes], reverse_edges[affected_nodes]])
        graph[affected_nodes] = _robust_prune(
            padded, affected_nodes, candidates, degree
        )
    return graph


def edges_to_graph(
    num_nodes: int, nodes: np.ndarray, neighbours: np.ndarray
) -> np.ndarray:
    """Convert an edge list to padded adjacency lists for `num_nodes` nodes."""
    order = np.argsort(nodes, kind="stable")[: np.count_nonzero(nodes < num_nodes)]
    _, offsets = runs(nodes[order])
    graph = np.full((num_nodes + 1, np.diff(offsets).max(initial=1)), num_nodes)
    graph[
        nodes[order], np.arange(len(order)) - offsets[offsets_to_row_indices(offsets)]
    ] = neighbours[order]
    return graph


def range_search(
    vectors: np.ndarray, graph: np.ndarray, min_cosine: float, beam: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each node that has neighbours within range, with all those the search reaches.

    A greedy search seeded with the medoid and the node itself finds the initial matches. An
    unbounded breadth-first search then follows edges in both directions from every node in range.
    """
    num_nodes = len(vectors)
    padded = _pad_vectors(vectors)
    nodes = np.arange(len(vectors))
    medoid = _find_medoid(vectors)
    entry_points = np.column_stack(
        [np.where(nodes == medoid, num_nodes, medoid), nodes]
    )
    results, cosines = _greedy_search(padded, graph, nodes, entry_points, beam)
    in_range = (cosines >= min_cosine) & (results != nodes[:, None])
    adjacency = np.zeros((num_nodes + 1, num_nodes + 1), bool)
    edges = np.hstack([graph[:num_nodes], np.where(in_range, results, num_nodes)])
    adjacency[nodes[:, None], edges] = adjacency[edges, nodes[:, None]] = True
    adjacency = adjacency[:num_nodes, :num_nodes]
    for node in np.union1d(np.flatnonzero(in_range.any(axis=1)), results[in_range]):
        unvisited, frontiers = nodes != node, [[node]]
        while len(frontiers[-1]):
            candidates = _get_unvisited_neighbours(adjacency, frontiers[-1], unvisited)
            unvisited[candidates] = False
            frontiers.append(
                candidates[padded[candidates] @ padded[node] >= min_cosine]
            )
        yield node, np.concatenate(frontiers[1:])


def _get_unvisited_neighbours(
    adjacency: np.ndarray, frontier: np.ndarray, unvisited: np.ndarray
) -> np.ndarray:
    """Return the unvisited neighbours of `frontier`, scanning the edges of the smaller set."""
    if len(frontier) <= np.count_nonzero(unvisited):
        return np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    in_frontier = np.zeros_like(unvisited)
    unvisited_nodes = np.flatnonzero(unvisited)
    in_frontier[frontier] = True
    return unvisited_nodes[(adjacency[unvisited_nodes] & in_frontier).any(axis=1)]


def _find_medoid(vectors: np.ndarray) -> int:
    return int(np.argmax(vectors @ vectors.mean(axis=0)))


def _pad_vectors(vectors: np.ndarray) -> np.ndarray:
    return np.pad(vectors.astype(np.float32), ((0, 1), (0, 0)))


def _iter_vector_blocks(
    padded: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row slices of `candidates`, each with the vectors of the nodes in those rows."""
    block_rows = max(1, _GATHER_BLOCK_BYTES // (candidates.shape[1] * padded[0].nbytes))
    for start in range(0, len(candidates), block_rows):
        rows = slice(start, start + block_rows)
        yield rows, padded.take(candidates[rows], axis=0)


def _cosine_similarities(
    padded: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    node_vectors = padded.take(nodes, axis=0)[..., None]
    return np.concatenate(
        [
            block @ node_vectors[rows]
            for rows, block in _iter_vector_blocks(padded, candidates)
        ]
    )[..., 0]


def _greedy_search(
    padded: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each query's nearest unexpanded node until its `beam` nearest are all expanded."""
    sentinel = len(padded) - 1
    shape = (len(queries), beam)
    unvisited = np.tile(np.arange(len(padded)) != sentinel, len(queries))
    results = np.full(shape, sentinel)
    result_cosines = np.full(shape, -np.inf, np.float32)
    # These arrays only hold rows for searches that are still active.
    beam_nodes, cosines, is_open = (
        results.copy(),
        result_cosines.copy(),
        np.zeros(shape, bool),
    )
    active, candidates = np.arange(len(queries)), entry_points
    while len(active):
        pair_indices = _to_flat_indices(candidates, active, len(padded))
        is_new = unvisited.take(pair_indices)
        unvisited[pair_indices] = False
        candidate_cosines = np.where(
            is_new, _cosine_similarities(padded, queries[active], candidates), -np.inf
        )
        cosines = np.concatenate([cosines, candidate_cosines], axis=1)
        nearest = _to_flat_indices(
            np.argsort(-cosines)[:, :beam], np.arange(len(active)), cosines.shape[1]
        )
        cosines = cosines.take(nearest)
        beam_nodes = np.concatenate([beam_nodes, candidates], axis=1).take(nearest)
        is_open = np.concatenate([is_open, is_new], axis=1).take(nearest)
        if (done := ~is_open.any(axis=1)).any():
            results[active[done]], result_cosines[active[done]] = (
                beam_nodes[done],
                cosines[done],
            )
            active, beam_nodes, cosines, is_open = (
                state.compress(~done, axis=0)
                for state in (active, beam_nodes, cosines, is_open)
            )
        expanded = np.arange(len(active)), is_open.argmax(axis=1)
        is_open[expanded] = False
        candidates = graph.take(beam_nodes[expanded], axis=0)
    return np.where(result_cosines > -np.inf, results, sentinel), result_cosines


def _to_flat_indices(columns: np.ndarray, rows: np.ndarray, width: int) -> np.ndarray:
    """Convert each row's `columns` to flat indices, which are much faster than 2-D indexing."""
    return columns + (rows * width)[:, None]


def _robust_prune(
    padded: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Repeatedly select the nearest candidate and prune any much closer to it than to the node."""
    sentinel = len(padded) - 1
    width = candidates.shape[1]
    sq_distances = np.empty(candidates.shape, np.float32)
    pairwise_cosines = np.empty((*candidates.shape, width), np.float32)
    for rows, block in _iter_vector_blocks(padded, candidates):
        sq_distances[rows] = 1 - (block @ padded[nodes[rows], :, None])[..., 0]
        np.matmul(block, block.transpose(0, 2, 1), out=pairwise_cosines[rows])
    sq_distances[candidates == sentinel] = np.inf
    neighbours = np.full((len(nodes), degree), sentinel)
    row_offsets = np.arange(len(nodes)) * width
    for slot in range(degree):
        nearest = row_offsets + sq_distances.argmin(axis=1)
        has_candidate = sq_distances.take(nearest) < np.inf
        if not has_candidate.any():
            break
        neighbours[:, slot] = np.where(
            has_candidate, candidates.take(nearest), sentinel
        )
        sq_distances_to_nearest = 1 - pairwise_cosines.reshape(-1, width).take(
            nearest, axis=0
        )
        sq_distances[_ALPHA**2 * sq_distances_to_nearest <= sq_distances] = np.inf
        sq_distances.put(nearest, np.inf)
    return neighbours
