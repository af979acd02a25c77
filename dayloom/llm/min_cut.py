"""Binary labelling by minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections.abc import Iterable, Sequence


def find_min_cut_labels(
    node_scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labelling, breaking ties by the fewest true labels.

    A node costs the magnitude of its score if it is positive and labelled false, or negative and
    labelled true. An edge costs its weight if its endpoints have different labels. Scores thus
    act as source and sink capacities. Flow is pushed along shortest augmenting paths until none
    remain, and nodes still reachable from the source are labelled true.
    """
    excess = list(node_scores)
    residual: list[dict[int, int]] = [{} for _ in node_scores]
    for a, b, weight in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + weight
    is_source_side = [False] * len(node_scores)
    for start in range(len(node_scores)):
        while excess[start] > 0 and not is_source_side[start]:
            predecessors, end = _find_augmenting_path(
                start, residual, excess, is_source_side
            )
            if end is None:
                for node in predecessors:
                    is_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
            excess[start] -= flow
            excess[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return is_source_side


def _find_augmenting_path(
    start: int,
    residual: list[dict[int, int]],
    excess: list[int],
    is_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Run a breadth-first search for a node with residual capacity to the sink."""
    predecessors, queue = {start: start}, [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not is_source_side[neighbour]
            ):
                predecessors[neighbour] = node
                if excess[neighbour] < 0:
                    return predecessors, neighbour
                queue.append(neighbour)
    return predecessors, None
