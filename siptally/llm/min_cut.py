"""Optimal binary labelling of a graph via maximum flow (Greig, Porteous and Seheult, 1989)."""

from collections import deque
from collections.abc import Iterable, Sequence


def minimum_cut(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Select the nodes that maximise total ``gains`` minus the capacity of the cut edges.

    A positive gain is a node's capacity from the source, and a negative gain is its capacity to the
    sink. Flow is pushed along shortest augmenting paths. When a node has supply left but no such
    path, every node it can reach is permanently on the source side and is skipped in later
    searches. Ties are broken in favour of the smallest selection.
    """
    supply = list(gains)
    residual: list[dict[int, int]] = [{} for _ in gains]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity
    on_source_side = [False] * len(gains)

    def find_augmenting_path(start: int) -> tuple[dict[int, int], int | None]:
        predecessors = {start: start}
        queue = deque([start])
        while queue:
            node = queue.popleft()
            for neighbour, capacity in residual[node].items():
                if (
                    capacity
                    and neighbour not in predecessors
                    and not on_source_side[neighbour]
                ):
                    predecessors[neighbour] = node
                    if supply[neighbour] < 0:
                        return predecessors, neighbour
                    queue.append(neighbour)
        return predecessors, None

    for start in range(len(gains)):
        while supply[start] > 0 and not on_source_side[start]:
            predecessors, end = find_augmenting_path(start)
            if end is None:
                for node in predecessors:
                    on_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(supply[start], -supply[end], *(residual[a][b] for a, b in path))
            supply[start] -= flow
            supply[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return on_source_side
