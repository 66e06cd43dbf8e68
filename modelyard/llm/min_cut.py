"""Two-label energy minimisation as a minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections import deque
from collections.abc import Iterable, Sequence


def min_cut_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the node mask that maximises the sum of `gains` minus the capacity of the cut edges.

    A positive gain is the capacity from the source to the node; a negative gain is the capacity
    from the node to the sink. Flow is pushed along shortest augmenting paths until none remain, and
    the nodes still reachable from the source are selected. Ties resolve to the smaller set.
    """
    excess = list(gains)
    source_side = [False] * len(gains)
    residual: list[dict[int, int]] = [{} for _ in gains]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    def find_augmenting_path(start: int) -> list[tuple[int, int]]:
        """Return a shortest path, last edge first. If none, mark visited nodes as source side."""
        parents, queue = {start: start}, deque([start])
        while queue:
            node = queue.popleft()
            if excess[node] < 0:
                path = []
                while node != start:
                    path.append((parents[node], node))
                    node = parents[node]
                return path
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in parents and not source_side[neighbour]:
                    parents[neighbour] = node
                    queue.append(neighbour)
        for node in parents:
            source_side[node] = True
        return []

    for start in range(len(gains)):
        while (
            excess[start] > 0
            and not source_side[start]
            and (path := find_augmenting_path(start))
        ):
            end = path[0][1]
            flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
            excess[start] -= flow
            excess[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return source_side
