"""Minimum cut for binary labelling of a small graph, using maximum flow (Dinic, 1970)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_weights: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut.

    A positive terminal weight is the node's capacity from the source; the magnitude of a negative
    one is its capacity to the sink. An edge `(a, b, weight)` adds its weight to the cost if its
    endpoints are on different sides. Ties are broken in favour of the smallest source side.
    """
    excess = list(terminal_weights)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight
    while True:
        levels = _bfs_levels(excess, residual)
        if all(excess[node] >= 0 for node in levels):
            return [node in levels for node in range(len(excess))]
        _push_blocking_flow(excess, residual, levels)


def _bfs_levels(excess: list[int], residual: list[dict[int, int]]) -> dict[int, int]:
    """Return the BFS level of every node reachable from the source in the residual graph."""
    queue = [node for node, amount in enumerate(excess) if amount > 0]
    levels = dict.fromkeys(queue, 0)
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in levels:
                levels[neighbour] = levels[node] + 1
                queue.append(neighbour)
    return levels


def _push_blocking_flow(
    excess: list[int], residual: list[dict[int, int]], levels: dict[int, int]
) -> None:
    level_graph = {
        node: [
            neighbour
            for neighbour in residual[node]
            if levels.get(neighbour) == level + 1
        ]
        for node, level in levels.items()
    }
    for origin in levels:
        path = [origin]
        while path and excess[origin] > 0:
            node = path[-1]
            if excess[node] < 0:
                path_edges = list(zip(path, path[1:], strict=False))
                flow = min(
                    excess[origin],
                    -excess[node],
                    *(residual[u][v] for u, v in path_edges),
                )
                excess[origin] -= flow
                excess[node] += flow
                for tail, head in path_edges:
                    residual[tail][head] -= flow
                    residual[head][tail] += flow
                path = [origin]
            elif not level_graph[node]:
                path.pop()
                if path:
                    level_graph[path[-1]].pop()
            elif residual[node][level_graph[node][-1]]:
                path.append(level_graph[node][-1])
            else:
                level_graph[node].pop()
