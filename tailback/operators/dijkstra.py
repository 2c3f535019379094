"""Dijkstra's algorithm within a single task, used by ``graphs.find_shortest_paths``."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from heapq import heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc

AdjacencyList = dict[int, list[tuple[int, float]]]
Label = tuple[float, int]


def search_graph(
    table: pa.Table,
    graph_keys: Sequence[str],
    search_keys: Sequence[str],
    goal_column: str | None,
) -> pa.Table:
    """Find the shortest paths in one graph. Rows with a ``source`` are edges; rows with a ``node`` are origins."""
    edges, origins = (
        table.filter(table[name].is_valid()) for name in ("source", "node")
    )
    node_columns = [
        edges["source"],
        edges["target"],
        origins["node"],
        origins[goal_column or "node"],
    ]
    # Node indices follow sorted name order, so the lowest index is the origin with the smallest name.
    node_names = (
        pa.chunked_array([chunk for column in node_columns for chunk in column.chunks])
        .unique()
        .sort()
    )
    sources, targets, starts, goals = (
        pc.index_in(column, node_names).to_numpy().tolist() for column in node_columns
    )
    costs = edges["cost"].to_numpy().tolist()
    forward = _build_adjacency_list(sources, targets, costs)
    backward = _build_adjacency_list(targets, sources, costs) if goal_column else {}
    rows_by_search = defaultdict(list)
    for index, *key in zip(
        range(len(origins)), *(origins[name].to_pylist() for name in search_keys)
    ):
        rows_by_search[tuple(key)].append(index)

    key_indices, nodes, labels = [], [], []
    for row_indices in rows_by_search.values():
        search = _SearchState(forward, (starts[index] for index in row_indices))
        goal = goals[row_indices[0]]
        labels_by_node = (
            search.towards(goal, backward) if goal_column else search.everywhere()
        )
        key_indices += row_indices[:1] * len(labels_by_node)
        nodes += labels_by_node.keys()
        labels += labels_by_node.values()
    keys = origins.take(pa.array(key_indices, pa.int64()))
    paths = {
        "node": node_names.take(pa.array(nodes, pa.int64())),
        "cost": pa.array([cost for cost, _ in labels], edges["cost"].type),
        "origin": node_names.take(
            pa.array([origin for _, origin in labels], pa.int64())
        ),
    }
    return pa.table({name: keys[name] for name in (*graph_keys, *search_keys)} | paths)


def _build_adjacency_list(
    sources: list[int], targets: list[int], costs: list[float]
) -> AdjacencyList:
    neighbours = defaultdict(list)
    for source, edge in zip(sources, zip(targets, costs)):
        neighbours[source].append(edge)
    return neighbours


class _SearchState:
    """Tracks the lowest cost found so far for each node, breaking ties by the smallest origin."""

    def __init__(self, neighbours: AdjacencyList, origins: Iterable[int]):
        self.neighbours = neighbours
        self.labels: dict[int, Label] = {origin: (0, origin) for origin in origins}
        self.queue = sorted((label, node) for node, label in self.labels.items())

    def everywhere(self) -> dict[int, Label]:
        while self.queue:
            self._step()
        return self.labels

    def towards(self, goal: int, reverse_adjacency: AdjacencyList) -> dict[int, Label]:
        """Return the goal's label if it is reachable, using bidirectional search to visit fewer nodes."""
        reverse_search = _SearchState(reverse_adjacency, [goal])
        best = self.labels.get(goal)
        while (
            self.queue
            and reverse_search.queue
            and not (best and self._radius() + reverse_search._radius() > best[0])
        ):
            for node in (
                self
                if len(self.labels) <= len(reverse_search.labels)
                else reverse_search
            )._step():
                if node in self.labels and node in reverse_search.labels:
                    (cost, origin), (remaining_cost, _) = (
                        self.labels[node],
                        reverse_search.labels[node],
                    )
                    if not best or (cost + remaining_cost, origin) < best:
                        best = cost + remaining_cost, origin
        return {goal: best} if best else {}

    def _radius(self) -> float:
        return self.queue[0][0][0]

    def _step(self) -> list[int]:
        """Relax the outgoing edges of the lowest-cost queued node and return the nodes whose labels improved."""
        label, node = heappop(self.queue)
        improved = []
        if label is self.labels[node]:
            for target, cost in self.neighbours.get(node, ()):
                candidate = label[0] + cost, label[1]
                if target not in self.labels or candidate < self.labels[target]:
                    self.labels[target] = candidate
                    heappush(self.queue, (candidate, target))
                    improved.append(target)
        return improved
