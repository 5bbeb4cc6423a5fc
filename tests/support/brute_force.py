"""Single-machine reference implementations of the geometry and graph algorithms."""

import heapq
import math
from collections import defaultdict


def distance_m(a: dict, b: dict) -> float:
    """Return the great-circle distance in metres from the chord length, independently of the haversine formula."""

    def to_unit_vector(point):
        lat = math.radians(point["lat"])
        lon = math.radians(point["lon"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(min(1.0, math.dist(to_unit_vector(a), to_unit_vector(b)) / 2))
    )


def build_undirected_adjacency(edges) -> dict:
    """Build a {node: {neighbour: cost}} adjacency map from undirected (a, b, cost) edges."""
    adjacency = defaultdict(dict)
    for a, b, cost in edges:
        adjacency[a][b] = adjacency[b][a] = cost
    return adjacency


def shortest_path_costs(adjacency: dict, sources) -> dict:
    """Return the minimum cost to each reachable node using multi-source Dijkstra."""
    settled = {}
    queue = sorted((0.0, source) for source in sources)
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in settled:
            settled[node] = cost
            for neighbour, edge_cost in adjacency[node].items():
                heapq.heappush(queue, (cost + edge_cost, neighbour))
    return settled


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def group_records(records, key) -> dict:
    groups = defaultdict(list)
    for record in records:
        groups[key(record)].append(record)
    return groups
