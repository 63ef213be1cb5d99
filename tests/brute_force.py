"""Brute-force reference implementations of the graph and spatial algorithms."""

import heapq
import math
from collections import defaultdict
from functools import cache

import numpy as np

from tests.support import run_query, rows, run_statement

EARTH_RADIUS_M = 6_371_009


def great_circle_distance_m(lat, lon, other_lat, other_lon):
    """Return the haversine distance in metres. Any argument may be an array."""
    lat, lon, other_lat, other_lon = map(np.radians, (lat, lon, other_lat, other_lon))
    lon_term = np.cos(lat) * np.cos(other_lat) * np.sin((lon - other_lon) / 2) ** 2
    lat_term = np.sin((lat - other_lat) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(1, lat_term + lon_term)))


def neighbours_within(positions, radius_m):
    """For each position, return the indices of positions within `radius_m`, including itself."""
    lats, lons = np.array(positions, float).reshape(-1, 2).T
    neighbours = []
    for lat, lon in zip(lats, lons):
        candidates = np.flatnonzero(np.abs(lats - lat) < radius_m / 100_000)
        neighbours.append(
            candidates[
                great_circle_distance_m(lat, lon, lats[candidates], lons[candidates])
                <= radius_m
            ].tolist()
        )
    return neighbours


def find_reachable(start, get_successors):
    """Return the set of nodes reachable from `start`."""
    visited, stack = {start}, [start]
    while stack:
        unvisited = set(get_successors(stack.pop())) - visited
        visited |= unvisited
        stack += unvisited
    return visited


def groups(nodes, edges):
    """Return the connected components as a list of sets."""
    adjacency = defaultdict(list)
    for u, v in edges:
        adjacency[u].append(v)
        adjacency[v].append(u)
    unvisited, components = set(nodes), []
    while unvisited:
        components.append(find_reachable(unvisited.pop(), adjacency.__getitem__))
        unvisited -= components[-1]
    return components


def is_inside_polygon(ring, lat, lon):
    """Return whether a point is inside a polygon, using the even-odd rule."""
    if lat is None or lon is None:
        return False
    crossings = sum(
        (a[0] > lat) != (b[0] > lat)
        and lon < a[1] + (lat - a[0]) * (b[1] - a[1]) / (b[0] - a[0])
        for a, b in zip(ring, ring[1:] + ring[:1])
    )
    return crossings % 2 == 1


def merge_segment_chains(segments):
    """Merge each chain of `(u, v, length, class)` segments into a single edge."""
    outgoing = defaultdict(list)
    predecessors = defaultdict(list)
    for segment in segments:
        outgoing[segment[0]].append(segment)
        predecessors[segment[1]].append(segment[0])

    def is_pass_through(node):
        in_nodes = sorted(predecessors[node])
        out_nodes = sorted(s[1] for s in outgoing[node])
        is_simple = len(in_nodes) == len(out_nodes) == 1 or (
            len(in_nodes) == 2 and in_nodes == out_nodes
        )
        return is_simple and len({*in_nodes, *out_nodes}) == 2

    nodes = {*outgoing, *predecessors}
    endpoints = {node for node in nodes if not is_pass_through(node)}
    endpoints |= {
        min(component)
        for component in groups(nodes, [s[:2] for s in segments])
        if not component & endpoints
    }
    chains = defaultdict(list)
    for start in endpoints:
        for first_segment in outgoing[start]:
            chain = [first_segment]
            while chain[-1][1] not in endpoints:
                previous, current = chain[-1][:2]
                chain.append(next(s for s in outgoing[current] if s[1] != previous))
            edge_attrs = math.fsum(s[2] for s in chain), sorted({s[3] for s in chain})
            chains[start, chain[-1][1]].append(edge_attrs)
    return [
        (*pair, key, *chain)
        for pair, parallel_chains in chains.items()
        for key, chain in enumerate(sorted(parallel_chains))
    ]


def dijkstra(edges, origin, extend_label, initial_label=0):
    """Return the minimum label of each reachable node. `edges[u]` lists `(v, *attributes)`."""
    settled, heap = {}, [(initial_label, origin)]
    while heap:
        label, node = heapq.heappop(heap)
        if node not in settled:
            settled[node] = label
            for edge in edges.get(node, ()):
                if (
                    edge[0] not in settled
                    and (new_label := extend_label(label, *edge)) is not None
                ):
                    heapq.heappush(heap, (new_label, edge[0]))
    return settled


class ReferenceNetwork:
    """A dataset's scored network and snapped trips. Lengths are in mm; danger is scaled by 1e9."""

    def __init__(self, data_dir, scored=None):
        columns = ["edge_u", "edge_v", "length_m", "danger_weight", "in_hotspot"]
        scored = run_statement(data_dir, "scored_edges") if scored is None else scored
        self.scored = rows(scored.select(columns))
        self.edges = defaultdict(list)
        self.reversed = defaultdict(list)
        for u, v, length, danger, in_hotspot in self.scored:
            self.edges[u].append(
                (v, round(length * 1e3), round(danger * 1e9), in_hotspot)
            )
            self.reversed[v].append((u, *self.edges[u][-1][1:]))
        self.positions = {
            row[0]: row[1:] for row in rows(run_query(data_dir, "FROM road_nodes"))
        }
        snapped_trips = run_statement(data_dir, "snap_trip_ends").select(
            ["trip_id", "origin_node", "dest_node"]
        )
        self.trips = rows(snapped_trips)
        self._tree = cache(self._grow_tree)

    def route(self, objective, origin, dest):
        """Return the nodes of the 'shortest' or 'safe' route, or an empty tuple if none exists."""
        label = None if origin is None else self._tree(objective, origin).get(dest)
        return label[2][::-1] if label else ()

    def totals(self, nodes):
        """Return a path's total length and danger, using the shortest of any parallel edges."""
        hops = [
            min(e[1:3] for e in self.edges[u] if e[0] == v)
            for u, v in zip(nodes, nodes[1:])
        ]
        return sum(hop[0] for hop in hops), sum(hop[1] for hop in hops)

    def figures(self, objective, origin, dest):
        """Return a route's length in metres, mean danger, edge count and duration in seconds."""
        nodes = self.route(objective, origin, dest)
        length, danger = self.totals(nodes)
        num_edges = max(len(nodes) - 1, 0)
        return (
            length / 1e3,
            danger / max(num_edges, 1) / 1e9,
            num_edges,
            length / 1e3 / 8.33,
        )

    def comparison(self):
        """Yield one row per trip comparing its shortest and safe routes."""
        for trip_id, *endpoints in self.trips:
            shortest, safe = (
                self.figures(objective, *endpoints)
                for objective in ("shortest", "safe")
            )
            danger_reduction_pct = (
                shortest[1] and 100 * (shortest[1] - safe[1]) / shortest[1]
            )
            length_overhead_pct = (
                shortest[0] and 100 * (safe[0] - shortest[0]) / shortest[0]
            )
            has_route = bool(self.route("safe", *endpoints))
            yield trip_id, has_route, *shortest, *safe, danger_reduction_pct, length_overhead_pct, safe[
                3
            ] - shortest[
                3
            ]

    def safest_within(self, origin, dest, max_length):
        """Return the minimum (danger, length) among paths no longer than `max_length`."""
        dist_to_dest = dijkstra(
            self.reversed, dest, lambda total, _, length, *attrs: total + length
        )
        min_lengths, heap = {}, [(0, 0, origin)]
        while True:
            danger, length, node = heapq.heappop(heap)
            if node == dest:
                return danger, length
            if length < min_lengths.get(node, math.inf):
                min_lengths[node] = length
                for v, edge_length, edge_danger, _ in self.edges[node]:
                    if (
                        length + edge_length + dist_to_dest.get(v, math.inf)
                        <= max_length
                    ):
                        heapq.heappush(
                            heap, (danger + edge_danger, length + edge_length, v)
                        )

    def _grow_tree(self, objective, origin):
        def extend_label(label, node, length, danger, _):
            cost = length if objective == "shortest" else danger
            return label[0] + cost, label[1] + 1, (node, *label[2])

        return dijkstra(self.edges, origin, extend_label, (0, 0, (origin,)))


get_reference_network = cache(ReferenceNetwork)
