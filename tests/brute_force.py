"""Brute-force reference implementations of graph algorithms. An edge is a (src, dst) pair; dst may be None."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

Edges = Iterable[tuple[int, int | None]]


def neighbours(edges: Edges, directed: bool = True) -> dict[int, set[int]]:
    """Build the adjacency set of each vertex, ignoring self-loops."""
    adjacency: dict[int, set[int]] = {}
    for src, dst in edges:
        adjacency.setdefault(src, set())
        if dst is not None and dst != src:
            adjacency[src].add(dst)
            adjacency.setdefault(dst, set()).update(() if directed else (src,))
    return adjacency


def bfs_distances(
    graph: dict[int, set[int]], start: int, limit: float = float("inf")
) -> dict[int, int]:
    """Return the distance to each vertex reachable from ``start`` within ``limit`` hops."""
    distances, frontier, depth = {start: 0}, {start}, 0
    while frontier and depth < limit:
        depth += 1
        frontier = (
            set().union(*(graph[vertex] for vertex in frontier)) - distances.keys()
        )
        distances |= dict.fromkeys(frontier, depth)
    return distances


def labels(edges: list, max_hops: float) -> dict[int, int]:
    """Label each vertex with the smallest source vertex id that reaches it within ``max_hops``."""
    graph, vertex_labels = neighbours(edges), {}
    for source in sorted({src for src, _ in edges}, reverse=True):
        vertex_labels |= dict.fromkeys(bfs_distances(graph, source, max_hops), source)
    return vertex_labels


def components(edges: Edges) -> dict[int, int]:
    """Map each vertex to the smallest id in its connected component."""
    graph = neighbours(edges, directed=False)
    component_ids = {}
    for vertex in sorted(graph):
        if vertex not in component_ids:
            component_ids |= dict.fromkeys(bfs_distances(graph, vertex), vertex)
    return component_ids


def strong_components(edges: Edges) -> dict[int, int]:
    """Map each vertex to the smallest id in its strongly connected component."""
    graph = neighbours(edges)
    reachable = {vertex: bfs_distances(graph, vertex) for vertex in graph}
    return {a: min(b for b in reachable[a] if a in reachable[b]) for a in graph}


def modularity(edges: Edges, community: dict[int, int]) -> float:
    """Return the fraction of intra-community edges minus the fraction expected at random."""
    graph = neighbours(edges, directed=False)
    community_pairs = [(community[a], community[b]) for a in graph for b in graph[a]]
    volumes = Counter(a for a, _ in community_pairs).values()
    return sum(a == b for a, b in community_pairs) / len(community_pairs) - sum(
        (v / len(community_pairs)) ** 2 for v in volumes
    )


def core_numbers(edges: Edges) -> dict[int, int]:
    """Compute each vertex's core number by repeatedly removing a vertex of minimum degree."""
    graph = neighbours(edges, directed=False)
    core_by_vertex = {}
    core = 0
    while graph:
        vertex = min(graph, key=lambda v: len(graph[v]))
        core_by_vertex[vertex] = core = max(core, len(graph[vertex]))
        for neighbour in graph.pop(vertex):
            graph[neighbour].remove(vertex)
    return core_by_vertex


def suggestions(edges: Edges, top_k: int) -> Iterator[tuple[int, int, int, int]]:
    """Yield (vertex, rank, candidate, common neighbour count) for each vertex's top non-adjacent candidates."""
    graph = neighbours(edges, directed=False)
    for vertex, adjacent in graph.items():
        common_counts = Counter(
            candidate
            for neighbour in adjacent
            for candidate in graph[neighbour] - adjacent - {vertex}
        )
        top_candidates = sorted(
            (-count, candidate)
            for candidate, count in common_counts.items()
            if count >= 2
        )[:top_k]
        yield from (
            (vertex, rank, candidate, -count)
            for rank, (count, candidate) in enumerate(top_candidates, start=1)
        )


def cut_vertices(edges: list) -> Iterator[tuple[int, int, int, int]]:
    """Yield each articulation point with its component id and the effect of removing it.

    The last two fields are the number of resulting subcomponents and their total size excluding the largest.
    """
    graph = neighbours(edges, directed=False)
    component_ids = components(edges)
    for vertex in graph:
        pruned_graph = graph | {vertex: set()}
        unvisited = set(graph[vertex])
        sizes = []
        while unvisited:
            subcomponent = bfs_distances(pruned_graph, unvisited.pop()).keys() - {
                vertex
            }
            unvisited -= subcomponent
            sizes.append(len(subcomponent))
        if len(sizes) > 1:
            yield vertex, component_ids[vertex], len(sizes), sum(sizes) - max(sizes)


def spanning_forest(
    edges: list[tuple[int, int, float]],
) -> list[tuple[int, int, float, int]]:
    """Return the minimum spanning forest edges with their component ids, using Kruskal's algorithm."""
    trees, forest_edges = {}, []
    for v, i, j in sorted((v, min(i, j), max(i, j)) for i, j, v in edges):
        small, large = sorted(
            (trees.setdefault(endpoint, {endpoint}) for endpoint in (i, j)), key=len
        )
        if small is not large:
            large |= small
            trees |= dict.fromkeys(small, large)
            forest_edges.append((i, j, v))
    return [(i, j, v, min(trees[i])) for i, j, v in forest_edges]


def cheapest_routes(
    cells: list[tuple[int, int, float]], target: int
) -> list[tuple[int, float | None, int | None]]:
    """Return each vertex's shortest-path cost to ``target`` and lowest-id next hop, using Dijkstra's algorithm."""
    incoming_edges, costs, queue, next_hops = defaultdict(list), {}, [(0.0, target)], {}
    for i, j, v in cells:
        incoming_edges[j] += [(i, v)] if v > 0 and i != j else []
    while queue:
        cost, j = heappop(queue)
        if j not in costs:
            costs[j] = cost
            for i, v in incoming_edges[j]:
                heappush(queue, (cost + v, i))
    for j in sorted(costs, reverse=True):
        next_hops |= {i: j for i, v in incoming_edges[j] if costs[j] + v == costs[i]}
    return [
        (vertex, costs.get(vertex), next_hops.get(vertex))
        for vertex in {endpoint for cell in cells for endpoint in cell[:2]}
    ]
