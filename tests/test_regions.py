"""Test region partitioning and cross-region traversal on graphs that are hundreds of hops deep."""

import random
from collections import Counter
from itertools import combinations, product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallygrid.operators.graph import regions, states
from tallygrid.operators.graph.cores import core_numbers
from tallygrid.operators.graph.routes import find_shortest_paths
from tallygrid.operators.graph.states import VertexStateStore
from tallygrid.operators.kernels import local_cores, local_routes
from tallygrid.storage.scratch import ScratchSpace
from tests import brute_force
from tests.helpers import to_multiset, record_calls, create_df, to_tuples

small_graphs = st.sets(st.sampled_from(list(combinations(range(12), 2))), min_size=1)


def generate_grid_graph(n_rows, n_columns):
    """Return a grid graph's randomly assigned vertex IDs in row-major order, and its edges."""
    ids = random.Random(n_rows).sample(range(1, 10**12), n_rows * n_columns)
    horizontal_edges = [
        (ids[index], ids[index + 1])
        for index in range(len(ids))
        if (index + 1) % n_columns
    ]
    return ids, horizontal_edges + list(zip(ids, ids[n_columns:]))


@pytest.fixture
def early_regions(without_broadcasts, monkeypatch):
    """Lower thresholds so small graphs split into regions after two iterations and offload inactive vertices."""
    monkeypatch.setattr(regions, "ROUNDS_BEFORE_REGIONS", 2)
    monkeypatch.setattr(regions, "ENDS_PER_REGION", 5000)
    monkeypatch.setattr(states, "MIN_ROWS_TO_SET_ASIDE", 1)


def test_regions_have_bounded_size_and_small_edge_cut_despite_hubs_and_random_ids(
    spark, monkeypatch
):
    monkeypatch.setattr(regions, "ENDS_PER_REGION", 4000)
    ids, grid_edges = generate_grid_graph(100, 100)
    edges = [*grid_edges, *product([0], ids), *product([-1], ids[::5]), (0, -2)]
    with ScratchSpace(spark, "regions") as scratch:
        edges_df = create_df(
            spark, "src bigint, dst bigint, v double", [(*edge, 1.0) for edge in edges]
        )
        region_by_vertex = dict(
            regions.divide(scratch.save(edges_df), scratch).collect()
        )
    assert region_by_vertex.keys() == {*ids, -1}
    assert (
        max(
            Counter(
                region_by_vertex[vertex]
                for edge in edges
                for vertex in edge
                if vertex in region_by_vertex
            ).values()
        )
        < 2 * 4000
    )
    assert sum(
        region_by_vertex[src] != region_by_vertex[dst] for src, dst in grid_edges
    ) < 0.15 * len(grid_edges)


def test_cost_of_vertex_outside_region_is_updated_but_not_propagated():
    edges = pa.table(
        {"src": [1, 1, 2, 3], "dst": [2, 9, 9, 2], "v": [1.0, 5.0, 1.0, 1.0]}
    )
    result = local_routes(pa.table({"id": [1, 2], "cost": [0.5, 7.0]}), edges)
    assert to_multiset(to_tuples(result)) == to_multiset(
        [(1, 0.5, 0.5), (2, 1.5, 1.5), (9, 2.5, None)]
    )


@given(small_graphs, st.integers(1, 12))
def test_local_core_estimates_are_upper_bounds_and_exact_on_full_graph(
    edges, region_size
):
    graph = brute_force.neighbours(edges, directed=False)
    expected = brute_force.core_numbers(edges)
    region_degrees = {
        vertex: len(graph[vertex]) for vertex in sorted(graph)[:region_size]
    }
    region_edges = [
        {"src": vertex, "dst": neighbour}
        for vertex in region_degrees
        for neighbour in graph[vertex]
    ]
    rows = [
        {"id": src, "core": region_degrees[src], "level": len(graph[dst]), "n": 1}
        for src, dst in map(dict.values, region_edges)
    ]
    estimates = region_degrees | dict(
        to_tuples(
            local_cores(pa.Table.from_pylist(rows), pa.Table.from_pylist(region_edges))
        )
    )
    assert all(
        expected[vertex] <= core <= region_degrees[vertex]
        for vertex, core in estimates.items()
    )
    assert estimates == expected or len(region_degrees) < len(graph)


@pytest.mark.usefixtures("early_regions")
def test_shortest_paths_on_banded_graph_match_dijkstra_in_few_iterations(
    spark, monkeypatch, configure
):
    configure({"spark.sql.shuffle.partitions": 1})
    rng = random.Random(1)
    ids = rng.sample(range(1, 10**12), 2000)
    band_edges = [
        (i, j)
        for step in (1, 2, 3)
        for pair in zip(ids, ids[step:])
        for i, j in (pair, pair[::-1])
    ]
    cells = [
        (i, j, rng.choice([0.1, 0.3, rng.random()]))
        for i, j in band_edges
        if rng.random() < 0.9
    ]
    cells += [(i, 0, 0.01) for i in ids] + [
        (*rng.sample(ids, 2), 1e6) for _ in range(100)
    ]
    cells += [(-leaf, ids[1500], 1.0) for leaf in range(1, 6000)]
    iterations = record_calls(monkeypatch, VertexStateStore, "advance")
    paths_df = find_shortest_paths(
        create_df(spark, "i bigint, j bigint, v double", cells), target=ids[0]
    )
    assert to_multiset(paths_df) == to_multiset(
        brute_force.cheapest_routes(cells, ids[0])
    )
    assert len(iterations) < 25


@pytest.mark.usefixtures("early_regions")
def test_core_decomposition_of_long_grid_converges_in_few_iterations(
    spark, monkeypatch
):
    ids, edges = generate_grid_graph(600, 4)
    edges += [*combinations([ids[1200], *range(-9, 0)], 2), (0, None)]
    iterations = record_calls(monkeypatch, VertexStateStore, "advance")
    cores_df = core_numbers(create_df(spark, "src bigint, dst bigint", edges))
    assert to_multiset(cores_df) == to_multiset(brute_force.core_numbers(edges).items())
    assert len(iterations) < 25


def test_shallow_graph_skips_region_partitioning(spark, monkeypatch):
    divide_calls = record_calls(monkeypatch, regions, "divide")
    cells = [(vertex, vertex // 10, 1.0) for vertex in range(1, 1000)]
    paths_df = find_shortest_paths(
        create_df(spark, "i bigint, j bigint, v double", cells)
    )
    assert (
        to_multiset(paths_df) == to_multiset(brute_force.cheapest_routes(cells, 0))
        and not divide_calls
    )
