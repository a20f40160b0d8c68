"""Test core numbers, link suggestions and cut vertices against brute force. Malformed lines are synthetic."""

import random
from itertools import combinations, pairwise

import pytest

from tallygrid.cli import main
from tallygrid.operators import ranges
from tallygrid.operators.graph import states, suggestions
from tallygrid.operators.graph.cores import core_numbers
from tallygrid.operators.graph.cuts import cut_vertices
from tallygrid.operators.graph.states import VertexStateStore
from tallygrid.operators.graph.suggestions import suggest_links
from tallygrid.plans import graphs
from tallygrid.storage.scratch import ScratchSpace
from tests import brute_force
from tests.comparison import run_sql
from tests.helpers import (
    to_multiset,
    record_calls,
    create_df,
    read_output_text,
    track_rows_shuffled,
    to_tuples,
    write_file,
)

EDGES_SCHEMA = "src bigint, dst bigint"


def random_edges(seed, vertices, n_edges):
    rng = random.Random(seed)
    return [(rng.choice(vertices), rng.choice(vertices)) for _ in range(n_edges)]


def shuffled_path(seed, vertices):
    return list(pairwise(random.Random(seed).sample(vertices, len(vertices))))


def test_core_numbers_match_brute_force_on_sample_data(spark, odd_tables):
    edges = to_tuples(
        run_sql(odd_tables, "SELECT src, dst FROM graph_edges WHERE src IS NOT NULL")
    )
    assert to_multiset(graphs.graph_core_numbers(spark, odd_tables)) == to_multiset(
        brute_force.core_numbers(edges).items()
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_core_numbers_converge_quickly_on_cliques_hub_and_long_paths(
    spark, monkeypatch
):
    monkeypatch.setattr(states, "MIN_ROWS_TO_SET_ASIDE", 1)
    star = [(0, leaf) for leaf in range(1000, 1800)]
    cycle = list(pairwise([*range(500, 600), 500]))
    bridge = list(pairwise([1, *range(200, 300), 50]))
    tail = shuffled_path(1, range(2000, 3500))
    cliques = [*combinations(range(40), 2), *combinations(range(50, 55), 2)]
    edges = [*cliques, *star, *cycle, *bridge, *tail, (-1, None), (-2, -2)]
    advance_calls = record_calls(monkeypatch, VertexStateStore, "advance")
    assert to_multiset(
        core_numbers(create_df(spark, EDGES_SCHEMA, edges))
    ) == to_multiset(brute_force.core_numbers(edges).items())
    assert len(advance_calls) < 15


@pytest.mark.usefixtures("without_broadcasts")
def test_link_suggestions_count_hubs_at_every_level(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "CIRCLES_PER_MIDDLE", 8)
    hub_edges = [
        (vertex, -step) for step in (1, 2, 3, 7, 11) for vertex in range(0, 300, step)
    ]
    high_degree_edges = [(6, vertex) for vertex in range(0, 120, 2)]
    edges = [
        *random_edges(2, range(300), 350),
        *hub_edges,
        *high_degree_edges,
        (-1, -2),
        (5, 5),
        (900, None),
    ]
    assert to_multiset(
        suggest_links(create_df(spark, EDGES_SCHEMA, edges), 3)
    ) == to_multiset(brute_force.suggestions(edges, 3))


def test_link_suggestions_avoid_quadratic_shuffle_when_hubs_share_neighbours(spark):
    edges = [
        (hub, vertex) for hub in (-1, -2, -3) for vertex in range(1000)
    ] + shuffled_path(3, range(1000))
    with track_rows_shuffled(spark) as shuffle_counts:
        result = suggest_links(create_df(spark, EDGES_SCHEMA, edges))
    assert (
        to_multiset(result) == to_multiset(brute_force.suggestions(edges, 5))
        and max(shuffle_counts) < 30 * 1000
    )


def test_cut_vertices_match_brute_force_on_sample_data(spark, odd_tables):
    edges = to_tuples(graphs.explode_neighbours(spark, odd_tables).toArrow())
    assert to_multiset(graphs.graph_cut_vertices(spark, odd_tables)) == to_multiset(
        brute_force.cut_vertices(edges)
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_cut_vertices_of_paths_cycles_hubs_and_sparse_graphs(spark, monkeypatch):
    monkeypatch.setattr(ranges, "VALUES_PER_PAGE", 8)
    cycle = list(pairwise([*range(1000, 1300), 1000, 5]))
    windmill = [
        edge
        for n in range(2000, 2300, 2)
        for edge in ((2500, n), (n, n + 1), (n + 1, 2500))
    ]
    edges = [
        *random_edges(4, range(500), 560),
        *cycle,
        *windmill,
        *shuffled_path(5, range(-600, 0)),
        (9000, None),
    ]
    assert to_multiset(
        cut_vertices(create_df(spark, EDGES_SCHEMA, edges))
    ) == to_multiset(brute_force.cut_vertices(edges))


def test_range_extremes_returns_min_and_max_of_nonempty_ranges(spark, monkeypatch):
    monkeypatch.setattr(ranges, "VALUES_PER_PAGE", 4)
    numbers = random.Random(6).sample(range(70), 70)
    values_df = create_df(
        spark,
        "position long, low long, high long",
        [(pos, n, n) for pos, n in enumerate(numbers)],
    )
    queries = [(n, *bounds) for n, bounds in enumerate(combinations(range(71), 2))]
    queries_df = create_df(
        spark, "id long, start long, stop long", [*queries, (-1, 3, 3)]
    )
    with ScratchSpace(spark, "extremes") as scratch:
        result = ranges.range_extremes(values_df, queries_df, scratch)
        assert to_multiset(result) == to_multiset(
            (n, min(numbers[start:stop]), max(numbers[start:stop]))
            for n, start, stop in queries
        )


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (
            ["graph-link-suggestions", "--per-vertex", "1"],
            "1\t3\t2\n2\t10\t2\n3\t1\t2\n10\t2\t2\n",
        ),
        (["graph-cut-vertices"], "3\t2\t2\n20\t2\t1\n"),
    ],
)
def test_graph_job_writes_sorted_output_and_quarantines_malformed_lines(
    spark, tmp_path, command, expected
):
    source = write_file(
        tmp_path / "in/graph.txt", "10,1,3", "2,1,3", "3,20", "20,21", "7,x"
    )
    output = tmp_path / "out"
    assert (
        main([*command, source, str(output), "--strict"]) == 1 and not output.exists()
    )
    assert (
        main([*command, source, str(output)]) == 0
        and read_output_text(output) == expected
    )
    assert [
        row.line for row in spark.read.parquet(f"{output}_rejected/adjacency").collect()
    ] == ["7,x"]
    assert main([*command, source, str(output)]) == 1
