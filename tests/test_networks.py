"""Test list ranking, spanning forests and shortest paths against brute-force results."""

import random
from itertools import pairwise

import pytest

from tallygrid.errors import OutputExistsError
from tallygrid.jobs.matrix_jobs import export_spanning_forest
from tallygrid.operators.graph import regions, states
from tallygrid.operators.graph.lists import rank_lists
from tallygrid.operators.graph.routes import find_shortest_paths
from tallygrid.operators.graph.states import VertexStateStore
from tallygrid.plans import matrices
from tallygrid.plans.matrices_sql import matrix_cells_sql
from tallygrid.sources.text_sinks import read_entries
from tallygrid.storage.scratch import ScratchSpace
from tests import brute_force
from tests.comparison import run_sql
from tests.helpers import to_multiset, record_calls, create_df, to_tuples

CELLS_SCHEMA = "i bigint, j bigint, v double"


@pytest.mark.usefixtures("as_if_large")
def test_ranks_lists_across_partitions_and_excludes_cycles(spark, configure):
    configure({"spark.sql.shuffle.partitions": 2})
    ids = random.Random(1).sample(range(1000), 260)
    linked_lists = [ids[:200], ids[200:202], ids[202:203]]
    cycle = ids[203:]
    elements = [
        (node, node, successor) for node, successor in pairwise([*cycle, cycle[0]])
    ]
    for nodes in linked_lists:
        elements += zip(nodes, [None, *nodes[1:]], [*nodes[1:], None])
    with ScratchSpace(spark, "lists") as scratch:
        ranked_df = rank_lists(
            create_df(spark, "id bigint, before bigint, after bigint", elements),
            scratch,
        )
        assert to_multiset(ranked_df) == to_multiset(
            (node, nodes[0], rank)
            for nodes in linked_lists
            for rank, node in enumerate(nodes)
        )


def test_spanning_forest_matches_kruskal_on_sample_data(spark, odd_tables):
    cells = to_tuples(run_sql(odd_tables, f"FROM {matrix_cells_sql('M')}"))
    assert to_multiset(
        matrices.matrix_spanning_forest(spark, odd_tables)
    ) == to_multiset(brute_force.spanning_forest(cells))


@pytest.mark.usefixtures("as_if_large")
def test_exports_spanning_forest_with_tied_weights_across_partitions(
    spark, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": 2})
    rng = random.Random(2)
    output_path = str(tmp_path / "forest")
    ids = rng.sample(range(10**12), 150)
    edges = [
        (*rng.choices(ids, k=2), rng.choice([-0.1, -0.0, 0.0, 1.0, 2e23]))
        for _ in range(250)
    ]
    edges += [(ids[0], dst, 1.0) for dst in ids[:60]] + edges[:20]
    entries_df = create_df(
        spark,
        CELLS_SCHEMA,
        [
            *edges,
            (ids[0], -1, -9.0),
            (ids[0], None, -9.0),
            (ids[1], ids[2], float("-inf")),
        ],
    )
    expected = brute_force.spanning_forest(edges)
    assert to_multiset(export_spanning_forest(entries_df, output_path)) == to_multiset(
        expected
    )
    assert to_multiset(read_entries(spark, output_path)) == to_multiset(
        edge[:3] for edge in expected
    )
    with pytest.raises(OutputExistsError):
        export_spanning_forest(entries_df, output_path)


@pytest.mark.usefixtures("without_broadcasts")
def test_shortest_paths_on_long_chains_match_dijkstra_exactly(spark, monkeypatch):
    monkeypatch.setattr(regions, "ENDS_PER_REGION", 1000)
    monkeypatch.setattr(states, "MIN_ROWS_TO_SET_ASIDE", 1)
    rng = random.Random(3)
    undirected_chain = list(pairwise([1, *rng.sample(range(1000, 2000), 1000), 2]))
    directed_chain = list(pairwise([*range(3000, 4500), 3]))
    cycle = list(pairwise([*range(100, 120), 100]))
    edges = [
        *undirected_chain,
        *(edge[::-1] for edge in undirected_chain),
        *directed_chain,
        *cycle,
        (1, 7),
        (2, 7),
        (3, 7),
        (7, 8),
    ]
    cells = [
        (i, j, rng.random())
        for i, j in [*edges, *((leaf, 7) for leaf in range(5000, 6000))]
    ]
    ties = [(20, 7, 1.0), (21, 7, 2.0), (22, 21, 1.0), (22, 20, 2.0)]
    ties += [(31, 7, 1e300), (30, 31, 1.0), (31, 5, 1.0), (5, 31, 1.0)]
    cells += [*ties, (40, 7, 0.0), (41, 7, -1.0), (42, 42, 1.0)]
    iterations = record_calls(monkeypatch, VertexStateStore, "advance")
    assert to_multiset(
        find_shortest_paths(create_df(spark, CELLS_SCHEMA, cells), target=7)
    ) == to_multiset(brute_force.cheapest_routes(cells, 7))
    assert len(iterations) < 40


def test_all_vertices_are_unreachable_when_target_is_missing(spark):
    assert to_multiset(
        find_shortest_paths(create_df(spark, CELLS_SCHEMA, [(1, 2, 1.0)]))
    ) == to_multiset([(1, None, None), (2, None, None)])
