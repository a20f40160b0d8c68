"""Test graph operators against brute force, mostly on the code paths used for large graphs."""

import random
from itertools import pairwise
from pathlib import Path

import pytest

from tallygrid.operators.graph import components, labels, paths, structure
from tallygrid.operators.graph.communities import communities
from tallygrid.operators.graph.edges import adjacency_lines
from tallygrid.operators.graph.frontier import LabelSearch, to_unit_links
from tallygrid.operators.graph.strong import strong_components
from tests import brute_force
from tests.helpers import to_multiset, create_df, track_rows_shuffled


def graph(spark, edges):
    return create_df(spark, "src bigint, dst bigint", edges)


def generate_skewed_graph(seed, n_vertices=150, n_edges=200):
    """Generate random directed edges, plus a hub with a third of all edges.

    Also includes a self-loop, a duplicate edge and an isolated vertex.
    """
    rng = random.Random(seed)
    ids = rng.sample(range(-(10**12), 10**12), n_vertices)
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(n_edges)]
    edges += [(ids[0], dst) for dst in ids[: n_edges // 2]]
    return [*edges, edges[0], (1, 1), (2, None)]


@pytest.mark.usefixtures("as_if_large")
def test_label_propagation_matches_hop_limited_search(spark):
    edges = generate_skewed_graph(1)
    edges_df = graph(spark, edges)
    assert to_multiset(labels.propagate_labels(edges_df, 6)) == to_multiset(
        brute_force.labels(edges, 6).items()
    )
    assert to_multiset(labels.propagate_labels(edges_df, 0)) == to_multiset(
        brute_force.labels(edges, 0).items()
    )
    first_round_df = labels.propagate_step(labels.seed_labels(edges_df), edges_df)
    assert to_multiset(first_round_df) == to_multiset(
        brute_force.labels(edges, 1).items()
    )
    with pytest.raises(ValueError, match="negative"):
        labels.propagate_labels(edges_df, -1)


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_of_long_path_need_few_contraction_levels(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    edges = [*pairwise(range(10, 5000)), *generate_skewed_graph(2)]
    depths, original_compose = [], components.compose
    monkeypatch.setattr(
        components,
        "compose",
        lambda maps: depths.append(len(maps)) or original_compose(maps),
    )
    result = components.connected_components(graph(spark, edges))
    assert to_multiset(result) == to_multiset(brute_force.components(edges).items())
    assert 1 < depths[0] < 20


@pytest.fixture
def rounds(monkeypatch):
    """Record the number of vertices updated in each LabelSearch round."""
    counts, original_advance = [], LabelSearch.advance
    monkeypatch.setattr(
        LabelSearch,
        "advance",
        lambda search: counts.append(original_advance(search)) or counts[-1],
    )
    return counts


@pytest.mark.usefixtures("as_if_large")
def test_nearly_converged_search_shuffles_only_the_frontier(spark):
    edges_df = graph(
        spark,
        [*((0, leaf) for leaf in range(100, 2100)), *pairwise([0, *range(5000, 5009)])],
    )
    with LabelSearch(to_unit_links(edges_df), labels.seed_labels(edges_df)) as search:
        for _ in range(6):
            search.advance()
        with track_rows_shuffled(spark) as shuffle_counts:
            assert search.advance() == 3
        assert 0 < sum(shuffle_counts) < 30
        assert search.result().filter("label = 0").count() == 1 + 2000 + 7


@pytest.mark.usefixtures("as_if_large")
def test_converged_labels_match_unbounded_search(spark):
    edges = [
        *generate_skewed_graph(5, 60, 70),
        *pairwise(range(100, 108)),
        (107, 5),
        *pairwise([200, 201, 202, 200]),
    ]
    adjacency = brute_force.neighbours(edges)
    expected = brute_force.labels(edges, float("inf")).items()
    expected = [
        (vertex, label, brute_force.bfs_distances(adjacency, label)[vertex])
        for vertex, label in expected
    ]
    assert to_multiset(
        labels.propagate_until_converged(graph(spark, edges))
    ) == to_multiset(expected)


def test_hop_distances_converge_quickly_on_long_path(spark, rounds):
    edges = [
        *((leaf, 0) for leaf in range(1, 40)),
        (7, 100),
        (100, 3),
        *pairwise(range(100, 400)),
    ]
    expected = [
        (0, 0, 0, None),
        *((leaf, 0, 1, 0) for leaf in range(1, 40)),
        (100, 0, 2, 3),
    ]
    expected += [(100 + step, 0, 2 + step, 99 + step) for step in range(1, 300)]
    assert to_multiset(paths.hop_distances(graph(spark, edges))) == to_multiset(
        expected
    )
    assert len(rounds) < 15


def test_hop_distances_break_ties_by_smallest_parent_id(spark):
    result = paths.hop_distances(graph(spark, pairwise([*range(8), 0])))
    parents = [None, 0, 1, 2, 3, 6, 7, 0]
    assert to_multiset(result) == to_multiset(
        (n, 0, min(n, 8 - n), parent) for n, parent in enumerate(parents)
    )


def test_round_progress_retains_one_batch_of_checkpoints_at_a_time(spark, monkeypatch):
    root_dir = Path(spark.conf.get("spark.checkpoint.dir"), "tallygrid")
    retained_counts = []
    original_tally = labels._tally
    monkeypatch.setattr(
        labels,
        "_tally",
        lambda *args: retained_counts.append(len([*root_dir.glob("round-*")]))
        or original_tally(*args),
    )
    result = labels.round_progress(graph(spark, pairwise(range(12))))
    expected = [(n, 12 - n, 12 - n, n + 1) for n in range(1, 12)]
    assert to_multiset(result) == to_multiset(
        [*expected, (12, 0, 1, 12)]
    ) and retained_counts == [5, 5, 5]


def test_strongly_connected_components_of_cycles_paths_and_random_graph(spark):
    cycle = [*pairwise(range(100, 400)), (399, 100)]
    path = list(pairwise(range(500, 800)))
    bridged_cycles = [
        *pairwise([10, 11, 12, 10, 500]),
        *pairwise([799, 20, 21, 22, 23, 20]),
    ]
    edges = [
        *cycle,
        *path,
        *bridged_cycles,
        (21, 30),
        (30, 21),
        *generate_skewed_graph(3, 40, 60),
    ]
    result = strong_components(graph(spark, edges))
    assert to_multiset(result) == to_multiset(
        brute_force.strong_components(edges).items()
    )


@pytest.mark.usefixtures("as_if_large")
def test_triangle_counts_on_skewed_graph(spark):
    edges = generate_skewed_graph(4, 100, 300)
    adjacency = brute_force.neighbours(edges, directed=False)
    expected = [
        (v, len(nbrs), sum(len(nbrs & adjacency[w]) for w in nbrs) // 2)
        for v, nbrs in adjacency.items()
    ]
    assert to_multiset(
        structure.count_triangles(graph(spark, edges)).drop("clustering")
    ) == to_multiset(expected)


@pytest.mark.usefixtures("as_if_large")
def test_hub_adjacency_list_is_chunked_into_full_lines_across_tasks(spark):
    lines_df = adjacency_lines(
        graph(spark, [(50, leaf) for leaf in range(101)]), per_line=30
    )
    leaves = [leaf for leaf in range(101) if leaf != 50]
    expected = [
        (50, n, ",".join(map(str, [50, *leaves[30 * n :][:30]]))) for n in range(4)
    ]
    assert to_multiset(lines_df.filter("id = 50")) == to_multiset(expected)


def test_two_bridged_cliques_are_two_communities(spark):
    cliques = [
        (a + base, b + base) for base in (0, 10) for a in range(4) for b in range(a)
    ]
    result = communities(graph(spark, [*cliques, (3, 13), (99, 99)]))
    assert dict(result.collect()) == {
        n + base: base for base in (0, 10) for n in range(4)
    } | {99: 99}
