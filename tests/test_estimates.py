"""Test approximate, sampling and ML queries against exact results and held-out rows."""

from functools import partial

import numpy as np
import pytest

from tallygrid.operators.matrix.svd import leading_singular_vectors
from tallygrid.plans import graphs, matrices, trips
from tallygrid.plans.matrices_sql import matrix_cells_sql
from tests import brute_force
from tests.comparison import run_sql
from tests.helpers import to_multiset

BUCKET = "floor(trip_distance + 0.5)::INT"
HAS_PICKUP = "pickup_longitude <> 0 AND pickup_latitude <> 0"


@pytest.fixture(scope="module")
def tables(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def edges(tables):
    rows = run_sql(tables, "SELECT src, dst FROM graph_edges WHERE src IS NOT NULL")
    return list(zip(*rows.to_pydict().values()))


def test_quantile_rank_error_is_within_half_a_percentile(spark, tables):
    sql = "SELECT vendor_id, list(total_amount) FROM trips WHERE isfinite(total_amount) GROUP BY 1"
    amounts_by_vendor = dict(zip(*run_sql(tables, sql).to_pydict().values()))
    rows = trips.approx_trip_amount_quantiles(spark, tables).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (v, p) for v in amounts_by_vendor for p in (50, 90, 99)
    )
    for row in rows:
        amounts = np.array(amounts_by_vendor[row.vendor_id])
        assert row.n_trips == len(amounts) and row.amount in amounts
        assert 100 * np.mean(amounts < row.amount) <= row.percentile + 0.5
        assert 100 * np.mean(amounts <= row.amount) >= row.percentile - 0.5


def test_distinct_route_counts_are_within_five_percent(spark, tables):
    sql = f"""
        SELECT pickup_at::DATE, list([floor(100 * degrees) FOR degrees IN
            [pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude]]::VARCHAR)
        FROM trips
        WHERE pickup_at IS NOT NULL AND {HAS_PICKUP} AND dropoff_longitude * dropoff_latitude <> 0
        GROUP BY 1"""
    routes_by_day = dict(zip(*run_sql(tables, sql).to_pydict().values()))
    rows = trips.approx_trip_distinct_routes(spark, tables).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (day, len(r)) for day, r in routes_by_day.items()
    )
    for row in rows:
        week_routes = set().union(
            *(r for day, r in routes_by_day.items() if 0 <= (row[0] - day).days < 7)
        )
        assert row.day_routes == pytest.approx(
            len(set(routes_by_day[row[0]])), rel=0.05, abs=2
        )
        assert row.week_routes == pytest.approx(len(week_routes), rel=0.05, abs=2)


def test_stratified_sample_preserves_distribution_per_bucket(spark, tables):
    sql = f"""
        SELECT {BUCKET} AS bucket, trip_id, total_amount FROM trips
        WHERE trip_distance >= -0.5 AND trip_distance < 199.5 AND isfinite(total_amount)"""
    population = run_sql(tables, sql).to_pandas()
    sample = trips.trip_stratified_sample(spark, tables).toArrow().to_pandas()
    assert to_multiset(sample[population.columns].to_numpy()) <= to_multiset(
        population.to_numpy()
    )
    for bucket, rows in population.groupby("bucket"):
        sampled = sample[sample.bucket == bucket]
        assert len(sampled) == min(100, len(rows))
        np.testing.assert_allclose(sampled.weight, len(rows) / len(sampled))
        for column in ("trip_id", "total_amount"):
            cdfs = [
                np.sort(df[column]).searchsorted(rows[column], "right") / len(df)
                for df in (rows, sampled)
            ]
            assert np.abs(cdfs[0] - cdfs[1]).max() <= 0.25


@pytest.mark.parametrize(
    ("query", "target", "ceiling", "share"),
    [
        (trips.trip_amount_model, "total_amount", 1e308, 0.85),
        (trips.trip_duration_model, "epoch(dropoff_at - pickup_at) / 60", 360, 0.75),
    ],
    ids=["amount", "duration"],
)
def test_model_outperforms_distance_bucket_mean_baseline(
    spark, tables, query, target, ceiling, share
):
    sql = f"""
        SELECT trip_id, {BUCKET} AS bucket, {target} AS y, pickup_at < '{trips.TRAINING_END}' AS trains
        FROM trips
        WHERE pickup_at IS NOT NULL AND trip_distance > 0 AND trip_distance < 199.5
            AND isfinite(y) AND y > 0 AND y <= {ceiling}"""
    valid_df = run_sql(tables, sql).to_pandas()
    train_df = valid_df[valid_df.trains]
    test_df = valid_df[~valid_df.trains]
    baseline = test_df.bucket.map(train_df.groupby("bucket").y.mean()).fillna(
        train_df.y.mean()
    )
    ids, actual, predicted = query(spark, tables).toArrow().to_pandas().to_numpy().T
    assert sorted(ids) == sorted(test_df.trip_id) and np.isfinite(predicted).all()
    np.testing.assert_allclose(np.sort(actual), np.sort(test_df.y))
    assert np.median(np.abs(predicted - actual)) <= share * np.median(
        np.abs(baseline - test_df.y)
    )


def test_pickup_clusters_are_compact_and_report_correct_sse(spark, tables):
    sql = f"SELECT pickup_longitude, pickup_latitude FROM trips WHERE {HAS_PICKUP}"
    points = run_sql(tables, sql).to_pandas().to_numpy()
    clusters = trips.trip_pickup_clusters(spark, tables).toArrow().to_pandas()
    clusters = clusters.sort_values(["longitude", "latitude"])
    sq_distances = (
        (points[:, None] - clusters[["longitude", "latitude"]].to_numpy()) ** 2
    ).sum(axis=2)
    assert clusters.cluster_id.tolist() == list(range(10))
    assert (
        clusters.n_pickups.tolist() == np.bincount(sq_distances.argmin(axis=1)).tolist()
    )
    np.testing.assert_allclose(
        clusters.sse, np.bincount(sq_distances.argmin(axis=1), sq_distances.min(axis=1))
    )
    assert clusters.sse.sum() <= 0.07 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize(
    ("tolerance", "error"), [(0.005, 1e-4), (1e-4, 1e-7)], ids=["default", "tight"]
)
def test_singular_vectors_match_dense_svd(spark, tables, monkeypatch, tolerance, error):
    monkeypatch.setattr(
        matrices,
        "leading_singular_vectors",
        partial(leading_singular_vectors, tolerance=tolerance),
    )
    cells = run_sql(tables, f"SELECT * FROM {matrix_cells_sql('T')}").to_pandas()
    dense = cells.pivot(index="i", columns="j", values="v").fillna(0).to_numpy()
    exact = np.linalg.svd(dense, compute_uv=False)[:3]
    result = matrices.approx_matrix_svd(spark, tables).toArrow().to_pandas()
    vectors = result.pivot(index="j", columns="component", values="loading").to_numpy()
    np.testing.assert_allclose(
        result.singular_value, exact[result.component - 1], error
    )
    np.testing.assert_allclose(np.linalg.norm(dense @ vectors, axis=0), exact, error)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(3), atol=1e-9)


def test_matrix_completion_halves_column_mean_baseline_error(spark, tables):
    cells = run_sql(tables, f"SELECT * FROM {matrix_cells_sql('T')}").to_pandas()
    is_held_out = (cells.i + cells.j) % 10 == 0
    train_df = cells[~is_held_out]
    test_df = cells[is_held_out]
    baseline = test_df.j.map(train_df.groupby("j").v.mean()).fillna(train_df.v.mean())
    result = matrices.matrix_completion(spark, tables).toArrow().to_pandas()
    assert to_multiset(result[["i", "j", "v"]].to_numpy()) == to_multiset(
        test_df.to_numpy()
    )
    assert np.linalg.norm(result.predicted - result.v) <= 0.5 * np.linalg.norm(
        baseline - test_df.v
    )


def test_approx_reach_is_close_to_bfs_count(spark, tables, edges):
    adjacency = brute_force.neighbours(edges)
    estimates = dict(graphs.approx_graph_reach(spark, tables).collect())
    assert estimates.keys() == adjacency.keys()
    exact = np.array(
        [len(brute_force.bfs_distances(adjacency, vertex, 5)) for vertex in estimates]
    )
    error = np.abs(np.array(list(estimates.values())) - exact)
    assert np.mean(error <= np.maximum(0.15 * exact, 2)) >= 0.95
    assert np.all(error <= np.maximum(0.5 * exact, 5))


def test_communities_are_connected_with_high_modularity(spark, tables, edges):
    membership = dict(graphs.graph_communities(spark, tables).collect())
    internal_edges = [
        (src, dst)
        for src, dst in edges
        if dst is not None and membership[src] == membership[dst]
    ]
    assert membership.keys() == brute_force.neighbours(edges).keys()
    assert membership == brute_force.components(
        [*internal_edges, *((vertex, None) for vertex in membership)]
    )
    assert brute_force.modularity(edges, membership) >= 0.6


def test_strongly_connected_components_match_brute_force(spark, odd_tables):
    rows = run_sql(odd_tables, "SELECT src, dst FROM graph_edges WHERE src IS NOT NULL")
    membership = brute_force.strong_components(zip(*rows.to_pydict().values()))
    sizes = to_multiset((component,) for component in membership.values())
    expected = [
        (vertex, component, sizes[component,])
        for vertex, component in membership.items()
    ]
    assert to_multiset(
        graphs.graph_strong_components(spark, odd_tables)
    ) == to_multiset(expected)
