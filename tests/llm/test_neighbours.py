"""Test nearest-neighbour search against a brute-force search."""

from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallygrid.llm import neighbours, queries
from tallygrid.llm.neighbours import nearest_neighbours
from tallygrid.llm.projected_index import (
    KdTree,
    ProjectedIndex,
    KdTreePartitioner,
    chi_square_quantile,
)
from tests.helpers import to_multiset, track_bytes_shuffled, create_df
from tests.llm.corpus import with_clashing_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


@pytest.mark.parametrize(
    ("probability", "degrees", "tabled"), [(0.95, 2, 5.991), (0.99, 8, 20.090)]
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, tabled):
    assert chi_square_quantile(probability, degrees) == pytest.approx(tabled, abs=1e-3)


def test_kd_tree_yields_each_point_once_in_distance_order():
    points = np.random.default_rng(0).integers(0, 9, (3000, 4)).astype(float)
    indices, distances = map(
        np.concatenate, zip(*KdTree(points).nearest_first(points[0] + 0.25))
    )
    assert sorted(indices) == list(range(3000)) and np.all(np.diff(distances) >= 0)
    np.testing.assert_allclose(
        distances, ((points[indices] - points[0] - 0.25) ** 2).sum(axis=1)
    )


def test_search_terminates_early_on_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(100, 64)), 50, axis=0) + 0.1 * rng.normal(
        size=(5000, 64)
    )
    index = ProjectedIndex(np.arange(5000), vectors, n_projections=8, seed=0)
    ids, _, n_verified = index.search(
        vectors[0], 10, chi_square_quantile(0.9999, 8), excluded_id=0
    )
    assert (
        ids.tolist()
        == np.linalg.norm(vectors - vectors[0], axis=1).argsort()[1:11].tolist()
    )
    assert n_verified < 500


def test_query_has_exact_scores_and_high_recall_across_many_shards(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(neighbours, "COMPONENTS_PER_SHARD", 64 * 700)
    monkeypatch.setattr(neighbours, "COMPONENTS_PER_QUERY_BLOCK", 64 * 8)
    embeddings = pq.read_table(data_dir / "sf0.1/embeddings.parquet").to_pydict()
    vectors = dict(zip(embeddings["vec_id"], np.array(embeddings["embedding"])))
    actual = sorted(
        queries.approximate_neighbours(spark, str(data_dir / "sf0.1")).collect()
    )
    n_true_positives = 0
    for query_id in (vec_id for vec_id in vectors if vec_id % 100 == 0):
        distances = {
            other_id: np.linalg.norm(vector - vectors[query_id])
            for other_id, vector in vectors.items()
            if other_id != query_id
        }
        query_results = [row for row in actual if row.query_id == query_id]
        assert [row.rank for row in query_results] == list(range(1, 11))
        assert [row.score for row in query_results] == pytest.approx(
            sorted(distances[row.vec_id] for row in query_results), rel=1e-14
        )
        n_true_positives += len(
            {row.vec_id for row in query_results}
            & set(sorted(distances, key=distances.get)[:10])
        )
    assert n_true_positives >= 0.95 * len(actual)


def test_partitioner_routes_query_to_every_cell_with_a_point_within_radius():
    points = np.random.default_rng(2).normal(size=(4000, 3))
    partitioner = KdTreePartitioner(points[:500], depth=5)
    cells = partitioner.locate(points)
    partitioner.enclose(cells, points, points)
    query_indices, candidate_cells = partitioner.within(points[:50], np.full(50, 0.09))
    assert np.bincount(cells).max() < 2 * 4000 / 32 and len(query_indices) < 50 * 32 / 4
    for i in range(50):
        assert set(cells[np.linalg.norm(points - points[i], axis=1) <= 0.3]) <= set(
            candidate_cells[query_indices == i]
        )


def test_shuffle_scales_roughly_linearly_with_clustered_vectors_and_queries(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "COMPONENTS_PER_SHARD", 32 * 250)
    monkeypatch.setattr(neighbours, "COMPONENTS_PER_QUERY_BLOCK", 32 * 50)
    rng, totals = np.random.default_rng(3), []
    for n_rows in (4000, 8000):
        centres = np.repeat(rng.normal(size=(n_rows // 40, 32)), 40, axis=0)
        vectors = (centres + 0.05 * rng.normal(size=(n_rows, 32))).astype(np.float32)
        vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
        with track_bytes_shuffled(spark) as shuffle_bytes:
            result_df = nearest_neighbours(
                vectors_df.filter("vec_id % 10 = 0"), vectors_df
            ).select("query_id", "vec_id")
        nearest = {
            query_id: np.linalg.norm(vectors - vectors[query_id], axis=1).argsort()
            for query_id in range(0, n_rows, 10)
        }
        assert (
            sum(
                vec_id in nearest[query_id][1:11]
                for query_id, vec_id in result_df.collect()
            )
            >= 0.95 * n_rows
        )
        totals.append(sum(shuffle_bytes))
    # Sending every query block to every shard would quadruple the shuffle size.
    assert totals[1] <= 2.5 * totals[0]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [-inf, 1.0]]
    valid_vector_rows = [
        (1, [1.0, 0.0]),
        (2, [4.0, 4.0]),
        (2, [4.0, 4.0]),
        (None, [1.0, 0.0]),
        (3, [1.0, 0.0, 0.0]),
    ]
    vectors_df = with_clashing_columns(
        create_df(
            spark, VECTORS_SCHEMA, [*valid_vector_rows, *enumerate(invalid_vectors, 10)]
        )
    )
    assert to_multiset(nearest_neighbours(vectors_df, vectors_df)) == to_multiset(
        [(1, 1, 2, 5.0), (2, 1, 1, 5.0)]
    )


def test_ties_among_many_duplicate_vectors_are_broken_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "COMPONENTS_PER_SHARD", 3000)
    vectors_df = create_df(
        spark, VECTORS_SCHEMA, [(n, [0.1, 0.7, 0.3]) for n in range(3000, 0, -1)]
    )
    result_df = nearest_neighbours(vectors_df.filter("vec_id = 2"), vectors_df, k=3)
    assert to_multiset(result_df) == to_multiset(
        [(2, 1, 1, 0.0), (2, 2, 3, 0.0), (2, 3, 4, 0.0)]
    )
