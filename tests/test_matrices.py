"""Test matrix operators against NumPy."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygrid.errors import BlockShapeError, ConvergenceError
from tallygrid.operators.matrix import algebra, blocks, gram, qr, svd
from tallygrid.operators.matrix.blocks import BlockShape, to_blocks
from tallygrid.operators.matrix.completion import fit_factors
from tallygrid.storage.scratch import ScratchSpace, materialize
from tests.helpers import to_multiset, create_df, track_rows_shuffled

SIZE = 24
CELLS_SCHEMA = "i bigint, j bigint, v double"

indices = st.integers(0, SIZE - 1)
sparse_matrices = st.dictionaries(
    st.tuples(indices, indices), st.integers(-9, 9), min_size=20
)
block_shapes = st.builds(BlockShape, st.integers(1, 13), st.integers(1, 13))


def create_cells_df(spark, matrix):
    items = matrix.items() if isinstance(matrix, dict) else np.ndenumerate(matrix)
    return create_df(
        spark,
        CELLS_SCHEMA,
        [(i, j, float(v)) for (i, j), v in items if not np.isnan(v)],
    )


def tiles(shape, *matrices):
    """Sum the matrices into a dense array and return its occupied blocks, keyed by block index."""
    rows, cols = shape.n_rows, shape.n_cols
    dense = np.zeros((2 * SIZE, 2 * SIZE))
    occupied = set()
    for matrix in matrices:
        for (i, j), value in matrix.items():
            dense[i, j] += value
            occupied.add((i // rows, j // cols))
    return {
        (bi, bj): dense[bi * rows :, bj * cols :][:rows, :cols].ravel().tolist()
        for bi, bj in occupied
    }


def collect_blocks(matrix):
    return {(row.bi, row.bj): row.data for row in matrix.blocks.collect()}


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(sparse_matrices, sparse_matrices, block_shapes, block_shapes)
def test_block_operations_match_dense_reference(spark, left, right, shape, other_shape):
    a, b = (
        to_blocks(create_cells_df(spark, matrix), shape) for matrix in (left, right)
    )
    nonzero = {position: value for position, value in left.items() if value}
    assert collect_blocks(blocks.add(a, b)) == tiles(shape, left, right)
    assert collect_blocks(blocks.add_many([a, b, a])) == tiles(shape, left, right, left)
    transposed = {(j, i): value for (i, j), value in nonzero.items()}
    assert collect_blocks(blocks.transpose(blocks.reblock(a, other_shape))) == tiles(
        other_shape, transposed
    )


@pytest.mark.usefixtures("as_if_large")
def test_cells_are_deduplicated_before_block_shuffle(spark):
    matrix = dict.fromkeys(np.ndindex(SIZE, SIZE), 1.0)
    shape = BlockShape(2, 2)
    entries = [(i, j, v) for (i, j), v in matrix.items()] + [(-1, 0, 1.0), (0, 0, None)]
    entries += [(3, 3, float(n) - 5) for n in range(3000)]
    with track_rows_shuffled(spark) as eager_shuffle_counts:
        tiled = blocks.tile(create_df(spark, CELLS_SCHEMA, entries), shape)
    with track_rows_shuffled(spark) as shuffle_counts:
        assert collect_blocks(tiled) == tiles(shape, matrix | {(3, 3): -5})
    assert not eager_shuffle_counts and max(shuffle_counts) < 2 * len(matrix)


def test_add_rejects_mismatched_block_shapes(spark):
    cells_df = create_cells_df(spark, {(0, 0): 1})
    wide = to_blocks(cells_df, BlockShape(2, 3))
    tall = to_blocks(cells_df, BlockShape(3, 2))
    with pytest.raises(BlockShapeError):
        blocks.add(wide, tall)
    with pytest.raises(BlockShapeError):
        blocks.add_many([wide, wide, tall])


@pytest.mark.parametrize("sizes", [(0, 1), (1, -1), (2**16, 2**16)])
def test_invalid_block_shapes_are_rejected(sizes):
    with pytest.raises(BlockShapeError):
        BlockShape(*sizes)


@pytest.mark.usefixtures("as_if_large")
def test_multiply_with_dense_column_and_row(spark):
    left = np.diag(np.arange(1.0, 61))
    right = np.diag(np.arange(2.0, 62))
    left[:, 0], right[1, :] = 3, 5
    product = algebra.multiply(
        *(create_cells_df(spark, np.where(m, m, np.nan)) for m in (left, right))
    )
    assert to_multiset(product) == to_multiset(
        (i, j, v) for (i, j), v in np.ndenumerate(left @ right) if v
    )


@pytest.mark.usefixtures("as_if_large")
def test_column_similarities_count_explicit_zeros(spark):
    cells_df = create_cells_df(
        spark, {(0, 0): 3, (0, 7): 0, (2**50, 0): 4, (2**50, 9): 2, (1, 8): -1}
    )
    assert to_multiset(gram.column_similarities(cells_df)) == to_multiset(
        [
            *((0, 0, 2, 25.0, 1.0), (0, 7, 1, 0.0, None), (0, 9, 1, 8.0, 0.8)),
            *((7, 7, 1, 0.0, None), (8, 8, 1, 1.0, 1.0), (9, 9, 1, 4.0, 1.0)),
        ]
    )


@pytest.mark.usefixtures("as_if_large")
def test_column_products_of_wide_matrix_with_skewed_row(spark):
    rng = np.random.default_rng(1)
    is_stored = rng.random((20, 600)) < np.array([0.5, *[0.02] * 19])[:, None]
    dense = rng.integers(-9, 9, is_stored.shape) * is_stored
    result = gram.column_products(
        create_cells_df(spark, np.where(is_stored, dense, np.nan))
    )
    overlaps = np.triu(is_stored.T @ is_stored.astype(int))
    dot_products = dense.T @ dense
    assert to_multiset(result) == to_multiset(
        (*pair, overlaps[pair], dot_products[pair])
        for pair in zip(*np.nonzero(overlaps))
    )


def test_power_iteration_handles_nilpotent_matrix(spark):
    result = algebra.power_iteration(create_cells_df(spark, {(0, 1): 2}), steps=3)
    assert to_multiset(result) == to_multiset([(0, 0.0, 0.0), (1, 0.0, 0.0)])


def generate_low_rank_matrix(n_rows, n_columns, scales, noise):
    rng = np.random.default_rng(2)
    dense = (rng.normal(size=(n_rows, len(scales))) * scales) @ rng.normal(
        size=(len(scales), n_columns)
    )
    return dense + noise * rng.normal(size=dense.shape)


def assert_leading_vectors(spark, dense, exact):
    result = (
        svd.leading_singular_vectors(
            materialize(create_cells_df(spark, dense), "cells")
        )
        .toArrow()
        .to_pandas()
    )
    vectors = result.pivot(index="j", columns="component", values="loading").to_numpy()
    np.testing.assert_allclose(
        result.singular_value, exact[result.component - 1], 0.01, 1e-4
    )
    np.testing.assert_allclose(np.hypot.reduce(dense @ vectors), exact[:3], 0.01, 1e-4)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(3), atol=0.001)


@pytest.mark.parametrize(
    ("scales", "noise"), [((9, 5, 3, 1, 1), 1), ((4, 2), 0)], ids=["noisy", "rank two"]
)
def test_singular_vectors_of_a_wide_matrix(spark, scales, noise):
    dense = generate_low_rank_matrix(30, 40, scales, noise)
    assert_leading_vectors(spark, dense, np.linalg.svd(dense, compute_uv=False))


@pytest.mark.parametrize(
    ("n_columns", "cell"),
    [(24, 1e8), (24, 1e11), (24, 1e200), (2000, 1e8), (2000, 1e11)],
)
def test_smaller_singular_values_stay_accurate_with_extreme_outlier(
    spark, n_columns, cell
):
    dense = generate_low_rank_matrix(30, n_columns, (9, 5, 3, 1, 1), 1)
    dense[17, 11] = cell
    # The outlier dominates its row and column, so the other singular values match those of the remaining submatrix.
    remaining_values = np.linalg.svd(
        np.delete(np.delete(dense, 17, axis=0), 11, axis=1), compute_uv=False
    )
    assert_leading_vectors(spark, dense, np.array([cell, *remaining_values]))


@pytest.mark.usefixtures("as_if_large")
def test_qr_merges_r_factors_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(qr, "FAN_IN", 3)
    dense = generate_low_rank_matrix(30, 5, (1e6, 1, 1), 0)
    with ScratchSpace(spark, "qr") as scratch:
        rows_df = create_df(
            spark, "id bigint, x array<double>", enumerate(dense.tolist())
        ).repartition(8)
        basis_df, r_factor = qr.orthonormalise(rows_df, 5, scratch)
        q_factor = np.array([row.x for row in sorted(basis_df.collect())])
    np.testing.assert_allclose(q_factor.T @ q_factor, np.eye(5), atol=1e-12)
    np.testing.assert_allclose(q_factor @ r_factor, dense, atol=1e-7)


def test_solvers_raise_convergence_error_at_iteration_limit(spark):
    cells_df = create_cells_df(spark, generate_low_rank_matrix(30, 40, (), 1))
    with pytest.raises(ConvergenceError):
        svd.leading_singular_vectors(cells_df, max_steps=1)
    with pytest.raises(ConvergenceError):
        fit_factors(cells_df, max_sweeps=1)


def test_single_column_matrix_has_one_singular_vector(spark):
    (row,) = svd.leading_singular_vectors(
        create_cells_df(spark, {(0, 9): 3, (5, 9): 4})
    ).collect()
    assert (row.component, row.j, row.singular_value, abs(row.loading)) == (
        1,
        9,
        5.0,
        1.0,
    )


def test_completion_predicts_unseen_rows_and_columns_from_offsets(spark):
    factors = fit_factors(
        create_cells_df(spark, {(0, 0): 2, (1, 0): 2, (2, 0): 2, (0, 1): 10})
    )
    test_df = create_df(spark, "i bigint, j bigint", [(1, 1), (9, 0), (0, 9)])
    predictions = {
        (row.i, row.j): row.predicted for row in factors.predict(test_df).collect()
    }
    assert predictions == pytest.approx({(1, 1): 10, (9, 0): 2, (0, 9): 4})
