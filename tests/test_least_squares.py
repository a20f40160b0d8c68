"""Test the damped least squares solver against NumPy."""

import numpy as np
import pytest

from tallygrid.errors import ConvergenceError
from tallygrid.jobs.matrix_jobs import export_least_squares
from tallygrid.operators.matrix.least_squares import solve_damped
from tallygrid.plans.matrices import matrix_least_squares
from tallygrid.plans.matrices_sql import matrix_cells_sql
from tests.comparison import run_sql
from tests.helpers import to_multiset, create_df, read_output_text, to_tuples

CELLS_SCHEMA = "i bigint, j bigint, v double"


def assert_solves(elements, residual, cells, vector, damping, tolerance):
    rows = sorted({cell[0] for cell in [*cells, *vector]})
    columns = sorted({j for _, j, _ in cells})
    matrix = np.zeros((len(rows), len(columns)))
    b = np.zeros(len(rows))
    for i, j, v in cells:
        matrix[rows.index(i), columns.index(j)] = v
    b[[rows.index(i) for i, _, _ in vector]] = [v for _, _, v in vector]
    indices, x = map(np.array, zip(*sorted(elements)))
    error_bound = tolerance * np.linalg.norm(matrix.T @ b)
    assert (
        indices.tolist() == columns
        and np.linalg.norm(matrix.T @ (b - matrix @ x) - damping * x) <= error_bound
    )
    assert residual == pytest.approx(np.linalg.norm(matrix @ x - b), rel=1e-12)
    exact = np.linalg.solve(
        matrix.T @ matrix + damping * np.eye(len(columns)), matrix.T @ b
    )
    assert np.linalg.norm(x - exact) <= error_bound / damping


def test_query_meets_error_bound_on_sample_data(spark, odd_tables):
    cells = to_tuples(run_sql(odd_tables, f"FROM {matrix_cells_sql('M')}"))
    vector = to_tuples(run_sql(odd_tables, f"FROM {matrix_cells_sql('V')} WHERE j = 0"))
    result = matrix_least_squares(spark, odd_tables).collect()
    (residual,) = {row.residual for row in result}
    assert_solves([row[:2] for row in result], residual, cells, vector, 10_000, 1e-5)


@pytest.mark.usefixtures("without_broadcasts")
def test_solves_skewed_matrix_with_dense_column_and_row(spark):
    rng = np.random.default_rng(0)
    coords = (
        {(i, 0) for i in range(200)}
        | {(0, j) for j in range(200)}
        | {(i, i) for i in range(200)}
    )
    cells = [(i, j, rng.normal()) for i, j in coords]
    vector = [(i, 0, rng.normal()) for i in range(0, 220, 2)]
    solution = solve_damped(
        create_df(spark, CELLS_SCHEMA, cells),
        create_df(spark, CELLS_SCHEMA, vector),
        damping=200.0,
    )
    assert_solves(
        solution.elements.collect(), solution.residual, cells, vector, 200.0, 1e-5
    )


def test_warm_start_reduces_iterations_and_meets_error_bound(spark):
    rng = np.random.default_rng(1)
    cells = [(i, j, rng.normal()) for i in range(40) for j in (i, i + 1, i + 7)] + [
        (50, 50, 1.0)
    ]
    vector = [(i, 0, rng.normal()) for i in range(40)]
    cold_solution = solve_damped(
        create_df(spark, CELLS_SCHEMA, cells),
        create_df(spark, CELLS_SCHEMA, vector),
        damping=5.0,
    )
    invalid_df = create_df(
        spark, "j bigint, x double", [(3, 1e9), (4, np.nan), (None, 1.0), (999, 1.0)]
    )
    cells[0] = (0, 0, cells[0][2] + 0.01)
    initial_guess = cold_solution.elements.filter("j <> 50").union(invalid_df)
    warm_solution = solve_damped(
        create_df(spark, CELLS_SCHEMA, cells),
        create_df(spark, CELLS_SCHEMA, vector),
        damping=5.0,
        start=initial_guess,
    )
    assert_solves(
        warm_solution.elements.collect(),
        warm_solution.residual,
        cells,
        vector,
        5.0,
        1e-5,
    )
    assert 0 < warm_solution.n_steps <= cold_solution.n_steps / 2


def test_orthogonal_vector_exports_zero_solution_in_coordinate_format(spark, tmp_path):
    matrix_df = create_df(spark, CELLS_SCHEMA, [(0, 4, 2.0), (1, 9, 0.0)])
    vector_df = create_df(spark, CELLS_SCHEMA, [(1, 0, 3.0), (5, 0, 4.0), (0, 1, 7.0)])
    solution = export_least_squares(
        matrix_df, vector_df, str(tmp_path / "x"), damping=0
    )
    assert (to_multiset(solution.elements), solution.residual, solution.n_steps) == (
        to_multiset([(4, 0.0), (9, 0.0)]),
        5.0,
        0,
    )
    assert sorted(read_output_text(tmp_path / "x").split()) == ["4,0,0.0", "9,0,0.0"]


@pytest.mark.parametrize("scale", [1.0, 1e200], ids=["too few steps", "overflow"])
def test_raises_convergence_error_when_bound_is_not_met(spark, scale):
    cells = [(i, 1000 * j, scale / (1 + i + j)) for i in range(6) for j in range(6)]
    with pytest.raises(ConvergenceError):
        solve_damped(
            create_df(spark, CELLS_SCHEMA, cells),
            create_df(spark, CELLS_SCHEMA, [(0, 0, scale)]),
            damping=1e-9,
            max_steps=1,
        )
