"""Damped least squares for a sparse matrix of any size, using conjugate gradients on the normal equations.

Columns are scaled by their norms (Jacobi preconditioning). The recurrence follows Chronopoulos and Gear, "s-Step
Iterative Methods for Symmetric Linear Systems" (1989). It computes inner products only once per iteration, so
each iteration is a single write. Vectors stay distributed; only the inner products are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.errors import ConvergenceError
from tallygrid.operators.matrix.entries import to_cells
from tallygrid.operators.skew import PinnedTable
from tallygrid.storage.scratch import ScratchSpace, materialize


class Solution(NamedTuple):
    """Solver result: ``j, x`` for each non-empty column, the ``residual`` |Mx - b|, and the iteration count."""

    elements: DataFrame
    residual: float
    n_steps: int


def solve_damped(
    cells: DataFrame,
    vector: DataFrame,
    damping: float,
    tolerance: float = 1e-5,
    max_steps: int = 1000,
    *,
    start: DataFrame | None = None,
) -> Solution:
    """Minimise |Mx - b|^2 + damping |x|^2 for the ``i, j, v`` cells of M and the ``i, v`` elements of b.

    The solution satisfies |M'(b - Mx) - damping x| <= ``tolerance`` * |M'b|. This error is recomputed from
    the solution rather than taken from the recurrence. Raises ``ConvergenceError`` on overflow or if the
    solver does not converge within ``max_steps``. Dense rows and columns of M are split across tasks.

    The initial guess is zero, or the ``j, x`` elements of ``start``, such as a previous solution. A warm start
    saves iterations without changing the error bound. Missing and invalid elements are treated as zero.
    """
    if not (0 <= damping < math.inf and tolerance > 0):
        raise ValueError(
            "the damping must be finite and not negative, and the tolerance above zero"
        )
    spark = cells.sparkSession
    with ScratchSpace(spark, "system") as input_scratch, ScratchSpace(
        spark, "solver"
    ) as scratch:
        cells, vector = input_scratch.save(
            cells.select("i", "j", "v")
        ), input_scratch.save(vector.select("i", "v"))
        with PinnedTable(cells, "j") as by_column, PinnedTable(cells, "i") as by_row:
            solver = _Solver(by_column, by_row, vector, damping, scratch)
            weight = F.sum(F.col("v") * F.col("v")) + damping
            state = cells.groupBy("j").agg(
                F.when(weight > 0, weight).otherwise(1.0).alias("weight")
            )
            state, error, residual = solver.assess(state.withColumn("x", F.lit(0.0)))
            max_error, n_steps = tolerance * error, 0
            if start is not None and error > max_error:
                initial_x = to_cells(
                    start.selectExpr("0 AS i", "j", "x AS v")
                ).selectExpr("j", "v AS x")
                state, error, residual = solver.assess(
                    state.drop("x").join(initial_x, "j", "left").fillna(0.0, "x")
                )
            while not error <= max_error < math.inf:
                for state, error in solver.steps(state):
                    n_steps += 1
                    if n_steps > max_steps or not math.isfinite(error + max_error):
                        raise ConvergenceError(
                            f"the error is {error:.3g} after {n_steps} steps, not {max_error:.3g}"
                        )
                    if error <= max_error / 2:
                        break
                state, error, residual = solver.assess(state)
            return Solution(
                materialize(state.select("j", "x"), "solution"), residual, n_steps
            )


class _Solver:
    """Conjugate gradient solver whose state holds a ``weight``, estimate ``x`` and ``gradient`` per column ``j``."""

    def __init__(
        self,
        by_column: PinnedTable,
        by_row: PinnedTable,
        vector: DataFrame,
        damping: float,
        scratch: ScratchSpace,
    ) -> None:
        self._by_column = by_column
        self._by_row = by_row
        self._vector = vector
        self._damping, self._scratch = damping, scratch

    def assess(self, state: DataFrame) -> tuple[DataFrame, float, float]:
        """Recompute the gradient at ``x`` and return the updated state, the gradient norm and |Mx - b|."""
        terms = self._vector.union(self._terms(state, -F.col("x")))
        residuals, residual_metrics = self._scratch.save_and_measure(
            _sum_by_row(terms), square=_dot("v", "v")
        )
        gradient = (F.col("product") - self._damping * F.col("x")).alias("gradient")
        state = state.join(self._transposed(residuals), "j").select(
            "j", "weight", "x", gradient
        )
        state, gradient_metrics = self._scratch.advance(
            state, square=_dot("gradient", "gradient")
        )
        return (
            state,
            math.sqrt(gradient_metrics["square"]),
            math.sqrt(residual_metrics["square"]),
        )

    def steps(self, state: DataFrame) -> Iterator[tuple[DataFrame, float]]:
        """Yield the state after each iteration, with the gradient norm estimated by the recurrence."""
        state, metrics = self._probe(
            state.withColumns({"direction": F.lit(0.0), "effect": F.lit(0.0)})
        )
        alpha, beta = 1.0, 0.0
        while True:
            descent = metrics["descent"]
            curvature = metrics["curvature"] - beta * metrics["descent"] / alpha
            if not (descent > 0 and 0 < curvature < math.inf):
                raise ConvergenceError(
                    "the numbers are too large or too small to go on"
                )
            alpha = descent / curvature
            direction = F.col("probe") + beta * F.col("direction")
            matvec = F.col("response") + beta * F.col("effect")
            updates = {
                "x": F.col("x") + alpha * direction,
                "gradient": F.col("gradient") - alpha * matvec,
            }
            state, metrics = self._probe(
                state.withColumns({"direction": direction, "effect": matvec, **updates})
            )
            beta = metrics["descent"] / descent
            yield state, math.sqrt(metrics["square"])

    def _probe(self, state: DataFrame) -> tuple[DataFrame, dict]:
        """Save the state with the preconditioned gradient ``probe`` and ``response`` = (M'M + damping I) probe."""
        state = state.withColumn("probe", F.col("gradient") / F.col("weight"))
        products = self._transposed(_sum_by_row(self._terms(state, F.col("probe"))))
        matvec = F.col("product") + self._damping * F.col("probe")
        return self._scratch.advance(
            state.join(products, "j").withColumn("response", matvec).drop("product"),
            descent=_dot("gradient", "probe"),
            curvature=_dot("response", "probe"),
            square=_dot("gradient", "gradient"),
        )

    def _terms(self, state: DataFrame, element: Column) -> DataFrame:
        joined = self._by_column.join(state.select("j", element.alias("element")))
        return joined.select("i", (F.col("v") * F.col("element")).alias("v"))

    def _transposed(self, vector: DataFrame) -> DataFrame:
        joined = self._by_row.join(vector.toDF("i", "element"))
        return joined.groupBy("j").agg(_dot("v", "element").alias("product"))


def _sum_by_row(terms: DataFrame) -> DataFrame:
    return terms.groupBy("i").agg(F.sum("v").alias("v"))


def _dot(left_col: str, right_col: str) -> Column:
    return F.coalesce(F.sum(F.col(left_col) * F.col(right_col)), F.lit(0.0))
