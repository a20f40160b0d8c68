"""Leading singular values and right singular vectors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.errors import ConvergenceError
from tallygrid.functions.vectors import (
    hashed_vector,
    sum_scaled,
    multiply_vector_matrix,
)
from tallygrid.operators.matrix.qr import orthonormalise
from tallygrid.operators.skew import PinnedTable
from tallygrid.storage.scratch import ScratchSpace, materialize

_OVERSAMPLING_VECTORS = 7

# A singular value this small relative to the largest may be rounding noise, whose residual never shrinks.
# It is given a few iterations to converge and is then treated as zero.
_NOISE_FLOOR = 1e-14
_NOISE_FLOOR_STEPS = 6


def leading_singular_vectors(
    cells: DataFrame,
    count: int = 3,
    *,
    tolerance: float = 0.005,
    max_steps: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return ``component, j, singular_value, loading`` for the ``count`` largest singular values.

    Uses subspace iteration: an oversampled basis is multiplied alternately by the matrix and its transpose,
    and orthonormalised after each product. The basis stays distributed for any matrix shape. Iteration stops
    when each component's residual is at most ``tolerance`` times its own singular value. Raises
    ``ConvergenceError`` if that takes more than ``max_steps``. The input is read more than once.
    """
    width = count + _OVERSAMPLING_VECTORS
    scale = 2.0 ** (math.frexp(cells.agg(F.max(F.abs("v"))).first()[0] or 1.0)[1] - 1)
    cells = cells.select(
        F.col("i").cast("bigint"),
        F.col("j").cast("bigint"),
        (F.col("v") / scale).alias("v"),
    )
    with (
        PinnedTable(cells, "j") as by_column,
        PinnedTable(cells, "i") as by_row,
        ScratchSpace(cells.sparkSession, "subspace") as scratch,
    ):

        def multiply(
            matrix: PinnedTable, basis: DataFrame, in_key: str, out_key: str
        ) -> tuple[DataFrame, np.ndarray]:
            terms = matrix.join(basis.withColumnRenamed("id", in_key)).groupBy(
                F.col(out_key).alias("id")
            )
            with scratch.superseding():
                return orthonormalise(
                    terms.agg(sum_scaled("x", "v", width).alias("x")), width, scratch
                )

        column_ids = cells.select(F.col("j").alias("id")).distinct()
        right, _ = orthonormalise(
            column_ids.withColumn("x", hashed_vector("id", width, seed)), width, scratch
        )
        for step in range(1, max_steps + 1):
            left, left_r = multiply(by_column, right, "j", "i")
            right, right_r = multiply(by_row, left, "i", "j")
            if _has_converged(
                left_r,
                right_r,
                count,
                tolerance,
                _NOISE_FLOOR * (step >= _NOISE_FLOOR_STEPS),
            ):
                rotation, values, _ = np.linalg.svd(right_r, full_matrices=False)
                leading = right.withColumn(
                    "x",
                    multiply_vector_matrix("x", rotation[:, :count]).cast(
                        "array<double>"
                    ),
                )
                return materialize(
                    _to_components(leading, values[:count] * scale), "singular-vectors"
                )
    raise ConvergenceError(
        f"the singular vectors have not settled after {max_steps} steps"
    )


def _has_converged(
    left_r: np.ndarray,
    right_r: np.ndarray,
    count: int,
    tolerance: float,
    noise_floor: float,
) -> bool:
    """Check convergence using the R factors of one iteration's two products.

    ``left_r`` gives estimates satisfying A v = s u. ``right_r`` gives the norm of A'u, which equals
    sqrt(s^2 + residual^2).
    """
    left_vectors, values, _ = np.linalg.svd(left_r, full_matrices=False)
    norms = np.hypot.reduce(
        right_r[:, : len(left_r)] @ left_vectors[:, :count], axis=0, initial=0
    )
    within_tolerance = norms <= values[:count] * math.hypot(1, tolerance)
    return bool(
        np.all(within_tolerance | (norms <= noise_floor * values.max(initial=0)))
    )


def _to_components(vectors: DataFrame, singular_values: np.ndarray) -> DataFrame:
    index = F.col("index")
    return vectors.select("id", F.posexplode("x").alias("index", "loading")).select(
        (index + 1).alias("component"),
        F.col("id").alias("j"),
        F.lit(singular_values.tolist())
        .cast("array<double>")[index]
        .alias("singular_value"),
        "loading",
    )
