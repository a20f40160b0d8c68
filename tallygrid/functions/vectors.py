"""Operations on short, fixed-length vectors stored in array columns.

Expressions are unrolled per element so that they benefit from code generation and partial
aggregation. They are built as SQL strings, which takes one JVM call instead of hundreds.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def array_from_exprs(exprs: Iterable[str]) -> Column:
    """Build an array column from SQL expressions."""
    return F.expr(f"array({', '.join(exprs)})")


def hashed_vector(key: str, length: int, seed: int) -> Column:
    """Generate a deterministic pseudorandom vector for each key, with elements in [-1, 1]."""
    return array_from_exprs(
        f"xxhash64({key}, {k}, {seed}) / pow(2, 63)" for k in range(length)
    )


def dot(left: str, right: str, length: int) -> Column:
    """Compute the dot product of two vectors."""
    return F.expr(" + ".join(f"{left}[{k}] * {right}[{k}]" for k in range(length)))


def multiply_vector_matrix(vector: str, matrix: np.ndarray) -> Column:
    """Multiply a row vector by a small constant matrix."""
    return array_from_exprs(
        " + ".join(f"{vector}[{k}] * {weight!r}D" for k, weight in enumerate(column))
        for column in matrix.T.tolist()
    )


def sum_scaled(vector: str, scale: str, length: int) -> Column:
    """Sum the vectors in a group, weighting each by ``scale``."""
    return array_from_exprs(f"sum({scale} * {vector}[{k}])" for k in range(length))


def sum_outer_products(vector: str, length: int) -> Column:
    """Sum each vector's outer product with itself over a group, flattened in row-major order."""
    return array_from_exprs(
        f"sum({vector}[{min(row, column)}] * {vector}[{max(row, column)}])"
        for row in range(length)
        for column in range(length)
    )
