"""Arithmetic on sparse matrices stored as cells. Cost scales with the number of stored values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.operators.relational import union_all
from tallygrid.operators.skew import PinnedTable, skew_join, lookup
from tallygrid.storage.scratch import ScratchSpace


def subtract(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the nonzero cells of ``left - right``."""
    terms = union_all(left, right.withColumn("v", -F.col("v")))
    return terms.groupBy("i", "j").agg(F.sum("v").alias("v")).filter(F.col("v") != 0)


def multiply(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the matrix product, with a cell wherever a row of ``left`` and a column of ``right`` share an index.

    A skew join splits dense columns of ``left`` or rows of ``right`` across tasks. Both inputs are read twice.
    """
    factors = skew_join(
        left.select("i", F.col("j").alias("k"), F.col("v").alias("left")),
        right.select(F.col("i").alias("k"), "j", F.col("v").alias("right")),
        "k",
    )
    return factors.groupBy("i", "j").agg(
        F.sum(F.col("left") * F.col("right")).alias("v")
    )


def multiply_vector(cells: DataFrame, vector: DataFrame) -> DataFrame:
    """Multiply a matrix by a vector of ``i, v`` rows, returning one ``i, v`` per non-empty matrix row."""
    elements = vector.select(F.col("i").alias("j"), F.col("v").alias("x"))
    term = F.col("v") * F.coalesce("x", F.lit(0.0))
    return lookup(cells, elements, "j", "left").groupBy("i").agg(F.sum(term).alias("v"))


def power_iteration(cells: DataFrame, steps: int = 10) -> DataFrame:
    """Estimate the dominant eigenvector by power iteration, starting from a vector of ones.

    Returns ``idx, x, growth`` for every row or column index. ``x`` has unit L2 norm, or is all zero;
    ``growth`` is the norm of the last product, an estimate of the eigenvalue's magnitude.
    """
    if steps < 1:
        raise ValueError(f"the number of steps must be at least 1, but is {steps}")
    norm = F.coalesce(F.sqrt(F.sum(F.col("x") * F.col("x"))), F.lit(0.0))
    product = cells.groupBy("i").agg(F.sum("v").alias("x"))
    with PinnedTable(cells, "j") as matrix, ScratchSpace(
        cells.sparkSession, "vector"
    ) as scratch:
        for _ in range(steps):
            checkpoint, metrics = scratch.advance(product, length=norm)
            normalized = F.col("x") / (metrics["length"] or 1.0)
            vector = checkpoint.select(F.col("i").alias("j"), normalized.alias("x"))
            product = (
                matrix.join(vector)
                .groupBy("i")
                .agg(F.sum(F.col("v") * F.col("x")).alias("x"))
            )
        scratch.keep_last()
    indices = cells.select(F.explode(F.array("i", "j")).alias("idx")).distinct()
    elements = indices.join(vector.withColumnRenamed("j", "idx"), "idx", "left")
    return elements.withColumns(
        {"x": F.coalesce("x", F.lit(0.0)), "growth": F.lit(metrics["length"])}
    )
