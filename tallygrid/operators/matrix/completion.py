"""Matrix completion: predict the missing cells of a partially observed matrix by low-rank factorization."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.errors import ConvergenceError
from tallygrid.functions.vectors import (
    dot,
    hashed_vector,
    sum_outer_products,
    sum_scaled,
)
from tallygrid.operators.kernels import solve_linear_systems
from tallygrid.operators.skew import PinnedTable, lookup
from tallygrid.storage.scratch import ScratchSpace, materialize
from tallygrid.storage.tables import load_table, save_table

_ROW_SCHEMA = "i bigint, factors array<double>"
_COLUMN_SCHEMA = "j bigint, factors array<double>, offset double, n_cells bigint"


@dataclass(frozen=True)
class Factors:
    """A model that predicts a cell as its column's ``offset`` plus the dot product of row and column ``factors``."""

    rows: DataFrame
    columns: DataFrame

    def save(self, path: str) -> None:
        save_table(self.rows, f"{path}/rows")
        save_table(self.columns, f"{path}/columns")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Factors:
        row_factors = load_table(spark, f"{path}/rows", _ROW_SCHEMA)
        return cls(row_factors, load_table(spark, f"{path}/columns", _COLUMN_SCHEMA))

    def predict(self, cells: DataFrame) -> DataFrame:
        """Add a ``predicted`` column. Unseen rows fall back to the column offset, unseen columns to the mean offset."""
        mean_offset = F.try_divide(
            F.sum(F.col("offset") * F.col("n_cells")), F.sum("n_cells")
        )
        joined = lookup(
            cells, self.rows.withColumnRenamed("factors", "_row"), "i", "left"
        )
        joined = lookup(
            joined, self.columns.withColumnRenamed("factors", "_column"), "j", "left"
        )
        products = F.zip_with("_row", "_column", lambda row, column: row * column)
        dot_product = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
        offset = F.coalesce(
            "offset", self.columns.agg(mean_offset).scalar(), F.lit(0.0)
        )
        predicted = offset + F.coalesce(dot_product, F.lit(0.0))
        return joined.select(*cells.columns, predicted.alias("predicted"))


def fit_factors(
    cells: DataFrame,
    rank: int = 5,
    *,
    ridge: float = 0.5,
    tolerance: float = 0.05,
    max_sweeps: int = 1000,
    seed: int = 0,
) -> Factors:
    """Fit factors to the observed cells by alternating least squares (ALS).

    Each sweep solves for the row factors with the column factors fixed, then the reverse. Training stops
    when the relative decrease in squared error is below ``tolerance``; ``ConvergenceError`` is raised if
    that does not happen within ``max_sweeps``. Each row or column is reduced to a few pre-aggregated sums,
    so even a heavily skewed column is never collected into one task.
    """
    cells = cells.select(F.col("i").cast("bigint"), F.col("j").cast("bigint"), "v")
    col_factors = cells.groupBy("j").agg(
        F.avg("v").alias("offset"), F.count("*").alias("n_cells")
    )
    col_factors = col_factors.select(
        "j", hashed_vector("j", rank, seed).alias("factors"), "offset", "n_cells"
    )
    with PinnedTable(cells, "i") as cells_by_row, ScratchSpace(
        cells.sparkSession, "factors"
    ) as scratch:

        def fit_rows(col_factors: DataFrame) -> DataFrame:
            examples = lookup(cells_by_row.rows, col_factors, "j").select(
                "i",
                F.col("factors").alias("x"),
                (F.col("v") - F.col("offset")).alias("y"),
            )
            return _solve_least_squares(examples, "i", rank, rank, ridge).select(
                "i", "factors"
            )

        col_factors, _ = scratch.advance(col_factors)
        error = float("inf")
        for _ in range(max_sweeps):
            examples = cells_by_row.join(fit_rows(col_factors)).select(
                "j", F.array_append("factors", 1.0).alias("x"), F.col("v").alias("y")
            )
            fitted = _solve_least_squares(
                examples, "j", rank + 1, rank, ridge
            ).withColumns(
                {
                    "factors": F.slice("factors", 1, rank),
                    "offset": F.col("factors")[rank],
                }
            )
            fitted, metrics = scratch.advance(fitted, error=F.sum("error"))
            col_factors = fitted.select("j", "factors", "offset", "n_cells")
            previous_error, error = error, metrics["error"] or 0.0
            if not 0 < error < previous_error * (1 - tolerance):
                scratch.keep_last()
                return Factors(
                    materialize(fit_rows(col_factors), "row-factors"), col_factors
                )
    raise ConvergenceError(f"the factors are still improving after {max_sweeps} sweeps")


def _solve_least_squares(
    examples: DataFrame, key: str, n_features: int, n_penalized: int, ridge: float
) -> DataFrame:
    """Fit a ridge regression of ``y`` on ``x`` per key, returning the coefficients (``factors``) and ``error``.

    The first ``n_penalized`` coefficients are regularized in proportion to the mean square of their features,
    so ``ridge`` does not depend on the scale of the values.
    """
    sums = examples.groupBy(key).agg(
        F.count("*").alias("n_cells"),
        sum_outer_products("x", n_features).alias("xx"),
        sum_scaled("x", "y", n_features).alias("xy"),
        F.sum(F.col("y") * F.col("y")).alias("yy"),
    )
    diagonal = [k * (n_features + 1) for k in range(n_penalized)]
    mean_square = sum(F.col("xx")[k] for k in diagonal) / (
        F.col("n_cells") * n_penalized
    )
    penalty = F.when(mean_square > 0, ridge * mean_square).otherwise(1.0)

    def add_penalty(value: Column, index: Column) -> Column:
        return F.when(index.isin(diagonal), value + F.col("penalty")).otherwise(value)

    solve = F.arrow_udf(solve_linear_systems, "array<double>")
    return (
        sums.withColumn("penalty", penalty)
        .withColumn("factors", solve(F.transform("xx", add_penalty), "xy"))
        .select(
            key,
            "n_cells",
            "factors",
            (F.col("yy") - dot("factors", "xy", n_features)).alias("error"),
        )
    )
