"""Matrix summary statistics, computed from the sparse representation without building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.operators.matrix.blocks import BlockShape, with_block_coordinates
from tallygrid.operators.matrix.entries import is_valid_entry


def profile_entries(entries: DataFrame, shape: BlockShape) -> DataFrame:
    """Return data quality counts, dimensions, norm and block count for each ``matrix`` in the raw entries."""
    is_valid, value = is_valid_entry(), F.col("v")
    # Null out invalid entries so they aggregate into one row per matrix and a single pass is enough.
    masked = entries.select(
        "matrix", *(F.when(is_valid, F.col(c)).alias(c) for c in "ijv")
    )
    cells = masked.groupBy("matrix", "i", "j").agg(
        F.count("*").alias("n"), F.min("v").alias("v"), F.max("v").alias("largest")
    )
    aggregations = {
        "n_entries": F.sum("n"),
        "n_invalid": F.sum(F.when(value.isNull(), F.col("n"))),
        "n_cells": F.count(value),
        "n_conflicts": F.count_if(value != F.col("largest")),
        "n_nonzero": F.count_if(value != 0),
        "n_rows": F.max("i") + 1,
        "n_cols": F.max("j") + 1,
        "n_blocks": F.count_distinct("bi", "bj"),
        "frobenius": F.sqrt(F.sum(value * value)),
    }
    block_cells = with_block_coordinates(cells, shape)
    return (
        block_cells.groupBy("matrix")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .fillna(0)
    )


def compute_margins(cells: DataFrame, *group_cols: str) -> DataFrame:
    """Return the nonzero count, sum, norm and maximum absolute value of each non-empty row and column."""
    axis_indices = F.stack(F.lit(2), F.lit("row"), "i", F.lit("column"), "j").alias(
        "axis", "idx"
    )
    value = F.col("v")
    return (
        cells.select(*group_cols, axis_indices, "v")
        .groupBy(*group_cols, "axis", "idx")
        .agg(
            F.count_if(value != 0).alias("n_nonzero"),
            F.sum(value).alias("total"),
            F.sqrt(F.sum(value * value)).alias("norm"),
            F.max(F.abs(value)).alias("max_abs"),
        )
    )


def compare_blocks(
    left: DataFrame, right: DataFrame, shape: BlockShape, tolerance: float = 0.0005
) -> DataFrame:
    """Compare two matrices by non-empty block, reporting which sides have cells and how much they differ."""
    cells = left.withColumnRenamed("v", "left").join(
        right.withColumnRenamed("v", "right"), ["i", "j"], "full_outer"
    )
    abs_diff = F.abs(F.coalesce("left", F.lit(0.0)) - F.coalesce("right", F.lit(0.0)))
    n_left = F.count("left")
    n_right = F.count("right")
    side = F.when(n_right == 0, "left").when(n_left == 0, "right").otherwise("both")
    return (
        with_block_coordinates(cells, shape)
        .groupBy("bi", "bj")
        .agg(
            side.alias("side"),
            n_left.cast("int").alias("n_left"),
            n_right.cast("int").alias("n_right"),
            F.count_if(abs_diff > tolerance).cast("int").alias("n_different"),
            F.max(abs_diff).alias("max_abs_diff"),
        )
    )
