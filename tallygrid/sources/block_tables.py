"""Block matrices as Parquet tables: one record of ``bi, bj, n_rows, n_cols, data`` per block."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallygrid.operators.matrix.blocks import (
    BLOCK_SCHEMA,
    BlockMatrix,
    BlockShape,
    common_shape,
)
from tallygrid.storage.filesystem import require_path_absent
from tallygrid.storage.tables import load_table

# Spark decodes thousands of records from a row group per batch, and sparse blocks compress so well that
# a byte limit would not keep the decoded batch within memory. Limit row groups by cell count instead.
CELLS_PER_ROW_GROUP = 2_000_000


def block_write_options(shape: BlockShape) -> dict[str, str]:
    """Return Parquet write options that keep each row group small enough to decode in memory."""
    return {
        "parquet.block.row.count.limit": str(max(1, CELLS_PER_ROW_GROUP // shape.size))
    }


def save_blocks(matrix: BlockMatrix, path: str) -> BlockMatrix:
    """Write a new block table and return a matrix backed by it. Fails if the path already exists."""
    spark = matrix.blocks.sparkSession
    shape = matrix.shape
    require_path_absent(spark, path)
    records = matrix.blocks.select(
        *matrix.name_columns,
        "bi",
        "bj",
        F.lit(shape.n_rows).alias("n_rows"),
        F.lit(shape.n_cols).alias("n_cols"),
        "data",
    )
    records.write.options(**block_write_options(shape)).parquet(path)
    return BlockMatrix(load_table(spark, path, matrix.blocks.schema), shape)


def open_blocks(spark: SparkSession, path: str, shape: BlockShape) -> BlockMatrix:
    """Read a single matrix known to have been saved with ``shape``, skipping shape validation."""
    return BlockMatrix(load_table(spark, path, BLOCK_SCHEMA), shape)


def load_blocks(
    spark: SparkSession, path: str, shape: BlockShape | None = None
) -> BlockMatrix:
    """Read a block table and validate that all blocks have the same shape.

    If ``shape`` is given, the blocks must match it. It is required to read an empty table.
    """
    records = load_table(spark, path)
    stored_shapes = [
        BlockShape(*row)
        for row in records.select("n_rows", "n_cols").distinct().take(2)
    ]
    shape = common_shape([*stored_shapes, shape] if shape else stored_shapes)
    return BlockMatrix(records.drop("n_rows", "n_cols"), shape)
