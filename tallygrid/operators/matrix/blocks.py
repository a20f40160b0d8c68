"""Matrices tiled into dense blocks.

A block is one ``bi, bj, data`` row, where ``data`` holds its cells in row-major order. Blocks at the
edge of the matrix are padded to the full shape. Blocks with no entries are not stored.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.errors import BlockShapeError
from tallygrid.functions.numeric import truncating_div
from tallygrid.functions.vectors import array_from_exprs
from tallygrid.operators.matrix.entries import is_valid_entry
from tallygrid.operators.ordering import RANGE_COLUMN, partition_by_range
from tallygrid.operators.relational import union_with_part_index, union_all

BLOCK_SCHEMA = "bi bigint, bj bigint, data array<double>"

# Blocks are assembled from segments of this many cells. Segments are built by codegen expressions,
# which leaves only a sixteenth of the work to Spark's slower, interpreted array functions.
SEGMENT_CELLS = 16

# A block must fit in a single Spark row, which must be smaller than 2 GiB.
MAX_BLOCK_CELLS = 2**27


@dataclass(frozen=True)
class BlockShape:
    """The number of rows and columns in each block of a matrix."""

    n_rows: int
    n_cols: int

    def __post_init__(self) -> None:
        if self.n_rows < 1 or self.n_cols < 1:
            raise BlockShapeError(f"block sizes must be at least 1, but are {self}")
        if self.size > MAX_BLOCK_CELLS:
            raise BlockShapeError(
                f"a block of {self} has more than {MAX_BLOCK_CELLS} cells"
            )

    def __str__(self) -> str:
        return f"{self.n_rows} x {self.n_cols}"

    @property
    def size(self) -> int:
        return self.n_rows * self.n_cols


@dataclass(frozen=True)
class BlockMatrix:
    """A DataFrame of blocks and their shape. Extra columns, such as a name, distinguish multiple matrices.

    ``is_sorted`` means the blocks are in ascending index order, within and across partitions.
    """

    blocks: DataFrame
    shape: BlockShape
    is_sorted: bool = False

    @property
    def name_columns(self) -> list[str]:
        return [
            name for name in self.blocks.columns if name not in ("bi", "bj", "data")
        ]


def with_block_coordinates(cells: DataFrame, shape: BlockShape) -> DataFrame:
    """Add each cell's block index, ``bi, bj``, and its row and column within that block, ``li, lj``."""
    i, j = F.col("i"), F.col("j")
    return cells.withColumns(
        {
            "bi": truncating_div(i, shape.n_rows),
            "bj": truncating_div(j, shape.n_cols),
            "li": (i % shape.n_rows).cast("int"),
            "lj": (j % shape.n_cols).cast("int"),
        }
    )


def tile(entries: DataFrame, shape: BlockShape, *group_cols: str) -> BlockMatrix:
    """Tile raw entries into blocks, for each matrix identified by ``group_cols``.

    The entries are read once. Each task pre-aggregates them into segments, so duplicate entries do not
    inflate the shuffle, and only complete segments are repartitioned by block.
    """
    keys = [*group_cols, "bi", "bj"]
    segments = _build_segments(
        _to_block_positions(entries.filter(is_valid_entry()), shape, keys), keys, 0.0
    )
    return BlockMatrix(
        _assemble_blocks(segments.repartition(*keys), keys, shape, 0.0), shape
    )


def to_blocks(
    cells: DataFrame, shape: BlockShape, *group_cols: str, fill: float | None = 0.0
) -> BlockMatrix:
    """Group cells into blocks with a single shuffle. Missing cells are set to ``fill``.

    Duplicate cells keep the minimum value, and -0.0 becomes 0.0. For raw entries use ``tile``.
    """
    keys = [*group_cols, "bi", "bj"]
    segments = _build_segments(
        _to_block_positions(cells, shape, keys).repartition(*keys), keys, fill
    )
    return BlockMatrix(_assemble_blocks(segments, keys, shape, fill), shape)


def block_cells(matrix: BlockMatrix) -> DataFrame:
    """Explode each block into one ``li, lj, v`` row per cell, including padding."""
    keys = [*matrix.name_columns, "bi", "bj"]
    position = F.col("position")
    n_cols = matrix.shape.n_cols
    return matrix.blocks.select(
        *keys, F.posexplode("data").alias("position", "v")
    ).select(
        *keys,
        truncating_div(position, n_cols).cast("int").alias("li"),
        (position % n_cols).alias("lj"),
        "v",
    )


def nonzero_cells(matrix: BlockMatrix) -> DataFrame:
    """Return the nonzero cells as ``i, j, v`` rows."""
    i = F.col("bi") * matrix.shape.n_rows + F.col("li")
    j = F.col("bj") * matrix.shape.n_cols + F.col("lj")
    nonzero = block_cells(matrix).filter(F.col("v") != 0)
    return nonzero.select(*matrix.name_columns, i.alias("i"), j.alias("j"), "v")


def reblock(matrix: BlockMatrix, shape: BlockShape) -> BlockMatrix:
    """Convert the matrix to another block shape, dropping all-zero blocks."""
    return to_blocks(nonzero_cells(matrix), shape, *matrix.name_columns)


def transpose(matrix: BlockMatrix) -> BlockMatrix:
    """Transpose the matrix, keeping its block shape and dropping all-zero blocks."""
    transposed = nonzero_cells(matrix).withColumns({"i": F.col("j"), "j": F.col("i")})
    return to_blocks(transposed, matrix.shape, *matrix.name_columns)


def align(
    left: BlockMatrix, right: BlockMatrix, *, by_range: bool = False
) -> DataFrame:
    """Full outer join two matrices on block index, returning ``bi, bj, left, right``; a missing side is null.

    Freshly tiled matrices are joined without a shuffle. Stored ones need one, and ``by_range`` uses range
    partitioning so that the same shuffle also sorts by block index.
    """
    common_shape([left.shape, right.shape])
    left_blocks = left.blocks.select("bi", "bj", F.col("data").alias("left"))
    right_blocks = right.blocks.select("bi", "bj", F.col("data").alias("right"))
    if not by_range:
        return left_blocks.join(right_blocks, ["bi", "bj"], "full_outer")
    return (
        partition_by_range(
            left_blocks.unionByName(right_blocks, allowMissingColumns=True), "bi", "bj"
        )
        .groupBy("bi", "bj", RANGE_COLUMN)
        .agg(
            *(F.first(side, ignorenulls=True).alias(side) for side in ("left", "right"))
        )
        .sortWithinPartitions("bi", "bj")
        .drop(RANGE_COLUMN)
    )


def add(
    left: BlockMatrix, right: BlockMatrix, *, by_range: bool = False
) -> BlockMatrix:
    """Add two matrices with the same block shape. The result has every block in either input, and no -0.0."""
    zeros = F.array_repeat(F.lit(0.0), left.shape.size)
    data = F.zip_with(
        F.coalesce("left", zeros), F.coalesce("right", zeros), lambda a, b: a + b + 0.0
    )
    aligned = align(left, right, by_range=by_range)
    return BlockMatrix(
        aligned.select("bi", "bj", data.alias("data")), left.shape, is_sorted=by_range
    )


def add_many(matrices: Sequence[BlockMatrix]) -> BlockMatrix:
    """Sum all matrices in the inputs; ``n_matrices`` counts how many contain each block.

    Blocks are summed per segment with partial aggregation before the shuffle, so memory does not grow
    with the number of matrices.
    """
    shape = common_shape([matrix.shape for matrix in matrices])
    blocks = union_all(
        *(matrix.blocks.select("bi", "bj", "data") for matrix in matrices)
    )
    slices = F.transform(
        F.sequence(F.lit(1), F.lit(shape.size), F.lit(SEGMENT_CELLS)),
        lambda start: F.slice("data", start, SEGMENT_CELLS),
    )
    sums = array_from_exprs(
        f"sum(get(values, {offset})) + 0" for offset in range(SEGMENT_CELLS)
    )
    segments = (
        blocks.select("bi", "bj", F.posexplode(slices).alias("segment", "values"))
        .groupBy("bi", "bj", "segment")
        .agg(F.count("*").cast("int").alias("n_matrices"), sums.alias("values"))
        .repartition("bi", "bj")
    )
    return BlockMatrix(
        _assemble_blocks(segments, ["bi", "bj", "n_matrices"], shape, 0.0), shape
    )


def overlay(patches: Sequence[DataFrame]) -> DataFrame:
    """Merge DataFrames of same-shaped blocks in order, keeping the last non-null value of each cell."""
    ordered_patches = F.sort_array(F.collect_list(F.struct("part", "data")))["data"]

    def apply_patch(acc: Column, patch: Column) -> Column:
        return F.zip_with(patch, acc, lambda new, old: F.coalesce(new, old))

    data = F.aggregate(ordered_patches, F.array().cast("array<double>"), apply_patch)
    return union_with_part_index(patches).groupBy("bi", "bj").agg(data.alias("data"))


def common_shape(shapes: Sequence[BlockShape]) -> BlockShape:
    """Return the shape shared by all ``shapes``, or raise ``BlockShapeError`` if there is not exactly one."""
    if len(set(shapes)) != 1:
        found = ", ".join(sorted(map(str, set(shapes)))) or "none"
        raise BlockShapeError(f"expected one block shape, but found {found}")
    return shapes[0]


def _to_block_positions(
    cells: DataFrame, shape: BlockShape, keys: list[str]
) -> DataFrame:
    position = F.col("li") * shape.n_cols + F.col("lj")
    return with_block_coordinates(cells, shape).select(
        *keys, position.alias("position"), "v"
    )


def _build_segments(
    positioned_cells: DataFrame, keys: list[str], fill: float | None
) -> DataFrame:
    fill_sql = "NULL" if fill is None else f"double('{fill}')"
    values = array_from_exprs(
        f"coalesce(min(if(position % {SEGMENT_CELLS} = {offset}, v, NULL)) + 0, {fill_sql})"
        for offset in range(SEGMENT_CELLS)
    )
    segment = (
        truncating_div(F.col("position"), SEGMENT_CELLS).cast("int").alias("segment")
    )
    return positioned_cells.groupBy(*keys, segment).agg(values.alias("values"))


def _assemble_blocks(
    segments: DataFrame, keys: list[str], shape: BlockShape, fill: float | None
) -> DataFrame:
    """Concatenate each block's segments in order, padding gaps with ``fill``, in time linear in the block size."""
    parts = F.col("parts")
    fill_value = F.lit(fill).cast("double")
    n_segments = F.lit(math.ceil(shape.size / SEGMENT_CELLS))

    def pad_segment(part: Column, index: Column) -> Column:
        next_segment = F.coalesce(F.get(parts, index + 1).segment, n_segments)
        gap = (next_segment - part.segment - 1) * SEGMENT_CELLS
        return F.concat(part["values"], F.array_repeat(fill_value, gap))

    leading_padding = F.array_repeat(fill_value, parts[0].segment * SEGMENT_CELLS)
    data = F.slice(
        F.concat(leading_padding, F.flatten(F.transform(parts, pad_segment))),
        1,
        shape.size,
    )
    sorted_segments = F.sort_array(F.collect_list(F.struct("segment", "values")))
    return (
        segments.groupBy(*keys)
        .agg(sorted_segments.alias("parts"))
        .select(*keys, data.alias("data"))
    )
