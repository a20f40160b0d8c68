"""Matrix queries. ``M`` and ``N`` are square, ``V`` is a compatible vector, and ``T`` is tall and skinny."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.functions.formatting import shortest_decimal, three_decimals
from tallygrid.jobs import text_jobs
from tallygrid.jobs.conversions import tile_matrices
from tallygrid.jobs.incremental import CurrentCells
from tallygrid.jobs.loads import load_matrix_entries
from tallygrid.jobs.matrix_jobs import export_least_squares, export_spanning_forest
from tallygrid.operators import relational
from tallygrid.operators.graph.routes import find_shortest_paths
from tallygrid.operators.matrix import algebra, blocks, summaries
from tallygrid.operators.matrix.blocks import (
    BlockMatrix,
    BlockShape,
    block_cells,
    tile,
    to_blocks,
)
from tallygrid.operators.matrix.completion import Factors, fit_factors
from tallygrid.operators.matrix.entries import is_valid_entry, to_cells
from tallygrid.operators.matrix.gram import column_similarities
from tallygrid.operators.matrix.svd import leading_singular_vectors
from tallygrid.plans.catalog import table, unpack_lines
from tallygrid.sources.block_tables import load_blocks, save_blocks
from tallygrid.sources.block_text import read_block_records, write_block_text
from tallygrid.sources.delimited import ENTRY_FIELDS, parse_delimited
from tallygrid.sources.lines import LINE_FEED, read_numbered_lines
from tallygrid.sources.quarantine import Quarantine, filter_valid_rows
from tallygrid.sources.text_sinks import read_entries, write_entries
from tallygrid.storage.scratch import materialize, make_scratch_path
from tallygrid.streaming.matrix import RunningBlockSum
from tallygrid.streaming.replay import replay_tables, split_by_arrival

SMALL_BLOCKS = BlockShape(8, 6)
LARGE_BLOCKS = BlockShape(200, 300)


def matrix_add(spark: SparkSession, folder: str) -> DataFrame:
    """Run the addition job on the M and N files and read back the formatted rows."""
    left, right = (
        unpack_lines(_load_matrix_lines(spark, folder, name)) for name in "MN"
    )
    shape = LARGE_BLOCKS
    output_path = make_scratch_path(spark, "sum")
    text_jobs.matrix_add(
        spark, shape.n_rows, shape.n_cols, left, right, output_path, line_sep=LINE_FEED
    )
    exploded_rows = F.posexplode("row_texts").alias("li", "row_text")
    return read_block_records(spark, output_path).select("bi", "bj", exploded_rows)


def scan_matrix_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the matrix files into a table deduplicated by cell and read it back."""
    lines = table(spark, folder, "matrix_lines")
    output_path = make_scratch_path(spark, "cells")
    return load_matrix_entries(lines, output_path, Quarantine.beside(output_path))


def matrix_reblock(spark: SparkSession, folder: str) -> DataFrame:
    """Load the M files into a table of large blocks, re-tile it into small blocks, and return its cells."""
    entries = filter_valid_rows(
        parse_delimited(_load_matrix_lines(spark, folder, "M"), ENTRY_FIELDS)
    )
    large_blocks = _stored(to_blocks(to_cells(entries), LARGE_BLOCKS))
    return block_cells(_stored(blocks.reblock(large_blocks, SMALL_BLOCKS)))


def block_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the block indices and local offsets of each valid entry."""
    valid_entries = (
        _load_entries(spark, folder).filter(is_valid_entry()).select("matrix", "i", "j")
    )
    return blocks.with_block_coordinates(valid_entries, SMALL_BLOCKS)


def format_values(spark: SparkSession, folder: str) -> DataFrame:
    """Format each cell value in both text output formats: three decimal places and shortest decimal."""
    value = F.col("v")
    formatted_cols = {
        "rounded": three_decimals(value),
        "shortest": shortest_decimal(value),
    }
    return (
        to_cells(_load_entries(spark, folder), "matrix")
        .withColumns(formatted_cols)
        .drop("v")
    )


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Union the cells of M and N, keeping duplicate coordinates."""
    return relational.union_all(
        _load_matrix_cells(spark, folder, "M"), _load_matrix_cells(spark, folder, "N")
    )


def matrix_to_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Write all matrices to a block table and read back its cells."""
    entries = _load_entries(spark, folder)
    output_path = make_scratch_path(spark, "blocks")
    return block_cells(
        tile_matrices(
            entries, SMALL_BLOCKS, output_path, Quarantine.beside(output_path)
        )
    )


def join_blocks_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join the blocks of M and N and return one row per cell, with nulls for missing blocks."""
    aligned = blocks.align(
        load_block_matrix(spark, folder, "M"), load_block_matrix(spark, folder, "N")
    )
    positions = F.explode(F.sequence(F.lit(0), F.lit(SMALL_BLOCKS.size - 1)))
    value_cols = [
        F.get(side, "position").alias(f"{side}_v") for side in ("left", "right")
    ]
    return aligned.withColumn("position", positions).select(
        "bi", "bj", "position", *value_cols
    )


def blocks_add(spark: SparkSession, folder: str) -> DataFrame:
    """Add M and N blockwise and return the resulting cells."""
    return block_cells(
        blocks.add(
            load_block_matrix(spark, folder, "M"), load_block_matrix(spark, folder, "N")
        )
    )


def blocks_add_many(spark: SparkSession, folder: str) -> DataFrame:
    """Save all matrices as blocks, add them, and return the cells of the saved sum."""
    path = make_scratch_path(spark, "blocks")
    save_blocks(tile(_load_entries(spark, folder), SMALL_BLOCKS, "matrix"), path)
    matrix_sum = _stored(blocks.add_many([load_blocks(spark, path, SMALL_BLOCKS)]))
    return block_cells(matrix_sum).select("bi", "bj", "li", "lj", "v", "n_matrices")


def matrix_transpose(spark: SparkSession, folder: str) -> DataFrame:
    """Save M as a block table, transpose it, and return the cells of the saved result."""
    return block_cells(
        _stored(blocks.transpose(_stored(load_block_matrix(spark, folder, "M"))))
    )


def sink_block_text(spark: SparkSession, folder: str) -> DataFrame:
    """Export M in block text format and read it back as numbered lines."""
    output_path = make_scratch_path(spark, "block-text")
    write_block_text(load_block_matrix(spark, folder, "M"), output_path)
    return read_numbered_lines(spark, output_path, per_file=False).select(
        "line_no", "line"
    )


def matrix_compare_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the differences between M and N per block."""
    left = _load_matrix_cells(spark, folder, "M")
    right = _load_matrix_cells(spark, folder, "N")
    return summaries.compare_blocks(left, right, SMALL_BLOCKS)


def matrix_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each matrix's dimensions, data quality counts, norm and number of occupied large blocks."""
    return summaries.profile_entries(_load_entries(spark, folder), LARGE_BLOCKS)


def matrix_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Compute row and column sums and norms for each matrix."""
    return summaries.compute_margins(
        to_cells(_load_entries(spark, folder), "matrix"), "matrix"
    )


def matrix_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Write M - N in coordinate text format and read it back."""
    output_path = make_scratch_path(spark, "difference")
    write_entries(
        algebra.subtract(
            _load_matrix_cells(spark, folder, "M"),
            _load_matrix_cells(spark, folder, "N"),
        ),
        output_path,
    )
    return read_entries(spark, output_path)


def matrix_multiply(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the matrix product of M and N."""
    operand_entries = _load_entries(spark, folder).filter(
        F.col("matrix").isin("M", "N")
    )
    cells = materialize(to_cells(operand_entries, "matrix"), "cells")
    return algebra.multiply(*(cells.filter(F.col("matrix") == name) for name in "MN"))


def matrix_vector_product(spark: SparkSession, folder: str) -> DataFrame:
    """Multiply M by the first column of V."""
    vector = _load_matrix_cells(spark, folder, "V").filter(F.col("j") == 0)
    return algebra.multiply_vector(_load_matrix_cells(spark, folder, "M"), vector)


def matrix_power_iteration(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the dominant eigenvector of M with ten power iterations."""
    return algebra.power_iteration(
        materialize(_load_matrix_cells(spark, folder, "M"), "cells"), 10
    )


def matrix_gram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute inner products and cosine similarities between the columns of T."""
    return column_similarities(_load_matrix_cells(spark, folder, "T"))


def approx_matrix_svd(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the top three singular values and right singular vectors of T."""
    return leading_singular_vectors(
        materialize(_load_matrix_cells(spark, folder, "T"), "cells"), 3
    )


def matrix_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out every tenth anti-diagonal of T and predict it from saved factors fitted on the remaining cells."""
    cells = materialize(_load_matrix_cells(spark, folder, "T"), "cells")
    path = make_scratch_path(spark, "factors")
    is_held_out = (F.col("i") % 10 + F.col("j") % 10) % 10 == 0
    fit_factors(cells.filter(~is_held_out), rank=5).save(path)
    return Factors.load(spark, path).predict(cells.filter(is_held_out))


def matrix_least_squares(
    spark: SparkSession, folder: str, damping: float = 10_000
) -> DataFrame:
    """Solve M x = V by damped least squares, write x in coordinate text format, and read it back."""
    matrix, vector = (
        _load_entries(spark, folder).filter(F.col("matrix") == name) for name in "MV"
    )
    solution = export_least_squares(
        matrix, vector, make_scratch_path(spark, "solution"), damping
    )
    return solution.elements.withColumn("residual", F.lit(solution.residual))


def matrix_cheapest_routes(
    spark: SparkSession, folder: str, target: int = 0
) -> DataFrame:
    """Find the shortest path from each vertex to ``target``, using M as directed edge weights."""
    return find_shortest_paths(_load_matrix_cells(spark, folder, "M"), target)


def matrix_spanning_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Using M as undirected edge weights, write the minimum spanning forest in coordinate text format and return it."""
    return export_spanning_forest(
        _load_entries(spark, folder).filter(F.col("matrix") == "M"),
        make_scratch_path(spark, "forest"),
    )


def matrix_cell_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the matrix entries in two batches and return the latest value of each cell."""
    path = make_scratch_path(spark, "current-cells")
    current_cells = CurrentCells(spark, path, Quarantine.beside(path))
    for batch_name, batch in zip(
        ("earlier", "later"), split_by_arrival(_load_entries(spark, folder), 2)
    ):
        current_cells.merge(batch, batch_name)
    return current_cells.table.read()


def stream_matrix_add(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the entries of M and N and return the cells of their blockwise sum."""
    job = RunningBlockSum(
        spark, make_scratch_path(spark, "running-sum"), "M", "N", SMALL_BLOCKS
    )
    return replay_tables(job, _load_entries(spark, folder))


def load_block_matrix(spark: SparkSession, folder: str, name: str) -> BlockMatrix:
    """Load the named matrix with block shape ``SMALL_BLOCKS``."""
    return tile(
        _load_entries(spark, folder).filter(F.col("matrix") == name), SMALL_BLOCKS
    )


def _load_entries(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "matrix_entries")


def _load_matrix_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return table(spark, folder, "matrix_lines").filter(F.col("matrix") == name)


def _load_matrix_cells(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return to_cells(_load_entries(spark, folder).filter(F.col("matrix") == name))


def _stored(matrix: BlockMatrix) -> BlockMatrix:
    return save_blocks(matrix, make_scratch_path(matrix.blocks.sparkSession, "blocks"))
