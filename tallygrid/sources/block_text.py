"""Reader and writer for the block text format.

Each block starts with a header line: its block row and column indices, each followed by a tab. Next is
one line per row, with each cell preceded by a tab and formatted to three decimals, then an empty line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.functions.formatting import three_decimals
from tallygrid.functions.numeric import is_false_or_null
from tallygrid.functions.parsing import parse_integer, parse_number
from tallygrid.operators.matrix.blocks import BlockMatrix, BlockShape
from tallygrid.sources.lines import to_line_table, write_lines
from tallygrid.sources.quarantine import build_parse_error, with_rejection
from tallygrid.sources.text_sinks import sort_for_output


def write_block_text(
    matrix: BlockMatrix, path: str, *, single_file: bool = False
) -> None:
    """Write the blocks as text, sorted by ``bi`` and then ``bj``. Fails if the path already exists."""
    shape = matrix.shape

    def format_rows(data: Column) -> Column:
        def format_row(start: Column) -> Column:
            cells = F.transform(F.slice(data, start, shape.n_cols), three_decimals)
            return F.concat(F.lit("\t"), F.array_join(cells, "\t"), F.lit("\n"))

        return F.transform(
            F.sequence(F.lit(1), F.lit(shape.size), F.lit(shape.n_cols)), format_row
        )

    # Bind ``data`` as a lambda argument to evaluate it once. A direct reference might be re-evaluated per row.
    rows = F.transform(F.array("data"), format_rows)[0]
    text = F.concat_ws("", F.concat_ws("\t", "bi", "bj", F.lit("\n")), rows)
    sorted_blocks = sort_for_output(
        matrix.blocks, ["bi", "bj"], single_file, matrix.is_sorted
    )
    write_lines(sorted_blocks.select(text.alias("line")), path)


def read_block_records(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per text block, with ``bi``, ``bj``, ``row_texts`` and the line table columns.

    The empty line is the record delimiter, so Spark splits large files only at block boundaries.
    """
    records = to_line_table(spark.read.text(path, lineSep="\n\n")).filter(
        F.col("line").rlike(r"\S")
    )
    lines = F.col("_lines")
    header = F.split(F.get(lines, 0), "\t")
    is_header = (F.size(header) == 3) & (F.get(header, 2) == "")
    return (
        records.withColumn("_lines", F.array_remove(F.split("line", "\n"), ""))
        .withColumns(
            {
                "bi": F.when(is_header, parse_integer(F.get(header, 0))),
                "bj": F.when(is_header, parse_integer(F.get(header, 1))),
                "row_texts": F.slice(lines, 2, F.size(lines)),
            }
        )
        .drop("_lines")
    )


def parse_block_text(spark: SparkSession, path: str, shape: BlockShape) -> DataFrame:
    """Parse each block in a file or directory into ``bi, bj, data`` and ``rejected``.

    The whole block is rejected if it has an invalid header or number, or the wrong row or cell count.
    ``field_no`` is 1 for a header error and 2 for a row error.
    """

    def is_malformed_row(tokens: Column) -> Column:
        return (F.size(tokens) != shape.n_cols + 1) | (tokens[0] != "")

    raw_cells = F.flatten(
        F.transform("_rows", lambda tokens: F.slice(tokens, 2, shape.n_cols))
    )
    blocks = (
        read_block_records(spark, path)
        .withColumn("_rows", F.transform("row_texts", lambda row: F.split(row, "\t")))
        .withColumn("data", F.transform(raw_cells, parse_number))
    )
    first_error = (
        F.when(
            is_false_or_null((F.col("bi") >= 0) & (F.col("bj") >= 0)),
            build_parse_error(1, "bad_header"),
        )
        .when(F.size("_rows") != shape.n_rows, build_parse_error(2, "wrong_row_count"))
        .when(
            F.exists("_rows", is_malformed_row),
            build_parse_error(2, "wrong_cell_count"),
        )
        .when(
            F.exists("data", lambda value: value.isNull()),
            build_parse_error(2, "bad_number"),
        )
    )
    return with_rejection(blocks, ["bi", "bj", "data"], first_error)
