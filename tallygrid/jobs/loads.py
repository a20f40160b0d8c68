"""Load text lines into typed Parquet tables. Each loader returns the table read back from storage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.operators.graph.edges import count_edge_occurrences
from tallygrid.operators.matrix.blocks import BlockMatrix, BlockShape, nonzero_cells
from tallygrid.operators.matrix.entries import to_audited_cells
from tallygrid.operators.skew import lookup
from tallygrid.partitioning import rebalance
from tallygrid.sources.adjacency import parse_adjacency
from tallygrid.sources.block_text import parse_block_text
from tallygrid.sources.delimited import ENTRY_FIELDS, Field, parse_delimited
from tallygrid.sources.quarantine import Quarantine
from tallygrid.sources.trip_files import parse_trips
from tallygrid.storage.filesystem import require_path_absent
from tallygrid.storage.scratch import materialize
from tallygrid.storage.tables import append_table, load_or_empty, load_table, save_table

LINE_KEY = ["file_name", "line_no"]


def load_delimited(
    lines: DataFrame, fields: Sequence[Field], table_path: str, quarantine: Quarantine
) -> DataFrame:
    """Parse ``fields`` into a new table, recording each row's source file and line number."""
    require_path_absent(lines.sparkSession, table_path)
    return quarantine.save_screened(
        parse_delimited(lines, fields, LINE_KEY), "lines", table_path
    )


def load_matrix_entries(
    lines: DataFrame, table_path: str, quarantine: Quarantine
) -> DataFrame:
    """Create a table of cells partitioned by the input's ``matrix`` column, flagging conflicting entries."""
    require_path_absent(lines.sparkSession, table_path)
    with quarantine.screen(
        parse_delimited(lines, ENTRY_FIELDS, ["matrix"]), "entries"
    ) as entries:
        cells = save_table(
            to_audited_cells(entries, "matrix"), table_path, partition_by="matrix"
        )
    # Spark writes empty strings and nulls to the same partition directory.
    return cells.fillna("", "matrix")


def load_adjacency(
    lines: DataFrame, table_path: str, quarantine: Quarantine
) -> DataFrame:
    """Create an edge table with an occurrence count per edge, preserving isolated vertices."""
    require_path_absent(lines.sparkSession, table_path)
    with quarantine.screen(parse_adjacency(lines), "adjacency") as adjacency_lists:
        return save_table(count_edge_occurrences(adjacency_lists), table_path)


def load_block_text(
    spark: SparkSession,
    source: str,
    shape: BlockShape,
    table_path: str,
    quarantine: Quarantine,
) -> DataFrame:
    """Create a table of the nonzero ``i, j, v`` cells in a directory of block text files."""
    require_path_absent(spark, table_path)
    with quarantine.screen(parse_block_text(spark, source, shape), "blocks") as blocks:
        return save_table(nonzero_cells(BlockMatrix(blocks, shape)), table_path)


def load_trips(lines: DataFrame, table_path: str, quarantine: Quarantine) -> DataFrame:
    """Append numbered trip lines to a table partitioned by ``pickup_date``, creating it if needed.

    The load is idempotent: lines already in the table are skipped, so reloading a file adds no rows
    and an interrupted load can be completed by rerunning it.
    """
    spark = lines.sparkSession
    line_no = F.coalesce(
        "line_no", F.raise_error("load_trips needs lines from read_numbered_lines")
    )
    parsed = parse_trips(lines.withColumn("line_no", line_no), LINE_KEY)
    with quarantine.screen(parsed, "trips") as trips:
        trips = trips.withColumn("pickup_date", F.col("pickup_at").cast("date"))
        existing_keys = load_or_empty(spark, table_path, trips.schema).select(*LINE_KEY)
        if existing_keys.inputFiles():
            file_names = materialize(trips.select("file_name").distinct(), "file-names")
            trips = trips.join(
                lookup(existing_keys, file_names, "file_name", "left_semi"),
                LINE_KEY,
                "left_anti",
            )
        append_table(
            rebalance(trips, "pickup_date"), table_path, partition_by="pickup_date"
        )
    return load_table(spark, table_path, trips.schema)
