"""Input tables for the named queries, each stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygrid.sources.lines import write_lines
from tallygrid.sources.trip_files import TRIP_SCHEMA
from tallygrid.storage.scratch import make_scratch_path
from tallygrid.storage.tables import load_table

_LINES_SCHEMA = "file_name string, line_no bigint, line string"

SCHEMAS = {
    # Raw text files, archived as one row per line.
    "value_lines": _LINES_SCHEMA,
    "employee_lines": _LINES_SCHEMA,
    "department_lines": _LINES_SCHEMA,
    "trip_lines": _LINES_SCHEMA,
    "matrix_lines": f"{_LINES_SCHEMA}, matrix string",
    "adjacency_lines": _LINES_SCHEMA,
    # Typed records with an arrival timestamp.
    "keyed_values": "k bigint, v double, received_at timestamp_ntz",
    "employees": "ename string, dno bigint, address string, received_at timestamp_ntz",
    "departments": "dname string, dno bigint, received_at timestamp_ntz",
    "trips": TRIP_SCHEMA,
    "matrix_entries": "matrix string, i bigint, j bigint, v double, received_at timestamp_ntz",
    "graph_edges": "src bigint, dst bigint, received_at timestamp_ntz",
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load a catalog table by name."""
    return load_table(spark, f"{folder}/{name}.parquet", SCHEMAS[name])


def unpack_lines(lines: DataFrame) -> str:
    """Write archived lines verbatim to text files in a scratch directory and return its path."""
    path = make_scratch_path(lines.sparkSession, "text")
    write_lines(lines, path)
    return path
