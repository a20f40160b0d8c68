"""Linear solver and graph search jobs. Matrix and vector results are written as ``i,j,v`` text.

Jobs that take DataFrames of typed entries ignore invalid rows. Jobs that read text files or directories
send malformed lines to the ``quarantine``, which defaults to ``<output>_rejected``.
"""

from __future__ import annotations

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from tallygrid.jobs.text_jobs import prepare_output
from tallygrid.operators.graph.forests import spanning_forest
from tallygrid.operators.graph.routes import find_shortest_paths
from tallygrid.operators.matrix.entries import is_valid_entry, to_cells
from tallygrid.operators.matrix.least_squares import Solution, solve_damped
from tallygrid.sources.delimited import ENTRY_FIELDS, parse_delimited
from tallygrid.sources.lines import read_lines
from tallygrid.sources.quarantine import Quarantine
from tallygrid.sources.text_sinks import read_entries, write_columns, write_entries
from tallygrid.storage.filesystem import require_path_absent


def matrix_least_squares(
    spark: SparkSession,
    matrix: str,
    vector: str,
    output: str,
    damping: float,
    *,
    start: str | None = None,
    quarantine: Quarantine | None = None,
) -> Solution:
    """Run ``export_least_squares`` on a matrix, a vector and an optional initial guess read from text files."""
    quarantine = prepare_output(spark, output, quarantine)
    with (
        _read_entries(spark, matrix, "matrix", quarantine) as matrix_entries,
        _read_entries(spark, vector, "vector", quarantine) as vector_entries,
        (
            _read_entries(spark, start, "start", quarantine) if start else nullcontext()
        ) as initial_guess,
    ):
        return export_least_squares(
            matrix_entries, vector_entries, output, damping, start=initial_guess
        )


def matrix_cheapest_routes(
    spark: SparkSession,
    source: str,
    output: str,
    target: int = 0,
    *,
    quarantine: Quarantine | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write and return each vertex's shortest-path cost to ``target`` and the next hop on that path.

    The output is tab-separated and sorted by vertex id. Nulls are written as empty fields.
    """
    with _read_entries(
        spark, source, "matrix", prepare_output(spark, output, quarantine)
    ) as entries:
        shortest_paths = find_shortest_paths(to_cells(entries), target)
    write_columns(
        shortest_paths,
        ["id", "cost", "next_id"],
        output,
        order=["id"],
        single_file=single_file,
    )
    return shortest_paths


def matrix_spanning_forest(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    quarantine: Quarantine | None = None,
) -> DataFrame:
    """Run ``export_spanning_forest`` on a matrix read from text files."""
    with _read_entries(
        spark, source, "matrix", prepare_output(spark, output, quarantine)
    ) as entries:
        return export_spanning_forest(entries, output)


def export_least_squares(
    matrix: DataFrame,
    vector: DataFrame,
    output: str,
    damping: float,
    *,
    start: DataFrame | None = None,
) -> Solution:
    """Solve ``matrix`` x = column 0 of ``vector`` with ``solve_damped`` and write x as ``j,0,x`` lines.

    Column 0 of ``start``, if given, is the initial guess. Returns the solution read back from storage.
    Nothing is written unless the solver converges.
    """
    require_path_absent(matrix.sparkSession, output)
    initial_guess = (
        None if start is None else start.filter("j = 0").selectExpr("i AS j", "v AS x")
    )
    solution = solve_damped(
        to_cells(matrix), to_cells(vector.filter("j = 0")), damping, start=initial_guess
    )
    write_entries(solution.elements.selectExpr("j AS i", "0 AS j", "x AS v"), output)
    return solution._replace(
        elements=read_entries(matrix.sparkSession, output).selectExpr(
            "i AS j", "v AS x"
        )
    )


def export_spanning_forest(entries: DataFrame, output: str) -> DataFrame:
    """Write the minimum spanning forest of an edge-weight matrix and return it with each edge's ``component``."""
    require_path_absent(entries.sparkSession, output)
    forest = spanning_forest(entries.filter(is_valid_entry()))
    write_entries(forest, output)
    return forest


def _read_entries(
    spark: SparkSession, source: str, name: str, quarantine: Quarantine
) -> AbstractContextManager[DataFrame]:
    return quarantine.screen(
        parse_delimited(read_lines(spark, source), ENTRY_FIELDS), name
    )
