"""Jobs that analyse adjacency files as undirected graphs. See ``text_jobs`` for the shared options."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallygrid.jobs.text_jobs import prepare_output
from tallygrid.operators.graph.cores import core_numbers
from tallygrid.operators.graph.cuts import cut_vertices
from tallygrid.operators.graph.edges import explode_neighbours
from tallygrid.operators.graph.suggestions import (
    DEFAULT_SUGGESTIONS,
    validate_suggestion_count,
    suggest_links,
)
from tallygrid.sources.adjacency import parse_adjacency
from tallygrid.sources.lines import read_lines
from tallygrid.sources.quarantine import Quarantine
from tallygrid.sources.text_sinks import write_columns


def graph_link_suggestions(
    spark: SparkSession,
    source: str,
    output: str,
    per_vertex: int = DEFAULT_SUGGESTIONS,
    *,
    line_sep: str | None = None,
    quarantine: Quarantine | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write each vertex's top predicted links in rank order: vertex ID, suggested ID and common neighbour count.

    Returns the suggestions, including their ``rank``.
    """
    validate_suggestion_count(per_vertex)
    with _read_edges(
        spark, source, line_sep, prepare_output(spark, output, quarantine)
    ) as edges:
        result_df = suggest_links(edges, per_vertex)
    write_columns(
        result_df,
        ["id", "suggested_id", "n_shared"],
        output,
        order=["id", "rank"],
        single_file=single_file,
    )
    return result_df


def graph_cut_vertices(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    line_sep: str | None = None,
    quarantine: Quarantine | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write each cut vertex with the number of subcomponents and disconnected vertices its removal would leave.

    Returns the cut vertices (articulation points), including their ``component``.
    """
    with _read_edges(
        spark, source, line_sep, prepare_output(spark, output, quarantine)
    ) as edges:
        result_df = cut_vertices(edges)
    write_columns(
        result_df,
        ["id", "n_pieces", "n_cut_off"],
        output,
        order=["id"],
        single_file=single_file,
    )
    return result_df


def graph_core_numbers(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    line_sep: str | None = None,
    quarantine: Quarantine | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write and return each vertex's k-core number, which is 0 for isolated vertices."""
    with _read_edges(
        spark, source, line_sep, prepare_output(spark, output, quarantine)
    ) as edges:
        result_df = core_numbers(edges)
    write_columns(
        result_df, ["id", "core"], output, order=["id"], single_file=single_file
    )
    return result_df


@contextmanager
def _read_edges(
    spark: SparkSession, source: str, line_sep: str | None, quarantine: Quarantine
) -> Iterator[DataFrame]:
    with quarantine.screen(
        parse_adjacency(read_lines(spark, source, line_sep)), "adjacency"
    ) as adjacency_lists:
        yield explode_neighbours(adjacency_lists)
