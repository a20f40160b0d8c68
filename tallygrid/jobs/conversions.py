"""Convert typed tables to the storage formats that downstream jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.operators.graph.components import (
    adjacency_matrix,
    number_largest_component,
)
from tallygrid.operators.graph.edges import adjacency_lines, invalid_edges, valid_edges
from tallygrid.operators.graph.labels import DEFAULT_ROUNDS, propagate_labels
from tallygrid.operators.matrix.blocks import BlockMatrix, BlockShape, tile
from tallygrid.operators.matrix.entries import invalid_entries
from tallygrid.operators.trips.zones import flow_matrix, number_zones, route_counts
from tallygrid.sources.block_tables import save_blocks
from tallygrid.sources.lines import write_lines
from tallygrid.sources.quarantine import Quarantine
from tallygrid.sources.text_sinks import write_entries
from tallygrid.storage.filesystem import require_path_absent
from tallygrid.storage.scratch import materialize
from tallygrid.storage.tables import save_table


def tile_matrices(
    entries: DataFrame, shape: BlockShape, table_path: str, quarantine: Quarantine
) -> BlockMatrix:
    """Save ``matrix, i, j, v`` entries as a single block table, quarantining invalid entries."""
    require_path_absent(entries.sparkSession, table_path)
    quarantine.set_aside(invalid_entries(entries), "entries")
    return save_blocks(tile(entries, shape, "matrix"), table_path)


def label_vertices(
    edges: DataFrame,
    table_path: str,
    quarantine: Quarantine,
    rounds: int = DEFAULT_ROUNDS,
) -> DataFrame:
    """Run label propagation for ``rounds`` rounds and save ``id, label``, quarantining edges with no source."""
    require_path_absent(edges.sparkSession, table_path)
    quarantine.set_aside(invalid_edges(edges), "edges")
    return save_table(propagate_labels(valid_edges(edges), rounds), table_path)


def export_adjacency(edges: DataFrame, output: str) -> DataFrame:
    """Write undirected adjacency lists for the component job and return them as ``id, chunk, line``."""
    require_path_absent(edges.sparkSession, output)
    lines = materialize(adjacency_lines(edges), "adjacency-lines")
    write_lines(lines, output)
    return lines


def export_largest_component(edges: DataFrame, output: str) -> DataFrame:
    """Write the largest component's adjacency matrix and return it as ``i, j, src, dst``.

    Writes ``i,j,1.0`` lines to ``<output>/entries`` and the vertex index mapping to ``<output>/vertices``.
    """
    require_path_absent(edges.sparkSession, output)
    vertex_indices = save_table(number_largest_component(edges), f"{output}/vertices")
    matrix = materialize(adjacency_matrix(edges, vertex_indices), "adjacency-matrix")
    write_entries(matrix.withColumn("v", F.lit(1.0)), f"{output}/entries")
    return matrix


def export_flow_matrix(trips: DataFrame, output: str) -> DataFrame:
    """Write trip counts as an origin-destination matrix and return them with their zones.

    Writes ``i,j,n_trips`` lines to ``<output>/entries`` and the zone index mapping to ``<output>/zones``.
    """
    require_path_absent(trips.sparkSession, output)
    routes = materialize(route_counts(trips), "routes")
    flows = flow_matrix(routes, save_table(number_zones(routes), f"{output}/zones"))
    write_entries(flows, f"{output}/entries", "n_trips")
    return flows
