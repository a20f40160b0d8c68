"""Queries over graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.jobs import conversions, graph_jobs, text_jobs
from tallygrid.jobs.incremental import CurrentComponents
from tallygrid.jobs.labelling import CheckpointedLabelling
from tallygrid.jobs.loads import load_adjacency
from tallygrid.operators import relational
from tallygrid.operators.graph import edges, labels, paths, structure
from tallygrid.operators.graph.communities import communities
from tallygrid.operators.graph.components import (
    connected_components,
    add_component_sizes,
)
from tallygrid.operators.graph.cores import core_numbers
from tallygrid.operators.graph.ranking import pagerank
from tallygrid.operators.graph.strong import strong_components
from tallygrid.plans.catalog import table, unpack_lines
from tallygrid.sources.adjacency import parse_adjacency
from tallygrid.sources.lines import LINE_FEED
from tallygrid.sources.quarantine import Quarantine, filter_valid_rows
from tallygrid.sources.text_sinks import read_tsv
from tallygrid.storage.scratch import make_scratch_path
from tallygrid.storage.tables import save_table
from tallygrid.storage.work_folder import WorkFolder
from tallygrid.streaming.graph import RunningComponents
from tallygrid.streaming.replay import replay_tables

# Edges received before this cutoff form the initial graph; the rest form the incremental batch.
DELIVERY_START = "2024-02-01 00:00:00"


def graph_component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Run the five-round label propagation job on the adjacency files and read back its output."""
    source = unpack_lines(table(spark, folder, "adjacency_lines"))
    output = make_scratch_path(spark, "sizes")
    text_jobs.graph_component_sizes(spark, source, output, line_sep=LINE_FEED)
    return read_tsv(spark, output, "label bigint, size bigint")


def scan_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Load the adjacency files into an edge table and read it back."""
    lines = table(spark, folder, "adjacency_lines")
    target = make_scratch_path(spark, "edges")
    return load_adjacency(lines, target, Quarantine.beside(target))


def explode_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Explode valid adjacency lines into one edge per neighbour, keeping duplicates."""
    return edges.explode_neighbours(_load_adjacency(spark, folder))


def table_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save the adjacency lists as a typed table and read back each neighbour with its position."""
    saved = save_table(
        _load_adjacency(spark, folder), make_scratch_path(spark, "adjacency")
    )
    return saved.select(
        "id", F.posexplode_outer("neighbours").alias("position", "neighbour")
    )


def graph_adjacency_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the edge table as undirected adjacency files and return their lines."""
    return conversions.export_adjacency(
        _load_edges(spark, folder), make_scratch_path(spark, "adjacency")
    )


def graph_seed_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize each declared vertex's label to its own id."""
    return labels.seed_labels(_load_edges(spark, folder))


def join_labels_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label sent along each edge to its destination in the first round."""
    return labels.send_labels(
        graph_seed_labels(spark, folder), _load_edges(spark, folder)
    )


def group_min(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum label each vertex receives in the first round."""
    return relational.group_min(join_labels_edges(spark, folder), "id", "label")


def graph_propagate_step(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vertex's label after one round of propagation."""
    return labels.propagate_step(
        graph_seed_labels(spark, folder), _load_edges(spark, folder)
    )


def group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count vertices per label after one round of propagation."""
    return relational.group_count(graph_propagate_step(spark, folder), "label")


def graph_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Save each vertex's label after five rounds and read the table back."""
    raw_edges = table(spark, folder, "graph_edges")
    target = make_scratch_path(spark, "labels")
    return conversions.label_vertices(raw_edges, target, Quarantine.beside(target))


def graph_labels_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vertex's label after five rounds, and after resuming from the checkpoint for three more."""
    path = make_scratch_path(spark, "labelling")
    first_run = CheckpointedLabelling(WorkFolder(spark, path))
    first_run.save_graph(_load_edges(spark, folder))
    saved_labels = first_run.labels_after(labels.DEFAULT_ROUNDS).withColumnRenamed(
        "label", "saved_label"
    )
    resumed_run = CheckpointedLabelling(WorkFolder(spark, path))
    return saved_labels.join(
        resumed_run.labels_after(resumed_run.rounds_done() + 3), "id"
    )


def graph_round_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Report label convergence per round, which shows whether five rounds are enough."""
    return labels.round_progress(_load_edges(spark, folder))


def graph_labels_converged(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vertex's label at convergence and the number of hops that label propagated."""
    return labels.propagate_until_converged(_load_edges(spark, folder))


def graph_label_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pairs of label groups still connected by an edge after five rounds."""
    graph = _load_edges(spark, folder)
    return labels.label_links(graph, labels.propagate_labels(graph))


def graph_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vertex's connected component and that component's size."""
    return add_component_sizes(connected_components(_load_edges(spark, folder)))


def graph_components_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vertex's component before and after merging an incremental batch of edges."""
    raw_edges = table(spark, folder, "graph_edges")
    is_new = F.col("received_at") >= F.lit(DELIVERY_START).cast("timestamp_ntz")
    state = CurrentComponents(spark, make_scratch_path(spark, "current-components"))
    state.merge(edges.valid_edges(raw_edges.filter(~is_new)))
    old_components = state.components().withColumnRenamed("component", "old_component")
    state.merge(edges.valid_edges(raw_edges.filter(is_new)))
    return old_components.join(state.components(), "id", "right")


def graph_component_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each connected component's size and its distinct label count after five rounds."""
    return structure.component_summary(_load_edges(spark, folder))


def graph_largest_component(spark: SparkSession, folder: str) -> DataFrame:
    """Export the largest component as a matrix with contiguous indices and return its entries."""
    output = make_scratch_path(spark, "largest-component")
    return conversions.export_largest_component(_load_edges(spark, folder), output)


def graph_strong_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vertex's strongly connected component and that component's size."""
    return add_component_sizes(strong_components(_load_edges(spark, folder)))


def graph_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Run community detection and return each vertex's community."""
    return communities(_load_edges(spark, folder))


def graph_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the edge table for one-way edges, undeclared vertices, self-loops and duplicates."""
    return structure.profile_edges(table(spark, folder, "graph_edges"))


def graph_degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count vertices per degree to help identify hubs."""
    return structure.degree_distribution(_load_edges(spark, folder))


def graph_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vertex's triangle count and local clustering coefficient."""
    return structure.count_triangles(_load_edges(spark, folder))


def graph_hop_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vertex's hop distance from its component's lowest-id vertex, and its parent on that path."""
    return paths.hop_distances(_load_edges(spark, folder))


def approx_graph_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many vertices each vertex's label can reach within five rounds."""
    return paths.approximate_reach(_load_edges(spark, folder))


def graph_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vertex's PageRank score after ten iterations."""
    return pagerank(_load_edges(spark, folder), 10)


def graph_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vertex's k-core number, which separates the graph's dense cores from its periphery."""
    return core_numbers(_load_edges(spark, folder))


def graph_link_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Run the link prediction job on the adjacency files and return the top five suggestions per vertex."""
    source = unpack_lines(table(spark, folder, "adjacency_lines"))
    output = make_scratch_path(spark, "suggestions")
    return graph_jobs.graph_link_suggestions(spark, source, output, line_sep=LINE_FEED)


def graph_cut_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cut vertex (articulation point) job on the adjacency files and return its output."""
    source = unpack_lines(table(spark, folder, "adjacency_lines"))
    output = make_scratch_path(spark, "cut-vertices")
    return graph_jobs.graph_cut_vertices(spark, source, output, line_sep=LINE_FEED)


def stream_graph_component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all edges as a stream and return the final size of each connected component."""
    job = RunningComponents(spark, make_scratch_path(spark, "running-components"))
    return replay_tables(job, table(spark, folder, "graph_edges"))


def _load_edges(spark: SparkSession, folder: str) -> DataFrame:
    return edges.valid_edges(table(spark, folder, "graph_edges"))


def _load_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    return filter_valid_rows(parse_adjacency(table(spark, folder, "adjacency_lines")))
