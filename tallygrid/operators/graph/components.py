"""Connected components, ignoring edge direction. Each component is labelled by its smallest vertex id."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallygrid.operators.graph.edges import ENDPOINT_COLUMNS, vertices
from tallygrid.operators.kernels import local_roots
from tallygrid.operators.ordering import number_rows
from tallygrid.operators.relational import group_count, union_all
from tallygrid.operators.skew import lookup, lookup_each
from tallygrid.partitioning import rebalance
from tallygrid.storage.scratch import ScratchSpace

# Approximate limit on the edges a task holds in memory at once, regardless of partition size.
EDGES_PER_PASS = 4_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the ``component`` of each vertex ``id`` by iterative graph contraction.

    At each level, edges are partitioned by one endpoint, chosen with a newly seeded hash. Each task finds
    its local components and labels them by their smallest id. A vertex that appears in several tasks
    connects their components, and those edges form the next, smaller graph. The number of levels is
    logarithmic in the graph's size, regardless of its diameter, and the edges of a high-degree vertex
    can be split across any number of tasks.
    """
    endpoints = (F.col("src").cast("bigint"), F.coalesce("dst", "src").cast("bigint"))
    remaining_edges = edges.select(*endpoints).toDF(*ENDPOINT_COLUMNS)
    n_links = 0
    levels = []
    needs_merge = F.col("root") != F.col("component")
    with ScratchSpace(edges.sparkSession, "components") as scratch:
        while n_links or not levels:
            local_components = _find_local_components(
                remaining_edges, n_links, seed=len(levels)
            )
            local_components, metrics = scratch.save_and_measure(
                local_components, n_links=F.count_if(needs_merge)
            )
            levels.append(local_components.filter("is_first").select("id", "component"))
            remaining_edges = (
                local_components.filter(needs_merge)
                .select("root", "component")
                .toDF(*ENDPOINT_COLUMNS)
                .distinct()
            )
            n_links = metrics["n_links"]
        components = scratch.save(compose(levels)) if len(levels) > 1 else levels[0]
        scratch.keep_last()
    return components


def compose(levels: Sequence[DataFrame]) -> DataFrame:
    """Compose ``id, component`` mappings, each of which may relabel the components of the previous one."""
    result = levels[-1]
    for level in reversed(levels[:-1]):
        result = rename(level, ["component"], result)
    return result


def rename(df: DataFrame, columns: Sequence[str], components: DataFrame) -> DataFrame:
    """Replace each vertex id in ``columns`` with its component. Unmatched vertices keep their ids."""
    joined = lookup_each(df, components.select("id", "component"), columns, "left")
    replacements = {
        column: F.coalesce(f"{column}_component", column) for column in columns
    }
    return joined.withColumns(replacements).select(*df.columns)


def contract(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their components."""
    return rename(edges, ENDPOINT_COLUMNS, components)


def add_component_sizes(components: DataFrame) -> DataFrame:
    """Add the ``size`` of each vertex's component."""
    with_sizes = lookup(components, group_count(components, "component"), "component")
    return with_sizes.select("id", "component", "size")


def component_changes(
    affected_vertices: DataFrame, new_edges: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Compute incremental component updates from new edges, as ``id, component, is_vertex`` rows.

    ``affected_vertices`` holds the ``id, component`` of each existing vertex in those edges. The result has one
    row per new vertex, and one with the new label of each component merged into another. Only the new edges
    are contracted, along with an edge from each affected vertex to its component. Existing edges are not
    needed, and reprocessing them has no effect.
    """
    membership_edges = scratch.save(
        affected_vertices.select("id", "component").toDF(*ENDPOINT_COLUMNS)
    )
    merged = connected_components(union_all(new_edges, membership_edges))
    new_vertices = merged.join(vertices(membership_edges), "id", "left_anti")
    relabelled = merged.join(
        membership_edges.select(F.col("dst").alias("id")).distinct(), "id"
    ).filter("id <> component")
    return union_all(
        new_vertices.withColumn("is_vertex", F.lit(True)),
        relabelled.withColumn("is_vertex", F.lit(False)),
    )


def chain_changes(changes: Sequence[DataFrame]) -> DataFrame:
    """Merge successive ``component_changes`` results into a single change set."""
    merged = changes[0]
    for change_set in changes[1:]:
        merged = union_all(
            rename(merged, ["component"], change_set.filter("NOT is_vertex")),
            change_set,
        )
    return merged


def number_largest_component(edges: DataFrame) -> DataFrame:
    """Return each vertex ``id`` in the largest component with a zero-based ``number`` in id order.

    Ties in component size are broken by the smallest id.
    """
    components = connected_components(edges)
    largest = (
        group_count(components, "component")
        .orderBy(F.desc("size"), "component")
        .limit(1)
    )
    members = components.join(F.broadcast(largest), "component", "left_semi").select(
        "id"
    )
    return number_rows(members, "id", "number")


def adjacency_matrix(edges: DataFrame, vertex_indices: DataFrame) -> DataFrame:
    """Build the symmetric adjacency matrix of the indexed vertices as ``i, j, src, dst`` rows."""
    indexed_edges = lookup_each(
        edges.filter(F.col("src") != F.col("dst")), vertex_indices, ENDPOINT_COLUMNS
    )
    entry = ("src_number", "dst_number", "src", "dst")
    transposed = ("dst_number", "src_number", "dst", "src")
    return indexed_edges.select(
        F.stack(F.lit(2), *entry, *transposed).alias("i", "j", *ENDPOINT_COLUMNS)
    ).distinct()


def _find_local_components(edges: DataFrame, n_links: int, seed: int) -> DataFrame:
    """Return each task's local ``root`` for each ``id``, with the vertex's smallest root as ``component``.

    ``is_first`` marks one row per vertex. A vertex has at most one row per pass of a task.
    """
    src_is_owner = F.xxhash64("src", F.lit(seed)) > F.xxhash64("dst", F.lit(seed))
    keyed_edges = edges.withColumn(
        "owner", F.when(src_is_owner, F.col("src")).otherwise(F.col("dst"))
    )
    vertex_window = Window.partitionBy("id").orderBy("root")
    return (
        rebalance(keyed_edges, "owner", at_least=2 * n_links // EDGES_PER_PASS)
        .drop("owner")
        .mapInArrow(
            partial(local_roots, limit=EDGES_PER_PASS), "id bigint, root bigint"
        )
        .select(
            "*",
            F.first("root").over(vertex_window).alias("component"),
            (F.row_number().over(vertex_window) == 1).alias("is_first"),
        )
    )
