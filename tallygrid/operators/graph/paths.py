"""Hop distances and reachability estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.operators.graph.components import connected_components
from tallygrid.operators.graph.edges import symmetrize_edges, add_self_loops
from tallygrid.operators.graph.frontier import to_unit_links, settle, add_shortcuts
from tallygrid.operators.graph.labels import DEFAULT_ROUNDS
from tallygrid.operators.graph.messages import CHECKPOINT_INTERVAL
from tallygrid.operators.skew import PinnedTable
from tallygrid.storage.scratch import ScratchSpace, materialize


def hop_distances(edges: DataFrame) -> DataFrame:
    """Return a breadth-first tree of every component, ignoring direction, as ``id, root, hops, parent``.

    The root is the component's smallest id, and a vertex's parent is its smallest neighbour one hop
    closer to the root. All components are searched at once.
    """
    components = connected_components(edges)
    roots = components.filter(F.col("id") == F.col("component")).withColumn(
        "label", F.lit(0)
    )
    with ScratchSpace(edges.sparkSession, "shortcuts") as scratch:
        tree = settle(
            add_shortcuts(to_unit_links(symmetrize_edges(edges)), scratch), roots
        )
    return components.join(tree, "id").select(
        "id", F.col("component").alias("root"), "hops", "parent"
    )


def approximate_reach(
    edges: DataFrame, steps: int = DEFAULT_ROUNDS, precision: int = 10
) -> DataFrame:
    """Estimate how many vertices each ``id`` reaches in at most ``steps`` hops, including itself.

    Each vertex keeps a HyperLogLog sketch of ``2 ** precision`` registers and merges those of its
    out-neighbours once per step (Boldi, Rosa and Vigna, "HyperANF", 2011). The state has a fixed size
    per vertex; the standard error is about ``1.04 / sqrt(2 ** precision)``.
    """
    if steps < 1:
        raise ValueError(f"the number of steps must be at least 1, but is {steps}")
    edges_with_loops = add_self_loops(edges)
    src_id = F.col("src").alias("id")
    sketches = edges_with_loops.groupBy(src_id).agg(
        F.hll_sketch_agg("dst", precision).alias("sketch")
    )
    with (
        PinnedTable(edges_with_loops, "dst", distinct=True) as links,
        ScratchSpace(edges.sparkSession, "sketches") as scratch,
    ):
        for step in range(1, steps):
            if step % CHECKPOINT_INTERVAL == 0:
                sketches, _ = scratch.advance(sketches)
            neighbour_sketches = links.join(sketches.withColumnRenamed("id", "dst"))
            sketches = neighbour_sketches.groupBy(src_id).agg(
                F.hll_union_agg("sketch").alias("sketch")
            )
        reach = sketches.select("id", F.hll_sketch_estimate("sketch").alias("reach"))
        return materialize(reach, "reach")
