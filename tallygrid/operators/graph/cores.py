"""k-core decomposition: compute the core number of each vertex.

Each estimate starts at the vertex's degree and is lowered to the h-index of its neighbours' estimates until
convergence. See Montresor, De Pellegrini and Miorandi, "Distributed k-Core Decomposition" (2013).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallygrid.operators.graph.components import connected_components
from tallygrid.operators.graph.edges import symmetrize_edges
from tallygrid.operators.graph.regions import Regions
from tallygrid.operators.graph.states import VertexStateStore
from tallygrid.operators.kernels import local_cores
from tallygrid.operators.skew import PinnedTable, lookup
from tallygrid.storage.scratch import ScratchSpace, materialize

# Rounds before the first chain search. Later searches back off exponentially while they find few vertices.
ROUNDS_BEFORE_CHAINS = 8


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return each ``id`` with its ``core``: the largest k for which it is in a subgraph of minimum degree k.

    Edge direction, duplicate edges and self-loops are ignored. Isolated vertices have core number 0.

    Each vertex stores only a histogram: its neighbour count ``n`` at each ``level`` up to its own estimate,
    which keeps state small for high-degree vertices. Only vertices whose estimate dropped send messages.
    Chains, where a drop would propagate one vertex per round, are updated in one step. If convergence is still
    slow, as when a mesh is peeled layer by layer, a round propagates the drops through entire ``Regions``.
    """
    with ScratchSpace(edges.sparkSession, "cores") as scratch, VertexStateStore(
        edges.sparkSession
    ) as states:
        symmetric_edges = scratch.save(symmetrize_edges(edges).distinct())
        degrees = scratch.save(
            symmetric_edges.groupBy("src").agg(
                F.count_if(F.col("src") != F.col("dst")).alias("level")
            )
        )
        symmetric_edges = symmetric_edges.filter("src <> dst")
        with PinnedTable(symmetric_edges, "src") as pinned_edges, Regions(
            symmetric_edges.withColumn("v", F.lit(1.0))
        ) as regions:
            histograms = (
                pinned_edges.join(degrees)
                .groupBy(F.col("dst").alias("id"), "level")
                .agg(F.count("*").alias("n"))
            )
            _settle(
                histograms.withColumn("core", F.lit(None).cast("bigint")),
                pinned_edges,
                regions,
                states,
            )
        cores = (
            _select_core_rows(states.all_rows())
            .select("id", "core")
            .union(degrees.filter("level = 0"))
        )
        return materialize(
            cores.withColumn("core", F.col("core").cast("int")), "core-numbers"
        )


def _settle(
    histograms: DataFrame,
    edges: PinnedTable,
    regions: Regions,
    states: VertexStateStore,
) -> None:
    search_interval = next_search_round = ROUNDS_BEFORE_CHAINS
    with ScratchSpace(histograms.sparkSession, "chains") as scratch:
        for round_no in count(1):
            active_states, metrics = states.advance(
                _update_core_estimates(histograms),
                is_active=F.col("core") < F.col("before"),
            )
            if not metrics["n_active"]:
                return
            core_drops = edges.join(
                _select_core_rows(active_states).select(
                    F.col("id").alias("src"), "before", "core"
                )
            )
            deltas = core_drops.selectExpr(
                "dst AS id", "stack(2, before, -1, core, 1) AS (level, n)"
            )
            messages = deltas.groupBy("id", "level").agg(F.sum("n").alias("n"))
            if regions.pay_off(round_no):
                messages = messages.unionByName(
                    _propagate_within_regions(messages, regions, states),
                    allowMissingColumns=True,
                )
            if round_no == next_search_round:
                cascading_drops, metrics = scratch.advance(
                    _find_cascading_drops(
                        states.all_rows(), core_drops, edges, scratch
                    ),
                    n=F.count("*"),
                )
                messages = messages.unionByName(
                    cascading_drops.selectExpr("id", "core - 1 AS core"),
                    allowMissingColumns=True,
                )
                search_interval = (
                    ROUNDS_BEFORE_CHAINS
                    if metrics["n"] > search_interval * search_interval
                    else 2 * search_interval
                )
                next_search_round += search_interval
            histograms = (
                states.around(messages)
                .drop("before")
                .unionByName(messages, allowMissingColumns=True)
            )


def _update_core_estimates(histograms: DataFrame) -> DataFrame:
    """Set ``core`` to each vertex's h-index and merge the levels above it. ``before`` holds the previous estimate.

    A row with only a ``core`` sets an upper bound. Initially no row has one, so the degree is used instead.
    """
    vertex_window = Window.partitionBy("id")
    n_at_least = F.sum("n").over(vertex_window.orderBy(F.desc("level")))
    estimates = {
        "core": F.least(
            F.max("supported").over(vertex_window), F.min("core").over(vertex_window)
        ),
        "before": F.coalesce(
            F.max("core").over(vertex_window), F.sum("n").over(vertex_window)
        ),
    }
    return (
        histograms.withColumn(
            "supported", F.when(F.col("n").isNotNull(), F.least("level", n_at_least))
        )
        .withColumns(estimates)
        .groupBy("id", "core", "before", F.least("level", "core").alias("level"))
        .agg(F.sum("n").alias("n"))
        .filter("n > 0")
    )


def _select_core_rows(histograms: DataFrame) -> DataFrame:
    return histograms.filter("level = core")


def _propagate_within_regions(
    messages: DataFrame, regions: Regions, states: VertexStateStore
) -> DataFrame:
    """Propagate messages within the regions that receive the most, returning each lowered ``id`` and ``core``."""
    selected_regions = regions.choose(messages, -F.count("*"))
    histograms = states.around(regions.members(selected_regions)).unionByName(
        messages, allowMissingColumns=True
    )
    return regions.visit(
        selected_regions, histograms, local_cores, "id bigint, core bigint"
    )


def _find_cascading_drops(
    histograms: DataFrame,
    core_drops: DataFrame,
    edges: PinnedTable,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the ``id`` and current ``core`` of vertices whose estimate must drop once ``core_drops`` propagate.

    A vertex with exactly ``core`` supporting neighbours is critical: losing any of them lowers its estimate.
    Adjacent critical vertices with equal estimates therefore drop together.
    """
    critical_vertices = scratch.save(
        _select_core_rows(histograms).filter("n = core").select("id", "core")
    )
    targets = critical_vertices.toDF("dst", "needed")
    chain_edges = lookup(
        edges.join(critical_vertices.toDF("src", "core")), targets, "dst"
    ).filter("core = needed AND src < dst")
    chains = connected_components(chain_edges)
    affected_vertices = (
        lookup(core_drops, targets, "dst")
        .filter("core < needed AND needed <= before")
        .selectExpr("dst AS id")
    )
    affected_chains = scratch.save(
        chains.join(affected_vertices.distinct(), "id").select("component").distinct()
    )
    return (
        lookup(chains, affected_chains, "component", "left_semi")
        .join(critical_vertices, "id")
        .select("id", "core")
    )
