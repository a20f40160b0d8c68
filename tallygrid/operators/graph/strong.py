"""Strongly connected components: groups of vertices that are mutually reachable along directed edges."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.operators.graph.components import connected_components, contract
from tallygrid.operators.graph.edges import (
    ENDPOINT_COLUMNS,
    get_canonical_pairs,
    vertices,
)
from tallygrid.operators.graph.frontier import to_unit_links, settle
from tallygrid.operators.relational import union_all
from tallygrid.operators.skew import lookup, lookup_each
from tallygrid.session import run_concurrently
from tallygrid.storage.scratch import ScratchSpace

# Trimming continues while a pass removes more than this fraction of the arcs.
_MIN_TRIM_FRACTION = 0.1


def strong_components(edges: DataFrame) -> DataFrame:
    """Return the strongly connected ``component`` of every vertex ``id``, identified by its smallest id.

    Cycle detection takes one round per hop, so the graph's size and depth are first reduced by two
    contractions that need only a few rounds. Vertices connected by bidirectional links are merged.
    So is each linear chain of vertices with in-degree and out-degree 1, since either the whole chain
    lies on a cycle or none of it does.
    """
    src, dst = F.col("src"), F.col("dst")
    with ScratchSpace(edges.sparkSession, "strong") as scratch:
        pairs = scratch.save(get_canonical_pairs(edges))
        is_bidirectional = F.col("forward") & F.col("backward")
        groups = connected_components(pairs.filter(is_bidirectional))
        one_way_edges = pairs.filter(~is_bidirectional).select(
            F.when(F.col("forward"), src).otherwise(dst).alias("src"),
            F.when(F.col("forward"), dst).otherwise(src).alias("dst"),
        )
        arcs = scratch.save(
            contract(one_way_edges, groups).filter(src != dst).distinct()
        )

        chains = _find_linear_chains(arcs)
        contracted_arcs = scratch.save(contract(arcs, chains).filter(src != dst))
        cycle_arcs = _find_cycle_arcs(contracted_arcs, scratch)
        acyclic_chains = contracted_arcs.select(src.alias("component")).subtract(
            cycle_arcs.select(src).distinct()
        )
        cyclic_chains = lookup(chains, acyclic_chains, "component", "left_anti")

        singletons = vertices(edges).withColumn("component", F.col("id"))
        membership_edges = union_all(singletons, groups, cyclic_chains).toDF(
            "src", "dst"
        )
        return connected_components(union_all(membership_edges, cycle_arcs))


def _degrees(arcs: DataFrame) -> DataFrame:
    """Return the in-degree ``n_in`` and out-degree ``n_out`` of each ``id``."""
    endpoints = arcs.select(F.posexplode(F.array("src", "dst")).alias("end", "id"))
    is_dst = F.col("end") == 1
    return endpoints.groupBy("id").agg(
        F.count_if(is_dst).alias("n_in"), F.count_if(~is_dst).alias("n_out")
    )


def _find_linear_chains(arcs: DataFrame) -> DataFrame:
    """Return ``id, component`` for chains of vertices with in-degree and out-degree 1."""
    chain_vertices = _degrees(arcs).filter("n_in = 1 AND n_out = 1").select("id")
    return connected_components(
        lookup_each(arcs, chain_vertices, ENDPOINT_COLUMNS, "left_semi")
    )


def _find_cycle_arcs(arcs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the arcs that lie on a cycle.

    Each vertex is labelled with its minimum-rank ancestor and its minimum-rank descendant. An arc whose
    endpoints differ on either is not on a cycle. If both labels are the same vertex at both endpoints,
    the arc shares a cycle with that vertex. The search repeats on the subgraph of unresolved arcs.
    """
    ranks_match = (F.col("src_up") == F.col("dst_up")) & (
        F.col("src_down") == F.col("dst_down")
    )
    is_on_cycle = F.col("src_up") == F.col("src_down")
    cycle_arcs = [arcs.limit(0)]
    while (arcs := _trim_sources_and_sinks(arcs, scratch)) is not None:
        ranked = lookup_each(
            arcs, scratch.save(_propagate_min_ranks(arcs)), ENDPOINT_COLUMNS
        ).filter(ranks_match)
        flagged = scratch.save(
            ranked.select(*ENDPOINT_COLUMNS, is_on_cycle.alias("on_cycle"))
        )
        cycle_arcs.append(flagged.filter("on_cycle").select(*ENDPOINT_COLUMNS))
        arcs = flagged.filter("NOT on_cycle").select(*ENDPOINT_COLUMNS)
    return union_all(*cycle_arcs)


def _trim_sources_and_sinks(arcs: DataFrame, scratch: ScratchSpace) -> DataFrame | None:
    """Iteratively remove most arcs incident to source or sink vertices. Return None if no arcs remain."""
    n_arcs, prev_n_arcs = arcs.count(), float("inf")
    while 0 < n_arcs < (1 - _MIN_TRIM_FRACTION) * prev_n_arcs:
        internal_ids = scratch.save(
            _degrees(arcs).filter("n_in > 0 AND n_out > 0").select("id")
        )
        arcs, metrics = scratch.save_and_measure(
            lookup_each(arcs, internal_ids, ENDPOINT_COLUMNS, "left_semi"),
            n=F.count("*"),
        )
        prev_n_arcs, n_arcs = n_arcs, metrics["n"]
    return arcs.select(*ENDPOINT_COLUMNS) if n_arcs else None


def _propagate_min_ranks(arcs: DataFrame) -> DataFrame:
    """Return each ``id`` with the minimum rank among its ancestors (``up``) and its descendants (``down``).

    The rank is a hash that is collision-free for 64-bit ids. Ranking by the id itself would resolve
    only one component per pass on a path with ascending ids.
    """
    seeds = vertices(arcs).withColumn("label", F.xxhash64("id"))
    searches = (
        partial(settle, to_unit_links(edges), seeds)
        for edges in (arcs, arcs.toDF("dst", "src"))
    )
    ancestor_ranks, descendant_ranks = (
        df.select("id", "label")
        for df in run_concurrently(arcs.sparkSession, *searches)
    )
    return ancestor_ranks.toDF("id", "up").join(
        descendant_ranks.toDF("id", "down"), "id"
    )
