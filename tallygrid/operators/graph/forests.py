"""Minimum spanning forests and their depth-first preorder numbering."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numeric import truncating_div
from tallygrid.operators.graph.components import connected_components, contract, rename
from tallygrid.operators.graph.edges import ENDPOINT_COLUMNS
from tallygrid.operators.graph.lists import rank_lists
from tallygrid.operators.kernels import local_forests
from tallygrid.operators.ordering import with_prefix_sum
from tallygrid.operators.relational import union_all
from tallygrid.operators.skew import lookup
from tallygrid.partitioning import rebalance
from tallygrid.storage.scratch import ScratchSpace, materialize

# Approximate limit on the edges a task holds in memory at once, regardless of partition size.
LINKS_PER_PASS = 2_000_000

# Edges are partitioned by their smaller endpoint, in ranges of this many ids.
_IDS_PER_RANGE = 4096


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Compute the minimum spanning forest of undirected ``i, j, v`` edges, as ``i, j, v, component`` with ``i < j``.

    Edges are ordered by weight ``v``, then by endpoints, so the forest is unique. Only the lightest of any
    parallel edges is considered, and self-loops are ignored. ``component`` is the smallest id in the edge's tree.

    At each level, every task first drops the edges that close a local cycle. Each vertex then selects its
    minimum-weight edge, as in Boruvka's algorithm, and the selected edges are contracted. This at
    least halves the vertex count, regardless of path length.
    """
    endpoints = [F.least("i", "j").cast("bigint"), F.greatest("i", "j").cast("bigint")]
    remaining_edges = (
        edges.filter("i <> j")
        .select(*endpoints, F.col("v").cast("double") + 0.0, *endpoints)
        .toDF("i", "j", "v", *ENDPOINT_COLUMNS)
    )
    prune_edges = partial(local_forests, limit=LINKS_PER_PASS)
    schema = f"{remaining_edges.schema.toDDL()}, pass bigint"
    forest_parts = []
    with ScratchSpace(edges.sparkSession, "forest") as scratch, ScratchSpace(
        edges.sparkSession, "level"
    ) as level_scratch:
        while True:
            partitioned_edges = rebalance(
                remaining_edges.withColumn(
                    "range", truncating_div(F.least(*ENDPOINT_COLUMNS), _IDS_PER_RANGE)
                ),
                "range",
            )
            pruned_edges = partitioned_edges.drop("range").mapInArrow(
                prune_edges, schema
            )
            remaining_edges, metrics = level_scratch.advance(
                pruned_edges, first=F.min("pass"), last=F.max("pass")
            )
            if metrics["first"] == metrics["last"]:
                break
            min_edge = F.min(F.struct("v", "i", "j", *ENDPOINT_COLUMNS)).alias("link")
            selected_edges = (
                remaining_edges.withColumn("id", F.explode(F.array(*ENDPOINT_COLUMNS)))
                .groupBy("id")
                .agg(min_edge)
            )
            forest_parts.append(
                scratch.save(selected_edges.select("link.*").distinct())
            )
            remaining_edges = contract(
                remaining_edges.drop("pass"), connected_components(forest_parts[-1])
            ).filter("src <> dst")
        forest = union_all(
            *(part.select("i", "j", "v") for part in [*forest_parts, remaining_edges])
        )
        components = connected_components(
            forest.select("i", "j").toDF(*ENDPOINT_COLUMNS)
        )
        return materialize(
            rename(
                forest.withColumn("component", F.col("i")), ["component"], components
            ),
            "forest",
        )


def compute_preorder_numbers(forest: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Root each tree of a ``spanning_forest`` at its ``component`` and return ``id, component, parent, first, size``.

    ``first`` is the vertex's zero-based preorder number across all trees, so its subtree covers
    the range ``[first, first + size)``. A root's parent is null.

    The order comes from an Euler tour, which leaves each vertex by the edge following the one it arrived
    on. Tour positions are computed by list ranking, so the cost does not depend on tree depth.
    """
    arcs = forest.selectExpr("component", "stack(2, i, j, j, i) AS (src, dst)")
    arcs = scratch.save(with_prefix_sum(arcs, ENDPOINT_COLUMNS, F.lit(1), "id"))
    arc_bounds = scratch.save(
        arcs.groupBy("src").agg(
            F.min("id").alias("lowest"), F.max("id").alias("highest")
        )
    )
    arcs_with_bounds = lookup(arcs, arc_bounds, "src")
    outgoing = arcs_with_bounds.selectExpr(
        *ENDPOINT_COLUMNS,
        "id",
        "if(id = lowest AND src = component, NULL, id) AS before",
    )
    incoming = arcs_with_bounds.selectExpr(
        "dst AS src",
        "src AS dst",
        "CASE WHEN id < highest THEN id + 1 WHEN src <> component THEN lowest END AS after",
    )
    tour = arcs.join(
        rank_lists(outgoing.join(incoming, list(ENDPOINT_COLUMNS)), scratch), "id"
    )
    visits = tour.groupBy(F.col("src").alias("id"), "component").agg(
        F.min("position").alias("entered"),
        F.max("position").alias("left"),
        F.max_by("dst", "position").alias("parent"),
    )
    visits = scratch.save(visits)
    non_roots = visits.filter("id <> component").withColumn(
        "size", truncating_div(F.col("left") - F.col("entered"), 2) + 1
    )
    roots = visits.groupBy("component").agg(F.count("*").alias("size"))
    roots = roots.selectExpr("*", "component AS id", "0L AS entered")
    vertices = non_roots.drop("left").unionByName(roots, allowMissingColumns=True)
    return scratch.save(
        with_prefix_sum(vertices, ["component", "entered"], F.lit(1), "first").drop(
            "entered"
        )
    )
