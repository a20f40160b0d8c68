"""Modularity-based community detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.operators.graph.components import compose, connected_components, contract
from tallygrid.operators.graph.edges import (
    ENDPOINT_COLUMNS,
    symmetrize_edges,
    to_undirected_edges,
    vertices,
)
from tallygrid.operators.skew import lookup_each
from tallygrid.storage.scratch import ScratchSpace


def communities(edges: DataFrame, min_gain: float = 0.02) -> DataFrame:
    """Assign each vertex ``id`` a ``community``, labelled by its smallest id. Edge direction is ignored.

    Starting from singletons, each community selects the neighbour that gives the largest modularity
    gain when merged. All merges are applied at once, and the graph is contracted. This repeats
    until a level gains no more than ``min_gain``; a level that reduces modularity is rolled back. Only
    adjacent communities merge, so each community is connected.
    """
    singletons = vertices(edges).withColumn("component", F.col("id"))
    weighted_edges = symmetrize_edges(to_undirected_edges(edges)).withColumn(
        "weight", F.lit(1.0)
    )
    levels, previous_modularity = [singletons], -1.0
    with ScratchSpace(edges.sparkSession, "communities") as scratch:
        while True:
            internal_weight = F.when(
                F.col("src") == F.col("dst"), F.col("weight")
            ).otherwise(0.0)
            weighted_edges, weight_metrics = scratch.advance(
                weighted_edges, total=F.sum("weight"), inside=F.sum(internal_weight)
            )
            total_weight = weight_metrics["total"]
            if not total_weight:
                break
            volumes, volume_metrics = scratch.save_and_measure(
                weighted_edges.groupBy("src").agg(F.sum("weight").alias("volume")),
                squares=F.sum(F.pow("volume", 2)),
            )
            modularity = (
                weight_metrics["inside"] / total_weight
                - volume_metrics["squares"] / total_weight**2
            )
            if modularity < previous_modularity:
                levels.pop()
            if modularity <= previous_modularity + min_gain:
                break
            previous_modularity = modularity
            levels.append(
                connected_components(
                    _find_best_merge_targets(weighted_edges, volumes, total_weight)
                )
            )
            contracted_edges = contract(weighted_edges, levels[-1])
            weighted_edges = contracted_edges.groupBy("src", "dst").agg(
                F.sum("weight").alias("weight")
            )
    return compose(levels).withColumnRenamed("component", "community")


def _find_best_merge_targets(
    edges: DataFrame, volumes: DataFrame, total_weight: float
) -> DataFrame:
    """Find the neighbour ``dst`` with the largest positive modularity gain for each ``src``, breaking ties by hash."""
    edges = lookup_each(
        edges.filter(F.col("src") != F.col("dst")), volumes, ENDPOINT_COLUMNS
    )
    gain = F.col("weight") - F.col("src_volume") * F.col("dst_volume") / total_weight
    sort_key = F.struct(gain, F.xxhash64("src", "dst"))
    return (
        edges.filter(gain > 0)
        .groupBy("src")
        .agg(F.max_by("dst", sort_key).alias("dst"))
    )
