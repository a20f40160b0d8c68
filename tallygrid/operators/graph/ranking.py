"""Vertex ranking with PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.operators.relational import union_all
from tallygrid.operators.skew import PinnedTable
from tallygrid.storage.scratch import ScratchSpace


def pagerank(edges: DataFrame, rounds: int = 10, damping: float = 0.85) -> DataFrame:
    """Return the PageRank ``score`` of every vertex ``id`` after a fixed number of rounds.

    Scores sum to 1. Self-loops count as edges. The score of dangling vertices (those without out-neighbours)
    is redistributed evenly across all vertices, and is measured while the previous round is written.
    """
    dst = F.col("dst")
    out_degree = F.col("out_degree")
    endpoints = F.stack(F.lit(2), "src", dst.isNotNull(), dst, F.lit(False)).alias(
        "id", "sends"
    )
    state = edges.distinct().select(endpoints).dropna().groupBy("id")
    # Weights are scores scaled by the vertex count, which is not known before the first write.
    state = state.agg(
        F.count_if("sends").alias("out_degree"), F.lit(1.0).alias("weight")
    )
    dangling_share = F.coalesce(
        F.avg(F.when(out_degree == 0, F.col("weight")).otherwise(0.0)), F.lit(0.0)
    )

    with (
        PinnedTable(edges.dropna(), "src", distinct=True) as links,
        ScratchSpace(edges.sparkSession, "pagerank") as scratch,
    ):
        state, metrics = scratch.advance(
            state, stranded=dangling_share, n_vertices=F.count("*")
        )
        n_vertices = max(metrics["n_vertices"], 1)
        for _ in range(rounds):
            contributions = links.join(state.withColumnRenamed("id", "src")).select(
                dst.alias("id"),
                F.lit(0).alias("out_degree"),
                (F.col("weight") / out_degree).alias("weight"),
            )
            base_weight = 1 - damping + damping * metrics["stranded"]
            state = (
                union_all(state.withColumn("weight", F.lit(0.0)), contributions)
                .groupBy("id")
                .agg(
                    F.max(out_degree).alias("out_degree"),
                    (base_weight + damping * F.sum("weight")).alias("weight"),
                )
            )
            state, metrics = scratch.advance(state, stranded=dangling_share)
        scratch.keep_last()
    return state.select("id", (F.col("weight") / n_vertices).alias("score"))
