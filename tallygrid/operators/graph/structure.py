"""Structural statistics and data quality profiling for graphs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numeric import truncating_div
from tallygrid.operators.graph.components import connected_components
from tallygrid.operators.graph.edges import ENDPOINT_COLUMNS, to_undirected_edges
from tallygrid.operators.graph.labels import DEFAULT_ROUNDS, propagate_labels
from tallygrid.operators.skew import lookup, lookup_each
from tallygrid.storage.scratch import materialize


def degrees(edges: DataFrame) -> DataFrame:
    """Count each vertex's distinct neighbours, excluding itself, by direction: ``out``, ``in`` and ``any``."""
    src, dst = F.col("src"), F.coalesce("dst", "src")
    pairs = edges.groupBy(
        F.least(src, dst).alias("low"), F.greatest(src, dst).alias("high")
    ).agg(F.bool_or(src < dst).alias("up"), F.bool_or(src > dst).alias("down"))
    endpoints = F.stack(F.lit(2), "low", "up", "down", "high", "down", "up")
    return (
        pairs.select(endpoints.alias("id", "sends", "receives"))
        .groupBy("id")
        .agg(
            F.count_if("sends").alias("out"),
            F.count_if("receives").alias("in"),
            F.count_if(F.col("sends") | F.col("receives")).alias("any"),
        )
    )


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Return the vertex count and smallest vertex id for each direction and degree."""
    return (
        degrees(edges)
        .unpivot("id", ["out", "in", "any"], "direction", "degree")
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("n_vertices"), F.min("id").alias("first_id"))
    )


def profile_edges(raw_edges: DataFrame) -> DataFrame:
    """Return one row counting the data quality issues that affect labelling in a raw edge table.

    ``src`` may be null. The table is scanned once and aggregated by vertex pair, then by vertex, then globally.
    """
    src = F.col("src")
    dst = F.when(F.col("src").isNotNull(), F.col("dst"))
    pairs = raw_edges.groupBy(
        F.least(src, dst).alias("low"), F.greatest(src, dst).alias("high")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count(dst).alias("n_listed"),
        *(
            F.least(F.count_if(condition), F.lit(1)).alias(name)
            for name, condition in (
                ("up", src < dst),
                ("down", src > dst),
                ("loop", src == dst),
            )
        ),
    )
    forward = F.col("up")
    backward = F.col("down")
    self_loop = F.col("loop")
    is_low_endpoint = F.col("end") == 0
    pair_metrics = {
        "n_rows": F.col("n_rows"),
        "n_edges": forward + backward + self_loop,
        "n_self_loops": self_loop,
        "n_one_way": F.abs(forward - backward),
        "n_repeats": F.col("n_listed") - forward - backward - self_loop,
    }
    is_source = (F.col("low") == F.col("high")) | (
        F.when(is_low_endpoint, forward).otherwise(backward) == 1
    )
    endpoints = pairs.select(
        "*", F.posexplode(F.array("low", "high")).alias("end", "id")
    )
    by_vertex = endpoints.groupBy("id").agg(
        F.bool_or(is_source).alias("declared"),
        F.bool_or(F.col("low") != F.col("high")).alias("linked"),
        *(
            F.sum(F.when(is_low_endpoint, count)).alias(name)
            for name, count in pair_metrics.items()
        ),
    )
    return by_vertex.agg(
        _total("n_rows").alias("n_rows"),
        _total(F.when(F.col("id").isNull(), F.col("n_rows"))).alias("n_invalid"),
        F.count("id").alias("n_vertices"),
        F.count_if(~F.col("declared")).alias("n_undeclared"),
        F.count_if(~F.col("linked")).alias("n_isolated"),
        *(_total(name).alias(name) for name in pair_metrics if name != "n_rows"),
    )


def component_summary(edges: DataFrame, rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """Return each component's size, maximum degree and distinct label count after ``rounds`` of propagation."""
    vertex_stats = connected_components(edges).join(degrees(edges), "id")
    return (
        vertex_stats.join(propagate_labels(edges, rounds), "id")
        .groupBy("component")
        .agg(
            F.count("*").alias("n_vertices"),
            truncating_div(F.sum("any"), 2).alias("n_edges"),
            F.max("any").alias("max_degree"),
            F.count_distinct("label").alias("n_labels"),
        )
    )


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return each vertex's ``degree``, ``n_triangles`` and ``clustering`` coefficient, ignoring direction.

    Every link is oriented towards its higher-degree endpoint. With m links, this bounds out-degrees by
    sqrt(2m) and leaves hubs with almost no outgoing links. Each triangle is found exactly once, by
    intersecting the adjacency lists of a link's endpoints; neighbour pairs are never enumerated.
    """
    vertex_degrees = materialize(
        degrees(edges).select("id", F.col("any").alias("degree")), "degrees"
    )
    links = lookup_each(
        materialize(to_undirected_edges(edges), "links"),
        vertex_degrees,
        ENDPOINT_COLUMNS,
    )
    is_src_lower = F.col("src_degree") <= F.col("dst_degree")
    lower = F.when(is_src_lower, F.col("src")).otherwise(F.col("dst"))
    higher = F.when(is_src_lower, F.col("dst")).otherwise(F.col("src"))
    adjacency = links.groupBy(lower.alias("first")).agg(
        F.collect_list(higher).alias("after_first")
    )
    adjacency = materialize(adjacency, "neighbours-ahead")

    candidate_links = adjacency.filter(F.size("after_first") > 1).withColumn(
        "second", F.explode("after_first")
    )
    triangles = lookup(
        candidate_links, adjacency.toDF("second", "after_second"), "second"
    ).select(
        "first",
        "second",
        F.explode(F.array_intersect("after_first", "after_second")).alias("third"),
    )
    triangle_vertices = triangles.select(
        F.explode(F.array("first", "second", "third")).alias("id")
    )
    triangle_counts = triangle_vertices.groupBy("id").agg(
        F.count("*").alias("n_triangles")
    )

    degree = F.col("degree")
    clustering = F.when(
        degree > 1, F.col("n_triangles") / (degree * (degree - 1.0) / 2)
    )
    vertex_stats = vertex_degrees.join(triangle_counts, "id", "left").fillna(
        0, "n_triangles"
    )
    return vertex_stats.withColumn("clustering", clustering.otherwise(0.0))


def _total(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))
