"""Views of an edge table, and conversions between edges and adjacency lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numeric import truncating_div
from tallygrid.operators.ordering import with_running_weight
from tallygrid.operators.relational import union_all
from tallygrid.storage.scratch import materialize

ENDPOINT_COLUMNS = ("src", "dst")
NEIGHBOURS_PER_LINE = 1000


def valid_edges(df: DataFrame) -> DataFrame:
    """Return ``src, dst`` for rows with a non-null source vertex."""
    return df.filter(F.col("src").isNotNull()).select("src", "dst")


def invalid_edges(df: DataFrame) -> DataFrame:
    """Return rows with a null source vertex."""
    return df.filter(F.col("src").isNull())


def vertices(edges: DataFrame) -> DataFrame:
    """Return the ``id`` of each distinct vertex in ``src`` or ``dst``."""
    return (
        edges.select(F.explode(F.array("src", "dst")).alias("id")).dropna().distinct()
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse. A row with a null ``dst`` becomes a self-loop."""
    src, dst = F.col("src"), F.coalesce("dst", "src")
    return edges.select(F.inline(F.array(_edge(src, dst), _edge(dst, src))))


def add_self_loops(edges: DataFrame) -> DataFrame:
    """Add a self-loop at every vertex, without deduplicating.

    A self-loop passes a vertex its own state, so a single join supplies all its inputs for a round.
    Several rounds can then be chained without the query plan doubling each time.
    """
    src, dst = F.col("src"), F.coalesce("dst", "src")
    return edges.select(
        F.inline(F.array(_edge(src, dst), _edge(src, src), _edge(dst, dst)))
    )


def get_canonical_pairs(edges: DataFrame) -> DataFrame:
    """Return one row per pair of adjacent vertices, with ``src < dst`` and direction flags.

    ``forward`` indicates an edge from ``src`` to ``dst``, and ``backward`` the reverse.
    """
    is_forward = F.col("src") < F.col("dst")
    return (
        edges.filter(F.col("src") != F.col("dst"))
        .groupBy(
            F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")
        )
        .agg(
            F.bool_or(is_forward).alias("forward"),
            F.bool_or(~is_forward).alias("backward"),
        )
        .withColumnsRenamed({"low": "src", "high": "dst"})
    )


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return deduplicated undirected edges with ``src < dst``, excluding self-loops."""
    return get_canonical_pairs(edges).select("src", "dst")


def explode_neighbours(adjacency: DataFrame) -> DataFrame:
    """Explode ``id, neighbours`` lists into an edge table. An empty list yields a null ``dst``."""
    return adjacency.select(
        F.col("id").alias("src"), F.explode_outer("neighbours").alias("dst")
    )


def count_edge_occurrences(adjacency: DataFrame) -> DataFrame:
    """Count each edge's occurrences as ``n_listed``. Vertices with only empty lists get a null ``dst``."""
    edge_counts = explode_neighbours(adjacency).dropna().groupBy("src", "dst").count()
    max_list_sizes = adjacency.groupBy("id").agg(
        F.max(F.size("neighbours")).alias("count")
    )
    sink_vertices = max_list_sizes.filter(F.col("count") == 0).select(
        F.col("id").alias("src"), F.lit(None).alias("dst"), "count"
    )
    return union_all(edge_counts, sink_vertices).withColumnRenamed("count", "n_listed")


def adjacency_lines(edges: DataFrame, per_line: int = NEIGHBOURS_PER_LINE) -> DataFrame:
    """Format undirected adjacency lists as ``id, chunk, line``, with distinct neighbours in ascending order.

    High-degree vertices are split across lines, numbered by ``chunk``, so line and task sizes do not grow with degree.
    """
    src, dst = F.col("src"), F.col("dst")
    symmetric_edges = materialize(symmetrize_edges(edges).distinct(), "links")
    ranked_edges = with_running_weight(
        symmetric_edges, "src", "dst", (src != dst).cast("bigint")
    )
    chunk = F.when(src == dst, 0).otherwise(
        truncating_div(F.col("weight_before"), per_line)
    )
    adjacency = ranked_edges.groupBy(
        src.alias("id"), chunk.cast("int").alias("chunk")
    ).agg(F.sort_array(F.collect_list(F.when(src != dst, dst))).alias("neighbours"))
    tokens = F.concat(F.array("id"), "neighbours").cast("array<string>")
    return adjacency.select("id", "chunk", F.array_join(tokens, ",").alias("line"))


def _edge(src: Column, dst: Column) -> Column:
    return F.struct(src.alias("src"), dst.alias("dst"))
