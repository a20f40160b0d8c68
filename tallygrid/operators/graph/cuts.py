"""Cut vertices (articulation points): vertices whose removal disconnects their component.

The algorithm works with any spanning forest, not just a depth-first one; see Tarjan and Vishkin, "An Efficient
Parallel Biconnectivity Algorithm" (1985), and Dong, Wang, Gu and Sun, "Provably Fast and Space-Efficient Parallel
Biconnectivity" (2023). No step needs a number of rounds proportional to path length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.operators.graph.components import connected_components, rename
from tallygrid.operators.graph.edges import ENDPOINT_COLUMNS, to_undirected_edges
from tallygrid.operators.graph.forests import compute_preorder_numbers, spanning_forest
from tallygrid.operators.ranges import range_extremes
from tallygrid.operators.skew import lookup, lookup_each
from tallygrid.storage.scratch import ScratchSpace, materialize


def cut_vertices(edges: DataFrame) -> DataFrame:
    """Return the ``id``, ``component``, ``n_pieces`` and ``n_cut_off`` of each cut vertex.

    Removing the vertex splits its component into ``n_pieces``. ``n_cut_off`` counts the vertices in all pieces
    except a single largest one. Edge direction, duplicate edges and self-loops are ignored.

    A subtree ``is_fenced`` if none of its edges leaves its parent's subtree. The parent edges of all other
    subtrees, together with the cross edges, connect the graph's blocks (biconnected components). When a vertex
    is removed, its child subtrees form one piece per block other than its own, and the remainder forms another.
    """
    with ScratchSpace(edges.sparkSession, "cuts") as scratch:
        undirected_edges = scratch.save(to_undirected_edges(edges))
        tree = compute_preorder_numbers(
            spanning_forest(
                undirected_edges.selectExpr("src AS i", "dst AS j", "0 AS v")
            ),
            scratch,
        )
        subtrees = tree.selectExpr("id", "first AS start", "first + size AS stop")
        undirected_edges = scratch.save(
            lookup_each(undirected_edges, subtrees, ENDPOINT_COLUMNS)
        )

        endpoints = undirected_edges.selectExpr(
            "stack(2, src_start, dst_start, dst_start, src_start) AS (position, other)"
        )
        neighbour_bounds = endpoints.groupBy("position").agg(
            F.min("other").alias("low"), F.max("other").alias("high")
        )
        children = lookup_each(tree.dropna(), subtrees, ["parent"]).join(
            range_extremes(neighbour_bounds, subtrees, scratch), "id"
        )
        is_fenced = "low >= parent_start AND high < parent_stop AS is_fenced"
        children = scratch.save(
            children.selectExpr("id", "parent", "component", "size", is_fenced)
        )

        cross_edges = undirected_edges.filter(
            "src_stop <= dst_start OR dst_stop <= src_start"
        ).select(*ENDPOINT_COLUMNS)
        blocks = connected_components(
            cross_edges.union(children.filter("NOT is_fenced").select("id", "parent"))
        )
        fenced_subtrees = children.filter("is_fenced").selectExpr(
            "*", "id AS block", "parent AS parent_block"
        )
        separable_subtrees = rename(
            fenced_subtrees, ["block", "parent_block"], blocks
        ).filter("block <> parent_block")
        pieces = separable_subtrees.groupBy("parent", "component", "block").agg(
            F.sum("size").alias("size")
        )
        piece_stats = pieces.groupBy("parent", "component").agg(
            F.count("*").alias("n_pieces"),
            F.sum("size").alias("n_below"),
            F.max("size").alias("largest"),
        )
        other_vertex_counts = tree.filter("parent IS NULL").selectExpr(
            "component", "size - 1 AS n_others"
        )
        candidates = lookup(
            scratch.save(piece_stats), other_vertex_counts, "component"
        ).selectExpr(
            "parent AS id",
            "component",
            "n_pieces + int(n_others > n_below) AS n_pieces",
            "least(n_others - largest, n_below) AS n_cut_off",
        )
        return materialize(candidates.filter("n_pieces > 1"), "cut-vertices")
