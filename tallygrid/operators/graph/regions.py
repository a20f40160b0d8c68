"""Graph partitioning into regions: closely connected subgraphs, each small enough to process in one task.

An algorithm that propagates updates one hop per round needs as many rounds as the graph's diameter, far too many
for a road network or a band matrix. With regions it needs about one round per region boundary that a path crosses.
See Tian, Balmin, Corsten, Tatikonda and McPherson, "From 'Think Like a Vertex' to 'Think Like a Graph'" (2013).
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygrid.functions.numeric import hash_uniform, truncating_div
from tallygrid.operators.graph.edges import ENDPOINT_COLUMNS
from tallygrid.operators.graph.forests import compute_preorder_numbers, spanning_forest
from tallygrid.operators.ordering import with_prefix_sum
from tallygrid.operators.skew import PinnedTable, lookup, lookup_each
from tallygrid.partitioning import get_shuffle_partitions
from tallygrid.storage.scratch import ScratchSpace

# Target sum of vertex degrees per region. The actual sum is always less than twice this.
ENDS_PER_REGION = 2**18

# Maximum number of regions processed per shuffle partition in a round, however many regions have updates.
REGIONS_PER_TASK = 2

# Partitioning the graph costs about this many rounds, so an algorithm that converges sooner skips it.
ROUNDS_BEFORE_REGIONS = 24

# Degrees are bucketed by powers of this factor, so that small differences do not distort the regions.
_HUB_FACTOR = 256

# Exceeds the log2 difference between any two costs, so that a hub's links sort last regardless of cost.
_OCTAVES_OF_DOUBLES = 4096


def divide(links: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Assign a ``region`` to each vertex ``id``, given materialized ``src, dst`` links with a positive cost ``v``.

    A region consists of a few connected parts of a spanning forest, so id order does not matter. The forest
    prefers low-cost links and avoids hubs, whose neighbours need not be near each other. Hubs that would
    fill over half a region are left unassigned, as are vertices adjacent only to such hubs.
    """
    degrees = (
        links.select(F.explode(F.array(*ENDPOINT_COLUMNS)).alias("id"))
        .groupBy("id")
        .agg(F.count("*").alias("degree"))
    )
    degrees = scratch.save(degrees.filter(F.col("degree") <= ENDS_PER_REGION // 2))
    degree_bucket = F.floor(
        F.log(float(_HUB_FACTOR), F.greatest("src_degree", "dst_degree"))
    )
    # Break ties by hash: on a grid, breaking them by id yields parallel branches and hence long, thin regions.
    weight = (
        degree_bucket * _OCTAVES_OF_DOUBLES
        + F.log2("v")
        + hash_uniform(0, *ENDPOINT_COLUMNS)
    )
    forest = spanning_forest(
        lookup_each(links, degrees, ENDPOINT_COLUMNS)
        .select(*ENDPOINT_COLUMNS, weight)
        .toDF("i", "j", "v")
    )
    preorder = scratch.save(
        _assign_subtrees(compute_preorder_numbers(forest, scratch).join(degrees, "id"))
    )
    subtrees = preorder.groupBy("twig").agg(
        F.min_by("stem", "first").alias("id"), F.sum("degree").alias("n_ends")
    )
    offsets = with_prefix_sum(
        subtrees.join(preorder.select("id", "first"), "id"),
        ["first", "twig"],
        F.col("n_ends"),
        "n",
    )
    regions = offsets.select(
        "twig", truncating_div(F.col("n"), ENDS_PER_REGION).alias("region")
    )
    return scratch.save(preorder.join(regions, "twig").select("id", "region"))


def _assign_subtrees(preorder: DataFrame) -> DataFrame:
    """Assign each vertex a subtree id, ``twig``. The ``stem`` of a subtree's first vertex is its attachment point.

    The preorder traversal is split into chunks of half a region. Each maximal subtree within a chunk shares
    one ``twig``; every other vertex is its own ``twig`` and ``stem``. The chunks themselves would make poor
    regions, because the traversal visits half the subtrees along a long path only when backtracking.
    """
    preorder = with_prefix_sum(preorder, ["first"], F.col("degree"), "ends_before")
    chunk_window = Window.partitionBy(
        truncating_div(F.col("ends_before"), ENDS_PER_REGION // 2)
    )
    subtree_end = F.col("first") + F.col("size") - 1
    fits_in_chunk = F.col("fits")
    return preorder.withColumn(
        "fits", subtree_end <= F.max("first").over(chunk_window)
    ).select(
        "id",
        "first",
        "degree",
        F.max(F.when(fits_in_chunk, subtree_end).otherwise(F.col("first")))
        .over(chunk_window.orderBy("first"))
        .alias("twig"),
        F.coalesce(F.when(fits_in_chunk, F.col("parent")), "id").alias("stem"),
    )


class Regions:
    """Regions of materialized ``src, dst, v`` links, computed lazily and released when the ``with`` block exits.

    Regions only speed up convergence. The caller must still send updates along the links, which also covers
    hubs and the regions that are not selected in a round.
    """

    def __init__(self, links: DataFrame) -> None:
        self._links, self._caches = links, ExitStack()
        self._tables = ScratchSpace(links.sparkSession, "regions")
        self._results = ScratchSpace(links.sparkSession, "visit")

    def __enter__(self) -> Regions:
        return self

    def __exit__(self, *exc_info: object) -> None:
        with self._tables, self._results:
            self._caches.close()

    @staticmethod
    def pay_off(round_no: int) -> bool:
        """Return whether enough rounds have run to justify using regions."""
        return round_no > ROUNDS_BEFORE_REGIONS

    def choose(self, updates: DataFrame, order: Column) -> DataFrame:
        """Select this round's ``region``s: those with an ``id`` in ``updates`` that sort first by the aggregate ``order``."""
        spark = updates.sparkSession
        active_regions = (
            self._members.join(updates).groupBy("region").agg(order.alias("order"))
        )
        top_regions = active_regions.orderBy("order", "region").limit(
            REGIONS_PER_TASK * get_shuffle_partitions(spark)
        )
        return F.broadcast(
            spark.createDataFrame(
                top_regions.select("region").toArrow(), "region bigint"
            )
        )

    def members(self, selected_regions: DataFrame) -> DataFrame:
        """Return the ``id`` and ``region`` of every vertex in the selected regions."""
        return self._members.rows.join(selected_regions, "region", "left_semi")

    def visit(
        self,
        selected_regions: DataFrame,
        vertex_df: DataFrame,
        work: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``work`` to each selected region's vertex rows and all outgoing links of its vertices.

        The result is materialized and stays valid until the next call.
        """
        grouped = vertex_df.join(self.members(selected_regions), "id").groupBy("region")
        cogrouped = grouped.cogroup(
            self._placed_links.rows.join(
                selected_regions, "region", "left_semi"
            ).groupBy("region")
        )
        return self._results.advance(
            cogrouped.applyInArrow(
                lambda vertices, links: work(vertices, links), schema
            )
        )[0]

    @cached_property
    def _division(self) -> DataFrame:
        return divide(self._links, self._tables)

    @cached_property
    def _members(self) -> PinnedTable:
        return self._caches.enter_context(PinnedTable(self._division, "id"))

    @cached_property
    def _placed_links(self) -> PinnedTable:
        region_links = self._tables.save(
            lookup(self._links, self._division.toDF("src", "region"), "src")
        )
        return self._caches.enter_context(PinnedTable(region_links, "region"))
