"""Single-target shortest paths over directed links with positive costs."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numeric import is_false_or_null
from tallygrid.operators.graph.edges import ENDPOINT_COLUMNS
from tallygrid.operators.graph.regions import Regions
from tallygrid.operators.graph.states import VertexStateStore
from tallygrid.operators.kernels import local_routes
from tallygrid.operators.skew import PinnedTable, lookup_each
from tallygrid.storage.scratch import ScratchSpace, materialize

_STATE_SCHEMA = "id bigint, cost double, sent double"


def find_shortest_paths(cells: DataFrame, target: int = 0) -> DataFrame:
    """Return each index of the ``i, j, v`` cells as ``id``, with its minimum ``cost`` to the target and ``next_id``.

    A positive off-diagonal cell is a link from i to j. Costs are summed in double precision starting from
    the target, so they match Dijkstra's algorithm bit for bit. ``next_id`` is the smallest next hop on a
    shortest path. Both are null if the target is unreachable; the target itself has 0 and null.

    Vertices are relaxed in buckets of increasing cost, so that few are relaxed twice (Meyer and Sanders,
    "Delta-Stepping", 2003). Each round shuffles only recently updated vertices. A long-running search
    also traverses whole ``Regions`` in one round, so paths may have any number of links.
    """
    spark = cells.sparkSession
    with ScratchSpace(spark, "routes") as scratch:
        cells = scratch.save(cells)
        # Reverse the links, because the search starts from the target.
        links = cells.filter("v > 0 AND i <> j").selectExpr(
            "bigint(j) AS src", "bigint(i) AS dst", "double(v) AS v"
        )
        links, metrics = scratch.save_and_measure(links, typical=F.avg("v"))
        with PinnedTable(links, "src") as pinned, Regions(
            links
        ) as regions, VertexStateStore(spark) as states:
            _run_delta_stepping(
                spark.range(target, target + 1),
                pinned,
                regions,
                states,
                width=2 * (metrics["typical"] or 0.0),
            )
            costs = scratch.save(states.all_rows().select("id", "cost"))
        shortest_path_links = lookup_each(links, costs, ENDPOINT_COLUMNS).filter(
            "src_cost + v = dst_cost"
        )
        next_hops = shortest_path_links.groupBy(F.col("dst").alias("id")).agg(
            F.min("src").alias("next_id")
        )
        vertices = cells.select(F.explode(F.array("i", "j")).alias("id")).distinct()
        return materialize(
            vertices.join(costs, "id", "left").join(next_hops, "id", "left"), "routes"
        )


def _run_delta_stepping(
    seeds: DataFrame,
    links: PinnedTable,
    regions: Regions,
    states: VertexStateStore,
    width: float,
) -> None:
    """Relax links until every ``cost`` has been ``sent``. Each bucket covers at least half of the pending vertices."""
    is_pending = is_false_or_null(F.col("sent") == F.col("cost"))
    pending_cost = F.when(is_pending, F.col("cost"))
    bucket_end = F.greatest(
        F.min(pending_cost) + width, F.percentile_approx(pending_cost, 0.5, 100)
    )
    state_df = seeds.selectExpr("id", "0D AS cost", "double(NULL) AS sent")
    for round_no in count(1):
        active, metrics = states.advance(state_df, is_pending, bucket_end=bucket_end)
        if not metrics["n_active"]:
            return
        is_in_bucket = F.col("cost") <= metrics["bucket_end"]
        outgoing_links = links.join(
            active.filter(is_in_bucket).selectExpr("id AS src", "cost")
        )
        messages = outgoing_links.groupBy(F.col("dst").alias("id")).agg(
            F.min(F.col("cost") + F.col("v")).alias("cost")
        )
        if regions.pay_off(round_no):
            region_updates = regions.visit(
                regions.choose(active, F.min("cost")),
                active,
                local_routes,
                _STATE_SCHEMA,
            )
            messages = messages.unionByName(region_updates, allowMissingColumns=True)
        current = states.around(messages).withColumn(
            "sent", F.when(is_in_bucket, F.col("cost")).otherwise(F.col("sent"))
        )
        candidates = current.unionByName(messages, allowMissingColumns=True)
        state_df = candidates.groupBy("id").agg(
            F.min("cost").alias("cost"), F.min("sent").alias("sent")
        )
