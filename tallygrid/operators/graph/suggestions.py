"""Link prediction: for each vertex, suggest the non-adjacent vertices with the most common neighbours."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygrid.functions.digests import set_digest
from tallygrid.operators.graph.edges import symmetrize_edges
from tallygrid.operators.relational import union_all
from tallygrid.operators.skew import skew_join, lookup
from tallygrid.storage.scratch import ScratchSpace, materialize

DEFAULT_SUGGESTIONS = 5
MIN_SHARED = 2

# Hub threshold for the first level: two-hop paths only go through vertices adjacent to at most this many groups.
CIRCLES_PER_MIDDLE = 128


def suggest_links(edges: DataFrame, per_vertex: int = DEFAULT_SUGGESTIONS) -> DataFrame:
    """Return each vertex's top candidates as ``id, rank, suggested_id, n_shared``, breaking ties by smaller id.

    A candidate is a non-adjacent vertex with at least ``MIN_SHARED`` common neighbours, hubs included. Edge
    direction, duplicate edges and self-loops are ignored.

    Vertices with identical neighbour sets are collapsed into one group (``circle``). Groups are joined only on
    common neighbours (``middle``) adjacent to few groups; their common hubs are then looked up. The next level
    repeats this with hubs as the only neighbours, which yields a few large groups and finds the candidates
    that have only hubs in common. This avoids enumerating all pairs of a hub's neighbours.
    """
    validate_suggestion_count(per_vertex)
    with ScratchSpace(edges.sparkSession, "suggestions") as scratch:
        links = scratch.save(symmetrize_edges(edges).filter("src <> dst").distinct())
        adjacency, hub_threshold = links.toDF("id", "middle"), CIRCLES_PER_MIDDLE
        candidate_dfs = [
            links.selectExpr("src AS id", "dst AS other", "0L AS n_shared").limit(0)
        ]
        while (members := _group_by_neighbour_set(adjacency, scratch)) is not None:
            group_edges = scratch.save(
                lookup(adjacency, members.filter("id = circle"), "id").drop("id")
            )
            hubs = (
                group_edges.groupBy("middle")
                .count()
                .filter(F.col("count") > hub_threshold)
                .select("middle")
            )
            hubs = scratch.save(hubs)
            overlaps = scratch.save(
                _count_group_overlaps(group_edges, hubs, links, scratch)
            )
            candidate_dfs += _iter_top_candidates(
                overlaps, members, links, per_vertex, scratch
            )
            adjacency, hub_threshold = (
                scratch.save(lookup(adjacency, hubs, "middle", "left_semi")),
                4 * hub_threshold,
            )

        # Later levels count only hubs, so a pair's maximum across levels is its full count.
        pairs = (
            union_all(*candidate_dfs)
            .groupBy("id", "other")
            .agg(F.max("n_shared").alias("n_shared"))
        )
        suggestions = _top(pairs, "id", per_vertex).selectExpr(
            "id", "rank", "other AS suggested_id", "n_shared"
        )
        return materialize(suggestions, "suggestions")


def validate_suggestion_count(per_vertex: int) -> None:
    """Raise ``ValueError`` if the number of suggestions is not positive."""
    if per_vertex < 1:
        raise ValueError(
            f"the suggestions per vertex must be at least 1, but are {per_vertex}"
        )


def _group_by_neighbour_set(
    adjacency: DataFrame, scratch: ScratchSpace
) -> DataFrame | None:
    """Return ``id, n_middles, circle, n_members`` for vertices with enough neighbours, or None if there are none.

    Neighbour sets are compared by 128-bit digest. The group id, ``circle``, is its smallest member id.
    """
    digests = adjacency.groupBy("id").agg(
        F.count("*").alias("n_middles"), set_digest("middle").alias("digest")
    )
    digests, metrics = scratch.save_and_measure(
        digests.filter(F.col("n_middles") >= MIN_SHARED), n=F.count("*")
    )
    if not metrics["n"]:
        return None
    groups = digests.groupBy("digest").agg(
        F.min("id").alias("circle"), F.count("*").alias("n_members")
    )
    members = lookup(
        digests, scratch.save(groups.filter("n_members > 1")), "digest", "left"
    )
    return members.selectExpr(
        "id", "n_middles", "nvl(circle, id) AS circle", "nvl(n_members, 1) AS n_members"
    )


def _count_group_overlaps(
    group_edges: DataFrame, hubs: DataFrame, links: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return ``circle, other, n_shared``, in both directions, for group pairs with enough common neighbours.

    Pairs that have only hubs in common are excluded.
    """
    hub_edges = lookup(group_edges, hubs, "middle", "left_semi").select(
        "circle", "middle"
    )
    non_hub_edges = lookup(group_edges, hubs, "middle", "left_anti").select(
        "middle", F.struct("n_middles", "circle", "n_members")
    )
    # Put the group with fewer neighbours first, since its hubs are the ones probed against the other group.
    paths = skew_join(
        non_hub_edges.toDF("middle", "first"),
        non_hub_edges.toDF("middle", "second"),
        "middle",
    )
    pairs = paths.filter(
        "first < second OR (first = second AND first.n_members > 1)"
    ).selectExpr(
        "first.circle AS circle",
        "second.circle AS other",
        "first.n_members + second.n_members = 2 AS are_single",
    )
    pairs = scratch.save(pairs.groupBy(*pairs.columns).count())
    hub_probes = lookup(pairs, hub_edges, "circle")
    shared_hubs = hub_probes.join(
        hub_edges.toDF("other", "middle"), ["other", "middle"], "left_semi"
    )
    partial_counts = union_all(
        pairs, shared_hubs.withColumn("count", F.lit(1)).drop("middle")
    )
    return (
        partial_counts.groupBy("circle", "other", "are_single")
        .agg(F.sum("count").alias("n_shared"))
        .filter(F.col("n_shared") >= MIN_SHARED)
        .join(links, F.expr("circle = src AND other = dst AND are_single"), "left_anti")
        .selectExpr(
            "explode(array_distinct(array(array(circle, other), array(other, circle)))) AS ends",
            "n_shared",
        )
        .selectExpr("ends[0] AS circle", "ends[1] AS other", "n_shared")
    )


def _iter_top_candidates(
    overlaps: DataFrame,
    members: DataFrame,
    links: DataFrame,
    per_vertex: int,
    scratch: ScratchSpace,
) -> Iterator[DataFrame]:
    """Yield ``id, other, n_shared`` DataFrames covering each member's top ``per_vertex`` candidates in ``overlaps``.

    One shortlist is computed per group. Members left with too few candidates after excluding themselves and
    their existing neighbours are retried with a longer shortlist.
    """
    pending = members.select("id", "circle")
    limit = 2 * per_vertex + 2
    while True:
        top_members = _top(
            members.selectExpr("circle AS listed", "id AS other"),
            "listed",
            limit,
            F.lit(0),
        ).drop("rank")
        top_groups = _top(overlaps, "circle", limit).selectExpr(
            "circle", "other AS listed", "n_shared"
        )
        shortlists = _top(lookup(top_groups, top_members, "listed"), "circle", limit)
        candidates = lookup(pending, shortlists, "circle").join(
            links, F.expr("id = src AND other = dst"), "left"
        )
        candidates = candidates.selectExpr(
            "id", "circle", "other", "n_shared", "src IS NULL AND id <> other AS is_new"
        )
        candidates = scratch.save(candidates)
        yield candidates.filter("is_new").select("id", "other", "n_shared")

        needs_retry = (F.count("*") == limit) & (F.count_if("is_new") < per_vertex)
        pending = (
            candidates.groupBy("id", "circle")
            .agg(needs_retry.alias("is_short"))
            .filter("is_short")
            .drop("is_short")
        )
        pending, metrics = scratch.save_and_measure(pending, n=F.count("*"))
        if not metrics["n"]:
            return
        overlaps = overlaps.join(pending.select("circle").distinct(), "circle")
        limit = 8 * limit


def _top(
    df: DataFrame, key: str, count: int, score: Column | str = "n_shared"
) -> DataFrame:
    """Return the top ``count`` rows per key with their ``rank``, by descending ``score`` then ascending ``other``."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.desc(score), "other"))
    return df.withColumn("rank", rank).filter(F.col("rank") <= count)
