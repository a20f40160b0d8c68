"""Distributed list ranking: compute each element's position in linked lists of any length."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.operators.kernels import local_lists
from tallygrid.operators.skew import lookup
from tallygrid.partitioning import rebalance
from tallygrid.storage.scratch import ScratchSpace

# Approximate number of sublists a task holds in memory at once, regardless of partition size.
SUBLISTS_PER_PASS = 2_000_000

_RANKED_SCHEMA = "id bigint, head bigint, position bigint, before bigint, after bigint, length bigint"


def rank_lists(elements: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each element's ``id``, the ``head`` of its list, and its zero-based ``position``.

    Each element has two link keys, ``before`` and ``after``. An element follows the one whose ``after``
    matches its ``before``. A list begins and ends with a null key; circular lists are excluded.

    Each level partitions the sublists by one of their two keys, chosen by a reseeded hash, and merges adjacent
    sublists within each task. On average at least a third of the sublists are eliminated, so the work is linear.
    """
    sublists = elements.selectExpr("id", "before", "after", "1L AS length")
    levels = []
    is_unfinished = F.expr("id = head AND coalesce(before, after) IS NOT NULL")
    while True:
        seed = F.lit(len(levels))
        link_key = F.when(
            F.xxhash64("before", seed) > F.xxhash64("after", seed), F.col("before")
        )
        partitioned = rebalance(
            sublists.withColumn("owner", F.coalesce(link_key, "after", "before", "id")),
            "owner",
        )
        merged = partitioned.drop("owner").mapInArrow(
            partial(local_lists, limit=SUBLISTS_PER_PASS), _RANKED_SCHEMA
        )
        merged, metrics = scratch.save_and_measure(
            merged, n_unfinished=F.count_if(is_unfinished)
        )
        levels.append(merged.select("id", "head", "position"))
        if not metrics["n_unfinished"]:
            break
        sublists = merged.filter(is_unfinished).select(*sublists.columns)

    ranked = levels.pop()
    for level in reversed(levels):
        ranked = lookup(
            level, ranked.toDF("head", "outer_head", "offset"), "head", "left"
        ).selectExpr(
            "id",
            "if(offset IS NULL, head, outer_head) AS head",
            "position + coalesce(offset, 0) AS position",
        )
    return ranked.dropna()
