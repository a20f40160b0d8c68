"""Shard a corpus using best-fit-decreasing bin packing, keeping each group in a single shard."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygrid.functions.numeric import truncating_div
from tallygrid.llm.balanced_tree import BalancedTree
from tallygrid.llm.rows import ROW_COLUMN, unwrap_rows, with_distribution_hash
from tallygrid.operators.skew import lookup
from tallygrid.storage.scratch import ScratchSpace, materialize

# Sizes are rounded up to this many significant bits, which adds less than 0.025%. This keeps the number
# of distinct sizes below 220,000, regardless of the number of groups.
SIZE_DIGITS = 13

# Number of hash buckets used when numbering the rows of a shard or the groups of a given size.
NUM_HASH_BUCKETS = 1024

_RANKS_PER_PAGE = 256


class Placement(NamedTuple):
    """Assignment of the groups of a given ``size``, ranked ``first`` to ``last`` inclusive, to ``shard``."""

    size: int
    first: int
    last: int
    shard: int


def assign_shards(
    df: DataFrame,
    size: Column,
    group_key: Column,
    *,
    capacity: int | None = None,
    n_shards: int | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add a ``shard`` shared by all rows with the same ``group_key``, and a zero-based ``slot`` within the shard.

    Groups are assigned, largest first, to the fullest shard they fit in. Pass either ``capacity``, to pack
    them into few shards, or ``n_shards``, to get that many shards of nearly equal size. A group larger
    than the capacity or the target shard size gets its own shard. Slots are assigned by a hash of
    ``id_column``, which puts the rows in pseudorandom order.

    Groups of equal size are interchangeable, so packing only needs a size histogram. Spark counts the
    groups, ranks them and joins them to the plan; the groups are never collected to the driver.

    A null or negative size counts as 0, and null group keys form one group. Duplicate rows each get a slot.
    Long texts are never split; they just use more capacity. Ties between groups of equal size are broken
    by hash. The new columns replace any of the same name; all others pass through. ``df`` is read more
    than once, so pass a scan or a materialized table.
    """
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    sized_df = df.select(
        F.struct("*").alias(ROW_COLUMN),
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        F.xxhash64(group_key).alias("group"),
    )
    with ScratchSpace(df.sparkSession, "sharding") as scratch:
        groups = scratch.save(
            sized_df.groupBy("group").agg(_round_up_size(F.sum("size")).alias("size"))
        )
        histogram = dict(groups.groupBy("size").count().collect())
        plan = (
            best_fit_decreasing(histogram, capacity)
            if capacity
            else even_best_fit(histogram, n_shards)
        )
        group_shards = scratch.save(
            _apply_placements(plan, _add_row_numbers(groups, "size", "group", "rank"))
        )
        assigned_df = lookup(
            with_distribution_hash(sized_df.drop("size"), F.col(ROW_COLUMN)[id_column]),
            group_shards,
            "group",
        )
        assigned_df = materialize(
            assigned_df.select(ROW_COLUMN, "ticket", "shard"), "shards"
        )
    return unwrap_rows(
        _add_row_numbers(assigned_df, "shard", "ticket", "slot"),
        shard=F.col("shard"),
        slot=F.col("slot"),
    )


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Pack groups into shards numbered from 0, given a histogram of positive group sizes.

    The best-fit shard remains the best fit until it cannot hold another group of the same size, so
    placing equal-sized groups in batches gives the same result as placing them one at a time.
    """
    by_free_space = BalancedTree()
    n_open = 0
    plan = []
    for size, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < count:
            free_space, shard = by_free_space.pop_at_least((size, 0)) or (
                max(capacity, size),
                n_open,
            )
            n_open = max(n_open, shard + 1)
            n_to_place = min(count - n_placed, free_space // size)
            plan.append(Placement(size, n_placed, n_placed + n_to_place - 1, shard))
            by_free_space.add((free_space - n_to_place * size, shard))
            n_placed += n_to_place
    return plan


def even_best_fit(histogram: Mapping[int, int], n_shards: int) -> list[Placement]:
    """Pack like ``best_fit_decreasing``, but open all ``n_shards`` up front with the target size as their capacity.

    A group that fits in no shard goes to the least loaded one. Excluding shards that hold a single group
    above the target size, any two shards differ by at most the size of the largest group.
    """
    by_free_space = BalancedTree()
    plan = []
    target_size = target_shard_size(histogram, n_shards)
    for shard in range(n_shards):
        by_free_space.add((target_size, shard))
    for size, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < count:
            free_space, shard = (
                by_free_space.pop_at_least((size, 0)) or by_free_space.pop_largest()
            )
            n_to_place = max(1, min(count - n_placed, free_space // size))
            plan.append(Placement(size, n_placed, n_placed + n_to_place - 1, shard))
            by_free_space.add((free_space - n_to_place * size, shard))
            n_placed += n_to_place
    return plan


def target_shard_size(histogram: Mapping[int, int], n_shards: int) -> int:
    """Return the mean size of the remaining shards, rounded down, after each group above it gets its own shard."""
    total = sum(size * count for size, count in histogram.items())
    for size, count in sorted(histogram.items(), reverse=True):
        if size * n_shards <= total:
            break
        total = total - size * count
        n_shards = n_shards - count
    return total // n_shards


def _round_up_size(size: Column) -> Column:
    size = F.greatest(size, F.lit(1))
    unit = F.pow(
        F.lit(2), F.greatest(F.length(F.bin(size)) - SIZE_DIGITS, F.lit(0))
    ).cast("bigint")
    return truncating_div(size + unit - 1, unit) * unit


def _add_row_numbers(
    df: DataFrame, key: str, hash_column: str, output_column: str
) -> DataFrame:
    """Number the rows of each ``key`` from 0, bucketing by ``hash_column`` to spread the sort across tasks."""
    df = df.withColumn("lot", F.pmod(hash_column, F.lit(NUM_HASH_BUCKETS)))
    bucket_offset = F.sum("count").over(Window.partitionBy(key).orderBy("lot")) - F.col(
        "count"
    )
    offsets = (
        df.groupBy(key, "lot").count().select(key, "lot", bucket_offset.alias("before"))
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy(key, "lot").orderBy(hash_column)) - 1
    )
    return (
        df.join(offsets, [key, "lot"])
        .withColumn(output_column, F.col("before") + rank_in_bucket)
        .drop("lot", "before")
    )


def _apply_placements(plan: list[Placement], groups: DataFrame) -> DataFrame:
    """Map each group to its shard. Rank ranges are binned into pages to turn the range join into an equi-join."""
    columns = np.array(plan, np.int64).reshape(-1, len(Placement._fields)).T
    placements = groups.sparkSession.createDataFrame(
        pa.table(list(columns), names=Placement._fields)
    )
    pages = F.sequence(
        *(truncating_div(F.col(bound), _RANKS_PER_PAGE) for bound in ("first", "last"))
    )
    return (
        groups.withColumn("page", truncating_div(F.col("rank"), _RANKS_PER_PAGE))
        .join(placements.withColumn("page", F.explode(pages)), ["size", "page"])
        .filter(F.col("rank").between(F.col("first"), F.col("last")))
        .select("group", F.col("shard").cast("int"))
    )
