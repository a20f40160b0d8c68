"""Sorting, row numbering and ranking that never send a whole table or a hot key to a single task."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallygrid.operators.skew import SLICES, HotKeys, find_hot_keys
from tallygrid.partitioning import get_shuffle_partitions
from tallygrid.storage.scratch import materialize

RANGE_COLUMN = "_range"

_SAMPLES_PER_RANGE = 20


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Sort globally in ascending order, breaking ties by source partition so equal keys can span tasks."""
    tagged = df.withColumn("_source", F.spark_partition_id())
    return tagged.orderBy(*keys, "_source").drop("_source")


def partition_by_range(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition by ascending integer keys and add the partition index as ``RANGE_COLUMN``.

    Spark's built-in range partitioning samples whole rows. This reads only the keys to compute the
    boundaries, which matters for wide rows in columnar storage.
    """
    n_ranges = get_shuffle_partitions(df.sparkSession)
    key = F.struct(*keys)
    sample = (
        df.select(key.alias("key"))
        .orderBy(F.xxhash64("key"))
        .limit(_SAMPLES_PER_RANGE * n_ranges)
    )
    sampled_keys = sorted(row.key for row in sample.collect())
    bounds = [
        sampled_keys[i * len(sampled_keys) // n_ranges].asDict()
        for i in range(1, n_ranges)
        if sampled_keys
    ]
    bounds_array = F.from_json(
        F.lit(json.dumps(bounds)), ArrayType(sample.schema["key"].dataType)
    )
    return df.withColumn(
        RANGE_COLUMN, _count_below(bounds_array, key, n_ranges)
    ).repartitionById(n_ranges, RANGE_COLUMN)


def with_prefix_sum(
    df: DataFrame, keys: Sequence[str], weight: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of the integer ``weight`` ordered by the unique ``keys``.

    Each key range is sorted and summed by its own task. Only the range totals are collected to the driver.
    """
    ranges = materialize(
        df.orderBy(*keys).withColumn(RANGE_COLUMN, F.spark_partition_id()), "ranges"
    )
    totals = dict(ranges.groupBy(RANGE_COLUMN).agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    local_sum = (
        F.sum(weight).over(Window.partitionBy(RANGE_COLUMN).orderBy(*keys)) - weight
    )
    return ranges.select(
        *df.columns,
        (F.lit(list(offsets))[F.col(RANGE_COLUMN)] + local_sum).alias(output_col),
    )


def number_rows(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add ``output_col``, a consecutive zero-based row number ordered by the unique ``key``."""
    return with_prefix_sum(df, [key], F.lit(1), output_col)


def with_rank(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows with the same ``key`` and a smaller ``order_col``.

    ``order_col`` must be numeric and non-null. Hot keys are range-partitioned on it and sorted in parallel.
    ``df`` is read more than once, so pass a scan or a materialized table.
    """
    ranked = _place(
        df, key, order_col, F.lit(1), lambda window: F.rank().over(window) - 1
    )
    return ranked.select(
        *df.columns, (F.col("weight_before").cast("bigint") + 1).alias("rank")
    )


def with_running_weight(
    df: DataFrame, key: str, order_col: str, weight: Column
) -> DataFrame:
    """Add the exclusive running sum ``weight_before`` and the total ``weight_total`` for each key.

    The requirements of ``with_rank`` apply. Also, ``weight`` must be an integer and ``order_col`` must have no ties.
    """

    def sum_preceding_weights(window: WindowSpec) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(weight).over(running_window) - weight

    return _place(df, key, order_col, weight, sum_preceding_weights)


def values_at_ranks(
    df: DataFrame, key: str, value_col: str, ranks: Mapping[str, Column]
) -> DataFrame:
    """Return exact order statistics: each key's non-null values at the named ``ranks``.

    Each rank is a 1-based expression over ``weight_total``, the number of values for the key.
    Duplicate values are aggregated into counts before sorting.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(key, value_col)
        .agg(F.count("*").alias("_n"))
    )
    cumulative_counts = with_running_weight(
        materialize(counts, "value-counts"), key, value_col, F.col("_n")
    )
    return cumulative_counts.groupBy(key).agg(
        *(
            F.max(F.when(F.col("weight_before") < rank, F.col(value_col))).alias(name)
            for name, rank in ranks.items()
        )
    )


def _place(
    df: DataFrame,
    key: str,
    order_col: str,
    weight: Column,
    prefix_fn: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Add ``weight_before`` and ``weight_total``. ``prefix_fn`` computes ``weight_before`` within one window."""

    def build_weight_columns(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            "weight_before": prefix_fn(window),
            "weight_total": F.sum(weight).over(full_window),
        }

    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return df.withColumns(build_weight_columns(key))

    sliced = _with_slice(df, hot_keys, order_col)
    slice_totals = (
        sliced.dropna(subset="_slice")
        .groupBy(key, "_slice")
        .agg(F.sum(weight).alias("_weight"))
    )
    key_window = Window.partitionBy(key)
    offsets = slice_totals.select(
        F.col(key).alias("_hot_key"),
        F.col("_slice").alias("_hot_slice"),
        (F.sum("_weight").over(key_window.orderBy("_slice")) - F.col("_weight")).alias(
            "_offset"
        ),
        F.sum("_weight").over(key_window).alias("_total"),
    )
    same_slice = F.col(key).eqNullSafe(F.col("_hot_key")) & (
        F.col("_slice") == F.col("_hot_slice")
    )
    # The offsets are safe to broadcast: one row per slice, and at most two slices per shuffle partition.
    return (
        sliced.withColumns(build_weight_columns(key, "_slice"))
        .join(F.broadcast(offsets), same_slice, "left")
        .select(
            *df.columns,
            (F.col("weight_before") + F.coalesce("_offset", F.lit(0))).alias(
                "weight_before"
            ),
            F.coalesce("_total", "weight_total").alias("weight_total"),
        )
    )


def _with_slice(df: DataFrame, hot_keys: HotKeys, order_col: str) -> DataFrame:
    """Add ``_slice``, the index of the row's ``order_col`` range within its hot key, or null for other keys."""
    max_slices = max(hot_keys.slices.values())
    n_slices = F.col(SLICES)
    quantiles = F.percentile_approx(
        order_col, [i / max_slices for i in range(max_slices)], 100 * max_slices
    )
    key_bounds = F.transform(
        F.sequence(F.lit(1), n_slices - 1),
        lambda index: F.col("_quantiles")[(index * max_slices / n_slices).cast("int")],
    )
    sketches = (
        hot_keys.mark(df)
        .filter(n_slices > 1)
        .groupBy(hot_keys.key, SLICES)
        .agg(quantiles.alias("_quantiles"))
    )
    # The boundaries are approximate, so materialize them to keep both branches of the plan consistent.
    bounds = materialize(
        sketches.select(
            F.col(hot_keys.key).alias("_cut_key"), key_bounds.alias("_cuts")
        ),
        "cuts",
    )
    slice_index = F.when(
        F.col("_cuts").isNotNull(),
        _count_below(F.col("_cuts"), F.col(order_col), max_slices),
    )
    with_bounds = df.join(
        F.broadcast(bounds), F.col(hot_keys.key).eqNullSafe(F.col("_cut_key")), "left"
    )
    return with_bounds.select(*df.columns, slice_index.alias("_slice"))


def _count_below(bounds: Column, value: Column, max_length: int) -> Column:
    """Count the elements of the ascending array ``bounds`` that are less than ``value``, using binary search."""
    strides = F.lit([2**power for power in reversed(range(max_length.bit_length()))])

    def bisect(acc: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(bounds, acc + stride) < value, acc + stride
        ).otherwise(acc)

    return F.aggregate(strides, F.lit(0), bisect)
