"""Aggregation and union helpers shared across jobs. Each aggregation is partially computed before its shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_mean(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``mean`` of ``value_col`` and the row count ``n_rows`` for each group."""
    return df.groupBy(*keys).agg(
        F.avg(value_col).alias("mean"), F.count("*").alias("n_rows")
    )


def group_count(df: DataFrame, key: str) -> DataFrame:
    """Return the row count for each key as ``size``."""
    return df.groupBy(key).agg(F.count("*").alias("size"))


def group_min(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the minimum of ``value_col`` for each key."""
    return df.groupBy(key).agg(F.min(value_col).alias(value_col))


def filter_positive_means(means: DataFrame) -> DataFrame:
    """Keep groups with a positive ``mean``, excluding NaN, which Spark treats as greater than zero."""
    return means.filter((F.col("mean") > 0) & ~F.isnan("mean"))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def merge_totals(existing_df: DataFrame, batch_df: DataFrame, *keys: str) -> DataFrame:
    """Merge two DataFrames of per-key counts and sums by summing each non-key column."""
    sums = [F.sum(name).alias(name) for name in existing_df.columns if name not in keys]
    return union_all(existing_df, batch_df).groupBy(*keys).agg(*sums)


def union_with_part_index(parts: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames, adding the index of each row's source DataFrame as ``part``."""
    return union_all(
        *(df.withColumn("part", F.lit(index)) for index, df in enumerate(parts))
    )


def newest_by_key(parts: Sequence[DataFrame], key: str) -> DataFrame:
    """Return each key's row from the last DataFrame that contains it. Keys must be unique within each DataFrame."""
    latest_values = [
        F.max_by(name, "part").alias(name) for name in parts[0].columns if name != key
    ]
    return union_with_part_index(parts).groupBy(key).agg(*latest_values)
