"""Helpers for partitioning DataFrames and estimating their size."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Below this much stored input per partition, scheduling overhead outweighs compute time.
MIN_PARTITION_BYTES = 4 * 2**20

# Writer tasks per partition directory, before Spark splits or coalesces them.
WRITERS_PER_FOLDER = 16


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a saved table, this is based on file sizes."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(table) <= threshold


def choose_partition_count(*tables: DataFrame) -> int:
    """Return the shuffle partition count, reduced toward the default parallelism for small tables.

    Intended for caches and streaming state, whose partitions adaptive query execution cannot coalesce.
    """
    spark = tables[0].sparkSession
    size_based_count = sum(map(estimated_bytes, tables)) // MIN_PARTITION_BYTES
    return min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, size_based_count),
    )


def rebalance(df: DataFrame, *columns: str, at_least: int = 1) -> DataFrame:
    """Repartition by ``columns``, letting AQE, if enabled, split skewed partitions and coalesce small ones.

    The initial partition count is the greater of the session's shuffle partition count and ``at_least``.
    """
    spark = df.sparkSession
    num_partitions = max(at_least, get_shuffle_partitions(spark))
    if spark.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return df.hint("rebalance", num_partitions, *columns)
    return df.repartition(num_partitions, *columns)


def repartition_for_write(df: DataFrame, column: str) -> DataFrame:
    """Repartition by ``column`` plus a salt, so each value is written by a few tasks rather than one or all."""
    salted = df.withColumn(
        "_writer", F.pmod(stable_hash(df), F.lit(WRITERS_PER_FOLDER))
    )
    return rebalance(salted, column, "_writer").drop("_writer")


def stable_hash(df: DataFrame) -> Column:
    """Return a row hash for partitioning that is stable across task retries.

    Includes the source partition id so that exact duplicates are also distributed. Excludes floating-point
    columns, because a recomputed sum may differ in its last bit and send the row to another partition.
    Types that Spark cannot hash are also excluded.
    """
    hash_cols = [
        name
        for name, dtype in df.dtypes
        if not re.search("double|float|map<|variant", dtype)
    ]
    return F.hash(*hash_cols, F.spark_partition_id())
