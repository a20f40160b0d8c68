"""Skew-aware joins that stay balanced when one key holds a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which is
not the case when one side was just aggregated or is cached. It also misses keys with small input but
large output. These joins count rows per key first and salt the hot keys. Without hot keys they fall
back to plain joins.
"""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallygrid.partitioning import (
    fits_broadcast,
    choose_partition_count,
    get_shuffle_partitions,
    stable_hash,
)

# Keys with at most this many rows are not worth splitting.
MIN_SLICE_ROWS = 50_000

SLICES = "_slices"
_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of the column ``key``. ``heavy`` lists each with its number of ``SLICES`` (salt buckets).

    There are fewer hot keys than shuffle partitions, so the list can always be broadcast.
    """

    key: str
    heavy: pa.Table

    @classmethod
    def among(cls, key_loads: DataFrame, key: str) -> HotKeys:
        """Select the keys whose ``load`` exceeds the average per task. ``key_loads`` has one row per key.

        The total number of slices is at most twice the number of shuffle partitions.
        """
        n_partitions = get_shuffle_partitions(key_loads.sparkSession)
        observation = Observation()
        candidates = (
            key_loads.observe(observation, F.sum("load").alias("load"))
            .filter(F.col("load") > MIN_SLICE_ROWS)
            .orderBy(F.desc("load"))
            .limit(n_partitions)
            .toArrow()
        )
        avg_load = observation.get["load"] / n_partitions if candidates.num_rows else 0
        slice_counts = np.ceil(
            candidates["load"].to_numpy() / max(MIN_SLICE_ROWS, avg_load)
        ).astype(np.int32)
        return cls(
            key,
            candidates.append_column(SLICES, [slice_counts]).filter(slice_counts > 1),
        )

    def __bool__(self) -> bool:
        return self.heavy.num_rows > 0

    @property
    def slices(self) -> dict[Hashable, int]:
        """The number of slices for each hot key."""
        return dict(
            zip(self.heavy[self.key].to_pylist(), self.heavy[SLICES].to_pylist())
        )

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the column ``SLICES``, which is null unless the row's key is hot."""
        hot_keys = self.heavy.select([self.key, SLICES]).rename_columns(
            ["_hot_key", SLICES]
        )
        hot_keys = df.sparkSession.createDataFrame(
            hot_keys, f"_hot_key {dict(df.dtypes)[self.key]}, {SLICES} int"
        )
        join_condition = F.col(self.key).eqNullSafe(F.col("_hot_key"))
        return df.join(F.broadcast(hot_keys), join_condition, "left").drop("_hot_key")

    def scatter(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Add ``salt_col``, hashing each row of a hot key to one of its slices."""
        salt = F.coalesce(F.pmod(stable_hash(df), SLICES), F.lit(0))
        return self.mark(df).withColumn(salt_col, salt).drop(SLICES)

    def replicate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Add ``salt_col``, replicating each row of a hot key to all of its slices."""
        max_salt = F.coalesce(SLICES, F.lit(1)) - 1
        return (
            self.mark(df)
            .withColumn(salt_col, F.explode(F.sequence(F.lit(0), max_salt)))
            .drop(SLICES)
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join the skewed ``df`` to ``lookup_df`` on the key and any ``also_on`` columns, salting these hot keys."""
        join_keys = [self.key, *also_on]
        if not self:
            return df.join(lookup_df, join_keys, how)
        return (
            self.scatter(df, _SALT)
            .join(self.replicate(lookup_df, _SALT), [*join_keys, _SALT], how)
            .drop(_SALT)
        )


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Count rows per key and return the keys that are too large for one task."""
    return HotKeys.among(df.groupBy(key).agg(F.count("*").alias("load")), key)


def lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_df`` with few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``lookup_df`` is broadcast if it fits the
    session's broadcast threshold. Otherwise the keys of ``df`` are counted and the hot ones salted,
    so pass a scan or a materialized table rather than an expensive computation.
    """
    return _lookup(df, lookup_df, key, how, counted=df)


def lookup_each(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Apply ``lookup`` to each of ``keys`` in turn, such as the two endpoints of an edge.

    The first column of ``lookup_df`` is its join key. Every other column is added as ``<key>_<column>``.
    """
    joined = df
    for key in keys:
        renamed = lookup_df.toDF(
            key, *(f"{key}_{column}" for column in lookup_df.columns[1:])
        )
        joined = _lookup(joined, renamed, key, how, counted=df)
    return joined


def skew_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys. Both key columns are read twice.

    A key's load is its number of input and output rows. Each hot key is split on its larger side.
    """
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    n_left = F.count_if("is_left")
    n_right = F.count_if(~F.col("is_left"))
    load = n_left.cast("double") * n_right + n_left + n_right
    key_loads = (
        tagged_keys.dropna()
        .groupBy(key)
        .agg(load.alias("load"), (n_left >= n_right).alias("on_left"))
    )
    hot_key_stats = HotKeys.among(key_loads, key).heavy
    join_keys = [key]
    if hot_keys := HotKeys(key, hot_key_stats.filter(hot_key_stats["on_left"])):
        join_keys.append("_left_salt")
        left = hot_keys.scatter(left, join_keys[-1])
        right = hot_keys.replicate(right, join_keys[-1])
    if hot_keys := HotKeys(
        key, hot_key_stats.filter(pc.invert(hot_key_stats["on_left"]))
    ):
        join_keys.append("_right_salt")
        left = hot_keys.replicate(left, join_keys[-1])
        right = hot_keys.scatter(right, join_keys[-1])
    return left.join(right, join_keys).drop("_left_salt", "_right_salt")


class PinnedTable:
    """The cached, static side of an iterative join, such as the edges of a graph.

    The rows are salted, partitioned and sorted by ``key`` and cached once, so each iteration shuffles
    or broadcasts only the other side. Partitions on a lost executor are recomputed from the source.
    The cache is released when the ``with`` block exits.
    """

    def __init__(self, df: DataFrame, key: str, *, distinct: bool = False) -> None:
        self._hot = find_hot_keys(df, key)
        self._on = [key, _SALT] if self._hot else [key]
        n_partitions = choose_partition_count(df)
        df = df.distinct() if distinct else df
        df = self._hot.scatter(df, _SALT) if self._hot else df
        self._rows = df.repartition(n_partitions, *self._on).sortWithinPartitions(
            *self._on
        )

    def __enter__(self) -> PinnedTable:
        # Populate the cache eagerly, because the planner does not know its partitioning until then.
        self._rows.persist().write.format("noop").mode("append").save()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._rows.unpersist()

    @property
    def rows(self) -> DataFrame:
        """The cached rows."""
        return self._rows.drop(_SALT)

    def join(self, lookup_df: DataFrame) -> DataFrame:
        """Inner-join a DataFrame with one row per key, without shuffling or sorting the cached rows.

        Spark broadcasts ``lookup_df`` if it fits the session's threshold, and uses a sort-merge join otherwise.
        """
        lookup_df = self._hot.replicate(lookup_df, _SALT) if self._hot else lookup_df
        return self._rows.join(lookup_df, self._on).drop(_SALT)


def _lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str, counted: DataFrame
) -> DataFrame:
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    return find_hot_keys(counted, key).join(df, lookup_df, how)
