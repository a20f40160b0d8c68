"""Parquet tables bucketed by key, so that a lookup shuffles only the lookup keys.

Spark's planner gets bucketing metadata only from the catalog, so a table is registered under a unique
temporary name while it is written or opened. The table is external: dropping it never deletes the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygrid.operators.skew import find_hot_keys
from tallygrid.partitioning import choose_partition_count
from tallygrid.storage.scratch import ScratchSpace

# Bucketing column: a hash of the key and a salt, which is 0 unless the key is hot.
_SLOT = "_slot"


class BucketLayout(NamedTuple):
    """A table's bucket count, its ``hot_keys``, and the number of salt values (``slices``) for each hot key."""

    n_buckets: int
    hot_keys: Sequence[int | None] = ()
    slices: Sequence[int] = ()


def write_buckets(
    df: DataFrame, path: str, key: str, *, may_be_hot: bool, options: Mapping[str, str]
) -> tuple[BucketLayout, int]:
    """Write ``df`` bucketed by an integer ``key``, and return the bucket layout and row count.

    If ``may_be_hot`` is set, the input is scanned twice and hot keys are salted across several buckets.
    """
    layout = BucketLayout(choose_partition_count(df))
    observation = Observation()
    if may_be_hot and (hot_keys := find_hot_keys(df, key)):
        layout = BucketLayout(
            layout.n_buckets, list(hot_keys.slices), list(hot_keys.slices.values())
        )
        df = hot_keys.scatter(df, _SLOT)
    else:
        df = df.withColumn(_SLOT, F.lit(0))
    df = df.withColumn(_SLOT, F.xxhash64(key, _SLOT)).repartition(
        layout.n_buckets, _SLOT
    )
    writer = df.observe(observation, F.count("*").alias("n")).write.options(
        **options, path=path
    )
    with _temporary_table_name(df.sparkSession) as table_name:
        writer.bucketBy(layout.n_buckets, _SLOT).sortBy(key).saveAsTable(
            table_name, format="parquet"
        )
    return layout, observation.get["n"]


class LookupKeys:
    """The distinct keys of a single-column DataFrame, prepared for lookups in tables with these ``layouts``."""

    def __init__(
        self, keys: DataFrame, layouts: Sequence[BucketLayout], scratch: ScratchSpace
    ) -> None:
        key = F.col("_wanted")
        salt_counts = [
            pair for layout in layouts for pair in zip(layout.hot_keys, layout.slices)
        ]
        n_salts = F.array_max(
            F.array(
                F.lit(1),
                *(F.when(key.eqNullSafe(value), count) for value, count in salt_counts),
            )
        )
        keys_df = keys.toDF("_wanted").select(key.cast("bigint")).distinct()
        keys_df = keys_df.withColumn(
            "slice", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        self._slots, self._seen = scratch.save_and_measure(
            keys_df.select(key, F.xxhash64(key, "slice").alias("_wanted_slot")),
            count=F.count("*"),
            low=F.min(key),
            high=F.max(key),
            **{
                f"of_{n}": F.collect_set(F.pmod(F.hash("_wanted_slot"), F.lit(n)))
                for n, _, _ in layouts
            },
        )

    def __len__(self) -> int:
        return self._seen["count"]

    def among(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows that match a lookup key, using a regular semi join."""
        in_range_df = df.filter(self._is_in_range(key))
        return in_range_df.join(
            self._slots, F.col(key).eqNullSafe(F.col("_wanted")), "left_semi"
        )

    def in_buckets(
        self, path: str, schema: StructType, key: str, layout: BucketLayout
    ) -> DataFrame:
        """Return the matching rows of a bucketed table, with bucket pruning and without shuffling the table."""
        spark = self._slots.sparkSession
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}, {_SLOT} bigint) USING parquet "
                f"CLUSTERED BY ({_SLOT}) INTO {layout.n_buckets} BUCKETS LOCATION '{location}'"
            )
            df = spark.table(table_name)
        bucket_id = F.regexp_extract("_metadata.file_name", r"_(\d+)\.[^_]*$", 1).cast(
            "int"
        )
        pruned_df = df.filter(
            bucket_id.isin(self._seen[f"of_{layout.n_buckets}"])
            & self._is_in_range(key)
        )
        # A plain equality would add a second join key, which the table is not bucketed by.
        is_same_key = F.coalesce(
            F.col(key) == F.col("_wanted"), F.coalesce(key, "_wanted").isNull()
        )
        join_condition = (F.col(_SLOT) == F.col("_wanted_slot")) & is_same_key
        return pruned_df.join(
            self._slots.hint("shuffle_hash"), join_condition, "left_semi"
        ).select(*schema.names)

    def _is_in_range(self, key: str) -> Column:
        return (
            F.col(key).between(self._seen["low"], self._seen["high"])
            | F.col(key).isNull()
        )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.tallygrid_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
