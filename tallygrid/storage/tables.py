"""Helpers for reading and writing plain Parquet tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygrid.storage.filesystem import (
    FileSystem,
    make_staging_path,
    require_path_absent,
)


def save_table(
    rows: DataFrame, path: str, *, partition_by: str | None = None
) -> DataFrame:
    """Write a new table and read it back, raising ``OutputExistsError`` if the path exists.

    Use a low-cardinality column for ``partition_by``, since every task writes one file per value.
    """
    spark = rows.sparkSession
    require_path_absent(spark, path)
    rows.write.parquet(path, partitionBy=partition_by)
    return load_table(spark, path, rows.schema).select(*rows.columns)


def save_if_absent(rows: DataFrame, path: str) -> None:
    """Write a table unless it exists, using a hidden staging path so that it appears atomically."""
    fs = FileSystem(rows.sparkSession, path)
    if not fs.exists(path):
        staging_path = make_staging_path(path)
        rows.write.parquet(staging_path)
        fs.move(staging_path, path)


def append_table(rows: DataFrame, path: str, *, partition_by: str) -> None:
    """Append rows to a partitioned table, creating the table if needed.

    Every task writes one file per partition value it holds, so repartition by that column first.
    """
    rows.write.parquet(path, mode="append", partitionBy=partition_by)


def load_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table. Passing ``schema`` avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def load_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    if FileSystem(spark, path).exists(path):
        return load_table(spark, path, schema)
    return empty_table(
        spark, StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any plan."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions within the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
