"""Read and write keyed results and matrix entries as text. Writes fail if the output path already exists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tallygrid.errors import TooManyFilesError
from tallygrid.functions.formatting import shortest_decimal
from tallygrid.operators.ordering import sort_by_key
from tallygrid.partitioning import get_shuffle_partitions
from tallygrid.sources.lines import write_lines

# Spark pads part file numbers to five digits, so additional files would not sort correctly by name.
MAX_SORTED_FILES = 100_000


def sort_for_output(
    df: DataFrame, keys: Sequence[str], single_file: bool, is_sorted: bool = False
) -> DataFrame:
    """Sort rows if needed, so that reading the output files in name order yields rows in key order.

    ``single_file`` writes through a single task, so use it only for small results.
    """
    if single_file:
        return df.repartition(1).sortWithinPartitions(*keys)
    if get_shuffle_partitions(df.sparkSession) > MAX_SORTED_FILES:
        raise TooManyFilesError(
            f"sorted text needs spark.sql.shuffle.partitions of at most {MAX_SORTED_FILES}"
        )
    return df if is_sorted else sort_by_key(df, *keys)


def write_tsv(
    df: DataFrame,
    key: str,
    value_columns: Sequence[str],
    path: str,
    *,
    sort_values: bool = False,
    single_file: bool = False,
) -> None:
    """Write each row as its key, a tab and its space-separated values, sorted by key.

    With ``sort_values``, rows with the same key are also sorted by their values.
    """
    value_text = F.concat_ws(" ", *(_as_text(df, name) for name in value_columns))
    line = F.concat_ws("\t", _as_text(df, key), value_text)
    sorted_df = sort_for_output(
        df, [key, *value_columns] if sort_values else [key], single_file
    )
    write_lines(sorted_df.select(line.alias("line")), path)


def write_columns(
    df: DataFrame,
    columns: Sequence[str],
    path: str,
    *,
    order: Sequence[str],
    single_file: bool = False,
) -> None:
    """Write ``columns`` as tab-separated text, sorted by the columns in ``order``."""
    line = F.concat_ws("\t", *(_as_text(df, name) for name in columns))
    write_lines(
        sort_for_output(df, order, single_file).select(line.alias("line")), path
    )


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read tab-separated numeric key-value lines into the two columns of ``schema``."""
    return spark.read.csv(path, schema, sep="\t", mode="FAILFAST")


def write_entries(entries: DataFrame, path: str, value_column: str = "v") -> None:
    """Write unsorted ``i,j,value`` lines whose values round-trip exactly."""
    line = F.concat_ws(
        ",", *(_as_text(entries, name) for name in ("i", "j", value_column))
    )
    write_lines(entries.select(line.alias("line")), path)


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_entries``. Use ``parse_delimited`` for external files."""
    return spark.read.csv(path, "i bigint, j bigint, v double", mode="FAILFAST")


def _as_text(df: DataFrame, name: str) -> Column:
    """Format a column as text. Nulls become empty strings so that later fields keep their positions."""
    is_double = isinstance(df.schema[name].dataType, DoubleType)
    text = shortest_decimal(F.col(name)) if is_double else F.col(name).cast("string")
    return F.coalesce(text, F.lit(""))
