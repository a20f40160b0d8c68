"""Read and write text files as line tables with ``file_name``, ``line_no`` and ``line`` columns.

Every text parser takes a line table, so the same parser works on files, streams and line tables
archived as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallygrid.operators.ordering import with_prefix_sum
from tallygrid.storage.filesystem import require_path_absent
from tallygrid.storage.scratch import materialize

LINE_FEED = "\n"


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read a file or directory into a line table in a single pass. ``line_no`` is null.

    Unless ``line_sep`` is given, lines may end with LF, CR or CRLF.
    """
    return to_line_table(spark.read.text(path, lineSep=line_sep))


def to_line_table(text_df: DataFrame) -> DataFrame:
    """Convert a batch or streaming text source to a line table.

    ``line_no`` is null. Instead, ``split_start`` gives the byte offset of the file split that
    contains the line.
    """
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def read_numbered_lines(
    spark: SparkSession, path: str, *, per_file: bool = True
) -> DataFrame:
    """Read lines with 1-based line numbers, either per file or across all files in name order.

    Large files are still read in parallel splits. Each line gets a sequential id within its task,
    and a per-split offset then converts those ids to line numbers.
    """
    split_keys = ["file_name", "split_start"]
    n_lines = F.col("n_lines")
    lines = materialize(
        read_lines(spark, path).withColumn("line_no", F.monotonically_increasing_id()),
        "lines",
    )
    splits = lines.groupBy(*split_keys).agg(
        F.min("line_no").alias("first"), F.count("*").alias("n_lines")
    )
    if per_file:
        running_total = F.sum(n_lines).over(
            Window.partitionBy("file_name").orderBy("split_start")
        )
        splits = splits.withColumn("before", running_total - n_lines)
    else:
        splits = with_prefix_sum(splits, split_keys, n_lines, "before")
    offsets = materialize(
        splits.select(
            *split_keys, (F.col("before") - F.col("first") + 1).alias("shift")
        ),
        "shifts",
    )
    line_no = F.col("line_no") + F.col("shift")
    return lines.join(offsets, split_keys).select(
        "file_name", line_no.alias("line_no"), "line"
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as text, one file per partition, named in partition order.

    Fails if the path already exists.
    """
    require_path_absent(lines.sparkSession, path)
    lines.select("line").write.option("maxRecordsPerFile", 0).text(
        path, lineSep=LINE_FEED
    )
