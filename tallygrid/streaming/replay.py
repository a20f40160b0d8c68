"""Replay a stored table through a streaming job in its arrival batches, e.g. for a backfill."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.partitioning import choose_partition_count
from tallygrid.sources.lines import LINE_FEED, to_line_table
from tallygrid.streaming.base import StreamJob

NUM_DELIVERIES = 3


def split_by_arrival(rows: DataFrame, count: int = NUM_DELIVERIES) -> list[DataFrame]:
    """Split all rows into ``count`` batches covering equal intervals of ``received_at``, oldest first."""
    received_at = F.col("received_at")
    min_ts, max_ts = rows.agg(F.min(received_at), F.max(received_at)).first()
    if min_ts is None:
        return [rows, *[rows.limit(0)] * (count - 1)]
    batches = []
    for i in range(1, count):
        cutoff = F.lit((min_ts + (max_ts - min_ts) * i / count).isoformat()).cast(
            "timestamp_ntz"
        )
        batches.append(rows.filter(received_at < cutoff))
        rows = rows.filter((received_at >= cutoff) | received_at.isNull())
    return [*batches, rows]


def split_by_file(lines_df: DataFrame, count: int = NUM_DELIVERIES) -> list[DataFrame]:
    """Split a line table into ``count`` batches by a hash of the file name."""
    batch_index = F.pmod(F.hash("file_name"), F.lit(count))
    return [lines_df.filter(batch_index == i) for i in range(count)]


def replay_tables(job: StreamJob, *tables: DataFrame) -> DataFrame:
    """Write the tables to the job's input directories one arrival interval at a time, and return its final result.

    The job is restarted from its checkpoint after each batch is written, as it would be by a scheduler.
    """
    input_dirs = [f"{job.folder}/inbox/{i}" for i in range(len(tables))]
    for batches in zip(*map(split_by_arrival, tables)):
        job.catch_up(
            *_write_deliveries(batches, input_dirs),
            state_partitions=choose_partition_count(*tables),
        )
    return job.result()


def replay_lines(job: StreamJob, lines_df: DataFrame) -> DataFrame:
    """Like ``replay_tables``, but for a line table written as text files."""
    input_dir = f"{job.folder}/inbox"
    for batch_df in split_by_file(lines_df):
        batch_df.select("line").write.mode("append").text(input_dir, lineSep=LINE_FEED)
        job.catch_up(
            to_line_table(job.spark.readStream.text(input_dir, lineSep=LINE_FEED))
        )
    return job.result()


def _write_deliveries(
    batches: Sequence[DataFrame], input_dirs: Sequence[str]
) -> list[DataFrame]:
    """Append each batch to its input directory, and return a streaming DataFrame for each directory."""
    streams = []
    for batch_df, input_dir in zip(batches, input_dirs):
        batch_df.write.mode("append").parquet(input_dir)
        streams.append(
            batch_df.sparkSession.readStream.schema(batch_df.schema).parquet(input_dir)
        )
    return streams
