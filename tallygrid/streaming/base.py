"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallygrid.partitioning import get_shuffle_partitions
from tallygrid.session import setting


class StreamJob(ABC):
    """A streaming job that stores its checkpoints and tables under ``base_dir`` on shared storage.

    A job recreated with the same directory resumes where the previous one stopped, without losing
    or duplicating rows.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.folder = base_dir

    @abstractmethod
    def sinks(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(
        self,
        *streams: DataFrame,
        state_partitions: int | None = None,
        **trigger: object,
    ) -> list[StreamingQuery]:
        """Start the job. The ``trigger`` arguments are passed to ``DataStreamWriter.trigger``.

        The first start permanently fixes the number of state store partitions at ``state_partitions``,
        which defaults to the session's number of shuffle partitions.
        """
        queries = []
        n_partitions = state_partitions or get_shuffle_partitions(self.spark)
        # Each query takes its own copy of the session config when it starts.
        with setting(self.spark, "spark.sql.shuffle.partitions", n_partitions):
            for name, writer in self.sinks(*streams).items():
                writer = writer.option(
                    "checkpointLocation", f"{self.folder}/checkpoints/{name}"
                )
                queries.append(
                    (writer.trigger(**trigger) if trigger else writer).start()
                )
        return queries

    def catch_up(
        self, *streams: DataFrame, state_partitions: int | None = None
    ) -> None:
        """Process all available input, then stop."""
        queries = self.start(
            *streams, state_partitions=state_partitions, availableNow=True
        )
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def append_to(self, df: DataFrame, table_name: str) -> DataStreamWriter:
        """Return a writer that appends each row exactly once to a Parquet table in the job's directory."""
        return df.writeStream.format("parquet").option(
            "path", f"{self.folder}/{table_name}"
        )
