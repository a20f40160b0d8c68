"""Running means per key over a stream of measurements."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallygrid.functions.numeric import is_finite
from tallygrid.operators.relational import newest_by_key
from tallygrid.storage.stored import StoredTable
from tallygrid.streaming.base import StreamJob


class RunningMeans(StreamJob):
    """Maintains each key's count, mean and latest timestamp over ``k, v, received_at`` rows with finite ``v``.

    Sums and counts are kept in Spark's state store; each batch upserts only the keys it changed.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self._means = StoredTable(
            spark,
            f"{base_dir}/means",
            "k bigint, n_values bigint, mean double, last_received_at timestamp_ntz",
            partial(newest_by_key, key="k"),
        )

    def sinks(self, measurements_df: DataFrame) -> dict[str, DataStreamWriter]:
        means_df = (
            measurements_df.filter(is_finite(F.col("v")))
            .groupBy("k")
            .agg(
                F.count("*").alias("n_values"),
                F.avg("v").alias("mean"),
                F.max("received_at").alias("last_received_at"),
            )
        )
        return {
            "means": means_df.writeStream.outputMode("update").foreachBatch(
                self._upsert
            )
        }

    def result(self) -> DataFrame:
        return self._means.read()

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        self._means.add(batch_df)
