"""Connected components of a graph whose edges arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallygrid.jobs.incremental import CurrentComponents
from tallygrid.operators.graph.edges import valid_edges
from tallygrid.operators.relational import group_count
from tallygrid.streaming.base import StreamJob


class RunningComponents(StreamJob):
    """Maintains a vertex-to-component table. The result is the ``size`` of each ``component``."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self._components = CurrentComponents(spark, f"{base_dir}/components")

    def sinks(self, edges_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "components": valid_edges(edges_df).writeStream.foreachBatch(self._merge)
        }

    def components(self) -> DataFrame:
        """Return ``id, component`` rows as of the last completed batch."""
        return self._components.components()

    def result(self) -> DataFrame:
        return group_count(self.components(), "component")

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._components.merge(batch_df)
