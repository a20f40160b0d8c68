"""The block sum of two matrices whose entries arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallygrid.functions.numeric import normalize_negative_zero
from tallygrid.operators.matrix.blocks import (
    BLOCK_SCHEMA,
    BlockMatrix,
    BlockShape,
    block_cells,
    overlay,
    to_blocks,
)
from tallygrid.operators.matrix.entries import is_valid_entry
from tallygrid.sources.block_tables import block_write_options
from tallygrid.storage.stored import StoredTable
from tallygrid.streaming.base import StreamJob


class RunningBlockSum(StreamJob):
    """Maintains the sum of the matrices named ``left`` and ``right`` as a block table.

    Spark's state store holds each cell's minimum value per matrix, so duplicate entries are never
    double-counted. Each batch writes only the blocks it changed, with nulls in the unchanged cells.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        left: str,
        right: str,
        shape: BlockShape,
    ) -> None:
        super().__init__(spark, base_dir)
        self._names = (left, right)
        self._shape = shape
        options = block_write_options(shape)
        self._blocks = StoredTable(
            spark, f"{base_dir}/blocks", BLOCK_SCHEMA, overlay, write_options=options
        )

    def sinks(self, entries_df: DataFrame) -> dict[str, DataStreamWriter]:
        matrix_name = F.col("matrix")
        left, right = (
            F.coalesce(F.min(F.when(matrix_name == name, F.col("v"))), F.lit(0.0))
            for name in self._names
        )
        sums_df = (
            entries_df.filter(matrix_name.isin(*self._names) & is_valid_entry())
            .groupBy("i", "j")
            .agg(normalize_negative_zero(left + right).alias("v"))
        )
        return {
            "blocks": sums_df.writeStream.outputMode("update").foreachBatch(
                self._upsert
            )
        }

    def matrix(self) -> BlockMatrix:
        """Return the sum as of the last completed batch."""
        zero_filled = F.transform("data", lambda value: F.coalesce(value, F.lit(0.0)))
        return BlockMatrix(
            self._blocks.read().withColumn("data", zero_filled), self._shape
        )

    def result(self) -> DataFrame:
        return block_cells(self.matrix())

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        self._blocks.add(to_blocks(batch_df, self._shape, fill=None).blocks)
