"""Filter out compact windows whose min-hash is unique before Spark processes them as individual rows.

These make up the vast majority of windows and cannot produce a collision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.arrays import coalesce_batches, mix64
from tallygrid.llm.compact_windows import WINDOW_SCHEMA
from tallygrid.llm.counting import (
    concat_totals,
    compress_ints,
    compute_global_counts,
    decompress_ints,
)
from tallygrid.storage.scratch import ScratchSpace

WINDOWS_PER_BLOCK = 2**19

# Width in bytes of each ``WINDOW_SCHEMA`` column.
_COLUMN_BYTE_WIDTHS = {
    "doc": 8,
    "variant": 8,
    "minhash": 8,
    "first_start": 4,
    "last_start": 4,
    "end": 4,
}

WindowBuilder = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def find_colliding_windows(
    texts: DataFrame, builder: WindowBuilder, scratch: ScratchSpace
) -> DataFrame:
    """Run ``builder`` on ``texts`` and return the ``WINDOW_SCHEMA`` rows whose min-hash occurs more than once."""
    blocks = texts.mapInArrow(
        partial(_blocks, builder=builder),
        ", ".join(f"{name} binary" for name in _COLUMN_BYTE_WIDTHS),
    )
    blocks, metrics = scratch.save_and_measure(
        blocks.withColumn("block", F.monotonically_increasing_id()), n=F.count("*")
    )
    totals = scratch.save(
        compute_global_counts(
            blocks.select("block", "minhash"), _tally, metrics["n"], scratch
        )
    )
    return (
        blocks.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(_filter_block_collisions, WINDOW_SCHEMA)
    )


def _blocks(
    batches: Iterator[pa.RecordBatch], builder: WindowBuilder
) -> Iterator[pa.RecordBatch]:
    for windows in coalesce_batches(builder(batches), WINDOWS_PER_BLOCK):
        unsigned_columns = {
            name: windows[name].to_numpy().view(f"u{size}")
            for name, size in _COLUMN_BYTE_WIDTHS.items()
        }
        yield pa.record_batch(
            {name: [compress_ints(values)] for name, values in unsigned_columns.items()}
        )


def _tally(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    # Rehash to avoid skew: keys are partitioned by their high bits, which barely vary across min-hashes.
    return np.unique(
        mix64(decompress_ints(block["minhash"][0].as_py(), np.uint64)),
        return_counts=True,
    )


def _filter_block_collisions(block: pa.Table, totals: pa.Table) -> pa.Table:
    columns = {
        name: decompress_ints(block[name][0].as_py(), f"u{size}")
        for name, size in _COLUMN_BYTE_WIDTHS.items()
    }
    has_collision = (
        concat_totals(totals)[
            np.unique(mix64(columns["minhash"]), return_inverse=True)[1]
        ]
        > 1
    )
    return pa.table(
        {
            name: columns[name][has_collision].view(f"i{size}")
            for name, size in _COLUMN_BYTE_WIDTHS.items()
        }
    )
