"""Corpus-wide counts of hashed keys, shuffled between blocks as sorted arrays instead of individual rows.

Each block pre-aggregates its keys, so even a hot key has only one entry per block. The counts are then
range-partitioned by key. A task sums one range across many blocks and returns the totals to each block in
request order. With more than ``FAN_IN`` blocks, the partial sums are treated as blocks in a recursive tree
aggregation. At any scale, a task holds about one block's worth of keys, and a message a fixed fraction of that.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.arrays import run_starts
from tallygrid.storage.scratch import ScratchSpace

# Maximum number of blocks aggregated by one task. Must be a power of two.
FAN_IN = 256

# Maps one block's row to its sorted distinct 64-bit keys and their counts.
KeyCountFn = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

_MESSAGES = "block bigint, part bigint, keys binary, counts binary"
_ANSWERS = "block bigint, part bigint, totals binary"

# Partial sums for one key range. ``askers`` lists the requesting blocks and ``sizes`` how many keys each sent.
# ``gaps`` delta-encodes their indices into ``keys`` at about one byte each, so responding needs no reshuffle of the keys.
_SUMS = "block bigint, keys binary, counts binary, part bigint, askers array<bigint>, sizes binary, gaps binary"


def compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers, grouping bytes by significance to improve the compression ratio."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    byte_planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(byte_planes.tobytes(), 1)


def decompress_ints(compressed: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decompress integers encoded by ``compress_ints``."""
    width = compressed[0]
    byte_planes = np.frombuffer(zstandard.decompress(compressed[1:]), np.uint8).reshape(
        width, -1
    )
    return byte_planes.T.ravel().view(f"<u{width}").astype(dtype, copy=False)


def compute_global_counts(
    blocks: DataFrame, tally: KeyCountFn, n_blocks: int, scratch: ScratchSpace
) -> DataFrame:
    """Compute global counts for the keys of each ``block``, returned in parts for ``concat_totals`` to combine."""
    return _exchange_counts(blocks, tally, n_blocks, scratch, settled_bits=0)


def concat_totals(responses: pa.Table) -> np.ndarray:
    """Concatenate one block's totals in key order."""
    return np.concatenate(
        [
            decompress_ints(totals)
            for totals in responses.sort_by("part")["totals"].to_pylist()
        ]
    )


def _exchange_counts(
    blocks: DataFrame,
    tally: KeyCountFn,
    n_blocks: int,
    scratch: ScratchSpace,
    settled_bits: int,
) -> DataFrame:
    """Run one level of the tree aggregation, recursing if needed.

    All keys in a block have the same prefix of ``settled_bits`` bits, and ``n_blocks`` blocks share each prefix.
    """
    bits = settled_bits + (min(max(n_blocks, 2), FAN_IN) - 1).bit_length()
    n_groups = max(1, math.ceil(n_blocks / FAN_IN))
    messages = blocks.mapInArrow(
        partial(_build_count_requests, tally=tally, bits=bits), _MESSAGES
    ).withColumn(
        "adder", F.col("part") * n_groups + F.pmod(F.xxhash64("block"), F.lit(n_groups))
    )
    if n_groups == 1:
        return messages.groupBy("adder").applyInArrow(_respond_with_sums, _ANSWERS)
    sums = scratch.save(messages.groupBy("adder").applyInArrow(_sums_as_block, _SUMS))
    parent_totals = scratch.save(
        _exchange_counts(
            sums.select("block", "keys", "counts"),
            _read_stored_counts,
            n_groups,
            scratch,
            bits,
        )
    )
    pending_requests = sums.drop("keys", "counts").groupBy("block")
    return pending_requests.cogroup(parent_totals.groupBy("block")).applyInArrow(
        _respond_with_parent_totals, _ANSWERS
    )


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], tally: KeyCountFn, bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, block in enumerate(batch["block"].to_pylist()):
            keys, counts = tally(batch[row : row + 1])
            partition_ids = (keys >> np.uint64(64 - bits)).view(np.int64)
            range_starts = run_starts(partition_ids)
            ranges = list(pairwise([*range_starts, len(keys)]))
            yield pa.record_batch(
                {
                    "block": np.full(len(ranges), block),
                    "part": partition_ids[range_starts],
                    "keys": [compress_ints(keys[start:stop]) for start, stop in ranges],
                    "counts": [
                        compress_ints(counts[start:stop]) for start, stop in ranges
                    ],
                }
            )


def _sum_counts(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their summed counts, and each message's indices into those keys."""
    requested_keys = [
        decompress_ints(keys, np.uint64) for keys in messages["keys"].to_pylist()
    ]
    counts = np.concatenate(
        [decompress_ints(counts) for counts in messages["counts"].to_pylist()]
    )
    keys, key_indices = np.unique(np.concatenate(requested_keys), return_inverse=True)
    sums = np.zeros(len(keys), np.int64)
    np.add.at(sums, key_indices, counts)
    return (
        keys,
        sums,
        np.split(
            key_indices,
            np.cumsum([len(message_keys) for message_keys in requested_keys])[:-1],
        ),
    )


def _build_responses(
    messages: pa.Table, totals: np.ndarray, places: list[np.ndarray]
) -> pa.Table:
    return messages.select(["block", "part"]).append_column(
        "totals", [[compress_ints(totals[indices]) for indices in places]]
    )


def _respond_with_sums(messages: pa.Table) -> pa.Table:
    _, sums, key_indices = _sum_counts(messages)
    return _build_responses(messages, sums, key_indices)


def _respond_with_parent_totals(sums: pa.Table, above: pa.Table) -> pa.Table:
    (row,) = sums.to_pylist()
    index_deltas = np.split(
        decompress_ints(row["gaps"]), np.cumsum(decompress_ints(row["sizes"]))[:-1]
    )
    requesters = pa.table(
        {"block": row["askers"], "part": np.full(len(index_deltas), row["part"])}
    )
    return _build_responses(
        requesters, concat_totals(above), [np.cumsum(deltas) for deltas in index_deltas]
    )


def _sums_as_block(messages: pa.Table) -> pa.Table:
    keys, sums, key_indices = _sum_counts(messages)
    return pa.table(
        {
            "block": messages["adder"][:1],
            "keys": [compress_ints(keys)],
            "counts": [compress_ints(sums)],
            "part": messages["part"][:1],
            "askers": [messages["block"].to_pylist()],
            "sizes": [
                compress_ints(np.array([len(indices) for indices in key_indices]))
            ],
            "gaps": [
                compress_ints(
                    np.concatenate(
                        [np.diff(indices, prepend=0) for indices in key_indices]
                    )
                )
            ],
        }
    )


def _read_stored_counts(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return decompress_ints(block["keys"][0].as_py(), np.uint64), decompress_ints(
        block["counts"][0].as_py()
    )
