"""Split byte strings into segments so that identical windows always fall in segments with the same anchor.

A window's anchor is its minimizer: the smallest of its n-gram hashes. It depends only on the window's bytes,
and adjacent windows usually share it. A segment spans a run of consecutive windows with the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from tallygrid.llm.arrays import (
    bounded_run_starts,
    flatten_bytes,
    run_starts,
    sliding_argmin,
    steps,
)

# ``origin`` is the segment's byte offset in its string; ``sightings`` counts its anchor's occurrences in the segment.
SEGMENT_SCHEMA = (
    "doc bigint, variant bigint, copies bigint, "
    "origin bigint, size bigint, sightings bigint, anchor bigint, digest bigint"
)

# Number of windows a task hashes at a time, regardless of string length.
WINDOWS_PER_BLOCK = 2**17

# In periodic text the anchor never changes, so segments are also split after about this many windows.
WINDOWS_PER_SEGMENT = 512

_HASH_BASE = 0x9E3779B97F4A7C15


def cut_segments(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Split ``doc, variant, copies, data`` rows into ``SEGMENT_SCHEMA`` rows that cover all their windows."""
    powers, inverse_powers = (
        np.cumprod(np.full(WINDOWS_PER_BLOCK + window, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    inverse_powers *= np.uint64(_HASH_BASE)
    for batch in steps(batches, "data"):
        data, offsets = flatten_bytes(batch["data"])
        for block_start in range(0, len(data) - window + 1, WINDOWS_PER_BLOCK):
            block = data[block_start : block_start + WINDOWS_PER_BLOCK + window - 1]
            prefix_sums = np.cumulative_sum(
                block * powers[: len(block)], include_initial=True
            )
            hashes = (prefix_sums[gram:] - prefix_sums[:-gram]) * inverse_powers[
                : len(prefix_sums) - gram
            ]
            rows, starts, ends, anchor_counts, anchors = _find_block_segments(
                hashes, offsets - block_start, window, gram
            )
            view = memoryview(block)
            digests = [
                xxhash.xxh3_64_intdigest(view[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(rows)
                        for name in ("doc", "variant", "copies")
                    },
                    "origin": block_start + starts - offsets[rows],
                    "size": ends - starts,
                    "sightings": anchor_counts,
                    "anchor": anchors.view(np.int64),
                    "digest": np.array(digests, np.uint64).view(np.int64),
                }
            )


def _find_block_segments(
    hashes: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, start, end, anchor occurrence count and anchor of each segment in a block."""
    anchor_positions = sliding_argmin(hashes, window - gram + 1)
    boundaries = np.concatenate(
        [run_starts(anchor_positions), offsets, offsets - window + 1]
    )
    boundaries = np.unique(np.clip(boundaries, 0, len(anchor_positions)))
    rows = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    fits_in_row = boundaries[:-1] + window <= offsets[rows + 1]
    rows = rows[fits_in_row]
    starts = boundaries[:-1][fits_in_row]
    stops = boundaries[1:][fits_in_row]
    anchors = hashes[anchor_positions[starts]]

    first_indices = bounded_run_starts(starts, WINDOWS_PER_SEGMENT, rows, anchors)
    anchor_counts = np.diff(first_indices, append=len(starts))
    ends = stops[first_indices + anchor_counts - 1] + window - 1
    return (
        rows[first_indices],
        starts[first_indices],
        ends,
        anchor_counts,
        anchors[first_indices],
    )
