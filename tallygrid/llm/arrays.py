"""Shared NumPy and Arrow helpers used inside operator tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target amount of text per batch. Bounds task memory and keeps processing CPU cache-friendly.
BYTES_PER_BATCH = 2**20

# Fixed per-row overhead, so that a batch never holds an unbounded number of empty rows.
_BYTES_PER_ROW = 16

_LOW_32_MASK = np.uint64(2**32 - 1)


def iter_batch_bounds(
    sizes: np.ndarray, limit: int = BYTES_PER_BATCH
) -> Iterator[tuple[int, int]]:
    """Iterate over row ranges whose ``sizes`` sum to about ``limit``. Rows are never split."""
    weights = sizes.astype(np.int64) + _BYTES_PER_ROW
    return pairwise(
        [*run_starts((np.cumsum(weights) - weights) // limit).tolist(), len(sizes)]
    )


def steps(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BYTES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices containing about ``limit`` bytes of ``column``."""
    for batch in batches:
        for start, stop in iter_batch_bounds(byte_lengths(batch[column]), limit):
            yield batch[start:stop]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into non-empty tables of about ``target_rows`` rows."""
    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        if (n_rows := n_rows + len(batch)) >= target_rows:
            yield pa.Table.from_batches(pending)
            pending, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(pending)


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for nulls."""
    return pc.binary_length(values).fill_null(0).to_numpy()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of string or binary values and their ``len(values) + 1`` offsets."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by slicing ``items`` at ``offsets``, without copying the data."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int64) * items.itemsize)
    values = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(items)]
    )
    return values.cast(pa.binary())


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array by slicing ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build a struct array from equal-length ``fields``."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def factorize(
    first_column: pa.Array | np.ndarray, *other_columns: pa.Array | np.ndarray
) -> np.ndarray:
    """Assign each distinct row an integer code, starting from 0 in order of first occurrence."""
    codes = pc.dictionary_encode(first_column).indices.to_numpy()
    for column in other_columns:
        codes = factorize(codes.astype(np.int64) << 32 | factorize(column))
    return codes


def first_occurrences(codes: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each code produced by ``factorize``."""
    return run_starts(np.maximum.accumulate(codes))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def bounded_run_starts(
    positions: np.ndarray, max_span: int, *columns: np.ndarray
) -> np.ndarray:
    """Like ``run_starts``, but also split a run each time its ascending ``positions`` advance by ``max_span``."""
    starts = run_starts(*columns)
    offsets_in_run = positions - np.repeat(
        positions[starts], np.diff(starts, append=len(positions))
    )
    return run_starts(*columns, offsets_in_run // max_span)


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all ranges and the index of the range each value belongs to."""
    lengths = stops - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        np.arange(len(range_indices)) + (stops - np.cumsum(lengths))[range_indices],
        range_indices,
    )


def merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges into sorted, disjoint ranges."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > stops[:-1]
    return starts[is_gap[:-1]], stops[is_gap[1:]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd 64-bit multipliers, each defining a different pseudorandom permutation of hashes."""
    return mix64(np.arange(count)) | np.uint64(1)


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of ``width`` hashes, comparing only the high 32 bits."""
    minima = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        stride = min(covered, width - covered)
        minima = np.minimum(minima[:-stride], minima[stride:])
        covered += stride
    return (minima & _LOW_32_MASK).view(np.int64)
