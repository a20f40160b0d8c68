"""Find stretches: ranges of start offsets of passages whose min-hashes all occur in other texts too.

Only these passages can have exact duplicates. Windows of the same hash function never share a start offset,
so stretches are the offsets where the number of overlapping shared windows equals the number of hash functions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallygrid.llm.arrays import merge_ranges, run_starts

# Half-open ranges of byte offsets. In the ``inherited`` ranges, all min-hashes occur in earlier texts.
STRETCH_SCHEMA = "doc bigint, variant bigint, shared array<struct<start:int,end:int>>, inherited array<struct<start:int,end:int>>"

# Stretches at most this many bytes apart, such as those of adjacent windows, are merged.
_MAX_GAP_BYTES = 24


def find_stretches(
    batches: Iterator[pa.RecordBatch], n_hashes: int
) -> Iterator[pa.RecordBatch]:
    """Convert shared windows, contiguous per text, to ``STRETCH_SCHEMA`` rows, omitting texts with no stretches."""
    for windows in _rebatch_by_text(batches, n_hashes):
        text_starts, intervals = _text_starts(windows), _intervals(windows)
        stretches = pa.record_batch(
            {
                **{
                    name: windows[name].to_numpy()[text_starts]
                    for name in ("doc", "variant")
                },
                "shared": _find_overlaps_per_text(
                    intervals, n_hashes, len(text_starts)
                ),
                "inherited": _find_overlaps_per_text(
                    intervals[:, windows["is_inherited"].to_numpy()],
                    n_hashes,
                    len(text_starts),
                ),
            }
        )
        yield stretches.filter(stretches["shared"].value_lengths().to_numpy() > 0)


def keep_agreeing(
    batches: Iterator[pa.RecordBatch], agreeing: int
) -> Iterator[pa.RecordBatch]:
    """Keep the shared windows that contain a start offset covered by at least ``agreeing`` windows.

    The rest contain no passage that shares enough min-hashes with another text. Likewise, ``is_open`` stays
    set only where that many open windows overlap. Each text's windows must be contiguous in the input.
    """
    for windows in _rebatch_by_text(batches, agreeing):
        intervals = _intervals(windows)
        is_open = windows["is_open"].to_numpy().copy()
        is_open[is_open] = _reaches_depth(intervals[:, is_open], agreeing)
        marked = windows.set_column(
            windows.column_names.index("is_open"), "is_open", pa.array(is_open)
        )
        yield from marked.filter(_reaches_depth(intervals, agreeing)).to_batches()


def _intervals(windows: pa.Table) -> np.ndarray:
    """Return each window's first and last start offset, with the text index packed into the upper 32 bits."""
    text_starts = _text_starts(windows)
    text_indices = np.repeat(
        np.arange(len(text_starts)), np.diff(text_starts, append=len(windows))
    )
    return np.stack(
        [
            text_indices << 32 | windows[bound].to_numpy()
            for bound in ("first_start", "last_start")
        ]
    )


def _reaches_depth(intervals: np.ndarray, depth: int) -> np.ndarray:
    """Return a mask of the closed intervals that contain a point where at least ``depth`` intervals overlap."""
    lows, highs = _intervals_at_depth(intervals, depth)
    return np.searchsorted(lows, intervals[1], side="right") > np.searchsorted(
        highs, intervals[0]
    )


def _intervals_at_depth(
    intervals: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return closed intervals covering the points where at least ``depth`` inputs overlap, with both bounds sorted."""
    starts, ends = np.sort(intervals)
    lows = starts[depth - 1 :]
    highs = ends[: len(lows)]
    return lows[lows <= highs], highs[lows <= highs]


def _text_starts(windows: pa.Table) -> np.ndarray:
    return run_starts(windows["doc"].to_numpy(), windows["variant"].to_numpy())


def _rebatch_by_text(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.Table]:
    """Rebatch the windows so that no text is split across batches.

    Copies of a window beyond ``depth`` do not affect any stretch, so they are dropped from the buffer to
    keep windows from duplicate rows from accumulating.
    """
    buffered = []
    for batch in batches:
        windows = pa.concat_tables([*buffered, pa.table(batch)])
        if last_text_start := _text_starts(windows)[-1]:
            yield windows[:last_text_start]
        window_counts = (
            windows[last_text_start:]
            .group_by(batch.column_names, use_threads=False)
            .aggregate([([], "count_all")])
        )
        keep_indices = np.repeat(
            np.arange(len(window_counts)),
            window_counts["count_all"].to_numpy().clip(max=depth),
        )
        buffered = [
            window_counts.drop_columns("count_all")
            .take(keep_indices)
            .cast(batch.schema)
        ]
    yield from buffered


def _find_overlaps_per_text(
    intervals: np.ndarray, depth: int, n_texts: int
) -> pa.Array:
    """Return the ranges in each text where at least ``depth`` closed intervals overlap.

    The upper 32 bits of each input bound hold the text index.
    """
    lows, highs = _intervals_at_depth(intervals, depth)
    starts, stops = merge_ranges(lows, highs + 1 + _MAX_GAP_BYTES)
    ranges = [
        (bounds % 2**32).astype(np.int32) for bounds in (starts, stops - _MAX_GAP_BYTES)
    ]
    offsets = np.searchsorted(starts >> 32, np.arange(n_texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(ranges, ["start", "end"])
    )
