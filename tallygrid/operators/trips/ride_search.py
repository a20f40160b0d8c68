"""Find each trip's nearest match by pickup time within a sorted slice of trips."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle

from tallygrid.functions.geo import COORDINATES

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SLICES_PER_TASK = 2**32
_COMPARISONS_PER_STEP = 2**19


@dataclass(frozen=True)
class Closeness:
    """Maximum differences between matching trips: ``seconds`` in pickup time and ``degrees`` in each coordinate."""

    seconds: float = 300
    degrees: float = 0.01

    def __post_init__(self) -> None:
        if self.microseconds < 1 or not self.degrees > 0:
            raise ValueError("both limits must be above zero")

    @property
    def microseconds(self) -> int:
        return round(self.seconds * 1_000_000)


def search_own_slices(
    batches: Iterator[pa.RecordBatch], limit: int, closeness: Closeness
) -> Iterator[pa.RecordBatch]:
    """Split rows sorted by ``cell, at, trip_id`` into slices and match each ``is_home`` row within its slice.

    Adds ``slice``, ``partner_id`` and ``gap``. Rows in a slice's first cell also get its ``first_at``, and
    rows in its last cell get its ``last_at``. Beyond these boundaries, the cell may continue in another slice.
    """
    slices = (
        batch[start : start + limit]
        for batch in batches
        for start in range(0, len(batch), limit)
    )
    for slice_id, rows in enumerate(
        slices, start=TaskContext.get().partitionId() * _SLICES_PER_TASK
    ):
        cells = rows["cell"].to_numpy()
        times = rows["at"].to_numpy()
        new_columns = {
            "slice": np.full(len(rows), slice_id),
            **_find_nearest_matches(
                rows, rows, closeness, np.flatnonzero(rows["is_home"])
            ),
            "first_at": pa.array(np.full(len(rows), times[0]), mask=cells != cells[0]),
            "last_at": pa.array(np.full(len(rows), times[-1]), mask=cells != cells[-1]),
        }
        yield pa.record_batch(dict(zip(rows.column_names, rows.columns)) | new_columns)


def search_other_slice(
    probes: pa.Table, candidates: pa.Table, closeness: Closeness
) -> pa.Table:
    """Return ``trip_id, partner_id, gap`` for each probe row that matches a candidate in the same cell."""
    matches = _find_nearest_matches(
        probes, candidates, closeness, np.arange(len(probes))
    )
    return pa.table({"trip_id": probes["trip_id"], **matches}).drop_null()


def _find_nearest_matches(
    probes: pa.Table, candidates: pa.Table, closeness: Closeness, probe_idx: np.ndarray
) -> dict[str, pa.Array]:
    """Find the nearest match for each row in ``probe_idx``, scanning forward then backward in time to the first match."""

    def concat_column(name: str) -> np.ndarray:
        return np.concatenate([probes[name].to_numpy(), candidates[name].to_numpy()])

    ids = concat_column("trip_id")
    times = concat_column("at")
    points = np.stack([concat_column(name) for name in COORDINATES])
    cells = np.unique(concat_column("cell"), return_inverse=True)[1] << 32
    candidate_idx = np.arange(len(probes), len(ids))
    partner_idx = np.full(len(probes), -1)
    search_radius = np.full(len(probes), closeness.microseconds)
    for signed_times in (times, -times):
        unique_times = np.unique(signed_times[candidate_idx])
        keys = cells | np.searchsorted(unique_times, signed_times)
        sorted_idx = candidate_idx[
            np.lexsort((ids[candidate_idx], keys[candidate_idx]))
        ]
        stop_keys = cells[probe_idx] | np.searchsorted(
            unique_times,
            signed_times[probe_idx] + search_radius[probe_idx],
            side="right",
        )
        starts, stops = (
            np.searchsorted(keys[sorted_idx], bounds)
            for bounds in (keys[probe_idx], stop_keys)
        )
        for row_idx, match_idx in _iter_first_matches(
            probe_idx, sorted_idx, starts, stops, ids, points, closeness.degrees
        ):
            gaps = signed_times[match_idx] - signed_times[row_idx]
            is_better = (
                (partner_idx[row_idx] < 0)
                | (gaps < search_radius[row_idx])
                | (ids[match_idx] < ids[partner_idx[row_idx]])
            )
            partner_idx[row_idx[is_better]], search_radius[row_idx[is_better]] = (
                match_idx[is_better],
                gaps[is_better],
            )
    gaps = times[partner_idx] - times[: len(probes)]
    is_unmatched = partner_idx < 0
    return {
        "partner_id": pa.array(ids[partner_idx], mask=is_unmatched),
        "gap": pa.array(gaps, mask=is_unmatched),
    }


def _iter_first_matches(
    probe_idx: np.ndarray,
    sorted_idx: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    ids: np.ndarray,
    points: np.ndarray,
    degrees: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield probe indices with the first match in each one's range of ``sorted_idx``, scanning in doubling strides."""
    stride = 2
    while (is_pending := starts < stops).any():
        probe_idx = probe_idx[is_pending]
        starts = starts[is_pending]
        stops = stops[is_pending]
        stride = max(1, min(2 * stride, _COMPARISONS_PER_STEP // len(probe_idx)))
        candidate_idx = sorted_idx[
            np.minimum(starts[:, None] + np.arange(stride), stops[:, None] - 1)
        ]
        matches = ids[candidate_idx] != ids[probe_idx, None]
        for coordinate in points:
            matches &= (
                np.abs(coordinate[candidate_idx] - coordinate[probe_idx, None])
                <= degrees
            )
        has_match = matches.any(axis=1)
        yield probe_idx[has_match], candidate_idx[
            has_match, matches[has_match].argmax(axis=1)
        ]
        starts = np.where(has_match, stops, starts + stride)
