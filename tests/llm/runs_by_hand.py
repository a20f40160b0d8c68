"""Brute-force reference implementation that finds periodic runs by trying every period."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from hashlib import sha256

import numpy as np


def brute_force_runs(
    words: Sequence, min_periods: int = 4, min_words: int = 6
) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) for each run, sorted by start and then period."""
    symbols = np.unique(words, return_inverse=True)[1].astype(np.int32)
    periods = {}
    for period in range(1, len(words) // min_periods + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        meets_min_length = lengths >= max(min_words, min_periods * period)
        for span in zip(
            starts[meets_min_length].tolist(), lengths[meets_min_length].tolist()
        ):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def expected_report_row(doc_id: int | None, words: list[str]) -> tuple:
    """Build the expected row of the periodic runs report for a document."""
    runs = brute_force_runs(words)
    dropped_positions = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    max_exponent_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    collapsed_text = " ".join(
        word for position, word in enumerate(words) if position not in dropped_positions
    )
    run_fields = (
        (*max_exponent_run, 1000 * max_exponent_run[1] // max_exponent_run[2])
        if max_exponent_run
        else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *run_fields,
        sha256(runs_csv.encode()).hexdigest(),
        sha256(collapsed_text.encode()).hexdigest(),
    )


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]
