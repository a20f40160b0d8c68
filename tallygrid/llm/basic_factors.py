"""Find periodic runs in sequences using a dictionary of basic factors.

The dictionary assigns an id to every factor (substring) whose length is a power of two; equal factors share an id
(Karp, Miller and Rosenberg, "Rapid Identification of Repeated Patterns in Strings, Trees and Arrays", 1972).

For a run of period q, let L be the power of two with L < q <= 2L. Of the q factors of length L that
start in the run's first period, one occurs only once per period. Its consecutive occurrences are therefore
exactly q apart, and a run of e periods contains at least e - 1 of them.

A square has only two periods, so it may contain that factor just once. In that case, choose L <= q < 2L and
group occurrences of a factor that are at most L / 2 apart into progressions. Some factor in the first period
recurs q positions later as the head of a progression; otherwise the whole square would have a shorter period.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallygrid.llm.arrays import factorize

# Sentinel id for a factor that occurs only once or is out of bounds. It never matches, even against itself.
_UNIQUE = -1

# A factor's progression heads are over half its length apart, so at most this many fall within one factor length.
_HEADS_PER_LENGTH = 2


class _Level(NamedTuple):
    """Factors of one ``length``: all their ids (``names``) and the positions of repeats, sorted by id (``places``)."""

    length: int
    names: np.ndarray
    places: np.ndarray


def find_runs(symbols: np.ndarray, min_periods: int, min_length: int) -> np.ndarray:
    """Return a (3, n) array of the start, period and length of each sufficiently long run, sorted by those keys.

    ``symbols`` must be integers below 2 ** 31. Sequences may be concatenated if they share no symbols.
    """
    dictionary = []
    candidates = [np.empty((2, 0), np.int64)]
    for level in _build_levels(symbols):
        dictionary.append(level.names)
        candidates.append(
            _find_progressions(level, n_terms=min_periods - 1)
            if min_periods > 2
            else _find_later_progression_heads(level)
        )
    positions, periods = np.concatenate(candidates, axis=1)
    starts, stops = positions.copy(), positions.copy()
    for power, factor_ids in reversed(list(enumerate(dictionary))):
        stops += _recurs_at_period(factor_ids, stops, periods) << power
        starts -= _recurs_at_period(factor_ids, starts - (1 << power), periods) << power
    lengths = stops + periods - starts
    is_long_enough = lengths >= np.maximum(min_length, min_periods * periods)
    runs = np.unique(np.stack([starts, periods, lengths])[:, is_long_enough], axis=1)
    # Multiples of a run's period produce the same span and sort after it, so keep only the first per span.
    return runs[:, np.sort(np.unique(runs[0] << 32 | runs[2], return_index=True)[1])]


def _build_levels(symbols: np.ndarray) -> Iterator[_Level]:
    """Assign factor ids by prefix doubling. A factor with a unique half is itself unique and is skipped."""
    positions = np.arange(len(symbols))
    codes = symbols
    length = 1
    while (is_repeated := np.bincount(codes)[codes] > 1).any():
        positions = positions[is_repeated]
        factor_ids = np.full(len(symbols) + 1, _UNIQUE, np.int32)
        factor_ids[positions] = codes[is_repeated]
        yield _Level(
            length,
            factor_ids,
            np.sort(factor_ids[positions].astype(np.int64) << 32 | positions)
            & (2**32 - 1),
        )
        positions = positions[factor_ids[positions + length] != _UNIQUE]
        codes = factorize(
            factor_ids[positions].astype(np.int64) << 32
            | factor_ids[positions + length]
        )
        length *= 2


def _find_progressions(level: _Level, n_terms: int) -> np.ndarray:
    """Return a (2, n) array of starts and gaps where a factor occurs ``n_terms`` times in a row at equal, short gaps."""
    length, factor_ids, positions = level
    gaps = np.where(np.diff(factor_ids[positions]) == 0, np.diff(positions), 0)
    boundaries = np.flatnonzero(np.diff(gaps, prepend=-1, append=-1))
    starts = boundaries[:-1][np.diff(boundaries) >= n_terms - 1]
    starts = starts[
        (gaps[starts] > (length if length > 1 else 0)) & (gaps[starts] <= 2 * length)
    ]
    return _deduplicate_runs(positions[starts], gaps[starts], length)


def _find_later_progression_heads(level: _Level) -> np.ndarray:
    """Return a (2, n) array of factor positions and gaps to later progression heads of the same factor.

    Only gaps in ``[length, 2 * length)`` are included.
    """
    length, factor_ids, positions = level
    keys = factor_ids[positions].astype(np.int64) << 32 | positions
    is_head = np.diff(keys, prepend=-length) > length // 2
    heads = np.append(keys[is_head], [np.iinfo(np.int64).max] * _HEADS_PER_LENGTH)
    gaps = (
        heads[
            np.searchsorted(heads, keys + length)
            + np.arange(_HEADS_PER_LENGTH)[:, None]
        ]
        - keys
    )
    in_range = gaps < 2 * length
    return _deduplicate_runs(positions[in_range.nonzero()[1]], gaps[in_range], length)


def _deduplicate_runs(
    positions: np.ndarray, periods: np.ndarray, length: int
) -> np.ndarray:
    """Keep the first of any overlapping or adjacent factors with the same period, since they belong to one run."""
    order = np.lexsort((positions, periods))
    positions = positions[order]
    periods = periods[order]
    is_new_run = (np.diff(periods, prepend=0) != 0) | (
        np.diff(positions, prepend=0) > length
    )
    return np.stack([positions, periods])[:, is_new_run]


def _recurs_at_period(
    factor_ids: np.ndarray, positions: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Return 1 where the factor at a position repeats one period later, and 0 elsewhere."""
    current_ids = factor_ids[positions.clip(min=-1)]
    return (
        (current_ids != _UNIQUE)
        & (current_ids == factor_ids[(positions + periods).clip(min=-1)])
    ).astype(np.int64)
