"""Build a shard's suffix array by induced sorting (SA-IS), and its permuted longest-common-prefix (PLCP) array.

The algorithms are from Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix
Array Construction" (2011), and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array"
(2009). A text is an array of non-negative integers terminated by a unique zero sentinel.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallygrid.llm.arrays import expand_ranges

_PENDING_SLOT = -1
_MAX_STRIDE = 256


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start position of every suffix, in lexicographic order of the suffixes."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    text = text.astype(np.min_scalar_type(text.max()))
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms)
    partially_sorted = _induced_sort(
        text, is_s_type, lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    order = (np.cumsum(is_lms) - 1)[partially_sorted[is_lms[partially_sorted]]]
    ranks = _rank_lms_substrings(text, lms_positions, order)
    if ranks.max() < len(ranks) - 1:
        order = suffix_array(ranks)
    return _induced_sort(text, is_s_type, lms_positions[order])


def permuted_lcp(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, for each text position, the LCP length of its suffix and the previous suffix in sorted order.

    If both suffixes are preceded by the same symbol, the value is one less than at the previous position,
    so only the remaining (irreducible) values are computed by direct comparison.
    """
    previous = np.empty_like(suffixes)
    previous[suffixes] = np.roll(suffixes, 1)
    positions = np.arange(len(text))
    pending = np.flatnonzero(text[positions - 1] != text[previous - 1])
    padded = np.pad(text, (0, _MAX_STRIDE))
    match_ends = positions.copy()
    n_matched = 0
    stride = 8
    while len(pending):
        windows = sliding_window_view(padded, stride)
        mismatches = (
            windows[pending + n_matched] != windows[previous[pending] + n_matched]
        )
        first_mismatch = mismatches.argmax(axis=1)
        match_ends[pending] = pending + n_matched + first_mismatch
        pending = pending[(first_mismatch == 0) & ~mismatches[:, 0]]
        n_matched = n_matched + stride
        stride = min(2 * stride, _MAX_STRIDE)
    return np.maximum.accumulate(match_ends) - positions


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). A run of equal symbols takes its last position's type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    run_is_s_type = text[run_ends] < text[run_ends + 1]
    return np.append(np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Rank the substrings between consecutive leftmost S-type (LMS) positions, given their sorted ``order``."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    is_new_rank = np.concatenate([[False], lengths[1:] != lengths[:-1]])
    same_length = np.flatnonzero(~is_new_rank)[1:]
    positions, range_indices = expand_ranges(
        starts[same_length], starts[same_length] + lengths[same_length]
    )
    mismatches = (
        text[positions]
        != text[
            positions + (starts[same_length - 1] - starts[same_length])[range_indices]
        ]
    )
    is_new_rank[same_length[range_indices[mismatches]]] = True
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(is_new_rank)
    return ranks


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the order of all L-type suffixes, then all S-type suffixes, from the sorted LMS suffixes."""
    bucket_sizes = np.bincount(
        2 * text.astype(np.int64) + is_s_type, minlength=2 * int(text.max()) + 2
    )
    bucket_offsets = np.concatenate([[0], np.cumsum(bucket_sizes)])
    is_s_slot = np.repeat(np.arange(len(bucket_sizes)) % 2 == 1, bucket_sizes)

    # Suffix 0 has no predecessor, so it is a safe placeholder for slots that have nothing to induce.
    slots = np.where(is_s_slot, 0, _PENDING_SLOT)
    _append(slots, bucket_offsets[1::2].copy(), sorted_lms, text[sorted_lms])
    _induce_pass(slots, bucket_offsets[:-1:2].copy(), text, ~is_s_type)

    slots[1:][is_s_slot[1:]] = _PENDING_SLOT
    reversed_slots = slots[::-1].copy()
    _induce_pass(
        reversed_slots,
        len(text) - bucket_offsets[2::2],
        text,
        np.append(is_s_type[:-1], False),
    )
    return reversed_slots[::-1].copy()


def _induce_pass(
    slots: np.ndarray, heads: np.ndarray, text: np.ndarray, is_target_type: np.ndarray
) -> None:
    """Scan the slots, appending each suffix's predecessor to its bucket if it is of the target type.

    All slots before the next pending slot are final, so they are processed as one batch.
    """
    cursor = batch_size = 0
    while cursor < len(slots):
        lookahead = slots[cursor : cursor + 2 * batch_size + 256]
        min_index = lookahead.argmin()
        batch_size = (
            min_index if lookahead[min_index] == _PENDING_SLOT else len(lookahead)
        )
        predecessors = lookahead[:batch_size] - 1
        predecessors = predecessors[is_target_type[predecessors]]
        symbols = text[predecessors]
        order = symbols.argsort(kind="stable")
        _append(slots, heads, predecessors[order], symbols[order])
        cursor += batch_size


def _append(
    slots: np.ndarray, heads: np.ndarray, suffixes: np.ndarray, symbols: np.ndarray
) -> None:
    """Insert suffixes, already sorted by first symbol, at their bucket ``heads`` and advance the heads."""
    targets = heads[symbols] + np.arange(len(symbols)) - symbols.searchsorted(symbols)
    slots[targets] = suffixes
    heads[symbols] = targets + 1
