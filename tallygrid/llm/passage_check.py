"""Verify candidate passages against excerpts of their sources using exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallygrid.llm.arrays import (
    byte_lengths,
    expand_ranges,
    first_occurrences,
    merge_ranges,
    factorize,
    mix64,
    iter_batch_bounds,
    steps,
)
from tallygrid.llm.words import TokenizedTexts

# A byte range without a fingerprint is a confirmed duplicate; one with a fingerprint still needs a lookup.
# A fingerprint without a range identifies a passage that is not a duplicate but may be the source of one.
RANGE_SCHEMA = "doc bigint, variant bigint, start int, end int, fingerprint bigint"

_PASSAGES_PER_BATCH = 8192


@dataclass(frozen=True)
class PassageRule:
    """Thresholds for near-duplicate detection on passages of ``words`` words.

    Two passages are compared if at least ``agreeing`` of their ``n_hashes`` min-hashes match. They are
    near duplicates if the Jaccard similarity of their shingle sets is at least ``similarity``.
    """

    words: int = 50
    shingle_words: int = 5
    similarity: float = 0.75
    n_hashes: int = 6
    agreeing: int = 2

    def __post_init__(self) -> None:
        if not 2 <= self.shingle_words <= self.words:
            raise ValueError(
                "a shingle must have at least two words, and no more than a passage"
            )
        if not (0 < self.similarity <= 1 and 1 <= self.agreeing <= self.n_hashes):
            raise ValueError(
                "the similarity must lie in (0, 1], and the agreeing hashes in 1..n_hashes"
            )

    @property
    def shingles(self) -> int:
        """The number of shingles in a passage."""
        return self.words - self.shingle_words + 1


def check_passages(
    batches: Iterator[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Convert ``STRETCH_SCHEMA`` rows, joined with their ``data`` and ``candidates``, to ``RANGE_SCHEMA`` rows.

    A candidate marks the bytes from ``start`` to ``end`` as a possible duplicate of ``excerpt``. The ranges
    covered by its near-duplicate passages are emitted as confirmed. Every passage that starts in a stretch
    is fingerprinted unless an excerpt contains it verbatim, so a first occurrence is always fingerprinted.
    """
    for batch in steps(batches, "data"):
        words = TokenizedTexts.of(batch["data"])
        shingles = words.shingles(rule.shingle_words)
        starts, stops, is_exact_match = _verify_candidates(
            words, shingles, batch["candidates"], rule
        )
        yield _to_range_batch(batch, words, starts, stops=stops)

        is_inherited = within(words, batch["inherited"])
        starts = np.flatnonzero(is_inherited & ~is_exact_match)
        yield _to_range_batch(
            batch,
            words,
            starts,
            starts + rule.words,
            _compute_fingerprints(shingles, starts, rule),
        )

        starts = np.flatnonzero(within(words, batch["shared"]) & ~is_inherited)
        yield _to_range_batch(
            batch,
            words,
            starts,
            fingerprints=_compute_fingerprints(shingles, starts, rule),
        )


def _word_ranges(words: TokenizedTexts, spans: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the row index of each byte range and the index range of the words that start in it."""
    rows = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    flat_spans = spans.flatten()
    offsets = (
        words.origins[rows] + flat_spans.field(bound).to_numpy()
        for bound in ("start", "end")
    )
    return rows, *(np.searchsorted(words.starts, offset) for offset in offsets)


def within(words: TokenizedTexts, spans: pa.Array) -> np.ndarray:
    """Return a mask of the words that start inside one of their text's byte ranges."""
    _, starts, stops = _word_ranges(words, spans)
    is_within = np.zeros(len(words.starts), bool)
    is_within[expand_ranges(starts, stops)[0]] = True
    return is_within


def _verify_candidates(
    words: TokenizedTexts, shingles: np.ndarray, candidates: pa.Array, rule: PassageRule
) -> tuple[np.ndarray, ...]:
    """Return the near-duplicate ranges of at least ``rule.words`` words and a mask of exact-match starts."""
    rows, starts, stops = _word_ranges(words, candidates)
    excerpts = candidates.flatten().field("excerpt")
    matched_ranges = [np.empty((2, 0), np.int64)]
    is_exact_match = np.zeros(len(shingles), bool)
    for lo, hi in iter_batch_bounds(
        byte_lengths(excerpts) + words.ends[stops - 1] - words.starts[starts]
    ):
        positions, excerpt_ids = expand_ranges(
            starts[lo:hi], stops[lo:hi] - rule.shingle_words + 1
        )
        first_shared, last_shared, exact_starts = _find_near_repeats(
            shingles[positions], excerpt_ids, TokenizedTexts.of(excerpts[lo:hi]), rule
        )
        is_exact_match[positions[exact_starts]] = True
        # Offset by the row index so that ranges from adjacent texts are not merged.
        shift = rows[lo:hi][excerpt_ids[first_shared]]
        matched_ranges.append(
            merge_ranges(
                positions[first_shared] + shift,
                positions[last_shared] + rule.shingle_words + shift,
            )
        )
    starts, stops = merge_ranges(*np.concatenate(matched_ranges, axis=1))
    shift = (
        np.searchsorted(
            words.offsets + np.arange(len(words.offsets)), starts, side="right"
        )
        - 1
    )
    is_long_enough = stops - starts >= rule.words
    return (
        (starts - shift)[is_long_enough],
        (stops - shift)[is_long_enough],
        is_exact_match,
    )


def _find_near_repeats(
    query: np.ndarray,
    excerpt_ids: np.ndarray,
    excerpts: TokenizedTexts,
    rule: PassageRule,
) -> tuple[np.ndarray, ...]:
    """Return the first and last shared shingle of each ``query`` passage with a near duplicate in its excerpt.

    ``excerpt_ids`` maps each shingle in ``query`` to its excerpt. A passage is aligned with the excerpt on
    its first shared shingle, falling back to its last. The third return value holds the start positions
    of the passages that match exactly.
    """
    width = rule.shingles
    positions, source_ids = expand_ranges(
        excerpts.offsets[:-1], excerpts.offsets[1:] - rule.shingle_words + 1
    )
    query = query ^ mix64(excerpt_ids)
    source = excerpts.shingles(rule.shingle_words)[positions] ^ mix64(source_ids)
    codes = factorize(np.concatenate([source, query]))
    source, query = np.split(codes, [len(source)])
    match_idx = first_occurrences(codes)[query]
    is_shared = match_idx < len(source)
    shared_idx = np.flatnonzero(is_shared)
    cum_shared = np.cumulative_sum(is_shared, include_initial=True)

    is_complete = (
        excerpt_ids[: len(excerpt_ids) - width + 1] == excerpt_ids[width - 1 :]
    )
    starts = np.flatnonzero(
        is_complete
        & (cum_shared[width:] - cum_shared[:-width] >= rule.similarity * width)
    )
    first_shared = shared_idx[cum_shared[starts]]
    last_shared = shared_idx[cum_shared[starts + width] - 1]
    excerpt_bounds = np.searchsorted(source_ids, np.arange(len(excerpts.offsets)))
    min_start = excerpt_bounds[excerpt_ids[starts]]
    max_start = excerpt_bounds[excerpt_ids[starts] + 1] - width
    query_passages = sliding_window_view(query, width)
    source_passages = sliding_window_view(source, width)
    # A passage whose shingles are also consecutive in the excerpt is an exact match and needs no further check.
    cum_consecutive = np.cumulative_sum(
        is_shared[:-1] & is_shared[1:] & (np.diff(match_idx) == 1), include_initial=True
    )
    is_exact = (
        cum_consecutive[starts + width - 1] - cum_consecutive[starts] == width - 1
    )
    is_confirmed = is_exact.copy()
    n_shared = cum_shared[starts + width] - cum_shared[starts]
    is_query_distinct = _has_no_repeats(query, width)[starts]
    is_source_distinct = _has_no_repeats(source, width)
    for anchors in (first_shared, last_shared):
        aligned_starts = np.clip(
            match_idx[anchors] - (anchors - starts), min_start, max_start
        )
        # If neither passage has repeated shingles, their overlap is at most the number of shingles found
        # in the excerpt and at least the number that match by position.
        both_distinct = is_query_distinct & is_source_distinct[aligned_starts]
        pending = np.flatnonzero(
            ~is_confirmed
            & (~both_distinct | (n_shared / (2 * width - n_shared) >= rule.similarity))
        )
        for chunk in np.array_split(pending, len(pending) // _PASSAGES_PER_BATCH + 1):
            left = query_passages[starts[chunk]]
            right = source_passages[aligned_starts[chunk]]
            n_equal = np.count_nonzero(left == right, axis=1)
            is_exact[chunk] = n_equal == width
            is_accepted = is_exact[chunk] | both_distinct[chunk] & (
                n_equal / (2 * width - n_equal) >= rule.similarity
            )
            is_confirmed[chunk] = is_accepted
            is_confirmed[chunk[~is_accepted]] = (
                jaccard(left[~is_accepted], right[~is_accepted]) >= rule.similarity
            )
    return first_shared[is_confirmed], last_shared[is_confirmed], starts[is_exact]


def _has_no_repeats(codes: np.ndarray, width: int) -> np.ndarray:
    """Return whether each sliding window of ``width`` codes contains only codes that are unique in the array."""
    cum_repeated = np.cumulative_sum(
        np.bincount(codes)[codes] > 1, include_initial=True
    )
    return cum_repeated[width:] == cum_repeated[:-width]


def jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise Jaccard similarity of ``left`` and ``right``, treating each row as a set."""

    def count_distinct(rows: np.ndarray) -> np.ndarray:
        return 1 + np.count_nonzero(np.diff(np.sort(rows)), axis=1)

    union_size = count_distinct(np.hstack([left, right]))
    return (count_distinct(left) + count_distinct(right) - union_size) / union_size


def _compute_fingerprints(
    shingles: np.ndarray, starts: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Hash the passage at each start position by combining shingles that together cover all its words."""
    combined = shingles[starts + rule.shingles - 1]
    for offset in range(0, rule.shingles - 1, rule.shingle_words):
        combined = mix64(combined) + shingles[starts + offset]
    return combined.view(np.int64)


def _to_range_batch(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    word_starts: np.ndarray,
    stops: np.ndarray | None = None,
    fingerprints: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Convert word ranges to a ``RANGE_SCHEMA`` batch, including trailing whitespace. Omitted values are null."""
    rows = np.searchsorted(words.offsets, word_starts, side="right") - 1
    starts = ends = pa.nulls(len(rows), pa.int32())
    if stops is not None:
        ends = np.minimum(
            np.append(words.starts, words.origins[-1])[stops],
            words.origins[rows + 1] - 1,
        )
        starts, ends = (
            (bounds - words.origins[rows]).astype(np.int32)
            for bounds in (words.starts[word_starts], ends)
        )
    return pa.record_batch(
        {
            "doc": batch["doc"].take(rows),
            "variant": batch["variant"].take(rows),
            "start": starts,
            "end": ends,
            "fingerprint": (
                pa.nulls(len(rows), pa.int64())
                if fingerprints is None
                else fingerprints
            ),
        }
    )
