"""Winnowing: select a few fingerprints per text so that any long shared passage yields a shared fingerprint.

Each window of ``length`` words contains several k-grams, and the one with the smallest hash is selected.
The selection depends only on the window's words, not on its position. See Schleimer, Wilkerson
and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.arrays import (
    expand_ranges,
    list_array,
    run_starts,
    mix64,
    sliding_argmin,
    steps,
)
from tallygrid.llm.words import TokenizedTexts, build_translation_table

# Schema for a fingerprint and the ``words`` of all ``length``-word windows that selected it. ``places`` packs
# the position of each word, and of the following one: word index in the high 32 bits, byte offset in the low 32.
FINGERPRINTS = (
    "fingerprint bigint, length int, words array<binary>, places array<bigint>"
)

# Maximum number of 64-bit cells in the Bloom filter (32 MiB).
MAX_SIEVE_CELLS = 2**22

_ALPHANUMERIC = build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)

# A fingerprint's low bits select its cell. The six bits at each of these offsets select one bit in that cell.
_SIEVE_SHIFTS = (40, 46, 52, 58)

_FINGERPRINTS_PER_STEP = 2**15


@dataclass(frozen=True)
class BloomFilter:
    """A size-bounded Bloom filter over fingerprints, with few false positives and no false negatives."""

    cells: np.ndarray

    @classmethod
    def of(cls, fingerprints: DataFrame, count: int) -> BloomFilter:
        """Build a filter sized for about ``count`` values by aggregating the ``fingerprint`` column in Spark."""
        cells = np.zeros(min(1 << count.bit_length(), MAX_SIEVE_CELLS), np.int64)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
            for shift in _SIEVE_SHIFTS
        )
        by_cell = fingerprints.groupBy(
            F.col("fingerprint").bitwiseAND(len(cells) - 1).alias("cell")
        )
        cell_masks = by_cell.agg(F.bit_or(F.expr(mask_sql)).alias("bits")).toArrow()
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(cells)

    def lets_through(self, fingerprints: np.ndarray) -> np.ndarray:
        """Test each fingerprint for membership: True if possibly present, False if definitely absent."""
        masks = np.bitwise_or.reduce(
            [1 << (fingerprints >> shift & 63) for shift in _SIEVE_SHIFTS]
        )
        return self.cells[fingerprints & len(self.cells) - 1] & masks == masks


def winnow(words: TokenizedTexts, length: int) -> np.ndarray:
    """Return a 3-row array: fingerprints, and the start indices of the first and last window selecting each."""
    k = (length + 1) // 2
    window_starts, _ = expand_ranges(
        words.offsets[:-1],
        np.maximum(words.offsets[:-1], words.offsets[1:] - length + 1),
    )
    if not len(window_starts):
        return np.empty((3, 0), np.int64)
    kgram_hashes = words.shingles(k)
    min_indices = sliding_argmin(kgram_hashes, length - k + 1)[window_starts]
    run_offsets = run_starts(min_indices)
    # Rehash because minima are biased towards small values. Salting with the length keeps lengths distinct.
    fingerprints = mix64(
        kgram_hashes[min_indices[run_offsets]] + np.uint64(length)
    ).view(np.int64)
    return np.stack(
        [
            fingerprints,
            window_starts[run_offsets],
            window_starts[np.append(run_offsets[1:], len(window_starts)) - 1],
        ]
    )


def fingerprint_items(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Map ``item_id, data`` rows to ``item_id`` and ``FINGERPRINTS``. A short item is treated as one window."""
    for batch in steps(batches, "data"):
        words = TokenizedTexts.of(batch["data"], _ALPHANUMERIC)
        lengths = np.diff(words.offsets).clip(max=window)[words.owners()]
        for length in np.unique(lengths).tolist():
            spans = winnow(words, length)
            yield from _iter_context_batches(
                batch.select(["item_id"]),
                words,
                length,
                spans[:, lengths[spans[1]] == length],
            )


def fingerprint_documents(
    batches: Iterator[pa.RecordBatch], lengths: Sequence[int], sieve: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Replace ``data`` with ``n_words`` and the ``FINGERPRINTS`` that match the broadcast ``BloomFilter`` cells.

    Each text also produces one row with null fingerprint columns.
    """
    bloom_filter = BloomFilter(sieve.value)
    for batch in steps(batches, "data"):
        words = TokenizedTexts.of(batch["data"], _ALPHANUMERIC)
        metadata = batch.drop_columns("data").append_column(
            "n_words", pa.array(np.diff(words.offsets))
        )
        empty_columns = _build_context_columns(
            words, 0, np.empty((3, 0), np.int64), np.empty(0, np.int64)
        )
        yield _append_columns(
            metadata,
            {
                name: pa.nulls(len(metadata), column.type)
                for name, column in empty_columns.items()
            },
        )
        for length in lengths:
            spans = winnow(words, length)
            yield from _iter_context_batches(
                metadata, words, length, spans[:, bloom_filter.lets_through(spans[0])]
            )


def _iter_context_batches(
    metadata: pa.RecordBatch, words: TokenizedTexts, length: int, spans: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for start in range(0, spans.shape[1], _FINGERPRINTS_PER_STEP):
        chunk = spans[:, start : start + _FINGERPRINTS_PER_STEP]
        text_indices = np.searchsorted(words.offsets, chunk[1], side="right") - 1
        yield _append_columns(
            metadata.take(text_indices),
            _build_context_columns(words, length, chunk, text_indices),
        )


def _build_context_columns(
    words: TokenizedTexts, length: int, spans: np.ndarray, text_indices: np.ndarray
) -> dict[str, pa.Array]:
    fingerprints, first_starts, last_starts = spans
    list_offsets = np.cumulative_sum(
        last_starts + length - first_starts, include_initial=True
    )
    word_indices, span_indices = expand_ranges(first_starts, last_starts + length + 1)
    packed_positions = (
        word_indices - words.offsets[text_indices[span_indices]]
    ) << 32 | words.byte_offsets(word_indices, text_indices[span_indices])
    return {
        "fingerprint": pa.array(fingerprints),
        "length": pa.array(np.full(len(text_indices), length, np.int32)),
        "words": list_array(
            words.spelled(expand_ranges(first_starts, last_starts + length)[0]),
            list_offsets,
        ),
        "places": list_array(
            packed_positions, list_offsets + np.arange(len(list_offsets))
        ),
    }


def _append_columns(
    batch: pa.RecordBatch, columns: dict[str, pa.Array]
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | columns)
