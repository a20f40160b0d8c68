"""Compact windows: represent all passages of a text that share a min-hash as a single row.

The Cartesian tree of a text's shingle hashes has the minimum hash at its root, with subtrees built from
the hashes to its left and right. A node's hash is a passage's min-hash if and only if the passage contains
the node and lies within its subtree. For passages of t shingles, only subtrees of width at least t matter,
and a text of n shingles has about 2n / t of them. See Peng, Wang and Deng, "Near-Duplicate Sequence Search
at Scale for Large Language Model Memorization Evaluation" (2023).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallygrid.llm.arrays import (
    bounded_run_starts,
    odd_multipliers,
    run_starts,
    sliding_argmin,
    steps,
)
from tallygrid.llm.words import TokenizedTexts

# Passages with this min-hash start between the byte offsets ``first_start`` and ``last_start``.
# ``end`` is the end offset of the last passage, including trailing whitespace.
WINDOW_SCHEMA = "doc bigint, variant bigint, minhash bigint, first_start int, last_start int, end int"

# Smaller than every shingle hash. Marks text boundaries so that no subtree spans two texts.
SENTINEL_HASH = np.uint64(0)

_HALF_BITS = np.uint64(32)


@dataclass(frozen=True)
class WideNodes:
    """Cartesian tree nodes, each with a subtree spanning positions ``left`` to ``right``.

    Equal hashes within one passage length, as in periodic text, merge into one node from ``first`` to ``last``.
    """

    left: np.ndarray
    first: np.ndarray
    last: np.ndarray
    right: np.ndarray


def find_wide_nodes(hashes: np.ndarray, width: int) -> WideNodes:
    """Find the non-sentinel Cartesian tree nodes whose subtrees span at least ``width`` positions.

    These are the sliding window minima for that width. A subtree is bounded on each side by the nearest
    smaller hash, which is an ancestor and therefore also wide, so narrow nodes are never built.
    """
    padded = np.pad(hashes, width, constant_values=SENTINEL_HASH)
    min_positions = sliding_argmin(padded, width)
    nodes = min_positions[run_starts(min_positions)]
    group_starts = bounded_run_starts(nodes, width, padded[nodes])
    first = nodes[group_starts]
    last = nodes[np.append(group_starts[1:], len(nodes)) - 1]
    ranks = padded[first] >> _HALF_BITS
    left_bounds = _find_nearest_preceding(ranks, np.greater)
    right_bounds = (
        len(ranks) - 1 - _find_nearest_preceding(ranks[::-1], np.greater_equal)[::-1]
    )
    valid_idx = np.flatnonzero(ranks)
    positions = (
        last[left_bounds[valid_idx]] + 1,
        first[valid_idx],
        last[valid_idx],
        first[right_bounds[valid_idx]] - 1,
    )
    return WideNodes(*(position - width for position in positions))


def compact_windows(
    batches: Iterator[pa.RecordBatch],
    n_hashes: int,
    passage_words: int,
    shingle_words: int,
) -> Iterator[pa.RecordBatch]:
    """Convert ``doc, variant, data`` rows to compact windows (``WINDOW_SCHEMA``) for each hash function."""
    width = passage_words - shingle_words + 1
    for batch in steps(batches, "data"):
        words = TokenizedTexts.of(batch["data"])
        shingles = words.shingles(shingle_words)
        word_rows = words.owners()
        out_of_bounds = np.flatnonzero(
            np.arange(len(word_rows)) + shingle_words > words.offsets[word_rows + 1]
        )
        word_ends = np.minimum(
            np.append(words.starts, words.origins[-1])[1:],
            words.origins[word_rows + 1] - 1,
        )
        for multiplier in odd_multipliers(n_hashes):
            hashes = shingles * multiplier | np.uint64(1) << _HALF_BITS
            hashes[out_of_bounds] = SENTINEL_HASH
            nodes = find_wide_nodes(hashes, width)
            first_start = np.maximum(nodes.left, nodes.first - width + 1)
            last_start = np.minimum(nodes.last, nodes.right - width + 1)
            rows = word_rows[nodes.first]
            text_offsets = words.origins[rows]
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(rows),
                    "variant": batch["variant"].take(rows),
                    "minhash": hashes[nodes.first].view(np.int64),
                    "first_start": (words.starts[first_start] - text_offsets).astype(
                        np.int32
                    ),
                    "last_start": (words.starts[last_start] - text_offsets).astype(
                        np.int32
                    ),
                    "end": (
                        word_ends[last_start + passage_words - 1] - text_offsets
                    ).astype(np.int32),
                }
            )


def _find_nearest_preceding(ranks: np.ndarray, should_skip: np.ufunc) -> np.ndarray:
    """For each non-sentinel rank, find the nearest preceding index that is not skipped, using pointer jumping."""
    nearest = np.arange(len(ranks)) - 1
    pending = np.flatnonzero(ranks)
    while len(pending := pending[should_skip(ranks[nearest[pending]], ranks[pending])]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest
