"""Count pairs of frequency ranks using direct addressing.

The pair space is partitioned into square tiles. Frequent items have small ranks, so most pairs fall
into a few dense tiles near the origin. These are counted with a single ``bincount``; only the pairs in
the remaining sparse tiles are sorted.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallygrid.llm.arrays import factorize, mix64

# A tile is dense if it has at most this many cells per pair. This also bounds the counters' memory usage.
CELLS_PER_DENSE_PAIR = 8


class PairCounts(NamedTuple):
    """Distinct pairs and their ``counts``. ``rows`` maps each input pair to its index among them."""

    left: np.ndarray
    right: np.ndarray
    counts: np.ndarray
    rows: np.ndarray


def count_pairs(
    left: np.ndarray,
    right: np.ndarray,
    tile_bits: int,
    weights: np.ndarray | None = None,
) -> PairCounts:
    """Count the pairs, or sum their ``weights``, using square tiles of ``2 ** tile_bits`` ranks per side."""
    tile_area = 4**tile_bits
    offset_mask = 2**tile_bits - 1
    tile_ids = factorize(left >> tile_bits, right >> tile_bits).astype(np.int64)
    cells = (left & offset_mask) << tile_bits | right & offset_mask
    is_dense = np.bincount(tile_ids) * CELLS_PER_DENSE_PAIR >= tile_area
    dense = np.flatnonzero(is_dense[tile_ids])
    sparse = np.flatnonzero(~is_dense[tile_ids])
    weights = np.ones(len(tile_ids), np.int64) if weights is None else weights

    rows = np.empty(len(tile_ids), np.int64)
    addresses = (np.cumsum(is_dense) - 1)[tile_ids[dense]] * tile_area + cells[dense]
    dense_counts, rows[dense] = _count_in_place(addresses, weights[dense])
    sparse_counts, rows[sparse] = _count_by_sorting(
        tile_ids[sparse] * tile_area + cells[sparse], weights[sparse]
    )
    rows[sparse] += len(dense_counts)

    unique_idx = np.empty(len(dense_counts) + len(sparse_counts), np.int64)
    unique_idx[rows] = np.arange(len(rows))
    return PairCounts(
        left[unique_idx],
        right[unique_idx],
        np.concatenate([dense_counts, sparse_counts]),
        rows,
    )


def tile_hashes(left: np.ndarray, right: np.ndarray, tile_bits: int) -> np.ndarray:
    """Return a hash of the tile that contains each pair."""
    return mix64(mix64(left >> tile_bits) + (right >> tile_bits).astype(np.uint64))


def _count_in_place(
    addresses: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    # The counters are doubles, which represent every count below 2 ** 53 exactly.
    counters = np.bincount(addresses, weights)
    is_used = counters > 0
    return counters[is_used].astype(np.int64), (np.cumsum(is_used) - 1)[addresses]


def _count_by_sorting(
    coordinates: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(coordinates)
    is_group_start = np.diff(coordinates[order], prepend=-1) != 0
    rows = np.empty(len(order), np.int64)
    rows[order] = np.cumsum(is_group_start) - 1
    return np.add.reduceat(weights[order], np.flatnonzero(is_group_start)), rows
