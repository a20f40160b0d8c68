"""Select the few probe shingles needed to find the sources of each unresolved passage in a large group.

Each region adds its own random weight to the total of every shingle it contains. A total therefore
approximates how many regions contain the shingle. Shingles that occur in the same regions have the same
total, so it also serves as their bucket key, ``circle``.

A source with repeated shingles has a smaller shingle set and needs less overlap to match. Such regions
get separate totals and buckets, so that a few of them do not loosen the bound for all the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallygrid.llm.arrays import factorize, mix64
from tallygrid.llm.counting import concat_totals
from tallygrid.llm.passage_check import PassageRule, within
from tallygrid.llm.passage_tiles import Passages, take_windows
from tallygrid.llm.words import TokenizedTexts

# Within a bucket (``circle``), a region's bytes from ``low`` to ``high`` are a query if ``is_open``, else a source.
MEMBER_SCHEMA = (
    "circle bigint, region bigint, doc bigint, is_open boolean, low bigint, high bigint"
)

_WEIGHT_BITS = 22


def shingle_weights(
    block: pa.RecordBatch, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle keys and summed weights of a block's ``regions``, for use as a ``KeyCountFn``."""
    shingles = _BlockShingles(
        pa.RecordBatch.from_struct_array(block["regions"][0].values), rule
    )
    return shingles.keys, np.bincount(
        shingles.slots.ravel(), shingles.weights.ravel()
    ).astype(np.int64)


def list_members(
    regions: pa.Table, key_totals: pa.Table, rule: PassageRule
) -> pa.Table:
    """Build ``MEMBER_SCHEMA`` rows from a block's regions and the total weights of its shingle keys."""
    batch = regions.combine_chunks().to_batches()[0]
    shingles = _BlockShingles(batch, rule)
    totals = concat_totals(key_totals)[shingles.slots]
    pair_ids = factorize(shingles.owners, shingles.codes)
    other_weights = [
        total - np.bincount(pair_ids, weights)[pair_ids]
        for total, weights in zip(totals, shingles.weights)
    ]
    group_hashes = mix64(batch["group"].to_numpy())[shingles.owners]
    members = []
    for size_class, min_size in enumerate((rule.shingles, 1)):
        bucket_keys = (mix64(2 * totals[size_class] + size_class) ^ group_hashes).view(
            np.int64
        )
        is_source = (shingles.weights[size_class] > 0) & (other_weights[0] > 0)
        is_probe = shingles.all_probes(
            other_weights[size_class], np.full(len(batch), min_size)
        )
        members += [
            shingles.excerpts(bucket_keys, is_source, False),
            shingles.excerpts(bucket_keys, is_probe, True),
        ]
    keys = ["circle", "region", "doc", "is_open"]
    merged = (
        pa.concat_tables(members)
        .group_by(keys, use_threads=False)
        .aggregate([("low", "min"), ("high", "max")])
    )
    return merged.rename_columns({"low_min": "low", "high_max": "high"})


class _BlockShingles(Passages):
    """A block's distinct shingle ``keys``, with each word's key index (``slots``) and ``weights`` per size class."""

    def __init__(self, regions: pa.RecordBatch, rule: PassageRule) -> None:
        self._regions = regions
        self._words = TokenizedTexts.of(regions["data"])
        super().__init__(
            self._words,
            regions["group"].to_numpy(),
            ~within(self._words, regions["settled"]),
            rule,
        )
        cum_with_repeats = np.cumsum(self.is_whole & (self.sizes < rule.shingles))
        in_passage_with_repeats = (
            cum_with_repeats
            > np.pad(cum_with_repeats, (rule.shingles, 0))[: len(cum_with_repeats)]
        )
        region_hashes = (
            mix64(regions["region"].to_numpy()) >> np.uint64(64 - _WEIGHT_BITS)
        ).view(np.int64)
        weights = (2**_WEIGHT_BITS + region_hashes)[self.owners] * self.has_shingle
        self.weights = np.stack([weights, weights * in_passage_with_repeats])
        keys, slots = np.unique(
            self.shingles * self.has_shingle >> np.uint64(1), return_inverse=True
        )
        self.keys = (
            keys[:, None] << np.uint64(1) | np.arange(2, dtype=np.uint64)
        ).ravel()
        self.slots = np.stack([2 * slots, 2 * slots + 1])

    def all_probes(
        self, other_weights: np.ndarray, min_sizes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the shingles that are a probe for any passage, given their weights from other regions."""
        is_probe = np.zeros(len(other_weights), bool)
        for starts, min_overlap in self.viable(other_weights > 0, min_sizes):
            counts = take_windows(other_weights, starts, self.rule.shingles)
            is_rarest = self.rarest(starts, counts, min_overlap)
            rows, offsets = np.nonzero(
                self.probes(starts, counts, is_rarest, self.covered(counts > 0))
            )
            is_probe[starts[rows] + offsets] = True
        return is_probe

    def excerpts(
        self, bucket_keys: np.ndarray, is_selected: np.ndarray, is_open: bool
    ) -> pa.Table:
        """Return ``MEMBER_SCHEMA`` rows that span all passages containing each selected shingle."""
        positions = np.flatnonzero(is_selected)
        offsets = self._words.offsets
        rows = self.owners[positions]
        starts = np.maximum(positions - self.rule.shingles + 1, offsets[rows])
        stops = np.minimum(positions + self.rule.words, offsets[rows + 1])
        return pa.table(
            {
                "circle": bucket_keys[positions],
                **{name: self._regions[name].take(rows) for name in ("region", "doc")},
                "is_open": np.full(len(rows), is_open),
                "low": self._words.byte_offsets(starts, rows),
                "high": self._words.byte_offsets(stops, rows),
            }
        )
