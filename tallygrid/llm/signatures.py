"""Shingle sets, their MinHash signatures, and the sequential Bayesian test that compares them.

The test is BayesLSH-Lite, from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for
Fast Similarity Search" (2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tallygrid.llm.arrays import (
    flatten_bytes,
    odd_multipliers,
    run_starts,
    mix64,
    steps,
)
from tallygrid.llm.words import TokenizedTexts

SKETCH_SCHEMA = "doc bigint, n_shingles bigint, digest binary, buckets array<bigint>"
SHINGLE_SET_SCHEMA = "doc bigint, signature binary, shingles array<bigint>"

_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class MinHashRule:
    """MinHash LSH parameters for near-duplicate detection.

    Documents are near duplicates if the Jaccard similarity of their shingles is at least ``similarity``.
    A pair becomes a candidate if all ``band_size`` hashes match in any of the ``bands``. With the defaults,
    a pair exactly at the threshold is missed with probability 5e-6. Candidate signatures are compared
    ``batch_size`` hashes at a time, stopping early if the posterior probability that the pair meets the
    threshold drops below ``miss_probability``.
    """

    similarity: float = 0.75
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 4
    batch_size: int = 32
    miss_probability: float = 1e-7

    def __post_init__(self) -> None:
        if not (0 < self.similarity < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "the similarity and the miss probability must lie between 0 and 1"
            )
        if min(self.shingle_words, self.bands, self.band_size, self.batch_size) < 1:
            raise ValueError("shingles, bands and batches must not be empty")

    @property
    def n_hashes(self) -> int:
        return self.bands * self.band_size

    def fewest_matches(self) -> dict[int, int]:
        """Map the number of hashes compared after each batch to the minimum matches needed to avoid pruning.

        Under a uniform prior, m matches in n hashes give a Beta(m + 1, n - m + 1) posterior for the similarity.
        Its upper tail from t equals the probability of at most m successes in n + 1 trials of probability t.
        """
        min_matches = {}
        for n_compared in [
            *range(self.batch_size, self.n_hashes, self.batch_size),
            self.n_hashes,
        ]:
            tails = accumulate(
                _binomial_pmf(n_compared + 1, matches, self.similarity)
                for matches in range(n_compared)
            )
            min_matches[n_compared] = sum(
                tail < self.miss_probability for tail in tails
            )
        return min_matches


def sketch(
    batches: Iterator[pa.RecordBatch], rule: MinHashRule
) -> Iterator[pa.RecordBatch]:
    """Convert ``doc, text`` rows to ``SKETCH_SCHEMA``: a digest of the shingle set and one LSH bucket per band."""
    for batch in steps(batches, "text"):
        shingle_sets = _shingle_sets(batch["text"], rule.shingle_words)
        weighted_hashes = mix64(
            _compute_signatures(shingle_sets, rule.n_hashes)
        ) * odd_multipliers(rule.n_hashes)
        buckets = weighted_hashes.reshape(-1, rule.band_size).sum(axis=1).view(np.int64)
        offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32) * rule.bands
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "buckets": pa.ListArray.from_arrays(offsets, buckets),
            }
        )


def full_sets(
    batches: Iterator[pa.RecordBatch], rule: MinHashRule
) -> Iterator[pa.RecordBatch]:
    """Convert ``doc, text`` rows to ``SHINGLE_SET_SCHEMA``: the full signature and all distinct shingles."""
    for batch in steps(batches, "text"):
        shingle_sets = _shingle_sets(batch["text"], rule.shingle_words)
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "signature": [
                    signature.tobytes()
                    for signature in _compute_signatures(shingle_sets, rule.n_hashes)
                ],
                "shingles": pa.array(
                    [shingles.view(np.int64) for shingles in shingle_sets],
                    pa.list_(pa.int64()),
                ),
            }
        )


def link_tile(
    tile: pa.Table, threshold: float, min_matches: dict[int, int]
) -> pa.Table:
    """Return ``src, dst`` edges between the components of a tile's near duplicates, verified by exact Jaccard.

    Rows follow ``SHINGLE_SET_SCHEMA`` plus their current ``component``. Each ``is_left`` row is compared with
    each ``is_right`` row unless the two are already connected, so there are fewer edges than rows.
    """
    tile = tile.sort_by("doc")
    components = tile["component"].to_numpy().copy()
    is_right = tile["is_right"].to_numpy()
    signatures = (
        flatten_bytes(tile["signature"].combine_chunks())[0]
        .view(np.uint32)
        .reshape(len(tile), -1)
    )
    shingles = tile["shingles"].combine_chunks()
    encoded = shingles.flatten().dictionary_encode()
    sizes = shingles.value_lengths().to_numpy()
    shingle_sets = np.split(
        encoded.indices.to_numpy().astype(np.intp), np.cumsum(sizes)[:-1]
    )
    in_left_set = np.zeros(len(encoded.dictionary), bool)

    sources, targets = [], []
    for left in np.flatnonzero(tile["is_left"].to_numpy()):
        is_right[left] = False
        unconnected = np.flatnonzero(is_right & (components != components[left]))
        candidates = _prune_candidates(signatures, left, unconnected, min_matches)
        if not len(candidates):
            continue
        in_left_set[shingle_sets[left]] = True
        hits = in_left_set[
            np.concatenate([shingle_sets[candidate] for candidate in candidates])
        ]
        in_left_set[shingle_sets[left]] = False
        n_shared = np.add.reduceat(
            hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        to_merge = np.unique(
            components[
                candidates[
                    n_shared / (sizes[left] + sizes[candidates] - n_shared) >= threshold
                ]
            ]
        )
        components[np.isin(components, to_merge)] = components[left]
        sources += [components[left]] * len(to_merge)
        targets += to_merge.tolist()
    return pa.table(
        {"src": np.array(sources, np.int64), "dst": np.array(targets, np.int64)}
    )


def _prune_candidates(
    signatures: np.ndarray,
    left: int,
    candidates: np.ndarray,
    min_matches: dict[int, int],
) -> np.ndarray:
    """Return the ``candidates`` that remain plausible near duplicates of row ``left`` after every batch of hashes."""
    matches = np.zeros(len(candidates), np.int64)
    for start, stop in pairwise([0, *min_matches]):
        if not len(candidates):
            break
        matches += np.count_nonzero(
            signatures[candidates, start:stop] == signatures[left, start:stop], axis=1
        )
        is_plausible = matches >= min_matches[stop]
        candidates = candidates[is_plausible]
        matches = matches[is_plausible]
    return candidates


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingles. Fewer than ``width`` words give one shingle; no words, none."""
    words = TokenizedTexts.of(texts)
    shingles, shingle_sets = words.shingles(width), []
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start >= width:
            sorted_shingles = np.sort(shingles[start : stop - width + 1])
            shingle_sets.append(sorted_shingles[run_starts(sorted_shingles)])
        else:
            fallback_shingles = (
                [xxhash.xxh3_64_intdigest(words.hashes[start:stop])]
                if stop > start
                else []
            )
            shingle_sets.append(np.array(fallback_shingles, np.uint64))
    return shingle_sets


def _compute_signatures(shingle_sets: list[np.ndarray], n_hashes: int) -> np.ndarray:
    """Compute the MinHash signature matrix: one row per set, holding its minimum under each hash function."""
    multipliers = odd_multipliers(n_hashes).astype(np.uint32)[:, None]
    signatures = np.full(
        (len(shingle_sets), n_hashes), np.iinfo(np.uint32).max, np.uint32
    )
    for signature, shingles in zip(signatures, shingle_sets):
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            odd_hashes = shingles[start : start + _SHINGLES_PER_BATCH].astype(
                np.uint32
            ) | np.uint32(1)
            np.minimum(signature, (multipliers * odd_hashes).min(axis=1), out=signature)
    return signatures


def _binomial_pmf(trials: int, successes: int, probability: float) -> float:
    log_coefficient = math.log(math.comb(trials, successes))
    return math.exp(
        log_coefficient
        + successes * math.log(probability)
        + (trials - successes) * math.log1p(-probability)
    )
