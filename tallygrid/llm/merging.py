"""BPE encoding of pre-tokens: repeatedly merge the leftmost lowest-rank pair until no pair forms a token."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallygrid.llm.arrays import byte_lengths, flatten_bytes, run_starts
from tallygrid.llm.vocabulary import Vocabulary

# Merging in rounds takes quadratic time, so longer pre-tokens use the heap-based merge.
_MAX_BYTES_IN_ROUNDS = 128

_NO_TOKEN = 2**31 - 1


class PreTokenEncoder:
    """Batch BPE encoder that encodes each distinct pre-token only once."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        ranks = self._ranks = vocabulary.ranks
        self._tokens = pa.array(vocabulary.tokens(), pa.binary())
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(merges, np.int64)
        self._joined = np.array([*merges.values(), _NO_TOKEN])

    def encode(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token. Those already in the vocabulary are looked up without merging."""
        dict_encoded = pre_tokens.cast(pa.binary()).dictionary_encode()
        distinct = dict_encoded.dictionary
        vocab_ids = pc.index_in(distinct, self._tokens).fill_null(_NO_TOKEN).to_numpy()
        known = np.flatnonzero(vocab_ids != _NO_TOKEN)
        unknown = np.flatnonzero(vocab_ids == _NO_TOKEN)
        is_long = byte_lengths(distinct)[unknown] > _MAX_BYTES_IN_ROUNDS

        results = [
            (known, vocab_ids[known]),
            *self._merge_in_rounds(distinct, unknown[~is_long]),
        ]
        for row in unknown[is_long]:
            ids = self._merge_by_heap(distinct[row].as_py())
            results.append((np.full(len(ids), row), ids))
        rows, ids = np.concatenate(results, axis=1)
        offsets = np.cumulative_sum(
            np.bincount(rows), dtype=np.int32, include_initial=True
        )
        id_lists = pa.ListArray.from_arrays(
            offsets, ids[rows.argsort(kind="stable")].astype(np.int32)
        )
        return id_lists.take(dict_encoded.indices)

    def _merge_in_rounds(
        self, pre_tokens: pa.Array, indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge one pair per selected pre-token each round, yielding the row indices and ids of finished ones."""
        data, offsets = flatten_bytes(pre_tokens.take(indices))
        rows = np.repeat(indices, np.diff(offsets))
        ids = self._byte_ids[data]
        while len(ids):
            starts = run_starts(rows)
            merged_ids = self._joined[
                self._pairs.get_indexer(ids << 32 | np.roll(ids, -1))
            ]
            merged_ids[starts - 1] = _NO_TOKEN
            best_positions = (
                np.minimum.reduceat(merged_ids << 32 | np.arange(len(ids)), starts)
                % 2**32
            )
            can_merge = merged_ids[best_positions] != _NO_TOKEN
            is_active = np.repeat(can_merge, np.diff(starts, append=len(ids)))
            yield rows[~is_active], ids[~is_active]
            best_positions = best_positions[can_merge]
            ids[best_positions], is_active[best_positions + 1] = (
                merged_ids[best_positions],
                False,
            )
            rows, ids = rows[is_active], ids[is_active]

    def _merge_by_heap(self, pre_token: bytes) -> list[int]:
        # ``ends[start]`` is the end offset of the token at ``start`` (0 mid-token); ``starts[end]`` is the inverse.
        ends = [*range(1, len(pre_token) + 1), 0]
        starts = list(range(-1, len(pre_token)))
        heap = []

        def push_pair(middle: int) -> None:
            start, end = starts[middle], ends[middle]
            if 0 < middle < len(pre_token) and pre_token[start:end] in self._ranks:
                heapq.heappush(
                    heap, (self._ranks[pre_token[start:end]], start, middle, end)
                )

        for middle in range(len(pre_token)):
            push_pair(middle)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if (ends[start], ends[middle]) == (middle, end):
                ends[start], ends[middle], starts[end] = end, 0, start
                push_pair(start)
                push_pair(end)
        return [
            self._ranks[pre_token[start:end]] for start, end in enumerate(ends) if end
        ]
