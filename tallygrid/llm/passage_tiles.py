"""Compare every unresolved passage in a tile with all passages from the tile's earlier documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallygrid.llm.arrays import (
    expand_ranges,
    first_occurrences,
    factorize,
    run_starts,
    mix64,
)
from tallygrid.llm.passage_check import PassageRule, jaccard, within
from tallygrid.llm.words import TokenizedTexts

# Byte ranges covered by near duplicates, with no minimum length applied.
COVERED_RANGE_SCHEMA = "doc bigint, variant bigint, start bigint, end bigint"

_PASSAGES_PER_BATCH = 512
_PAIRS_PER_BATCH = 2048


def search_tiles(regions: pa.Table, rule: PassageRule) -> pa.Table:
    """Search the regions of complete tiles and return the newly matched ranges as ``COVERED_RANGE_SCHEMA`` rows.

    Each region has a ``tile``, ``doc`` and ``variant``, the text ``data`` beginning at byte offset ``start``,
    and the ``settled`` ranges of ``data``, which are already resolved and need no search.
    """
    batch = regions.sort_by("doc").combine_chunks().to_batches()[0]
    words = TokenizedTexts.of(batch["data"])
    is_resolved = within(words, batch["settled"])
    index = _ShingleIndex(
        words, batch["tile"].to_numpy(), batch["doc"].to_numpy(), ~is_resolved, rule
    )
    index.run()

    matched = np.flatnonzero(~is_resolved & ~index.is_open)
    runs = run_starts(matched - np.arange(len(matched)), index.owners[matched])
    starts = matched[runs]
    rows = index.owners[matched[runs]]
    stops = starts + np.diff(runs, append=len(matched))
    ends = np.minimum(
        np.append(words.starts, words.origins[-1])[stops], words.origins[rows + 1] - 1
    )
    metadata = batch.select(["doc", "variant", "start"]).take(rows)
    shift = metadata["start"].to_numpy() - words.origins[rows]
    return pa.table(
        {
            "doc": metadata["doc"],
            "variant": metadata["variant"],
            "start": words.starts[starts] + shift,
            "end": ends + shift,
        }
    )


class Passages:
    """Shingle sets for all passages in a batch of texts. Texts with different ``group_ids`` share no shingles."""

    def __init__(
        self,
        words: TokenizedTexts,
        group_ids: np.ndarray,
        is_open: np.ndarray,
        rule: PassageRule,
    ) -> None:
        self.rule = rule
        self.is_open = is_open
        self.owners = words.owners()
        positions = np.arange(len(is_open))
        remaining_words = words.offsets[self.owners + 1] - positions
        self.is_whole = remaining_words >= rule.words
        self.has_shingle = remaining_words >= rule.shingle_words
        self.shingles = (
            words.shingles(rule.shingle_words) ^ mix64(group_ids)[self.owners]
        )
        self.shingles[~self.has_shingle] = mix64(positions[~self.has_shingle])

        self.codes = factorize(self.shingles)
        self.order = np.sort(self.codes.astype(np.int64) << 32 | positions) & (
            2**32 - 1
        )
        repeat_idx = np.flatnonzero(
            (np.diff(self.codes[self.order]) == 0)
            & (np.diff(self.order) < rule.shingles)
        )
        self.recurring = self.order[repeat_idx], self.order[repeat_idx + 1]
        self.previous = np.full(len(positions), -1, np.int32)
        self.previous[self.recurring[1]] = self.recurring[0]
        self.sizes = self.set_sums(np.ones(len(positions), bool))

    def set_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the distinct shingles of the passage starting at each word."""
        width = self.rule.shingles
        values = values.astype(np.int64, copy=False)
        (prev_pos, next_pos), duplicate_deltas = self.recurring, np.zeros_like(values)
        np.add.at(duplicate_deltas, (next_pos - width + 1).clip(0), values[prev_pos])
        np.subtract.at(duplicate_deltas, prev_pos + 1, values[prev_pos])
        prefix_sums = np.cumulative_sum(
            np.pad(values, (0, width - 1)), include_initial=True
        )
        return prefix_sums[width:] - prefix_sums[:-width] - np.cumsum(duplicate_deltas)

    def needed(self, starts: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return each passage's minimum overlap with a near duplicate of at least ``other_sizes`` distinct shingles."""
        sizes = self.sizes[starts]
        similarity = self.rule.similarity
        return np.ceil(
            similarity * np.maximum(sizes, (sizes + other_sizes) / (1 + similarity))
            - 1e-9
        )

    def viable(
        self, is_shared: np.ndarray, min_sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of passages with unresolved words and enough shared shingles, plus their minimum overlaps.

        ``min_sizes`` gives, for each text, the smallest set size that its passages may be compared with.
        """
        n_shared = self.set_sums(is_shared)
        starts = np.flatnonzero(
            self.is_whole & (n_shared / self.sizes >= self.rule.similarity)
        )
        cum_open = np.cumulative_sum(self.is_open, include_initial=True)
        starts = starts[cum_open[starts + self.rule.words] > cum_open[starts]]
        min_overlap = self.needed(starts, min_sizes[self.owners[starts]])
        has_min_overlap = n_shared[starts] >= min_overlap
        starts = starts[has_min_overlap]
        min_overlap = min_overlap[has_min_overlap]
        for i in range(0, len(starts), _PASSAGES_PER_BATCH):
            yield starts[i : i + _PASSAGES_PER_BATCH], min_overlap[
                i : i + _PASSAGES_PER_BATCH
            ]

    def rarest(
        self, starts: np.ndarray, counts: np.ndarray, min_overlap: np.ndarray
    ) -> np.ndarray:
        """Mark each passage's lowest-count shingles for prefix filtering: one more than a near duplicate may lack."""
        is_first = (
            take_windows(self.previous, starts, self.rule.shingles) < starts[:, None]
        )
        return (
            (counts * is_first).argsort().argsort()
            <= self.rule.shingles - min_overlap[:, None]
        ) & is_first

    def probes(
        self,
        starts: np.ndarray,
        counts: np.ndarray,
        is_rarest: np.ndarray,
        is_coverable: np.ndarray,
    ) -> np.ndarray:
        """Mark the probe shingles, one of which a source must contain to match an unresolved, coverable word.

        Such a source contains one of the rarest shingles, and also one outside any run of resolved words.
        Whichever of the two sets has the lower total ``counts`` is used.
        """
        rule = self.rule
        is_open = take_windows(self.is_open, starts, self.rule.words)
        cum_open = np.cumulative_sum(is_open, axis=1, include_initial=True)
        is_outside_run = cum_open != cum_open[:, [rule.words // 2]]
        is_outer_shingle = (
            is_outside_run[:, : rule.shingles] | is_outside_run[:, rule.shingle_words :]
        )
        is_cheaper = (counts * is_outer_shingle).sum(axis=1) < (counts * is_rarest).sum(
            axis=1
        )
        can_add_coverage = (is_coverable & is_open).any(axis=1, keepdims=True)
        return (
            np.where(is_cheaper[:, None], is_outer_shingle, is_rarest)
            & (counts > 0)
            & can_add_coverage
        )

    def covered(self, is_shared: np.ndarray) -> np.ndarray:
        """Mark the words of each passage from its first shared shingle to its last."""
        offsets = np.arange(self.rule.words)
        n_leading = is_shared.argmax(axis=1)
        n_trailing = is_shared[:, ::-1].argmax(axis=1)
        return (offsets >= n_leading[:, None]) & (offsets[::-1] >= n_trailing[:, None])


class _ShingleIndex(Passages):
    """An inverted shingle index over texts sorted by document id. Pruning uses exact bounds only."""

    def __init__(
        self,
        words: TokenizedTexts,
        tile_ids: np.ndarray,
        doc_ids: np.ndarray,
        is_open: np.ndarray,
        rule: PassageRule,
    ):
        super().__init__(words, tile_ids, is_open, rule)
        self.tiles, codes = factorize(tile_ids), self.codes[self.order]
        self.by_code, self.by_doc = run_starts(codes), run_starts(
            codes, doc_ids[self.owners[self.order]]
        )

        # Deduplicate source passages by shingle set, keeping the first occurrence.
        starts = np.flatnonzero(self.is_whole)
        set_ids = factorize(self.set_sums(mix64(self.shingles).view(np.int64))[starts])
        self.sources = starts[first_occurrences(set_ids)]

    def run(self) -> None:
        """Clear ``is_open`` from the first to the last shared shingle of every near duplicate."""
        # Sources with repeated shingles have smaller sets. Index them separately to keep the other bounds tight.
        size_classes = np.digitize(
            self.sizes[self.sources],
            sorted([self.rule.shingle_words, self.rule.shingles]),
        )
        for size_class in np.flatnonzero(np.bincount(size_classes)):
            self._index(self.sources[size_classes == size_class])
            for starts, min_overlap in self.viable(
                self.n_earlier > 0, self.smallest[self.tiles]
            ):
                self._settle(starts, min_overlap)

    def _index(self, sources: np.ndarray) -> None:
        """Build sorted posting lists of each shingle's first position in each source.

        ``holders`` stores the postings, and ``firsts`` stores the offset of each shingle's list.
        """
        positions = np.arange(len(self.codes))
        self.is_source = np.zeros(len(positions), bool)
        self.is_source[sources] = True
        cum_sources = np.cumulative_sum(self.is_source, include_initial=True)
        is_posting = (
            cum_sources[1:]
            > cum_sources[np.maximum(self.previous, positions - self.rule.shingles) + 1]
        )[self.order]
        cum_postings = np.cumulative_sum(is_posting, include_initial=True)
        self.holders, self.firsts = self.order[is_posting], cum_postings[self.by_code]
        self.n_earlier = np.empty_like(self.order)
        self.n_earlier[self.order] = np.repeat(
            cum_postings[self.by_doc], np.diff(self.by_doc, append=len(is_posting))
        )
        self.n_earlier -= self.firsts[self.codes]
        self.smallest = np.full(self.tiles.max() + 1, self.rule.shingles)
        np.minimum.at(
            self.smallest, self.tiles[self.owners[sources]], self.sizes[sources]
        )

    def _settle(self, starts: np.ndarray, min_overlap: np.ndarray) -> None:
        """Scan the earlier postings of each passage's probes until none remain or no more words can be covered."""
        counts = take_windows(self.n_earlier, starts, self.rule.shingles)
        is_rarest, is_coverable, stride = (
            self.rarest(starts, counts, min_overlap),
            self.covered(counts > 0),
            1,
        )
        while len(starts):
            is_probe = self.probes(starts, counts, is_rarest, is_coverable)
            is_pending = is_probe.any(axis=1)
            starts, counts, is_rarest, is_coverable = (
                arr[is_pending] for arr in (starts, counts, is_rarest, is_coverable)
            )

            rows = np.arange(len(starts))
            offsets = is_probe[is_pending].argmax(axis=1)
            probes = starts + offsets
            n_remaining = counts[rows, offsets]
            scan_starts = (
                self.firsts[self.codes[probes]] + self.n_earlier[probes] - n_remaining
            )
            n_scanned = n_remaining.clip(max=stride)
            posting_idx, passage_idx = expand_ranges(
                scan_starts, scan_starts + n_scanned
            )
            for i in range(0, len(passage_idx), _PAIRS_PER_BATCH):
                chunk = slice(i, i + _PAIRS_PER_BATCH)
                self._compare(
                    starts[passage_idx[chunk]], self.holders[posting_idx[chunk]]
                )
            counts[rows, offsets] -= n_scanned
            stride = min(2 * stride, _PAIRS_PER_BATCH)

    def _compare(self, starts: np.ndarray, postings: np.ndarray) -> None:
        """Compare each passage with the sources in which its posting is the first occurrence of that shingle."""
        width = self.rule.shingles
        context_idx = (postings[:, None] + np.arange(1 - width, width)).clip(
            0, len(self.codes) - 1
        )
        is_hit = _is_in_row(
            self.codes[context_idx], take_windows(self.codes, starts, width)
        )
        cum_hits = np.cumulative_sum(is_hit, axis=1, include_initial=True)
        source_starts = context_idx[:, :width]
        is_candidate = self.is_source[source_starts] & (
            self.owners[source_starts] == self.owners[postings, None]
        )
        is_candidate &= source_starts > self.previous[postings, None]
        max_overlap = np.minimum(
            cum_hits[:, width:] - cum_hits[:, :-width], self.sizes[source_starts]
        ).clip(max=self.sizes[starts, None])
        is_candidate &= max_overlap >= self.needed(
            starts[:, None], self.sizes[source_starts]
        )
        starts, source_starts = np.divmod(
            np.unique((starts[:, None] << 32 | source_starts)[is_candidate]), 2**32
        )

        query = take_windows(self.codes, starts, width)
        source = take_windows(self.codes, source_starts, width)
        is_match = jaccard(query, source) >= self.rule.similarity
        rows, offsets = np.nonzero(
            self.covered(_is_in_row(query[is_match], source[is_match]))
        )
        self.is_open[starts[is_match][rows] + offsets] = False


def take_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return one row of ``width`` consecutive values for each position in ``starts``."""
    return values[starts[:, None] + np.arange(width)]


def _is_in_row(codes: np.ndarray, sets: np.ndarray) -> np.ndarray:
    """Return whether each code occurs in the corresponding row of ``sets``."""
    row_prefixes = np.arange(len(sets))[:, None] << 32
    sorted_keys = (row_prefixes | np.sort(sets)).ravel()
    query_keys = row_prefixes | codes
    return (
        sorted_keys[
            np.searchsorted(sorted_keys, query_keys).clip(max=len(sorted_keys) - 1)
        ]
        == query_keys
    )
