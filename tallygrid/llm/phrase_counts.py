"""Exact counting of frequent phrases (n-grams) in a corpus, one phrase length at a time.

The corpus is stored in blocks, each holding a stream of integers that start out as block-local word ids.
After the words are counted, each id is replaced by its global frequency rank, or by 0 if it is infrequent.
Adjacent ranks are then paired, the frequent pairs are ranked, and those ranks become the next stream. An
(n + 1)-gram is thus encoded as its prefix and suffix n-grams, and is counted only if both are frequent.

Each block pre-aggregates its own stream and looks up the ranks of its entries through ``rank_exchange``.
The vocabulary is never broadcast or collected.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.arrays import (
    byte_lengths,
    first_occurrences,
    flatten_bytes,
    factorize,
    steps,
    struct_array,
)
from tallygrid.llm.counting import compress_ints, decompress_ints
from tallygrid.llm.pair_tiles import count_pairs, tile_hashes
from tallygrid.llm.rank_exchange import (
    FrequencyRanking,
    EntryCounts,
    estimate_max_senders,
    single_row_list_array,
)
from tallygrid.llm.words import TokenizedTexts, build_translation_table
from tallygrid.storage.scratch import ScratchSpace

# Phrase delimiters: a phrase never spans one of these characters.
BREAKS = ".,;:!?\n\v\f\r"

BYTES_PER_BLOCK = 2**22

# Approximate upper bound on the entries a task aggregates for one tile, even if every block fills that tile.
ENTRIES_PER_TILE = 2**18

_MAX_TILE_BITS = 7
_WORDS = build_translation_table(string.whitespace + BREAKS)
_IS_BREAK = np.isin(np.arange(256), list(BREAKS.encode()))
_BLOCKS = "stream binary, word array<binary>, lang array<string>, totals array<struct<lang:string,n:bigint>>"


class PhraseCounts(NamedTuple):
    """Word totals (``n_words`` per ``lang``) and one table of frequent phrases per length, starting at 1.

    Every table has ``rank`` and ``count``. The unigram table also has ``word`` and ``lang``. The others have
    ``left`` and ``right``: the ranks in the previous table of the phrase minus its last or first word, respectively.
    """

    totals: DataFrame
    levels: list[DataFrame]


def count_phrases(
    texts: DataFrame, max_words: int, min_count: int, scratch: ScratchSpace
) -> PhraseCounts:
    """Count the phrases in ``lang, data`` rows that occur at least ``min_count`` times within a language."""
    blocks, metrics = scratch.save_and_measure(
        texts.mapInArrow(partial(_tokenise, limit=BYTES_PER_BLOCK), _BLOCKS).withColumn(
            "block", F.monotonically_increasing_id()
        ),
        n_blocks=F.count("*"),
    )
    totals = (
        blocks.select(F.inline("totals"))
        .groupBy("lang")
        .agg(F.sum("n").alias("n_words"))
    )
    n_blocks = max(metrics["n_blocks"], 1)
    tile_bits = min(
        _MAX_TILE_BITS,
        (max(ENTRIES_PER_TILE // estimate_max_senders(n_blocks), 1).bit_length() - 1)
        // 2,
    )

    levels = []
    for counter in [_WordCounter(), *[_PairCounter(tile_bits)] * (max_words - 1)]:
        ranking = FrequencyRanking(blocks, n_blocks, counter, min_count, scratch)
        levels.append(ranking.entries)
        if len(levels) < max_words:
            blocks = scratch.save(ranking.ranked_blocks())
    return PhraseCounts(totals, levels)


class _WordCounter:
    """Counts words in a stream of 1-based indices into the block's local vocabulary."""

    columns = ("stream", "word", "lang")
    fields = {"word": "binary", "lang": "string", "count": "bigint"}

    def tally(self, block: pa.RecordBatch | pa.Table) -> EntryCounts:
        stream = decompress_ints(block["stream"][0].as_py())
        words = block["word"][0].values
        positions = np.flatnonzero(stream)
        entries = {
            "word": words,
            "lang": block["lang"][0].values,
            "count": np.bincount(stream)[1:],
        }
        return EntryCounts(entries, positions, stream[positions] - 1)

    def hashes(self, entries: dict) -> np.ndarray:
        return TokenizedTexts.of(entries["word"]).hashes

    def add_up(
        self, word: pa.Array, lang: pa.Array, count: pa.Array
    ) -> tuple[pa.Array, np.ndarray]:
        codes = factorize(word, lang)
        first_indices = first_occurrences(codes)
        sums = np.bincount(codes, count.to_numpy()).astype(np.int64)
        return (
            struct_array(
                word=word.take(first_indices), lang=lang.take(first_indices), count=sums
            ),
            codes,
        )


@dataclass(frozen=True)
class _PairCounter:
    """Counts adjacent pairs in a stream of ranks, grouped by tile."""

    tile_bits: int

    columns = ("stream",)
    fields = {"left": "bigint", "right": "bigint", "count": "bigint"}

    def tally(self, block: pa.RecordBatch | pa.Table) -> EntryCounts:
        stream = decompress_ints(block["stream"][0].as_py())
        positions = np.flatnonzero((stream[:-1] > 0) & (stream[1:] > 0))
        left, right, counts, entry_indices = count_pairs(
            stream[positions], stream[positions + 1], self.tile_bits
        )
        return EntryCounts(
            {"left": left, "right": right, "count": counts}, positions, entry_indices
        )

    def hashes(self, entries: dict) -> np.ndarray:
        return tile_hashes(
            np.asarray(entries["left"]), np.asarray(entries["right"]), self.tile_bits
        )

    def add_up(
        self, left: pa.Array, right: pa.Array, count: pa.Array
    ) -> tuple[pa.Array, np.ndarray]:
        sums = count_pairs(
            left.to_numpy(), right.to_numpy(), self.tile_bits, count.to_numpy()
        )
        return (
            struct_array(left=sums.left, right=sums.right, count=sums.counts),
            sums.rows,
        )


def _tokenise(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Tokenise ``lang, data`` rows into ``_BLOCKS`` rows, with a 0 before each text segment in the stream."""
    for batch in steps(batches, "data", limit):
        tokens = TokenizedTexts.of(batch["data"], _WORDS)
        lang_codes = factorize(batch["lang"])
        words = tokens.spelled()
        text_indices = tokens.owners()
        codes = factorize(words, lang_codes[text_indices])
        first_indices = first_occurrences(codes)
        n_words = np.bincount(lang_codes, np.diff(tokens.offsets)).astype(np.int64)
        yield pa.record_batch(
            {
                "stream": [
                    compress_ints(
                        np.insert(
                            codes.astype(np.int64) + 1,
                            _piece_starts(batch["data"], tokens),
                            0,
                        )
                    )
                ],
                "word": single_row_list_array(words.take(first_indices)),
                "lang": single_row_list_array(
                    batch["lang"].take(text_indices[first_indices])
                ),
                "totals": single_row_list_array(
                    struct_array(
                        lang=batch["lang"].take(first_occurrences(lang_codes)),
                        n=n_words,
                    )
                ),
            }
        )


def _piece_starts(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Return the indices of the words that start a text or follow a phrase delimiter."""
    delimiter_offsets = np.flatnonzero(_IS_BREAK[flatten_bytes(texts)[0]])
    delimiter_offsets += np.searchsorted(
        np.cumsum(byte_lengths(texts)), delimiter_offsets, side="right"
    )
    return np.union1d(np.searchsorted(words.starts, delimiter_offsets), words.offsets)
