"""Suffix array deduplication: remove every long byte substring that occurs more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.anchors import SEGMENT_SCHEMA, cut_segments
from tallygrid.llm.arrays import flatten_bytes, merge_ranges, steps
from tallygrid.llm.rows import (
    DOC_KEY,
    ROW_COLUMN,
    SPANS_TYPE,
    mark_as_large,
    to_keyed_rows,
    to_keyed_bytes,
    collect_spans,
    merge_spans,
    text_bytes,
    unwrap_rows,
    remove_spans,
)
from tallygrid.llm.suffix_array import permuted_lcp, suffix_array
from tallygrid.operators.skew import HotKeys
from tallygrid.storage.scratch import ScratchSpace

# Approximate number of bytes covered by one suffix array.
BYTES_PER_SHARD = 2**20

# Anchors with more segments than this are split using longer n-grams instead of going to a single shard.
SEGMENTS_PER_ANCHOR = 256

_SEGMENT_KEY = ("anchor", "digest")


def remove_exact_repeats(documents: DataFrame, window: int = 400) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once.

    Adds ``removed``, the sorted maximal byte ranges removed from the UTF-8 text, and ``kept_bytes``, the
    remaining bytes. A range boundary may split a character. All occurrences are removed, including those
    that overlap or are in the same document. Substrings never span documents. The new columns replace any
    with the same name; other columns pass through.

    Each input row produces one output row. Nothing is removed from null, empty or short texts. IDs may be
    null or non-unique, and duplicate rows count as repeats. Long texts are hashed block by block.

    Texts are split into segments and partitioned by anchor so that equal substrings are co-located.
    Segments whose anchor occurs only once are skipped. The rest are deduplicated, fetched and sorted into
    shards, where suffix arrays and longest common prefixes (LCP) identify the repeated substrings.
    """
    if window < 1:
        raise ValueError("the window must hold at least one byte")
    ngram_sizes = sorted({max(1, window // 4), window - window // 10, window})
    strings = to_keyed_bytes(documents).withColumn("copies", F.lit(1).cast("bigint"))
    with ScratchSpace(documents.sparkSession, "exact-repeats") as scratch:
        spans_by_doc = scratch.save(
            collect_spans(_find_repeated_spans(strings, window, ngram_sizes, scratch))
        )
        scratch.keep_last()
    removed = F.coalesce("spans", F.array().cast(SPANS_TYPE))
    joined = to_keyed_rows(documents).join(
        mark_as_large(spans_by_doc), list(DOC_KEY), "left"
    )
    return unwrap_rows(
        joined,
        removed=removed,
        kept_bytes=remove_spans(text_bytes(f"{ROW_COLUMN}.text"), removed),
    )


def _find_repeated_spans(
    strings: DataFrame, window: int, ngram_sizes: Sequence[int], scratch: ScratchSpace
) -> DataFrame:
    """Find the maximal ranges covered by repeated windows in ``doc, variant, data, copies`` rows.

    Segments of skewed anchors are processed recursively with the next larger n-gram size. The last size
    equals the window, at which point segments with the same anchor are identical and are deduplicated.
    """
    ngram_size, *larger_sizes = ngram_sizes
    with ScratchSpace(strings.sparkSession, "segments") as segment_scratch:
        segment_fn = partial(cut_segments, window=window, gram=ngram_size)
        segments = segment_scratch.save(
            strings.select(*DOC_KEY, "copies", "data").mapInArrow(
                segment_fn, SEGMENT_SCHEMA
            )
        )
        anchors = segment_scratch.save(
            segments.groupBy("anchor")
            .agg(
                F.count("*").alias("load"),
                F.sum(F.col("copies") * F.col("sightings")).alias("seen"),
            )
            .filter(F.col("seen") > 1)
        )
        hot_keys = HotKeys.among(anchors, "anchor")
        candidates = scratch.save(
            hot_keys.join(segments, mark_as_large(anchors.drop("seen")))
        )

    is_skewed = (F.col("load") > SEGMENTS_PER_ANCHOR) & F.lit(bool(larger_sizes))
    distinct_segments, metrics = scratch.save_and_measure(
        _fetch_segment_data(candidates, strings), n_crowded=F.count_if(is_skewed)
    )
    spans = (
        distinct_segments.filter(~is_skewed)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_search_shards, window=window),
            "anchor bigint, digest bigint, start bigint, end bigint",
        )
    )
    if metrics["n_crowded"]:
        skewed_segments = distinct_segments.filter(is_skewed).withColumnsRenamed(
            dict(zip(_SEGMENT_KEY, DOC_KEY))
        )
        spans = spans.union(
            scratch.save(
                _find_repeated_spans(skewed_segments, window, larger_sizes, scratch)
            )
        )
    segment_spans = hot_keys.join(candidates, scratch.save(spans), also_on=["digest"])
    doc_offsets = [
        (F.col("origin") + F.col(bound)).alias(bound) for bound in ("start", "end")
    ]
    return merge_spans(segment_spans.select(*DOC_KEY, *doc_offsets))


def _fetch_segment_data(segments: DataFrame, strings: DataFrame) -> DataFrame:
    """Fetch the ``data`` and total number of ``copies`` for each distinct segment."""
    # Use min to pick the sample deterministically, so a retried task sends it to the same partition.
    sample = F.min(F.struct(*DOC_KEY, "origin", "size", "load")).alias("sample")
    distinct_segments = (
        segments.groupBy(*_SEGMENT_KEY)
        .agg(sample, F.sum("copies").alias("copies"))
        .select("*", "sample.*")
    )
    segment_list = F.collect_list(
        F.struct(*_SEGMENT_KEY, "origin", "size", "load", "copies")
    )
    segments_by_doc = distinct_segments.groupBy(*DOC_KEY).agg(
        segment_list.alias("kinds")
    )
    segment_data = F.substr(
        "data", (F.col("origin") + 1).cast("int"), F.col("size").cast("int")
    )
    return (
        strings.select(*DOC_KEY, "data")
        .join(mark_as_large(segments_by_doc), list(DOC_KEY))
        .select("data", F.inline("kinds"))
        .select(*_SEGMENT_KEY, "load", "copies", segment_data.alias("data"))
        .distinct()
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Group anchor-sorted segments into shards without splitting any anchor, and search each shard."""
    pending, pending_bytes = [], 0
    for batch in steps(batches, "data", BYTES_PER_SHARD // 8):
        anchors = batch["anchor"].to_numpy()
        if pending_bytes >= BYTES_PER_SHARD and (
            split_index := np.searchsorted(anchors, anchors[-1])
        ):
            yield _search_shard(
                pa.concat_batches([*pending, batch[:split_index]]), window
            )
            pending = []
            pending_bytes = 0
            batch = batch[split_index:]
        pending.append(batch)
        pending_bytes += batch["data"].nbytes
    if pending:
        yield _search_shard(pa.concat_batches(pending), window)


def _search_shard(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Find the ranges of each segment covered by windows that occur more than once in the shard."""
    data, bounds = flatten_bytes(segments["data"])
    # Offset byte values by 2, reserving 1 as the segment terminator and 0 as the shard terminator.
    text = np.pad(np.insert(data.astype(np.uint16) + 2, bounds[1:], 1), (0, 1))
    offsets = bounds + np.arange(len(bounds))
    suffixes = suffix_array(text)
    ranks = np.flatnonzero(permuted_lcp(text, suffixes)[suffixes] >= window)
    is_repeated = np.repeat(segments["copies"].to_numpy() > 1, np.diff(offsets))
    is_repeated[suffixes[ranks]] = is_repeated[suffixes[ranks - 1]] = True

    starts = np.flatnonzero(is_repeated)
    starts = starts[starts + window < np.repeat(offsets[1:], np.diff(offsets))[starts]]
    starts, ends = merge_ranges(starts, starts + window)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    keys = {name: segments[name].take(rows) for name in _SEGMENT_KEY}
    return pa.record_batch(
        {**keys, "start": starts - offsets[rows], "end": ends - offsets[rows]}
    )
