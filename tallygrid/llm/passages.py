"""Substring deduplication: remove passages that have a near duplicate in an earlier document."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygrid.functions.numeric import truncating_div
from tallygrid.llm.compact_windows import compact_windows
from tallygrid.llm.passage_check import RANGE_SCHEMA, PassageRule, check_passages
from tallygrid.llm.region_search import excerpt, search_regions
from tallygrid.llm.rows import (
    DOC_KEY,
    ROW_COLUMN,
    SPANS_TYPE,
    mark_as_large,
    to_keyed_rows,
    to_keyed_bytes,
    collect_spans,
    merge_spans,
    unwrap_rows,
    deduplicate_hot_keys,
    remove_spans,
)
from tallygrid.llm.stretches import STRETCH_SCHEMA, find_stretches, keep_agreeing
from tallygrid.llm.window_blocks import find_colliding_windows
from tallygrid.operators.skew import HotKeys, find_hot_keys
from tallygrid.storage.scratch import ScratchSpace

# A text's collisions are merged within sections of this many bytes, which bounds the size of a candidate.
SECTION_BYTES = 8192

# Approximate bytes of text per block. A tile consists of two blocks.
BLOCK_BYTES = 2**21

_SOURCE = ("source", "source_variant")
_EXCERPT = (*_SOURCE, "source_start", "source_end")


def remove_repeated_passages(
    documents: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove from each ``text`` the passages that have a near duplicate in a document with a smaller id.

    The first occurrence is kept. Overlapping passages are merged into one span, from their first shared
    shingle to their last plus trailing whitespace, which is removed if it has at least ``rule.words``
    words. The ``removed`` column lists these spans as byte offsets into the original text. It replaces
    any existing column of that name; all other columns pass through.

    Each input row produces one output row. Null, empty and short texts are unchanged. Null ids sort
    last. Rows with the same id, including duplicate rows, are never matched against each other. Each
    text is searched in full, however long, and must fit in a task's memory.

    A passage is compared with every earlier passage that matches on ``rule.agreeing`` min-hashes, so
    exact duplicates are never missed. Most are resolved in linear time, regardless of frequency, using
    an excerpt of the first document with their min-hashes, or else by fingerprint. Each compact window
    with unresolved words is then compared with all earlier documents that share its min-hash, in tiles
    of bounded size. If there are many, as with boilerplate, only those containing its rarest shingles
    are compared.
    """
    strings = deduplicate_hot_keys(to_keyed_bytes(documents), "doc")
    with ScratchSpace(documents.sparkSession, "passages") as scratch:
        shared, hot_keys = _find_shared_windows(strings, rule, scratch)
        with scratch.superseding(), ScratchSpace(
            documents.sparkSession, "first-holders"
        ) as first_pass_scratch:
            candidate_docs, _ = first_pass_scratch.advance(
                _find_candidate_documents(
                    strings, shared, hot_keys, rule, first_pass_scratch
                )
            )
            checked = strings.join(
                mark_as_large(candidate_docs), list(DOC_KEY)
            ).mapInArrow(partial(check_passages, rule=rule), RANGE_SCHEMA)
            ranges, _ = first_pass_scratch.advance(checked)
            resolved_spans = scratch.save(
                collect_spans(
                    merge_spans(_find_repeated_ranges(ranges, first_pass_scratch))
                )
            )
            windows = scratch.save(
                _find_agreeing_windows(shared, resolved_spans, rule.agreeing)
            )
        covered = search_regions(
            _attach_region_text(
                _regions(windows, hot_keys, scratch), strings, resolved_spans
            ),
            rule,
            BLOCK_BYTES,
            scratch,
        )
        spans = scratch.save(
            collect_spans(
                merge_spans(
                    resolved_spans.select(*DOC_KEY, F.inline("spans")).union(covered)
                )
            )
        )
        scratch.keep_last()

    data = F.col(ROW_COLUMN)["text"].cast("binary")
    removed = F.col("removed")
    with_spans = to_keyed_rows(documents).join(
        mark_as_large(spans), list(DOC_KEY), "left"
    )
    with_spans = with_spans.withColumn(
        "removed", _filter_spans_by_length(data, F.col("spans"), rule.words)
    )
    return unwrap_rows(
        with_spans, text=remove_spans(data, removed).cast("string"), removed=removed
    )


def _find_shared_windows(
    strings: DataFrame, rule: PassageRule, scratch: ScratchSpace
) -> tuple[DataFrame, HotKeys]:
    """Return windows whose min-hash occurs in multiple documents, with the first as ``source``, and the hot keys."""
    builder = partial(
        compact_windows,
        n_hashes=rule.n_hashes,
        passage_words=rule.words,
        shingle_words=rule.shingle_words,
    )
    windows, _ = scratch.advance(find_colliding_windows(strings, builder, scratch))
    sources, hot_keys = _find_source_documents(windows, "minhash", scratch)
    return scratch.advance(hot_keys.join(windows, sources))[0], hot_keys


def _find_candidate_documents(
    strings: DataFrame,
    shared: DataFrame,
    hot_keys: HotKeys,
    rule: PassageRule,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the documents to verify, with their ``candidates`` and ``STRETCH_SCHEMA`` columns; either may be null."""
    stretches = scratch.save(_build_stretches(shared, rule.n_hashes))
    candidates = scratch.save(
        _merge_overlapping_collisions(
            _find_collisions(shared, hot_keys, scratch), rule.agreeing
        )
    )
    excerpts = scratch.save(_excerpts(candidates, strings))
    with_excerpts = find_hot_keys(candidates, "source").join(
        candidates, excerpts, also_on=_EXCERPT[1:]
    )
    candidate_list = F.collect_list(F.struct("start", "end", "excerpt")).alias(
        "candidates"
    )
    return (
        with_excerpts.groupBy(*DOC_KEY)
        .agg(candidate_list)
        .join(stretches, list(DOC_KEY), "full")
    )


def _find_source_documents(
    df: DataFrame, key: str, scratch: ScratchSpace
) -> tuple[DataFrame, HotKeys]:
    """Return each ``key`` that occurs in multiple documents, with the first as ``source``, and the hot keys."""
    key_stats = scratch.save(
        df.groupBy(key)
        .agg(
            F.min("doc").alias("source"),
            F.max("doc").alias("latest"),
            F.count("*").alias("load"),
        )
        .filter(F.col("source") < F.col("latest"))
    )
    return mark_as_large(key_stats.select(key, "source")), HotKeys.among(key_stats, key)


def _build_stretches(shared: DataFrame, n_hashes: int) -> DataFrame:
    """Merge each document's shared windows whose start intervals overlap, regardless of source."""
    return (
        shared.select(
            *DOC_KEY,
            "first_start",
            "last_start",
            (F.col("doc") > F.col("source")).alias("is_inherited"),
        )
        .repartition(*DOC_KEY)
        .sortWithinPartitions(F.xxhash64(*DOC_KEY))
        .mapInArrow(partial(find_stretches, n_hashes=n_hashes), STRETCH_SCHEMA)
    )


def _find_collisions(
    shared: DataFrame, hot_keys: HotKeys, scratch: ScratchSpace
) -> DataFrame:
    """Join each window whose min-hash occurs in an earlier document to the first window with that min-hash."""
    is_source = F.col("doc") == F.col("source")
    location = F.struct(
        *(
            F.col(old).alias(new)
            for old, new in zip(("variant", "first_start", "end"), _EXCERPT[1:])
        )
    )
    first_windows = (
        shared.filter(is_source).groupBy("minhash").agg(F.min(location).alias("place"))
    )
    return hot_keys.join(
        shared.filter(~is_source),
        scratch.save(first_windows.select("minhash", "place.*")),
    )


def _merge_overlapping_collisions(collisions: DataFrame, agreeing: int) -> DataFrame:
    """Merge the overlapping collisions of each document pair using two sweep-line passes.

    Each collision allows an interval of shifts between the two texts. The first pass groups collisions
    with overlapping shifts into one ``alignment``. The second computes the overlap ``depth`` of each
    alignment's start intervals. Windows of the same hash function never share a start, so the depth is
    the number of hash functions that match there.
    """
    pair_keys = (*DOC_KEY, *_SOURCE, "section")
    min_shift = F.col("source_start") - F.col("last_start")
    max_shift = F.col("source_end") - F.col("first_start")
    by_shift = Window.partitionBy(*pair_keys).orderBy(min_shift)
    prev_max_shift = F.max(max_shift).over(
        by_shift.rowsBetween(Window.unboundedPreceding, -1)
    )
    alignment_start = F.when(
        prev_max_shift.isNull() | (min_shift > prev_max_shift), min_shift
    )

    events = F.stack(F.lit(2), "first_start", F.lit(1), "last_start", F.lit(-1)).alias(
        "at", "change"
    )
    by_start = Window.partitionBy(*pair_keys, "alignment").orderBy(
        "at", F.desc("change")
    )
    return (
        collisions.withColumn(
            "section", truncating_div(F.col("first_start"), SECTION_BYTES)
        )
        .withColumn("opening", alignment_start)
        .withColumn("alignment", F.max("opening").over(by_shift))
        .select("*", events)
        .withColumn("depth", F.sum("change").over(by_start))
        .groupBy(*pair_keys, "alignment")
        .agg(
            F.min("first_start").alias("start"),
            F.min("source_start").alias("source_start"),
            *(F.max(name).alias(name) for name in ("end", "source_end", "depth")),
        )
        .filter(F.col("depth") >= agreeing)
        .select(*DOC_KEY, "start", "end", *_EXCERPT)
    )


def _excerpts(candidates: DataFrame, strings: DataFrame) -> DataFrame:
    """Extract each distinct ``excerpt`` referenced by the candidates from its source document, once."""
    ranges = F.collect_list(F.struct("source_start", "source_end")).alias("ranges")
    ranges_by_source = (
        candidates.select(*_EXCERPT).distinct().groupBy(*_SOURCE).agg(ranges)
    )
    excerpt_bytes = F.substr(
        "data", F.col("source_start") + 1, F.col("source_end") - F.col("source_start")
    )
    return (
        strings.toDF(*_SOURCE, "data")
        .join(mark_as_large(ranges_by_source), list(_SOURCE))
        .select(*_SOURCE, "data", F.inline("ranges"))
        .select(*_EXCERPT, excerpt_bytes.alias("excerpt"))
        .distinct()
    )


def _find_repeated_ranges(ranges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the confirmed ranges and the passages whose fingerprint occurs in an earlier document."""
    is_confirmed = F.col("fingerprint").isNull()
    sources, hot_keys = _find_source_documents(
        ranges.filter(~is_confirmed), "fingerprint", scratch
    )
    duplicates = hot_keys.join(ranges.dropna(), sources).filter(
        F.col("doc") > F.col("source")
    )
    return ranges.filter(is_confirmed).union(duplicates.select(*ranges.columns))


def _find_agreeing_windows(
    shared: DataFrame, resolved_spans: DataFrame, agreeing: int
) -> DataFrame:
    """Return the windows where at least ``agreeing`` shared windows overlap.

    ``is_open`` flags those that have unresolved words and whose min-hash occurs in an earlier document.
    """
    is_resolved = F.exists(
        "spans",
        lambda span: (span["start"] <= F.col("first_start"))
        & (span["end"] >= F.col("end")),
    )
    is_open = (F.col("doc") > F.col("source")) & ~F.coalesce(is_resolved, F.lit(False))
    joined = shared.repartition(*DOC_KEY).join(
        mark_as_large(resolved_spans), list(DOC_KEY), "left"
    )
    flagged = joined.select(
        *shared.columns, is_open.alias("is_open")
    ).sortWithinPartitions(*DOC_KEY)
    return flagged.mapInArrow(partial(keep_agreeing, agreeing=agreeing), flagged.schema)


def _regions(windows: DataFrame, hot_keys: HotKeys, scratch: ScratchSpace) -> DataFrame:
    """Merge into ``regions`` each document's windows that are unresolved or whose min-hash is unresolved in a later one.

    All windows with the same min-hash belong to one ``group``, keyed by the section where it first occurs.
    A passage's min-hashes usually share that section, so its windows merge and its text is shuffled once.
    """
    source_start = F.min(F.when(F.col("doc") == F.col("source"), F.col("first_start")))
    minhash_groups = windows.groupBy("minhash").agg(
        F.xxhash64(F.min("source"), truncating_div(source_start, SECTION_BYTES)).alias(
            "group"
        ),
        F.min("doc").alias("earliest"),
        F.max(F.when(F.col("is_open"), F.col("doc"))).alias("latest"),
    )
    minhash_groups = scratch.save(
        minhash_groups.filter(F.col("earliest") < F.col("latest")).drop("earliest")
    )
    by_start = Window.partitionBy(*DOC_KEY, "group", "section").orderBy(
        "first_start", "end"
    )
    prev_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hot_keys.join(windows, mark_as_large(minhash_groups))
        .filter(F.col("is_open") | (F.col("doc") < F.col("latest")))
        .repartition(*DOC_KEY)
        .withColumn("section", truncating_div(F.col("first_start"), SECTION_BYTES))
        .withColumn(
            "start",
            F.when(
                prev_max_end.isNull() | (F.col("first_start") > prev_max_end),
                F.col("first_start"),
            ),
        )
        .withColumn("start", F.max("start").over(by_start))
        .groupBy(*DOC_KEY, "group", "section", "start")
        .agg(F.max("end").alias("end"), F.max("is_open").alias("is_open"))
        .groupBy(*DOC_KEY)
        .agg(
            F.collect_list(F.struct("group", "start", "end", "is_open")).alias(
                "regions"
            )
        )
    )


def _attach_region_text(
    regions: DataFrame, strings: DataFrame, resolved_spans: DataFrame
) -> DataFrame:
    """Attach each region's text and ``settled`` ranges, and deduplicate source-only regions, keeping the first."""
    location = F.when(F.col("is_open"), F.struct(*DOC_KEY, "start"))
    return (
        strings.join(mark_as_large(regions), list(DOC_KEY))
        .join(mark_as_large(resolved_spans), list(DOC_KEY), "left")
        .select(*DOC_KEY, "data", "spans", F.inline("regions"))
        .select(
            "group",
            "doc",
            *excerpt(F.col("spans"), F.col("start"), F.col("end")),
            location.alias("place"),
        )
        .groupBy("group", "data", "settled", "place")
        .agg(F.min("doc").alias("doc"))
        .select("group", "doc", "place.variant", "place.start", "data", "settled")
    )


def _filter_spans_by_length(data: Column, spans: Column, n_words: int) -> Column:
    """Keep the ``spans`` with at least ``n_words`` words, or return an empty array if ``spans`` is null.

    Each span must start at the beginning of a word in ``data``.
    """

    def filter_spans(text_bytes: Column) -> Column:
        def has_min_words(span: Column) -> Column:
            text = F.substr(
                text_bytes,
                (span["start"] + 1).cast("int"),
                (span["end"] - span["start"]).cast("int"),
            )
            return F.size(F.split(text.cast("string"), r"\s(?=\S)", n_words)) == n_words

        return F.filter(spans, has_min_words)

    return F.when(spans.isNull(), F.array().cast(SPANS_TYPE)).otherwise(
        F.transform(F.array(data), filter_spans)[0]
    )
