"""Benchmark decontamination: find and remove passages that overlap between documents and benchmark items."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.digests import set_digest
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
from tallygrid.llm.winnowing import (
    FINGERPRINTS,
    BloomFilter,
    fingerprint_documents,
    fingerprint_items,
)
from tallygrid.operators.relational import union_all
from tallygrid.operators.skew import skew_join, find_hot_keys, lookup
from tallygrid.storage.scratch import ScratchSpace, materialize

# If removals create new matches in this many consecutive rechecks, the entire text is removed.
MAX_RECHECKS = 3


class _ContaminationResult(NamedTuple):
    """Result of a contamination search. A ``source`` is a digest of the set of items containing a passage.

    ``texts`` has every row's ``DOC_KEY``, ``doc_id`` and ``n_words``. ``matches`` has the ``DOC_KEY``, ``start``,
    ``end`` and ``source`` of each matching window. ``sources`` maps each source to every ``item_id`` in its set.
    """

    texts: DataFrame
    matches: DataFrame
    sources: DataFrame


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, contaminated ``word_spans`` and ``byte_spans``, and ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of digits, ASCII letters of either case
    and non-ASCII characters. A word is contaminated if it is part of a match with ``window`` consecutive words
    of an item, or with an entire item shorter than that. Spans are half-open, sorted and disjoint. A byte span
    includes the separators after its last word.

    Both sides are fingerprinted by winnowing and joined on fingerprint. Each hit is expanded to the windows
    that selected it, which are compared word for word, so there are no false negatives and hash collisions
    cause no false positives. The texts are read once and never shuffled. A bounded-size Bloom filter drops
    most fingerprints before the join; the benchmark itself can be any size. Texts that match the same sets of
    items share one item list, so an instruction common to many items and texts never causes a join explosion.

    Null texts and texts without words get empty lists. Each input row produces one output row, including
    duplicates and rows with a null id. Items with the same id are listed once. Items with a null id contribute
    spans but are not listed. Other columns are ignored. Each text is searched in full by a single task,
    regardless of length.
    """
    with ScratchSpace(documents.sparkSession, "decontamination") as scratch:
        texts, matches, sources = _search_contamination(
            documents, benchmark, window, scratch
        )
        source_sets, item_lists = _collect_item_ids(matches, sources, scratch)
        overlaps = collect_spans(merge_spans(matches)).join(source_sets, list(DOC_KEY))
        annotated = scratch.save(
            find_hot_keys(texts, "doc").join(
                texts, overlaps, "left", also_on=["variant"]
            )
        )
        contaminated = annotated.filter("mix IS NOT NULL")
        clean = annotated.filter("mix IS NULL")
        with_item_ids = find_hot_keys(contaminated, "mix").join(
            contaminated, mark_as_large(item_lists)
        )
        report = with_item_ids.unionByName(clean, allowMissingColumns=True).select(
            "doc_id",
            "n_words",
            _project_spans(_word_index).alias("word_spans"),
            _project_spans(_byte_offset).alias("byte_spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
        return materialize(report, "contamination")


def remove_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove passages from each ``text`` until ``find_contamination`` finds no matches.

    Removing a passage makes the surrounding words adjacent, which can create a new match, for example when
    an instruction separates a question from its answer. Modified texts, and only those, are therefore
    searched again. If all ``MAX_RECHECKS`` rechecks find new matches, the entire text is removed.

    ``removed`` lists the removed spans as byte offsets into the original text and replaces any existing column
    of that name. All other columns pass through. Null texts stay null, and duplicate rows get the same result.
    ``documents`` is read more than once, so pass a scan or a saved table.
    """
    with ScratchSpace(documents.sparkSession, "decontamination") as scratch:
        texts, matches, _ = _search_contamination(documents, benchmark, window, scratch)
        hot_keys, removals = find_hot_keys(texts, "doc"), scratch.save(
            _byte_ranges(matches)
        )
        candidates = hot_keys.join(
            to_keyed_bytes(documents), collect_spans(removals), also_on=["variant"]
        ).dropDuplicates(list(DOC_KEY))
        removals = union_all(
            removals, *_find_additional_removals(candidates, benchmark, window, scratch)
        )
        removal_spans = materialize(
            collect_spans(merge_spans(removals)), "contamination"
        )
    annotated = hot_keys.join(
        to_keyed_rows(documents), removal_spans, "left", also_on=["variant"]
    )
    removed = F.coalesce("spans", F.array())
    cleaned_bytes = remove_spans(F.col(ROW_COLUMN)["text"].cast("binary"), removed)
    return unwrap_rows(annotated, text=cleaned_bytes.cast("string"), removed=removed)


def find_exposed_items(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Report the matches of ``find_contamination`` per benchmark item, to show which are still usable for evaluation.

    Returns each item's ``item_id``, ``n_words``, and the ``word_spans`` and ``byte_spans`` found in any document.
    ``n_holders`` is the maximum number of distinct texts containing any one of its windows, which distinguishes
    a leak from a common phrase. ``first_doc_id`` is the smallest id of any matching document.

    Hits are aggregated per passage before the join with items, so document-item pairs are never generated.
    Each ``benchmark`` row produces one output row, including duplicates and rows with a null id. Items with no
    matches, null text or no words get empty lists, zero ``n_holders`` and a null ``first_doc_id``. Other columns
    are ignored, and texts are searched in full regardless of length.
    """
    text_key = F.struct(
        F.xxhash64(text_bytes()).alias("doc"),
        F.xxhash64(F.lit(1), text_bytes()).alias("variant"),
    )
    keyed_items = benchmark.select("item_id", text_key.alias("key"), "text")
    with ScratchSpace(documents.sparkSession, "decontamination") as scratch:
        distinct_items = keyed_items.select(
            F.col("key").alias("item_id"), "text"
        ).distinct()
        item_fingerprints, _, hits = _compute_fingerprints(
            documents, distinct_items, window, scratch
        )
        passage_docs = (
            _expand_to_windows(hits, "variant", "doc_id")
            .groupBy("passage", "variant")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        passage_stats = passage_docs.groupBy("passage").agg(
            F.count("*").alias("n_holders"), F.min("doc_id").alias("doc_id")
        )
        windows = scratch.save(
            lookup(
                _expand_to_windows(item_fingerprints, "item_id.*"),
                scratch.save(passage_stats),
                "passage",
                "left",
            )
        )
        item_stats = windows.groupBy(*DOC_KEY).agg(
            _word_index(F.max("end")).alias("n_words"),
            F.max("n_holders").alias("n_holders"),
            F.min("doc_id").alias("first_doc_id"),
        )
        exposure = item_stats.join(
            collect_spans(merge_spans(windows.filter("n_holders > 0"))),
            list(DOC_KEY),
            "left",
        )
        item_keys = keyed_items.select("item_id", "key.*")
        report = find_hot_keys(item_keys, "doc").join(
            item_keys, exposure, "left", also_on=["variant"]
        )
        span_columns = (
            _project_spans(_word_index).alias("word_spans"),
            _project_spans(_byte_offset).alias("byte_spans"),
        )
        report = report.select(
            "item_id", "n_words", *span_columns, "n_holders", "first_doc_id"
        )
        return materialize(report.fillna(0, ["n_words", "n_holders"]), "exposure")


def _search_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int, scratch: ScratchSpace
) -> _ContaminationResult:
    item_fingerprints, texts, hits = _compute_fingerprints(
        documents, benchmark, window, scratch
    )
    # Deduplicate passages so a hit joins to each only once, even if many items start with the same instruction.
    item_passages = scratch.save(
        _expand_to_windows(item_fingerprints, "item_id")
        .select("passage", "item_id")
        .distinct()
    )
    passages = scratch.save(
        item_passages.groupBy("passage").agg(set_digest("item_id").alias("source"))
    )
    matches = scratch.save(
        lookup(_expand_to_windows(hits, *DOC_KEY), passages, "passage").drop("passage")
    )
    return _ContaminationResult(
        texts,
        matches,
        lookup(item_passages, passages, "passage")
        .select("source", "item_id")
        .distinct(),
    )


def _find_additional_removals(
    candidates: DataFrame, benchmark: DataFrame, window: int, scratch: ScratchSpace
) -> Iterator[DataFrame]:
    """Yield DataFrames of further byte ranges to remove per ``DOC_KEY`` after ``spans`` are removed from ``data``."""
    for _ in range(MAX_RECHECKS):
        # Modifying a text changes its key, so a surrogate id links it to the original. Masking preserves offsets.
        surrogate_id = F.monotonically_increasing_id().alias("doc_id")
        masked_text = _mask_spans(F.col("data"), F.col("spans"))
        texts, metrics = scratch.save_and_measure(
            candidates.select(*DOC_KEY, surrogate_id, masked_text.alias("text")),
            n=F.count("*"),
        )
        if not metrics["n"]:
            return
        matched_ranges = _byte_ranges(
            _search_contamination(
                texts.drop(*DOC_KEY), benchmark, window, scratch
            ).matches
        )
        removals = matched_ranges.selectExpr("doc AS doc_id", "start", "end").join(
            texts, "doc_id"
        )
        yield (removals := scratch.save(removals.select(*DOC_KEY, "start", "end")))
        candidates = texts.select(*DOC_KEY, text_bytes().alias("data")).join(
            collect_spans(removals), list(DOC_KEY)
        )
    yield candidates.selectExpr(
        *DOC_KEY, "0L AS start", "bigint(octet_length(data)) AS end"
    )


def _byte_ranges(matches: DataFrame) -> DataFrame:
    return merge_spans(matches).withColumns(
        {bound: _byte_offset(F.col(bound)) for bound in ("start", "end")}
    )


def _mask_spans(data: Column, spans: Column) -> Column:
    """Return ``data`` as a string with each byte in ``spans`` replaced by a space. Spans must be sorted and disjoint."""
    n_bytes = F.octet_length(data).cast("bigint")
    starts = F.array_prepend(spans["end"], F.lit(0).cast("bigint"))
    ends = F.array_append(spans["start"], n_bytes)
    masks = F.array_append(
        F.transform(
            spans, lambda span: F.repeat(F.lit(" "), span["end"] - span["start"])
        ),
        "",
    )

    def apply_masks(raw_bytes: Column) -> Column:
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substr(raw_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return F.array_join(
            F.zip_with(segments, masks, lambda segment, mask: F.concat(segment, mask)),
            "",
        )

    # Bind the bytes to a lambda variable once to avoid copying them for each span.
    return F.transform(F.array(data), apply_masks)[0]


def _compute_fingerprints(
    documents: DataFrame, benchmark: DataFrame, window: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return item ``FINGERPRINTS``, ``_ContaminationResult.texts``, and the document fingerprints matching an item."""
    if window < 1:
        raise ValueError("a window must have at least one word")
    items = benchmark.select("item_id", text_bytes().alias("data"))
    items, metrics = scratch.save_and_measure(
        items.mapInArrow(
            partial(fingerprint_items, window=window),
            f"item_id {items.dtypes[0][1]}, {FINGERPRINTS}",
        ),
        n_fingerprints=F.count("*"),
        lengths=F.collect_set("length"),
    )
    benchmark_fingerprints = scratch.save(items.select("fingerprint").distinct())
    bloom_broadcast = documents.sparkSession.sparkContext.broadcast(
        BloomFilter.of(benchmark_fingerprints, metrics["n_fingerprints"]).cells
    )
    texts = to_keyed_rows(documents).select(
        *DOC_KEY,
        F.col(ROW_COLUMN)["doc_id"].cast("bigint").alias("doc_id"),
        text_bytes(f"{ROW_COLUMN}.text").alias("data"),
    )
    doc_fingerprints = scratch.save(
        texts.mapInArrow(
            partial(
                fingerprint_documents,
                lengths=sorted(metrics["lengths"]),
                sieve=bloom_broadcast,
            ),
            f"doc bigint, variant bigint, doc_id bigint, n_words bigint, {FINGERPRINTS}",
        )
    )
    bloom_broadcast.unpersist()
    hits = lookup(
        doc_fingerprints.filter("fingerprint IS NOT NULL"),
        benchmark_fingerprints,
        "fingerprint",
        "left_semi",
    )
    return (
        items,
        doc_fingerprints.filter("fingerprint IS NULL").select(
            *DOC_KEY, "doc_id", "n_words"
        ),
        hits,
    )


def _collect_item_ids(
    matches: DataFrame, sources: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the source set digest (``mix``) of each matched ``DOC_KEY``, and the ``item_ids`` for each digest."""
    sources_by_doc = matches.select(*DOC_KEY, "source").distinct().groupBy(*DOC_KEY)
    source_sets = scratch.save(
        sources_by_doc.agg(
            set_digest("source").alias("mix"), F.collect_list("source").alias("sources")
        )
    )
    exploded_sources = scratch.save(
        source_sets.select("mix", F.explode("sources").alias("source")).distinct()
    )
    items_by_source_set = skew_join(
        exploded_sources, scratch.save(sources), "source"
    ).groupBy("mix")
    return source_sets.drop("sources"), items_by_source_set.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )


def _expand_to_windows(fingerprints: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Expand ``FINGERPRINTS`` to the windows that selected them, with ``passage`` and packed ``start`` and ``end``."""
    shift = F.col("shift")
    length = F.col("length")
    positions = F.col("places")
    return fingerprints.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.size("words") - length))
    ).select(
        *passthrough_columns,
        F.array_join(
            F.slice("words", shift + 1, length).cast("array<string>"), " "
        ).alias("passage"),
        positions[shift].alias("start"),
        positions[shift + length].alias("end"),
    )


def _project_spans(unpack: Callable[[Column], Column]) -> Column:
    """Convert ``spans`` of packed positions to word indices or byte offsets. Null becomes an empty array."""
    projected = F.transform(
        "spans", lambda span: F.struct(unpack(span["start"]), unpack(span["end"]))
    )
    return F.coalesce(projected.cast(SPANS_TYPE), F.array())


def _byte_offset(place: Column) -> Column:
    return place % 2**32


def _word_index(place: Column) -> Column:
    return F.shiftright(place, 32)
