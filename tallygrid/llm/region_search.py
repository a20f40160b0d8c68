"""Match each open (unresolved) text region against earlier regions in its group that it may duplicate.

A region has a ``group``, ``doc`` and ``variant``, the text ``data`` beginning at byte offset ``start``, and
the ranges of ``data`` that are already resolved, ``settled``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygrid.llm.counting import compute_global_counts
from tallygrid.llm.passage_check import PassageRule
from tallygrid.llm.passage_probes import MEMBER_SCHEMA, list_members, shingle_weights
from tallygrid.llm.passage_tiles import COVERED_RANGE_SCHEMA, search_tiles
from tallygrid.llm.rows import DOC_KEY, SPANS_TYPE, mark_as_large, collect_spans
from tallygrid.operators.skew import lookup
from tallygrid.storage.scratch import ScratchSpace
from tallygrid.storage.tables import empty_table

# The first pass compares an open region with only this many of the earliest sources per candidate group (``circle``).
FIRST_SOURCES = 256


def search_regions(
    regions: DataFrame, rule: PassageRule, block_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Find the unresolved ranges that have near duplicates in earlier documents of the same group.

    A group of up to two blocks is searched as a single tile. For larger groups, shingles are counted first.
    The counts rule out passages with too few shared shingles, and give each remaining passage a few rare
    shingles of which any source must contain at least one. Only regions containing those shingles are
    compared, which does not change the result. The output follows ``COVERED_RANGE_SCHEMA``.
    """
    total_bytes = F.sum(F.octet_length("data"))
    regions, metrics = scratch.save_and_measure(
        regions.withColumn("region", F.monotonically_increasing_id()), size=total_bytes
    )
    skewed_groups = (
        regions.groupBy("group")
        .agg(total_bytes.alias("size"))
        .filter(F.col("size") > 2 * block_bytes)
    )
    skewed_groups, skew_metrics = scratch.save_and_measure(
        skewed_groups, size=F.sum("size")
    )
    tiles = lookup(regions, skewed_groups, "group", "left_anti").withColumn(
        "tile", F.col("group")
    )
    covered = _search_tile_partitions(
        tiles, (metrics["size"] or 0) // block_bytes + 1, rule
    )
    if not skew_metrics["size"]:
        return covered

    n_blocks = skew_metrics["size"] // block_bytes + 1
    regions = lookup(regions, skewed_groups, "group", "left_semi")
    regions = regions.withColumn("block", F.pmod(F.xxhash64("region"), F.lit(n_blocks)))
    return covered.union(
        _SkewedGroupSearch(regions, n_blocks, rule, block_bytes, scratch).run()
    )


def excerpt(settled: Column, start: Column, end: Column) -> tuple[Column, Column]:
    """Slice ``data`` and its ``settled`` ranges. The whole slice is marked settled unless ``is_open`` is true."""
    settled = F.when(F.col("is_open"), settled).otherwise(_single_span(start, end))
    text = F.substr("data", (start + 1).cast("int"), (end - start).cast("int"))
    return text.alias("data"), _clip_spans(settled, start, end).alias("settled")


class _SkewedGroupSearch:
    """Near-duplicate search for skewed groups, whose regions are hash-partitioned into ``n_blocks`` for counting."""

    def __init__(
        self,
        regions: DataFrame,
        n_blocks: int,
        rule: PassageRule,
        block_bytes: int,
        scratch: ScratchSpace,
    ):
        self._rule = rule
        self._block_bytes = block_bytes
        self._scratch = scratch
        self._regions = scratch.save(regions)
        region_list = F.collect_list(
            F.struct("group", "region", "data", "settled")
        ).alias("regions")
        blocks = self._regions.groupBy("block").agg(region_list)
        self._totals = scratch.save(
            compute_global_counts(
                blocks, partial(shingle_weights, rule=rule), n_blocks, scratch
            )
        )

    def run(self) -> DataFrame:
        """Search the earliest sources to resolve common passages, then search all sources for those still open."""
        members, metrics = self._members(self._regions)
        if not metrics["n_members"]:
            return empty_table(
                members.sparkSession, StructType.fromDDL(COVERED_RANGE_SCHEMA)
            )
        is_open = F.col("is_open")
        source_rank = F.row_number().over(
            Window.partitionBy("circle").orderBy("doc", "region")
        )
        earliest_sources = (
            members.filter(~is_open)
            .withColumn("place", source_rank)
            .filter(F.col("place") <= FIRST_SOURCES)
        )
        first_pass = (
            members.filter(is_open)
            .union(earliest_sources.drop("place"))
            .withColumn("n_source_blocks", F.lit(1))
        )
        if metrics["most_sources"] <= FIRST_SOURCES:
            return self._meet(first_pass)
        covered = self._scratch.save(self._meet(first_pass))
        pending = members.filter(is_open & (F.col("n_sources") > FIRST_SOURCES))
        members, metrics = self._members(self._reopened(pending, covered))
        return covered.union(self._meet(members)) if metrics["n_members"] else covered

    def _members(self, regions: DataFrame) -> tuple[DataFrame, dict]:
        """Return the ``MEMBER_SCHEMA`` rows with a possible match in their candidate group, and summary metrics.

        Each row also carries the source and block counts of its candidate group.
        """
        rule = self._rule
        is_open = F.col("is_open")
        doc = F.col("doc")
        by_block = regions.groupBy("block").cogroup(self._totals.groupBy("block"))
        members = by_block.applyInArrow(
            lambda block, totals: list_members(block, totals, rule), MEMBER_SCHEMA
        )
        members = self._scratch.save(members)
        block_fraction = (F.col("high") - F.col("low")) / self._block_bytes
        group_stats = members.groupBy("circle").agg(
            F.min(F.when(~is_open, doc)).alias("earliest"),
            F.max(F.when(is_open, doc)).alias("latest"),
            F.count_if(~is_open).alias("n_sources"),
            F.ceil(F.sum(F.when(~is_open, block_fraction))).alias("n_source_blocks"),
            F.ceil(F.sum(F.when(is_open, block_fraction))).alias("n_open_blocks"),
        )
        members = lookup(
            members,
            self._scratch.save(group_stats.filter("earliest < latest")),
            "circle",
        )
        has_counterpart = F.when(is_open, doc > F.col("earliest")).otherwise(
            doc < F.col("latest")
        )
        return self._scratch.save_and_measure(
            members.filter(has_counterpart),
            n_members=F.count("*"),
            most_sources=F.max("n_sources"),
        )

    def _reopened(self, pending: DataFrame, covered: DataFrame) -> DataFrame:
        """Add ``covered`` to the settled ranges of ``pending`` regions, and mark all other regions fully settled."""
        start = F.col("start")
        size = F.octet_length("data")
        covered_spans = _clip_spans(F.col("spans"), start, start + size)
        settled = F.concat(
            F.coalesce("settled", F.array()), F.coalesce(covered_spans, F.array())
        )
        return (
            self._regions.join(
                mark_as_large(pending.select("region", "is_open").distinct()),
                "region",
                "left",
            )
            .join(
                mark_as_large(collect_spans(covered.distinct())), list(DOC_KEY), "left"
            )
            .withColumn(
                "settled",
                F.when(F.col("is_open"), settled).otherwise(
                    _single_span(F.lit(0), size)
                ),
            )
            .select(*self._regions.columns)
        )

    def _meet(self, members: DataFrame) -> DataFrame:
        """Build and search one tile for each (open block, source block) pair in a candidate group."""

        def explode_block_ids(n_blocks: Column, is_partitioned: Column) -> Column:
            assigned_block = F.array(F.pmod(F.xxhash64("region"), n_blocks))
            return F.explode(
                F.when(is_partitioned, assigned_block).otherwise(
                    F.sequence(F.lit(0), n_blocks - 1)
                )
            )

        tile_assignments, metrics = self._scratch.save_and_measure(
            members.withColumn(
                "open_block",
                explode_block_ids(F.col("n_open_blocks"), F.col("is_open")),
            )
            .withColumn(
                "source_block",
                explode_block_ids(F.col("n_source_blocks"), ~F.col("is_open")),
            )
            .groupBy(
                "region",
                F.xxhash64("circle", "open_block", "source_block").alias("tile"),
            )
            .agg(
                F.min("low").alias("low"),
                F.max("high").alias("high"),
                F.max("is_open").alias("is_open"),
            ),
            size=F.sum(F.col("high") - F.col("low")),
        )
        start = (F.col("start") + F.col("low")).alias("start")
        tiles = self._regions.join(mark_as_large(tile_assignments), "region")
        tiles = tiles.select(
            "tile",
            *DOC_KEY,
            start,
            *excerpt(F.col("settled"), F.col("low"), F.col("high")),
        )
        return _search_tile_partitions(
            tiles, metrics["size"] // self._block_bytes + 1, self._rule
        )


def _search_tile_partitions(
    tiles: DataFrame, n_buckets: int, rule: PassageRule
) -> DataFrame:
    """Partition whole tiles into buckets and search each bucket in a single call."""
    bucket = F.pmod("tile", F.lit(n_buckets)).alias("lot")
    by_bucket = tiles.select(
        bucket, "tile", *DOC_KEY, "start", "data", "settled"
    ).groupBy("lot")
    return by_bucket.applyInArrow(
        lambda regions: search_tiles(regions, rule), COVERED_RANGE_SCHEMA
    )


def _clip_spans(spans: Column, start: Column, end: Column) -> Column:
    """Clip ``spans`` to ``[start, end)`` and make their offsets relative to ``start``."""

    def clip(span: Column) -> Column:
        return F.struct(
            F.greatest(span["start"], start) - start, F.least(span["end"], end) - start
        )

    return F.transform(
        F.filter(spans, lambda span: (span["start"] < end) & (span["end"] > start)),
        clip,
    ).cast(SPANS_TYPE)


def _single_span(start: Column, end: Column) -> Column:
    return F.array(F.struct(start, end)).cast(SPANS_TYPE)
