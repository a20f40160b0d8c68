"""Batched range minimum and maximum queries over one long sequence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numeric import truncating_div
from tallygrid.operators.relational import union_all
from tallygrid.operators.skew import lookup
from tallygrid.storage.scratch import ScratchSpace

# Branching factor of the tree. Each page is aggregated into a single value on the level above.
VALUES_PER_PAGE = 128

_MAX_LEVELS = 64


def range_extremes(
    values: DataFrame, ranges: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the minimum ``low`` and maximum ``high`` over [start, stop) for each ``id, start, stop`` in ``ranges``.

    ``values`` must have ``position, low, high`` for consecutive positions from 0. They are aggregated into a
    segment tree of pages, so a range of any length reads at most two pages per level. Empty ranges return no row.
    """
    levels, n_pages = [], 0
    while not levels or n_pages > 1:
        sorted_values = F.sort_array(
            F.collect_list(F.struct("position", "low", "high"))
        )
        pages = values.groupBy(
            truncating_div(F.col("position"), VALUES_PER_PAGE).alias("page")
        )
        pages = pages.agg(sorted_values.alias("listed")).select(
            "page", "listed.low", "listed.high"
        )
        pages, metrics = scratch.save_and_measure(pages, n=F.count("*"))
        levels.append(
            pages.withColumn("page", F.col("page") * _MAX_LEVELS + len(levels))
        )
        values = pages.selectExpr(
            "page AS position", "array_min(low) AS low", "array_max(high) AS high"
        )
        n_pages = metrics["n"]

    segments = F.array_distinct(
        F.array(
            *(seg for level in range(len(levels)) for seg in _boundary_segments(level))
        )
    )
    joined = lookup(
        ranges.select("id", F.inline(segments)).filter("length > 0"),
        union_all(*levels),
        "page",
    )
    lows, highs = (
        F.slice(name, F.col("offset") + 1, F.col("length")) for name in ("low", "high")
    )
    return joined.groupBy("id").agg(
        F.min(F.array_min(lows)).alias("low"), F.max(F.array_max(highs)).alias("high")
    )


def _boundary_segments(level: int) -> list[Column]:
    """Return the first and last page segments of the values on ``level`` that a range fully covers."""
    span = VALUES_PER_PAGE**level
    start = truncating_div(F.col("start") + (span - 1), span)
    stop = truncating_div(F.col("stop"), span)
    segments = []
    for page in (
        truncating_div(start, VALUES_PER_PAGE),
        truncating_div(stop - 1, VALUES_PER_PAGE),
    ):
        seg_start = F.greatest(start, page * VALUES_PER_PAGE)
        seg_stop = F.least(stop, (page + 1) * VALUES_PER_PAGE)
        segment = F.struct(
            page * _MAX_LEVELS + level,
            seg_start % VALUES_PER_PAGE,
            seg_stop - seg_start,
        )
        segments.append(segment.cast("struct<page:bigint,offset:int,length:int>"))
    return segments
