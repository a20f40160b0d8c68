"""Prefix filtering for Jaccard similarity joins: candidate generation with no false negatives.

Sort the elements of every set in one global order, by ascending frequency. Two sets x and y with
|x| <= |y| and similarity at least t overlap in at least t |y| elements, and at least 2t / (1 + t) |x|.
Each set's suffix starting at the first common element must therefore be at least that long. See Xiao,
Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallygrid.llm.rows import mark_as_large
from tallygrid.operators.skew import HotKeys
from tallygrid.storage.scratch import ScratchSpace

_ROUNDING_TOLERANCE = 1e-9


def build_prefix_groups(
    sets: DataFrame, threshold: float, scratch: ScratchSpace
) -> DataFrame:
    """Assign materialized ``doc, component, shingles`` rows to candidate groups.

    Returns ``group, doc, component, n_shingles, is_indexed`` rows. Any two similar sets from different
    components share a group in which at least one has ``is_indexed`` set. Shingles that occur in exactly
    the same sets collapse into one group, so a shared passage produces a single group.
    """
    sets = sets.withColumn("set", F.xxhash64("doc", "shingles"))
    set_shingles = sets.select(
        "set", "component", F.explode("shingles").alias("shingle")
    )
    shingle_stats = set_shingles.groupBy("shingle").agg(
        F.count("*").alias("load"),
        F.bit_xor("set").alias("group"),
        (F.min("component") < F.max("component")).alias("can_link"),
    )
    shingle_stats = scratch.save(shingle_stats.filter("can_link").drop("can_link"))
    by_frequency_desc = Window.partitionBy("set").orderBy(F.desc("load"), "group")
    suffix_fraction = (
        F.sum("count").over(by_frequency_desc) / F.col("n_shingles")
        + _ROUNDING_TOLERANCE
    )
    members = (
        HotKeys.among(shingle_stats, "shingle")
        .join(set_shingles.drop("component"), mark_as_large(shingle_stats))
        .groupBy("set", "group", "load")
        .count()
        .join(
            mark_as_large(
                sets.select(
                    "set", "doc", "component", F.size("shingles").alias("n_shingles")
                ).distinct()
            ),
            "set",
        )
        .withColumn("share_left", suffix_fraction)
        .filter(F.col("share_left") >= threshold)
        .withColumn(
            "is_indexed", F.col("share_left") >= 2 * threshold / (1 + threshold)
        )
    )
    return scratch.save(
        members.select("group", "doc", "component", "n_shingles", "is_indexed")
    )
