"""MinHash near-deduplication: cluster documents with similar shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.prefix_filter import build_prefix_groups
from tallygrid.llm.rows import (
    DOC_KEY,
    mark_as_large,
    to_keyed_rows,
    text_or_empty,
    unwrap_rows,
)
from tallygrid.llm.signatures import (
    SHINGLE_SET_SCHEMA,
    SKETCH_SCHEMA,
    MinHashRule,
    full_sets,
    link_tile,
    sketch,
)
from tallygrid.operators.graph.components import connected_components, rename
from tallygrid.operators.skew import HotKeys, lookup
from tallygrid.storage.scratch import ScratchSpace, materialize

# Approximate limits on the documents and shingles in a block, which is one side of a comparison tile.
DOCUMENTS_PER_BLOCK = 256
SHINGLES_PER_BLOCK = 2**19

# Splitting a prefix-filter group replicates its rows, so its blocks hold this many times as many documents.
_GROUP_BLOCK_FACTOR = 8


def find_near_duplicates(
    documents: DataFrame, rule: MinHashRule = MinHashRule()
) -> DataFrame:
    """Cluster near duplicates and return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Each connected component of near duplicates is labelled with its smallest id, and that document is
    kept. A text shorter than one shingle is treated as a single shingle. A text that is null or has no
    words has no shingles and is never matched. Nor is a row with a null id, which is kept with a null
    component. Rows that share an id share a component. Other columns are ignored. A very long text is
    compared whole; its shingle set takes eight bytes per word and must fit in a task's memory.

    Identical shingle sets are deduplicated before any comparison. The smallest id in an LSH bucket is
    its leader, and all candidates in a leader's buckets are compared with it in one tile of bounded
    size. Larger candidate sets are split across tiles with the leader replicated to each, which connects
    even a huge cluster of near duplicates in linear time. If their buckets still span several components,
    as with templated texts, an exact prefix filter regroups the members by their rarest shingles. No
    candidate that can reach the similarity threshold is skipped, and the full list of pairs is never
    materialised.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc"), text_or_empty().alias("text")
    )
    with ScratchSpace(documents.sparkSession, "near-duplicates") as scratch:
        sketches = scratch.save(
            texts.mapInArrow(partial(sketch, rule=rule), SKETCH_SCHEMA)
        )
        canonical, exact_links = _deduplicate_sketches(
            sketches.filter("doc IS NOT NULL AND n_shingles > 0"), scratch
        )
        members = _find_candidate_buckets(canonical, scratch)
        candidates = scratch.save(members.drop("bucket").distinct())
        candidate_texts = texts.join(
            mark_as_large(candidates.select("doc")), "doc", "left_semi"
        ).distinct()
        shingle_sets = scratch.save(
            candidate_texts.mapInArrow(
                partial(full_sets, rule=rule), SHINGLE_SET_SCHEMA
            )
        )

        n_tiles = F.ceil(F.sum(_block_fraction(DOCUMENTS_PER_BLOCK)))
        tile_counts = (
            candidates.filter("doc <> leader")
            .groupBy("leader")
            .agg(n_tiles.alias("n_tiles"))
        )
        hot_leaders, metrics = scratch.save_and_measure(
            tile_counts.filter("n_tiles > 1"), n_crowds=F.count("*")
        )
        links = scratch.save(
            _find_component_links(
                _build_hot_bucket_tiles(candidates, hot_leaders), shingle_sets, rule
            )
        )
        components = connected_components(links.union(exact_links))
        labelled = _with_components(sketches.select("doc", "n_shingles"), components)
        if metrics["n_crowds"]:
            unresolved = _find_unresolved_members(
                members.join(hot_leaders, "leader", "left_semi"), components, scratch
            )
            shingle_sets = scratch.save(
                shingle_sets.join(mark_as_large(unresolved), "doc")
            )
            groups = build_prefix_groups(shingle_sets, rule.similarity, scratch)
            for component_mapping in _merge_in_groups(
                groups, shingle_sets.drop("component"), rule, scratch
            ):
                labelled = rename(labelled, ["component"], component_mapping)

        result = labelled.select(
            "doc",
            "n_shingles",
            "component",
            F.col("doc").eqNullSafe(F.col("component")),
        )
        return materialize(
            result.toDF("doc_id", "n_shingles", "component_id", "kept"),
            "duplicate-groups",
        )


def drop_near_duplicates(
    documents: DataFrame, rule: MinHashRule = MinHashRule()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, unchanged but deduplicated by id and text."""
    duplicate_ids = (
        find_near_duplicates(documents, rule)
        .filter(~F.col("kept"))
        .select(F.col("doc_id").alias("doc"))
    )
    return unwrap_rows(
        lookup(
            to_keyed_rows(documents), duplicate_ids, "doc", "left_anti"
        ).dropDuplicates(list(DOC_KEY))
    )


def _deduplicate_sketches(
    sketches: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document's sketch for each shingle set, and links to it from its duplicates."""
    first_aggs = [F.first(name).alias(name) for name in ("n_shingles", "buckets")]
    groups = sketches.groupBy("digest").agg(
        F.min("doc").alias("doc"), F.count("*").alias("load"), *first_aggs
    )
    canonical = scratch.save(groups)
    duplicate_groups = canonical.filter("load > 1").select(
        "digest", F.col("doc").alias("original"), "load"
    )
    duplicates = HotKeys.among(duplicate_groups, "digest").join(
        sketches.select("digest", "doc"), duplicate_groups
    )
    return canonical, duplicates.filter("doc <> original").select("doc", "original")


def _find_candidate_buckets(sketches: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the members of each multi-document ``bucket``, with the bucket's smallest id as ``leader``."""
    members = sketches.select("doc", "n_shingles", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("doc").alias("leader"), F.count("*").alias("load")
    )
    buckets = scratch.save(buckets.filter("load > 1"))
    return scratch.save(
        HotKeys.among(buckets, "bucket").join(
            members, mark_as_large(buckets.drop("load"))
        )
    )


def _block_fraction(documents_per_block: int) -> Column:
    """Return the fraction of a block's capacity that a document uses."""
    return F.greatest(
        F.col("n_shingles") / SHINGLES_PER_BLOCK, F.lit(1 / documents_per_block)
    )


def _blocks(n_blocks: Column, should_replicate: Column) -> Column:
    """Explode to the document's hash-assigned block, or to every block if ``should_replicate`` is true."""
    hashed_block = F.array(F.pmod(F.xxhash64("doc"), n_blocks))
    return F.explode(
        F.when(should_replicate, F.sequence(F.lit(0), n_blocks - 1)).otherwise(
            hashed_block
        )
    )


def _build_hot_bucket_tiles(candidates: DataFrame, hot_leaders: DataFrame) -> DataFrame:
    """Build all-pairs comparison tiles, each holding a leader and one block of its candidates."""
    return candidates.join(hot_leaders, "leader", "left").select(
        F.col("leader").alias("group"),
        _blocks(F.coalesce("n_tiles", F.lit(1)), F.col("doc") == F.col("leader")).alias(
            "tile"
        ),
        "doc",
        F.col("doc").alias("component"),
        *(F.lit(True).alias(side) for side in ("is_left", "is_right")),
    )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each ``doc``'s ``component``, defaulting to its own id if it has no links."""
    labelled = df.join(components.toDF("doc", "component"), "doc", "left")
    return labelled.withColumn("component", F.coalesce("component", "doc"))


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return ``doc`` and ``component`` for non-leader members of buckets where they span several components."""
    labelled = scratch.save(
        _with_components(members.filter("doc <> leader"), components)
    )
    buckets = labelled.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("is_undecided")
    )
    unresolved = lookup(
        labelled, scratch.save(buckets.filter("is_undecided")), "bucket", "left_semi"
    )
    return unresolved.select("doc", "component").distinct()


def _merge_in_groups(
    members: DataFrame,
    shingle_sets: DataFrame,
    rule: MinHashRule,
    scratch: ScratchSpace,
) -> Iterator[DataFrame]:
    """Compare each group's members within blocks, then across blocks, yielding mappings of merged components.

    The first pass is linear and resolves every group that fits in one block or consists of near duplicates.
    """
    members = _coalesce_groups(
        members.withColumn(
            "room", _block_fraction(_GROUP_BLOCK_FACTOR * DOCUMENTS_PER_BLOCK)
        ),
        scratch,
    )
    for build_tiles in (_tiles_within_blocks, _tiles_across_blocks):
        members, metrics = scratch.save_and_measure(members, n=F.count("*"))
        if not metrics["n"]:
            return
        members = _with_tile_layout(members, scratch)
        links, metrics = scratch.save_and_measure(
            _find_component_links(build_tiles(members), shingle_sets, rule),
            n=F.count("*"),
        )
        members = members.filter("n_blocks > 1").select(
            "group", "doc", "component", "is_indexed", "room"
        )
        if metrics["n"]:
            yield (component_mapping := connected_components(links))
            members = rename(members, ["component"], component_mapping)


def _with_tile_layout(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Keep the members of groups that may produce a new link, and add their tile layout columns."""
    indexed_size = F.sum(F.when(F.col("is_indexed"), F.col("room"))).alias("indexed")
    component_sizes = members.groupBy("group", "component").agg(
        F.sum("room").alias("room"), indexed_size
    )
    layouts = component_sizes.groupBy("group").agg(
        F.max_by("component", "room").alias("largest"),
        F.xxhash64(F.min("component"), F.max("component")).alias("extremes"),
        (2 * F.max("room") > F.sum("room")).alias("is_lopsided"),
        F.ceil(F.sum("room")).alias("n_blocks"),
        F.ceil(F.sum("room") - F.max("room")).alias("n_outside"),
        F.ceil(F.sum("indexed")).alias("n_indexed"),
    )
    return lookup(
        members,
        scratch.save(layouts.filter("n_outside > 0 AND n_indexed > 0")),
        "group",
    )


def _coalesce_groups(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Merge skewed groups with the same dominant, min and max components, so the dominant one is shuffled once."""
    group_key = F.when(
        F.col("is_lopsided"), F.xxhash64("largest", "extremes")
    ).otherwise(F.col("group"))
    grouped = _with_tile_layout(members, scratch).groupBy(
        group_key.alias("group"), "doc", "component", "room"
    )
    return grouped.agg(F.bool_or("is_indexed").alias("is_indexed"))


def _tiles_within_blocks(members: DataFrame) -> DataFrame:
    tile = F.pmod(F.xxhash64("doc", "group"), F.col("n_blocks")).alias("tile")
    return members.select(
        "group", tile, "doc", "component", F.col("is_indexed").alias("is_left")
    ).withColumn("is_right", F.lit(True))


def _tiles_across_blocks(members: DataFrame) -> DataFrame:
    """Build tiles that pair every block of a group with every left-side block.

    Any new link has an indexed endpoint and an endpoint outside the largest component, so the smaller
    of those two sets is used as the left side.
    """
    is_left = F.col("is_left")
    is_outside = F.col("component") != F.col("largest")
    in_left_set = F.when(
        F.col("n_indexed") < F.col("n_outside"), F.col("is_indexed")
    ).otherwise(is_outside)
    return (
        members.withColumn(
            "is_left",
            F.explode(
                F.when(in_left_set, F.lit([False, True])).otherwise(F.lit([False]))
            ),
        )
        .withColumn("left", _blocks(F.least("n_indexed", "n_outside"), ~is_left))
        .withColumn("right", _blocks(F.col("n_blocks"), is_left))
        .withColumns(
            {
                "tile": F.col("left") * F.col("n_blocks") + F.col("right"),
                "is_right": ~is_left,
            }
        )
        .select("group", "tile", "doc", "component", "is_left", "is_right")
    )


def _find_component_links(
    tiles: DataFrame, shingle_sets: DataFrame, rule: MinHashRule
) -> DataFrame:
    """Join tile members to their signatures and shingle sets, and return the links between components."""
    similarity = rule.similarity
    min_matches = rule.fewest_matches()
    grouped = tiles.join(shingle_sets, "doc").groupBy("group", "tile")
    return grouped.applyInArrow(
        lambda tile: link_tile(tile, similarity, min_matches), "src bigint, dst bigint"
    )
