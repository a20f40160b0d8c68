"""Record linkage: cluster records by fuzzy name matching."""

from __future__ import annotations

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numeric import truncating_div
from tallygrid.operators.graph.components import (
    connected_components,
    add_component_sizes,
)
from tallygrid.operators.kernels import fold_spelling
from tallygrid.operators.ordering import with_prefix_sum
from tallygrid.operators.relational import union_all
from tallygrid.operators.skew import skew_join, lookup
from tallygrid.storage.scratch import ScratchSpace

# A name is compared directly with up to this many others that share a blocking key. Larger groups are split.
NAMES_PER_GROUP = 32

_MAX_EDITS = 2
_QUARTERS = 4

# Each pair of quarters that may contain the edits, and how far the first edit may shift the text between them.
_EDITED_QUARTERS = [
    (first, second, shift)
    for first, second in combinations(range(_QUARTERS), 2)
    for shift in ([0] if second == first + 1 else [-1, 0, 1])
]


def link_employees(employees: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Cluster materialized ``file_name, line_no, ename, dno, address`` records that likely describe one person.

    Names and addresses are normalized by removing accents and spaces and lowercasing. Two records match if they
    share ``dno`` or an address, and their names are within edit distance 2. Values that normalize to an empty
    string never match. Clusters are the connected components of the matches. Each record keeps its ``file_name``,
    ``line_no`` and ``ename``, and gets its cluster's ``first_file``, ``first_line`` and ``n_lines``.
    """
    normalize = F.arrow_udf(fold_spelling, "string")
    records = with_prefix_sum(employees, ["file_name", "line_no"], F.lit(1), "id")
    records = scratch.save(
        records.withColumns(
            {"name": normalize("ename"), "address": normalize("address")}
        )
    )
    address_key = F.concat(F.lit("address "), F.nullif("address", F.lit("")))
    blocking_keys = F.explode(
        F.array(F.concat(F.lit("department "), "dno"), address_key)
    ).alias("block")
    blocked = (
        records.filter(F.col("name") != "").select("id", "name", blocking_keys).dropna()
    )
    blocked = blocked.withColumn("spelling", F.concat_ws(" ", "name", "block"))
    distinct_names = scratch.save(
        blocked.groupBy("spelling", "block", "name").agg(F.min("id").alias("entry"))
    )

    duplicates = lookup(
        blocked, distinct_names.select("spelling", "entry"), "spelling"
    ).filter("id <> entry")
    links = (
        link_similar_names(distinct_names, scratch),
        duplicates.select("id", "entry"),
        records.select("id", "id"),
    )
    clusters = add_component_sizes(
        connected_components(union_all(*(df.toDF("src", "dst") for df in links)))
    )
    first_records = records.select("id", "file_name", "line_no").toDF(
        "component", "first_file", "first_line"
    )
    return records.join(lookup(clusters, first_records, "component"), "id").select(
        "file_name",
        "line_no",
        "ename",
        "first_file",
        "first_line",
        F.col("size").alias("n_lines"),
    )


def link_similar_names(names: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return edges that connect distinct ``entry, block, name`` rows in the same block within edit distance 2.

    Each name is indexed (``is_listed``) under a key for its block and length, and also probes the keys of the
    next two shorter lengths. Two edits leave two quarters of an indexed name unchanged, so an oversized group
    is split on each choice of those quarters. The search continues on the remaining text (``rest``), whose
    ``size`` therefore halves at every level.
    """
    size = F.length("name") - F.col("surplus")
    df = names.withColumn(
        "surplus", F.explode(F.sequence(F.lit(0), F.lit(_MAX_EDITS)))
    ).filter(size > 0)
    initial_cols = {
        "key": F.xxhash64("block", size),
        "rest": F.col("name"),
        "size": size,
        "is_listed": F.col("surplus") == 0,
    }
    df = df.withColumns(initial_cols).select("entry", "name", *initial_cols)
    links = []
    while True:
        groups = df.groupBy("key").agg(
            F.count_if("is_listed").alias("n_listed"), F.count("*").alias("n_rows")
        )
        is_oversized = F.col("n_listed") > NAMES_PER_GROUP
        groups, metrics = scratch.save_and_measure(
            groups.filter("n_listed > 0 AND n_rows > 1"), n=F.count_if(is_oversized)
        )
        df = scratch.save(lookup(df, groups.drop("n_rows"), "key"))
        small_groups = df.filter(~is_oversized)
        links.append(
            _filter_by_edit_distance(
                small_groups.join(_select_indexed_side(small_groups, "entry"), "key")
            )
        )
        if not metrics["n"]:
            return union_all(*links)

        oversized_groups = scratch.save(
            _strip_common_affixes(df.filter(is_oversized), scratch)
        )
        links += _clique_links(oversized_groups.filter(F.col("size") <= _MAX_EDITS))
        df = _refine_blocking_keys(oversized_groups.filter(F.col("size") > _MAX_EDITS))


def _select_indexed_side(df: DataFrame, id_col: str) -> DataFrame:
    return df.filter("is_listed").select(
        "key", F.col(id_col).alias("other"), F.col("name").alias("other_name")
    )


def _filter_by_edit_distance(pairs: DataFrame) -> DataFrame:
    is_match = F.levenshtein("name", "other_name", _MAX_EDITS) >= 0
    return pairs.filter((F.col("entry") != F.col("other")) & is_match).select(
        "entry", "other"
    )


def _clique_links(df: DataFrame) -> list[DataFrame]:
    """Link indexed names, and the probe names that match them, to their key's ``first`` entry.

    Indexed names that differ in at most two positions all match each other, so one entry can represent them.
    """
    indexed_links = df.filter("is_listed").select(
        "entry", F.col("first").alias("other")
    )
    return [
        indexed_links,
        _filter_by_edit_distance(
            skew_join(
                df.filter("NOT is_listed"), _select_indexed_side(df, "first"), "key"
            )
        ).distinct(),
    ]


def _strip_common_affixes(df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Strip each key's common prefix and suffix from ``rest``, and add the key's ``first`` entry.

    Stripping them does not change edit distances.
    """

    def common_prefix_length(text: Column) -> Column:
        lengths = F.sequence(F.lit(1), F.min("size"))
        return F.size(
            F.filter(
                lengths,
                lambda length: F.left(F.min(text), length)
                == F.left(F.max(text), length),
            )
        )

    affixes = df.groupBy("key").agg(
        common_prefix_length(F.col("rest")).alias("head"),
        common_prefix_length(F.reverse("rest")).alias("tail"),
        F.min(F.when(F.col("is_listed"), F.col("entry"))).alias("first"),
    )
    n_stripped = F.least(F.col("head") + F.col("tail"), "size")
    stripped_cols = {
        "rest": F.substr("rest", F.col("head") + 1, F.length("rest") - n_stripped),
        "size": F.col("size") - n_stripped,
    }
    return lookup(df, scratch.save(affixes), "key").withColumns(stripped_cols)


def _refine_blocking_keys(df: DataFrame) -> DataFrame:
    """Explode each row into one blocking key per placement of two edits among the quarters of an indexed ``rest``."""
    first, second, shift = (F.col("choice")[index] for index in range(3))
    length = F.length("rest")
    length_diff = length - F.col("size")

    def boundary(quarter: Column) -> Column:
        return truncating_div(F.col("size") * quarter, _QUARTERS).cast("int")

    inner_offsets = [
        boundary(first),
        boundary(first + 1) + shift,
        boundary(second) + shift,
        boundary(second + 1) + length_diff,
    ]
    offsets = [F.lit(0), *inner_offsets, length]
    prefix, first_edited, middle, second_edited, suffix = (
        F.substr("rest", start + 1, end - start) for start, end in pairwise(offsets)
    )
    is_valid_split = (
        (offsets[1] <= offsets[2])
        & (offsets[3] <= offsets[4])
        & ((second == first + 1) | (F.abs(length_diff - shift) <= 1))
    )
    return (
        df.withColumn(
            "choice",
            F.explode(F.array(*(F.lit(list(choice)) for choice in _EDITED_QUARTERS))),
        )
        .filter(is_valid_split)
        .select(
            "entry",
            "name",
            F.xxhash64("key", first, second, prefix, middle, suffix).alias("key"),
            F.concat(first_edited, second_edited).alias("rest"),
            (F.length(F.concat(first_edited, second_edited)) - length_diff).alias(
                "size"
            ),
            (F.col("is_listed") & (shift == 0)).alias("is_listed"),
        )
    )
