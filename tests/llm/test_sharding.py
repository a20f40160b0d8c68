"""Tests for sharding against a reference best-fit-decreasing implementation that assigns one group at a time."""

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallygrid.llm import queries
from tallygrid.llm.balanced_tree import BalancedTree
from tallygrid.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    even_best_fit,
    target_shard_size,
)
from tests.helpers import to_multiset, create_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    write_documents_table,
    generate_text,
    load_sample_documents,
    with_clashing_columns,
)

sizes = st.lists(st.integers(1, 30), max_size=60)


def expected_shard_loads(group_sizes, capacity):
    """Return the load of each shard after best-fit-decreasing packing."""
    loads = []
    for size in sorted(group_sizes, reverse=True):
        candidate_shards = [
            shard for shard, load in enumerate(loads) if load + size <= capacity
        ]
        if candidate_shards:
            loads[max(candidate_shards, key=loads.__getitem__)] += size
        else:
            loads.append(size)
    return loads


def collect_rows_by_shard(assignments):
    """Group rows by shard, asserting that each shard's slots are consecutive from 0."""
    shards = defaultdict(list)
    for row in sorted(assignments, key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@given(st.lists(st.tuples(st.booleans(), st.integers(0, 40))))
def test_balanced_tree_behaves_like_sorted_list(operations):
    tree, keys = BalancedTree(), []
    for is_insert, key in operations:
        if is_insert:
            tree.add(key)
            keys.append(key)
            continue
        expected = min((other for other in keys if other >= key), default=None)
        assert tree.pop_at_least(key) == expected
        if expected is not None:
            keys.remove(expected)


def test_tree_stays_balanced_with_sorted_keys():
    tree = BalancedTree()
    for key in range(4000):
        tree.add(key)
    assert tree.height <= 13
    assert [tree.pop_at_least(0) for _ in range(3990)] == list(
        range(3990)
    ) and tree.height <= 4


@given(sizes, st.integers(1, 50))
def test_histogram_packing_matches_per_group_packing(group_sizes, capacity):
    loads = Counter()
    for size, first, last, shard in best_fit_decreasing(Counter(group_sizes), capacity):
        loads[shard] += size * (last - first + 1)
    assert loads == dict(enumerate(expected_shard_loads(group_sizes, capacity)))


@given(sizes, st.lists(st.integers(31, 500), max_size=3), st.integers(1, 8))
def test_balanced_shard_loads_differ_by_at_most_one_group(
    small_sizes, large_sizes, n_shards
):
    histogram = Counter(small_sizes + large_sizes)
    shards = [[] for _ in range(n_shards)]
    for size, first, last, shard in even_best_fit(histogram, n_shards):
        shards[shard] += [size] * (last - first + 1)
    assert Counter(sum(shards, [])) == histogram and sum(map(bool, shards)) == min(
        n_shards, histogram.total()
    )
    regular_shards = [
        groups
        for groups in shards
        if len(groups) != 1 or groups[0] <= target_shard_size(histogram, n_shards)
    ]
    assert max(map(sum, regular_shards)) - min(map(sum, regular_shards)) <= max(
        sum(regular_shards, []), default=0
    )


@pytest.mark.parametrize("n_texts", [41, 121, 4001])
def test_distributes_equal_size_texts_evenly_across_shards(spark, tmp_path, n_texts):
    input_dir = write_documents_table(
        tmp_path, [(n, f"{n:0100}") for n in range(n_texts)]
    )
    counts = Counter(
        row.shard for row in queries.balanced_shards(spark, input_dir).collect()
    )
    assert sorted(counts) == list(range(40)) and set(counts.values()) == {
        n_texts // 40,
        n_texts // 40 + 1,
    }


def test_query_isolates_oversized_groups_and_balances_remaining_shards(
    spark, data_dir, tmp_path
):
    duplicates = [(n, generate_text(1, 300)) for n in range(5000, 5500)]
    rows = [
        *load_sample_documents(data_dir / "sf0.01"),
        *EDGE_CASE_DOCUMENTS,
        *duplicates,
    ]
    assignments = queries.balanced_shards(
        spark, write_documents_table(tmp_path, rows)
    ).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert to_multiset(row[:4] for row in assignments) == to_multiset(
        (n, len(data) + 16, zlib.crc32(data), "bytes") for n, data in encoded
    )
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {row.text_crc32 for row in assignments}
    )
    shards = collect_rows_by_shard(assignments)
    *regular_loads, _, _ = sorted(
        sum(row.size for row in shard) for shard in shards.values()
    )
    assert (
        sorted(shards) == list(range(40))
        and regular_loads[-1] <= 1.01 * regular_loads[0]
    )


@pytest.mark.usefixtures("as_if_large")
def test_fixed_capacity_shards_match_reference_with_nulls_and_duplicates(spark):
    rows = [(n, f"site{n % 700}", 1 + n % 700 % 2 * 9) for n in range(1400)]
    rows += [(None, None, 1)] * 700 + [(1, "x", None)]
    input_df = with_clashing_columns(
        create_df(spark, "doc_id bigint, site string, weight bigint", rows)
    )
    assignments = assign_shards(
        input_df, F.col("weight"), F.col("site"), capacity=1001
    ).collect()
    assert to_multiset(row[:3] for row in assignments) == to_multiset(rows) and {
        row.group for row in assignments
    } == {"group"}
    loads = {
        shard: sum(row.weight or 1 for row in shard_rows)
        for shard, shard_rows in collect_rows_by_shard(assignments).items()
    }
    assert loads == dict(
        enumerate(expected_shard_loads([2, 20] * 350 + [700, 1], 1001))
    )


@pytest.mark.parametrize(
    "options", [{}, {"capacity": 0}, {"capacity": 5, "n_shards": 5}]
)
def test_requires_exactly_one_positive_capacity_or_shard_count(spark, options):
    with pytest.raises(ValueError, match="either"):
        assign_shards(spark.range(1), F.lit(1), F.col("id"), **options)
