"""Test joins, ranking and sampling on skewed inputs dominated by a single key."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallygrid.operators import keyed, ordering, skew
from tallygrid.operators.sampling import stratified_sample
from tallygrid.partitioning import fits_broadcast, choose_partition_count, rebalance
from tests.helpers import to_multiset, create_df

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    """Return a DataFrame with duplicate values, where half of the rows have key 7 and a quarter have a null key."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN NULL ELSE id % 100 END AS k"
    )
    return spark.range(0, 800, 1, 8).selectExpr(
        "id", key_expr, "double(hash(id) % 150) AS v"
    )


def get_max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_hot_keys_get_salt_buckets_proportional_to_row_count(rows):
    assert skew.find_hot_keys(rows, "k").slices == {7: 5, None: 2}


def test_uniform_data_has_no_hot_keys_at_high_partition_count(spark, configure):
    configure({"spark.sql.shuffle.partitions": 20_000})
    key_loads_df = spark.range(2_000_000).selectExpr(
        "id AS k", "60000 + id % 1000 AS load"
    )
    assert not skew.HotKeys.among(key_loads_df, "k")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, rows, how):
    names_df = create_df(
        spark, "k bigint, name string", [(7, "a"), (7, "b"), (3, "c"), (None, "d")]
    )
    assert to_multiset(skew.lookup(rows, names_df, "k", how)) == to_multiset(
        rows.join(names_df, "k", how)
    )


@pytest.mark.parametrize(
    "key", ["string(k)", "k + 5000000000", "date_add(date'2024-01-01', int(k))"]
)
def test_salted_lookup_supports_string_bigint_and_date_keys(rows, key):
    keyed_df = rows.withColumn("k", F.expr(key))
    counts_df = keyed_df.groupBy("k").count()
    assert to_multiset(skew.lookup(keyed_df, counts_df, "k")) == to_multiset(
        keyed_df.join(counts_df, "k")
    )


def test_salted_lookup_spreads_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 3200, 1, 32).selectExpr("if(id < 0, id, 7) AS k")
    joined_df = skew.lookup(duplicates_df, spark.range(10).toDF("k"), "k")
    assert get_max_partition_size(joined_df) < 1600


def test_rebalance_splits_key_exceeding_advisory_partition_size(spark, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": 20_000})
    df = spark.range(0, 30_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS x"
    )
    assert (
        get_max_partition_size(
            rebalance(df, "k").filter(F.col("x") != F.spark_partition_id())
        )
        < 5000
    )


def test_fits_broadcast_respects_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": 10_000})
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(2000))


def test_partition_count_is_reduced_only_for_small_tables(spark, configure):
    configure({"spark.sql.shuffle.partitions": 5000})
    assert (
        choose_partition_count(spark.range(10)) == spark.sparkContext.defaultParallelism
    )
    assert choose_partition_count(spark.range(10**12)) == 5000


def test_many_to_many_join_salts_whichever_side_is_skewed(spark, rows):
    right_df = spark.range(300).selectExpr(
        "if(id < 5, 7, if(id < 290, 3, id - 280)) AS k", "id AS n"
    )
    joined_df = skew.skew_join(rows, right_df, "k")
    assert to_multiset(joined_df) == to_multiset(rows.join(right_df, "k"))
    assert get_max_partition_size(joined_df) < get_max_partition_size(
        rows.join(right_df, "k")
    )


def test_skew_join_salts_key_that_is_hot_on_one_side_only(spark, rows, monkeypatch):
    salt_counts = []
    original_scatter = skew.HotKeys.scatter
    monkeypatch.setattr(
        skew.HotKeys,
        "scatter",
        lambda hot_keys, *args: salt_counts.append(hot_keys.slices)
        or original_scatter(hot_keys, *args),
    )
    right_df = spark.range(3, 6).toDF("k")
    assert to_multiset(skew.skew_join(rows, right_df, "k")) == to_multiset(
        rows.join(right_df, "k")
    )
    assert salt_counts == [{7: 6}]


def test_pinned_table_is_not_shuffled_or_sorted_again_on_join(spark, rows):
    state_df = spark.range(100).selectExpr("id AS k", "-id AS x")
    with skew.PinnedTable(rows, "k") as pinned:
        joined_df = pinned.join(state_df)
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
        plan_above_cache = plan[: plan.index("InMemoryTableScan")]
        assert (
            "SortMergeJoin" in plan_above_cache
            and "Exchange" not in plan_above_cache
            and "Sort [" not in plan_above_cache
        )
        assert to_multiset(joined_df) == to_multiset(rows.join(state_df, "k"))


def test_pinned_table_recovers_from_cache_loss(spark, rows):
    state_df = spark.range(100).selectExpr("id AS k", "-id AS x")
    with skew.PinnedTable(rows, "k") as pinned:
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
            cached_rdd.rdd().cleanShuffleDependencies(True)
        assert to_multiset(pinned.join(state_df)) == to_multiset(
            rows.join(state_df, "k")
        )


def test_ranks_and_running_weights_match_window_functions(rows):
    value_window, id_window = (
        Window.partitionBy("k").orderBy(column) for column in ("v", "id")
    )
    assert to_multiset(ordering.with_rank(rows, "k", "v")) == to_multiset(
        rows.select("*", F.rank().over(value_window))
    )
    weight = F.col("id") % 3
    total_weight = F.sum(weight).over(Window.partitionBy("k"))
    expected_df = rows.select("*", F.sum(weight).over(id_window) - weight, total_weight)
    assert to_multiset(
        ordering.with_running_weight(rows, "k", "id", weight)
    ) == to_multiset(expected_df)


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    keys_df = spark.range(500).selectExpr("xxhash64(id) AS k")
    numbered_rows = sorted(ordering.number_rows(keys_df, "k", "n").collect())
    assert [row.n for row in numbered_rows] == list(range(500))


def test_medians_of_hot_keys_are_exact(rows):
    expected_df = rows.groupBy("k").agg(F.median("v"))
    assert to_multiset(keyed.key_statistics(rows).select("k", "median")) == to_multiset(
        expected_df
    )


def test_stddev_is_zero_for_identical_values_across_partitions(spark):
    value_expr = "array(1D, 123456789.123D, 1000000000000001D)[id % 3] AS v"
    values_df = spark.range(0, 3 * 196, 1, 4).selectExpr("id % 3 AS k", value_expr)
    assert [row.stddev for row in keyed.key_statistics(values_df).collect()] == [
        0.0
    ] * 3


def test_range_partitions_are_ordered_and_balanced(spark):
    df = spark.range(400).selectExpr("hash(id) % 5 AS a", "xxhash64(id) AS b")
    sorted_rows = sorted(
        ordering.partition_by_range(df, "a", "b")
        .select("a", "b", F.spark_partition_id())
        .collect()
    )
    partition_ids = [partition_id for *_, partition_id in sorted_rows]
    assert (
        partition_ids == sorted(partition_ids)
        and max(map(partition_ids.count, range(8))) < 100
    )


def test_finds_heavy_hitter_among_many_unique_keys(spark):
    keys_df = spark.range(0, 50_000, 1, 8).selectExpr("if(id % 100 = 0, -1, id) AS k")
    assert keyed.heavy_keys(keys_df).collect() == [(-1, 500, 50_000)]


def test_stratified_sample_is_unbiased_for_duplicates_and_deterministic_per_seed(spark):
    df = spark.range(6000).selectExpr(
        "id % 20 AS stratum", "if(id % 3 = 0, -1, id) AS x"
    )
    sample = to_multiset(stratified_sample(df, "stratum", 60, seed=1))
    assert sample.total() == 1200 and {weight for _, _, weight in sample} == {5.0}
    assert np.mean([x == -1 for _, x, _ in sample.elements()]) == pytest.approx(
        1 / 3, abs=0.04
    )
    assert (
        to_multiset(stratified_sample(df.repartition(3), "stratum", 60, seed=1))
        == sample
    )
    assert to_multiset(stratified_sample(df, "stratum", 60, seed=2)) != sample
