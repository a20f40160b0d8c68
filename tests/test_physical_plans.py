"""Test physical plan properties that affect performance at scale but are not visible in small results."""

import pytest

from tallygrid.plans import keyed, matrices, trips


@pytest.fixture
def plan_of(spark, odd_tables, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": 10_000})

    def explain(query):
        query(spark, odd_tables).explain()
        return capsys.readouterr().out

    return explain


def test_distance_filters_are_pushed_down_and_columns_pruned(plan_of):
    plan = plan_of(trips.having_positive_mean)
    assert (
        "GreaterThanOrEqual(trip_distance,-0.5), LessThan(trip_distance,199.5)" in plan
    )
    assert "ReadSchema: struct<trip_distance:double,total_amount:double>" in plan
    assert plan.count("Exchange") == 1 and "partial_avg" in plan


def test_filters_do_not_duplicate_split_expression(plan_of):
    assert plan_of(keyed.split_and_cast).count("split(") == 1


def test_adding_newly_built_blocks_runs_in_jvm_without_extra_shuffle(plan_of):
    plan = plan_of(matrices.blocks_add)
    single_matrix_plan = plan_of(
        lambda spark, data_dir: matrices.load_block_matrix(spark, data_dir, "M").blocks
    )
    assert plan.count("Exchange") == 2 * single_matrix_plan.count("Exchange") == 4
    assert "Python" not in plan and "Arrow" not in plan


def test_outlier_detection_does_not_shuffle_trips(plan_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert plan_of(trips.trip_amount_outliers).count("Exchange hashpartitioning") == 1


def test_stratified_sample_applies_partial_limit_before_shuffle(plan_of):
    plan = plan_of(trips.trip_stratified_sample)
    assert (
        "row_number(), 100, Partial"
        in plan[plan.index("Exchange hashpartitioning(bucket") :]
    )
