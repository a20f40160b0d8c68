"""Test scratch tables, stored tables and the incremental jobs built on them."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallygrid.errors import BatchMismatchError, ConcurrentWriteError, SharedFolderError
from tallygrid.jobs.incremental import (
    CurrentCells,
    CurrentComponents,
    CurrentTrips,
    DistanceTotals,
)
from tallygrid.operators.relational import newest_by_key, union_all
from tallygrid.plans.catalog import SCHEMAS
from tallygrid.session import setting, run_concurrently
from tallygrid.sources.quarantine import Quarantine
from tallygrid.storage.scratch import ScratchSpace, get_scratch_root
from tallygrid.storage.stored import Commit, StoredTable
from tests import brute_force
from tests.helpers import to_multiset, create_df, track_rows_shuffled, rows_written
from tests.odd_rows import EARLY, LATE, trip

COUNTS_SCHEMA = "k bigint, n bigint"
EDGES_SCHEMA = "src bigint, dst bigint"


@pytest.fixture
def counts(spark, tmp_path):
    return StoredTable(
        spark, str(tmp_path), COUNTS_SCHEMA, partial(newest_by_key, key="k")
    )


def session_without_checkpoints(master, warehouse):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.sql.warehouse.dir": warehouse}, sparkContext=context
    )


@pytest.mark.parametrize(
    ("master", "warehouse"),
    [("local[2]", "file:/tables"), ("yarn", "hdfs://host/tables")],
)
def test_scratch_root_falls_back_to_warehouse_without_checkpoint_dir(master, warehouse):
    assert get_scratch_root(session_without_checkpoints(master, warehouse)).startswith(
        f"{warehouse}/"
    )


def test_scratch_root_requires_shared_storage_on_cluster():
    with pytest.raises(SharedFolderError):
        get_scratch_root(session_without_checkpoints("yarn", "file:/tables"))


def test_config_is_restored_after_overlapping_contexts_exit(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    first_override = setting(spark, key, 3)
    second_override = setting(spark, key, 3)
    run_concurrently(spark, first_override.__enter__, second_override.__enter__)
    first_override.__exit__(None, None, None)
    assert spark.conf.get(key) == "3"
    second_override.__exit__(None, None, None)
    assert spark.conf.get(key) == "0"


def test_scratch_space_uses_checkpoint_dir_and_retains_only_result(spark):
    with ScratchSpace(spark, "counting") as scratch:
        state_df = scratch.save(spark.range(3))
        state_df, metrics = scratch.advance(
            state_df.withColumn("id", F.col("id") + 1), total=F.sum("id")
        )
        scratch.keep_last()
        scratch.save(spark.range(1))
    assert metrics == {"total": 6} and to_multiset(state_df) == to_multiset(
        [(1,), (2,), (3,)]
    )
    assert (
        len(list(Path(spark.conf.get("spark.checkpoint.dir")).rglob("counting-*"))) == 1
    )


def test_upsert_writes_only_batch_rows_and_is_idempotent(spark, tmp_path, counts):
    counts.add(create_df(spark, COUNTS_SCHEMA, [(1, 1), (None, 1), (15, 1)]), "first")
    with rows_written(tmp_path) as written_by_task:
        for _ in range(2):
            counts.add(
                create_df(spark, COUNTS_SCHEMA, [(15, 3), (None, None)]), "second"
            )
    first_commit, _ = counts.history()
    assert sum(written_by_task) == 2
    assert to_multiset(counts.read()) == to_multiset([(1, 1), (None, None), (15, 3)])
    assert to_multiset(counts.read(at=first_commit)) == to_multiset(
        [(1, 1), (None, 1), (15, 1)]
    )


def test_compaction_merges_small_parts_without_rewriting_large_part(spark, counts):
    counts.add(spark.range(100).selectExpr("id AS k", "0 AS n"))
    for n in range(1, 9):
        counts.add(create_df(spark, COUNTS_SCHEMA, [(n % 3, n)]))
    first_commit, *_, last_commit = counts.history()
    assert (
        len(last_commit.parts) <= 4
        and first_commit.parts.items() <= last_commit.parts.items()
    )
    assert dict(counts.read().collect()) == dict.fromkeys(range(100), 0) | {
        0: 6,
        1: 7,
        2: 8,
    }


@pytest.mark.usefixtures("without_broadcasts")
def test_lookup_handles_hot_and_null_keys_and_prunes_buckets(spark, tmp_path):
    path = tmp_path / "it's a table"
    table = StoredTable(
        spark,
        str(path),
        COUNTS_SCHEMA,
        lambda parts: union_all(*parts),
        key="k",
        key_may_be_hot=True,
    )
    rows = [(key, n) for n in range(1000) for key in (7, n, None)]
    with rows_written(path) as written_by_task:
        table.add(create_df(spark, COUNTS_SCHEMA, rows))
    table.add(create_df(spark, COUNTS_SCHEMA, [(999, -1)]))
    with ScratchSpace(spark, "keys") as scratch, track_rows_shuffled(
        spark
    ) as shuffle_row_counts:
        matched_rows = table.lookup(
            create_df(spark, "k int", [(7,), (None,), (999,), (999,), (-5,)]), scratch
        ).collect()
    assert to_multiset(matched_rows) == to_multiset(
        row for row in [*rows, (999, -1)] if row[0] in (7, None, 999)
    )
    assert (
        max(written_by_task) < 1000
        and sum(shuffle_row_counts) < 50
        and not spark.catalog.listTables()
    )

    # Deliberately corrupt the other buckets to verify that only the key's bucket is read.
    for file in path.rglob("*.parquet"):
        if (
            500 not in pq.read_table(file)["k"].to_pylist()
            and pq.read_metadata(file).num_rows > 1
        ):
            file.write_bytes(b"damaged")
    with ScratchSpace(spark, "keys") as scratch:
        assert table.lookup(create_df(spark, "k int", [(500,)]), scratch).collect() == [
            (500, 500)
        ]


def test_table_deletes_only_expired_parts_written_by_same_instance(spark, tmp_path):
    StoredTable(spark, str(tmp_path), COUNTS_SCHEMA).replace(
        create_df(spark, COUNTS_SCHEMA, [(1, 0)])
    )
    table = StoredTable(spark, str(tmp_path), COUNTS_SCHEMA, states_kept=2)
    for n in (1, 2, 3):
        table.replace(create_df(spark, COUNTS_SCHEMA, [(1, n)]))
    parts_exist = [
        (tmp_path / "data" / part).exists()
        for commit in table.history()
        for part in commit.parts
    ]
    assert parts_exist == [True, False, True, True]
    assert table.read().collect() == [(1, 3)]


def test_failed_write_preserves_last_committed_state(spark, counts):
    counts.replace(create_df(spark, COUNTS_SCHEMA, [(1, 1)]))
    with pytest.raises(Exception, match="disk on fire"):
        counts.replace(counts.read().withColumn("n", F.raise_error("disk on fire")))
    assert to_multiset(counts.read()) == to_multiset([(1, 1)])


def test_detects_concurrent_write(spark, counts, monkeypatch):
    counts.replace(create_df(spark, COUNTS_SCHEMA, [(2, 2)]))
    with monkeypatch.context() as patch, pytest.raises(ConcurrentWriteError):
        patch.setattr(counts, "latest", Commit)
        counts.add(create_df(spark, COUNTS_SCHEMA, [(1, 1)]))
    assert to_multiset(counts.read()) == to_multiset([(2, 2)])


def test_replayed_batch_is_not_double_counted(spark, tmp_path):
    totals = DistanceTotals(spark, str(tmp_path))
    for batch_id, amount in (("january", 10.0), ("february", -30.0), ("january", 10.0)):
        totals.merge(
            create_df(spark, SCHEMAS["trips"], [trip(1, total_amount=amount)]), batch_id
        )
    assert totals.means().collect() == [(150, 2, -10.0)]


def test_replayed_month_with_different_trips_is_rejected(spark, tmp_path):
    totals = DistanceTotals(spark, str(tmp_path))
    totals.merge_by_month(create_df(spark, SCHEMAS["trips"], [trip(1)]))
    with pytest.raises(BatchMismatchError):
        totals.merge_by_month(create_df(spark, SCHEMAS["trips"], [trip(1), trip(2)]))
    with pytest.raises(BatchMismatchError):
        totals.merge_by_month(
            create_df(spark, SCHEMAS["trips"], [trip(2, total_amount=7.0)])
        )
    assert totals.means().collect() == [(150, 1, 20.0)]


def test_older_trip_version_does_not_overwrite_newer_version(spark, tmp_path):
    current_trips = CurrentTrips(spark, str(tmp_path))
    newer = trip(1, total_amount=5.0, received_at=LATE)
    older = trip(1, tip_amount=3.0)
    for record in (newer, older, older):
        current_trips.merge(create_df(spark, SCHEMAS["trips"], [record]))
    latest_df = current_trips.table.read().select(
        "total_amount", "tip_amount", "first_received_at"
    )
    assert latest_df.collect() == [(5.0, None, EARLY)]


def test_cell_upsert_keeps_latest_valid_value(spark, tmp_path):
    current_cells = CurrentCells(
        spark, str(tmp_path / "cells"), Quarantine(str(tmp_path / "bad"))
    )
    newer = [("M", 0, 0, 9.0, LATE), ("M", 0, 0, 7.0, LATE), ("M", 0, 1, None, LATE)]
    older = [("M", 0, 0, 1.0, EARLY), ("M", 0, 1, 2.0, EARLY)]
    for batch_id, entries in (("new/1", newer), ("old", older), ("new/1", newer)):
        current_cells.merge(
            create_df(spark, SCHEMAS["matrix_entries"], entries), batch_id
        )
    assert to_multiset(current_cells.table.read()) == to_multiset([newer[1], older[1]])
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "bad/entries"))
    ) == to_multiset([(*newer[2], "new/1")])


def test_new_edges_merge_stored_components_idempotently(spark, tmp_path):
    current_components = CurrentComponents(spark, str(tmp_path))
    initial_edges = [(5, 6), (7, 8), (8, 9), (20, None)]
    new_edges = [(6, 9), (9, 2), (30, None)]
    batches = [initial_edges, new_edges, new_edges, [(30, 20)], [(1, 7)], [(30, 5)]]
    for batch in batches:
        current_components.merge(create_df(spark, EDGES_SCHEMA, batch))
    assert to_multiset(current_components.components()) == to_multiset(
        brute_force.components(sum(batches, [])).items()
    )


def test_merging_two_large_components_writes_one_row(spark, tmp_path):
    current_components = CurrentComponents(spark, str(tmp_path))
    current_components.merge(spark.range(2000).selectExpr("id AS src", "id % 2 AS dst"))
    with rows_written(tmp_path) as written_by_task:
        current_components.merge(create_df(spark, EDGES_SCHEMA, [(500, 501)]))
    assert sum(written_by_task) == 1
    assert to_multiset(current_components.components()) == to_multiset(
        (vertex, 0) for vertex in range(2000)
    )
