"""Tests for streaming jobs: results between micro-batches and failure recovery.

All input is synthetic, including the truncated line.
"""

from datetime import datetime, timedelta
from math import nan
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallygrid.operators.matrix.blocks import BlockShape
from tallygrid.plans.catalog import SCHEMAS
from tallygrid.sources.lines import to_line_table
from tallygrid.storage.filesystem import FileSystem
from tallygrid.storage.stored import StoredTable
from tallygrid.storage.tables import append_table, save_table
from tallygrid.streaming import routes
from tallygrid.streaming.graph import RunningComponents
from tallygrid.streaming.keyed import RunningMeans
from tallygrid.streaming.matrix import RunningBlockSum
from tallygrid.streaming.replay import split_by_arrival
from tallygrid.streaming.routes import TopRoutes
from tallygrid.streaming.staff import EmployeeDepartmentJoin
from tallygrid.streaming.trips import (
    CorrectedDistanceMeans,
    ReportDeduplicator,
    HourlyTrips,
    RunningDistanceMeans,
)
from tests.helpers import (
    to_multiset,
    create_df,
    track_rows_read,
    track_rows_shuffled,
    rows_written,
    write_file,
)
from tests.odd_rows import EARLY, LATE, LONG_MAX, LONG_MIN, trip, make_trip_line


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to a source directory and returns a stream over it."""

    def append_and_read_stream(table, rows):
        source_dir = str(tmp_path / table)
        create_df(spark, SCHEMAS[table], rows).write.mode("append").parquet(source_dir)
        return spark.readStream.schema(SCHEMAS[table]).parquet(source_dir)

    return append_and_read_stream


@pytest.fixture
def crash(monkeypatch):
    """Return a function that runs a job and injects a failure right after the batch's first commit."""
    original_publish = FileSystem.publish_text

    def publish_and_fail(*args):
        original_publish(*args)
        raise RuntimeError("power cut")

    def run_with_failure(job, stream):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(FileSystem, "publish_text", publish_and_fail)
            job.catch_up(stream)

    return run_with_failure


def remove_last_batch_commit(job_dir, checkpoint_name):
    """Simulate a crash after a batch writes its output but before Spark records it in the commit log."""
    commits_dir = Path(job_dir, "checkpoints", checkpoint_name, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()


def test_running_means_replay_is_idempotent(spark, folder, deliver, crash):
    stream = deliver(
        "keyed_values", [(1, 2.0, LATE), (1, 4.0, EARLY), (None, 5.0, EARLY)]
    )
    crash(RunningMeans(spark, folder), stream)
    job = RunningMeans(spark, folder)
    job.catch_up(stream)
    assert to_multiset(job.result()) == to_multiset(
        [(1, 2, 3.0, LATE), (None, 1, 5.0, EARLY)]
    )


def test_running_means_writes_only_the_updated_row(spark, folder, deliver):
    job = RunningMeans(spark, folder)
    job.catch_up(deliver("keyed_values", [(key, 1.0, EARLY) for key in range(2000)]))
    with rows_written(folder) as write_counts:
        job.catch_up(deliver("keyed_values", [(7, 3.0, LATE)]))
    assert sum(write_counts) == 1
    assert (
        job.result().filter("n_values > 1").collect() == [(7, 2, 2.0, LATE)]
        and job.result().count() == 2000
    )


def test_block_sum_writes_only_the_updated_block_and_replay_is_idempotent(
    spark, folder, deliver, crash
):
    job = RunningBlockSum(spark, folder, "M", "N", BlockShape(1, 3))
    job.catch_up(
        deliver(
            "matrix_entries",
            [("M", i, j, 5.0, EARLY) for i in range(500) for j in (0, 1)],
        )
    )
    stream = deliver("matrix_entries", [("M", 7, 0, 2.0, LATE), ("N", 7, 0, 0.5, LATE)])
    with rows_written(folder) as write_counts:
        crash(job, stream)
    RunningBlockSum(spark, folder, "M", "N", BlockShape(1, 3)).catch_up(stream)
    assert sum(write_counts) == 1
    blocks = {row.bi: row.data for row in job.matrix().blocks.collect()}
    assert blocks == {i: [2.5 if i == 7 else 5.0, 5.0, 0.0] for i in range(500)}


def test_merging_components_writes_one_row_and_replay_is_idempotent(
    spark, folder, deliver, crash
):
    job = RunningComponents(spark, folder)
    job.catch_up(
        deliver("graph_edges", [(vertex, vertex % 3, EARLY) for vertex in range(3000)])
    )
    stream = deliver("graph_edges", [(301, 302, LATE)])
    with rows_written(folder) as write_counts:
        crash(job, stream)
        RunningComponents(spark, folder).catch_up(stream)
    assert sum(write_counts) == 1
    assert to_multiset(job.result()) == to_multiset([(0, 1000), (1, 2000)])


def test_correction_writes_only_the_updated_trip_and_aggregates(spark, folder, deliver):
    job = CorrectedDistanceMeans(spark, folder)
    job.catch_up(deliver("trips", [trip(trip_id) for trip_id in range(2000)]))
    with rows_written(folder) as write_counts:
        job.catch_up(
            deliver(
                "trips",
                [trip(5, trip_distance=3.0, total_amount=0.25, received_at=LATE)],
            )
        )
    assert sum(write_counts) == 1 + 2 + 2
    assert to_multiset(job.result()) == to_multiset([(3, 1, 0.25), (150, 1999, 20.0)])


def test_distance_bucket_is_retracted_and_replay_is_idempotent(
    spark, tmp_path, folder, crash
):
    job = RunningDistanceMeans(spark, folder)
    write_file(
        tmp_path / "in/a.csv",
        make_trip_line("1", "4"),
        make_trip_line("2", "6"),
        "1,cut short",
    )
    stream = to_line_table(spark.readStream.text(str(tmp_path / "in")))
    job.catch_up(stream)
    assert to_multiset(job.result()) == to_multiset([(1, 1, 4.0), (2, 1, 6.0)])

    write_file(
        tmp_path / "in/b.csv", make_trip_line("1", "-9"), make_trip_line("2", "8")
    )
    crash(job, stream)
    RunningDistanceMeans(spark, folder).catch_up(stream)
    assert to_multiset(job.result()) == to_multiset([(2, 2, 7.0)])
    assert [
        row.line for row in spark.read.parquet(f"{folder}/rejected/trips").collect()
    ] == ["1,cut short"]


@pytest.mark.usefixtures("as_if_large")
def test_correction_rebuckets_or_retracts_trip(spark, folder, deliver, crash):
    job = CorrectedDistanceMeans(spark, folder)
    large_trip_id = 10**9
    job.catch_up(
        deliver("trips", [trip(1, total_amount=1e300), trip(2), trip(large_trip_id)])
    )
    corrections = [
        trip(1, trip_distance=3.0, received_at=LATE),
        trip(large_trip_id, total_amount=None, received_at=LATE),
        trip(2, trip_distance=9.0, received_at=EARLY - timedelta(days=1)),
    ]
    stream = deliver("trips", corrections)
    crash(job, stream)
    CorrectedDistanceMeans(spark, folder).catch_up(stream)
    assert to_multiset(job.result()) == to_multiset([(3, 1, 20.0), (150, 1, 20.0)])


@pytest.mark.usefixtures("as_if_large")
def test_newly_skewed_join_key_is_spread_across_tasks_and_replay_is_idempotent(
    spark, folder, deliver
):
    employees = [(f"e{n}", 7, None, EARLY) for n in range(400)]
    departments = [("old", 7, EARLY), ("new", 7, LATE)]
    job = EmployeeDepartmentJoin(spark, folder)
    job.catch_up(
        deliver("employees", employees[:1]), deliver("departments", departments[:1])
    )
    streams = deliver("employees", employees[1:]), deliver(
        "departments", departments[1:]
    )
    with rows_written(f"{folder}/pairs") as write_counts_by_task:
        EmployeeDepartmentJoin(spark, folder).catch_up(*streams)
    remove_last_batch_commit(folder, "pairs")
    EmployeeDepartmentJoin(spark, folder).catch_up(*streams)
    assert max(write_counts_by_task) < sum(write_counts_by_task) / 2
    assert to_multiset(job.result()) == to_multiset(
        (7, e[0], name, ts) for e in employees for name, _, ts in departments
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    ("job_type", "schema", "stored", "batch"),
    [
        (
            RunningComponents,
            "src long, dst long",
            [(n, n % 3) for n in range(5000)],
            [(0, 4999)],
        ),
        (
            CorrectedDistanceMeans,
            SCHEMAS["trips"],
            list(map(trip, range(5000))),
            [trip(0), trip(9000)],
        ),
        (
            EmployeeDepartmentJoin,
            "dno long, name string, received_at timestamp_ntz, is_employee boolean",
            [(n // 2, "old", EARLY, n % 2 == 0) for n in range(5000)],
            [
                (0, "new", LATE, True),
                (2499, "new", LATE, True),
                (0, "new", LATE, False),
                (2499, "new", LATE, False),
            ],
        ),
    ],
    ids=["components", "corrections", "pairs"],
)
def test_small_batch_does_not_shuffle_stored_rows(
    spark, folder, job_type, schema, stored, batch
):
    job = job_type(spark, folder)
    with rows_written(folder) as write_counts:
        job._merge(create_df(spark, schema, stored), 0)
    with track_rows_shuffled(spark) as shuffle_counts:
        job._merge(create_df(spark, schema, batch), 1)
    assert 0 < sum(shuffle_counts) < 100 and sum(write_counts) < 2 * len(stored)


def test_top_routes_updates_ranking_and_counts_each_trip_once_per_window(
    spark, folder, deliver, crash
):
    def make_report(trip_id, longitude, hours=0):
        return trip(
            trip_id,
            pickup_longitude=longitude,
            pickup_at=EARLY + timedelta(hours=hours),
        )

    def get_top_route_by_window():
        rows = job.result().collect()
        return {
            (row.window_start - EARLY) // timedelta(hours=1): (row.from_x, row.n_trips)
            for row in rows
        }

    job = TopRoutes(spark, folder, top=1)
    job.catch_up(
        deliver(
            "trips", [make_report(1, 1.0), make_report(1, 1.0), make_report(2, 2.0)]
        )
    )
    assert get_top_route_by_window() == dict.fromkeys(range(-23, 1), (100, 1))
    stream = deliver(
        "trips", [make_report(1, 1.0, hours=2), make_report(3, 2.0, hours=-20)]
    )
    crash(job, stream)
    TopRoutes(spark, folder, top=1).catch_up(stream)
    expected_by_range = {
        range(-43, -23): (200, 1),
        range(-23, -19): (200, 2),
        range(-19, 3): (100, 1),
    }
    assert get_top_route_by_window() == {
        hour: route for hours, route in expected_by_range.items() for hour in hours
    }


def test_top_routes_limits_input_scans_and_stores_one_row_per_trip(
    spark, tmp_path, folder
):
    reports_df = save_table(
        create_df(spark, SCHEMAS["trips"], map(trip, range(2000))),
        str(tmp_path / "trips"),
    )
    job = TopRoutes(spark, folder)
    with track_rows_read(spark) as read_counts, rows_written(
        f"{folder}/trips"
    ) as write_counts:
        job._merge(routes._sightings(reports_df), 0)
    assert sum(read_counts) < 5 * 2000 and sum(write_counts) == 2000
    assert to_multiset(job.result().select("rank", "n_trips")) == {(1, 2000): 24}


@pytest.mark.usefixtures("without_broadcasts")
def test_top_routes_skips_invalid_reports_and_counts_corrected_trip_once_per_window(
    spark, folder
):
    def make_report(trip_id, hours):
        return trip(trip_id, pickup_at=datetime(1970, 1, 1) + timedelta(hours=hours))

    invalid_rows = [
        trip(None),
        trip(7, pickup_at=None),
        trip(8, pickup_longitude=nan),
        trip(9, dropoff_latitude=0.0),
    ]
    pickups = [
        [(1, -1), (1, -1), (1, 5), (2, 23)],
        [(1, -1)],
        [(1, 40), (2, 24)],
        [(1, 20), (3, 0), (2, -30)],
    ]
    job = TopRoutes(spark, folder)
    for batch_id, rows in enumerate(
        [
            [],
            *(
                [make_report(*pickup) for pickup in batch] + invalid_rows
                for batch in pickups
            ),
        ]
    ):
        job._merge(
            routes._sightings(create_df(spark, SCHEMAS["trips"], rows)), batch_id
        )
    trip_windows = {
        (trip_id, hour - offset)
        for batch in pickups
        for trip_id, hour in batch
        for offset in range(24)
    }
    window_counts = to_multiset(
        (datetime(1970, 1, 1) + timedelta(hours=hour),) for _, hour in trip_windows
    )
    assert to_multiset(job.result().select("window_start", "n_trips")) == to_multiset(
        (*start, n) for start, n in window_counts.items()
    )


def test_top_routes_does_not_recount_trips_stored_as_one_row_per_day(spark, folder):
    trip_windows_df = routes._sightings(
        create_df(spark, SCHEMAS["trips"], map(trip, range(5)))
    )
    unpivot_days_expr = (
        "stack(2, day, windows, day - 1, earlier_windows) AS (day, windows)"
    )
    daily_df = trip_windows_df.selectExpr("trip_id", "route", unpivot_days_expr)
    StoredTable(
        spark, f"{folder}/trips", daily_df.schema.toDDL(), key="trip_id"
    ).replace(daily_df)
    job = TopRoutes(spark, folder)
    job._merge(
        routes._sightings(
            create_df(spark, SCHEMAS["trips"], [trip(1, pickup_at=EARLY)])
        ),
        1,
    )
    assert job.result().select("window_start", "n_trips").collect() == [(EARLY, 1)]


def test_deduplication_state_survives_restart_and_batch_replay(
    spark, folder, deliver, monkeypatch
):
    def append_and_fail(*args, **kwargs):
        append_table(*args, **kwargs)
        raise RuntimeError("power cut")

    stream = deliver(
        "trips", [trip(1, extra=nan, received_at=LATE), trip(1, extra=nan)]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr("tallygrid.streaming.trips.append_table", append_and_fail)
        ReportDeduplicator(spark, folder).catch_up(stream)

    job = ReportDeduplicator(spark, folder)
    job.catch_up(
        deliver(
            "trips", [trip(1, extra=nan, received_at=LATE), trip(1, received_at=LATE)]
        )
    )
    deduplicated_df = job.result().selectExpr("string(extra)", "received_at")
    assert to_multiset(deduplicated_df) == to_multiset([("NaN", EARLY), (None, LATE)])


@pytest.mark.usefixtures("without_broadcasts")
def test_deduplicator_scans_first_batch_once_and_prunes_later_reads_by_id_range(
    spark, tmp_path, folder
):
    job = ReportDeduplicator(spark, folder)
    first_batch_df = save_table(
        create_df(spark, SCHEMAS["trips"], map(trip, range(2000))),
        str(tmp_path / "trips"),
    )
    with track_rows_read(spark) as read_counts:
        job._append(first_batch_df, 0)
    assert sum(read_counts) == 2000
    job._append(create_df(spark, SCHEMAS["trips"], [trip(2000), trip(2001)]), 1)
    with track_rows_read(spark) as read_counts:
        job._append(
            create_df(
                spark, SCHEMAS["trips"], [trip(2001, received_at=LATE), trip(2002)]
            ),
            2,
        )
    assert sum(read_counts) < 20 and to_multiset(
        job.result().select("trip_id")
    ) == to_multiset((n,) for n in range(2003))


def test_deduplicator_handles_boundary_ids_null_ids_and_empty_batches(spark, folder):
    job = ReportDeduplicator(spark, folder)
    boundary_rows = [trip(LONG_MIN), trip(LONG_MAX)]
    batches = [
        [],
        [*boundary_rows, trip(5), trip(5)],
        [trip(None), trip(None)],
        [],
        [*boundary_rows, trip(5, vendor_id=None)],
        [trip(5)],
    ]
    for batch_id, rows in enumerate(batches):
        job._append(create_df(spark, SCHEMAS["trips"], rows), batch_id)
    expected = [(LONG_MIN, 9001), (LONG_MAX, 9001), (5, 9001), (5, None), (None, 9001)]
    assert to_multiset(job.result().select("trip_id", "vendor_id")) == to_multiset(
        expected
    )


def test_late_reports_go_to_side_table_and_replay_is_idempotent(
    spark, folder, deliver, crash
):
    job = HourlyTrips(spark, folder)
    stream = deliver(
        "trips", [trip(1), trip(2, received_at=LATE), trip(3, pickup_at=LATE)]
    )
    crash(job, stream)
    HourlyTrips(spark, folder).catch_up(stream)
    remove_last_batch_commit(folder, "late")
    HourlyTrips(spark, folder).catch_up(stream)
    assert job.result().collect() == [(EARLY - timedelta(hours=1), 1, 1, 2000)]
    assert [row.trip_id for row in job.late_reports().collect()] == [2]


@pytest.mark.parametrize(
    "days", [[], [5, 5], [0, 1, 2, 3, 9]], ids=["none", "one time", "spread"]
)
def test_split_by_arrival_returns_each_row_once_in_order(spark, days):
    rows = [(day, 1.0, EARLY + timedelta(days=day)) for day in days]
    batches = split_by_arrival(create_df(spark, SCHEMAS["keyed_values"], rows), 3)
    assert len(batches) == 3
    assert [row for batch_df in batches for row in sorted(batch_df.collect())] == rows
