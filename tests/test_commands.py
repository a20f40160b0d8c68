"""End-to-end tests for the linear system, graph and trip CLI commands."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallygrid.cli import main
from tallygrid.functions.geo import COORDINATES
from tallygrid.plans.catalog import SCHEMAS
from tallygrid.sources.text_sinks import read_entries
from tests.helpers import to_multiset, create_df, read_output_text, write_file
from tests.odd_rows import EARLY, trip


def test_least_squares_solves_text_input_and_quarantines_invalid_lines(spark, tmp_path):
    matrix_path = write_file(tmp_path / "m.txt", "0,0,2", "0,0,9", "1,1,3")
    vector_path = write_file(tmp_path / "b.txt", "0,0,10", "1,0,-20", "2,0,x")
    output_path = tmp_path / "x"
    command = [
        "matrix-least-squares",
        matrix_path,
        vector_path,
        str(output_path),
        "--damping",
        "1",
    ]
    assert main([*command, "--strict"]) == 1 and not output_path.exists()
    assert main(command) == 0
    assert {
        row.i: row.v for row in read_entries(spark, str(output_path)).collect()
    } == pytest.approx({0: 4.0, 1: -6.0})
    assert [
        row.line
        for row in spark.read.parquet(f"{output_path}_rejected/vector").collect()
    ] == ["2,0,x"]
    assert main(command) == 1


@pytest.mark.usefixtures("spark")
def test_least_squares_returns_initial_guess_if_within_tolerance(tmp_path):
    matrix_path = write_file(tmp_path / "m.txt", "0,3,2")
    vector_path = write_file(tmp_path / "b.txt", "0,0,10")
    initial_guess_path = write_file(tmp_path / "start.txt", "3,0,4.000001", "3,1,-7")
    output_path = tmp_path / "x"
    assert (
        main(
            [
                "matrix-least-squares",
                matrix_path,
                vector_path,
                str(output_path),
                "--damping",
                "1",
                "--start",
                initial_guess_path,
            ]
        )
        == 0
    )
    assert read_output_text(output_path) == "3,0,4.000001\n"


@pytest.mark.usefixtures("spark")
def test_cheapest_routes_are_sorted_with_empty_fields_for_unreachable_vertices(
    tmp_path,
):
    input_path = write_file(
        tmp_path / "costs.txt",
        "10,2,4",
        "10,2,0.5",
        "2,7,1",
        "10,7,2",
        "7,9,1",
        "9,7,-1",
        "9,7",
    )
    command = [
        "matrix-cheapest-routes",
        input_path,
        str(tmp_path / "routes"),
        "--target",
        "7",
    ]
    assert [main([*command, "--strict"]), main(command), main(command)] == [1, 0, 1]
    assert (
        read_output_text(tmp_path / "routes")
        == "2\t1.0\t7\n7\t0.0\t\n9\t\t\n10\t1.5\t2\n"
    )


@pytest.mark.usefixtures("spark")
def test_core_numbers_are_sorted_and_include_isolated_vertices(tmp_path):
    input_path = write_file(
        tmp_path / "graph.txt", "1,2,3", "2,3,10", "9", "-4,-4", "9,x"
    )
    command = ["graph-core-numbers", input_path, str(tmp_path / "cores")]
    assert [main([*command, "--strict"]), main(command), main(command)] == [1, 0, 1]
    assert (
        read_output_text(tmp_path / "cores") == "-4\t0\n1\t2\n2\t2\n3\t2\n9\t0\n10\t1\n"
    )


@pytest.mark.usefixtures("spark")
def test_spanning_forest_is_idempotent_on_its_text_output(tmp_path):
    costs_path = write_file(
        tmp_path / "costs.txt",
        "0,1,4",
        "1,0,0.5",
        "1,2,-1",
        "0,2,3",
        "7,7,1",
        "9,8,2",
        "-1,0,1",
    )
    for input_path, output_path in [
        (costs_path, tmp_path / "forest"),
        (tmp_path / "forest", tmp_path / "again"),
    ]:
        assert main(["matrix-spanning-forest", str(input_path), str(output_path)]) == 0
        assert sorted(read_output_text(output_path).splitlines()) == [
            "0,1,0.5",
            "1,2,-1.0",
            "8,9,2.0",
        ]
    assert main(["matrix-spanning-forest", costs_path, str(tmp_path / "forest")]) == 1


def test_demand_forecast_covers_requested_weeks(spark, data_dir, tmp_path):
    command = [
        "trip-demand-forecast",
        str(data_dir / "sf0.001/trips.parquet"),
        str(tmp_path / "out"),
    ]
    assert main([*command, "--start", "2024-01-08", "--training-weeks", "1"]) == 1
    assert (
        main(
            [
                *command,
                "--start",
                "2024-01-08",
                "--training-weeks",
                "3",
                "--forecast-weeks",
                "1",
            ]
        )
        == 0
    )
    hour_aggs = (
        aggregate("hour_start") for aggregate in (F.min, F.max, F.count_distinct)
    )
    assert spark.read.parquet(command[-1]).agg(*hour_aggs).first() == (
        datetime(2024, 1, 29),
        datetime(2024, 2, 4, 23),
        168,
    )


def test_shared_rides_and_peak_fleet_respect_requested_limits(spark, tmp_path):
    def make_ride(trip_id, start_minute, end_minute, coordinate):
        timestamps = {
            "pickup_at": EARLY + timedelta(minutes=start_minute),
            "dropoff_at": EARLY + timedelta(minutes=end_minute),
        }
        return trip(
            trip_id, vendor_id=1, **timestamps, **dict.fromkeys(COORDINATES, coordinate)
        )

    input_path, rides_path, fleet_path = (
        str(tmp_path / name) for name in ("trips", "rides", "fleet")
    )
    rows = [
        make_ride(1, 0, 30, 10.0),
        make_ride(2, 8, 40, 10.03),
        make_ride(3, 20, 120, 10.0),
    ]
    create_df(spark, SCHEMAS["trips"], rows).write.parquet(input_path)
    assert main(["trip-shared-rides", input_path, rides_path, "--seconds", "0"]) == 1
    assert (
        main(
            [
                "trip-shared-rides",
                input_path,
                rides_path,
                "--seconds",
                "600",
                "--degrees",
                "0.05",
            ]
        )
        == 0
    )
    assert to_multiset(spark.read.parquet(rides_path)) == to_multiset(
        [(1, 2, 480.0), (2, 1, -480.0), (3, None, None)]
    )
    assert main(["trip-peak-fleet", input_path, fleet_path, "--max-hours", "1"]) == 0
    assert spark.read.parquet(fleet_path).select(
        "n_trips", "peak", "busy_minutes"
    ).collect() == [(2, 2, 62.0)]
    assert main(["trip-peak-fleet", input_path, fleet_path]) == 1


def test_anonymous_release_reports_suppressed_trip_count(spark, tmp_path, capsys):
    coordinates = [10.005, 10.005, 60.0]
    rows = [
        trip(trip_id, pickup_at=EARLY, **dict.fromkeys(COORDINATES, coordinate))
        for trip_id, coordinate in enumerate(coordinates)
    ]
    input_path = str(tmp_path / "trips")
    output_path = str(tmp_path / "out")
    create_df(spark, SCHEMAS["trips"], rows).write.parquet(input_path)
    assert (
        main(["trip-anonymous-release", input_path, output_path, "--min-size", "2"])
        == 0
    )
    assert capsys.readouterr().out == "trips withheld: 1\n"
    assert to_multiset(spark.read.parquet(output_path)) == to_multiset(
        [(0, EARLY, 1000, 1000, 1000, 1000, 2)]
    )
