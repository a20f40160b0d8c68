"""Tests for shared rides, fleet sizing, forecasting, anonymization and drift. The trips built here are synthetic."""

import json
import random
from collections import Counter
from datetime import date, datetime, timedelta
from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallygrid.functions.geo import COORDINATES
from tallygrid.jobs.trip_jobs import publish_anonymous_trips
from tallygrid.operators.drift import compute_weekly_drift
from tallygrid.operators.trips import sharing
from tallygrid.operators.trips.fleet import peak_fleet
from tallygrid.operators.trips.forecast import Horizon, forecast_demand
from tallygrid.operators.trips.sharing import shared_rides
from tallygrid.plans import trips as queries
from tallygrid.plans.catalog import SCHEMAS
from tallygrid.plans.trips_sql import TRIP_PEAK_FLEET
from tallygrid.storage.tables import save_table
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import to_multiset, create_df, track_rows_read, track_rows_shuffled
from tests.odd_rows import EARLY, LATE, trip

MONDAY = datetime(2024, 1, 1)


def create_trips_df(spark, rows):
    return create_df(spark, SCHEMAS["trips"], rows)


def make_trip_at(trip_id, offset_seconds, *coords):
    return trip(
        trip_id,
        pickup_at=EARLY + timedelta(seconds=offset_seconds),
        **dict(zip(COORDINATES, coords))
    )


def brute_force_ride_partners(rows):
    ids = np.array([row["trip_id"] for row in rows])
    points = np.array([[row[c] for c in COORDINATES] for row in rows])
    times = np.array(
        [(row["pickup_at"] - EARLY) // timedelta(microseconds=1) for row in rows]
    )
    for trip_id, point, time in zip(ids, points, times):
        is_match = (
            (ids != trip_id)
            & (np.abs(points - point) <= 0.01).all(axis=1)
            & (np.abs(times - time) <= 300e6)
        )
        candidate_ids = ids[is_match]
        time_diffs = times[is_match] - time
        nearest = np.lexsort((candidate_ids, np.abs(time_diffs)))[:1]
        yield (
            (trip_id, candidate_ids[nearest[0]], time_diffs[nearest[0]] / 1e6)
            if len(nearest)
            else (trip_id, None, None)
        )


@pytest.mark.usefixtures("as_if_large")
def test_shared_rides_matches_brute_force_including_at_thresholds(spark, monkeypatch):
    monkeypatch.setattr(sharing, "TRIPS_PER_SLICE", 40)
    rng = random.Random(1)
    rows = [
        make_trip_at(
            n, 20 * rng.randrange(60), *(rng.randrange(9, 17) / 200 for _ in range(4))
        )
        for n in range(700)
    ]
    rows += [
        make_trip_at(-1, 0, 0.01),
        make_trip_at(-2, 300, 0.02),
        make_trip_at(-3, 600.000001, 0.02),
    ]
    rows += [make_trip_at(-4, 0, 0.020000001), make_trip_at(-5, 0, -50.0)]
    expected = list(brute_force_ride_partners(rows))
    assert {(-1, -2, 300.0), (-2, -4, -300.0), (-3, None, None)} <= set(expected)
    assert to_multiset(shared_rides(create_trips_df(spark, rows))) == to_multiset(
        expected
    )


def test_shared_rides_shuffle_stays_linear_under_location_and_time_skew(
    spark, monkeypatch
):
    monkeypatch.setattr(sharing, "TRIPS_PER_SLICE", 50)
    rows = [
        make_trip_at(n, max(0, n - 2000) / 100, *[10.03 + n % 7 / 1000] * 4)
        for n in range(4000)
    ]
    with track_rows_shuffled(spark) as shuffle_counts:
        result_df = shared_rides(create_trips_df(spark, rows))
    assert to_multiset(result_df) == to_multiset(
        brute_force_ride_partners(rows)
    ) and max(shuffle_counts) < 3 * len(rows)


def test_shared_rides_rereads_only_slice_boundaries_in_dense_cells(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharing, "TRIPS_PER_SLICE", 500)
    rng = random.Random(3)
    rows = [
        make_trip_at(n, 100 * n, *(10 + rng.randrange(-2, 3) / 200 for _ in range(4)))
        for n in range(3000)
    ]
    trips_df = save_table(create_trips_df(spark, rows), str(tmp_path / "trips"))
    with track_rows_read(spark) as read_counts:
        result_df = shared_rides(trips_df)
    assert to_multiset(result_df) == to_multiset(
        brute_force_ride_partners(rows)
    ) and sum(read_counts) < 8 * len(rows)


def test_shared_rides_skips_invalid_reports_and_deduplicates_trips(spark):
    invalid_rows = [
        trip(None),
        trip(7, pickup_at=None),
        trip(8, pickup_longitude=nan),
        trip(9, dropoff_latitude=0.0),
    ]
    assert shared_rides(create_trips_df(spark, invalid_rows)).collect() == []
    rows = [
        make_trip_at(1, 0),
        make_trip_at(1, 0),
        make_trip_at(2, 9000),
        make_trip_at(2, 60) | {"received_at": LATE},
        make_trip_at(3, 9000),
        *invalid_rows,
    ]
    assert to_multiset(shared_rides(create_trips_df(spark, rows))) == to_multiset(
        [(1, 2, 60.0), (2, 1, -60.0), (3, None, None)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_peak_fleet_handles_back_to_back_trips_and_midnight_peaks(spark, tmp_path):
    def make_vendor_trip(trip_id, vendor_id, offset_minutes, duration_minutes):
        pickup = EARLY + timedelta(minutes=offset_minutes)
        return trip(
            trip_id,
            vendor_id=vendor_id,
            pickup_at=pickup,
            dropoff_at=pickup + timedelta(minutes=duration_minutes),
        )

    rng = random.Random(2)
    rows = [
        make_vendor_trip(1, 1, 60, 30),
        make_vendor_trip(1, 1, 60, 30),
        make_vendor_trip(2, 1, 90, 360),
        make_vendor_trip(3, 1, 0, 361),
        make_vendor_trip(4, 1, 70, 0),
    ]
    rows += [
        make_vendor_trip(5, 3, -20, 30),
        make_vendor_trip(6, 3, -10, 30),
        make_vendor_trip(7, 3, -60, 60),
    ]
    rows += [
        make_vendor_trip(n, None, rng.randrange(-100, 1500), rng.randrange(1, 90))
        for n in range(1000)
    ]
    pq.write_table(create_trips_df(spark, rows).toArrow(), tmp_path / "trips.parquet")
    result_df = peak_fleet(create_trips_df(spark, rows))
    assert_same_rows(result_df, run_sql(str(tmp_path), TRIP_PEAK_FLEET))
    assert sorted(result_df.dropna().collect()) == [
        (1, date(2024, 1, 2), 2, 1, EARLY + timedelta(hours=1), 390.0),
        (3, date(2024, 1, 1), 3, 3, EARLY - timedelta(minutes=10), 90.0),
        (3, date(2024, 1, 2), 2, 2, EARLY, 30.0),
    ]


def test_forecast_outperforms_hour_of_week_mean_baseline(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    forecast_pdf = (
        queries.trip_demand_forecast(spark, dataset_dir).toArrow().to_pandas()
    )
    pickups_pdf = run_sql(
        dataset_dir,
        """SELECT floor(pickup_longitude * 100)::INT AS x, floor(pickup_latitude * 100)::INT AS y,
            date_diff('hour', TIMESTAMP '2024-01-01', pickup_at) AS hour
        FROM trips WHERE hour BETWEEN 0 AND 1343 AND abs(pickup_longitude) <= 180 AND abs(pickup_latitude) <= 90
            AND pickup_longitude <> 0 AND pickup_latitude <> 0""",
    ).to_pandas()
    train_counts = Counter()
    holdout_counts = Counter()
    for x, y, hour in pickups_pdf.itertuples(index=False):
        (train_counts if hour < 1008 else holdout_counts)[
            x, y, hour % 168 if hour < 1008 else hour
        ] += 1
    zone_hours = list(
        zip(
            forecast_pdf.x,
            forecast_pdf.y,
            (forecast_pdf.hour_start - MONDAY) // timedelta(hours=1),
        )
    )
    assert sorted(zone_hours) == sorted(
        (*zone, hour)
        for zone in {key[:2] for key in train_counts}
        for hour in range(1008, 1344)
    )
    assert (
        forecast_pdf.n_pickups.tolist() == [holdout_counts[key] for key in zone_hours]
        and forecast_pdf.predicted.between(0, 1e6).all()
    )
    baseline = np.array(
        [train_counts[x, y, hour % 168] / 6 for x, y, hour in zone_hours]
    )
    assert np.linalg.norm(
        forecast_pdf.predicted - forecast_pdf.n_pickups
    ) <= 0.96 * np.linalg.norm(baseline - forecast_pdf.n_pickups)


def test_forecast_learns_hourly_pattern_per_zone_without_holdout_leakage(spark):
    def make_pickups(longitude, hour, days):
        times = [
            MONDAY + timedelta(days=day, hours=hour) for day in days for _ in range(20)
        ]
        return [trip(1, pickup_at=time, pickup_longitude=longitude) for time in times]

    train_rows = make_pickups(10.005, 8, range(21)) + make_pickups(
        11.005, 22, range(21)
    )
    horizon = Horizon("2024-01-01", 3, 1)
    holdout_rows = make_pickups(10.005, 3, range(21, 28)) + make_pickups(
        12.005, 8, range(21, 28)
    )
    without_holdout = sorted(
        forecast_demand(create_trips_df(spark, train_rows), horizon).collect()
    )
    with_holdout = sorted(
        forecast_demand(
            create_trips_df(spark, train_rows + holdout_rows), horizon
        ).collect()
    )
    assert [row.predicted for row in without_holdout] == pytest.approx(
        [row.predicted for row in with_holdout], rel=1e-9
    )
    expected = [
        20 * ((row.x, row.hour_start.hour) in {(1000, 8), (1100, 22)})
        for row in without_holdout
    ]
    assert [row.predicted for row in without_holdout] == pytest.approx(
        expected, abs=0.5
    )


def test_anonymization_generalizes_small_groups_and_reports_suppressed_count(
    spark, tmp_path
):
    rows = [make_trip_at(n, 0) for n in range(3)] + [
        make_trip_at(10 + n, 3600 * (n % 2), -0.005 - n / 200) for n in range(3)
    ]
    rows += [
        make_trip_at(20, 0, 100.0),
        make_trip_at(21, 0),
        make_trip_at(21, 0, 50.0) | {"received_at": LATE},
    ]
    release = publish_anonymous_trips(
        create_trips_df(spark, rows), str(tmp_path / "out"), min_size=3
    )
    assert to_multiset(release.groups) == to_multiset(
        [(0, EARLY, 1000, 2000, 1010, 2010, 3), (1, EARLY, -1, 1000, 505, 1005, 3)]
    )
    assert (
        release.n_withheld
        == json.loads((tmp_path / "out/_report.json").read_text())["n_withheld"]
        == 2
    )


def test_drift_is_exact_across_range_partitions_and_null_without_valid_values(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": 30})
    rng = np.random.default_rng(3)
    samples_by_week = {
        0: rng.normal(size=900),
        1: rng.normal(size=700).round(2),
        3: rng.normal(0.5, size=300),
        4: np.empty(0),
    }
    rows = [
        (MONDAY + timedelta(weeks=n, days=6), v)
        for n, values in samples_by_week.items()
        for v in [*values, None, nan, -inf]
    ]
    actual = sorted(
        compute_weekly_drift(
            create_df(spark, "received_at timestamp_ntz, value double", rows), ["value"]
        ).collect()
    )

    def compute_ks_statistic(current, reference):
        return max(
            abs((current <= x).mean() - (reference <= x).mean())
            for x in [*current, *reference]
        )

    assert actual == [
        (
            date(2024, 1, 8),
            "value",
            700,
            3,
            900,
            compute_ks_statistic(samples_by_week[1], samples_by_week[0]),
            False,
        ),
        (
            date(2024, 1, 22),
            "value",
            300,
            3,
            1600,
            compute_ks_statistic(
                samples_by_week[3], np.append(samples_by_week[0], samples_by_week[1])
            ),
            True,
        ),
        (date(2024, 1, 29), "value", 0, 3, 1900, None, None),
    ]
