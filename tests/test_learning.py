"""Test trip models and pickup clustering on edge-case training data."""

from math import isfinite

import pytest

from tallygrid.operators.trips.clusters import cluster_pickups
from tallygrid.operators.trips.models import AMOUNT_MODEL, DURATION_MODEL
from tallygrid.sources.trip_files import TRIP_SCHEMA
from tests.helpers import create_df
from tests.odd_rows import trip


def test_amount_model_learns_vendor_effects_and_handles_unknown_vendor(spark):
    train_trips = [
        trip(n, vendor_id=n % 2, total_amount=20.0 + 5 * (n % 2)) for n in range(600)
    ]
    effects = AMOUNT_MODEL.fit(create_df(spark, TRIP_SCHEMA, train_trips))
    test_trips = [
        trip(0, vendor_id=vendor, total_amount=None) for vendor in (0, 1, None)
    ]
    predictions_df = AMOUNT_MODEL.predict(
        effects, create_df(spark, TRIP_SCHEMA, test_trips)
    )
    result = dict(predictions_df.select("vendor_id", "predicted").collect())
    assert result == pytest.approx({0: 20, 1: 25, None: 22.4}, rel=0.01)


def test_model_predicts_finite_values_without_valid_training_rows(spark):
    effects = DURATION_MODEL.fit(
        create_df(spark, TRIP_SCHEMA, [trip(1, dropoff_at=None)])
    )
    (row,) = DURATION_MODEL.predict(
        effects, create_df(spark, TRIP_SCHEMA, [trip(2)])
    ).collect()
    assert isfinite(row.predicted)


def test_fewer_than_k_distinct_positions_yield_one_centroid_each(spark):
    longitudes = [10.001, 10.002, 10.002, 10.002, 0.0, None]
    trips_df = create_df(
        spark, TRIP_SCHEMA, [trip(1, pickup_longitude=x) for x in longitudes]
    )
    assert cluster_pickups(trips_df).collect() == [
        (0, 10.001, 20.005, 1, 0),
        (1, 10.002, 20.005, 3, 0),
    ]


def test_positions_in_single_zone_yield_k_centroids(spark):
    trips = [trip(n, pickup_longitude=10.001 + n * 1e-5) for n in range(30)]
    clusters = cluster_pickups(create_df(spark, TRIP_SCHEMA, trips)).collect()
    assert len({row.longitude for row in clusters}) == 10
    assert sum(row.n_pickups for row in clusters) == 30


def test_outlier_pickups_among_many_zones_form_singleton_clusters(spark):
    dense_grid = [
        (10 + n % 100 / 100 + 0.005, 20 + n // 100 / 100 + 0.005) for n in range(10_000)
    ]
    outliers = [(-170.0, -80.0), (-170.0, 80.0), (170.0, -80.0), (170.0, 80.0)]
    trips_df = create_df(
        spark, "pickup_longitude double, pickup_latitude double", dense_grid + outliers
    )
    clusters = cluster_pickups(trips_df, 5).collect()
    assert [
        (row.longitude, row.latitude) for row in clusters if row.n_pickups == 1
    ] == outliers
