"""Jobs that build a new Parquet table from typed trip records and return it read back from storage."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from tallygrid.operators.trips.anonymity import (
    AnonymizationResult,
    build_k_anonymous_groups,
)
from tallygrid.operators.trips.fleet import MAX_TRIP_HOURS, peak_fleet
from tallygrid.operators.trips.forecast import Horizon, forecast_demand
from tallygrid.operators.trips.ride_search import Closeness
from tallygrid.operators.trips.sharing import shared_rides
from tallygrid.storage.filesystem import FileSystem, require_path_absent
from tallygrid.storage.scratch import ScratchSpace
from tallygrid.storage.tables import save_table

MIN_GROUP_SIZE = 5


def publish_forecast(trips: DataFrame, table_path: str, horizon: Horizon) -> DataFrame:
    """Save predicted and actual pickups per zone for the hours following the training weeks."""
    require_path_absent(trips.sparkSession, table_path)
    return save_table(forecast_demand(trips, horizon), table_path)


def publish_shared_rides(
    trips: DataFrame, table_path: str, closeness: Closeness = Closeness()
) -> DataFrame:
    """Save each trip with the ride-sharing match that is closest in time."""
    require_path_absent(trips.sparkSession, table_path)
    return save_table(shared_rides(trips, closeness), table_path)


def publish_peak_fleet(
    trips: DataFrame, table_path: str, max_hours: int = MAX_TRIP_HOURS
) -> DataFrame:
    """Save the peak number of concurrent trips per vendor and day."""
    require_path_absent(trips.sparkSession, table_path)
    return save_table(peak_fleet(trips, max_hours), table_path)


def publish_anonymous_trips(
    trips: DataFrame, table_path: str, min_size: int = MIN_GROUP_SIZE
) -> AnonymizationResult:
    """Save k-anonymous trip counts (k = ``min_size``), without ids or exact locations and times.

    The number of trips suppressed because they fit no group is returned and recorded in the table's ``_report.json``.
    """
    spark = trips.sparkSession
    require_path_absent(spark, table_path)
    with ScratchSpace(spark, "release") as scratch:
        groups, n_withheld = build_k_anonymous_groups(trips, min_size, scratch)
        groups = save_table(groups, table_path)
    report = json.dumps({"min_size": min_size, "n_withheld": n_withheld})
    FileSystem(spark, table_path).publish_text(f"{table_path}/_report.json", report)
    return AnonymizationResult(groups, n_withheld)
