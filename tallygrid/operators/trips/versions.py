"""Deduplication and version resolution for resent and corrected trip reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.geo import COORDINATES, DROPOFF, PICKUP
from tallygrid.functions.numeric import finite_or_null
from tallygrid.operators.relational import union_all

# The current version is the report that sorts highest by these columns, in order. Nulls sort lowest.
PRECEDENCE = ("received_at", "total_amount", "trip_distance", "pickup_at", "vendor_id")


def nullify_non_finite_measures(trips: DataFrame) -> DataFrame:
    """Replace NaN and infinite trip distances and total amounts with null."""
    measure_cols = ("trip_distance", "total_amount")
    return trips.withColumns(
        {name: finite_or_null(F.col(name)) for name in measure_cols}
    )


def to_versions(trips: DataFrame) -> DataFrame:
    """Convert trip reports to the version records that ``get_current_versions`` accepts and returns."""
    return nullify_non_finite_measures(trips).withColumn(
        "first_received_at", F.col("received_at")
    )


def get_current_versions(versions: DataFrame) -> DataFrame:
    """Return the full current record for each ``trip_id``, with the trip's ``first_received_at``.

    Ties on ``PRECEDENCE`` are broken by the remaining columns, so the result is unaffected by row order,
    duplicates or incremental merges. Uses ``max`` rather than a window so that Spark can pre-aggregate.
    """
    precedence_cols = [name for name in PRECEDENCE if name in versions.columns]
    tiebreak_cols = set(versions.columns) - {
        "trip_id",
        "first_received_at",
        *precedence_cols,
    }
    latest = versions.groupBy("trip_id").agg(
        F.max(F.struct(*precedence_cols, *sorted(tiebreak_cols))).alias("current"),
        F.min("first_received_at").alias("first_received_at"),
    )
    return latest.select("trip_id", "current.*", "first_received_at").select(
        *versions.columns
    )


def deduplicate_reports(trips: DataFrame, seen: DataFrame) -> DataFrame:
    """Deduplicate ``trips``, keeping the earliest copy of each report and excluding reports in ``seen``.

    Duplicates match on every column except ``received_at``. As in any Spark grouping, null equals null,
    NaN equals NaN and -0.0 equals 0.0, and duplicates are combined map-side before the shuffle.
    """
    combined = union_all(
        trips.withColumn("_is_new", F.lit(True)),
        seen.withColumn("_is_new", F.lit(False)),
    )
    return (
        combined.groupBy(*(name for name in trips.columns if name != "received_at"))
        .agg(
            F.min("received_at").alias("received_at"),
            F.bool_and("_is_new").alias("_is_new"),
        )
        .filter("_is_new")
        .select(*trips.columns)
    )


def get_latest_journeys(trips: DataFrame) -> DataFrame:
    """Return ``pickup_at`` and ``COORDINATES`` per ``trip_id``, from the latest report where all are usable.

    Ties on ``received_at`` are broken by the highest values in those five columns.
    """
    valid = trips.filter(
        F.col("pickup_at").isNotNull() & PICKUP.is_usable() & DROPOFF.is_usable()
    )
    latest = valid.groupBy("trip_id").agg(
        F.max(F.struct("received_at", "pickup_at", *COORDINATES)).alias("report")
    )
    return latest.select("trip_id", "report.*").drop("received_at")
