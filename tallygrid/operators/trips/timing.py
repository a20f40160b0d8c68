"""Trip timing metrics: pickup patterns, durations and late-arriving records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numeric import cents, is_finite
from tallygrid.functions.times import hours, minutes_between
from tallygrid.operators.trips.charges import in_bucket_range

MAX_TRIP_HOURS = 6
LATE_AFTER_HOURS = 24


def has_valid_distance() -> Column:
    """Return whether the trip distance is positive and within the bucket range."""
    return (F.col("trip_distance") > 0) & in_bucket_range(F.col("trip_distance"))


def has_plausible_duration() -> Column:
    """Return whether the trip duration is positive and at most ``MAX_TRIP_HOURS``."""
    start = F.col("pickup_at")
    end = F.col("dropoff_at")
    return (end > start) & (end - start <= hours(MAX_TRIP_HOURS))


def trip_minutes() -> Column:
    """Return the trip duration in fractional minutes."""
    return minutes_between(F.col("pickup_at"), F.col("dropoff_at"))


def is_late(event_time_col: str) -> Column:
    """Return whether a record was received more than ``LATE_AFTER_HOURS`` after ``event_time_col``."""
    return F.col("received_at") - F.col(event_time_col) > hours(LATE_AFTER_HOURS)


def weekly_pattern(trips: DataFrame) -> DataFrame:
    """Aggregate count, distance, amount, duration and speed of valid trips by weekday (1 is Monday) and hour."""
    pickup = F.col("pickup_at")
    minutes = trip_minutes()
    weekday = F.weekday(pickup.cast("date")) + 1
    return (
        trips.filter(
            has_valid_distance()
            & has_plausible_duration()
            & is_finite(F.col("total_amount"))
        )
        .groupBy(weekday.alias("weekday"), F.hour(pickup).alias("pickup_hour"))
        .agg(
            F.count("*").alias("n_trips"),
            F.avg("trip_distance").alias("mean_distance"),
            F.avg("total_amount").alias("mean_amount"),
            F.avg(minutes).alias("mean_minutes"),
            (F.sum("trip_distance") / (F.sum(minutes) / 60)).alias("speed_mph"),
        )
    )


def hourly_totals(trips: DataFrame) -> DataFrame:
    """Aggregate on-time trips, their revenue and late records per pickup hour. Supports streaming input.

    Records with a pickup time later than ``received_at`` indicate a clock error and are dropped.
    """
    pickup = F.col("pickup_at")
    late = is_late("pickup_at")
    window_start = pickup.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(pickup)
    )
    revenue = F.when(late, 0).otherwise(cents(F.col("total_amount")))
    return (
        trips.filter(pickup <= F.col("received_at"))
        .groupBy(window_start.alias("window_start"))
        .agg(
            F.count_if(~late).alias("n_trips"),
            F.count_if(late).alias("n_late"),
            F.sum(revenue).alias("revenue_cents"),
        )
    )
