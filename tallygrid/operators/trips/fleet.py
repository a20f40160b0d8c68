"""Peak fleet size per vendor, computed with a sweep line over trip start and end times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numeric import floor_div
from tallygrid.functions.times import (
    MICROSECONDS_PER_HOUR,
    microseconds,
    from_microseconds,
)
from tallygrid.operators.ordering import with_running_weight
from tallygrid.storage.scratch import materialize

# Longer trips are assumed to come from a meter that was left running.
MAX_TRIP_HOURS = 6

_MICROSECONDS_PER_DAY = 24 * MICROSECONDS_PER_HOUR


def peak_fleet(trips: DataFrame, max_hours: int = MAX_TRIP_HOURS) -> DataFrame:
    """Compute ``n_trips``, ``peak`` concurrency, ``peak_at`` and ``busy_minutes`` per vendor and service date.

    Trips are deduplicated on ID, vendor, pickup and dropoff time, and need a positive duration of at most
    ``max_hours``. Each covers the half-open interval ``[pickup, dropoff)``, split at midnight into one segment
    per date. ``peak_at`` is the earliest time the peak is reached. Null vendor IDs form a single group.

    Deltas at the same timestamp are summed before sorting. For a very large vendor, a single day is
    partitioned by time range across multiple tasks.
    """
    start = F.col("start")
    end = F.col("end")
    day = F.col("day")
    instant = F.col("instant")
    time_cols = {
        "start": microseconds(F.col("pickup_at")),
        "end": microseconds(F.col("dropoff_at")),
    }
    boundary_events = (
        F.greatest(start - day * _MICROSECONDS_PER_DAY, F.lit(0)),
        F.lit(1),
        F.least(end - day * _MICROSECONDS_PER_DAY, F.lit(_MICROSECONDS_PER_DAY)),
        F.lit(-1),
    )
    deltas = (
        trips.withColumns(time_cols)
        .filter((end - start).between(1, max_hours * MICROSECONDS_PER_HOUR))
        .select("trip_id", "vendor_id", start, end)
        .distinct()
        .withColumn(
            "day",
            F.explode(
                F.sequence(
                    floor_div(start, _MICROSECONDS_PER_DAY),
                    floor_div(end - 1, _MICROSECONDS_PER_DAY),
                )
            ),
        )
        .select(
            "vendor_id",
            day,
            F.stack(F.lit(2), *boundary_events).alias("instant", "change"),
        )
        .groupBy("vendor_id", day, instant)
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("n_begun"),
        )
        .withColumn("shift", F.format_string("%d/%d", "vendor_id", day))
    )
    running_totals = with_running_weight(
        materialize(deltas, "fleet-changes"), "shift", "instant", F.col("change")
    )
    peak = F.max(
        F.struct(
            (F.col("weight_before") + F.col("change")).alias("level"),
            (-instant).alias("earliness"),
        )
    )
    busy_micros = -F.sum(F.col("change").cast("decimal(19)") * instant)
    daily_stats = running_totals.groupBy("vendor_id", day).agg(
        F.sum("n_begun").alias("n_trips"),
        peak.alias("highest"),
        busy_micros.cast("double").alias("busy"),
    )
    return daily_stats.select(
        "vendor_id",
        from_microseconds(day * _MICROSECONDS_PER_DAY)
        .cast("date")
        .alias("service_date"),
        "n_trips",
        F.col("highest.level").alias("peak"),
        from_microseconds(
            day * _MICROSECONDS_PER_DAY - F.col("highest.earliness")
        ).alias("peak_at"),
        (F.col("busy") / 60e6).alias("busy_minutes"),
    )
