"""The busiest routes per 24-hour sliding window, updated incrementally from a stream of trip reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallygrid.functions.geo import ZONE_COUNT, zone_x, zone_y
from tallygrid.functions.numeric import floor_div, truncating_div
from tallygrid.functions.times import epoch_hour, hour_start
from tallygrid.operators.relational import newest_by_key, union_all
from tallygrid.operators.trips.zones import with_route
from tallygrid.storage.scratch import ScratchSpace
from tallygrid.storage.stored import StoredTable
from tallygrid.streaming.base import StreamJob

_HOURS = 24

# A window starts every hour and belongs to its start day. Each has a bit in ``windows`` and a count per route.
# ``earlier_windows`` is the previous day's bitmask. It is null in stored parts that have a separate row for that day.
_TRIP_ROUTE_DAY_KEY = ["trip_id", "route", "day"]
_WINDOW_MASK_COLUMNS = ["windows", "earlier_windows"]
_COUNT_COLUMNS = [f"n{hour}" for hour in range(_HOURS)]


class TopRoutes(StreamJob):
    """Ranks the ``top`` routes by distinct trips in 24-hour windows that slide hourly. Late data is never dropped.

    The job stores each route's counts and the windows in which each trip has been counted for a route. A batch
    looks up only its own trips and routes. Counts never decrease, so a window's new top routes come from its
    previous top routes and those the batch incremented. ``top`` must not increase between runs on one directory.
    """

    def __init__(self, spark: SparkSession, base_dir: str, top: int = 10) -> None:
        super().__init__(spark, base_dir)
        self._top = top
        masks_schema = (
            "trip_id bigint, route bigint, day bigint, windows int, earlier_windows int"
        )
        self._sightings = StoredTable(
            spark,
            f"{base_dir}/trips",
            masks_schema,
            _merge_window_masks,
            key="trip_id",
            key_may_be_hot=True,
        )
        counts_schema = ", ".join(
            f"{name} bigint" for name in ("route_day", "route", "day", *_COUNT_COLUMNS)
        )
        self._counts = StoredTable(
            spark,
            f"{base_dir}/counts",
            counts_schema,
            _merge_route_counts,
            key="route_day",
        )
        rankings_schema = (
            "hour bigint, leaders array<struct<rank:int,route:bigint,n_trips:bigint>>"
        )
        self._rankings = StoredTable(
            spark,
            f"{base_dir}/rankings",
            rankings_schema,
            partial(newest_by_key, key="hour"),
        )

    def sinks(self, trips_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"rankings": _sightings(trips_df).writeStream.foreachBatch(self._merge)}

    def result(self) -> DataFrame:
        origin = truncating_div(F.col("route"), ZONE_COUNT)
        destination = F.col("route") % ZONE_COUNT
        return (
            self._rankings.read()
            .select("hour", F.inline("leaders"))
            .select(
                hour_start(F.col("hour")).alias("window_start"),
                "rank",
                zone_x(origin).alias("from_x"),
                zone_y(origin).alias("from_y"),
                zone_x(destination).alias("to_x"),
                zone_y(destination).alias("to_y"),
                "n_trips",
            )
        )

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        delivery_id = f"batch-{batch_id}"
        with ScratchSpace(self.spark, "sightings") as scratch:
            incoming_df = scratch.save(_merge_window_masks([batch_df]))
            uncounted_df = _find_uncounted_windows(
                incoming_df, self._sightings.lookup(incoming_df, scratch)
            )
            window_bits = (
                F.getbit("windows", F.lit(hour)).alias(name)
                for hour, name in enumerate(_COUNT_COLUMNS)
            )
            route_day = F.xxhash64("route", "day").alias("route_day")
            deltas_df = _merge_route_counts(
                [uncounted_df.select(route_day, "route", "day", *window_bits)]
            )
            deltas_df, metrics = scratch.save_and_measure(
                deltas_df, days=F.collect_set("day")
            )
            counts_df = _merge_route_counts(
                [deltas_df, self._counts.lookup(deltas_df, scratch)]
            )
            # Commit each table before those it depends on, so a replay can recompute any missing update.
            self._rankings.add(self._reranked(counts_df, metrics["days"]), delivery_id)
            self._counts.add(deltas_df, delivery_id)
            self._sightings.add(incoming_df, delivery_id)

    def _reranked(self, counts_df: DataFrame, affected_days: list[int]) -> DataFrame:
        """Recompute ``leaders`` for each window on ``affected_days``, the days whose trip counts increased."""
        updated_df = counts_df.select(
            "route",
            "day",
            F.posexplode(F.array(*_COUNT_COLUMNS)).alias("offset", "n_trips"),
        )
        updated_df = updated_df.filter("n_trips > 0").selectExpr(
            f"day * {_HOURS} + offset AS hour", "route", "n_trips"
        )
        is_affected = floor_div(F.col("hour"), _HOURS).isin(affected_days)
        existing_df = self._rankings.read(narrow=lambda part: part.filter(is_affected))
        candidates_df = union_all(
            self._leaders(updated_df), existing_df.select("hour", F.inline("leaders"))
        )
        top_routes_df = self._leaders(
            candidates_df.groupBy("hour", "route").agg(
                F.max("n_trips").alias("n_trips")
            )
        )
        return top_routes_df.groupBy("hour").agg(
            F.collect_list(F.struct("rank", "route", "n_trips")).alias("leaders")
        )

    def _leaders(self, counts_df: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("hour").orderBy(F.desc("n_trips"), "route")
        )
        return counts_df.withColumn("rank", rank).filter(F.col("rank") <= self._top)


def _sightings(trips_df: DataFrame) -> DataFrame:
    """Map each valid trip report to its route, ``day``, and ``windows`` and ``earlier_windows`` bitmasks."""
    hour = epoch_hour(F.col("pickup_at"))
    masks_df = with_route(trips_df.dropna(subset=["trip_id", "pickup_at"])).select(
        "trip_id",
        (F.col("from_zone") * ZONE_COUNT + F.col("to_zone")).alias("route"),
        floor_div(hour, _HOURS).alias("day"),
        (
            F.call_function(
                "shiftleft", F.lit(2), F.pmod(hour, F.lit(_HOURS)).cast("int")
            )
            - 1
        ).alias("windows"),
    )
    return masks_df.withColumn("earlier_windows", 2**_HOURS - 1 - F.col("windows"))


def _find_uncounted_windows(
    incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the ``windows`` bits set in ``incoming_df`` but not in ``existing_df``, per trip, route and day."""
    combined_df = union_all(
        incoming_df.withColumn("is_known", F.lit(False)),
        existing_df.withColumn("is_known", F.lit(True)),
    )
    unpivot_expr = "stack(2, day, windows, day - 1, earlier_windows) AS (day, windows)"
    grouped = combined_df.selectExpr(
        "trip_id", "route", "is_known", unpivot_expr
    ).groupBy(*_TRIP_ROUTE_DAY_KEY)
    uncounted_mask = F.expr("bit_or(windows) & ~bit_or(if(is_known, windows, 0))")
    return grouped.agg(uncounted_mask.alias("windows")).filter("windows <> 0")


def _merge_window_masks(parts: Sequence[DataFrame]) -> DataFrame:
    return (
        union_all(*parts)
        .groupBy(*_TRIP_ROUTE_DAY_KEY)
        .agg(*(F.bit_or(name).alias(name) for name in _WINDOW_MASK_COLUMNS))
    )


def _merge_route_counts(parts: Sequence[DataFrame]) -> DataFrame:
    return (
        union_all(*parts)
        .groupBy("route_day", "route", "day")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
