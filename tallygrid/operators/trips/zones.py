"""Trip origin and destination aggregates over the zone grid defined in ``functions.geo``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.geo import (
    DROPOFF,
    PICKUP,
    ZONE_COUNT,
    ZONES_PER_MERIDIAN,
    zone_x,
    zone_y,
)
from tallygrid.operators.graph.components import connected_components
from tallygrid.operators.ordering import number_rows
from tallygrid.operators.skew import lookup
from tallygrid.storage.scratch import materialize

# Offsets from a zone id to itself and to the four adjacent zones with higher ids.
_FORWARD_NEIGHBOUR_OFFSETS = [
    0,
    1,
    ZONES_PER_MERIDIAN - 1,
    ZONES_PER_MERIDIAN,
    ZONES_PER_MERIDIAN + 1,
]


def with_route(trips: DataFrame) -> DataFrame:
    """Filter to trips with usable pickup and dropoff coordinates, and add ``from_zone`` and ``to_zone``."""
    valid = trips.filter(PICKUP.is_usable() & DROPOFF.is_usable())
    return valid.withColumns({"from_zone": PICKUP.zone(), "to_zone": DROPOFF.zone()})


def route_counts(trips: DataFrame) -> DataFrame:
    """Count trips per ``from_zone`` and ``to_zone`` as ``n_trips``."""
    return (
        with_route(trips)
        .groupBy("from_zone", "to_zone")
        .agg(F.count("*").alias("n_trips"))
    )


def number_zones(routes: DataFrame) -> DataFrame:
    """Return ``zone, number, x, y`` for each origin or destination zone, numbered from 0 by x, then y."""
    zones = routes.select(
        F.explode(F.array("from_zone", "to_zone")).alias("zone")
    ).distinct()
    zone = F.col("zone")
    return number_rows(zones, "zone", "number").withColumns(
        {"x": zone_x(zone), "y": zone_y(zone)}
    )


def flow_matrix(routes: DataFrame, zones: DataFrame) -> DataFrame:
    """Build an origin-destination matrix of trip counts, with zone numbers as row ``i`` and column ``j``."""
    zones = zones.select("zone", "number", "x", "y")
    flows = lookup(
        routes, zones.toDF("from_zone", "i", "from_x", "from_y"), "from_zone"
    )
    flows = lookup(flows, zones.toDF("to_zone", "j", "to_x", "to_y"), "to_zone")
    return flows.select("i", "j", "from_x", "from_y", "to_x", "to_y", "n_trips")


def pickup_regions(trips: DataFrame, min_pickups: int = 5) -> DataFrame:
    """Assign each zone with at least ``min_pickups`` pickups to a region connected by sides or corners.

    A region is identified by its minimum zone, ordered by x and then y.
    """
    by_zone = trips.filter(PICKUP.is_usable()).groupBy(PICKUP.zone().alias("id"))
    busy_zones = by_zone.agg(F.count("*").alias("n_pickups")).filter(
        F.col("n_pickups") >= min_pickups
    )
    busy_zones = materialize(busy_zones, "busy-zones")
    offsets = busy_zones.select(
        F.col("id").alias("src"),
        F.explode(F.lit(_FORWARD_NEIGHBOUR_OFFSETS)).alias("step"),
    )
    edges = offsets.select("src", (F.col("src") + F.col("step")).alias("dst")).join(
        busy_zones.select(F.col("id").alias("dst")), "dst", "left_semi"
    )
    zones = materialize(
        busy_zones.join(connected_components(edges), "id"), "zone-regions"
    )
    regions = zones.groupBy("component").agg(
        F.count("*").alias("region_zones"), F.sum("n_pickups").alias("region_pickups")
    )
    zone, region = F.col("id"), F.col("component")
    return lookup(zones, regions, "component").select(
        zone_x(zone).alias("x"),
        zone_y(zone).alias("y"),
        "n_pickups",
        zone_x(region).alias("region_x"),
        zone_y(region).alias("region_y"),
        "region_zones",
        "region_pickups",
    )


def estimate_distinct_routes(trips: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the distinct route count for each pickup date and its trailing seven-day window.

    Trips are scanned once to build a daily HyperLogLog sketch with ``2 ** precision`` registers. Weekly
    estimates come from the union of the daily sketches.
    """
    route_id = F.col("from_zone") * ZONE_COUNT + F.col("to_zone")
    daily_sketches = (
        with_route(trips)
        .groupBy(F.col("pickup_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("n_trips"),
            F.hll_sketch_agg(route_id, precision).alias("sketch"),
        )
    )
    is_same_day = F.col("days_later") == 0
    day_routes = F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch")))
    week_routes = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(6)))
        )
        .groupBy(F.date_add("day", "days_later").alias("pickup_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("n_trips"))).alias("n_trips"),
            day_routes.alias("day_routes"),
            F.greatest(week_routes, day_routes).alias("week_routes"),
        )
        .dropna(subset=["pickup_date", "n_trips"])
    )
