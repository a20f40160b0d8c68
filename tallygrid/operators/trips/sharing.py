"""Find trips that could have shared a cab, using a nearest-in-time join with a tolerance on four coordinates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.geo import COORDINATES
from tallygrid.functions.numeric import is_false_or_null, floor_div
from tallygrid.functions.times import microseconds
from tallygrid.operators.relational import union_all
from tallygrid.operators.skew import lookup
from tallygrid.operators.trips.ride_search import (
    Closeness,
    search_other_slice,
    search_own_slices,
)
from tallygrid.operators.trips.versions import get_latest_journeys
from tallygrid.storage.scratch import ScratchSpace, materialize

# Each search holds at most this many candidate rows, and roughly as many probe rows.
TRIPS_PER_SLICE = 10_000

# Grid cell side length, as a multiple of the coordinate tolerance. A trip is replicated to three cells on average.
CELL_SIDE = 6.25

_TRIP = ("cell", "at", "trip_id", *COORDINATES)
_FOUND = ("trip_id", "partner_id", "gap")
_ROUNDING = 1e-9


def shared_rides(trips: DataFrame, closeness: Closeness = Closeness()) -> DataFrame:
    """Return the nearest match in time (``partner_id``, ``gap_seconds``) for each ``trip_id`` with usable positions.

    Ties go to the smaller ID; both columns are null if unmatched. Trips are deduplicated by ``get_latest_journeys``.

    Trips are replicated to nearby grid cells, sorted by cell and time, and split into equal-sized slices
    regardless of cell skew. Each trip first searches its own slice, outward from its pickup time. It probes
    other slices only if a better match could lie beyond the slice boundaries, and those probes read
    only rows near a boundary. The full set of trip pairs is never materialized.
    """
    with ScratchSpace(trips.sparkSession, "shared-rides") as scratch:
        journeys = get_latest_journeys(trips.filter(F.col("trip_id").isNotNull()))
        replicas = _replicate_to_cells(
            scratch.save(journeys), closeness.degrees
        ).orderBy("cell", "at", "trip_id")
        new_columns_ddl = ", ".join(
            f"{name} bigint"
            for name in ("slice", "partner_id", "gap", "first_at", "last_at")
        )
        search = partial(search_own_slices, limit=TRIPS_PER_SLICE, closeness=closeness)
        replicas = replicas.mapInArrow(
            search, f"{replicas.schema.toDDL()}, {new_columns_ddl}"
        )

        # Rows in different slices can match only if each is within the time tolerance of its slice boundary.
        max_gap = F.lit(closeness.microseconds)
        replicas = replicas.withColumn(
            "is_border", _is_near_slice_boundary(max_gap)
        ).filter("is_home OR is_border")
        replicas = scratch.save_divided(replicas, "is_home", "is_border")
        interior_rows = replicas.filter("NOT is_border")
        boundary_rows = replicas.filter("is_border")

        home_rows = boundary_rows.filter("is_home").withColumn(
            "reach", F.coalesce(F.abs("gap"), max_gap)
        )
        probes = home_rows.filter(_is_near_slice_boundary(F.col("reach")))
        slice_bounds = scratch.save(_compute_slice_bounds(boundary_rows, closeness))
        probe_slices = partial(
            _probe_slices, listings=boundary_rows, closeness=closeness, scratch=scratch
        )

        # Among trips with the same pickup time, the first slice has the smallest IDs, so a match there is final.
        first_slices = slice_bounds.groupBy("cell", F.col("latest").alias("at")).agg(
            F.min("other_slice").alias("slice")
        )
        zero_gap_matches = scratch.save(
            probe_slices(
                probes.drop("slice").join(first_slices, ["cell", "at"])
            ).filter("gap = 0")
        )
        probes = probes.join(zero_gap_matches, "trip_id", "left_anti")
        cross_slice_matches = probe_slices(
            _find_candidate_slices(probes, slice_bounds, closeness)
        )

        sort_key = F.when(
            F.col("gap").isNotNull(), F.struct(F.abs("gap"), "partner_id", "gap")
        )
        matches = union_all(
            home_rows.select(*_FOUND), zero_gap_matches, cross_slice_matches
        )
        best_matches = matches.groupBy("trip_id").agg(F.min(sort_key).alias("best"))
        partners = union_all(
            interior_rows.select(*_FOUND),
            best_matches.select("trip_id", "best.partner_id", "best.gap"),
        )
        gap_seconds = (F.col("gap") / 1e6).alias("gap_seconds")
        return materialize(
            partners.select("trip_id", "partner_id", gap_seconds), "partners"
        )


def _replicate_to_cells(journeys: DataFrame, degrees: float) -> DataFrame:
    """Replicate each trip to every ``cell`` that could contain a match. ``is_home`` marks the trip's own cell."""
    replicas = journeys.withColumn("at", microseconds(F.col("pickup_at")))
    is_home = F.lit(True)
    for name in COORDINATES:
        margin = degrees + _ROUNDING
        min_cell, home_cell, max_cell = (
            F.floor((F.col(name) + offset) / (CELL_SIDE * degrees))
            for offset in (-margin, 0, margin)
        )
        replicas = replicas.withColumn(
            f"{name}_cell", F.explode(F.sequence(min_cell, max_cell))
        )
        is_home &= F.col(f"{name}_cell") == home_cell
    cell = F.xxhash64(*(f"{name}_cell" for name in COORDINATES))
    column_exprs = {
        "cell": cell,
        "trip_id": F.col("trip_id").cast("bigint"),
        "is_home": is_home,
    }
    return replicas.withColumns(column_exprs).select(*_TRIP, "is_home")


def _is_near_slice_boundary(search_radius: Column) -> Column:
    """Return whether a row is within ``search_radius`` of a slice boundary that may split its cell. Never null."""
    pickup_time = F.col("at")
    return F.coalesce(
        (pickup_time - search_radius <= F.col("first_at"))
        | (pickup_time + search_radius >= F.col("last_at")),
        F.lit(False),
    )


def _time_bucket(time: Column, closeness: Closeness) -> Column:
    return floor_div(time, closeness.microseconds)


def _compute_slice_bounds(listings: DataFrame, closeness: Closeness) -> DataFrame:
    """Compute min/max statistics per slice and ``spot``, a join key hashed from the cell and time bucket."""
    join_key = F.xxhash64("cell", _time_bucket(F.col("at"), closeness)).alias("spot")
    return listings.groupBy(F.col("slice").alias("other_slice"), "cell", join_key).agg(
        F.min("at").alias("earliest"),
        F.max("at").alias("latest"),
        F.min("trip_id").alias("smallest_id"),
        *(
            F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(
                f"{name}s"
            )
            for name in COORDINATES
        ),
    )


def _find_candidate_slices(
    probes: DataFrame, slice_bounds: DataFrame, closeness: Closeness
) -> DataFrame:
    """Pair each probe row with every other ``slice`` whose bounds could contain a better match."""
    pickup_time = F.col("at")
    search_radius = F.col("reach")
    time_buckets = F.sequence(
        _time_bucket(pickup_time - search_radius, closeness),
        _time_bucket(pickup_time + search_radius, closeness),
    )
    keyed_probes = probes.withColumn("period", F.explode(time_buckets)).withColumn(
        "spot", F.xxhash64("cell", "period")
    )
    min_gap = F.greatest(
        F.lit(0), F.col("earliest") - pickup_time, pickup_time - F.col("latest")
    )
    can_improve = (min_gap < search_radius) | (
        (min_gap == search_radius)
        & is_false_or_null(F.col("smallest_id") >= F.col("partner_id"))
    )
    for name in COORDINATES:
        bounds = F.col(f"{name}s")
        can_improve &= (
            F.greatest(bounds["low"] - F.col(name), F.col(name) - bounds["high"])
            <= closeness.degrees
        )
    candidate_slices = lookup(keyed_probes, slice_bounds.drop("cell"), "spot").filter(
        can_improve & (F.col("other_slice") != F.col("slice"))
    )
    return candidate_slices.select(
        *_TRIP, F.col("other_slice").alias("slice")
    ).distinct()


def _probe_slices(
    visitors: DataFrame,
    listings: DataFrame,
    closeness: Closeness,
    scratch: ScratchSpace,
) -> DataFrame:
    """Match each probe row against its target ``slice``, salting probes into blocks and replicating the slice per block."""
    visitors = scratch.save(visitors.select("slice", *_TRIP))
    block_counts = visitors.groupBy("slice").agg(
        F.ceil(F.count("*") / TRIPS_PER_SLICE).alias("n_blocks")
    )
    block_counts = scratch.save(block_counts)
    n_blocks = F.col("n_blocks")
    visitors = lookup(visitors, block_counts, "slice").withColumn(
        "block", F.pmod(F.xxhash64("trip_id"), n_blocks)
    )
    candidates = listings.select("slice", *_TRIP).join(
        block_counts.toDF("slice", "n_blocks"), "slice"
    )
    candidates = candidates.withColumn(
        "block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    return (
        visitors.groupBy("slice", "block")
        .cogroup(candidates.groupBy("slice", "block"))
        .applyInArrow(
            lambda probe_table, candidate_table: search_other_slice(
                probe_table, candidate_table, closeness
            ),
            "trip_id bigint, partner_id bigint, gap bigint",
        )
    )
