"""K-anonymization of trips by generalizing their locations and times."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.geo import COORDINATES, ZONES_PER_DEGREE
from tallygrid.functions.times import epoch_hour, hour_start
from tallygrid.operators.relational import union_all
from tallygrid.operators.trips.versions import get_latest_journeys
from tallygrid.storage.scratch import ScratchSpace

_ZONE_COLUMNS = ("from_x", "from_y", "to_x", "to_y")
_CELL_KEYS = ("period", *_ZONE_COLUMNS)


class AnonymizationResult(NamedTuple):
    """The published ``groups`` and the number of suppressed trips."""

    groups: DataFrame
    n_withheld: int


def build_k_anonymous_groups(
    trips: DataFrame, min_size: int, scratch: ScratchSpace, n_levels: int = 8
) -> AnonymizationResult:
    """Aggregate ``get_latest_journeys`` into ``level, period_start, from_x, from_y, to_x, to_y, n_trips`` groups.

    At level 0, a cell is a clock hour, a pickup zone and a dropoff zone. Each level doubles the width of all
    five dimensions. Cells with at least ``min_size`` trips are published, and the rest roll up to the next level.
    Cells are nested, so only their counts are rolled up and no trip is read twice.
    """
    if min_size < 1 or n_levels < 1:
        raise ValueError(
            "there must be at least one level, and a group must have at least one trip"
        )
    zones = (
        F.floor(F.col(name) * ZONES_PER_DEGREE).cast("int") for name in COORDINATES
    )
    remaining = (
        get_latest_journeys(trips)
        .select(epoch_hour(F.col("pickup_at")), *zones, F.lit(1))
        .toDF(*_CELL_KEYS, "n_trips")
    )
    levels = []
    meets_min_size = F.col("n_trips") >= min_size
    for level in range(n_levels):
        cells = remaining.groupBy(*_CELL_KEYS).agg(F.sum("n_trips").alias("n_trips"))
        cells, metrics = scratch.save_and_measure(
            cells, n_left=F.sum(F.when(~meets_min_size, F.col("n_trips")))
        )
        start = hour_start(F.shiftleft("period", level)).alias("period_start")
        levels.append(
            cells.filter(meets_min_size).select(
                F.lit(level).alias("level"), start, *_ZONE_COLUMNS, "n_trips"
            )
        )
        if not metrics["n_left"]:
            break
        remaining = cells.filter(~meets_min_size).withColumns(
            {name: F.shiftright(name, 1) for name in _CELL_KEYS}
        )
    return AnonymizationResult(union_all(*levels), metrics["n_left"] or 0)
