"""Geographic coordinates in degrees and their mapping to grid zones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallygrid.functions.numeric import truncating_div

ZONES_PER_DEGREE = 100

# Pad the grid by one zone so that all eight neighbours of any valid zone have an ID.
_X_OFFSET = 180 * ZONES_PER_DEGREE + 1
_Y_OFFSET = 90 * ZONES_PER_DEGREE + 1
ZONES_PER_MERIDIAN = 2 * _Y_OFFSET + 1
ZONE_COUNT = (2 * _X_OFFSET + 1) * ZONES_PER_MERIDIAN


@dataclass(frozen=True)
class Position:
    """A pair of longitude and latitude column names."""

    longitude: str
    latitude: str

    def is_usable(self) -> Column:
        """Return true if both coordinates are in range and nonzero. Taxi meters report unknown coordinates as 0."""
        longitude = F.col(self.longitude)
        latitude = F.col(self.latitude)
        in_range = longitude.between(-180, 180) & latitude.between(-90, 90)
        return in_range & (longitude != 0) & (latitude != 0)

    def zone(self) -> Column:
        """Return the zone ID of a valid position. IDs are below ``ZONE_COUNT`` and ordered by x, then y."""
        x = F.floor(F.col(self.longitude) * ZONES_PER_DEGREE)
        y = F.floor(F.col(self.latitude) * ZONES_PER_DEGREE)
        return (x + _X_OFFSET) * ZONES_PER_MERIDIAN + y + _Y_OFFSET


PICKUP = Position("pickup_longitude", "pickup_latitude")
DROPOFF = Position("dropoff_longitude", "dropoff_latitude")
COORDINATES = (PICKUP.longitude, PICKUP.latitude, DROPOFF.longitude, DROPOFF.latitude)


def zone_x(zone_id: Column) -> Column:
    """Return a zone's longitude in hundredths of a degree, rounded down."""
    return (truncating_div(zone_id, ZONES_PER_MERIDIAN) - _X_OFFSET).cast("int")


def zone_y(zone_id: Column) -> Column:
    """Return a zone's latitude in hundredths of a degree, rounded down."""
    return (zone_id % ZONES_PER_MERIDIAN - _Y_OFFSET).cast("int")
