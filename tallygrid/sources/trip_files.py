"""Parsers for taxi trip files with 19 comma-separated fields. Header lines may appear anywhere."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.parsing import (
    parse_number_or_nan,
    split_fields,
    strip_trailing_commas,
)
from tallygrid.sources.delimited import Field, parse_fields
from tallygrid.sources.quarantine import build_parse_error, with_rejection

# Trip file layout: the header prefix and the fields in order.
HEADER_PREFIX = "VendorID"
TRIP_FIELDS = (
    Field("vendor_id", "bigint", optional=True),
    Field("pickup_at", "timestamp_ntz", optional=True),
    Field("dropoff_at", "timestamp_ntz", optional=True),
    Field("passenger_count", "int", optional=True),
    Field("trip_distance", "double"),
    Field("pickup_longitude", "double", optional=True),
    Field("pickup_latitude", "double", optional=True),
    Field("rate_code", "int", optional=True),
    Field("store_and_fwd_flag", "string", optional=True),
    Field("dropoff_longitude", "double", optional=True),
    Field("dropoff_latitude", "double", optional=True),
    Field("payment_type", "int", optional=True),
    Field("fare_amount", "double", optional=True),
    Field("extra", "double", optional=True),
    Field("mta_tax", "double", optional=True),
    Field("tip_amount", "double", optional=True),
    Field("tolls_amount", "double", optional=True),
    Field("improvement_surcharge", "double", optional=True),
    Field("total_amount", "double"),
)
DISTANCE_FIELD_NO = 5

# Schema of a trip record: the parsed fields, plus the id and timestamp assigned at ingestion.
TRIP_SCHEMA = ", ".join(
    [
        "trip_id bigint",
        *(f"{field.name} {field.data_type}" for field in TRIP_FIELDS),
        "received_at timestamp_ntz",
    ]
)


def is_data_line(line: Column) -> Column:
    """Return whether a line starts with an ASCII digit, which excludes headers, comments and blank lines."""
    return (line >= "0") & (line < chr(ord("9") + 1))


def filter_trip_lines(lines: DataFrame) -> DataFrame:
    """Keep only the data lines, without validating their fields."""
    return lines.filter(is_data_line(F.col("line")))


def split_trip_fields(line: Column) -> Column:
    """Split a line into fields, dropping trailing empty ones. Extra fields stay unsplit in the last element."""
    return split_fields(strip_trailing_commas(line), len(TRIP_FIELDS) + 1)


def with_charge_fields(lines: DataFrame) -> DataFrame:
    """Add ``distance`` (the fifth field) and ``amount`` (the last non-empty field).

    Each is null if missing or non-numeric. Both are extracted as substrings, which is much cheaper
    than splitting a wide line into all its fields.
    """
    stripped_line = F.col("_body")
    prefix = F.substring_index(stripped_line, ",", DISTANCE_FIELD_NO - 1)
    raw_distance = F.substring_index(
        F.substring_index(stripped_line, ",", DISTANCE_FIELD_NO), ",", -1
    )
    raw_fields = {
        "distance": F.when(prefix != stripped_line, raw_distance),
        "amount": F.substring_index(stripped_line, ",", -1),
    }
    return (
        lines.withColumn("_body", strip_trailing_commas(F.col("line")))
        .withColumns(raw_fields)
        .withColumns({name: parse_number_or_nan(F.col(name)) for name in raw_fields})
        .drop("_body")
    )


def parse_charges(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each data line into ``distance``, ``amount`` and ``rejected``, without enforcing a field count."""
    n_fields = F.size(split_fields(strip_trailing_commas(F.col("line"))))
    distance_reason = F.when(n_fields < DISTANCE_FIELD_NO, "missing").otherwise(
        "bad_number"
    )
    first_error = F.coalesce(
        F.when(
            F.col("distance").isNull(),
            build_parse_error(DISTANCE_FIELD_NO, distance_reason),
        ),
        F.when(F.col("amount").isNull(), build_parse_error(n_fields, "bad_number")),
    )
    charges = with_charge_fields(filter_trip_lines(lines))
    return with_rejection(charges, [*keep, "distance", "amount"], first_error)


def parse_trips(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each data line into ``TRIP_FIELDS`` and ``rejected``, trimming spaces around each field."""
    raw_fields = F.transform(
        split_trip_fields(F.col("line")), lambda text: F.trim(text)
    )
    return parse_fields(
        filter_trip_lines(lines), raw_fields, TRIP_FIELDS, keep, exact_width=True
    )
