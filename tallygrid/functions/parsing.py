"""Strict conversion of text fields to typed values.

Spark's casts are lenient: they accept ``Infinity``, ``1d`` or a date without a time. These parsers
validate the format first and return null for invalid input, regardless of ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallygrid.functions.numeric import finite_or_null

# Accepted field formats. Possessive quantifiers keep matching linear on very long fields.
INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
NUMBER_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
TIME_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def split_fields(line: Column, limit: int = -1) -> Column:
    """Split a line on commas into at most ``limit`` fields. Quotes are treated as literal characters."""
    return F.split(line, ",", limit)


def strip_trailing_commas(line: Column) -> Column:
    """Remove trailing empty fields from a line."""
    return F.when(line.endswith(","), F.rtrim(line, F.lit(","))).otherwise(line)


def is_blank(text: Column) -> Column:
    """Return true if the text is empty or contains only spaces."""
    return F.trim(text) == ""


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed ASCII integer that fits ``data_type``. Surrounding spaces are allowed."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_number(text: Column) -> Column:
    """Parse a finite number such as ``7``, ``-.5`` or ``1E+2`` as a double. Surrounding spaces are allowed."""
    return finite_or_null(F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double")))


def parse_number_or_nan(text: Column) -> Column:
    """Parse like ``parse_number``, but also accept the case-sensitive literal ``NaN``."""
    return F.coalesce(parse_number(text), F.when(F.trim(text) == "NaN", float("nan")))


def parse_time(text: Column) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))
