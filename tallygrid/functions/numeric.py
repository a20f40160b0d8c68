"""Validation and rounding helpers for doubles. Results are the same with ANSI mode on or off."""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_AMOUNT = 1e9

_INT_LIMIT = 2**31


def is_finite(value: Column) -> Column:
    """Return true unless the value is NaN or infinite. Null input returns null.

    Spark orders NaN above every number, so a range check is enough and is pushed down to the Parquet scan.
    """
    return value.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity preserves finite values and maps infinities to NaN. Unlike a range check, it references
    # ``value`` only once, which matters for expensive parsing inside an array function.
    return F.nanvl(value % math.inf, F.lit(None))


def is_false_or_null(condition: Column) -> Column:
    """Return true if the condition is false or null."""
    return ~condition.eqNullSafe(True)


def normalize_negative_zero(value: Column) -> Column:
    """Replace -0.0 with 0.0."""
    return value + 0.0


def truncating_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. Exact over the full 64-bit range."""
    return F.call_function("div", value, F.lit(divisor))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward -infinity. The divisor must be positive."""
    return truncating_div(value - F.pmod(value, F.lit(divisor)), divisor)


def round_half_ceiling(value: Column) -> Column:
    """Round to the nearest int, with ties toward +infinity: 2.5 rounds to 3 and -0.5 to 0.

    Returns null for NaN and values outside the int range.
    """
    in_int_range = (value >= -_INT_LIMIT - 0.5) & (value < _INT_LIMIT - 0.5)
    return F.when(in_int_range, _round_to_nearest(value).cast("int"))


def cents(amount: Column) -> Column:
    """Convert a monetary amount to integer cents, rounding half away from zero.

    Returns 0 if the amount is null, non-finite or above ``MAX_AMOUNT`` in absolute value. Sums of cents are
    exact, so they do not depend on row order.
    """
    magnitude = F.abs(amount)
    sign = F.when(amount < 0, -1).otherwise(1)
    return F.when(
        magnitude <= MAX_AMOUNT, sign * _round_to_nearest(magnitude * 100)
    ).otherwise(0)


def sample_stddev(col_name: str) -> Column:
    """Compute a group's sample standard deviation. Unlike ``stddev_samp``, equal values always yield exactly 0."""
    return F.when(
        (F.count(col_name) > 1) & (F.min(col_name) == F.max(col_name)), 0.0
    ).otherwise(F.stddev_samp(col_name))


def hash_uniform(seed: int, *cols: Column | str) -> Column:
    """Hash columns to a uniform value in the open interval (0, 1). Deterministic across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 12) + 0.5) / 2.0**52


def _round_to_nearest(value: Column) -> Column:
    # floor(value + 0.5) would be wrong for the largest double below 0.5.
    floored = F.floor(value)
    return floored + (value - floored >= 0.5).cast("bigint")
