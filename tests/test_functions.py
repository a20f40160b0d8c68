"""Test column expressions against expected values computed by hand or in Python."""

import decimal
from datetime import datetime
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallygrid.functions import formatting, geo, numeric, parsing
from tests.helpers import create_df


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def check(request, spark, configure):
    """Return a helper that checks a column function against (input, expected) pairs, with ANSI mode on and off."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_cases(function, data_type, cases):
        df = create_df(
            spark, f"n int, x {data_type}", enumerate(value for value, _ in cases)
        )
        # Repartition so the optimizer cannot constant-fold the rows and the test exercises generated code.
        results = dict(df.repartition(2).select("n", function(F.col("x"))).collect())
        assert [(value, results[n]) for n, (value, _) in enumerate(cases)] == cases

    return assert_cases


def generate_test_doubles():
    rng = np.random.default_rng(1)
    random_values = rng.uniform(-10, 10, 3000) * 10.0 ** rng.integers(-30, 30, 3000)
    short_decimals = [
        float(f"{digits}e{exponent}")
        for digits in (1, 2, 282879384806159)
        for exponent in range(-30, 19)
    ]
    ties = np.arange(-2005, 2005, 10) / 10000
    return [
        *random_values.tolist(),
        *short_decimals,
        *ties.tolist(),
        *(2.0**n for n in range(-70, 70)),
        2e23,
        1e23,
    ]


def test_ties_round_toward_positive_infinity(check):
    cases = [
        (0.5, 1),
        (2.5, 3),
        (-0.5, 0),
        (-1.5, -1),
        (0.49999999999999994, 0),
        (-0.51, -1),
    ]
    invalid = [(value, None) for value in (nan, inf, -inf, 2.0**31, None)]
    check(numeric.round_half_ceiling, "double", cases + invalid)


def test_cents_rounds_half_away_from_zero_and_zeroes_invalid_values(check):
    cases = [(0.125, 13), (-0.125, -13), (19.99, 1999), (1e9, 10**11)]
    invalid = [(value, 0) for value in (1.1e9, -1e300, nan, inf, None)]
    check(numeric.cents, "double", cases + invalid)


def test_finite_or_null_preserves_only_finite_values(check):
    finite = [(value, value) for value in (0.0, -1.5, 5e-324, 1.7976931348623157e308)]
    check(
        numeric.finite_or_null,
        "double",
        finite + [(v, None) for v in (nan, inf, -inf, None)],
    )


def test_parse_integer_accepts_only_ascii_int64(check):
    valid = [("007", 7), (" +7 ", 7), (str(-(2**63)), -(2**63)), ("0" * 40 + "1", 1)]
    invalid = [
        (text, None)
        for text in ("", " ", "+", "7.0", "1e2", "7\t", "\u0667", str(2**63), None)
    ]
    check(parsing.parse_integer, "string", valid + invalid)


def test_parse_number_accepts_only_finite_decimals(check):
    valid = [
        (".50", 0.5),
        ("-.5", -0.5),
        ("5.", 5.0),
        (" 1E+2 ", 100.0),
        ("1e-999", 0.0),
    ]
    invalid = [
        (text, None)
        for text in ("", ".", "1e", "1d", "0x1p3", "NaN", "Infinity", "1e999", "1\n")
    ]
    check(parsing.parse_number, "string", valid + invalid)


def test_parse_time_accepts_only_valid_full_timestamps(check):
    valid = [("2024-03-10 02:30:00", datetime(2024, 3, 10, 2, 30))]
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01",
        "2024-01-01T00:00:00",
    ]
    check(parsing.parse_time, "string", valid + [(text, None) for text in invalid])


def test_shortest_decimal_matches_python_repr_digits(check):
    def format_shortest(value):
        if 0.001 <= abs(value) < 1e7:
            return repr(value)
        return (
            np.format_float_scientific(value, trim="0", exp_digits=1)
            .upper()
            .replace("+", "")
        )

    cases = [(value, format_shortest(value)) for value in generate_test_doubles()]
    check(
        formatting.shortest_decimal, "double", [*cases, (0.0, "0.0"), (inf, "Infinity")]
    )


def test_three_decimals_rounds_shortest_repr_half_up(check):
    with decimal.localcontext(rounding=decimal.ROUND_HALF_UP):
        cases = [
            (v, f"{decimal.Decimal(repr(v)):.3f}")
            for v in [*generate_test_doubles(), 0.0, 1e300]
        ]
    check(
        formatting.three_decimals,
        "double",
        [*cases, (-0.0002, "-0.000"), (0.0625, "0.063")],
    )


def test_zone_ids_sort_by_x_then_y_and_round_trip(spark):
    positions = [
        (-180.0, -90.0),
        (-180.0, 90.0),
        (-0.001, -0.001),
        (0.001, -90.0),
        (180.0, 90.0),
    ]
    zone = geo.Position("lon", "lat").zone()
    sorted_df = create_df(spark, "lon double, lat double", positions).orderBy(zone)
    assert sorted_df.select(geo.zone_x(zone), geo.zone_y(zone)).collect() == [
        *((-18000, -9000), (-18000, 9000), (-1, -1), (0, -9000), (18000, 9000))
    ]
