"""Number formatting for text outputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bundled with Spark; formats doubles exactly as Java 19+ does.
_NUMBER_PRINTER = "com.fasterxml.jackson.core.io.NumberOutput"


def shortest_decimal(value: Column) -> Column:
    """Format a double as its shortest round-trip representation: ``23.0``, ``2.5E7``, ``4.0E-4``.

    Older JVMs sometimes emit extra digits in scientific notation (2E23 becomes
    1.9999999999999998E23), so the string cast is only used for plain decimal notation.
    """
    text = value.cast("string")
    shortest_text = F.reflect(
        F.lit(_NUMBER_PRINTER), F.lit("toString"), value, F.lit(True)
    )
    return F.when(text.contains("E"), shortest_text).otherwise(text)


def three_decimals(value: Column) -> Column:
    """Format a double to three decimal places, rounding its shortest representation half away from zero.

    There are no thousands separators, and tiny negative values keep their sign (``-0.000``). Casting through
    DECIMAL is several times faster than ``format_string``, which is the fallback for extreme magnitudes.
    """
    magnitude = F.abs(value)
    large_decimal = shortest_decimal(value).cast("decimal(38,3)")
    return (
        F.when(magnitude == 0, "0.000")
        .when(
            magnitude.between(0.001, 1e14), value.cast("decimal(18,3)").cast("string")
        )
        .when(magnitude.between(1e14, 1e34), large_decimal.cast("string"))
        .otherwise(F.format_string("%.3f", value))
    )
