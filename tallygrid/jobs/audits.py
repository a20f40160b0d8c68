"""Data quality reports for checking text job inputs before a run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.operators.relational import union_all
from tallygrid.operators.trips.charges import in_bucket_range
from tallygrid.sources.quarantine import rejected
from tallygrid.sources.trip_files import (
    HEADER_PREFIX,
    TRIP_FIELDS,
    is_data_line,
    split_trip_fields,
    with_charge_fields,
)


def collect_malformed_lines(parsed_inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return all lines that would fail in strict mode, with the input name in ``source``."""
    return union_all(
        *(
            rejected(df).select(F.lit(name).alias("source"), "*")
            for name, df in parsed_inputs.items()
        )
    )


def audit_trip_files(lines: DataFrame) -> DataFrame:
    """Count the lines in each file that the distance job skips, rejects, filters out or uses.

    ``n_odd_width`` counts used lines with an unexpected field count, where the last field may not be the total.
    """
    line, status = F.col("line"), F.col("fate")
    status_expr = (
        F.when(line.startswith(HEADER_PREFIX), "headers")
        .when(~is_data_line(line), "skipped")
        .when(F.col("distance").isNull() | F.col("amount").isNull(), "malformed")
        .when(~in_bucket_range(F.col("distance")), "out_of_range")
        .when(F.size(split_trip_fields(line)) != len(TRIP_FIELDS), "odd_width")
        .otherwise("used")
    )
    excluded_statuses = ("headers", "skipped", "malformed", "out_of_range")
    return (
        with_charge_fields(lines)
        .withColumn("fate", status_expr)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            *(
                F.count_if(status == name).alias(f"n_{name}")
                for name in excluded_statuses
            ),
            F.count_if(status.isin("used", "odd_width")).alias("n_used"),
            F.count_if(status == "odd_width").alias("n_odd_width"),
        )
    )
