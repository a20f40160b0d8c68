"""Pre-run data quality checks for the text inputs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallygrid.jobs.audits import collect_malformed_lines
from tallygrid.plans.catalog import table
from tallygrid.sources.adjacency import parse_adjacency
from tallygrid.sources.delimited import (
    DEPARTMENT_FIELDS,
    EMPLOYEE_FIELDS,
    ENTRY_FIELDS,
    VALUE_FIELDS,
    parse_delimited,
)

_PARSERS = {
    "value_lines": partial(parse_delimited, fields=VALUE_FIELDS),
    "employee_lines": partial(parse_delimited, fields=EMPLOYEE_FIELDS),
    "department_lines": partial(parse_delimited, fields=DEPARTMENT_FIELDS),
    "matrix_lines": partial(parse_delimited, fields=ENTRY_FIELDS),
    "adjacency_lines": parse_adjacency,
}


def malformed_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report lines in the headerless inputs that would fail a job in strict mode, with the field and reason."""
    parsed_by_source = {
        name: parse(table(spark, folder, name)) for name, parse in _PARSERS.items()
    }
    return collect_malformed_lines(parsed_by_source).drop("split_start")
