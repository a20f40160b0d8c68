"""Record linkage jobs that find employee records likely to refer to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygrid.jobs.loads import LINE_KEY
from tallygrid.jobs.text_jobs import prepare_output
from tallygrid.operators.linkage import link_employees
from tallygrid.sources.delimited import EMPLOYEE_FIELDS, parse_delimited
from tallygrid.sources.lines import read_numbered_lines
from tallygrid.sources.quarantine import Quarantine
from tallygrid.storage.scratch import ScratchSpace
from tallygrid.storage.tables import save_table


def employee_record_linkage(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    quarantine: Quarantine | None = None,
) -> DataFrame:
    """Read ``ename,dno,address`` lines from a file or directory and save each with its match group to a new table.

    Malformed lines go to the ``quarantine`` (default ``<output>_rejected``). Returns the table read back from storage.
    """
    quarantine = prepare_output(spark, output, quarantine)
    return link_employee_lines(read_numbered_lines(spark, source), output, quarantine)


def link_employee_lines(
    lines: DataFrame, output: str, quarantine: Quarantine | None = None
) -> DataFrame:
    """Link records as in ``employee_record_linkage``, starting from a DataFrame of numbered lines."""
    quarantine = prepare_output(lines.sparkSession, output, quarantine)
    with (
        quarantine.screen(
            parse_delimited(lines, EMPLOYEE_FIELDS, LINE_KEY), "employees"
        ) as employees,
        ScratchSpace(lines.sparkSession, "linkage") as scratch,
    ):
        return save_table(link_employees(employees, scratch), output)
