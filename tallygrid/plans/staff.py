"""Employee and department queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygrid.jobs import text_jobs
from tallygrid.jobs.loads import load_delimited
from tallygrid.jobs.staff_jobs import link_employee_lines
from tallygrid.operators import staff
from tallygrid.plans.catalog import table, unpack_lines
from tallygrid.sources.delimited import EMPLOYEE_FIELDS
from tallygrid.sources.lines import LINE_FEED
from tallygrid.sources.quarantine import Quarantine
from tallygrid.storage.scratch import make_scratch_path
from tallygrid.streaming.replay import replay_tables
from tallygrid.streaming.staff import EmployeeDepartmentJoin


def employee_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Run the join job on the employee and department files and return its output."""
    employees_path = unpack_lines(table(spark, folder, "employee_lines"))
    departments_path = unpack_lines(table(spark, folder, "department_lines"))
    output_path = make_scratch_path(spark, "pairs")
    return text_jobs.employee_departments(
        spark, employees_path, departments_path, output_path, line_sep=LINE_FEED
    )


def scan_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Load the employee files into a typed table and read it back."""
    lines = table(spark, folder, "employee_lines")
    output_path = make_scratch_path(spark, "employees")
    return load_delimited(
        lines, EMPLOYEE_FIELDS, output_path, Quarantine.beside(output_path)
    )


def join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join employees to departments, returning both names for every matching pair."""
    return staff.join_departments(*_load_staff_tables(spark, folder))


def department_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Return the headcount and join output row count per department, including empty departments."""
    return staff.compute_headcount(*_load_staff_tables(spark, folder))


def employee_department_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unmatched employees and departments that an inner join would silently drop."""
    return staff.find_unmatched_rows(*_load_staff_tables(spark, folder))


def employee_current_department(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per employee with the latest name of their department."""
    return staff.with_current_department(*_load_staff_tables(spark, folder))


def employee_record_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Link employee records that likely refer to the same person and read back the output table."""
    return link_employee_lines(
        table(spark, folder, "employee_lines"), make_scratch_path(spark, "persons")
    )


def stream_employee_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Join the employee and department streams and return all pairs with their match timestamps."""
    job = EmployeeDepartmentJoin(spark, make_scratch_path(spark, "running-pairs"))
    return replay_tables(job, *_load_staff_tables(spark, folder))


def _load_staff_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, folder, "employees"), table(spark, folder, "departments")
