"""Operators on employees (``ename, dno, address``) and departments (``dname, dno``), joined on ``dno``.

Department numbers are not necessarily unique, and a null number never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.operators.relational import union_all
from tallygrid.operators.skew import skew_join, lookup


def join_departments(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Return one ``dno, ename, dname`` row for each employee and matching department record."""
    return skew_join(
        employees.select("dno", "ename"), departments.select("dno", "dname"), "dno"
    )


def compute_headcount(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Count department records, employees, distinct employee names and join rows per ``dno`` in ``departments``."""
    department_counts = (
        departments.select("dno")
        .dropna()
        .groupBy("dno")
        .agg(F.count("*").alias("n_listings"))
    )
    employee_counts = employees.groupBy("dno").agg(
        F.count("*").alias("n_employees"), F.count_distinct("ename").alias("n_names")
    )
    counts = department_counts.join(employee_counts, "dno", "left").fillna(
        0, ["n_employees", "n_names"]
    )
    return counts.withColumn("n_pairs", F.col("n_listings") * F.col("n_employees"))


def find_unmatched_rows(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the rows of either table that the inner join drops, with their ``side`` and ``reason``."""
    return union_all(
        _find_unmatched_side(
            employees.select("dno", F.col("ename").alias("name")),
            departments,
            "employee",
        ),
        _find_unmatched_side(
            departments.select("dno", F.col("dname").alias("name")),
            employees,
            "department",
        ),
    )


def with_current_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Add the latest department name and the time it was received to each employee row.

    Timestamp ties are broken by the smallest name. Both columns are null if no named department matches.
    """
    age = F.lit("1970-01-01").cast("timestamp_ntz") - F.col("received_at")
    latest_record = F.min(F.struct(age.alias("age"), "dname", "received_at"))
    latest_names = (
        departments.dropna(subset=["dno", "dname"])
        .groupBy("dno")
        .agg(
            latest_record.dname.alias("dname"),
            latest_record.received_at.alias("named_at"),
        )
    )
    enriched = lookup(
        employees.select("ename", "dno", "address"), latest_names, "dno", "left"
    )
    return enriched.select("ename", "dno", "address", "dname", "named_at")


def _find_unmatched_side(df: DataFrame, other_df: DataFrame, side: str) -> DataFrame:
    unmatched = lookup(
        df, other_df.select("dno").dropna().distinct(), "dno", "left_anti"
    )
    reason = F.when(F.col("dno").isNull(), "null_key").otherwise("no_match")
    return unmatched.select(
        F.lit(side).alias("side"), "dno", "name", reason.alias("reason")
    )
