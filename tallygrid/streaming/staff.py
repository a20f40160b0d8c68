"""Streaming join of employees and departments."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallygrid.operators.relational import union_all
from tallygrid.operators.skew import skew_join
from tallygrid.session import run_concurrently
from tallygrid.storage.scratch import ScratchSpace
from tallygrid.storage.stored import StoredTable
from tallygrid.streaming.base import StreamJob

_ARRIVALS_SCHEMA = "dno bigint, name string, received_at timestamp_ntz"
_PAIRS_SCHEMA = "dno bigint, ename string, dname string, matched_at timestamp_ntz"


class EmployeeDepartmentJoin(StreamJob):
    """Appends each matching employee-department pair exactly once, regardless of arrival order.

    Each side is stored once, bucketed by department number. A micro-batch looks up only the rows matching
    its join keys, so no other state is shuffled. A department is split across tasks only while it is a hot key.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._employees, self._departments = (
            StoredTable(
                spark,
                f"{folder}/{side}",
                _ARRIVALS_SCHEMA,
                _union_parts,
                key="dno",
                key_may_be_hot=True,
            )
            for side in ("employees", "departments")
        )
        self._pairs = StoredTable(spark, f"{folder}/pairs", _PAIRS_SCHEMA, _union_parts)

    def sinks(
        self, employees: DataFrame, departments: DataFrame
    ) -> dict[str, DataStreamWriter]:
        combined_df = union_all(
            employees.selectExpr(
                "dno", "ename AS name", "received_at", "true AS is_employee"
            ),
            departments.selectExpr(
                "dno", "dname AS name", "received_at", "false AS is_employee"
            ),
        )
        return {
            "pairs": combined_df.dropna(subset="dno").writeStream.foreachBatch(
                self._merge
            )
        }

    def result(self) -> DataFrame:
        return self._pairs.read()

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        delivery_id = f"batch-{batch_id}"
        with ScratchSpace(self.spark, "arrivals") as scratch:
            batch_df = scratch.save(batch_df)
            new_employees, new_departments = (
                batch_df.filter(condition).drop("is_employee")
                for condition in ("is_employee", "NOT is_employee")
            )
            stored_matches = union_all(
                self._employees.lookup(new_departments, scratch).withColumn(
                    "is_employee", F.lit(True)
                ),
                self._departments.lookup(new_employees, scratch).withColumn(
                    "is_employee", F.lit(False)
                ),
            )
            stored_matches = scratch.save(stored_matches)
            all_departments = union_all(stored_matches, batch_df).filter(
                "NOT is_employee"
            )
            pairs = union_all(
                _join_employees_to_departments(new_employees, all_departments),
                _join_employees_to_departments(
                    stored_matches.filter("is_employee"), new_departments
                ),
            )
            # Write the pairs first: a replay skips this write, so it is safe even if either side was already updated.
            self._pairs.add(pairs, delivery_id)
            run_concurrently(
                self.spark,
                partial(self._employees.add, new_employees, delivery_id),
                partial(self._departments.add, new_departments, delivery_id),
            )


def _join_employees_to_departments(
    employees: DataFrame, listings: DataFrame
) -> DataFrame:
    pairs = skew_join(
        employees.selectExpr("dno", "name AS ename", "received_at AS employee_at"),
        listings.selectExpr("dno", "name AS dname", "received_at AS department_at"),
        "dno",
    )
    return pairs.select(
        "dno",
        "ename",
        "dname",
        F.greatest("employee_at", "department_at").alias("matched_at"),
    )


def _union_parts(parts: Sequence[DataFrame]) -> DataFrame:
    return union_all(*parts)
