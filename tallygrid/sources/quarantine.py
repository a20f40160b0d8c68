"""Quarantine handling for malformed input.

Parsers never fail on or drop a malformed line. They return a ``rejected`` column that is null for a
valid line and otherwise holds its location and parse error. A ``Quarantine`` then stores the rejected
lines and, in strict mode, fails the run.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.errors import MalformedInputError
from tallygrid.session import setting
from tallygrid.storage.filesystem import FileSystem, ManagedFolders
from tallygrid.storage.scratch import ScratchSpace
from tallygrid.storage.tables import (
    cached,
    empty_table,
    load_or_empty,
    load_table,
    save_if_absent,
    save_table,
)

REJECTED = "rejected"

# Key used to deduplicate rejected lines against those already quarantined.
_LINE_KEY_COLUMNS = ("file_name", "line_no", "line")


def build_parse_error(field_no: Column | int, reason: Column | str) -> Column:
    """Build a parse error struct from a 1-based field position and a short reason."""
    return F.struct(
        F.lit(field_no).cast("int").alias("field_no"), F.lit(reason).alias("reason")
    )


def with_rejection(
    lines: DataFrame, columns: list[Column | str], first_error: Column
) -> DataFrame:
    """Select ``columns`` and add a ``rejected`` struct, populated where ``first_error`` is not null."""
    error = F.col("_fault")
    split_start = (
        F.col("split_start") if "split_start" in lines.columns else F.lit(None)
    )
    details = F.struct(
        "file_name", "line_no", split_start, error.field_no, error.reason, "line"
    ).cast(
        "struct<file_name string, line_no bigint, split_start bigint, field_no int, reason string, line string>"
    )
    record = F.struct(*columns, F.when(error.isNotNull(), details).alias(REJECTED))
    # The generator blocks predicate pushdown, which would otherwise re-parse the line for each filter.
    return lines.withColumn("_fault", first_error).select(F.inline(F.array(record)))


def filter_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed rows, without the ``rejected`` column."""
    return parsed.filter(F.col(REJECTED).isNull()).drop(REJECTED)


def rejected(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each rejected row's location, ``field_no``, ``reason``, ``line`` and ``extra_columns``."""
    return parsed.filter(F.col(REJECTED).isNotNull()).select(
        f"{REJECTED}.*", *extra_columns
    )


@dataclass(frozen=True)
class Quarantine:
    """Appends rejected rows to one Parquet table per input under ``folder``.

    Rows that are already quarantined are skipped, so reruns are idempotent. With ``strict``, rejected
    rows also fail the run before any output is written. With a ``delivery`` name, rows go to their own
    partition, so a stream does not have to scan earlier deliveries.
    """

    folder: str
    strict: bool = False
    delivery: str | None = None

    @classmethod
    def beside(cls, output_path: str, strict: bool = False) -> Quarantine:
        """Create a quarantine that writes to ``<output_path>_rejected``."""
        return cls(f"{output_path.rstrip('/')}_rejected", strict)

    def for_delivery(self, delivery: str) -> Quarantine:
        """Return a copy of this quarantine scoped to the given delivery."""
        return replace(self, delivery=delivery)

    def set_aside(
        self,
        rejected_df: DataFrame,
        name: str,
        key_columns: Sequence[str] | None = None,
    ) -> None:
        """Quarantine the rejected rows of input ``name``, identified by ``key_columns`` (default: all columns)."""
        if self.delivery is None:
            _append_new_rows(
                rejected_df, f"{self.folder}/{name}", key_columns or rejected_df.columns
            )
        else:
            save_if_absent(
                rejected_df,
                f"{self.folder}/{name}/delivery={quote(self.delivery, safe='')}",
            )
        example = rejected_df.first() if self.strict else None
        if example is not None:
            raise MalformedInputError(
                f"malformed {name} input, all listed in {self.folder}/{name}; "
                f"for example {str(example.asDict()):.500}"
            )

    def save_screened(self, parsed: DataFrame, name: str, path: str) -> DataFrame:
        """Quarantine rejected rows, save valid rows as a new table, and return a DataFrame backed by it.

        A single pass stages both next to the table, then the valid partition is moved into place.
        """
        spark = parsed.sparkSession
        valid_schema = parsed.drop(REJECTED).schema
        staging_dirs = ManagedFolders.beside(spark, path)
        staging_path = staging_dirs.new()
        try:
            # Concurrent writers let each task skip sorting its rows by the partition column.
            with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", 3):
                parsed.withColumn("is_bad", F.col(REJECTED).isNotNull()).write.parquet(
                    staging_path, partitionBy="is_bad"
                )
            self.set_aside(
                rejected(
                    load_or_empty(spark, f"{staging_path}/is_bad=true", parsed.schema)
                ),
                name,
                _LINE_KEY_COLUMNS,
            )
            if not staging_dirs.exists(f"{staging_path}/is_bad=false"):
                return save_table(empty_table(spark, valid_schema), path)
            staging_dirs.move(f"{staging_path}/is_bad=false", path)
            return load_table(spark, path, valid_schema)
        finally:
            staging_dirs.remove_all_but(newest=0)

    @contextmanager
    def screen(self, parsed: DataFrame, name: str) -> Iterator[DataFrame]:
        """Like ``save_screened``, but yield the valid rows from a temporary table that is deleted on exit."""
        with ScratchSpace(parsed.sparkSession, "screened") as scratch:
            yield self.save_screened(parsed, name, scratch.new_path())

    @contextmanager
    def screen_groups(
        self, aggregated: DataFrame, name: str, count_column: str
    ) -> Iterator[DataFrame]:
        """Like ``screen``, for an aggregate where rejected lines form their own groups, counted in ``count_column``.

        Only the aggregate is cached on the executors, so the parsed lines are never materialized.
        """
        with cached(aggregated):
            self.set_aside(rejected(aggregated, count_column), name, _LINE_KEY_COLUMNS)
            yield filter_valid_rows(aggregated)


def _append_new_rows(df: DataFrame, path: str, key_columns: Sequence[str]) -> None:
    if FileSystem(df.sparkSession, path).exists(path):
        existing_keys = (
            load_table(df.sparkSession, path, df.schema).select(*key_columns).distinct()
        )
        df = df.join(
            existing_keys,
            [df[name].eqNullSafe(existing_keys[name]) for name in key_columns],
            "left_anti",
        )
    df.write.mode("append").parquet(path)
