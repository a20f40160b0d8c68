"""Helpers for building small test inputs and inspecting results."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_lines_df(
    spark: SparkSession, lines: Iterable[str], file_name: str = "in.txt"
) -> DataFrame:
    """Create a DataFrame of numbered lines representing a single file."""
    rows = [(file_name, line_no, line) for line_no, line in enumerate(lines, start=1)]
    return create_df(spark, "file_name string, line_no bigint, line string", rows)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def to_tuples(table: pa.Table) -> list[tuple]:
    """Return the rows of an Arrow table as tuples."""
    return list(zip(*table.to_pydict().values()))


def record_calls(
    monkeypatch: pytest.MonkeyPatch, target: object, name: str
) -> list[tuple]:
    """Spy on a function or method, returning a list that records the positional arguments of each call."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


def write_file(path: Path, *lines: str) -> str:
    """Write the lines to a text file, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def list_part_files(folder: Path | str) -> list[Path]:
    """List the part files in an output folder, sorted by name."""
    return sorted(Path(folder).glob("part-*"))


def read_output_text(folder: Path | str) -> str:
    """Concatenate the contents of an output folder's part files in name order."""
    return "".join(path.read_bytes().decode() for path in list_part_files(folder))


@contextmanager
def rows_written(folder: Path | str) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the row count of each new Parquet file under ``folder``."""
    existing_files = set(Path(folder).rglob("*.parquet"))
    counts = []
    yield counts
    counts += [
        pq.read_metadata(path).num_rows
        for path in set(Path(folder).rglob("*.parquet")) - existing_files
    ]


def track_rows_read(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track rows read from files by each stage in the block. The list is populated on exit."""
    return _track_stage_metric(spark, "inputRecords")


def track_rows_shuffled(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track shuffle records written by each stage in the block. The list is populated on exit."""
    return _track_stage_metric(spark, "shuffleWriteRecords")


def track_bytes_shuffled(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track shuffle bytes written by each stage in the block. The list is populated on exit."""
    return _track_stage_metric(spark, "shuffleWriteBytes")


@contextmanager
def _track_stage_metric(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    values = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield values
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker, store, completed_stages = (
        sc.statusTracker(),
        sc._jsc.sc().statusStore(),
        {},
    )
    for job_id in tracker.getJobIdsForGroup(job_group):
        # Spark evicts skipped stages first, even recent ones. They wrote nothing, but all others must be retained.
        retained_stages = {
            stage_id: store.lastStageAttempt(stage_id)
            for stage_id in tracker.getJobInfo(job_id).stageIds
            if tracker.getStageInfo(stage_id)
        }
        completed_in_job = {
            stage_id: stage
            for stage_id, stage in retained_stages.items()
            if stage.status().name() == "COMPLETE"
        }
        assert (
            len(completed_in_job) >= store.job(job_id).numCompletedStages()
        ), "raise spark.ui.retainedStages"
        completed_stages |= completed_in_job
    values += [getattr(stage, metric)() for stage in completed_stages.values()]
