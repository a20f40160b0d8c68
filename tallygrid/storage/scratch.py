"""Intermediate tables in the shared folder that the session names in ``spark.checkpoint.dir``.

Writing a result there and reading it back cuts its lineage and survives the loss of any executor.
It also tells Spark the table's true size, by which Spark decides whether to broadcast it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallygrid.errors import SharedFolderError
from tallygrid.session import setting
from tallygrid.storage.filesystem import ManagedFolders, make_unique_path
from tallygrid.storage.tables import load_table


def get_scratch_root(spark: SparkSession) -> str:
    """Return the library's scratch root under the checkpoint directory, falling back to the warehouse.

    A cluster session whose warehouse is on a local disk must set the checkpoint directory.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        base_dir = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch"
        if base_dir.startswith("file:") and not re.fullmatch(
            r"local(\[.*\])?", sc.master
        ):
            raise SharedFolderError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
    return f"{base_dir.rstrip('/')}/tallygrid"


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root without creating it."""
    return make_unique_path(get_scratch_root(spark), prefix)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so it is computed only once."""
    return _write(df, make_scratch_path(df.sparkSession, prefix))


def materialize_with_metrics(
    df: DataFrame, prefix: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return aggregate metrics observed during the write."""
    return _write_with_metrics(df, make_scratch_path(df.sparkSession, prefix), metrics)


class ScratchSpace:
    """Context manager that stores a computation's intermediate tables and deletes them on exit.

    Only tables written by this instance are ever deleted.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._folders = ManagedFolders(spark, get_scratch_root(spark), prefix)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove_all_but(newest=0)

    def new_path(self) -> str:
        """Allocate a unique path for a table that the caller writes."""
        return self._folders.new()

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a scratch table and read it back."""
        return _write(df, self.new_path())

    def save_and_measure(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like ``save``, but also return aggregate metrics observed during the write."""
        return _write_with_metrics(df, self.new_path(), metrics)

    def save_divided(self, df: DataFrame, *flag_cols: str) -> DataFrame:
        """Like ``save``, but partition by a few boolean ``flag_cols`` to enable partition pruning."""
        spark, path = df.sparkSession, self.new_path()
        # Allowing one open writer per output partition lets tasks skip the sort before writing.
        with (
            setting(
                spark,
                "spark.sql.maxConcurrentOutputFileWriters",
                2 ** len(flag_cols) + 1,
            ),
            setting(
                spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
            ),
        ):
            df.write.parquet(path, partitionBy=list(flag_cols))
        return load_table(spark, path, df.schema)

    def advance(self, df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Save the next iteration's state, collect its metrics, and delete the earlier tables."""
        result = self.save_and_measure(df, **metrics)
        self.remove_all_but(newest=1)
        return result

    @contextmanager
    def superseding(self) -> Iterator[None]:
        """Replace a multi-table state: delete the earlier tables once the block has written the new ones."""
        n_existing = len(self._folders)
        yield
        self.remove_all_but(newest=len(self._folders) - n_existing)

    def remove_all_but(self, newest: int) -> None:
        """Delete the tables written so far. ``newest`` is the number of most recent ones to retain."""
        self._folders.remove_all_but(newest)

    def keep_last(self) -> None:
        """Exclude the most recent table from cleanup, so it can serve as the computation's result."""
        self._folders.release_newest()


def _write(df: DataFrame, path: str) -> DataFrame:
    # Upstream shuffle files are not needed after the write, so clean them up to free executor disk space.
    with setting(
        df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
    ):
        df.write.parquet(path)
    return load_table(df.sparkSession, path, df.schema)


def _write_with_metrics(
    df: DataFrame, path: str, metrics: dict[str, Column]
) -> tuple[DataFrame, dict]:
    if not metrics:
        return _write(df, path), {}
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return _write(observed_df, path), observation.get
