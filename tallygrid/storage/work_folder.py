"""Stage-level checkpoints that let a job resume after an interruption."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallygrid.storage.filesystem import FileSystem
from tallygrid.storage.scratch import make_scratch_path

FINISHED_MARKER = "_FINISHED"


class WorkFolder:
    """A working directory with one table per completed stage.

    Each stage attempt writes to a unique path, and a marker file records the successful attempt.
    Output from failed attempts is never read, so it needs no cleanup.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._path = path
        self._files = FileSystem(spark, path)

    @classmethod
    def for_inputs(
        cls,
        spark: SparkSession,
        path: str | None,
        input_paths: Sequence[str],
        *settings: object,
    ) -> WorkFolder:
        """Return the working directory under ``path`` for a fingerprint of the input files and settings.

        If the files or settings change, the run starts over instead of reusing stale stages.
        If ``path`` is None, stages are written to scratch storage and later runs cannot resume from them.
        """
        if path is None:
            return cls(spark, make_scratch_path(spark, "work"))
        fingerprint = repr(
            (
                [_fingerprint_files(spark, input_path) for input_path in input_paths],
                settings,
            )
        )
        return cls(
            spark, f"{path}/{hashlib.sha256(fingerprint.encode()).hexdigest()[:16]}"
        )

    def finished(self, stage: str) -> str | None:
        """Return the stage's output path, or None if no attempt has completed."""
        marker_path = f"{self._path}/{stage}/{FINISHED_MARKER}"
        if not self._files.exists(marker_path):
            return None
        return f"{self._path}/{stage}/{self._files.read_text(marker_path)}"

    def run(self, stage: str, write: Callable[[str], object]) -> str:
        """Call ``write(path)`` unless the stage has already completed, and return its output path."""
        path = self.finished(stage)
        if path is None:
            attempt_id = f"attempt-{uuid.uuid4().hex}"
            path = f"{self._path}/{stage}/{attempt_id}"
            write(path)
            self._files.publish_text(
                f"{self._path}/{stage}/{FINISHED_MARKER}", attempt_id
            )
        return path


def _fingerprint_files(spark: SparkSession, path: str) -> int | None:
    """Hash the files' paths, sizes and modification times without reading their contents."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
