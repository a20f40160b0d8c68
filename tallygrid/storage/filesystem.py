"""File operations that Spark's readers and writers do not provide.

They use the session's Hadoop file systems, so they work on any path Spark can write to.
This module handles only paths and small marker files, never table rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import SparkSession

from tallygrid.errors import OutputExistsError

_STAGING_PREFIX = ".draft"


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._hadoop.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, raising ``OutputExistsError`` if the target exists."""
        if self.exists(target):
            raise OutputExistsError(f"{target} already exists")
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a small text file atomically, so readers never see a partial write."""
        staging_path = make_staging_path(path)
        stream = self._hadoop.create(self._path(staging_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(staging_path, path)


class ManagedFolders(FileSystem):
    """Allocates and tracks unique directories under ``parent``. The library never deletes any other path."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, parent)
        self._parent = parent
        self._prefix = prefix
        self._made: list[str] = []

    @classmethod
    def beside(cls, spark: SparkSession, path: str) -> ManagedFolders:
        """Create a manager for staging directories next to ``path``, hidden from Spark's readers."""
        return cls(spark, _get_parent_path(path), _STAGING_PREFIX)

    def __len__(self) -> int:
        return len(self._made)

    def new(self) -> str:
        """Allocate and return a new directory path."""
        self._made.append(make_unique_path(self._parent, self._prefix))
        return self._made[-1]

    def release_newest(self) -> None:
        """Stop tracking the most recent directory, so it is never cleaned up."""
        self._made.pop()

    def remove_all_but(self, newest: int) -> None:
        """Delete the tracked directories. ``newest`` is the number of most recent ones to retain."""
        self.remove_unneeded(self._made[::-1][:newest])

    def remove_unneeded(self, retained_paths: Collection[str]) -> None:
        """Delete the tracked directories that are not in ``retained_paths``."""
        for directory in [path for path in self._made if path not in retained_paths]:
            self._hadoop.delete(self._path(directory), True)
            self._made.remove(directory)


def make_unique_path(parent: str, prefix: str) -> str:
    """Return a unique path under ``parent``."""
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def make_staging_path(path: str) -> str:
    """Return a unique staging path next to ``path``, hidden from Spark's readers."""
    return make_unique_path(_get_parent_path(path), _STAGING_PREFIX)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with ``OutputExistsError`` if the output path already exists."""
    if FileSystem(spark, path).exists(path):
        raise OutputExistsError(f"{path} already exists")


def _get_parent_path(path: str) -> str:
    parent, separator, _ = path.rstrip("/").rpartition("/")
    return parent if separator else "."
