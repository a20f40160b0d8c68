"""A versioned Parquet table that incremental and streaming jobs update one batch at a time."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygrid.errors import ConcurrentWriteError, OutputExistsError
from tallygrid.storage.buckets import BucketLayout, LookupKeys, write_buckets
from tallygrid.storage.filesystem import ManagedFolders
from tallygrid.storage.scratch import ScratchSpace
from tallygrid.storage.tables import empty_table, load_table

# Minimum number of parts merged in one compaction.
MIN_PARTS_TO_COMPACT = 4

# Merges consecutive parts of a table, oldest first, into a single equivalent part.
Resolver = Callable[[Sequence[DataFrame]], DataFrame]


@dataclass(frozen=True)
class Commit:
    """A committed snapshot: its batch ID (``delivery``) and each part's directory, row count and bucket layout."""

    version: int = 0
    delivery: str | None = None
    parts: dict[str, int] = field(default_factory=dict)
    layouts: dict[str, Sequence] = field(default_factory=dict)

    def part_by_part(self) -> list[Commit]:
        """Return a single-part snapshot for each part, oldest first."""
        return [
            Commit(parts={part_dir: n_rows}, layouts=self.layouts)
            for part_dir, n_rows in self.parts.items()
        ]


class StoredTable:
    """A merge-on-read table with atomic, idempotent updates. Assumes one writer at a time.

    An update writes only its own rows, as a new part, and then publishes a small commit file, so a failure
    at any point leaves the last committed snapshot readable. An update with the same batch ID (``delivery``)
    as the last commit is skipped, which makes it safe to replay a micro-batch.

    Readers merge the parts with ``resolver``. A part is compacted with the newer ones once their total size
    reaches its own, so a table of n rows has about log n parts and writes each row about log n times.

    With an integer ``key``, parts are bucketed by that key and ``lookup`` finds rows without shuffling the
    table. If ``key_may_be_hot`` is set, key frequencies are counted before each write and hot keys are salted.

    The last ``states_kept`` snapshots stay readable, or all of them if it is None. Older data is deleted
    only if this instance wrote it; files from previous runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        resolver: Resolver | None = None,
        *,
        key: str | None = None,
        key_may_be_hot: bool = False,
        states_kept: int | None = 10,
        write_options: Mapping[str, str] | None = None,
    ) -> None:
        if states_kept is not None and states_kept < 1:
            raise ValueError("at least the current state must be kept")
        self.spark = spark
        self._commits = f"{path}/commits"
        self._data = f"{path}/data"
        self._schema = StructType.fromDDL(schema)
        self._resolve = resolver
        self._key = key
        self._key_may_be_hot = key_may_be_hot
        self._layouts: dict[str, Sequence] = {}
        self._write_options = write_options or {}
        self._files = ManagedFolders(spark, self._data, "part")
        self._recent: deque[Commit] = deque(maxlen=states_kept)
        stems = [
            name.removesuffix(".json") for name in self._files.names(self._commits)
        ]
        self._version = max((int(stem) for stem in stems if stem.isdigit()), default=0)

    @property
    def columns(self) -> list[str]:
        return self._schema.names

    def latest(self) -> Commit:
        """Return the latest commit, or an empty one if the table has never been written."""
        while self._files.exists(self._commit_path(self._version + 1)):
            self._version += 1
        return self._load(self._version) if self._version else Commit()

    def history(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [self._load(version) for version in range(1, self.latest().version + 1)]

    def read(
        self,
        at: Commit | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the table as of commit ``at`` (default: latest). ``narrow`` filters each part by key before merging."""
        parts = list(map(self._part, (at or self.latest()).parts))
        return self._combined(list(map(narrow, parts)) if narrow else parts)

    def lookup(
        self, keys_df: DataFrame, scratch: ScratchSpace, at: Commit | None = None
    ) -> DataFrame:
        """Like ``read``, but return only rows whose ``key`` appears in ``keys_df``. Matching is null-safe.

        Shuffle size scales with the keys and their matches: a part is shuffled only if no larger than the key set.
        """
        commit = at or self.latest()
        if not commit.parts:
            return self._combined([])
        layouts = {
            part_dir: BucketLayout(*commit.layouts[part_dir])
            for part_dir in commit.parts
            if part_dir in commit.layouts
        }
        lookup_keys = LookupKeys(
            keys_df.select(self._key), list(layouts.values()), scratch
        )
        parts = [
            (
                lookup_keys.in_buckets(
                    f"{self._data}/{part_dir}",
                    self._schema,
                    self._key,
                    layouts[part_dir],
                )
                if part_dir in layouts and n_rows > len(lookup_keys)
                else lookup_keys.among(self._part(part_dir), self._key)
            )
            for part_dir, n_rows in commit.parts.items()
        ]
        return self._combined(parts)

    def add(self, changes_df: DataFrame, delivery: str | None = None) -> None:
        """Append ``changes_df`` as a new part. Its rows must already be resolved against each other."""
        if self._resolve is None:
            raise ValueError("a table without a resolver can only be replaced")
        self._update(
            delivery, lambda parts: self._merged(parts | self._write(changes_df))
        )

    def replace(self, df: DataFrame, delivery: str | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._update(delivery, lambda _: self._write(df))

    def _part(self, part_dir: str) -> DataFrame:
        return load_table(self.spark, f"{self._data}/{part_dir}", self._schema)

    def _combined(self, parts: Sequence[DataFrame]) -> DataFrame:
        if not parts:
            return empty_table(self.spark, self._schema)
        return (self._resolve(parts) if len(parts) > 1 else parts[0]).select(
            *self.columns
        )

    def _update(
        self,
        delivery: str | None,
        update_parts: Callable[[dict[str, int]], dict[str, int]],
    ) -> None:
        base_commit = self.latest()
        if delivery is not None and delivery == base_commit.delivery:
            return
        self._layouts = dict(base_commit.layouts)
        parts = update_parts(base_commit.parts)
        layouts = {
            part_dir: layout
            for part_dir, layout in self._layouts.items()
            if part_dir in parts
        }
        commit = Commit(base_commit.version + 1, delivery, parts, layouts)
        try:
            self._files.publish_text(
                self._commit_path(commit.version), json.dumps(asdict(commit))
            )
        except OutputExistsError as error:
            raise ConcurrentWriteError(
                f"{self._commits} changed during this update"
            ) from error
        self._recent.append(commit)
        self._files.remove_unneeded(
            {
                f"{self._data}/{part_dir}"
                for snapshot in self._recent
                for part_dir in snapshot.parts
            }
        )

    def _write(self, df: DataFrame) -> dict[str, int]:
        """Write ``df`` as a new part and return ``{directory: row count}``, or ``{}`` if it is empty."""
        path = self._files.new()
        part_dir = path.rpartition("/")[2]
        df = df.selectExpr(
            *(f"CAST({f.name} AS {f.dataType.simpleString()})" for f in self._schema)
        )
        if self._key:
            self._layouts[part_dir], n_rows = write_buckets(
                df,
                path,
                self._key,
                may_be_hot=self._key_may_be_hot,
                options=self._write_options,
            )
        else:
            observation = Observation()
            df.observe(observation, F.count("*").alias("n")).write.options(
                **self._write_options
            ).parquet(path)
            n_rows = observation.get["n"]
        return {part_dir: n_rows} if n_rows else {}

    def _merged(self, parts: dict[str, int]) -> dict[str, int]:
        part_sizes = list(parts.items())
        for start in range(len(part_sizes) - MIN_PARTS_TO_COMPACT + 1):
            if part_sizes[start][1] <= sum(size for _, size in part_sizes[start + 1 :]):
                return dict(part_sizes[:start]) | self._write(
                    self.read(Commit(parts=dict(part_sizes[start:])))
                )
        return parts

    def _load(self, version: int) -> Commit:
        return Commit(**json.loads(self._files.read_text(self._commit_path(version))))

    def _commit_path(self, version: int) -> str:
        return f"{self._commits}/{version:012d}.json"
