"""Tables updated incrementally, one batch at a time, without reprocessing earlier input.

Each is backed by a ``StoredTable``. Merges are atomic and idempotent, and write volume scales with
the batch size rather than the table size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.errors import BatchMismatchError
from tallygrid.operators.graph.components import (
    chain_changes,
    component_changes,
    connected_components,
)
from tallygrid.operators.graph.edges import vertices
from tallygrid.operators.matrix.entries import (
    invalid_entries,
    is_valid_entry,
    get_latest_cells,
)
from tallygrid.operators.relational import merge_totals, union_all
from tallygrid.operators.trips.charges import bucket_totals, get_priced_trips
from tallygrid.operators.trips.versions import to_versions, get_current_versions
from tallygrid.sources.quarantine import Quarantine
from tallygrid.sources.trip_files import TRIP_SCHEMA
from tallygrid.storage.scratch import ScratchSpace
from tallygrid.storage.stored import Commit, StoredTable


class DistanceTotals:
    """Running trip counts and total charges per rounded distance."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "bucket int, n_trips bigint, total double, n_added bigint, total_added double"
        self.table = StoredTable(spark, path, schema, states_kept=None)

    def merge(self, trips: DataFrame, batch_id: str) -> None:
        """Merge a batch of trips, skipping it if ``batch_id`` has already been merged.

        Raises ``BatchMismatchError`` if the earlier batch had different counts or amounts.
        """
        self._merge_totals(bucket_totals(get_priced_trips(trips)), batch_id)

    def merge_by_month(self, trips: DataFrame) -> None:
        """Merge one batch per ``received_at`` month, oldest first, using the month's first day as the batch ID.

        The input is scanned once, regardless of how many months it spans. Each month must be complete.
        """
        month = F.trunc(F.col("received_at").cast("date"), "month").alias("month")
        with ScratchSpace(self.table.spark, "month-totals") as scratch:
            totals, metrics = scratch.save_and_measure(
                bucket_totals(get_priced_trips(trips), month),
                months=F.sort_array(F.collect_set("month")).cast("array<string>"),
            )
            for batch_id in metrics["months"]:
                self._merge_totals(
                    totals.filter(F.col("month") == batch_id).drop("month"), batch_id
                )

    def means(self) -> DataFrame:
        """Return ``bucket, n_trips, mean`` across all merged batches."""
        mean = F.col("total") / F.col("n_trips")
        return self.table.read().select("bucket", "n_trips", mean.alias("mean"))

    def changes(self) -> DataFrame:
        """Return the change log, with one row per batch (``delivery``) and inserted or updated bucket."""
        snapshots = [
            self.table.read(at=commit).withColumn(
                "delivery", F.lit(commit.delivery).cast("string")
            )
            for commit in self.table.history() or [Commit()]
        ]
        n_added = F.col("n_added")
        n_trips = F.col("n_trips")
        action = (
            F.when(n_added == n_trips, "insert").otherwise("update").alias("action")
        )
        mean = (F.col("total") / n_trips).alias("mean")
        changed_buckets = union_all(*snapshots).filter(n_added > 0)
        return changed_buckets.select(
            "delivery", "bucket", action, n_added, n_trips, mean
        )

    def _merge_totals(self, totals: DataFrame, batch_id: str) -> None:
        existing_commit = next(
            (commit for commit in self.table.history() if commit.delivery == batch_id),
            None,
        )
        totals = totals.withColumns(
            {"n_added": F.col("n_trips"), "total_added": F.col("total")}
        )
        if existing_commit is None:
            stored_totals = self.table.read().withColumns(
                {"n_added": F.lit(0), "total_added": F.lit(0.0)}
            )
            self.table.replace(merge_totals(stored_totals, totals, "bucket"), batch_id)
        elif not _totals_match(self.table.read(at=existing_commit), totals):
            raise BatchMismatchError(
                f"delivery {batch_id} was merged earlier with other trips"
            )


class CurrentTrips:
    """The current version of each trip, with the selected ``fields`` and ``first_received_at``.

    Set ``for_lookups`` to bucket the table by ``trip_id``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: str = TRIP_SCHEMA,
        *,
        for_lookups: bool = False,
    ) -> None:
        schema = f"{fields}, first_received_at timestamp_ntz"
        key = "trip_id" if for_lookups else None
        self.table = StoredTable(
            spark,
            path,
            schema,
            lambda parts: get_current_versions(union_all(*parts)),
            key=key,
        )

    def versions_in(self, trips: DataFrame) -> DataFrame:
        """Return each trip's current version within this batch, projected to the table's columns."""
        return get_current_versions(to_versions(trips).select(*self.table.columns))

    def merge(self, trips: DataFrame) -> None:
        """Upsert a batch of trips."""
        self.table.add(self.versions_in(trips))


class CurrentCells:
    """The latest value of each cell, for any number of matrices."""

    def __init__(self, spark: SparkSession, path: str, quarantine: Quarantine) -> None:
        schema = "matrix string, i bigint, j bigint, v double, updated_at timestamp_ntz"
        self.table = StoredTable(
            spark, path, schema, lambda parts: get_latest_cells(union_all(*parts))
        )
        self._quarantine = quarantine

    def merge(self, entries: DataFrame, batch_id: str) -> None:
        """Upsert ``matrix, i, j, v, received_at`` entries. Invalid ones are quarantined and never overwrite a value."""
        self._quarantine.for_delivery(batch_id).set_aside(
            invalid_entries(entries), "entries"
        )
        valid_df = entries.filter(is_valid_entry())
        changes = valid_df.select(
            "matrix", "i", "j", "v", F.col("received_at").alias("updated_at")
        )
        self.table.add(get_latest_cells(changes))


class CurrentComponents:
    """The connected component of each vertex. Edges are not stored.

    When components merge, only the new component ID is stored; their vertices are relabelled on read.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(
            spark,
            path,
            "id bigint, component bigint, is_vertex boolean",
            chain_changes,
            key="id",
        )

    def components(self) -> DataFrame:
        """Return ``id, component`` as of the latest merged batch."""
        return self.table.read().filter("is_vertex").drop("is_vertex")

    def merge(self, edges: DataFrame) -> None:
        """Add the vertices of new edges and merge the components that those edges connect."""
        if not self.table.latest().parts:
            self.table.add(
                connected_components(edges).withColumn("is_vertex", F.lit(True))
            )
            return
        with ScratchSpace(self.table.spark, "component-changes") as scratch:
            self.table.add(
                component_changes(
                    self._components_of(vertices(edges), scratch), edges, scratch
                )
            )

    def _components_of(self, vertex_ids: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Look up ``id, component`` for known vertices, resolving component IDs from earlier parts in later ones."""
        matches = []
        for part in self.table.latest().part_by_part():
            lookup_keys = union_all(
                vertex_ids,
                *(df.select(F.col("component").alias("id")) for df in matches),
            )
            matches.append(
                scratch.save(self.table.lookup(lookup_keys, scratch, at=part))
            )
        return chain_changes(matches).filter("is_vertex").select("id", "component")


def _totals_match(*batch_totals: DataFrame) -> bool:
    """Check whether two batches' per-bucket totals match, allowing for rounding error from summation order."""
    first, second = (
        np.array(
            sorted(
                totals.filter("n_added > 0")
                .select("bucket", "n_added", "total_added")
                .collect()
            )
        )
        for totals in batch_totals
    )
    return first.shape == second.shape and np.allclose(
        first, second, rtol=1e-11, atol=1e-6
    )
