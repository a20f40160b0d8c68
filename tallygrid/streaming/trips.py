"""Streaming jobs over taxi trips."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallygrid.functions.numeric import truncating_div
from tallygrid.jobs.incremental import CurrentTrips
from tallygrid.operators.relational import merge_totals, newest_by_key, union_all
from tallygrid.operators.skew import lookup
from tallygrid.operators.trips.charges import (
    to_plain_totals,
    distance_bucket,
    bucket_totals,
    positive_means,
    get_priced_trips,
    retractable_totals,
)
from tallygrid.operators.trips.timing import hourly_totals, is_late
from tallygrid.operators.trips.versions import get_current_versions, deduplicate_reports
from tallygrid.partitioning import repartition_for_write
from tallygrid.sources.quarantine import REJECTED, Quarantine
from tallygrid.sources.trip_files import TRIP_SCHEMA, parse_charges
from tallygrid.storage.filesystem import FileSystem
from tallygrid.storage.scratch import ScratchSpace
from tallygrid.storage.stored import StoredTable
from tallygrid.storage.tables import append_table, load_or_empty
from tallygrid.streaming.base import StreamJob

# The reports table is partitioned into ranges of TRIPS_PER_SHARD trip ids, modulo MAX_SHARDS.
TRIPS_PER_SHARD = 2**24
MAX_SHARDS = 4096

_VERSION_SCHEMA = (
    "trip_id long, trip_distance double, total_amount double, received_at timestamp_ntz"
)
_TOTALS_SCHEMA = "bucket int, n_trips bigint, total double"
_MEANS_SCHEMA = "bucket int, n_trips bigint, mean double"


class RunningDistanceMeans(StreamJob):
    """Maintains the mean charge per rounded distance from a stream of trip lines, keeping only positive means.

    A distance is dropped from the result when refunds bring its mean to zero or below, and reappears if
    the mean turns positive again. Malformed lines are quarantined in ``<folder>/rejected/trips``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._quarantine = Quarantine(f"{folder}/rejected")
        self._totals = StoredTable(spark, f"{folder}/totals", _TOTALS_SCHEMA)
        self._means = StoredTable(spark, f"{folder}/means", _MEANS_SCHEMA)

    def sinks(self, lines: DataFrame) -> dict[str, DataStreamWriter]:
        charges = parse_charges(lines).withColumn(
            "bucket", distance_bucket(F.col("distance"))
        )
        return {"means": charges.writeStream.foreachBatch(self._merge)}

    def result(self) -> DataFrame:
        return self._means.read()

    def _merge(self, charges: DataFrame, batch_id: int) -> None:
        delivery_id = f"batch-{batch_id}"
        groups = bucket_totals(charges, REJECTED, amount="amount")
        with self._quarantine.for_delivery(delivery_id).screen_groups(
            groups, "trips", "n_trips"
        ) as valid_totals:
            merged_totals = merge_totals(
                self._totals.read(), valid_totals.dropna(subset="bucket"), "bucket"
            )
            self._totals.replace(merged_totals, delivery_id)
        self._means.replace(positive_means(self._totals.read()))


class CorrectedDistanceMeans(StreamJob):
    """Like ``RunningDistanceMeans``, but reads typed reports and uses only the latest version of each trip.

    Each micro-batch looks up the stored versions of its trips, retracts them from the totals, and adds
    the current versions. Only those trips and the small totals table are shuffled and written.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._trips = CurrentTrips(
            spark, f"{folder}/trips", _VERSION_SCHEMA, for_lookups=True
        )
        schema = "bucket int, scale int, n_trips bigint, digits decimal(38,18)"
        self._totals = StoredTable(spark, f"{folder}/totals", schema)
        self._means = StoredTable(spark, f"{folder}/means", _MEANS_SCHEMA)

    def sinks(self, trips: DataFrame) -> dict[str, DataStreamWriter]:
        return {"means": trips.writeStream.foreachBatch(self._merge)}

    def result(self) -> DataFrame:
        return self._means.read()

    def _merge(self, trips: DataFrame, batch_id: int) -> None:
        delivery_id = f"batch-{batch_id}"
        with ScratchSpace(self.spark, "versions") as scratch:
            incoming = scratch.save(self._trips.versions_in(trips))
            existing = scratch.save(self._trips.table.lookup(incoming, scratch))
            current = get_current_versions(union_all(existing, incoming))
            delta = union_all(
                retractable_totals(get_priced_trips(current)),
                retractable_totals(get_priced_trips(existing), -1),
            )
            totals = merge_totals(self._totals.read(), delta, "bucket", "scale")
            # Write the totals first: a replay skips this write, so it is safe even if the trips were already updated.
            self._totals.replace(totals.filter(F.col("n_trips") > 0), delivery_id)
            self._trips.table.add(incoming, delivery_id)
        self._means.replace(positive_means(to_plain_totals(self._totals.read())))


class HourlyTrips(StreamJob):
    """Aggregates trips, late reports and revenue per pickup hour. Late reports are also written to a side table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "window_start timestamp_ntz, n_trips bigint, n_late bigint, revenue_cents bigint"
        self._hours = StoredTable(
            spark, f"{folder}/hours", schema, partial(newest_by_key, key="window_start")
        )

    def sinks(self, trips: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "hours": hourly_totals(trips)
            .writeStream.outputMode("update")
            .foreachBatch(self._upsert),
            "late": self.append_to(trips.filter(is_late("pickup_at")), "late"),
        }

    def result(self) -> DataFrame:
        return self._hours.read()

    def late_reports(self) -> DataFrame:
        """Return the reports that arrived more than a day after pickup, with all their columns."""
        return load_or_empty(self.spark, f"{self.folder}/late", TRIP_SCHEMA)

    def _upsert(self, updated_totals: DataFrame, batch_id: int) -> None:
        self._hours.add(updated_totals)


class ReportDeduplicator(StreamJob):
    """Deduplicates trip reports, no matter how late the duplicates arrive. Corrections are retained.

    The output table serves as the deduplication state, which also makes batch replays idempotent. Spark's
    built-in deduplication would keep a second copy in the state store and send all duplicates of a report to
    one task. The table is partitioned by trip id range, and a micro-batch reads only the matching partitions.
    Within those, it skips files that fall entirely outside its min/max id range.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._table = f"{folder}/reports"

    def sinks(self, trips: DataFrame) -> dict[str, DataStreamWriter]:
        return {"reports": trips.writeStream.foreachBatch(self._append)}

    def result(self) -> DataFrame:
        return self._stored().drop("shard")

    def _stored(self) -> DataFrame:
        return load_or_empty(self.spark, self._table, f"{TRIP_SCHEMA}, shard bigint")

    def _append(self, trips: DataFrame, batch_id: int) -> None:
        with ScratchSpace(self.spark, "trip-ids") as scratch:
            new_reports = deduplicate_reports(
                trips, self._stored_reports_of(trips, scratch)
            )
            new_reports = repartition_for_write(
                new_reports.withColumn("shard", _compute_shard_id()), "shard"
            )
            append_table(new_reports, self._table, partition_by="shard")

    def _stored_reports_of(self, trips: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return the stored reports with matching trip ids. ``trips`` is not read if the table does not exist yet."""
        if not FileSystem(self.spark, self._table).exists(self._table):
            return self.result()
        trip_id = F.col("trip_id")
        ids, stats = scratch.save_and_measure(
            trips.select(trip_id).distinct(),
            shards=F.collect_set(_compute_shard_id()),
            low=F.min(trip_id),
            high=F.max(trip_id),
        )
        pruning_filter = F.col("shard").isin(stats["shards"]) & trip_id.between(
            stats["low"], stats["high"]
        )
        return lookup(
            self._stored().filter(pruning_filter).drop("shard"),
            ids,
            "trip_id",
            "left_semi",
        )


def _compute_shard_id() -> Column:
    return F.pmod(
        truncating_div(F.coalesce("trip_id", F.lit(0)), TRIPS_PER_SHARD),
        F.lit(MAX_SHARDS),
    )
