"""Aggregate per-block counts across a corpus and send each block the global ranks of its entries.

Each block hash-partitions its entries into buckets (the ``lot`` column), which tasks then aggregate. Ranks are
returned in the order the entries were sent, so the entries themselves are never shuffled back.

A common word has an entry in every block. When that fan-in is too high for one task, the blocks are split
into ``n_squads`` sender groups, each with its own buckets. Those buckets forward their partial sums in a tree
aggregation with as many levels as needed, so a bucket's row and entry counts do not grow with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.arrays import list_array, run_starts, mix64
from tallygrid.llm.counting import compress_ints, decompress_ints
from tallygrid.operators.ordering import with_prefix_sum
from tallygrid.partitioning import get_shuffle_partitions
from tallygrid.storage.scratch import ScratchSpace

# Approximate maximum fan-in of a bucket, in blocks or upstream buckets.
SENDERS_PER_LOT = 2**13

type Row = pa.RecordBatch | pa.Table


class EntryCounts(NamedTuple):
    """A sender's distinct ``entries`` as columns; ``rows`` holds the entry index for each position in ``places``."""

    entries: dict[str, pa.Array | np.ndarray]
    places: np.ndarray
    rows: np.ndarray


class EntryCounter(Protocol):
    """Counts one kind of entry in a block's ``columns``. ``fields`` is the entry schema and must include ``count``."""

    columns: tuple[str, ...]
    fields: dict[str, str]

    def tally(self, block: Row) -> EntryCounts:
        """Count the block's entries and return them in a deterministic order."""

    def hashes(self, entries: dict) -> np.ndarray:
        """Return a partitioning hash per entry. Entries that are aggregated together must hash equally."""

    def add_up(self, **entries: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct entries as structs with summed counts, and each input entry's index in that result."""


def estimate_max_senders(n_blocks: int) -> int:
    """Estimate the maximum number of senders per bucket."""
    return min(n_blocks, SENDERS_PER_LOT)


def single_row_list_array(values: pa.Array) -> pa.Array:
    """Wrap ``values`` in a list array with a single row."""
    return list_array(values, [0, len(values)])


class FrequencyRanking:
    """Ranks entries occurring at least ``min_count`` times in the materialized blocks, from 1 by descending count."""

    def __init__(
        self,
        blocks: DataFrame,
        n_blocks: int,
        counter: EntryCounter,
        min_count: int,
        scratch: ScratchSpace,
    ) -> None:
        self._hops: list[tuple[_Exchange, DataFrame, DataFrame]] = []
        senders = blocks
        for exchange in _plan_exchanges(
            counter, n_blocks, get_shuffle_partitions(blocks.sparkSession)
        ):
            buckets = scratch.save(
                exchange.add_up(senders, min_count if exchange.n_squads == 1 else 1)
            )
            self._hops.append((exchange, senders, buckets))
            senders = buckets
        self._ranked = scratch.save(_ranked(senders))

    @property
    def entries(self) -> DataFrame:
        """The counter's ``fields`` and the ``rank`` of each frequent entry."""
        return self._ranked.drop("lot", "slot")

    def ranked_blocks(self) -> DataFrame:
        """Return each ``block`` with its ``stream`` re-encoded as entry ranks, with a 0 marking each gap."""
        ranked = self._ranked
        for exchange, senders, buckets in reversed(self._hops):
            ranked = exchange.with_ranks(senders, buckets, ranked)
        return ranked


def _plan_exchanges(
    counter: EntryCounter, n_blocks: int, min_buckets: int
) -> Iterator[_Exchange]:
    """Yield one exchange per aggregation level until one sender group remains. Each has about ``n_blocks`` buckets."""
    n_groups = math.ceil(n_blocks / SENDERS_PER_LOT)
    yield (
        prev := _Exchange(
            counter, n_groups, math.ceil(max(n_blocks, min_buckets) / n_groups)
        )
    )
    while prev.n_squads > 1:
        n_groups = math.ceil(prev.n_squads / SENDERS_PER_LOT)
        # Use a multiple of the previous bucket count so each upstream bucket feeds only a few downstream ones.
        yield (
            prev := _RelayExchange(
                counter,
                n_groups,
                prev.n_lots * math.ceil(prev.n_squads / n_groups),
                prev.n_lots,
            )
        )


@dataclass(frozen=True)
class _Exchange:
    """Shuffles entries from blocks into ``n_lots`` buckets per sender group, and routes their ranks back."""

    counter: EntryCounter
    n_squads: int
    n_lots: int

    _RANKED = "block bigint, stream binary"

    def add_up(self, senders: DataFrame, min_count: int) -> DataFrame:
        """Aggregate to one row per bucket, with its ``frequent`` entries and ``slots`` mapping each input to them.

        Slots are 1-based, with 0 for an infrequent entry. They are ordered by ``senders``, with ``n_entries`` each.
        """
        fields = self.counter.fields.items()
        arrays_ddl = ", ".join(
            f"{name} array<{data_type}>" for name, data_type in fields
        )
        entry_ddl = ",".join(f"{name}:{data_type}" for name, data_type in fields)
        partitioned = self._read(senders).mapInArrow(
            self._deal, f"sender bigint, lot bigint, {arrays_ddl}"
        )
        return partitioned.groupBy("lot").applyInArrow(
            lambda messages: self._add_up_lot(messages, min_count),
            f"lot bigint, frequent array<struct<{entry_ddl}>>, slots binary, senders array<bigint>, n_entries array<int>",
        )

    def with_ranks(
        self, senders: DataFrame, buckets: DataFrame, ranked: DataFrame
    ) -> DataFrame:
        """Propagate the ``rank`` of each ``(lot, slot)`` back to every sender of that entry."""
        by_bucket = (
            buckets.drop("frequent")
            .groupBy("lot")
            .cogroup(ranked.select("lot", "slot", "rank").groupBy("lot"))
        )
        responses = by_bucket.applyInArrow(
            _build_rank_response, "sender bigint, lot bigint, ranks array<bigint>"
        )
        by_sender = (
            self._read(senders).groupBy("sender").cogroup(responses.groupBy("sender"))
        )
        return by_sender.applyInArrow(
            lambda sender, ranks: self._receive(sender, ranks), self._RANKED
        )

    def _read(self, blocks: DataFrame) -> DataFrame:
        return blocks.select(F.col("block").alias("sender"), *self.counter.columns)

    def _tally(self, block: Row) -> EntryCounts:
        return self.counter.tally(block)

    def _squad(self, block: int) -> int:
        return int(mix64(np.array([block]))[0]) % self.n_squads

    def _rewrite(self, block: int, places: np.ndarray, ranks: np.ndarray) -> pa.Table:
        stream = np.zeros(places.max(initial=0) + 1, np.int64)
        stream[places] = ranks
        # Collapse runs of zeros, since a single 0 is enough to separate two phrases.
        keep_mask = (stream > 0) | (np.roll(stream, 1) > 0)
        return pa.table(
            {"block": [block], "stream": [compress_ints(stream[keep_mask])]}
        )

    def _tally_by_lot(self, sender: Row) -> tuple[EntryCounts, np.ndarray, np.ndarray]:
        """Return the sender's counts, the send order of its entries, and their bucket ids within its group."""
        counts = self._tally(sender)
        buckets = (self.counter.hashes(counts.entries) % np.uint64(self.n_lots)).view(
            np.int64
        )
        sorted_keys = np.sort(buckets << 32 | np.arange(len(buckets)))
        return counts, sorted_keys & (2**32 - 1), sorted_keys >> 32

    def _deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sender in enumerate(batch["sender"].to_pylist()):
                counts, order, buckets = self._tally_by_lot(batch[row : row + 1])
                starts = run_starts(buckets)
                offsets = np.append(starts, len(buckets))
                arrays = {
                    name: list_array(values.take(order), offsets)
                    for name, values in counts.entries.items()
                }
                target_buckets = buckets[starts] + self._squad(sender) * self.n_lots
                yield pa.record_batch(
                    {
                        "sender": np.full(len(starts), sender),
                        "lot": target_buckets,
                        **arrays,
                    }
                )

    def _add_up_lot(self, messages: pa.Table, min_count: int) -> pa.Table:
        arrays = {name: messages[name].combine_chunks() for name in self.counter.fields}
        sums, entry_indices = self.counter.add_up(
            **{name: values.flatten() for name, values in arrays.items()}
        )
        is_frequent = sums.field("count").to_numpy() >= min_count
        return pa.table(
            {
                "lot": messages["lot"][:1],
                "frequent": single_row_list_array(sums.filter(is_frequent)),
                "slots": [
                    compress_ints((np.cumsum(is_frequent) * is_frequent)[entry_indices])
                ],
                "senders": single_row_list_array(messages["sender"].combine_chunks()),
                "n_entries": single_row_list_array(arrays["count"].value_lengths()),
            }
        )

    def _receive(self, sender: pa.Table, responses: pa.Table) -> pa.Table:
        counts, order, _ = self._tally_by_lot(sender)
        ranks = np.empty(len(order), np.int64)
        ranks[order] = (
            responses.sort_by("lot")["ranks"].combine_chunks().flatten().to_numpy()
        )
        return self._rewrite(
            sender["sender"][0].as_py(), counts.places, ranks[counts.rows]
        )


@dataclass(frozen=True)
class _RelayExchange(_Exchange):
    """A higher aggregation level whose senders are the previous level's buckets, ``n_earlier_lots`` per group."""

    n_earlier_lots: int

    _RANKED = "lot bigint, slot bigint, rank bigint"

    def _read(self, buckets: DataFrame) -> DataFrame:
        return buckets.select(F.col("lot").alias("sender"), "frequent")

    def _tally(self, lot: Row) -> EntryCounts:
        sums = lot["frequent"][0].values
        entry_indices = np.arange(len(sums))
        return EntryCounts(
            {name: sums.field(name) for name in self.counter.fields},
            entry_indices + 1,
            entry_indices,
        )

    def _squad(self, lot: int) -> int:
        return lot // self.n_earlier_lots % self.n_squads

    def _rewrite(self, lot: int, slots: np.ndarray, ranks: np.ndarray) -> pa.Table:
        return pa.table(
            {"lot": np.full(len(slots), lot), "slot": slots, "rank": ranks}
        ).filter(ranks > 0)


def _ranked(buckets: DataFrame) -> DataFrame:
    """Return the frequent entries with their ``lot``, ``slot`` and 1-based ``rank`` by descending count."""
    entries = buckets.select("lot", F.posexplode("frequent").alias("place", "entry"))
    entries = entries.selectExpr(
        "lot", "place + 1 AS slot", "entry.*", "-entry.count AS rarity"
    )
    ranked = with_prefix_sum(entries, ["rarity", "lot", "slot"], F.lit(1), "rank")
    return ranked.withColumn("rank", F.col("rank") + 1).drop("rarity")


def _build_rank_response(lot: pa.Table, ranked: pa.Table) -> pa.Table:
    slots = decompress_ints(lot["slots"][0].as_py())
    ranks = np.zeros(slots.max() + 1, np.int64)
    ranks[ranked["slot"].to_numpy()] = ranked["rank"].to_numpy()
    senders = lot["senders"][0].values
    offsets = np.cumulative_sum(lot["n_entries"][0].values, include_initial=True)
    ranks_by_sender = list_array(ranks[slots], offsets)
    return pa.table(
        {
            "sender": senders,
            "lot": pa.repeat(lot["lot"][0], len(senders)),
            "ranks": ranks_by_sender,
        }
    )
