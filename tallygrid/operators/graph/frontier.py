"""Incremental propagation of minimum labels along shortest paths, with cost proportional to the updates.

A vertex's state is the best candidate it has received, ordered by ``label``, then ``hops``, then
``parent``, its predecessor on the candidate's path. Only the frontier, the vertices whose state
improved in the last round, sends new candidates.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numeric import is_false_or_null
from tallygrid.operators.relational import group_min, union_all
from tallygrid.operators.skew import PinnedTable, lookup
from tallygrid.storage.scratch import ScratchSpace, materialize


def to_unit_links(edges: DataFrame) -> DataFrame:
    """Return the distinct edges, excluding self-loops, with ``length`` 1 and ``via`` set to the source."""
    endpoints = edges.select(F.col("src").cast("bigint"), F.col("dst").cast("bigint"))
    return (
        endpoints.filter("src <> dst")
        .distinct()
        .withColumns({"length": F.lit(1), "via": F.col("src")})
    )


def add_shortcuts(links: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add shortcut links spanning 2, 4, 8 and more hops of each linear chain, using pointer jumping.

    In a chain a path can continue in only one way without backtracking. Shortcuts represent real paths, so
    they preserve distances, but let a search traverse a chain of n vertices in about log n rounds.
    """
    links = scratch.save(links)
    exits = F.array(F.min("dst"), F.max("dst")).alias("exits")
    low_degree = (
        links.groupBy("src")
        .agg(exits, F.count("*").alias("n_exits"))
        .filter("n_exits <= 2")
    )
    next_hops = F.array_except("exits", F.array("src"))
    # Each jump also tracks its ``first`` hop, the ``next`` hop after it, and its minimum vertex id, ``least``.
    jumps = (
        lookup(
            links,
            scratch.save(low_degree.select(F.col("src").alias("dst"), "exits")),
            "dst",
        )
        .filter(F.size(next_hops) == 1)
        .withColumns(
            {"first": F.col("dst"), "next": F.get(next_hops, 0), "least": F.col("dst")}
        )
    )
    levels = [links]
    while True:
        jumps, metrics = scratch.save_and_measure(
            _double_jumps(jumps), n_jumps=F.count("*")
        )
        if not metrics["n_jumps"]:
            return union_all(*levels)
        levels.append(jumps.select(*links.columns))


class LabelSearch:
    """A frontier search from ``id, label`` seeds. Its tables and cache are released when the ``with`` block exits.

    Each round shuffles only the frontier's candidates and the recently updated states. Once most of those
    states are inactive, they are evicted from the working set: each link records the destination state that
    a candidate must improve on, and is pruned if no future candidate can.

    The ``frontier`` of each of the last ``rounds_kept`` rounds stays readable.
    """

    def __init__(
        self, links: DataFrame, seeds: DataFrame, rounds_kept: int = 1
    ) -> None:
        initial_state = _candidate_state("label", "0", "NULL")
        self._recent = seeds.select(
            F.col("id").cast("bigint"), initial_state.alias("state")
        )
        self._links = links.withColumn(
            "to_beat", F.lit(None).cast(self._recent.dtypes[1][1])
        )
        self._rounds_kept = rounds_kept
        self._at_rest: list[DataFrame] = []
        self._idle_rows_moved = 0
        self.round_no = 0

    def __enter__(self) -> LabelSearch:
        with ExitStack() as stack:
            self._rounds, self._graphs, self._rests = (
                stack.enter_context(ScratchSpace(self._links.sparkSession, purpose))
                for purpose in ("round", "links", "at-rest")
            )
            self._cache = stack.enter_context(ExitStack())
            self._pin(self._links)
            self._resources = stack.pop_all()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._resources.close()

    @property
    def frontier(self) -> DataFrame:
        """The ``id``, new ``state`` and ``old_label`` of each vertex updated in the last round."""
        return self._recent.filter("state.is_new")

    def advance(self) -> int:
        """Run one round and return the number of updated vertices."""
        senders = self.frontier.select(
            F.col("id").alias("src"), "state.label", "state.hops"
        )
        self.round_no += 1
        state = _candidate_state("label", "hops + length", "via")
        messages = self._pinned.join(senders).filter(
            is_false_or_null(F.col("to_beat") < state)
        )
        candidates = messages.select("dst", state, "to_beat.label").union(
            self._held().select("*", "state.label")
        )
        best_states = (
            candidates.toDF("id", "state", "old_label")
            .groupBy("id")
            .agg(F.min("state").alias("state"), F.min("old_label").alias("old_label"))
        )
        is_new = F.col("state.is_new")
        self._recent, metrics = self._rounds.save_and_measure(
            best_states,
            n_new=F.count_if(is_new),
            n_idle=F.count_if(~is_new),
            best=F.min(F.when(is_new, F.col("state"))),
        )
        self._rounds.remove_all_but(self._rounds_kept)
        # Eviction shuffles the links, so defer it until shuffling the inactive states has cost as much.
        self._idle_rows_moved += metrics["n_idle"]
        if (
            0 < 4 * metrics["n_new"] <= metrics["n_idle"]
            and 2 * self._idle_rows_moved >= self._n_links
        ):
            self._set_aside(
                _candidate_state(
                    metrics["best"].label, metrics["best"].hops + 1, "NULL"
                )
            )
        return metrics["n_new"]

    def result(self) -> DataFrame:
        """Return ``id, label, hops, parent`` for each vertex reached so far."""
        states = union_all(*self._at_rest, self._held())
        return group_min(states, "id", "state").select("id", "state.*").drop("is_new")

    def _held(self) -> DataFrame:
        return self._recent.select(
            "id", F.col("state").withField("is_new", F.lit(False)).alias("state")
        )

    def _set_aside(self, lower_bound: Column) -> None:
        self._at_rest.append(self._rests.save(self._held()))
        links = lookup(
            self._links, self._at_rest[-1].withColumnRenamed("id", "dst"), "dst", "left"
        )
        links = links.withColumn("to_beat", F.least("to_beat", "state")).drop("state")
        self._pin(links.filter(is_false_or_null(F.col("to_beat") < lower_bound)))
        self._recent, self._idle_rows_moved = self.frontier, 0

    def _pin(self, links: DataFrame) -> None:
        self._cache.close()
        self._links, metrics = self._graphs.advance(links, n=F.count("*"))
        self._n_links = metrics["n"]
        self._pinned = self._cache.enter_context(PinnedTable(self._links, "src"))


def settle(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Run a ``LabelSearch`` to convergence and return the materialized result."""
    with LabelSearch(links, seeds) as search:
        while search.advance():
            pass
        return materialize(search.result(), "settled")


def _double_jumps(jumps: DataFrame) -> DataFrame:
    """Join each jump to its successor. Pairs with the same minimum vertex wrap around a cycle and are dropped."""
    join_condition = F.expr(
        "head.dst = tail.src AND head.next = tail.first AND head.least <> tail.least"
    )
    return (
        jumps.alias("head")
        .join(jumps.alias("tail"), join_condition)
        .selectExpr(
            *("head.src", "head.first", "tail.via", "tail.dst", "tail.next"),
            "head.length + tail.length AS length",
            "least(head.least, tail.least) AS least",
        )
    )


def _candidate_state(label: str | int, hops: str | int, parent: str) -> Column:
    """Build a state struct, ordered field by field. ``is_new`` comes last, so ties keep the existing state."""
    return F.expr(
        f"struct(bigint({label}) AS label, {hops} AS hops, bigint({parent}) AS parent, true AS is_new)"
    )
