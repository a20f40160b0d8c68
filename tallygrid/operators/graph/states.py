"""State storage for long-running iterative algorithms that update only a few vertices per round."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.operators.relational import union_all
from tallygrid.operators.skew import PinnedTable
from tallygrid.storage.scratch import ScratchSpace

# Below this many inactive rows, shuffling them every round is cheaper than fetching them on demand.
MIN_ROWS_TO_SET_ASIDE = 50_000


class VertexStateStore:
    """Stores one or more rows per vertex ``id``. Its tables and cache are released when the ``with`` block exits.

    Each round shuffles and writes only the working set of recently used vertices. The others are evicted to a
    pinned table and reloaded when they receive a message.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._rounds = ScratchSpace(spark, "round")
        self._rests = ScratchSpace(spark, "at-rest")
        self._cache = ExitStack()
        self._recent: DataFrame | None = None
        self._resting: PinnedTable | None = None
        self._n_resting = self._idle_rows_moved = 0

    def __enter__(self) -> VertexStateStore:
        return self

    def __exit__(self, *exc_info: object) -> None:
        with self._rounds, self._rests:
            self._cache.close()

    def around(self, messages: DataFrame) -> DataFrame:
        """Return the working set, plus the rows of any evicted vertex whose ``id`` is in ``messages``."""
        if self._resting is None:
            return self._recent
        ids_to_load = (
            messages.select("id").distinct().join(self._recent, "id", "left_anti")
        )
        return union_all(self._recent, self._resting.join(ids_to_load))

    def advance(
        self, state_df: DataFrame, is_active: Column, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Save new rows for the vertices from ``around``. Return the active rows and the metrics, including ``n_active``.

        ``is_active`` must be the same for all rows of a vertex.
        """
        counts = {"n_active": F.count_if(is_active), "n_idle": F.count_if(~is_active)}
        self._recent, observed = self._rounds.advance(state_df, **counts, **metrics)
        self._idle_rows_moved += observed["n_idle"]
        # Eviction rewrites all evicted rows, so defer it until shuffling the inactive rows has cost as much.
        is_mostly_idle = observed["n_active"] and observed["n_idle"] >= max(
            4 * observed["n_active"], MIN_ROWS_TO_SET_ASIDE
        )
        if is_mostly_idle and self._idle_rows_moved >= self._n_resting:
            inactive, write_metrics = self._rests.save_and_measure(
                self.all_rows().filter(~is_active), n=F.count("*")
            )
            self._cache.close()
            self._rests.remove_all_but(newest=1)
            self._resting = self._cache.enter_context(PinnedTable(inactive, "id"))
            self._recent, self._n_resting, self._idle_rows_moved = (
                self._recent.filter(is_active),
                write_metrics["n"],
                0,
            )
        return self._recent.filter(is_active), observed

    def all_rows(self) -> DataFrame:
        """Return the current rows of all vertices."""
        if self._resting is None:
            return self._recent
        return union_all(
            self._recent, self._resting.rows.join(self._recent, "id", "left_anti")
        )
