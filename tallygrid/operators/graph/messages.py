"""Synchronous message passing along edges for a small number of rounds. For many rounds, see ``frontier``.

A vertex's state includes its ``id`` and an ``age``, the number of rounds since it last changed. Only
vertices of age 0 send messages to their neighbours. The links must include a self-loop at every vertex;
see ``edges.add_self_loops``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.operators.skew import PinnedTable

# Number of rounds that run as one plan before the state is written to truncate its lineage.
CHECKPOINT_INTERVAL = 5


def pin_links(links: DataFrame) -> PinnedTable:
    """Deduplicate and pin the links for repeated calls to ``aggregate_messages``."""
    return PinnedTable(links, "src", distinct=True)


def aggregate_messages(
    links: PinnedTable, state: DataFrame, aggregates: Sequence[Column]
) -> DataFrame:
    """Run one round, aggregating each vertex's own state with its incoming messages."""
    messages = links.join(state.withColumnRenamed("id", "src"))
    active_messages = messages.filter(
        (F.col("age") == 0) | (F.col("src") == F.col("dst"))
    )
    return active_messages.groupBy(F.col("dst").alias("id")).agg(*aggregates)


def own(column: str) -> Column:
    """Return the vertex's own previous value within ``aggregate_messages``, or null if it had no state yet."""
    return F.max(F.when(F.col("src") == F.col("dst"), F.col(column)))
