"""Minimum-label propagation along directed edges.

Every declared vertex starts with its own id as label. Each round synchronously updates every vertex to
the minimum of its own label and those of its in-neighbours. After r rounds a label is therefore the
smallest declared id that reaches the vertex in at most r hops. The id of a vertex that appears only
as a destination is never a label.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallygrid.operators.graph.edges import ENDPOINT_COLUMNS, add_self_loops
from tallygrid.operators.graph.frontier import (
    LabelSearch,
    to_unit_links,
    settle,
    add_shortcuts,
)
from tallygrid.operators.graph.messages import (
    CHECKPOINT_INTERVAL,
    own,
    pin_links,
    aggregate_messages,
)
from tallygrid.operators.relational import group_count, group_min, union_all
from tallygrid.operators.skew import PinnedTable, lookup, lookup_each
from tallygrid.storage.scratch import ScratchSpace, materialize

DEFAULT_ROUNDS = 5


def seed_labels(edges: DataFrame) -> DataFrame:
    """Return each declared vertex ``id``, with that id as its ``label``."""
    return (
        edges.select(F.col("src").alias("id"))
        .distinct()
        .withColumn("label", F.col("id"))
    )


def send_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Emit one ``id, label`` message along every edge whose source has a label."""
    senders = labels.select(F.col("id").alias("src"), "label")
    return lookup(edges.dropna(), senders, "src").select(
        F.col("dst").alias("id"), "label"
    )


def propagate_step(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the labels after a single round. For multiple rounds, ``propagate_labels`` is cheaper."""
    return group_min(union_all(labels, send_labels(labels, edges)), "id", "label")


def pin_edges(edges: DataFrame) -> PinnedTable:
    """Add self-loops and pin the edges for repeated calls to ``next_round``."""
    return pin_links(add_self_loops(edges))


def initial_state(edges: DataFrame) -> DataFrame:
    """Return the initial state: ``id``, ``label`` and ``age``, the number of rounds since the label changed."""
    return seed_labels(edges).withColumn("age", F.lit(0))


def first_round(edges: DataFrame) -> DataFrame:
    """Return the state after one round. Every label is still its sender's id, so no join is needed."""
    messages = edges.select(
        F.explode(F.array("src", "dst")).alias("id"), F.col("src").alias("label")
    )
    labels = group_min(messages.dropna(), "id", "label")
    return labels.withColumn("age", (F.col("label") == F.col("id")).cast("int"))


def next_round(links: PinnedTable, state: DataFrame) -> DataFrame:
    """Advance the state by one round, preserving any extra columns of each vertex."""
    extra_cols = [name for name in state.columns if name not in ("id", "label", "age")]
    return aggregate_messages(
        links,
        state,
        [*_min_label_aggregates(), *(own(name).alias(name) for name in extra_cols)],
    )


def validate_rounds(rounds: int) -> None:
    """Raise ``ValueError`` if the number of rounds is negative."""
    if rounds < 0:
        raise ValueError(f"the number of rounds must not be negative, but is {rounds}")


def propagate_labels(edges: DataFrame, rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """Return the ``label`` of every vertex ``id`` after the given number of rounds."""
    validate_rounds(rounds)
    state = first_round(edges) if rounds else initial_state(edges)
    if rounds <= 1:
        return state.drop("age")
    with pin_edges(edges) as links, ScratchSpace(
        edges.sparkSession, "labels"
    ) as scratch:
        for round_no in range(2, rounds + 1):
            state = next_round(links, state)
            if round_no % CHECKPOINT_INTERVAL == 0 or round_no == rounds:
                state, metrics = scratch.advance(
                    state, active=F.count_if(F.col("age") == 0)
                )
                if not metrics["active"]:
                    break
        scratch.keep_last()
    return state.drop("age")


def propagate_until_converged(edges: DataFrame) -> DataFrame:
    """Return the converged labels, with the number of ``hops`` from each label's seed vertex."""
    with ScratchSpace(edges.sparkSession, "shortcuts") as scratch:
        return settle(
            add_shortcuts(to_unit_links(edges), scratch), seed_labels(edges)
        ).drop("parent")


def round_progress(edges: DataFrame) -> DataFrame:
    """Report changed vertices, distinct labels and largest group size per round, up to the first with no changes.

    Updates are aggregated into per-label sizes in batches of a few rounds, and then discarded.
    """
    spark = edges.sparkSession
    seeds = seed_labels(edges)
    sizes = seeds.select("label", F.lit(1).alias("size"))
    report = []
    n_changed = None
    with LabelSearch(
        to_unit_links(edges), seeds, CHECKPOINT_INTERVAL
    ) as search, ScratchSpace(spark, "sizes") as scratch:
        while n_changed != 0:
            frontiers, counts = [], []
            while len(frontiers) < CHECKPOINT_INTERVAL and n_changed != 0:
                n_changed = search.advance()
                frontiers.append(search.frontier)
                counts.append((search.round_no, n_changed))
            sizes, round_stats = _tally(sizes, frontiers, scratch)
            report += [
                (*count, *stats)
                for count, stats in zip(counts, round_stats)
                if stats.n_labels
            ]
    columns = list(np.array(report, np.int64).reshape(-1, 4).T)
    table = pa.table(
        columns, names=["round_no", "n_changed", "n_labels", "largest_size"]
    )
    return spark.createDataFrame(table).withColumn(
        "round_no", F.col("round_no").cast("int")
    )


def label_links(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Contract the graph by label, returning each label pair's distinct edge count and both labels' sizes."""
    label_pair = ("src_label", "dst_label")
    links = lookup_each(
        edges.filter(F.col("src") != F.col("dst")), labels, ENDPOINT_COLUMNS
    )
    cross_label_links = links.filter(
        F.col("src_label") != F.col("dst_label")
    ).distinct()
    counts = cross_label_links.groupBy(*label_pair).agg(F.count("*").alias("n_edges"))
    counts = materialize(counts, "label-links")
    sizes = [
        F.col(f"{endpoint}_label_size").alias(f"{endpoint}_size")
        for endpoint in ENDPOINT_COLUMNS
    ]
    counts_with_sizes = lookup_each(counts, group_count(labels, "label"), label_pair)
    return counts_with_sizes.select(*label_pair, "n_edges", *sizes)


def _min_label_aggregates() -> list[Column]:
    label = F.min("label")
    age = F.when(label == own("label"), F.max("age") + 1).otherwise(0)
    return [label.alias("label"), age.alias("age")]


def _tally(
    sizes: DataFrame, frontiers: list[DataFrame], scratch: ScratchSpace
) -> tuple[DataFrame, list[Row]]:
    """Return the label sizes after a batch of rounds, and the label count and maximum size for each round."""
    size_deltas = F.stack(
        F.lit(2), "state.label", F.lit(1), "old_label", F.lit(-1)
    ).alias("label", "size")
    updates = [
        frontier.select(size_deltas, F.lit(step).alias("step"))
        for step, frontier in enumerate(frontiers)
    ]
    size_cols = [f"size_{step}" for step in range(len(frontiers))]
    running_totals = [
        F.sum(F.when(F.col("step") <= step, F.col("size"))).alias(name)
        for step, name in enumerate(size_cols)
    ]
    history, metrics = scratch.advance(
        union_all(sizes.withColumn("step", F.lit(0)), *updates)
        .dropna()
        .groupBy("label")
        .agg(*running_totals),
        **{
            name: F.struct(F.count_if(F.col(name) > 0).alias("n_labels"), F.max(name))
            for name in size_cols
        },
    )
    latest_sizes = history.select("label", F.col(size_cols[-1]).alias("size")).filter(
        F.col("size") > 0
    )
    return latest_sizes, [metrics[name] for name in size_cols]
