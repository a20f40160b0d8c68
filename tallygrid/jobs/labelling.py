"""Label propagation that checkpoints each round so a run can be resumed or extended."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.operators.graph.labels import (
    validate_rounds,
    first_round,
    initial_state,
    next_round,
    pin_edges,
)
from tallygrid.storage.tables import load_table, save_table
from tallygrid.storage.work_folder import WorkFolder


class CheckpointedLabelling:
    """Label propagation with edges and per-round labels checkpointed as tables in a work folder."""

    def __init__(self, work: WorkFolder) -> None:
        self._work = work

    def has_graph(self) -> bool:
        return self._work.finished("edges") is not None

    def save_graph(self, edges: DataFrame) -> None:
        """Checkpoint the edges unless a graph is already saved. Later steps need no other input."""
        typed_edges = edges.select(
            F.col("src").cast("bigint"), F.col("dst").cast("bigint")
        )
        self._work.run("edges", partial(save_table, typed_edges))

    def rounds_done(self) -> int:
        """Return the number of the last fully checkpointed round."""
        completed_rounds = 0
        while self._work.finished(_stage_name(completed_rounds + 1)):
            completed_rounds += 1
        return completed_rounds

    def labels_after(self, rounds: int) -> DataFrame:
        """Return ``id, label`` after ``rounds`` total rounds, running only those not yet checkpointed."""
        validate_rounds(rounds)
        if not self.has_graph():
            raise FileNotFoundError("the work folder holds no graph")
        edges = self._load("edges", "src bigint, dst bigint")
        if rounds == 0:
            return initial_state(edges).drop("age")
        self._save_round(1, first_round(edges))
        completed_rounds = self.rounds_done()
        if completed_rounds < rounds:
            with pin_edges(edges) as pinned_edges:
                for round_no in range(completed_rounds + 1, rounds + 1):
                    self._save_round(
                        round_no,
                        next_round(pinned_edges, self._load_round(round_no - 1)),
                    )
        return self._load_round(rounds).drop("age")

    def _save_round(self, round_no: int, state: DataFrame) -> None:
        checkpoint_df = state.withColumn("round_no", F.lit(round_no))
        self._work.run(_stage_name(round_no), partial(save_table, checkpoint_df))

    def _load_round(self, round_no: int) -> DataFrame:
        return self._load(_stage_name(round_no), "id bigint, label bigint, age int")

    def _load(self, stage: str, schema: str) -> DataFrame:
        return load_table(self._work.spark, self._work.finished(stage), schema)


def _stage_name(round_no: int) -> str:
    return f"round-{round_no:05d}"
