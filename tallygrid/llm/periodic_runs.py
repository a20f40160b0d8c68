"""Detect and collapse periodic runs: consecutive repeats of a word sequence, as produced by looping generators."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygrid.llm.arrays import (
    list_array,
    merge_ranges,
    factorize,
    steps,
    struct_array,
)
from tallygrid.llm.basic_factors import find_runs
from tallygrid.llm.rows import ROW_COLUMN, SPANS_TYPE, unwrap_rows, remove_spans
from tallygrid.llm.words import TokenizedTexts, build_translation_table

RUNS_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"

_CASE_SENSITIVE_FOLDING = build_translation_table(lower_case=False)


@dataclass(frozen=True)
class RunRule:
    """Thresholds for reporting a run: at least ``min_periods`` full periods and ``min_words`` words.

    With ``min_periods=2``, a sentence or paragraph pasted twice in a row also counts as a run.
    """

    min_periods: int = 4
    min_words: int = 6

    def __post_init__(self) -> None:
        if self.min_periods < 2:
            raise ValueError("a run must have at least two periods")


def collapse_periodic_runs(
    documents: DataFrame, rule: RunRule = RunRule()
) -> DataFrame:
    """List the periodic ``runs`` in each ``text`` and collapse each run to its first period.

    Words are split on ASCII whitespace and compared without normalization. A run is a maximal word
    sequence with a smallest ``period``: neither adjacent word extends it. ``start`` is the index of its
    first word and ``length`` is its word count. Runs may overlap or nest, and are sorted by start, then
    period. ``removed`` lists the removed byte ranges, each including its trailing whitespace.

    Both columns replace existing columns of the same name; all others pass through. Rows, including
    duplicates, are processed independently and without a shuffle. Null texts stay null, and null or
    empty texts have no runs. Each text is searched in full for periods of any length: n words need at
    most about 4 n log2(n) bytes of task memory, and far less if they do not repeat.
    """
    data = F.col("text").cast("string").cast("binary")
    passthrough = F.struct("*").withField("text", F.lit(""))
    rows = documents.select(passthrough.alias(ROW_COLUMN), data.alias("data"))
    schema = StructType(
        [*rows.schema, *StructType.fromDDL(f"runs {RUNS_TYPE}, removed {SPANS_TYPE}")]
    )
    runs_df = rows.mapInArrow(partial(_with_runs, rule=rule), schema)
    removed = F.col("removed")
    return unwrap_rows(
        runs_df,
        text=remove_spans(F.col("data"), removed).cast("string"),
        runs=F.col("runs"),
        removed=removed,
    )


def most_repetitive_run(runs: Column) -> Column:
    """Return the run with the highest length-to-period ratio in a ``RUNS_TYPE`` array, or null if there is none.

    Ratios are compared exactly, and ties go to the first run.
    """

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repetitive)


def _with_runs(
    batches: Iterator[pa.RecordBatch], rule: RunRule
) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches, "data"):
        words = TokenizedTexts.of(batch["data"], _CASE_SENSITIVE_FOLDING)
        row_ids = words.owners()
        symbols = factorize(row_ids << 32 | factorize(words.spelled()))
        starts, periods, lengths = find_runs(symbols, rule.min_periods, rule.min_words)
        runs = struct_array(
            start=starts - words.offsets[row_ids[starts]],
            length=lengths,
            period=periods,
        )
        span_starts, span_stops = merge_ranges(starts + periods, starts + lengths)
        removed_spans = struct_array(
            start=words.byte_offsets(span_starts, row_ids[span_starts]),
            end=words.byte_offsets(span_stops, row_ids[span_starts]),
        )
        batch = batch.append_column(
            "runs", list_array(runs, np.searchsorted(starts, words.offsets))
        )
        yield batch.append_column(
            "removed",
            list_array(removed_spans, np.searchsorted(span_starts, words.offsets)),
        )
