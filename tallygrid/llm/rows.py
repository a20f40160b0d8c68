"""Helpers for keying documents and passing their columns through an operator without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygrid.operators.skew import SLICES, find_hot_keys

# Composite document key used inside operators: the id, plus a hash that distinguishes texts sharing an id.
DOC_KEY = ("doc", "variant")

# Struct that wraps all input columns so they cannot collide with intermediate columns.
ROW_COLUMN = "row"

SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"

_MAX_DOC_ID = 2**63 - 1


def text_or_empty(text_column: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(text_column).cast("string"), F.lit(""))


def text_bytes(text_column: str = "text") -> Column:
    """Return the text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(text_column).cast("binary")


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Project each document to ``DOC_KEY`` and ``ROW_COLUMN``. A null id is treated as the maximum id."""
    return documents.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID)).alias("doc"),
        F.xxhash64(text_or_empty()).alias("variant"),
        F.struct("*").alias(ROW_COLUMN),
    )


def to_keyed_bytes(documents: DataFrame) -> DataFrame:
    """Project each document to ``DOC_KEY`` and a ``data`` column holding its text as bytes."""
    return to_keyed_rows(documents).select(
        *DOC_KEY, text_bytes(f"{ROW_COLUMN}.text").alias("data")
    )


def unwrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``ROW_COLUMN`` struct and append ``columns``, which replace any fields of the same name."""
    # Compute the new columns first, while the input column names are still out of scope.
    df = df.select(
        ROW_COLUMN, *(column.alias(f"new_{name}") for name, column in columns.items())
    )
    fields = {
        name.lower(): F.col(ROW_COLUMN)[name].alias(name)
        for name in df.schema[ROW_COLUMN].dataType.names
    }
    return df.select(
        *(
            fields | {name: F.col(f"new_{name}").alias(name) for name in columns}
        ).values()
    )


def mark_as_large(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the corpus, so trial and full runs join it the same way."""
    return df.hint("merge")


def with_distribution_hash(df: DataFrame, *key_columns: str | Column) -> DataFrame:
    """Add ``ticket``, a hash of ``key_columns`` for distributing rows evenly.

    The hash depends only on those columns, except for hot keys, which are salted.
    The input is read twice, so pass a scan or a materialized table.
    """
    df = df.withColumn("ticket", F.xxhash64(*key_columns))
    if not (hot_keys := find_hot_keys(df, "ticket")):
        return df
    return (
        hot_keys.scatter(df, "salt")
        .withColumn("ticket", F.col("ticket").bitwiseXOR(F.col("salt")))
        .drop("salt")
    )


def deduplicate_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop duplicate rows for each ``key`` that is too large for one task. Other rows are not shuffled."""
    if not (hot_keys := find_hot_keys(df, key)):
        return df
    marked = hot_keys.mark(df)
    is_hot = F.col(SLICES).isNotNull()
    return marked.filter(~is_hot).union(marked.filter(is_hot).distinct()).drop(SLICES)


def merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``start, end`` ranges for each ``DOC_KEY``."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.select(*DOC_KEY, "start", "end")
        .distinct()
        .withColumn(
            "opening",
            F.when(
                prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")
            ),
        )
        .withColumn("opening", F.max("opening").over(doc_window))
        .groupBy(*DOC_KEY, F.col("opening").alias("start"))
        .agg(F.max("end").alias("end"))
    )


def collect_spans(ranges: DataFrame) -> DataFrame:
    """Collect the disjoint ranges of each ``DOC_KEY`` into one row with a sorted ``spans`` array."""
    return ranges.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end")))
        .cast(SPANS_TYPE)
        .alias("spans")
    )


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``data``. The spans must be sorted, disjoint byte ranges of ``SPANS_TYPE``."""
    starts = F.array_prepend(spans["end"], F.lit(0).cast("bigint"))
    ends = F.array_append(spans["start"], F.octet_length(data).cast("bigint"))

    def concat_gaps(full_data: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            return F.substr(
                full_data, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        # array_join only accepts strings, but these casts preserve the bytes even if they are not valid UTF-8.
        return F.array_join(F.zip_with(starts, ends, extract_gap), "").cast("binary")

    return F.when(
        F.size(spans) > 0, F.transform(F.array(data), concat_gaps)[0]
    ).otherwise(data)


def span_bytes(spans: Column) -> Column:
    """Return the total number of bytes covered by disjoint ``spans``."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
