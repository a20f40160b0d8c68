"""Validate raw matrix entries and deduplicate them to one value per cell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numeric import (
    is_false_or_null,
    is_finite,
    normalize_negative_zero,
)


def is_valid_entry() -> Column:
    """Return a predicate matching entries with non-negative indices and a finite value."""
    return (F.col("i") >= 0) & (F.col("j") >= 0) & is_finite(F.col("v"))


def invalid_entries(entries: DataFrame) -> DataFrame:
    """Return the entries that fail validation, which all operators ignore."""
    return entries.filter(is_false_or_null(is_valid_entry()))


def to_cells(entries: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate valid entries to one per position, for each matrix identified by ``group_cols``.

    Duplicates are never summed. The minimum value is kept, so the result does not depend on row order.
    """
    min_value = normalize_negative_zero(F.min("v"))
    return (
        entries.filter(is_valid_entry())
        .groupBy(*group_cols, "i", "j")
        .agg(min_value.alias("v"))
    )


def to_audited_cells(entries: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate like ``to_cells``, adding each cell's entry count and a flag for conflicting values."""
    return (
        entries.filter(is_valid_entry())
        .groupBy(*group_cols, "i", "j")
        .agg(
            normalize_negative_zero(F.min("v")).alias("v"),
            F.count("*").alias("n_lines"),
            (F.min("v") != F.max("v")).alias("conflicting"),
        )
    )


def get_latest_cells(versions: DataFrame) -> DataFrame:
    """Return the latest ``matrix, i, j, v, updated_at`` row for each cell, breaking ties by smallest value."""
    latest = F.max(F.struct("updated_at", (-F.col("v")).alias("negated")))
    return versions.groupBy("matrix", "i", "j").agg(
        normalize_negative_zero(-latest.negated).alias("v"),
        latest.updated_at.alias("updated_at"),
    )
