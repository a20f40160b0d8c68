"""Summary statistics for measures with an integer key ``k`` and a double value ``v``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numeric import (
    finite_or_null,
    truncating_div,
    sample_stddev,
    normalize_negative_zero,
)
from tallygrid.operators.ordering import values_at_ranks
from tallygrid.storage.scratch import materialize_with_metrics


def key_statistics(measures: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact median of each key's finite values.

    Null keys form one group. ``n_rows`` also counts the rows without a finite value.
    """
    values = measures.select(
        "k", normalize_negative_zero(finite_or_null(F.col("v"))).alias("v")
    )
    stats = values.groupBy("k").agg(
        F.count("*").alias("n_rows"),
        F.count("v").alias("n_values"),
        F.avg("v").alias("mean"),
        sample_stddev("v").alias("stddev"),
        F.min("v").alias("min_v"),
        F.max("v").alias("max_v"),
    )
    count = F.col("weight_total")
    ranks = {"low": truncating_div(count + 1, 2), "high": truncating_div(count + 2, 2)}
    low, high = F.col("low"), F.col("high")
    medians = values_at_ranks(values, "k", "v", ranks).select(
        F.col("k").alias("median_k"),
        F.when(low == high, low).otherwise(low / 2 + high / 2).alias("median"),
    )
    joined = stats.join(medians, F.col("k").eqNullSafe(F.col("median_k")), "left")
    return joined.select(
        "k", "n_rows", "n_values", "mean", "stddev", "min_v", "median", "max_v"
    )


def heavy_keys(df: DataFrame, key: str = "k", min_fraction: float = 0.01) -> DataFrame:
    """Find heavy hitters: keys in at least ``min_fraction`` of the rows with a non-null key.

    A fixed-size frequent-items sketch yields at most ``2 / min_fraction`` candidates with no false negatives.
    A second pass counts only those, so other keys are not shuffled and ``n_estimate`` is in fact exact.
    """
    keys = df.select(key).dropna()
    candidates = keys.freqItems([key], min_fraction / 2).first()[0]
    candidate_key = F.when(F.col(key).isin(candidates), F.col(key))
    counts = keys.groupBy(candidate_key.alias(key)).agg(
        F.count("*").alias("n_estimate")
    )
    counts, metrics = materialize_with_metrics(
        counts, "heavy-keys", n=F.sum("n_estimate")
    )
    counts_with_total = counts.dropna().withColumn(
        "n_total", F.lit(metrics["n"]).cast("bigint")
    )
    return counts_with_total.filter(
        F.col("n_estimate") / F.col("n_total") >= min_fraction
    )
