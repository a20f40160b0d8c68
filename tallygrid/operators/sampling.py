"""Deterministic stratified sampling that depends only on the seed and the data, not on partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallygrid.functions.numeric import hash_uniform


def stratified_sample(
    df: DataFrame, stratum_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum, or all rows if it has fewer, uniformly and without replacement.

    ``weight`` is the number of rows in the stratum that each sampled row represents.

    Each row is hashed to an exponentially distributed arrival time, and the earliest rows are selected.
    Duplicate rows would share a hash, so they are counted first. For n duplicates, the first interarrival
    time is scaled by 1/n, the next by 1/(n-1), and so on. Duplicates are expanded only for rows whose
    first occurrence was selected.
    """
    n_copies = F.col("_copies")
    copy_index = F.col("_turn")
    interarrival_time = -F.log(hash_uniform(seed, copy_index, *df.columns)) / (
        n_copies - copy_index
    )

    def take_earliest(arrivals: DataFrame) -> DataFrame:
        # Spark applies this limit within each task before shuffling by stratum.
        row_number = F.row_number().over(
            Window.partitionBy(stratum_col).orderBy("_arrival", *df.columns)
        )
        return arrivals.withColumn("_place", row_number).filter(
            F.col("_place") <= sample_size
        )

    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    candidates = take_earliest(
        row_counts.withColumn("_turn", F.lit(0)).withColumn(
            "_arrival", interarrival_time
        )
    )
    copy_indices = F.sequence(
        F.lit(0), F.least(n_copies, F.lit(sample_size)).cast("int") - 1
    )
    arrival_time = F.sum(interarrival_time).over(
        Window.partitionBy(*df.columns).orderBy(copy_index)
    )
    sample = take_earliest(
        candidates.withColumn("_turn", F.explode(copy_indices)).withColumn(
            "_arrival", arrival_time
        )
    )
    weights = df.groupBy(F.col(stratum_col).alias("_stratum")).agg(
        F.greatest(F.count("*") / sample_size, F.lit(1.0)).alias("weight")
    )
    weighted_sample = sample.join(
        weights, F.col(stratum_col).eqNullSafe(F.col("_stratum"))
    )
    return weighted_sample.select(*df.columns, "weight")
