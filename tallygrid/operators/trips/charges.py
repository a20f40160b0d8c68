"""Trip charge statistics by distance bucket (trip distance rounded to whole miles)."""

from __future__ import annotations

import operator
import sys
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygrid.functions.numeric import (
    cents,
    is_finite,
    truncating_div,
    round_half_ceiling,
    sample_stddev,
)
from tallygrid.operators.ordering import values_at_ranks
from tallygrid.operators.relational import group_mean, filter_positive_means

# Exclusive upper bound on buckets, which start at 0. Longer distances are treated as meter errors.
BUCKET_LIMIT = 200

_BITS_PER_SCALE = 12

SURCHARGES = ("extra", "mta_tax", "improvement_surcharge")


def in_bucket_range(distance: Column, low: int = 0, high: int = BUCKET_LIMIT) -> Column:
    """Return whether the rounded distance is in ``[low, high)``. NaN evaluates to false.

    Compares the raw distance so the predicate can be pushed down to the Parquet scan.
    """
    return (distance >= low - 0.5) & (distance < high - 0.5)


def distance_bucket(distance: Column, low: int = 0, high: int = BUCKET_LIMIT) -> Column:
    """Return the rounded distance, or null if it is out of range."""
    return F.when(in_bucket_range(distance, low, high), round_half_ceiling(distance))


def with_bucket(
    df: DataFrame, distance_col: str, low: int = 0, high: int = BUCKET_LIMIT
) -> DataFrame:
    """Filter to rows where ``distance_col`` is in range and add a ``bucket`` column."""
    in_range_df = df.filter(in_bucket_range(F.col(distance_col), low, high))
    return in_range_df.withColumn("bucket", round_half_ceiling(F.col(distance_col)))


def get_priced_trips(trips: DataFrame) -> DataFrame:
    """Return trips with a finite total amount and an in-range distance, adding a ``bucket`` column."""
    return with_bucket(trips.filter(is_finite(F.col("total_amount"))), "trip_distance")


def mean_by_distance(trips: DataFrame, *, positive_only: bool = True) -> DataFrame:
    """Compute the ``mean`` total amount per ``bucket``, keeping only positive means by default."""
    means = group_mean(get_priced_trips(trips), ["bucket"], "total_amount").select(
        "bucket", "mean"
    )
    return filter_positive_means(means) if positive_only else means


def bucket_totals(
    priced_trips: DataFrame, *group_cols: Column | str, amount: str = "total_amount"
) -> DataFrame:
    """Compute ``n_trips`` and ``total`` per bucket. Unlike means, these partial aggregates can be merged."""
    return priced_trips.groupBy(*group_cols, "bucket").agg(
        F.count("*").alias("n_trips"), F.sum(amount).alias("total")
    )


def positive_means(totals: DataFrame) -> DataFrame:
    """Merge partial totals into ``bucket, n_trips, mean``, keeping only positive means."""
    n_trips = F.sum("n_trips")
    means = totals.groupBy("bucket").agg(
        n_trips.alias("n_trips"), (F.sum("total") / n_trips).alias("mean")
    )
    return filter_positive_means(means)


def retractable_totals(priced_trips: DataFrame, sign: int = 1) -> DataFrame:
    """Compute totals per ``bucket`` and ``scale`` that can be retracted exactly by adding ``sign=-1`` totals.

    Summing doubles would leave rounding error behind after a retraction. Instead, amounts of similar
    magnitude are summed in the decimal column ``digits``, in units of ``2 ** scale``.
    """
    amount = F.col("total_amount")
    scale = F.coalesce(
        F.floor(F.log2(F.abs(amount)) / _BITS_PER_SCALE) * _BITS_PER_SCALE, F.lit(0)
    )
    scale = F.greatest(scale, F.lit(sys.float_info.min_exp)).cast("int")
    scaled_amount = (sign * amount / F.pow(F.lit(2), scale)).cast("decimal(38,18)")
    return priced_trips.groupBy("bucket", scale.alias("scale")).agg(
        (sign * F.count("*")).alias("n_trips"), F.sum(scaled_amount).alias("digits")
    )


def to_plain_totals(scaled_totals: DataFrame) -> DataFrame:
    """Convert ``retractable_totals`` output to the schema expected by ``positive_means``."""
    total = F.col("digits").cast("double") * F.pow(F.lit(2), "scale")
    return scaled_totals.select("bucket", "n_trips", total.alias("total"))


def distance_profile(trips: DataFrame) -> DataFrame:
    """Compute summary statistics of the total amount per bucket, including buckets with non-positive means.

    Percentiles are exact (nearest rank): the smallest amount with at least that share of trips at or below it.
    """
    priced_trips = get_priced_trips(trips).select("bucket", "total_amount")
    stats = priced_trips.groupBy("bucket").agg(
        F.count("*").alias("n_trips"),
        F.avg("total_amount").alias("mean"),
        sample_stddev("total_amount").alias("stddev"),
        F.min("total_amount").alias("min_amount"),
        F.max("total_amount").alias("max_amount"),
    )
    ranks = {
        f"p{p}": truncating_div(F.col("weight_total") * p + 99, 100) for p in (50, 95)
    }
    # Unpartitioned windows are safe here: there is one row per bucket, so at most BUCKET_LIMIT rows.
    running_window = Window.orderBy("bucket")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("n_trips").over(running_window) / F.sum("n_trips").over(
        full_window
    )
    return stats.join(
        values_at_ranks(priced_trips, "bucket", "total_amount", ranks), "bucket"
    ).select(
        *(
            "bucket",
            "n_trips",
            "mean",
            "stddev",
            "min_amount",
            "p50",
            "p95",
            "max_amount",
        ),
        cumulative_share.alias("cumulative_share"),
    )


def amount_cube(trips: DataFrame) -> DataFrame:
    """Compute the mean total amount by vendor, payment type and bucket, with all subtotals.

    ``level`` is the grouping ID, with one bit per rolled-up column (4, 2 and 1, respectively). Trips are
    pre-aggregated at the finest grain, so the cube's 8x row expansion applies only to the aggregates.
    """
    dimensions = ("vendor_id", "payment_type", "bucket")
    pre_aggregated = (
        get_priced_trips(trips)
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("n"), F.sum(cents(F.col("total_amount"))).alias("cents")
        )
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("n").alias("n_trips"),
        F.sum("cents").alias("total_cents"),
    )
    mean = F.col("total_cents") / 100 / F.col("n_trips")
    return cube.select(
        "level", *dimensions, "n_trips", "total_cents", mean.alias("mean")
    )


def charge_breakdown(trips: DataFrame) -> DataFrame:
    """Break down each bucket's total into its component charges and the unreconciled remainder, in cents."""
    charges = {
        "fare_cents": cents(F.col("fare_amount")),
        "tip_cents": cents(F.col("tip_amount")),
        "tolls_cents": cents(F.col("tolls_amount")),
        "surcharge_cents": reduce(
            operator.add, (cents(F.col(name)) for name in SURCHARGES)
        ),
    }
    return (
        get_priced_trips(trips)
        .withColumns({**charges, "total_cents": cents(F.col("total_amount"))})
        .withColumn(
            "gap_cents",
            F.col("total_cents") - reduce(operator.add, map(F.col, charges)),
        )
        .groupBy("bucket")
        .agg(
            F.count("*").alias("n_trips"),
            *(
                F.sum(name).alias(name)
                for name in (*charges, "gap_cents", "total_cents")
            ),
            F.count_if(F.col("gap_cents") != 0).alias("n_mismatched"),
        )
    )


def amount_outliers(trips: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Return trips whose total is more than ``z_threshold`` sample standard deviations from the bucket mean."""
    priced_trips = get_priced_trips(trips)
    amount = F.col("total_amount")
    bucket_stats = priced_trips.groupBy("bucket").agg(
        F.avg(amount).alias("bucket_mean"),
        F.when(F.min(amount) < F.max(amount), F.stddev_samp(amount)).alias("deviation"),
    )
    z_score = F.try_divide(amount - F.col("bucket_mean"), "deviation")
    # Broadcast the bucket statistics (at most BUCKET_LIMIT rows) to avoid shuffling the trips.
    return (
        priced_trips.join(F.broadcast(bucket_stats), "bucket")
        .select(
            "trip_id", "bucket", "total_amount", "bucket_mean", z_score.alias("z_score")
        )
        .filter((F.abs("z_score") > z_threshold) & ~F.isnan("z_score"))
    )
