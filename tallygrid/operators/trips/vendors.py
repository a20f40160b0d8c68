"""Per-vendor pricing, revenue and data quality metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallygrid.functions.geo import DROPOFF, PICKUP
from tallygrid.functions.numeric import cents, is_false_or_null, is_finite
from tallygrid.operators.ordering import with_rank
from tallygrid.operators.trips.charges import (
    bucket_totals,
    in_bucket_range,
    positive_means,
    get_priced_trips,
)
from tallygrid.operators.trips.timing import is_late
from tallygrid.storage.scratch import materialize


def price_index(trips: DataFrame) -> DataFrame:
    """Compute the ratio of each vendor's mean total amount to the overall mean for the same distance mix.

    Distance buckets with a non-positive overall mean are excluded.
    """
    totals = materialize(
        bucket_totals(get_priced_trips(trips), "vendor_id"), "vendor-totals"
    )
    bucket_means = positive_means(totals).select("bucket", F.col("mean").alias("norm"))
    n_trips = F.sum("n_trips")
    # Safe to broadcast: there is one mean per bucket, and the number of buckets is bounded.
    return (
        totals.filter(F.col("vendor_id").isNotNull())
        .join(F.broadcast(bucket_means), "bucket")
        .groupBy("vendor_id")
        .agg(
            n_trips.alias("n_trips"),
            (F.sum("total") / n_trips).alias("mean_amount"),
            (F.sum(F.col("norm") * F.col("n_trips")) / n_trips).alias(
                "expected_amount"
            ),
        )
        .withColumn("price_index", F.try_divide("mean_amount", "expected_amount"))
    )


def fit_tariffs(trips: DataFrame, min_trips: int = 10) -> DataFrame:
    """Fit each vendor's base charge (``intercept``) and price per mile (``slope``) by least squares.

    A vendor needs at least ``min_trips`` trips and two distinct distances. ``r_squared`` is null if its
    total amount is constant.
    """
    distance = F.col("trip_distance")
    amount = F.col("total_amount")
    return (
        trips.filter(
            F.col("vendor_id").isNotNull()
            & in_bucket_range(distance)
            & is_finite(amount)
        )
        .groupBy("vendor_id")
        .agg(
            F.count("*").alias("n_trips"),
            F.regr_intercept(amount, distance).alias("intercept"),
            F.regr_slope(amount, distance).alias("slope"),
            F.when(F.min(amount) < F.max(amount), F.regr_r2(amount, distance)).alias(
                "r_squared"
            ),
            (F.min(distance) < F.max(distance)).alias("has_spread"),
        )
        .filter((F.col("n_trips") >= min_trips) & F.col("has_spread"))
        .drop("has_spread")
    )


def amount_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Compute approximate percentiles of each vendor's finite totals, with relative rank error ``1 / accuracy``."""
    amounts = F.percentile_approx(
        "total_amount", [p / 100 for p in percentiles], accuracy
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "amounts")
    return (
        trips.filter(is_finite(F.col("total_amount")))
        .groupBy("vendor_id")
        .agg(F.count("*").alias("n_trips"), amounts.alias("amounts"))
        .select(
            "vendor_id",
            "n_trips",
            F.explode(by_percentile).alias("percentile", "amount"),
        )
        .select("vendor_id", "percentile", "n_trips", "amount")
    )


def report_quality(trips: DataFrame) -> DataFrame:
    """Count duplicate, invalid and late-arriving records per vendor, including the null vendor ID."""
    amount = F.col("total_amount")
    failure_conditions = {
        "n_bad_distance": is_false_or_null(in_bucket_range(F.col("trip_distance"))),
        "n_bad_amount": is_false_or_null(is_finite(amount) & (amount > 0)),
        "n_bad_time": is_false_or_null(F.col("dropoff_at") > F.col("pickup_at")),
        "n_bad_position": is_false_or_null(PICKUP.is_usable() & DROPOFF.is_usable()),
        "n_late": is_late("dropoff_at"),
    }
    return trips.groupBy("vendor_id").agg(
        F.count("*").alias("n_rows"),
        (F.count("*") - F.count_distinct("trip_id")).alias("n_repeats"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )


def daily_revenue(trips: DataFrame) -> DataFrame:
    """Compute each vendor's revenue per pickup date, with its rolling seven-day total and daily rank."""
    daily_totals = (
        trips.filter(F.col("vendor_id").isNotNull() & F.col("pickup_at").isNotNull())
        .groupBy("vendor_id", F.unix_date(F.col("pickup_at").cast("date")).alias("day"))
        .agg(
            F.count("*").alias("n_trips"),
            F.sum(cents(F.col("total_amount"))).alias("revenue_cents"),
        )
    )
    daily_totals = materialize(daily_totals, "vendor-days").withColumn(
        "shortfall", -F.col("revenue_cents")
    )
    rolling_window = Window.partitionBy("vendor_id").orderBy("day").rangeBetween(-6, 0)
    return with_rank(daily_totals, "day", "shortfall").select(
        "vendor_id",
        F.date_from_unix_date("day").alias("pickup_date"),
        "n_trips",
        "revenue_cents",
        F.sum("revenue_cents").over(rolling_window).alias("week_cents"),
        F.col("rank").cast("int").alias("day_rank"),
    )
