"""Forecast hourly pickups per zone from the preceding weeks.

A single zone's history is too sparse for most hours of the week, so its rate is modelled as its overall level
times the citywide weekly seasonality, times zone-specific seasonal factors. Each factor is shrunk toward 1, as
in a Gamma-Poisson model. The shrinkage strength for each seasonal component is estimated from the
covariance between its residuals in even and odd weeks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygrid.functions.geo import PICKUP, zone_x, zone_y
from tallygrid.functions.numeric import truncating_div
from tallygrid.functions.times import epoch_hour, hour_start, local_timestamp
from tallygrid.storage.scratch import materialize

HOURS_PER_WEEK = 168


@dataclass(frozen=True)
class Horizon:
    """A training period of ``training_weeks`` from the hour ``start``, followed by ``forecast_weeks`` to predict."""

    start: str
    training_weeks: int = 6
    forecast_weeks: int = 2

    def __post_init__(self) -> None:
        if self.training_weeks < 2 or self.forecast_weeks < 1:
            raise ValueError(
                "a forecast needs at least two weeks to learn from, and one to predict"
            )


def forecast_demand(trips: DataFrame, horizon: Horizon) -> DataFrame:
    """Return ``x, y, hour_start, n_pickups, predicted`` per forecast hour for each zone seen in training.

    ``n_pickups`` is the observed count for that hour and does not affect any prediction. Records
    without a usable pickup position are dropped; duplicates are not removed.
    """
    hour = F.col("hour")
    start_hour = epoch_hour(local_timestamp(horizon.start))
    n_training_hours = horizon.training_weeks * HOURS_PER_WEEK
    n_hours = n_training_hours + horizon.forecast_weeks * HOURS_PER_WEEK
    pickups = trips.filter(PICKUP.is_usable()).withColumn(
        "hour", epoch_hour(F.col("pickup_at")) - start_hour
    )
    counts = (
        pickups.filter(hour.between(0, n_hours - 1))
        .groupBy(PICKUP.zone().alias("zone"), "hour")
        .count()
    )
    counts = materialize(counts, "hourly-pickups")

    forecast_hours = F.sequence(
        F.col("slot") + n_training_hours, F.lit(n_hours - 1), F.lit(HOURS_PER_WEEK)
    )
    rates = weekly_rates(
        counts.filter(hour < n_training_hours), horizon.training_weeks
    ).withColumn("hour", F.explode(forecast_hours))
    return rates.join(
        counts.filter(hour >= n_training_hours), ["zone", "hour"], "left"
    ).select(
        zone_x(F.col("zone")).alias("x"),
        zone_y(F.col("zone")).alias("y"),
        hour_start(hour + start_hour).alias("hour_start"),
        F.coalesce("count", F.lit(0)).alias("n_pickups"),
        F.col("rate").alias("predicted"),
    )


def weekly_rates(counts: DataFrame, n_weeks: int) -> DataFrame:
    """Estimate each zone's ``rate`` per hour of the week (``slot``) from whole weeks of ``zone, hour, count``."""
    slot = F.col("slot")
    is_even_week = truncating_div(F.col("hour"), HOURS_PER_WEEK) % 2 == 0
    observed = counts.select(
        "zone",
        F.col("hour") % HOURS_PER_WEEK,
        "count",
        F.when(is_even_week, F.col("count")).otherwise(0),
    )
    all_slots = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))
    zero_counts = (
        counts.select("zone").distinct().select("zone", all_slots, F.lit(0), F.lit(0))
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n", "n_even")]
    grid = materialize(
        observed.union(zero_counts)
        .toDF("zone", "slot", "n", "n_even")
        .groupBy("zone", "slot")
        .agg(*sum_exprs),
        "grid",
    )

    season_keys = [slot % 24, truncating_div(slot, 24), slot]
    even_share = -(-n_weeks // 2) / n_weeks
    city_counts = _add_expected_counts(
        grid.groupBy(F.lit(0).alias("zone"), "slot").agg(*sum_exprs),
        F.lit(1.0),
        season_keys,
        even_share,
    )
    # Safe to collect: the citywide aggregate has one row per hour of the week.
    expected_by_slot = dict(city_counts.select("slot", "expected").collect())
    baseline = F.lit(
        [expected_by_slot.get(slot_idx, 1.0) for slot_idx in range(HOURS_PER_WEEK)]
    )[slot]
    return _add_expected_counts(grid, baseline, season_keys, even_share).select(
        "zone", "slot", (F.col("expected") / n_weeks).alias("rate")
    )


def _add_expected_counts(
    grid: DataFrame, baseline: Column, season_keys: Sequence[Column], even_share: float
) -> DataFrame:
    """Add ``expected``: allocate each zone's pickups in proportion to ``baseline``, then apply each seasonal factor."""
    zone_window = Window.partitionBy("zone")
    grid = grid.withColumn("expected", baseline).withColumn(
        "expected",
        F.col("expected")
        * F.sum("n").over(zone_window)
        / F.sum("expected").over(zone_window),
    )
    for season_key in season_keys:
        grid = grid.withColumn("season", season_key)
        season_window = Window.partitionBy("zone", "season")
        variance = _factor_variance(grid, even_share)
        factor = (1 + variance * F.sum("n").over(season_window)) / (
            1 + variance * F.sum("expected").over(season_window)
        )
        grid = grid.withColumn("expected", F.col("expected") * factor)
    return grid


def _factor_variance(grid: DataFrame, even_share: float) -> float:
    """Estimate the seasonal factors' variance from the even/odd week covariance, which cancels independent noise."""
    season_totals = grid.groupBy("zone", "season").agg(
        *(F.sum(name).alias(name) for name in ("n", "n_even", "expected"))
    )
    expected_even = F.col("expected") * even_share
    expected_odd = F.col("expected") * (1 - even_share)
    covariance = F.sum(
        (F.col("n_even") - expected_even)
        * (F.col("n") - F.col("n_even") - expected_odd)
    )
    return max(
        0.0,
        season_totals.agg(
            F.try_divide(covariance, F.sum(expected_even * expected_odd))
        ).first()[0]
        or 0.0,
    )
