"""Regression models that predict a trip's total amount and duration from its distance, time and tariff.

Tariffs, tips and traffic have multiplicative effects on cost or duration, so the models are additive in
the log of the target. The log transform also limits the influence of outlier meter readings.

Every feature except distance is a low-cardinality categorical *factor*. Spark aggregates the sufficient
statistics for least squares per combination of levels, which yields about ten thousand rows at most.
Vendor cardinality is unbounded, so vendor effects are estimated in a second aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.functions.numeric import is_finite
from tallygrid.operators.skew import lookup
from tallygrid.operators.trips.timing import (
    has_valid_distance,
    has_plausible_duration,
    trip_minutes,
)
from tallygrid.storage.tables import load_table, save_table

# Boundaries between distance bands, in miles. Each is the inclusive lower bound of a band.
DISTANCE_BANDS = (0.5, 1, 2, 4, 8, 16)

# Codes that get their own level. All other values, including null, share a fallback level.
RATE_CODES = (1, 2, 3, 4, 5)
PAYMENT_TYPES = (1, 2, 3, 4)

# Shrinkage pseudo-counts: each level or vendor is treated as having this many extra trips with zero effect.
LEVEL_PRIOR_TRIPS = 0.1
VENDOR_PRIOR_TRIPS = 10

# Each trip's log residual is clipped to this magnitude when estimating vendor effects.
MAX_RESIDUAL = 0.5

_MAX_EXPONENT = 700.0
_FACTOR_SCHEMA = "factor string, intercepts array<double>, slopes array<double>"


@dataclass(frozen=True)
class Factor:
    """A categorical feature with zero-based levels. Each level has an intercept and, if ``sloped``, a distance slope."""

    name: str
    n_levels: int
    level: Callable[[], Column]
    sloped: bool = False


@dataclass(frozen=True)
class Effects:
    """Fitted coefficients: one row per factor, and one ``vendor_id, vendor_effect`` row per vendor."""

    factors: DataFrame
    vendors: DataFrame

    def save(self, path: str) -> None:
        save_table(self.factors, f"{path}/factors")
        save_table(self.vendors, f"{path}/vendors")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Effects:
        vendors = load_table(
            spark, f"{path}/vendors", "vendor_id bigint, vendor_effect double"
        )
        return cls(load_table(spark, f"{path}/factors", _FACTOR_SCHEMA), vendors)


@dataclass(frozen=True)
class TripModel:
    """A model specification for the ``target`` column, trained on the trips selected by ``examples``."""

    target: str
    examples: Callable[[DataFrame], DataFrame]
    factors: Sequence[Factor]

    def fit(self, trips: DataFrame) -> Effects:
        """Fit factor coefficients and vendor effects on the valid training examples."""
        examples = self.examples(trips)
        x = _log_distance()
        y = F.log(self.target)
        sums = examples.groupBy(
            *(factor.level().alias(factor.name) for factor in self.factors)
        ).agg(
            F.count("*").alias("n"),
            *(
                F.sum(term).alias(name)
                for name, term in {"x": x, "xx": x * x, "y": y, "xy": x * y}.items()
            ),
        )
        coefficients = _solve_ridge(sums.toArrow(), self.factors)
        residual = y - self._log_estimate(coefficients)
        clipped = F.greatest(
            F.least(residual, F.lit(MAX_RESIDUAL)), F.lit(-MAX_RESIDUAL)
        )
        vendors = (
            examples.dropna(subset="vendor_id")
            .groupBy("vendor_id")
            .agg(
                (F.sum(clipped) / (F.count("*") + VENDOR_PRIOR_TRIPS)).alias(
                    "vendor_effect"
                )
            )
        )
        return Effects(
            trips.sparkSession.createDataFrame(coefficients, _FACTOR_SCHEMA), vendors
        )

    def predict(self, effects: Effects, trips: DataFrame) -> DataFrame:
        """Return trips with a pickup time and a valid distance, adding a finite ``predicted`` column."""
        vendor_effect = F.coalesce("vendor_effect", F.lit(0.0))
        log_estimate = self._log_estimate(effects.factors.toArrow()) + vendor_effect
        predicted = F.exp(F.least(log_estimate, F.lit(_MAX_EXPONENT)))
        enriched_trips = lookup(
            _filter_predictable_trips(trips), effects.vendors, "vendor_id", "left"
        )
        return enriched_trips.select(*trips.columns, predicted.alias("predicted"))

    def _log_estimate(self, coefficients: pa.Table) -> Column:
        by_factor = {row["factor"]: row for row in coefficients.to_pylist()}
        intercept = sum(
            F.lit(by_factor[f.name]["intercepts"])[f.level()] for f in self.factors
        )
        slope = sum(
            F.lit(by_factor[f.name]["slopes"])[f.level()]
            for f in self.factors
            if f.sloped
        )
        return intercept + slope * _log_distance()


def _solve_ridge(sums: pa.Table, factors: Sequence[Factor]) -> pa.Table:
    """Fit each factor's intercepts and slopes by ridge regression on the sums per level combination."""
    one_hot = np.hstack([np.eye(f.n_levels)[sums[f.name].to_numpy()] for f in factors])
    slope_one_hot = one_hot * np.concatenate(
        [np.full(f.n_levels, f.sloped) for f in factors]
    )
    n, x, xx, y, xy = (sums[name].to_numpy() for name in ("n", "x", "xx", "y", "xy"))
    cross_terms = (one_hot.T * x) @ slope_one_hot
    gram = np.block(
        [
            [(one_hot.T * n) @ one_hot, cross_terms],
            [cross_terms.T, (slope_one_hot.T * xx) @ slope_one_hot],
        ]
    )
    gram += LEVEL_PRIOR_TRIPS * np.eye(len(gram))
    weights = np.linalg.solve(
        gram, np.concatenate([one_hot.T @ y, slope_one_hot.T @ xy])
    )
    split_indices = np.cumsum([factor.n_levels for factor in factors])[:-1]
    intercepts, slopes = (
        np.split(half, split_indices) for half in weights.reshape(2, -1)
    )
    return pa.table(
        {
            "factor": [f.name for f in factors],
            "intercepts": intercepts,
            "slopes": slopes,
        }
    )


def _log_distance() -> Column:
    return F.log1p("trip_distance")


def _distance_band() -> Column:
    return sum(
        (F.col("trip_distance") >= lower_bound).cast("int")
        for lower_bound in DISTANCE_BANDS
    )


def _hour_of_workday_or_weekend() -> Column:
    pickup = F.col("pickup_at")
    return F.hour(pickup) + F.when(F.weekday(pickup.cast("date")) >= 5, 24).otherwise(0)


def _categorical_factor(
    column: str, codes: Sequence[int], sloped: bool = False
) -> Factor:
    def encode_level() -> Column:
        return F.coalesce(F.array_position(F.lit(list(codes)), F.col(column)), F.lit(0))

    return Factor(column, len(codes) + 1, encode_level, sloped)


def _filter_predictable_trips(trips: DataFrame) -> DataFrame:
    return trips.filter(F.col("pickup_at").isNotNull() & has_valid_distance())


def _select_amount_examples(trips: DataFrame) -> DataFrame:
    amount = F.col("total_amount")
    return _filter_predictable_trips(trips).filter(is_finite(amount) & (amount > 0))


def _select_duration_examples(trips: DataFrame) -> DataFrame:
    return (
        _filter_predictable_trips(trips)
        .filter(has_plausible_duration())
        .withColumn("minutes", trip_minutes())
    )


_SHARED_FACTORS = (
    Factor("overall", 1, lambda: F.lit(0), sloped=True),
    Factor("band", len(DISTANCE_BANDS) + 1, _distance_band, sloped=True),
    Factor("hour", 48, _hour_of_workday_or_weekend),
    _categorical_factor("rate_code", RATE_CODES, sloped=True),
)

AMOUNT_MODEL = TripModel(
    "total_amount",
    _select_amount_examples,
    (*_SHARED_FACTORS, _categorical_factor("payment_type", PAYMENT_TYPES)),
)
DURATION_MODEL = TripModel("minutes", _select_duration_examples, _SHARED_FACTORS)
