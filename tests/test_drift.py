"""Tests for weekly drift over long histories against a brute-force Kolmogorov-Smirnov statistic."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tallygrid.operators.drift import compute_weekly_drift
from tests.helpers import create_df, track_rows_shuffled

FIRST_MONDAY = datetime(2021, 1, 4)


def create_deliveries_df(spark, values_by_week):
    rows = [
        (FIRST_MONDAY + timedelta(weeks=week), v)
        for week, values in values_by_week.items()
        for v in values
    ]
    return create_df(spark, "received_at timestamp_ntz, v double", rows)


def brute_force_drift(values_by_week) -> dict[date, float | None]:
    weeks, distances = sorted(values_by_week), {}
    non_null_values = {
        week: np.sort([v for v in values_by_week[week] if v is not None])
        for week in weeks
    }
    for index, week in enumerate(weeks[1:], start=1):
        samples = non_null_values[week], np.sort(
            np.concatenate(
                [non_null_values[prior_week] for prior_week in weeks[:index]]
            )
        )
        week_start = (FIRST_MONDAY + timedelta(weeks=week)).date()
        distances[week_start] = None
        if all(map(len, samples)):
            current_cdf, baseline_cdf = (
                np.searchsorted(sample, np.concatenate(samples), side="right")
                / len(sample)
                for sample in samples
            )
            distances[week_start] = np.abs(current_cdf - baseline_cdf).max()
    return distances


def collect_weekly_drift(df) -> dict[date, float | None]:
    return dict(compute_weekly_drift(df, ["v"]).select("week_start", "drift").collect())


def test_long_stationary_history_does_not_shuffle_values_once_per_later_week(spark):
    rng = np.random.default_rng(0)
    values_by_week = {week: rng.normal(size=300).tolist() for week in range(70)}
    with track_rows_shuffled(spark) as rows_shuffled:
        result = collect_weekly_drift(create_deliveries_df(spark, values_by_week))
    assert result == pytest.approx(brute_force_drift(values_by_week), abs=1e-12)
    assert max(rows_shuffled) <= 70 * 300


@pytest.mark.usefixtures("as_if_large")
def test_drift_handles_ties_shifts_in_both_directions_and_missing_or_all_null_weeks(
    spark,
):
    rng = np.random.default_rng(1)
    values_by_week = {
        int(week): (
            rng.integers(0, 12, rng.integers(1, 40)) + rng.choice([-9.0, 0.0, 0.0, 9.0])
        ).tolist()
        for week in rng.choice(np.arange(1, 900), 15, replace=False)
    }
    values_by_week |= {0: [None], 450: [None, None], 1000: [-99.0], 1001: [99.0]}
    assert collect_weekly_drift(
        create_deliveries_df(spark, values_by_week)
    ) == pytest.approx(brute_force_drift(values_by_week), abs=1e-12)
