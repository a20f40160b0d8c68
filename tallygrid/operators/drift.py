"""Weekly distribution drift against all earlier weeks, measured by the exact Kolmogorov-Smirnov (KS) distance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallygrid.functions.numeric import finite_or_null, normalize_negative_zero
from tallygrid.partitioning import get_shuffle_partitions
from tallygrid.storage.scratch import materialize, materialize_with_metrics

# Critical value of the two-sample KS test at the 1% significance level.
CRITICAL_VALUE = 1.63

_FIELD_WEEK_KEYS = ["field", "week_start"]
_FIELD_RANGE_KEYS = ["field", "range"]


def compute_weekly_drift(
    df: DataFrame, fields: Sequence[str], critical_value: float = CRITICAL_VALUE
) -> DataFrame:
    """Compare each numeric field in each ``received_at`` week after the first with a baseline of all earlier weeks.

    Returns ``week_start`` (a Monday), ``field``, ``n_values``, ``n_missing`` (null or not finite),
    ``n_earlier``, ``drift`` and ``drifted``. ``drift`` is the maximum absolute difference between the
    empirical CDFs of the two samples. It is null if either sample is empty.

    Values are first aggregated into counts and range-partitioned. The CDFs at each range's boundaries bound
    the difference within it, so ranges that cannot contain the maximum are pruned. Each remaining value
    is compared with all earlier weeks at once, at a cost logarithmic in the number of weeks.
    """
    if not fields:
        raise ValueError("name at least one field to compare")
    received_date = F.col("received_at").cast("date")
    has_value = F.col("value").isNotNull()
    field_structs = (
        F.struct(
            F.lit(name).alias("field"),
            normalize_negative_zero(finite_or_null(F.col(name).cast("double"))).alias(
                "value"
            ),
        )
        for name in dict.fromkeys(fields)
    )
    values = df.select(
        F.date_sub(received_date, F.weekday(received_date)).alias("week_start"),
        F.inline(F.array(*field_structs)),
    )
    counts = (
        values.dropna(subset="week_start").groupBy(*_FIELD_WEEK_KEYS, "value").count()
    )
    counts = counts.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), "field", "value"
    )
    counts, metrics = materialize_with_metrics(
        counts.withColumn("range", F.spark_partition_id()),
        "value-counts",
        weeks=F.sort_array(F.collect_set("week_start")).cast("array<string>"),
    )

    totals = counts.groupBy(*_FIELD_WEEK_KEYS).agg(
        _total(has_value).alias("n_values"), _total(~has_value).alias("n_missing")
    )
    totals = totals.withColumn(
        "n_earlier",
        F.sum("n_values").over(_preceding_rows_window(["field"], "week_start")),
    ).dropna()
    valid_counts = counts.filter(has_value)
    weeks = F.lit(metrics["weeks"]).cast("array<date>")
    candidate_ranges = materialize(
        _find_candidate_ranges(valid_counts, weeks), "contending-ranges"
    )
    indexed_counts = valid_counts.withColumn(
        "week", F.array_position(weeks, F.col("week_start")) - 1
    )
    distances = _compute_ks_distances(
        indexed_counts, candidate_ranges, len(metrics["weeks"])
    )
    scale = F.sqrt(
        F.try_divide(F.lit(1), "n_values") + F.try_divide(F.lit(1), "n_earlier")
    )
    drifted = (F.col("drift") > critical_value * scale).alias("drifted")
    weekly_stats = totals.join(distances, _FIELD_WEEK_KEYS, "left")
    return weekly_stats.select(
        "week_start", "field", "n_values", "n_missing", "n_earlier", "drift", drifted
    )


def _find_candidate_ranges(counts: DataFrame, weeks: Column) -> DataFrame:
    """Return candidate ranges per field and week, with each sample's count below the range and in total."""
    placeholders = (
        counts.select(*_FIELD_RANGE_KEYS)
        .distinct()
        .withColumn("week_start", F.explode(weeks))
    )
    range_counts = counts.unionByName(placeholders, allowMissingColumns=True).groupBy(
        *_FIELD_WEEK_KEYS, "range"
    )
    range_counts = range_counts.agg(_total(F.col("count").isNotNull()).alias("own"))
    range_counts = range_counts.withColumn(
        "earlier",
        F.sum("own").over(_preceding_rows_window(_FIELD_RANGE_KEYS, "week_start")),
    ).dropna()
    field_week_window = Window.partitionBy(*_FIELD_WEEK_KEYS)
    for sample in ("own", "earlier"):
        count_below = F.coalesce(
            F.sum(sample).over(_preceding_rows_window(_FIELD_WEEK_KEYS, "range")),
            F.lit(0),
        )
        range_counts = range_counts.withColumns(
            {
                f"{sample}_below": count_below,
                f"{sample}_all": F.sum(sample).over(field_week_window),
            }
        )

    current_count = F.col("own")
    baseline_count = F.col("earlier")
    upper_bound = F.greatest(
        _cdf_difference(current_count, F.lit(0)),
        -_cdf_difference(F.lit(0), baseline_count),
    )
    return (
        range_counts.filter("own_all > 0 AND earlier_all > 0")
        .withColumn(
            "reached",
            F.max(F.abs(_cdf_difference(current_count, baseline_count))).over(
                field_week_window
            ),
        )
        .filter(upper_bound >= F.col("reached"))
    )


def _compute_ks_distances(
    counts: DataFrame, candidate_ranges: DataFrame, n_weeks: int
) -> DataFrame:
    """Compute KS distances by comparing the CDFs at and just below each of a week's values, where extrema occur."""
    counts = counts.join(
        candidate_ranges.select(*_FIELD_RANGE_KEYS).distinct(),
        _FIELD_RANGE_KEYS,
        "left_semi",
    ).repartition(*_FIELD_RANGE_KEYS)
    cumulative_counts = {
        "own_up_to": F.sum("count").over(
            Window.partitionBy(*_FIELD_RANGE_KEYS, "week").orderBy("value")
        ),
        "earlier_up_to": _baseline_cumulative_count(n_weeks),
        "earlier_at": F.coalesce(
            F.sum("count").over(
                _preceding_rows_window([*_FIELD_RANGE_KEYS, "value"], "week")
            ),
            F.lit(0),
        ),
    }
    current_count = F.col("own_up_to")
    baseline_count = F.col("earlier_up_to")
    diff_at = _cdf_difference(current_count, baseline_count)
    diff_below = _cdf_difference(
        current_count - F.col("count"), baseline_count - F.col("earlier_at")
    )
    return (
        counts.withColumns(cumulative_counts)
        .join(candidate_ranges, [*_FIELD_WEEK_KEYS, "range"])
        .groupBy(*_FIELD_WEEK_KEYS)
        .agg(F.max(F.greatest(F.abs(diff_at), F.abs(diff_below))).alias("drift"))
    )


def _baseline_cumulative_count(n_weeks: int) -> Column:
    """Count the values from earlier weeks that are in the row's range and at or below its value.

    As in a Fenwick tree, the earlier weeks decompose into one aligned block per set bit of ``week``.
    """
    total = F.lit(0)
    for bit in range(max(n_weeks - 1, 0).bit_length()):
        in_later_block = F.getbit("week", F.lit(bit)) == 1
        block_pair_window = Window.partitionBy(
            *_FIELD_RANGE_KEYS, F.shiftright("week", bit + 1)
        ).orderBy("value")
        total += F.when(
            in_later_block, _total(~in_later_block).over(block_pair_window)
        ).otherwise(0)
    return total


def _cdf_difference(current_count: Column, baseline_count: Column) -> Column:
    """Return the current CDF minus the baseline CDF, given each sample's cumulative count within a range."""
    current_cdf = F.try_divide(F.col("own_below") + current_count, "own_all")
    return current_cdf - F.try_divide(
        F.col("earlier_below") + baseline_count, "earlier_all"
    )


def _total(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def _preceding_rows_window(partition_by: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
