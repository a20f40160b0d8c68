"""Taxi trip queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.functions import numeric
from tallygrid.functions.geo import COORDINATES
from tallygrid.jobs import text_jobs
from tallygrid.jobs.audits import audit_trip_files
from tallygrid.jobs.conversions import export_flow_matrix
from tallygrid.jobs.incremental import CurrentTrips, DistanceTotals
from tallygrid.jobs.loads import LINE_KEY, load_trips
from tallygrid.jobs.trip_jobs import publish_anonymous_trips, publish_forecast
from tallygrid.operators.drift import compute_weekly_drift
from tallygrid.operators.sampling import stratified_sample
from tallygrid.operators.trips import charges, timing, vendors, zones
from tallygrid.operators.trips.clusters import cluster_pickups
from tallygrid.operators.trips.fleet import peak_fleet
from tallygrid.operators.trips.forecast import Horizon
from tallygrid.operators.trips.models import (
    AMOUNT_MODEL,
    DURATION_MODEL,
    Effects,
    TripModel,
)
from tallygrid.operators.trips.sharing import shared_rides
from tallygrid.operators.trips.versions import PRECEDENCE, nullify_non_finite_measures
from tallygrid.plans.catalog import table, unpack_lines
from tallygrid.sources.lines import LINE_FEED, read_lines
from tallygrid.sources.quarantine import Quarantine, filter_valid_rows
from tallygrid.sources.text_sinks import read_tsv
from tallygrid.sources.trip_files import filter_trip_lines, parse_charges
from tallygrid.storage.scratch import make_scratch_path
from tallygrid.streaming.replay import replay_lines, replay_tables, split_by_arrival
from tallygrid.streaming.routes import TopRoutes
from tallygrid.streaming.trips import (
    CorrectedDistanceMeans,
    ReportDeduplicator,
    HourlyTrips,
    RunningDistanceMeans,
)

# Train/test cutoff: models are trained on pickups before this timestamp and evaluated on the rest.
TRAINING_END = "2024-02-12 00:00:00"
FORECAST_HORIZON = Horizon("2024-01-01 00:00:00", training_weeks=6, forecast_weeks=2)

MONITORED_FIELDS = (
    "passenger_count",
    "trip_distance",
    *COORDINATES,
    "fare_amount",
    "tip_amount",
    "total_amount",
)


def trip_amount_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Run the amount-by-distance job on the trip files and read back its output."""
    input_path = unpack_lines(table(spark, folder, "trip_lines"))
    output_path = make_scratch_path(spark, "distance-means")
    text_jobs.trip_amount_by_distance(
        spark, input_path, output_path, line_sep=LINE_FEED, single_file=True
    )
    return read_tsv(spark, output_path, "bucket int, mean double")


def scan_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Read the distance and amount of each valid record from a directory of trip files."""
    input_path = unpack_lines(table(spark, folder, "trip_lines"))
    return filter_valid_rows(parse_charges(read_lines(spark, input_path, LINE_FEED)))


def scan_trips_full(spark: SparkSession, folder: str) -> DataFrame:
    """Load all fields of the trip files into a date-partitioned table and read it back."""
    lines = table(spark, folder, "trip_lines")
    output_path = make_scratch_path(spark, "trips")
    return load_trips(lines, output_path, Quarantine.beside(output_path)).drop(
        "pickup_date"
    )


def filter_data_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trip file lines that start with a digit."""
    return filter_trip_lines(table(spark, folder, "trip_lines"))


def project_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the distance (fifth field) and amount (last field) from each valid trip line."""
    return filter_valid_rows(
        parse_charges(table(spark, folder, "trip_lines"), LINE_KEY)
    )


def trip_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report how the amount-by-distance job handles the lines in each trip file."""
    return audit_trip_files(table(spark, folder, "trip_lines"))


def round_half_ceiling(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trip's distance, both raw and rounded to the nearest mile."""
    rounded = numeric.round_half_ceiling(F.col("trip_distance"))
    return _trips(spark, folder).select(
        "trip_id", "trip_distance", rounded.alias("rounded")
    )


def filter_bucket_range(spark: SparkSession, folder: str) -> DataFrame:
    """Add a distance bucket (rounded miles) and keep the trips whose bucket is in the valid range."""
    return charges.with_bucket(
        _trips(spark, folder).select("trip_id", "trip_distance"), "trip_distance"
    )


def having_positive_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean amount per distance bucket, keeping only positive means."""
    return charges.mean_by_distance(_trips(spark, folder))


def trip_distance_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics of the trip amount per distance bucket."""
    return charges.distance_profile(_trips(spark, folder))


def trip_amount_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean amount by vendor, payment type and distance bucket, with all subtotals."""
    return charges.amount_cube(_trips(spark, folder))


def trip_charge_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize fares, tips, tolls, surcharges and unreconciled totals per distance bucket."""
    return charges.charge_breakdown(_trips(spark, folder))


def trip_amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return trips whose amount is more than three standard deviations from their distance bucket's mean."""
    return charges.amount_outliers(_trips(spark, folder))


def trip_stratified_sample(
    spark: SparkSession, folder: str, seed: int = 0
) -> DataFrame:
    """Sample 100 trips per distance bucket, with sampling weights for quick estimates."""
    priced_trips = charges.get_priced_trips(_trips(spark, folder)).select(
        "bucket", "trip_id", "total_amount"
    )
    return stratified_sample(priced_trips, "bucket", 100, seed)


def trip_vendor_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vendor's price index relative to all trips of the same distances."""
    return vendors.price_index(_trips(spark, folder))


def trip_amount_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each vendor's base charge and price per mile."""
    return vendors.fit_tariffs(_trips(spark, folder))


def approx_trip_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile trip amounts per vendor."""
    return vendors.amount_quantiles(_trips(spark, folder))


def trip_vendor_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize duplicate, invalid and late-arriving reports per vendor."""
    return vendors.report_quality(_trips(spark, folder))


def trip_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily revenue per vendor, with its rolling seven-day total and rank."""
    return vendors.daily_revenue(_trips(spark, folder))


def trip_weekly_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate demand, distance, amount and speed by hour of week."""
    return timing.weekly_pattern(_trips(spark, folder))


def trip_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Export trip counts between zones as an origin-destination matrix and return its entries."""
    return export_flow_matrix(_trips(spark, folder), make_scratch_path(spark, "flows"))


def trip_pickup_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Group high-volume pickup zones into connected service regions."""
    return zones.pickup_regions(_trips(spark, folder))


def approx_trip_distinct_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct routes per day and per week."""
    return zones.estimate_distinct_routes(_trips(spark, folder))


def trip_pickup_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group pickup locations into ten clusters and return the centroids."""
    return cluster_pickups(_trips(spark, folder), 10)


def trip_amount_model(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the amount model and return actual and predicted amounts for the test period."""
    return _backtest(AMOUNT_MODEL, _trips(spark, folder))


def trip_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the duration model and return actual and predicted minutes for the test period."""
    return _backtest(DURATION_MODEL, _trips(spark, folder))


def trip_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast two weeks of hourly pickups per zone from the previous six weeks and read back the output table."""
    return publish_forecast(
        _trips(spark, folder), make_scratch_path(spark, "forecast"), FORECAST_HORIZON
    )


def trip_shared_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Find each trip's best ride-sharing match among trips on a similar route within five minutes."""
    return shared_rides(_trips(spark, folder))


def trip_peak_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the peak number of concurrent trips per vendor and day."""
    return peak_fleet(_trips(spark, folder))


def trip_anonymous_release(
    spark: SparkSession, folder: str, min_size: int = 5
) -> DataFrame:
    """Publish anonymized trips in groups of at least ``min_size`` and read back the output table."""
    return publish_anonymous_trips(
        _trips(spark, folder), make_scratch_path(spark, "release"), min_size
    ).groups


def trip_delivery_drift(
    spark: SparkSession, folder: str, fields: Sequence[str] = MONITORED_FIELDS
) -> DataFrame:
    """Measure per-field data drift between each weekly batch and all previous batches."""
    return compute_weekly_drift(_trips(spark, folder), fields)


def trip_amount_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Merge monthly batches of trips into the stored totals and return the changes for each month."""
    totals = DistanceTotals(spark, make_scratch_path(spark, "distance-totals"))
    totals.merge_by_month(_trips(spark, folder))
    month = F.col("delivery").cast("date").alias("delivery_month")
    return totals.changes().select(
        month, "bucket", "action", "n_added", "n_trips", "mean"
    )


def trip_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the trip reports in two batches and return the current version of each trip."""
    current_trips = CurrentTrips(spark, make_scratch_path(spark, "current-trips"))
    for batch in split_by_arrival(_trips(spark, folder), 2):
        current_trips.merge(batch)
    return current_trips.table.read().select(
        "trip_id", *PRECEDENCE, "first_received_at"
    )


def stream_trip_amount_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all trip files through a file stream and return the mean amount per distance bucket."""
    job = RunningDistanceMeans(
        spark, make_scratch_path(spark, "running-distance-means")
    )
    return replay_lines(job, table(spark, folder, "trip_lines"))


def stream_trip_amount_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trips and return the mean amount per distance bucket, using each trip's latest report."""
    job = CorrectedDistanceMeans(spark, make_scratch_path(spark, "corrected-means"))
    return replay_tables(job, _trips(spark, folder))


def stream_trip_hourly_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trips and return counts and revenue per pickup hour, counting late reports separately."""
    return replay_tables(
        HourlyTrips(spark, make_scratch_path(spark, "hourly")), _trips(spark, folder)
    )


def stream_trip_deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the stream of trip reports and return their main columns."""
    job = ReportDeduplicator(spark, make_scratch_path(spark, "distinct-reports"))
    reports = nullify_non_finite_measures(replay_tables(job, _trips(spark, folder)))
    return reports.select(
        "trip_id", "vendor_id", "pickup_at", "trip_distance", "total_amount"
    )


def stream_trip_top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trips and return the ten busiest routes per 24-hour window, sliding hourly."""
    return replay_tables(
        TopRoutes(spark, make_scratch_path(spark, "top-routes")), _trips(spark, folder)
    )


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "trips")


def _backtest(model: TripModel, trips: DataFrame) -> DataFrame:
    """Fit the model on trips before ``TRAINING_END``, save and reload it, and score the remaining trips."""
    is_training = F.col("pickup_at") < F.lit(TRAINING_END).cast("timestamp_ntz")
    model_path = make_scratch_path(trips.sparkSession, "model")
    model.fit(trips.filter(is_training)).save(model_path)
    test_examples = model.examples(trips.filter(~is_training))
    predictions = model.predict(
        Effects.load(trips.sparkSession, model_path), test_examples
    )
    return predictions.select("trip_id", model.target, "predicted")
