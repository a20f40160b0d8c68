"""Queries over keyed measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.functions.numeric import is_finite, normalize_negative_zero
from tallygrid.jobs import text_jobs
from tallygrid.jobs.loads import LINE_KEY
from tallygrid.operators import keyed, ordering, relational
from tallygrid.plans.catalog import table, unpack_lines
from tallygrid.sources.delimited import VALUE_FIELDS, parse_delimited
from tallygrid.sources.lines import LINE_FEED, read_numbered_lines
from tallygrid.sources.quarantine import filter_valid_rows
from tallygrid.sources.text_sinks import read_tsv, write_tsv
from tallygrid.storage.scratch import make_scratch_path
from tallygrid.streaming.keyed import RunningMeans
from tallygrid.streaming.replay import replay_tables


def mean_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Run the mean-by-key job on the value files and read back its output."""
    source = unpack_lines(table(spark, folder, "value_lines"))
    output = make_scratch_path(spark, "means")
    text_jobs.mean_by_key(spark, source, output, line_sep=LINE_FEED)
    return read_tsv(spark, output, "k bigint, mean double")


def split_and_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the value files into typed keys and values, dropping malformed lines."""
    return filter_valid_rows(
        parse_delimited(table(spark, folder, "value_lines"), VALUE_FIELDS, LINE_KEY)
    )


def group_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean and count of finite values per key."""
    return relational.group_mean(_load_finite_measures(spark, folder), ["k"], "v")


def sort_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the finite measures numerically by key, then value."""
    return ordering.sort_by_key(_load_finite_measures(spark, folder), "k", "v")


def sink_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Export finite measures with non-null keys as sorted TSV and read back the numbered lines."""
    output = make_scratch_path(spark, "measures")
    write_tsv(
        _load_finite_measures(spark, folder).dropna(),
        "k",
        ["v"],
        output,
        sort_values=True,
    )
    return read_numbered_lines(spark, output, per_file=False).select("line_no", "line")


def key_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact median per key."""
    return keyed.key_statistics(table(spark, folder, "keyed_values"))


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: keys that account for at least 1% of rows and would skew an aggregation."""
    return keyed.heavy_keys(table(spark, folder, "keyed_values"))


def stream_mean_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all measures as a stream and return the final running mean per key."""
    job = RunningMeans(spark, make_scratch_path(spark, "running-means"))
    return replay_tables(job, table(spark, folder, "keyed_values"))


def _load_finite_measures(spark: SparkSession, folder: str) -> DataFrame:
    finite_measures = table(spark, folder, "keyed_values").filter(is_finite(F.col("v")))
    return finite_measures.select("k", normalize_negative_zero(F.col("v")).alias("v"))
