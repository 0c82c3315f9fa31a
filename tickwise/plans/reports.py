"""Report jobs over the archive: data quality, coverage and exploration.

Each job works from the raw tables, or from the bars and stats published in
``published_root`` where that is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import explore, quality, training
from tickwise.plans import archive
from tickwise.session import scratch_path
from tickwise.sources import tables
from tickwise.sources.publish import publish_table


def feature_gap_report(spark: SparkSession, tables_dir: str, published_root: str | None = None) -> DataFrame:
    """Per series: bars, warm-up rows, NULL features and non-finite inputs."""
    return quality.feature_gaps(archive.current_stats(spark, tables_dir, published_root))


def duplicate_bar_report(spark: SparkSession, tables_dir: str, published_root: str | None = None) -> DataFrame:
    """Dates occurring more than once in a series, as repeats or conflicting corrections."""
    return quality.duplicate_dates(archive.current_bars(spark, tables_dir, published_root))


def latest_bars(spark: SparkSession, tables_dir: str, published_root: str | None = None) -> DataFrame:
    """One bar per series and date, the last line of the file winning."""
    return quality.latest_per_date(archive.current_bars(spark, tables_dir, published_root))


def publish_latest_bars(spark: SparkSession, tables_dir: str, output_root: str | None = None, published_root: str | None = None) -> DataFrame:
    """Write the de-duplicated bars as a table and return it as published; rerunning replaces it."""
    return publish_table(spark, latest_bars(spark, tables_dir, published_root), output_root or scratch_path(spark, "latest-bars"), "latest_bars")


def out_of_order_report(spark: SparkSession, tables_dir: str, published_root: str | None = None) -> DataFrame:
    """Files whose lines step back in date when read in line order."""
    return quality.out_of_order_files(archive.current_bars(spark, tables_dir, published_root))


def series_summary(spark: SparkSession, tables_dir: str, published_root: str | None = None) -> DataFrame:
    """One summary row per series: coverage dates, counts and feature coverage."""
    return quality.series_summary(archive.current_stats(spark, tables_dir, published_root))


def series_date_gaps(spark: SparkSession, tables_dir: str, min_gap_days: int = 5, published_root: str | None = None) -> DataFrame:
    """Gaps between consecutive trading dates of a series of at least ``min_gap_days``."""
    return quality.date_gaps(archive.current_bars(spark, tables_dir, published_root), min_gap_days)


def symbol_collision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols that two or more listed files map to."""
    return quality.symbol_collisions(tables.price_files(spark, tables_dir))


def bar_sanity_report(spark: SparkSession, tables_dir: str, published_root: str | None = None) -> DataFrame:
    """Bars failing price-consistency or plausibility checks, with the failed checks."""
    return quality.sanity_failures(archive.current_bars(spark, tables_dir, published_root))


def volume_spike_report(spark: SparkSession, tables_dir: str, ratio: float = 3.0, published_root: str | None = None) -> DataFrame:
    """Bars trading at least ``ratio`` times their 30-row trailing mean volume."""
    return quality.volume_spikes(archive.current_stats(spark, tables_dir, published_root), ratio)


def feature_coverage_by_class(spark: SparkSession, tables_dir: str, published_root: str | None = None) -> DataFrame:
    """Series, bars, complete feature rows and volume per asset class and year."""
    return quality.coverage_by_class(archive.current_stats(spark, tables_dir, published_root))


def daily_market_volume(spark: SparkSession, tables_dir: str, published_root: str | None = None) -> DataFrame:
    """Per trading day and asset class: active series, total volume, median adjusted close."""
    return explore.daily_market_volume(latest_bars(spark, tables_dir, published_root))


def training_rows(spark: SparkSession, tables_dir: str, published_root: str | None = None) -> DataFrame:
    """Labelled feature rows of the volume model."""
    return training.training_rows(archive.current_stats(spark, tables_dir, published_root))


def feature_label_correlation(spark: SparkSession, tables_dir: str, published_root: str | None = None) -> DataFrame:
    """Correlation of each rolling feature with volume, per asset class and overall."""
    rows = training.training_rows(archive.current_stats(spark, tables_dir, published_root), carry=("security_name",))
    return explore.feature_label_correlation(rows)


def approx_volume_quantiles(spark: SparkSession, tables_dir: str, published_root: str | None = None) -> DataFrame:
    """Approximate Volume quantiles per asset class and year."""
    return explore.volume_quantiles(archive.current_bars(spark, tables_dir, published_root))


def hash_train_test_split(spark: SparkSession, tables_dir: str, published_root: str | None = None) -> DataFrame:
    """Repeatable 80/20 split of the training rows by a hash of symbol and date."""
    rows = training.with_hash_split(training_rows(spark, tables_dir, published_root))
    return rows.select("source_file", "line_no", "bucket", "split")


def random_train_test_split(spark: SparkSession, tables_dir: str, published_root: str | None = None) -> DataFrame:
    """Seeded random 80/20 split of the training rows."""
    return training.with_random_split(training_rows(spark, tables_dir, published_root)).select("source_file", "line_no", "split")


def mean_predictor_errors(spark: SparkSession, tables_dir: str, published_root: str | None = None) -> DataFrame:
    """Errors of always predicting the mean train volume, on the hash test split."""
    return training.mean_predictor_errors(training.with_hash_split(training_rows(spark, tables_dir, published_root)))


def monthly_bars(spark: SparkSession, tables_dir: str, output_root: str | None = None, published_root: str | None = None) -> DataFrame:
    """Write the monthly bars of every series as a table and return it as written."""
    months = explore.monthly_bars(latest_bars(spark, tables_dir, published_root))
    return publish_table(spark, months, output_root or scratch_path(spark, "monthly-bars"), "monthly_bars")
