"""Archive jobs: raw tables to bars and stats, and the per-file reports around them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import ingest, rolling
from tickwise.session import scratch_path
from tickwise.sources import archive_files, tables
from tickwise.sources.publish import Publication, published


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count.

    Raw lines are repartitioned to exactly this many partitions: as many as
    any later shuffle on the file makes (so joins line up), and a fixed
    count, which adaptive execution does not coalesce, so the parse keeps
    its parallelism even when the raw text is small.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def lines_for_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lines, spread over the cluster when the scan alone cannot be.

    A scan already split into at least as many tasks as the session runs in
    parallel is used as is (the parse is a narrow projection, no shuffle).
    A scan with fewer splits than that (a small table stored as one row
    group cannot be split) is hash-partitioned on the file, so parsing runs
    in parallel and per-series operators downstream reuse the partitioning.
    """
    rows = tables.price_rows(spark, tables_dir)
    if rows.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        return rows.repartition(shuffle_partitions(spark), "file_path")
    return rows


def bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bars table: every clean line of every accepted price file, typed and tagged."""
    return ingest.bars(tables.price_files(spark, tables_dir), lines_for_parsing(spark, tables_dir))


def tables_from_csv_archive(spark: SparkSession, archive_root: str, tables_dir: str) -> dict[str, str]:
    """Turn a raw archive of per-ticker CSV files into the price_files and price_rows tables."""
    return archive_files.write_archive_tables(spark, archive_root, tables_dir)


def bars_from_csv_archive(spark: SparkSession, archive_root: str) -> DataFrame:
    """The bars table read straight from a raw CSV archive."""
    files, rows = archive_files.scan_archive(spark, archive_root)
    return ingest.bars(files, rows)


def line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines per file: an upper bound of each series' bars, from one narrow column scan."""
    return ingest.line_counts(tables.price_rows(spark, tables_dir))


def series_partitioned_bars(
    spark: SparkSession, tables_dir: str, hot_series_rows: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Bars split into ordinary series, hash-partitioned on the series, and hot series.

    Raw lines of ordinary files are shuffled on file_path before parsing:
    the parse then runs in parallel after the shuffle, and the per-series
    window downstream finds its input already partitioned, so the whole
    stats plan has one exchange. Lines of hot files (see
    :func:`tickwise.operators.rolling.hot_series`, sized from raw line
    counts) are parsed where they lie and later range-partitioned.
    """
    files, rows = tables.price_files(spark, tables_dir), tables.price_rows(spark, tables_dir)
    hot = rolling.hot_series(rows, "file_path", hot_series_rows, line_counts(spark, tables_dir))
    n = shuffle_partitions(spark)
    if not hot:
        return ingest.bars(files, rows.repartition(n, "file_path")), None
    is_hot = F.col("file_path").isin(hot)
    cold = ingest.bars(files, rows.filter(~is_hot).repartition(n, "file_path"))
    return cold, ingest.bars(files, rows.filter(is_hot))


def features_of_archive(
    spark: SparkSession,
    tables_dir: str,
    features: dict,
    n: int = 30,
    order=None,
    hot_series_rows: int | None = None,
    rows_per_block: int = rolling.DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Bars of the archive with trailing ``n``-row features, in one exchange for ordinary series."""
    cold, hot = series_partitioned_bars(spark, tables_dir, hot_series_rows)
    return rolling.routed_features(cold, hot, features, n, order, rows_per_block=rows_per_block)


def _pair(n: int, volume_name: str = "vol_moving_avg", median_name: str = "adj_close_rolling_med") -> dict:
    return {volume_name: rolling.mean_if_full("Volume", n), median_name: rolling.median_if_full("Adj_Close", n)}


def stats(spark: SparkSession, tables_dir: str, n: int = 30, **plan) -> DataFrame:
    """The stats table: bars plus the 30-row trailing volume mean and adjusted-close median."""
    return features_of_archive(spark, tables_dir, _pair(n), n, **plan)


def file_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker symbol and asset class of every listed file."""
    return ingest.file_symbols(tables.price_files(spark, tables_dir))


def cast_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields of every line of accepted files, with a count of unreadable fields."""
    return ingest.measures_with_flags(tables.price_files(spark, tables_dir), lines_for_parsing(spark, tables_dir))


def quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field that keeps its line out of the bars table."""
    return ingest.quarantined_fields(tables.price_files(spark, tables_dir), lines_for_parsing(spark, tables_dir))


def rejected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose header is not a permutation of the standard names, with the reason."""
    return ingest.rejected_files(tables.price_files(spark, tables_dir))


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed file with header check, line counts and ingest outcome."""
    return ingest.file_inventory(tables.price_files(spark, tables_dir), lines_for_parsing(spark, tables_dir))


def volume_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30-row trailing mean of Volume for every bar."""
    return stats(spark, tables_dir).select("source_file", "line_no", "vol_moving_avg")


def adj_close_rolling_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact 30-row trailing median of Adj Close for every bar."""
    return stats(spark, tables_dir).select("source_file", "line_no", "adj_close_rolling_med")


def features_for_window(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    """Both trailing features for a frame of ``n`` rows."""
    out = features_of_archive(spark, tables_dir, _pair(n, "vol_avg_n", "adj_close_med_n"), n)
    return out.select(
        "source_file", "line_no", F.lit(n).cast("int").alias("window_n"), "vol_avg_n", "adj_close_med_n"
    )


def features_in_file_order(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    """Both features with frames taken in the order lines stand in each file."""
    return features_of_archive(spark, tables_dir, _pair(n), n, order=rolling.file_order()).select(
        "source_file", "line_no", "vol_moving_avg", "adj_close_rolling_med"
    )


def calendar_volume_average(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Mean volume over the trailing 30 calendar days of each dated bar.

    Ordinary series use a range window over their file-partitioned lines (no
    further exchange); hot series go through per-day aggregates.
    """
    cold, hot = series_partitioned_bars(spark, tables_dir)
    return rolling.calendar_volume_mean(cold, days, hot)


def stats_between(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date | str = "2020-01-01",
    last: dt.date | str = "2020-12-31",
    n: int = 30,
) -> DataFrame:
    """Stats rows dated in ``[first, last]``, with frames reaching back before ``first``.

    Bars dated after ``last`` (and undated bars, which sort last) never precede
    a bar in the range, so they are dropped before the window; bars before
    ``first`` must stay to fill the first frames of the range.
    """
    first_d = F.lit(str(first)).cast("date")
    last_d = F.lit(str(last)).cast("date")
    cold, hot = series_partitioned_bars(spark, tables_dir)
    upto = F.col("Date") <= last_d
    framed = rolling.routed_features(
        cold.filter(upto), None if hot is None else hot.filter(upto), _pair(n), n
    )
    return (
        framed.filter(F.col("Date") >= first_d)
        .select("source_file", "line_no", "Date", "Volume", "Adj_Close", "vol_moving_avg", "adj_close_rolling_med")
    )


def approximate_rolling_median(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    """A trailing median of Adj Close from a bounded-memory sketch, within two ranks of the middle."""
    return features_of_archive(
        spark, tables_dir, {"approx_med": rolling.approx_median_if_full("Adj_Close", n)}, n
    ).select("source_file", "line_no", "approx_med")


def write_ingested(publication: Publication, files: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``bars``, ``quarantine`` and ``rejected_files`` to a publication; returns the bars as written.

    Bars are partitioned by asset class, so readers of one class skip the
    other's files. The lines are parsed once for each of the two tables, which
    costs less than keeping every parsed line with its raw text in between.
    """
    written = publication.write("bars", ingest.bars(files, rows), ["security_name"])
    publication.write("quarantine", ingest.quarantined_fields(files, rows))
    publication.write("rejected_files", ingest.rejected_files(files))
    return written


def publish_bars(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Release bars, quarantined fields and rejected files together; returns the bars as published."""
    publication = Publication(spark, output_root or scratch_path(spark, "bars"))
    written = write_ingested(publication, tables.price_files(spark, tables_dir), lines_for_parsing(spark, tables_dir))
    publication.commit()
    return written


def publish_stats(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Release the stats table, in buckets by series, and return it as published."""
    publication = Publication(spark, output_root or scratch_path(spark, "stats"))
    written = publication.write_buckets("stats", stats(spark, tables_dir), shuffle_partitions(spark))
    publication.commit()
    return written


def current_bars(spark: SparkSession, tables_dir: str, published_root: str | None = None) -> DataFrame:
    """The published bars where ``published_root`` is given, else those parsed from the raw tables."""
    return published(spark, published_root, "bars") if published_root else bars(spark, tables_dir)


def current_stats(spark: SparkSession, tables_dir: str, published_root: str | None = None) -> DataFrame:
    """The published stats where ``published_root`` is given, else those computed from the raw tables."""
    return published(spark, published_root, "stats") if published_root else stats(spark, tables_dir)
