"""Data-quality reports over bars and stats.

All per-series or per-date statistics are grouped aggregations, which Spark
pre-aggregates map-side, so a series or date holding a large share of the
rows is collapsed before the shuffle instead of landing whole in one task.
Order-dependent checks reuse the skew-safe trailing frames of
:mod:`tickwise.operators.rolling`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwise.functions.fields import MEASURE_COLUMNS, finite_or_null, is_finite
from tickwise.functions.naming import symbol_from_file_name
from tickwise.operators import rolling
from tickwise.operators.ingest import BAR_COLUMNS


def feature_gaps(stats: DataFrame, n: int = 30) -> DataFrame:
    """Per series: why bars lack features (warm-up, missing or non-finite inputs).

    The warm-up rows are the first ``n - 1`` of the series order, so their
    count is ``least(bars, n - 1)``; no ordering is needed.
    """
    complete = F.col("vol_moving_avg").isNotNull() & F.col("adj_close_rolling_med").isNotNull()
    agg = stats.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count(F.when(F.col("vol_moving_avg").isNull(), 1)).alias("vol_null_rows"),
        F.count(F.when(F.col("adj_close_rolling_med").isNull(), 1)).alias("med_null_rows"),
        F.count(F.when(~is_finite(F.col("Volume")), 1)).alias("bad_volume_inputs"),
        F.count(F.when(~is_finite(F.col("Adj_Close")), 1)).alias("bad_adj_inputs"),
        F.count(F.when(complete, 1)).alias("complete_rows"),
    )
    return agg.select(
        "source_file",
        "bars",
        F.least(F.col("bars"), F.lit(n - 1).cast("bigint")).alias("warmup_rows"),
        "vol_null_rows",
        "med_null_rows",
        "bad_volume_inputs",
        "bad_adj_inputs",
        "complete_rows",
    )


def _versions(bars: DataFrame) -> Column:
    return F.struct(*[F.col(c) for c in MEASURE_COLUMNS])


def duplicate_dates(bars: DataFrame) -> DataFrame:
    """(series, date) pairs with more than one bar: verbatim repeats or conflicting corrections.

    Distinct versions compare all six measures, NULL equal to NULL and NaN to
    NaN (grouping normalises both).
    """
    dated = bars.filter(F.col("Date").isNotNull())
    agg = dated.groupBy("source_file", "Date").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(_versions(dated)).alias("distinct_versions"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )
    return agg.filter(F.col("copies") > 1).select(
        "source_file",
        "Date",
        "copies",
        "distinct_versions",
        F.when(F.col("distinct_versions") == 1, F.lit("repeat")).otherwise(F.lit("conflict")).alias("kind"),
        "first_line",
        "last_line",
    )


def latest_per_date(bars: DataFrame) -> DataFrame:
    """One bar per (series, date): the one on the largest line, so later corrections win.

    ``max(struct(line_no, ...))`` is an ordinary aggregate, so copies of a
    date collapse in the map-side partial aggregation.
    """
    others = [c for c in BAR_COLUMNS if c not in ("source_file", "Date", "line_no")]
    return (
        bars.filter(F.col("Date").isNotNull())
        .groupBy("source_file", "Date")
        .agg(F.max(F.struct("line_no", *others)).alias("w"))
        .select("source_file", "Date", "w.*")
        .select(*BAR_COLUMNS)
    )


def out_of_order_files(bars: DataFrame, **plan) -> DataFrame:
    """Files whose dated lines step back in time when walked in line order."""
    dated = bars.filter(F.col("Date").isNotNull()).select("source_file", "line_no", "Date")

    def previous_date(w: WindowSpec, full: Column) -> Column:
        return F.when(full, F.first("Date").over(w))

    walked = rolling.trailing_features(
        dated, {"prev_date": previous_date}, 2, order=rolling.file_order(), **plan
    )
    step = F.col("Date") < F.col("prev_date")
    agg = walked.groupBy("source_file").agg(
        F.count(F.when(step, 1)).alias("steps_back"),
        F.min(F.when(step, F.col("line_no"))).alias("first_step_line"),
        F.min("Date").alias("min_date"),
        F.max("Date").alias("max_date"),
    )
    return agg.filter(F.col("steps_back") > 0)


def series_summary(stats: DataFrame) -> DataFrame:
    """One row per series: coverage dates, counts and feature coverage."""
    complete = F.col("vol_moving_avg").isNotNull() & F.col("adj_close_rolling_med").isNotNull()
    return stats.groupBy("source_file").agg(
        F.first("symbol").alias("symbol"),
        F.first("security_name").alias("security_name"),
        F.count(F.lit(1)).alias("bars"),
        F.count_distinct("Date").alias("distinct_dates"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        F.count(F.when(complete, 1)).alias("feature_rows"),
        F.avg(finite_or_null(F.col("Volume"))).alias("avg_volume"),
    )


def date_gaps(bars: DataFrame, min_gap_days: int = 5) -> DataFrame:
    """Gaps of at least ``min_gap_days`` calendar days between consecutive distinct dates.

    Distinct (series, date) pairs are bounded per series by the calendar,
    so the per-series window after the de-duplication cannot be skewed.
    """
    days = bars.filter(F.col("Date").isNotNull()).select("source_file", "Date").distinct()
    w = Window.partitionBy("source_file").orderBy("Date")
    return (
        days.select("source_file", F.lag("Date").over(w).alias("gap_start"), F.col("Date").alias("gap_end"))
        .filter(F.col("gap_start").isNotNull())
        .select(
            "source_file",
            "gap_start",
            "gap_end",
            F.datediff("gap_end", "gap_start").cast("int").alias("gap_days"),
        )
        .filter(F.col("gap_days") >= min_gap_days)
    )


def symbol_collisions(price_files: DataFrame) -> DataFrame:
    """Symbols held by two or more listed files, with the files' paths in order."""
    return (
        price_files.select(symbol_from_file_name(F.col("file_name")).alias("symbol"), "file_path")
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("files"), F.sort_array(F.collect_list("file_path")).alias("file_paths"))
        .filter(F.col("files") >= 2)
    )


# Names of the bar checks, in the order they are reported.
SANITY_CHECKS = ["high_low", "open_range", "close_range", "non_positive_price", "negative_volume", "non_finite"]


def sanity_failures(bars: DataFrame) -> DataFrame:
    """Bars whose prices contradict each other or whose values are impossible.

    A comparison applies only where all values it involves are finite.
    """
    fin = {c: is_finite(F.col(c)) for c in MEASURE_COLUMNS}
    o, h, lo, c = (F.col(x) for x in ("Open", "High", "Low", "Close"))
    prices = ["Open", "High", "Low", "Close", "Adj_Close"]
    checks = {
        "high_low": fin["High"] & fin["Low"] & (h < lo),
        "open_range": fin["Open"] & fin["Low"] & fin["High"] & ((o < lo) | (o > h)),
        "close_range": fin["Close"] & fin["Low"] & fin["High"] & ((c < lo) | (c > h)),
        "non_positive_price": F.greatest(*[fin[p] & (F.col(p) <= 0) for p in prices]),
        "negative_volume": fin["Volume"] & (F.col("Volume") < 0),
        "non_finite": F.greatest(
            *[F.col(m).isNotNull() & ~is_finite(F.col(m)) for m in MEASURE_COLUMNS]
        ),
    }
    failed = F.filter(
        F.array(*[F.when(checks[name], F.lit(name)) for name in SANITY_CHECKS]), lambda x: x.isNotNull()
    )
    return bars.select("source_file", "line_no", failed.alias("failed")).filter(F.size("failed") > 0)


def coverage_by_class(stats: DataFrame) -> DataFrame:
    """Series, bars, complete feature rows and volume per asset class and year."""
    complete = F.col("vol_moving_avg").isNotNull() & F.col("adj_close_rolling_med").isNotNull()
    return (
        stats.filter(F.col("Date").isNotNull())
        .groupBy("security_name", F.year("Date").alias("year"))
        .agg(
            F.count_distinct("source_file").alias("series"),
            F.count(F.lit(1)).alias("bars"),
            F.count(F.when(complete, 1)).alias("complete_rows"),
            F.sum(finite_or_null(F.col("Volume"))).alias("total_volume"),
        )
    )


def volume_spikes(stats: DataFrame, ratio: float = 3.0) -> DataFrame:
    """Bars whose Volume is at least ``ratio`` times its 30-row trailing mean.

    Only bars with a trailing mean above zero and a finite volume qualify;
    these are the days a volume model finds hardest.
    """
    rel = F.col("Volume") / F.col("vol_moving_avg")
    return stats.filter(
        is_finite(F.col("Volume")) & (F.col("vol_moving_avg") > 0) & (rel >= ratio)
    ).select("source_file", "line_no", "symbol", "Date", "Volume", "vol_moving_avg", rel.alias("volume_ratio"))
