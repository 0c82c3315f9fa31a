"""Exploratory aggregates over bars and training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.fields import finite_or_null, is_finite

# Quantiles of volume reported per asset class and year.
VOLUME_QUANTILES = [0.1, 0.5, 0.9, 0.99]
# Sketch accuracy: rank error at most n / accuracy, i.e. 0.01 % of a group.
QUANTILE_ACCURACY = 10_000


def daily_market_volume(latest_bars: DataFrame) -> DataFrame:
    """Per asset class and trading day: active series, total volume, median adjusted close.

    Expects one bar per series and date. ``median`` is Spark's exact,
    interpolated percentile; its state holds the distinct values of a group
    (one per active series that day), and merges map-side.
    """
    return latest_bars.groupBy("security_name", "Date").agg(
        F.count(F.lit(1)).alias("series"),
        F.coalesce(F.sum(finite_or_null(F.col("Volume"))), F.lit(0.0)).alias("total_volume"),
        F.median(finite_or_null(F.col("Adj_Close"))).alias("median_adj_close"),
    )


def feature_label_correlation(rows: DataFrame) -> DataFrame:
    """Pearson correlation of each feature with the label, per asset class and over all.

    Expects security_name, features [vol_moving_avg, adj_close_rolling_med]
    and label. Both levels come from one grouping-sets aggregation.
    """
    x1 = F.col("features")[0]
    x2 = F.col("features")[1]
    y = F.col("label")
    framed = rows.select("security_name", x1.alias("x1"), x2.alias("x2"), y.alias("y"))
    agg = framed.rollup("security_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.corr("x1", "y").alias("c1"),
        F.corr("x2", "y").alias("c2"),
        F.var_pop("x1").alias("v1"),
        F.var_pop("x2").alias("v2"),
        F.var_pop("y").alias("vy"),
        F.grouping("security_name").alias("g"),
    )
    defined = (F.col("n") >= 2) & (F.col("vy") > 0)
    return agg.select(
        F.when(F.col("g") == 1, F.lit("all")).otherwise(F.col("security_name")).alias("security_name"),
        "n",
        F.when(defined & (F.col("v1") > 0), F.col("c1")).alias("corr_vol_avg"),
        F.when(defined & (F.col("v2") > 0), F.col("c2")).alias("corr_adj_med"),
    )


def volume_quantiles(bars: DataFrame, quantiles=VOLUME_QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate Volume quantiles per asset class and year, from mergeable sketches."""
    kept = bars.filter(is_finite(F.col("Volume")) & F.col("Date").isNotNull())
    agg = kept.groupBy("security_name", F.year("Date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("Volume", list(quantiles), accuracy).alias("values"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return agg.select(
        "security_name",
        "year",
        F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))).alias("p"),
        "n",
    ).select("security_name", "year", F.col("p.q").alias("q"), "n", F.col("p.value").alias("value"))


def monthly_bars(bars: DataFrame) -> DataFrame:
    """One bar per series and calendar month from one bar per day; only finite values count.

    Open is the month's first finite Open, Close and Adj_Close the last ones,
    High and Low the extremes and Volume the sum; a column without a finite
    value is NULL.
    """
    value = lambda name: finite_or_null(F.col(name))
    at = lambda name: F.when(value(name).isNotNull(), F.col("Date"))
    return (
        bars.filter(F.col("Date").isNotNull())
        .groupBy("source_file", F.trunc("Date", "month").alias("month"))
        .agg(
            F.min("symbol").alias("symbol"),
            F.min("security_name").alias("security_name"),
            F.count("*").alias("bars"),
            F.min_by("Open", at("Open")).alias("Open"),
            F.max(value("High")).alias("High"),
            F.min(value("Low")).alias("Low"),
            F.max_by("Close", at("Close")).alias("Close"),
            F.max_by("Adj_Close", at("Adj_Close")).alias("Adj_Close"),
            F.sum(value("Volume")).alias("Volume"),
        )
    )
