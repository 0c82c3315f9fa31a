"""Training rows, train/test splits and error measures of the volume model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Inputs of the volume model, in vector order, and its label.
FEATURES = ["vol_moving_avg", "adj_close_rolling_med"]
LABEL = "Volume"
SPLIT_SEED = 42
TEST_SHARE_PERCENT = 20


def midnight_utc(date: Column) -> Column:
    """A date as the instant of its midnight in UTC, whatever the session time zone."""
    return F.make_timestamp(
        F.year(date), F.month(date), F.dayofmonth(date), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")))


def training_rows(stats: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Stats rows usable for training, as (features, label).

    A row is kept when both features, Date and Volume are present and not
    NaN; other columns do not matter. ``ts`` is Date at midnight UTC.
    ``carry`` names further stats columns to keep.
    """
    needed = FEATURES + ["Volume"]
    keep = F.col("Date").isNotNull()
    for c in needed:
        keep = keep & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return stats.filter(keep).select(
        "source_file",
        "line_no",
        "symbol",
        midnight_utc(F.col("Date")).alias("ts"),
        F.array(*[F.col(c) for c in FEATURES]).alias("features"),
        F.col(LABEL).alias("label"),
        *carry,
    )


def hash_bucket(symbol: Column, date: Column, seed: int = SPLIT_SEED) -> Column:
    """0-99 from the MD5 of 'seed|symbol|yyyy-MM-dd': first 8 hex digits, modulo 100."""
    text = F.concat_ws("|", F.lit(str(seed)), symbol, F.date_format(date, "yyyy-MM-dd"))
    digits = F.substring(F.md5(text), 1, 8)
    return (F.conv(digits, 16, 10).cast("bigint") % 100).cast("int")


def with_hash_split(rows: DataFrame, seed: int = SPLIT_SEED, test_percent: int = TEST_SHARE_PERCENT) -> DataFrame:
    """Add ``bucket`` and ``split``; rows sharing symbol and date always land together.

    The split depends only on each row's values, never on partitioning, so a
    rerun or a lost executor reproduces it exactly.
    """
    bucket = hash_bucket(F.col("symbol"), utc_date(F.col("ts")), seed)
    return rows.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") >= 100 - test_percent, F.lit("test")).otherwise(F.lit("train"))
    )


def with_random_split(rows: DataFrame, test_weight: float = 0.2, seed: int = SPLIT_SEED) -> DataFrame:
    """Add a seeded random ``split``, each row drawn once (one pass, no overlap or loss)."""
    return rows.withColumn(
        "split", F.when(F.rand(seed) < 1.0 - test_weight, F.lit("train")).otherwise(F.lit("test"))
    )


def error_measures(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """One row: n, MAE and MSE of ``prediction`` against ``label``; both NULL on no rows."""
    err = F.col(prediction) - F.col(label)
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
    )


def mean_predictor_errors(split_rows: DataFrame) -> DataFrame:
    """Errors on the test side of always predicting the mean train label.

    The mean is a scalar sub-query, computed once and inlined; no join.
    """
    mean_label = split_rows.filter(F.col("split") == "train").select(F.avg("label")).scalar()
    test = split_rows.filter(F.col("split") == "test")
    err = mean_label - F.col("label")
    return test.agg(
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
    ).select(mean_label.alias("mean_label"), "mae", "mse")
