"""Jobs over series side by side: the trading-day panel, models per ticker, and return peers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import panel, peers, rolling
from tickwise.operators.joins import join_lookup
from tickwise.operators.quality import latest_per_date
from tickwise.operators.training import FEATURES
from tickwise.plans import archive
from tickwise.plans.retraining import usable_examples, with_features_before
from tickwise.session import scratch_path
from tickwise.sources.publish import publish_table, published


def latest_bars(spark: SparkSession, tables_dir: str, published_root: str | None = None) -> DataFrame:
    return latest_per_date(archive.current_bars(spark, tables_dir, published_root))


def trading_day_panel(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """All series on one trading calendar, released as the table ``panel``."""
    rows = panel.trading_day_panel(latest_bars(spark, tables_dir))
    return publish_table(spark, rows, output_root or scratch_path(spark, "panel"), "panel")


def return_peers(spark: SparkSession, tables_dir: str, k: int = 5, min_days: int = 250) -> DataFrame:
    """The ``k`` series whose daily returns move most like each ticker's own."""
    return peers.return_peers(latest_bars(spark, tables_dir), k, min_days)


def forecast_next_volumes(
    spark: SparkSession, tables_dir: str, models_root: str, stats: DataFrame | None = None
) -> DataFrame:
    """source_file and next_volume of every series, from the models saved in ``models_root``.

    ``stats`` are the features of the tables' latest bars, where the caller has them.
    """
    if stats is None:
        stats = rolling.rolling_features(latest_bars(spark, tables_dir), series_sizes=archive.line_counts(spark, tables_dir))
    last = stats.groupBy("source_file").agg(F.max_by(F.struct(*FEATURES), "Date").alias("last"))
    models = join_lookup(last, published(spark, models_root, "series_models"), "source_file", "left")
    value = panel.predicted([F.col(f"last.{name}") for name in FEATURES])
    return models.select("source_file", value.alias("next_volume"))


def per_ticker_volume_models(spark: SparkSession, tables_dir: str, models_root: str | None = None) -> DataFrame:
    """Fit, test and save a model of every ticker's own, and forecast its next volume.

    The models are released as one table of coefficients, ``series_models``;
    errors and forecasts come from that table. The archive is parsed once, and
    its features are written for both the fits and the forecasts. Columns:
    source_file, n_train, n_test, mae, naive_mae of predicting the moving
    average, and next_volume.
    """
    root = models_root or scratch_path(spark, "series-models")
    paired = with_features_before(latest_bars(spark, tables_dir), archive.line_counts(spark, tables_dir))
    paired = paired.select("source_file", "Date", "Volume", *FEATURES, *[f"before_{name}" for name in FEATURES])
    path = scratch_path(spark, "series-features")
    paired.write.parquet(path)
    paired = spark.read.schema(paired.schema).parquet(path)
    examples = panel.with_latest_held_out(usable_examples(paired)).persist()
    try:
        models = publish_table(spark, panel.fit_series_models(examples), root, "series_models")
        tested = join_lookup(examples.filter("is_test"), models, "source_file")
        error = panel.predicted([F.col("features")[0], F.col("features")[1]]) - F.col("label")
        errors = tested.groupBy("source_file").agg(
            F.avg(F.abs(error)).alias("mae"), F.avg(F.abs(F.col("features")[0] - F.col("label"))).alias("naive_mae")
        )
        errors = errors.checkpoint(eager=True)
    finally:
        examples.unpersist()
    forecasts = forecast_next_volumes(spark, tables_dir, root, paired)
    found = forecasts.join(models, "source_file", "left").join(errors, "source_file", "left")
    counts = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("n_train", "n_test")]
    return found.select("source_file", *counts, "mae", "naive_mae", "next_volume")
