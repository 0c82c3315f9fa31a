"""Scheduled retraining of the volume model, and its accuracy over the years.

A retrained model is a challenger: it is saved under a new path and serves only
if it beats the serving model on the same test rows. The registry is a published
table, and its new version is released together with the comparison, in one
step. A run that stops before leaves the serving model in force.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.fields import is_finite
from tickwise.operators import model, registry, rolling
from tickwise.operators.model import ForestSettings
from tickwise.operators.quality import latest_per_date
from tickwise.operators.training import FEATURES
from tickwise.plans import archive
from tickwise.plans.models import split_training_rows
from tickwise.session import scratch_path
from tickwise.sources import tables
from tickwise.sources.publish import Publication

# Examples that one task of a fit holds: a fit keeps them unpacked, many times larger than their files.
EXAMPLES_PER_TASK = 500_000

COMPARISON = "role string, model_id bigint, n_test bigint, mae double, serves_next boolean"


def current_registry(spark: SparkSession, tables_dir: str, registry_root: str | None = None) -> DataFrame:
    """The newest registry released in ``registry_root``, or the table where none has been yet."""
    if registry_root and "model_registry" in (released := Publication(spark, registry_root)).tables:
        return released.read("model_registry")
    return tables.model_registry(spark, tables_dir)


def serving_model(models: DataFrame) -> tuple[int, str] | None:
    """Id and path of the registered model that becomes active last; None if none ever does."""
    last = registry.activation_timeline(models).orderBy(F.desc("active_from")).select("model_id", "model_path").first()
    return None if last is None else (last.model_id, last.model_path)


def retrain_and_promote(
    spark: SparkSession,
    tables_dir: str,
    models_root: str,
    registry_root: str,
    published_root: str | None = None,
    settings: ForestSettings = ForestSettings(),
    rows: DataFrame | None = None,
) -> DataFrame:
    """Fit a challenger, compare it with the serving model and let the better one serve next.

    Models lie at their registered paths below ``models_root``. Stats come from
    the table published in ``published_root``, else from the archive in
    ``tables_dir``; ``rows`` are their split training rows, where the caller
    keeps them. The challenger learns from all rows of the train side; both
    models are tested on the test side. It is registered in any case, but
    activated only if its mean absolute error is smaller or nothing serves yet.

    Returns one row per model: role ('serving' or 'challenger'), model_id (NULL
    for the challenger), n_test, mae and serves_next. The rows are also released
    in ``registry_root``, as ``comparison`` beside the new ``model_registry``.
    """
    publication = Publication(spark, registry_root)
    models = current_registry(spark, tables_dir, registry_root)
    serving = serving_model(models)
    kept = rows is not None
    rows = rows if kept else split_training_rows(spark, tables_dir, published_root).select("features", "label", "split").persist()
    try:
        challenger = model.fit_volume_model(rows.filter("split = 'train'"), settings)
        path = f"volume-model-{uuid.uuid4().hex[:12]}"
        model.save_model(challenger, f"{models_root.rstrip('/')}/{path}")
        candidates = {"challenger": challenger}
        if serving:
            candidates["serving"] = model.load_model(spark, f"{models_root.rstrip('/')}/{serving[1]}")
        scored = model.feature_columns(rows.filter("split = 'test'"))
        for role, candidate in candidates.items():
            scored = model.predict(candidate, scored).withColumnRenamed("prediction", role)
        errors = [F.avg(F.abs(F.col(role) - F.col("label"))).alias(role) for role in candidates]
        measured = scored.agg(F.count("*").alias("n_test"), *errors).first().asDict()
    finally:
        if not kept:
            rows.unpersist()

    mae = {role: measured[role] for role in candidates}
    won = not serving or (mae["challenger"] is not None and mae["challenger"] < mae["serving"])
    compared = [("challenger", None, measured["n_test"], mae["challenger"], won)]
    if serving:
        compared.append(("serving", serving[0], measured["n_test"], mae["serving"], not won))
    metadata = json.dumps(model.model_metadata(spark, f"{models_root.rstrip('/')}/{path}"))
    types = {field.name: field.dataType for field in models.schema}
    now = F.current_timestamp().cast(types["activated_at"])
    last = F.coalesce(F.max("activated_at"), now)
    # Later than every activation so far, even one set for the future.
    new = models.agg((F.coalesce(F.max("model_id"), F.lit(0)) + 1).alias("model_id"), last.alias("last")).select(
        "model_id",
        F.lit(path).alias("model_path"),
        F.lit(metadata).alias("metadata"),
        F.current_timestamp().cast(types["saved_at"]).alias("saved_at"),
        F.when(F.lit(won), F.greatest(now, F.col("last") + F.expr("INTERVAL 1 MICROSECOND"))).alias("activated_at"),
    )
    new = new.select(*[F.col(name).cast(types[name]).alias(name) for name in models.columns])
    publication.write("model_registry", models.unionByName(new).coalesce(1))
    comparison = publication.write("comparison", spark.createDataFrame(compared, COMPARISON).coalesce(1))
    publication.commit()
    return comparison


def with_features_before(bars: DataFrame, series_sizes: DataFrame | None = None) -> DataFrame:
    """Stats of ``bars`` with both features of the bar before in its series, as ``before_<feature>``.

    ``series_sizes`` (see :func:`tickwise.operators.rolling.hot_series`) saves
    computing the bars to count them.
    """

    def before(name: str):
        return lambda frame, full: F.when(full, F.first(name).over(frame))

    stats = rolling.rolling_features(bars, series_sizes=series_sizes)
    earlier = {f"before_{name}": before(name) for name in FEATURES}
    return rolling.trailing_features(stats, earlier, 2, series_sizes=series_sizes)


def usable_examples(paired: DataFrame) -> DataFrame:
    """Examples among rows of :func:`with_features_before`: those whose label and features are finite."""
    usable = is_finite(F.col("Volume"))
    for name in FEATURES:
        usable &= is_finite(F.col(f"before_{name}"))
    return paired.filter(usable).select(
        "source_file", "Date", F.col("Volume").alias("label"), F.array(*[f"before_{name}" for name in FEATURES]).alias("features")
    )


def next_bar_examples(bars: DataFrame, series_sizes: DataFrame | None = None) -> DataFrame:
    """Each bar's Volume as ``label`` with the two features of the bar before it in its series.

    ``bars`` has one bar per series and date. Examples whose label or features
    are missing or not finite are left out. Columns: source_file, Date, label,
    features.
    """
    return usable_examples(with_features_before(bars, series_sizes))


def walk_forward_backtest(
    spark: SparkSession,
    tables_dir: str,
    test_years: int = 5,
    published_root: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Errors of the volume model when every year is predicted from earlier years only.

    The model sees nothing of the day it predicts: its features are those of the
    bar before. One row for each of the latest ``test_years`` years that have
    examples and are not the first: test_year, n_train, n_test, mae, and
    naive_mae of predicting the moving average itself.
    """
    bars = latest_per_date(archive.current_bars(spark, tables_dir, published_root))
    sizes = None if published_root else archive.line_counts(spark, tables_dir)
    path = scratch_path(spark, "next-bar-examples")
    # In folders by year, so that each fit and test reads only its own years.
    next_bar_examples(bars, sizes).withColumn("year", F.year("Date")).write.partitionBy("year").parquet(path)
    examples = spark.read.schema("source_file string, Date date, label double, features array<double>, year int").parquet(path)
    counts = dict(examples.groupBy("year").count().collect())  # one row per calendar year
    results = []
    for year in sorted(counts)[1:][-test_years:] if test_years > 0 else []:
        n_train = sum(n for earlier, n in counts.items() if earlier < year)
        tasks = max(spark.sparkContext.defaultParallelism, -(-n_train // EXAMPLES_PER_TASK))
        train = examples.filter(F.col("year") < year).select("features", "label").repartition(tasks)
        fitted = model.fit_volume_model(train, settings)
        scored = model.predict(fitted, model.feature_columns(examples.filter(F.col("year") == year)))
        errors = scored.agg(
            F.avg(F.abs(F.col("prediction") - F.col("label"))), F.avg(F.abs(F.col(FEATURES[0]) - F.col("label")))
        ).first()
        results.append((year, n_train, counts[year], *errors))
    return spark.createDataFrame(results, "test_year int, n_train bigint, n_test bigint, mae double, naive_mae double")
