"""Volume-model jobs: training, publishing, evaluation, tuning and scoring.

Scoring jobs take the path of a saved model. When none is given they use
the standard model fitted on the same archive tables (fitted once per
session and saved under the session's checkpoint folder), which is what the
scoring service would have loaded after the last training run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import model, registry, requests, serving, training
from tickwise.operators.model import ForestSettings
from tickwise.plans import archive
from tickwise.session import scratch_path
from tickwise.sources import tables
from tickwise.sources.publish import publish_table

_FITTED: dict[tuple, str] = {}


def split_training_rows(spark: SparkSession, tables_dir: str, published_root: str | None = None) -> DataFrame:
    """Training rows of the archive, or of the stats published in ``published_root``, with the repeatable hash split."""
    stats = archive.current_stats(spark, tables_dir, published_root)
    rows = training.training_rows(stats, carry=("security_name",))
    return training.with_hash_split(rows)


def train_volume_model(
    spark: SparkSession,
    tables_dir: str,
    model_path: str | None = None,
    overwrite: bool = False,
    settings: ForestSettings = ForestSettings(),
    metrics_path: str | None = None,
    published_root: str | None = None,
) -> DataFrame:
    """Fit the forest on the train side, save it, and report its test errors.

    Returns one row: n_train, n_test, mae, mse and baseline_mae (always
    predicting the mean train label), also written as a table at
    ``metrics_path`` (default: beside the model). The training rows are
    persisted for the forest's passes and released afterwards; the metrics
    are checkpointed so they outlive that cache.
    """
    path = model_path or scratch_path(spark, "volume-model")
    model.check_free(spark, path, overwrite)
    rows = split_training_rows(spark, tables_dir, published_root).persist()
    try:
        train = rows.filter(F.col("split") == "train")
        test = rows.filter(F.col("split") == "test")
        fitted = model.fit_volume_model(train, settings)
        model.save_model(fitted, path, overwrite)
        scored = model.predict(fitted, model.feature_columns(test))
        mean_label = train.select(F.avg("label")).scalar()
        n_train = train.select(F.count(F.lit(1))).scalar()
        err = F.col("prediction") - F.col("label")
        metrics = scored.agg(
            F.count(F.lit(1)).alias("n_test"),
            F.avg(F.abs(err)).alias("mae"),
            F.avg(err * err).alias("mse"),
            F.avg(F.abs(mean_label - F.col("label"))).alias("baseline_mae"),
        ).select(n_train.alias("n_train"), "n_test", "mae", "mse", "baseline_mae")
        metrics = metrics.checkpoint(eager=True)
    finally:
        rows.unpersist()
    metrics.write.mode("overwrite").parquet(metrics_path or f"{path.rstrip('/')}-metrics")
    return metrics


def _standard_key(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    return spark.sparkContext.applicationId, tables_dir.rstrip("/")


def standard_model_path(spark: SparkSession, tables_dir: str, rows: DataFrame | None = None) -> str:
    """Path of the standard model fitted on these tables; fitted at most once per session.

    ``rows`` are the tables' split training rows, where the caller has them.
    """
    key = _standard_key(spark, tables_dir)
    if key not in _FITTED:
        path = scratch_path(spark, "volume-model")
        rows = split_training_rows(spark, tables_dir) if rows is None else rows
        train = rows.filter(F.col("split") == "train").select("features", "label").persist()
        try:
            model.save_model(model.fit_volume_model(train), path)
        finally:
            train.unpersist()
        _FITTED[key] = path
    return _FITTED[key]


def _rows_and_model(spark: SparkSession, tables_dir: str, model_path: str | None) -> tuple[DataFrame, str]:
    """Split training rows and a model's path; a standard model still to be fitted shares one computation of the rows."""
    rows = split_training_rows(spark, tables_dir)
    if model_path is None:
        if _standard_key(spark, tables_dir) not in _FITTED:
            rows = publish_table(spark, rows, scratch_path(spark, "training-rows"), "training_rows")
        model_path = standard_model_path(spark, tables_dir, rows)
    return rows, model_path


def publish_model(
    spark: SparkSession,
    tables_dir: str,
    model_path: str | None = None,
    overwrite: bool = False,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit, save and reload the model; report its saved parameters and whether it round-trips.

    ``same_predictions`` compares, on every training row, the prediction of
    the fitted model with that of the model loaded back from the path. Both
    models score the same rows in one pass, so no join is needed.
    """
    path = model_path or scratch_path(spark, "volume-model")
    model.check_free(spark, path, overwrite)
    rows = split_training_rows(spark, tables_dir).persist()
    try:
        fitted = model.fit_volume_model(rows.filter(F.col("split") == "train"), settings)
        model.save_model(fitted, path, overwrite)
        loaded = model.load_model(spark, path)
        before = model.predict(fitted, model.feature_columns(rows)).withColumnRenamed("prediction", "_before")
        after = model.predict(loaded, before)
        same = after.agg(
            F.coalesce(F.bool_and(F.col("_before").eqNullSafe(F.col("prediction"))), F.lit(True)).alias("same")
        ).checkpoint(eager=True)
    finally:
        rows.unpersist()
    forest = model.forest_of(loaded)
    return same.select(
        F.lit(path).alias("model_path"),
        F.lit(forest.getNumTrees).cast("int").alias("num_trees"),
        F.lit(forest.getOrDefault("maxDepth")).cast("int").alias("max_depth"),
        F.lit(forest.getOrDefault("maxBins")).cast("int").alias("max_bins"),
        F.lit(forest.getOrDefault("seed")).cast("bigint").alias("seed"),
        F.col("same").alias("same_predictions"),
    )


def backtest(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Every training row scored by the model, with its split and residual."""
    rows, path = _rows_and_model(spark, tables_dir, model_path)
    scored = model.predict(model.load_model(spark, path), model.feature_columns(rows))
    return scored.select(
        "source_file",
        "line_no",
        "split",
        "label",
        "prediction",
        (F.col("prediction") - F.col("label")).alias("residual"),
    )


def holdout_errors(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """MAE and MSE of a saved model on the test side of the hash split."""
    test = backtest(spark, tables_dir, model_path).filter(F.col("split") == "test")
    return training.error_measures(test).select(F.col("n").alias("n_test"), "mae", "mse")


def residuals_by_series(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Per series and split: rows, MAE, bias and mean label of a saved model."""
    return backtest(spark, tables_dir, model_path).groupBy("source_file", "split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs("residual")).alias("mae"),
        F.avg("residual").alias("bias"),
        F.avg("label").alias("mean_label"),
    )


def residuals_by_month(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Per calendar month (UTC) and split: rows, MAE, bias and mean label of a saved model.

    Error that grows month by month on recent bars is the signal to retrain.
    """
    rows, path = _rows_and_model(spark, tables_dir, model_path)
    scored = model.predict(model.load_model(spark, path), model.feature_columns(rows))
    month = F.date_trunc("month", training.utc_date(F.col("ts"))).cast("date")
    return scored.groupBy(month.alias("month"), "split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mae"),
        F.avg(F.col("prediction") - F.col("label")).alias("bias"),
        F.avg("label").alias("mean_label"),
    )


def score_latest_features(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Prediction for each series from its last complete feature pair in series order.

    The last row is a ``max(struct(order key, ...))`` aggregate, pre-aggregated
    map-side, so a long series never gathers in one task.
    """
    path = model_path or standard_model_path(spark, tables_dir)
    stats = archive.stats(spark, tables_dir)
    complete = stats.filter(F.col("vol_moving_avg").isNotNull() & F.col("adj_close_rolling_med").isNotNull())
    last = complete.groupBy("source_file").agg(
        F.max(
            F.struct(
                F.col("Date").isNull().alias("undated"),
                "Date",
                "line_no",
                "symbol",
                "vol_moving_avg",
                "adj_close_rolling_med",
            )
        ).alias("r")
    ).select("source_file", "r.symbol", "r.Date", "r.vol_moving_avg", "r.adj_close_rolling_med")
    return model.predict(model.load_model(spark, path), last)


def score_feature_pairs(
    spark: SparkSession,
    tables_dir: str,
    model_path: str | None = None,
    pairs: Sequence[tuple[float | None, float | None]] = ((2.22, 0.23), (3.89, 2.0), (1.9, 9.0)),
) -> DataFrame:
    """Score literal (vol_moving_avg, adj_close_rolling_med) pairs, any number of them."""
    path = model_path or standard_model_path(spark, tables_dir)
    table = spark.createDataFrame(
        [(i, None if v is None else float(v), None if m is None else float(m)) for i, (v, m) in enumerate(pairs)],
        "idx int, vol_moving_avg double, adj_close_rolling_med double",
    )
    scored = model.predict(model.load_model(spark, path), table)
    return scored.withColumn(
        "error", F.when(F.col("prediction").isNull(), F.lit("invalid"))
    ).select("idx", "vol_moving_avg", "adj_close_rolling_med", "prediction", "error")


def score_request_log(
    spark: SparkSession,
    tables_dir: str,
    model_path: str | None = None,
    output_root: str | None = None,
) -> DataFrame:
    """Score every prediction request of the log; bad requests get an error, not a failure.

    The scored rows are written as a table (in ``output_root``, else a fresh
    folder of the checkpoint area, replacing any earlier version) and
    returned as written.
    """
    path = model_path or standard_model_path(spark, tables_dir)
    parsed = requests.parse_predictions(tables.score_requests(spark, tables_dir))
    scored = model.predict(model.load_model(spark, path), parsed, F.col("error").isNull())
    return publish_table(spark, scored, output_root or scratch_path(spark, "scored-requests"), "scored_requests")


def prediction_json(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Each scored request rendered as the service's JSON reply."""
    path = model_path or standard_model_path(spark, tables_dir)
    parsed = requests.parse_predictions(tables.score_requests(spark, tables_dir))
    scored = model.predict(model.load_model(spark, path), parsed, F.col("error").isNull())
    reply = F.when(
        F.col("error").isNull(),
        F.to_json(F.struct(F.array(F.array(F.col("prediction"))).alias("predictions"))),
    ).otherwise(F.to_json(F.struct(F.col("error").alias("error"))))
    return scored.select("request_id", reply.alias("response"))


def tune_forest_grid(
    spark: SparkSession,
    tables_dir: str,
    num_trees: Sequence[int] = (20, 50),
    max_depths: Sequence[int] = (5, 8),
    folds: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Cross-validated MAE of each (trees, depth) setting on the train side; marks the best.

    Folds come from a hash of symbol and date, so rows sharing them stay in
    one fold and the assignment does not depend on partitioning. One forest is
    fitted at a time: a fit spreads over the whole cluster and holds every
    row once per tree, so two at once would only share its memory. The models
    of a fold score its rows together.
    """
    rows = split_training_rows(spark, tables_dir).filter(F.col("split") == "train")
    fold = F.pmod(F.xxhash64(F.lit(seed), F.col("symbol"), F.col("ts")), F.lit(folds)).cast("int")
    data = rows.select("features", "label", fold.alias("fold")).persist()
    grid = [(trees, depth) for trees in num_trees for depth in max_depths]
    errors = []
    try:
        for k in range(folds):
            train = data.filter(F.col("fold") != k)
            scored = model.feature_columns(data.filter(F.col("fold") == k))
            for i, (trees, depth) in enumerate(grid):
                fitted = model.fit_volume_model(train, ForestSettings(num_trees=trees, max_depth=depth, seed=seed))
                scored = model.predict(fitted, scored).withColumnRenamed("prediction", f"prediction_{i}")
            found = scored.agg(*[F.avg(F.abs(F.col(f"prediction_{i}") - F.col("label"))) for i in range(len(grid))]).first()
            if found[0] is None:
                raise ValueError(f"fold {k} of {folds} has no training rows")
            errors.append(found)
    finally:
        data.unpersist()
    results = [(*setting, sum(maes) / folds) for setting, maes in zip(grid, zip(*errors, strict=True), strict=True)]
    best = min(results, key=lambda r: (r[2], r[0], r[1]))
    return spark.createDataFrame(
        [(t, d, m, (t, d) == best[:2]) for t, d, m in results],
        "num_trees int, max_depth int, cv_mae double, best boolean",
    )


def registry_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registered model's class and forest parameters, read from its metadata."""
    return registry.registry_params(tables.model_registry(spark, tables_dir))


def _registry_configs(spark: SparkSession, tables_dir: str) -> list:
    # The registry holds one row per saved model and does not grow, so its
    # parameter rows are brought to the driver to drive one fit per model.
    return registry.registry_params(tables.model_registry(spark, tables_dir)).orderBy("model_id").collect()


def _settings(row) -> ForestSettings:
    base = ForestSettings()
    return ForestSettings(
        num_trees=row.num_trees or base.num_trees,
        max_depth=row.max_depth if row.max_depth is not None else base.max_depth,
        max_bins=row.max_bins or base.max_bins,
        seed=row.seed if row.seed is not None else base.seed,
    )


def _fit_registered(train: DataFrame, row) -> Transformer:
    """A registered configuration fitted in its own form, bare forest or pipeline."""
    fit = model.fit_bare_forest if row.kind == "forest" else model.fit_volume_model
    return fit(train, _settings(row))


def train_registry_models(spark: SparkSession, tables_dir: str, models_root: str | None = None) -> DataFrame:
    """Refit every registered configuration on the train side and report its test errors.

    With ``models_root`` set, each refitted model is also saved at
    ``models_root/model_path`` in the registry's form (bare forest or pipeline).
    """
    rows = split_training_rows(spark, tables_dir).persist()
    out = []
    try:
        train = rows.filter(F.col("split") == "train")
        test = model.feature_columns(rows.filter(F.col("split") == "test"))
        n_test = test.count()
        for r in _registry_configs(spark, tables_dir):
            if not r.valid:
                out.append((r.model_id, False, None, None, None))
                continue
            fitted = _fit_registered(train, r)
            if models_root and r.kind is not None:
                model.save_model(fitted, f"{models_root.rstrip('/')}/{r.model_path}", overwrite=True)
            e = training.error_measures(model.predict(fitted, test)).first()
            out.append((r.model_id, True, n_test, e.mae, e.mse))
    finally:
        rows.unpersist()
    return spark.createDataFrame(out, "model_id bigint, ok boolean, n_test bigint, mae double, mse double")


def registry_models_root(spark: SparkSession, tables_dir: str, rows: DataFrame | None = None) -> str:
    """A folder holding a refitted model at the path of every registered model that ever serves.

    Built once per session. ``rows`` are the tables' split training rows, where
    the caller keeps them.
    """
    key = ("registry", spark.sparkContext.applicationId, tables_dir.rstrip("/"))
    if key not in _FITTED:
        root = scratch_path(spark, "registry-models")
        timeline = registry.activation_timeline(tables.model_registry(spark, tables_dir))
        serving = {row.model_id for row in timeline.select("model_id").collect()}
        kept = _train_side(spark, tables_dir).persist() if rows is None else rows
        try:
            for r in _registry_configs(spark, tables_dir):
                if r.model_id in serving:
                    fitted = _fit_registered(kept.filter(F.col("split") == "train"), r)
                    model.save_model(fitted, f"{root}/{r.model_path}", overwrite=True)
        finally:
            if rows is None:
                kept.unpersist()
        _FITTED[key] = root
    return _FITTED[key]


def _train_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What fits read of the split training rows, and no more, since it is kept in memory."""
    return split_training_rows(spark, tables_dir).filter(F.col("split") == "train").select("features", "label", "split")


def serving_models(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """``registry_models_root`` and ``standard_model_path``, fitted on one computation of the training rows."""
    rows = _train_side(spark, tables_dir).persist()
    try:
        return registry_models_root(spark, tables_dir, rows), standard_model_path(spark, tables_dir, rows)
    finally:
        rows.unpersist()


def active_model_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each registered model served and how many prediction requests arrived meanwhile."""
    timeline = registry.activation_timeline(tables.model_registry(spark, tables_dir))
    parsed = requests.parse_predictions(tables.score_requests(spark, tables_dir))
    assigned = registry.assign_active_model(parsed.select("request_id", "received_at"), timeline)
    counts = (
        assigned.filter(F.col("model_id").isNotNull())
        .groupBy("model_id")
        .agg(F.count_distinct("request_id").alias("requests"))
    )
    return (
        timeline.join(counts, "model_id", "left")
        .select(
            "model_id",
            "model_path",
            "active_from",
            "active_to",
            F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        )
    )


def score_with_active_model(
    spark: SparkSession,
    tables_dir: str,
    models_root: str | None = None,
    default_model_path: str | None = None,
) -> DataFrame:
    """Re-score the whole log, each request by the model active when it arrived.

    Models are loaded from ``models_root/model_path``; before the first
    activation the default model serves. The registry is small and fixed, so
    the driver loads each servable model once and scores its share of the
    requests, read from assignments staged partitioned by model; the shares
    are unioned.
    """
    if models_root or default_model_path:
        root = models_root or registry_models_root(spark, tables_dir)
        default = default_model_path or standard_model_path(spark, tables_dir)
    else:
        root, default = serving_models(spark, tables_dir)
    timeline = registry.activation_timeline(tables.model_registry(spark, tables_dir))
    parsed = requests.parse_predictions(tables.score_requests(spark, tables_dir))
    # Assignments are staged partitioned by model: each model reads its own
    # share, and the lineage is cut.
    return serving.score_by_active_model(
        spark, parsed, timeline, root, default, staging_path=scratch_path(spark, "assigned-requests")
    )
