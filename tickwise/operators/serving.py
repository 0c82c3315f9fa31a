"""Scoring requests with whichever registered model was active at their arrival."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import model, registry


def score_by_active_model(
    spark: SparkSession,
    parsed: DataFrame,
    timeline: DataFrame,
    models_root: str,
    default_model_path: str,
    loaded: dict[str, Transformer] | None = None,
    staging_path: str | None = None,
) -> DataFrame:
    """Score parsed requests, each by the model active at its received_at.

    The registry is small and fixed in size, so the servable models are
    listed on the driver, loaded once (``loaded`` caches them across calls)
    and each scores its share of the requests; the shares are unioned.
    With ``staging_path`` the assignments are first written partitioned by
    model, so each model reads only its own share (partition pruning) rather
    than filtering the whole table. Returns request_id, received_at,
    model_id, error, prediction.
    """
    cache = {} if loaded is None else loaded
    assigned = registry.assign_active_model(parsed, timeline)
    if staging_path is not None:
        keyed = assigned.withColumn("_model", F.coalesce(F.col("model_id"), F.lit(-1)).cast("bigint"))
        keyed.write.mode("overwrite").partitionBy("_model").parquet(staging_path)
        assigned = spark.read.parquet(staging_path)
    served = [(None, default_model_path)] + [
        (r.model_id, f"{models_root.rstrip('/')}/{r.model_path}")
        for r in timeline.select("model_id", "model_path").collect()
    ]
    parts = []
    for model_id, path in served:
        if path not in cache:
            cache[path] = model.load_model(spark, path)
        if staging_path is not None:
            share = assigned.filter(F.col("_model") == F.lit(-1 if model_id is None else model_id)).drop("_model")
        else:
            share = assigned.filter(
                F.col("model_id").isNull() if model_id is None else F.col("model_id") == F.lit(model_id)
            )
        parts.append(model.predict(cache[path], share, F.col("error").isNull()))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.select(
        "request_id", "received_at", F.col("model_id").cast("bigint").alias("model_id"), "error", "prediction"
    )
