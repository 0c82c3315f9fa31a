"""The model registry: saved-model parameters, activation timeline, as-of model lookup.

A registry row can serve once its metadata is valid JSON naming a forest or
a pipeline and it has an activation time. At time t the active model is the
servable row with the latest activated_at <= t (ties: larger model_id);
before the first activation a default model serves (model_id NULL).

The registry holds one row per saved model and does not grow with traffic,
so its own windows run over a handful of rows, and the timeline becomes one
conditional expression in which each request finds its model without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _param(metadata: Column, name: str) -> Column:
    return F.coalesce(
        F.get_json_object(metadata, f"$.paramMap.{name}"),
        F.get_json_object(metadata, f"$.defaultParamMap.{name}"),
    )


def registry_params(registry: DataFrame) -> DataFrame:
    """Class and forest parameters of each registered model, read from its metadata text."""
    meta = F.col("metadata")
    valid = F.json_object_keys(meta).isNotNull()
    cls = F.get_json_object(meta, "$.class")
    kind = (
        F.when(cls.endswith("RandomForestRegressionModel"), F.lit("forest"))
        .when(cls.endswith("PipelineModel"), F.lit("pipeline"))
    )
    return registry.select(
        "model_id",
        "model_path",
        valid.alias("valid"),
        F.when(valid, kind).alias("kind"),
        F.when(valid, _param(meta, "seed").try_cast("bigint")).alias("seed"),
        F.when(valid, _param(meta, "numTrees").try_cast("int")).alias("num_trees"),
        F.when(valid, _param(meta, "maxDepth").try_cast("int")).alias("max_depth"),
        F.when(valid, _param(meta, "maxBins").try_cast("int")).alias("max_bins"),
    )


def activation_timeline(registry: DataFrame) -> DataFrame:
    """Registry rows that ever serve, with the interval [active_from, active_to) they serve.

    Of several servable rows activated at the same instant only the largest
    model_id ever serves.
    """
    params = registry_params(registry)
    servable = (
        params.filter(F.col("valid") & F.col("kind").isNotNull())
        .join(registry.select("model_id", "activated_at"), "model_id")
        .filter(F.col("activated_at").isNotNull())
    )
    same_instant = Window.partitionBy("activated_at")
    winners = servable.withColumn("_top", F.max("model_id").over(same_instant)).filter(
        F.col("model_id") == F.col("_top")
    )
    in_order = Window.orderBy("activated_at")
    return winners.select(
        "model_id",
        "model_path",
        "kind",
        F.col("activated_at").alias("active_from"),
        F.lead("activated_at").over(in_order).alias("active_to"),
    )


def assign_active_model(events: DataFrame, timeline: DataFrame, time_col: str = "received_at") -> DataFrame:
    """Add ``model_id`` and ``model_path`` of the model active at each event's time.

    Events before the first activation get NULLs (the default model).
    """
    since = timeline.schema["active_from"].dataType
    # As text, so that no time zone but the session's has a part in the comparison.
    steps = timeline.orderBy("active_from").select(F.col("active_from").cast("string"), "model_id", "model_path")
    active = F.lit(None).cast("struct<model_id:bigint,model_path:string>")
    for start, model_id, path in steps.collect():
        found = F.struct(F.lit(model_id).cast("bigint").alias("model_id"), F.lit(path).alias("model_path"))
        active = F.when(F.col(time_col) >= F.lit(start).cast(since), found).otherwise(active)
    return events.withColumn("_active", active).select(*events.columns, "_active.model_id", "_active.model_path")
