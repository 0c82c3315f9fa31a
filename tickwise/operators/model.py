"""The volume model: fit, save, load and score with Spark ML.

The model predicts a bar's Volume from its two rolling features, in the
order ``[vol_moving_avg, adj_close_rolling_med]``. It is saved as a
``PipelineModel`` (feature assembly followed by the regression forest), so a
scoring job needs only the path. A bare ``RandomForestRegressionModel`` is
also accepted; the loader tells the two apart by the class recorded in the
saved metadata.

Scoring never fails on a bad row: rows whose features are missing or not
finite are scored with placeholder inputs and their prediction is masked to
NULL, so one malformed request cannot stop a batch.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.fields import is_finite
from tickwise.operators.training import FEATURES
from tickwise.sources.publish import path_exists

VECTOR_COLUMN = "feature_vector"


@dataclass(frozen=True)
class ForestSettings:
    """Regression-forest settings; the defaults are those of the production model."""

    num_trees: int = 20
    max_depth: int = 5
    max_bins: int = 32
    seed: int = 42
    impurity: str = "variance"
    bootstrap: bool = True
    subsampling_rate: float = 1.0
    feature_subset_strategy: str = "auto"
    min_instances_per_node: int = 1
    min_info_gain: float = 0.0

    def estimator(self, features_col: str = VECTOR_COLUMN, label_col: str = "label") -> RandomForestRegressor:
        return RandomForestRegressor(
            featuresCol=features_col,
            labelCol=label_col,
            predictionCol="prediction",
            numTrees=self.num_trees,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            seed=self.seed,
            impurity=self.impurity,
            bootstrap=self.bootstrap,
            subsamplingRate=self.subsampling_rate,
            featureSubsetStrategy=self.feature_subset_strategy,
            minInstancesPerNode=self.min_instances_per_node,
            minInfoGain=self.min_info_gain,
        )


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURES, outputCol=VECTOR_COLUMN, handleInvalid="keep")


def feature_columns(rows: DataFrame) -> DataFrame:
    """Training rows (features array, label) as the two named feature columns plus label."""
    return rows.select(
        *[c for c in rows.columns if c not in ("features",)],
        *[F.col("features")[i].alias(name) for i, name in enumerate(FEATURES)],
    )


def fit_volume_model(rows: DataFrame, settings: ForestSettings = ForestSettings()) -> PipelineModel:
    """Fit assembly plus forest on training rows (features array and label)."""
    pipeline = Pipeline(stages=[assembler(), settings.estimator()])
    return pipeline.fit(feature_columns(rows).select(*FEATURES, "label"))


def fit_bare_forest(rows: DataFrame, settings: ForestSettings = ForestSettings()) -> RandomForestRegressionModel:
    """Fit a forest on an assembled vector, saved without its assembly stage."""
    vectors = assembler().transform(feature_columns(rows).select(*FEATURES, "label"))
    return settings.estimator().fit(vectors)


def check_free(spark: SparkSession, path: str, overwrite: bool = False) -> None:
    """Refuse a taken model path before the work of a fit, not after it."""
    if not overwrite and path_exists(spark, path):
        raise FileExistsError(f"{path} exists; pass overwrite=True to replace it")


def save_model(model: Transformer, path: str, overwrite: bool = False) -> str:
    """Save ``model`` at ``path``; an existing path is an error unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def model_metadata(spark: SparkSession, path: str) -> dict:
    """The JSON metadata a saved Spark ML model keeps under ``metadata/``."""
    line = spark.read.text(f"{path.rstrip('/')}/metadata").first()
    if line is None:
        raise ValueError(f"no model metadata under {path}")
    return json.loads(line[0])


def load_model(spark: SparkSession, path: str) -> Transformer:
    """Load a saved volume model, either a pipeline or a bare forest."""
    cls = model_metadata(spark, path).get("class", "")
    if cls.endswith("PipelineModel"):
        return PipelineModel.load(path)
    if cls.endswith("RandomForestRegressionModel"):
        return RandomForestRegressionModel.load(path)
    raise ValueError(f"{path} holds a {cls or 'model of unknown class'}, not a volume model")


def forest_of(model: Transformer) -> RandomForestRegressionModel:
    if isinstance(model, RandomForestRegressionModel):
        return model
    forests = [s for s in model.stages if isinstance(s, RandomForestRegressionModel)]
    if not forests:
        raise ValueError("the pipeline holds no regression forest")
    return forests[-1]


def valid_features(df: DataFrame) -> Column:
    """True when both feature columns are finite numbers."""
    out = F.lit(True)
    for c in FEATURES:
        out = out & is_finite(F.col(c))
    return out


def predict(model: Transformer, df: DataFrame, valid: Column | None = None) -> DataFrame:
    """Append ``prediction`` for the two feature columns of ``df``.

    Rows where ``valid`` is false get a NULL prediction; their inputs are
    replaced by 0.0 before the model sees them, so they cannot fail the job.
    The forest reads a vector assembled here, so bare forests and pipelines
    behave alike; the pipeline's own assembly stage is skipped.
    """
    valid = valid_features(df) if valid is None else valid
    forest = forest_of(model)
    inputs = df.withColumn("_valid", valid).withColumns(
        {f"_in_{i}": F.when(F.col("_valid"), F.col(c)).otherwise(F.lit(0.0)) for i, c in enumerate(FEATURES)}
    )
    vectors = VectorAssembler(
        inputCols=[f"_in_{i}" for i in range(len(FEATURES))],
        outputCol="_vector",
        handleInvalid="keep",
    ).transform(inputs)
    forest = forest.copy()
    forest.setFeaturesCol("_vector").setPredictionCol("_prediction")
    scored = forest.transform(vectors)
    return scored.withColumn("prediction", F.when(F.col("_valid"), F.col("_prediction"))).drop(
        "_valid", "_vector", "_prediction", *[f"_in_{i}" for i in range(len(FEATURES))]
    )
