"""Streaming jobs over the request log: de-duplication, scoring, model swaps, rate windows.

The log lands as Parquet files in ``landing_dir`` in logged_at order. Each
job aggregates per request_id in a streaming aggregation (``update`` mode):
the state keeps each request's first copy, so a retry or double log line
arriving in any later batch updates that request instead of adding a row,
and a late copy with an earlier received_at takes its place. There is no
watermark: a copy may arrive arbitrarily late and still counts, so the state
holds one entry per request id (use the RocksDB state store for large logs).

Jobs catch up with what has landed and stop; with ``every`` (a trigger interval
such as '1 minute') they keep running and return the running query.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickwise.operators import model, registry, requests, serving
from tickwise.operators.joins import join_lookup
from tickwise.operators.requests import first_copy
from tickwise.sources import tables
from tickwise.streaming.sinks import BATCH_COLUMN, batch_folder, change_log_writer, latest_per_key, started, write_once

ARRIVAL_COLUMNS = [
    "request_id", "received_at", "logged_at", "client_id", "method", "url", "copies", "last_received_at",
]
SCORED_COLUMNS = [
    "request_id", "received_at", "client_id", "vol_moving_avg", "adj_close_rolling_med", "error", "prediction",
]
SWAPPED_COLUMNS = ["request_id", "received_at", "model_id", "error", "prediction"]


def log_stream(spark: SparkSession, landing_dir: str, schema: StructType, max_files_per_trigger: int = 1) -> DataFrame:
    """The request log as a file stream, oldest landed file first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def _start(agg: DataFrame, write, checkpoint_dir: str, name: str, every: str | None) -> StreamingQuery:
    return started(agg.writeStream.outputMode("update").foreachBatch(write), checkpoint_dir, name, every)


def run_dedup_stream(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    sink_dir: str,
    schema: StructType,
    max_files_per_trigger: int = 1,
    every: str | None = None,
) -> StreamingQuery:
    """Process everything landed so far: one current row per request id in the sink."""
    state = requests.arrival_state(log_stream(spark, landing_dir, schema, max_files_per_trigger))
    write = change_log_writer(sink_dir, lambda batch, _: requests.flatten_arrivals(batch))
    return _start(state, write, checkpoint_dir, "dedup_requests", every)


def deduplicated_requests(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current de-duplicated log: one row per request id, first arrival wins."""
    return latest_per_key(spark, sink_dir, "request_id", ARRIVAL_COLUMNS)


def run_score_stream(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    sink_dir: str,
    schema: StructType,
    model_path: str,
    max_files_per_trigger: int = 1,
    every: str | None = None,
) -> StreamingQuery:
    """Score prediction requests as they land; bad requests get an error, never a failure.

    The model is loaded once when the query starts; every batch scores the
    requests whose first copy changed in it.
    """
    fitted: Transformer = model.load_model(spark, model_path)
    calls = requests.prediction_calls(log_stream(spark, landing_dir, schema, max_files_per_trigger))
    state = requests.first_prediction_arrivals(calls)

    def score(batch: DataFrame, _: int) -> DataFrame:
        parsed = requests.read_features(batch)
        return model.predict(fitted, parsed, F.col("error").isNull()).select(*SCORED_COLUMNS)

    return _start(state, change_log_writer(sink_dir, score), checkpoint_dir, "score_requests", every)


def scored_requests(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current scored requests: one row per prediction request id."""
    return latest_per_key(spark, sink_dir, "request_id", SCORED_COLUMNS)


def run_swap_stream(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    sink_dir: str,
    schema: StructType,
    registry_dir: str,
    models_root: str,
    default_model_path: str,
    max_files_per_trigger: int = 1,
    every: str | None = None,
) -> StreamingQuery:
    """Score requests by the registered model active at their arrival, re-reading the registry each batch.

    A model activated while the stream runs is picked up by the next batch;
    loaded models are kept across batches.
    """
    loaded: dict[str, Transformer] = {}
    calls = requests.prediction_calls(log_stream(spark, landing_dir, schema, max_files_per_trigger))
    state = requests.first_prediction_arrivals(calls)

    def score(batch: DataFrame, _: int) -> DataFrame:
        timeline = registry.activation_timeline(tables.model_registry(spark, registry_dir)).checkpoint(eager=True)
        # Every model reads the batch; computed once, it updates the stream's state once.
        parsed = requests.read_features(batch).checkpoint(eager=True)
        return serving.score_by_active_model(spark, parsed, timeline, models_root, default_model_path, loaded)

    return _start(state, change_log_writer(sink_dir, score), checkpoint_dir, "swap_model_requests", every)


def swapped_requests(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current result of the model-swapping stream: one row per prediction request id."""
    return latest_per_key(spark, sink_dir, "request_id", SWAPPED_COLUMNS)


def _window_changes(earlier: DataFrame, updated: DataFrame, minutes: int) -> DataFrame:
    """By how much each client's windows change when ``updated`` requests take the place of ``earlier`` ones."""
    placed = updated.select("f.received_at", "f.client_id", F.lit(1).alias("change")).unionByName(
        earlier.select("f.received_at", "f.client_id", F.lit(-1).alias("change"))
    )
    start = F.window("received_at", f"{minutes} minutes").start.cast("timestamp_ntz")
    changes = placed.groupBy(start.alias("window_start"), "client_id").agg(F.sum("change").alias("change"))
    return changes.filter("change != 0").select("client_id", "window_start", "change")


def _earlier_versions(spark: SparkSession, versions_dir: str, updated: DataFrame, batch_id: int) -> DataFrame:
    """What earlier batches last wrote of those ``updated`` requests that they had seen."""
    again = updated.filter("first_seen < last_seen")
    since = again.agg(F.min("first_seen")).first()[0]
    versions = spark.read.schema(updated.schema).parquet(versions_dir)
    if since is None:
        return versions.filter("false")
    # None of them was written before; Parquet skips the files of older batches by this column.
    before = versions.filter((F.col("last_seen") >= F.lit(since)) & (F.col(BATCH_COLUMN) < batch_id))
    known = join_lookup(before.select("request_id", "f", BATCH_COLUMN), again.select("request_id"), "request_id", "left_semi")
    return known.groupBy("request_id").agg(F.max_by("f", BATCH_COLUMN).alias("f"))


def run_rate_window_stream(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    sink_dir: str,
    schema: StructType,
    minutes: int = 5,
    max_files_per_trigger: int = 1,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Count requests per client in aligned windows of arrival time, as the log lands.

    Two streams run one behind the other. The first keeps every request's first
    copy in its state and writes by how much each window's count changes: a late
    copy that arrived earlier takes the request out of one window and puts it
    into another. The second keeps the counts in its state and writes those that
    changed in each batch. Neither drops late rows, and both go on after a stop
    from ``checkpoint_dir``.
    """
    log = log_stream(spark, landing_dir, schema, max_files_per_trigger).filter(F.col("received_at").isNotNull())
    # A batch keeps its time when it is repeated, so it tells requests seen before from new ones.
    state = log.withColumn("seen", F.current_timestamp()).groupBy("request_id").agg(
        first_copy().alias("f"), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen")
    )
    versions_dir = f"{sink_dir}/requests"

    def write(batch: DataFrame, batch_id: int) -> None:
        # Written once and read back: computing the batch updates the stream's state.
        kept = batch.select("request_id", F.struct("f.received_at", "f.client_id").alias("f"), "first_seen", "last_seen")
        folder = batch_folder(versions_dir, batch_id)
        kept.write.mode("overwrite").parquet(folder)
        updated = spark.read.schema(kept.schema).parquet(folder)
        earlier = _earlier_versions(spark, versions_dir, updated, batch_id)
        write_once(spark, _window_changes(earlier, updated, minutes), f"{sink_dir}/changes/{batch_id}")

    first = _start(state, write, f"{checkpoint_dir}/changes", "request_window_changes", every)
    counts = (
        spark.readStream.schema("client_id bigint, window_start timestamp_ntz, change bigint")
        .parquet(f"{sink_dir}/changes/*")
        .groupBy("window_start", "client_id")
        .agg(F.sum("change").alias("requests"))
    )
    return [first, _start(counts, change_log_writer(f"{sink_dir}/counts"), f"{checkpoint_dir}/counts", "request_windows", every)]


def request_rate_windows(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current counts of ``run_rate_window_stream``: window_start, client_id, requests."""
    counts = spark.read.parquet(f"{sink_dir}/counts").groupBy("window_start", "client_id")
    return counts.agg(F.max_by("requests", BATCH_COLUMN).alias("requests")).filter("requests > 0")
