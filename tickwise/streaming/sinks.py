"""Batch-keyed change logs written by ``foreachBatch`` and their current views."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickwise.session import STATE_STORE_CONF
from tickwise.sources.publish import located, path_exists, publish_table

BATCH_COLUMN = "batch_id"


def batch_folder(sink_path: str, batch_id: int) -> str:
    return f"{sink_path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def change_log_writer(
    sink_path: str, transform: Callable[[DataFrame, int], DataFrame] | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to its own folder.

    Overwriting the batch's folder makes a replay of the same batch id
    (after a failure between writing and committing) idempotent.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        out.write.mode("overwrite").parquet(batch_folder(sink_path, batch_id))

    return write


def write_once(spark: SparkSession, df: DataFrame, target: str) -> None:
    """Write ``df`` to a folder that appears whole, by one rename; one that is there stays as it is.

    So a stream that reads the folder's files meets each of them once, even when
    the batch that wrote them is repeated.
    """
    if path_exists(spark, target):
        return
    parent, _, name = target.rpartition("/")
    draft = f"{parent}-drafts/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(draft)
    fs, place = located(spark, parent)
    fs.mkdirs(place)
    if not fs.rename(located(spark, draft)[1], located(spark, target)[1]):
        raise OSError(f"cannot move {draft} to {target}")


def latest_per_key(spark: SparkSession, sink_path: str, key: str, columns: list[str]) -> DataFrame:
    """For every key in the change log, its version from the latest batch.

    ``max_by`` is an ordinary aggregate, pre-aggregated map-side, so a key
    updated in many batches never gathers its versions in one task.
    """
    log = spark.read.parquet(sink_path)
    value = F.struct(*[F.col(c) for c in columns if c != key])
    return (
        log.groupBy(key)
        .agg(F.max_by(value, F.col(BATCH_COLUMN)).alias("_v"))
        .select(key, "_v.*")
        .select(*columns)
    )


def publish_current(spark: SparkSession, sink_path: str, key: str, columns: list[str], target: str) -> DataFrame:
    """Publish the change log's current view at ``target`` as one plain table.

    Readers of the snapshot skip the per-key aggregation over all batches;
    it is released in one step, so it is never seen half written.
    The change log itself is left as it is.
    """
    return publish_table(spark, latest_per_key(spark, sink_path, key, columns), target, "current")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, whatever store the session names.

    Spark's default store holds every key on the heap of an executor, and state
    without a watermark outgrows any heap. A stream takes the session's settings
    when it starts; one that goes on from a checkpoint keeps the store it began with.
    """
    before = {key: spark.conf.get(key, None) for key in STATE_STORE_CONF}
    try:
        for key, value in STATE_STORE_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def started(writer: DataStreamWriter, checkpoint_dir: str, name: str, every: str | None = None) -> StreamingQuery:
    """Start a stream: catch up, wait for the end and raise its failure, or with ``every`` keep it running."""
    writer = writer.option("checkpointLocation", checkpoint_dir).queryName(name)
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    with state_on_disk(SparkSession.active()):
        query = writer.start()
    if every is None:
        query.awaitTermination()
    return query
