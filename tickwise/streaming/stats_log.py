"""The stats table as a change log that is compacted while it grows.

Every batch writes, for each series it changed, all its stats rows, or a mark
that the series is gone. A series' current rows are those of its latest batch
alone. Compaction releases the current rows as one table together with the
number of the last batch in it. Readers take that table and the later batches,
so they see the same rows before, during and after a compaction, and the stream
keeps appending. Batch folders are never changed by it; those that a release
covers are no longer read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickwise.operators import ingest, rolling
from tickwise.operators.joins import join_lookup, written_lookup
from tickwise.plans import archive
from tickwise.plans.etl import STATS_COLUMNS
from tickwise.sources import csv_files, tables
from tickwise.sources.publish import Publication, entry_names, path_exists
from tickwise.streaming.sinks import BATCH_COLUMN, batch_folder, started
from tickwise.streaming.stats import latest_listing

LAST_BATCH = "last_batch"


def write_changes(changed: DataFrame, stats: DataFrame, log_root: str, batch_id: int) -> None:
    """Write a batch: all rows of the ``changed`` series (source_file); those without any are gone.

    A repeated batch replaces its earlier copy.
    """
    changed = written_lookup(changed)
    rows = join_lookup(stats.select(*STATS_COLUMNS), changed, "source_file", "left_semi").withColumn("is_gone", F.lit(False))
    gone = changed.join(stats.select("source_file").distinct(), "source_file", "left_anti").withColumn("is_gone", F.lit(True))
    log = rows.unionByName(gone, allowMissingColumns=True)
    log.write.mode("overwrite").parquet(batch_folder(f"{log_root}/batches", batch_id))


def _later_changes(spark: SparkSession, log_root: str, after: int) -> tuple[DataFrame, int]:
    """Of every series changed in finished batches after ``after`` its latest rows, and the last such batch."""
    folders = {int(name.partition("=")[2]): name for name in entry_names(spark, f"{log_root}/batches")}
    found = [n for n in sorted(folders) if n > after and path_exists(spark, f"{log_root}/batches/{folders[n]}/_SUCCESS")]
    schema = f"{csv_files.schema_for(STATS_COLUMNS)}, is_gone boolean, {BATCH_COLUMN} bigint"
    if not found:
        return spark.createDataFrame([], schema), after
    reader = spark.read.schema(schema).option("basePath", f"{log_root}/batches")
    log = reader.parquet(*[f"{log_root}/batches/{folders[n]}" for n in found])
    latest = log.groupBy("source_file").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return join_lookup(log, written_lookup(latest), ["source_file", BATCH_COLUMN], "left_semi"), found[-1]


def _merged(publication: Publication, log_root: str) -> tuple[DataFrame, int]:
    compacted = publication.tables.get("stats")
    later, last = _later_changes(publication.spark, log_root, compacted[LAST_BATCH] if compacted else -1)
    rows = later.filter(~F.col("is_gone")).select(*STATS_COLUMNS)
    if compacted:
        changed = written_lookup(later.select("source_file").distinct())
        rows = join_lookup(publication.read("stats"), changed, "source_file", "left_anti").select(*STATS_COLUMNS).unionByName(rows)
    return rows, last


def current_stats(spark: SparkSession, log_root: str) -> DataFrame:
    """The stats table as the log now stands."""
    # The release is read first: batches it covers stay where they are, so none is missed.
    return _merged(Publication(spark, f"{log_root}/compacted"), log_root)[0]


def compact(spark: SparkSession, log_root: str) -> int:
    """Release the current stats as one table; returns the last batch in it.

    A stop before the release leaves the earlier one. Without new batches
    nothing is written.
    """
    publication = Publication(spark, f"{log_root}/compacted")
    rows, last = _merged(publication, log_root)
    if publication.tables.get("stats", {}).get(LAST_BATCH, -1) == last:
        return last
    buckets = archive.shuffle_partitions(spark)
    publication.write_buckets("stats", rows.repartition(buckets, "source_file"), buckets)
    publication.tables["stats"][LAST_BATCH] = last
    publication.commit()
    return last


def run_stats_log_stream(
    spark: SparkSession,
    listing_landing_dir: str,
    tables_dir: str,
    log_root: str,
    checkpoint_dir: str,
    schema: StructType,
    max_files_per_trigger: int = 1,
    every: str | None = None,
) -> StreamingQuery:
    """Append the stats of the files that each landed listing names to the log.

    Catches up and stops, or with ``every`` (such as '1 minute') keeps running;
    ``compact`` may run at any time beside it.
    """
    listing = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)

    def append(batch: DataFrame, batch_id: int) -> None:
        files = latest_listing(batch).persist()
        try:
            lines = join_lookup(tables.price_rows(spark, tables_dir), files.select("file_path"), "file_path", "left_semi")
            stats = rolling.rolling_features(ingest.bars(files, lines), series_sizes=ingest.line_counts(lines))
            write_changes(files.select(F.col("file_path").alias("source_file")), stats, log_root, batch_id)
        finally:
            files.unpersist()

    return started(listing.parquet(listing_landing_dir).writeStream.foreachBatch(append), checkpoint_dir, "stats_log", every)
