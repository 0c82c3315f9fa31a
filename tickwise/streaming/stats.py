"""Keeping the stats table current as price files land or are rewritten.

The archive listing (rows of ``price_files``) lands as Parquet files. Each
micro-batch names the files that arrived or changed; since a series is one
file, their series are recomputed from the current lines and released with
the stats table, whose other buckets keep their files. Replaying a
batch recomputes the same series, so restarts are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickwise.plans import archive, etl
from tickwise.sources import csv_files, tables
from tickwise.sources.publish import Publication
from tickwise.streaming.sinks import started


def latest_listing(batch: DataFrame) -> DataFrame:
    """One listing row per file: its latest version in the batch."""
    value = F.struct(*[F.col(c) for c in batch.columns if c != "file_path"])
    return (
        batch.groupBy("file_path")
        .agg(F.max_by(value, F.col("modified_at")).alias("_v"))
        .select("file_path", "_v.*")
    )


def run_stats_stream(
    spark: SparkSession,
    listing_landing_dir: str,
    tables_dir: str,
    published_root: str,
    checkpoint_dir: str,
    schema: StructType,
    max_files_per_trigger: int = 1,
    every: str | None = None,
) -> StreamingQuery:
    """Refresh the published stats with the files that each landed listing names.

    Catches up and stops, or with ``every`` (such as '1 minute') keeps running.
    """
    listing = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(
        listing_landing_dir
    )
    publication = Publication(spark, published_root)
    if "stats" not in publication.tables:
        empty = spark.createDataFrame([], csv_files.schema_for(etl.STATS_COLUMNS))
        publication.write_buckets("stats", empty, archive.shuffle_partitions(spark))
        publication.commit()

    def refresh(batch: DataFrame, _: int) -> None:
        # Small: one row per landed file. Price lines are opened anew, so those that landed since are seen.
        files = latest_listing(batch).checkpoint(eager=True)
        changed = files.select(F.col("file_path").alias("source_file"))
        etl.replace_series(Publication(spark, published_root), changed, files, tables.price_rows(spark, tables_dir))

    return started(listing.writeStream.foreachBatch(refresh), checkpoint_dir, "stats_from_new_files", every)
