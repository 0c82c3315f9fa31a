"""Jobs that write the archive's lines in another layout: clustered by ticker, or as CSV files again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.session import scratch_path
from tickwise.sources import archive_writer, clustered, tables


def cluster_price_lines(
    spark: SparkSession, tables_dir: str, output_root: str | None = None, part_rows: int = clustered.PART_ROWS
) -> DataFrame:
    """Rewrite the line table clustered by ticker file; lines and data files of each ticker file."""
    root = output_root or scratch_path(spark, "price-lines")
    clustered.write_clustered(tables.price_rows(spark, tables_dir), root, part_rows)
    return clustered.data_files(spark, root)


def csv_archive_round_trip(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Write the archive as per-ticker CSV files and return the lines scanned from them."""
    root = output_root or scratch_path(spark, "csv-archive")
    return archive_writer.round_trip(spark, tables.price_files(spark, tables_dir), tables.price_rows(spark, tables_dir), root)
