"""Readers of the archive's Parquet tables.

The archive is described by four tables in one folder:

* ``price_files``    one row per price file: path, folder, name, header line, modified time
* ``price_rows``     one row per data line of a price file, fields as unparsed text
* ``score_requests`` the prediction service's request log
* ``model_registry`` saved volume models, their metadata and activation times

Each reader takes the folder path and returns a lazy DataFrame; column
pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def price_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_files")


def price_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_rows")


def score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_requests")


def model_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_registry")
