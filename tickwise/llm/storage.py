"""Intermediate results in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickwise.session import scratch_path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame written as Parquet below the checkpoint folder and read back.

    Later reads start from the files, so a lost executor never repeats the
    work behind them.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
