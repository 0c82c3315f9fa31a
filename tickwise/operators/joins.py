"""Joins of the line tables with per-file, per-series or per-model lookup tables.

Lookup tables are far smaller than the line tables, but their size grows with
the archive. No join here forces a broadcast: Spark sends a lookup side to all
executors when its estimated or measured bytes are within
``spark.sql.autoBroadcastJoinThreshold``, and joins by shuffle beyond it, where
adaptive execution splits hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tickwise.session import scratch_path


def join_lookup(big: DataFrame, lookup: DataFrame, on: str | list[str] | Column, how: str = "inner") -> DataFrame:
    """Join ``big``, whose hot keys may be split, to ``lookup``."""
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti", "semi", "anti"):
        raise ValueError(f"join_lookup keeps the big side on the left; got how={how!r}")
    return big.join(lookup, on=on, how=how)


def written_lookup(lookup: DataFrame) -> DataFrame:
    """``lookup`` written to the shared folder and read back.

    Spark then knows its size before a join starts. Of a computed table it
    expects too much, and shuffles the big side before it learns better.
    """
    path = scratch_path(lookup.sparkSession, "lookup")
    lookup.write.parquet(path)
    return lookup.sparkSession.read.schema(lookup.schema).parquet(path)
