"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import stored


def _hook(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it."""
    lowest = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    moved = edges.join(lowest, "a")
    if only_larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))


def component_labels(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) of every node with an edge.

    ``edges`` has two long columns; direction, repeats and loops don't matter.
    Alternates two hooking steps until nothing moves, which takes a number of
    rounds that grows with the logarithm of the graph. Every round is written
    to the shared folder.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    state = None
    while True:
        pairs = stored(pairs, "components")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hook(both, only_larger=True).where("a > b").distinct()
        pairs = _hook(large, only_larger=False).where("a > b").distinct()
