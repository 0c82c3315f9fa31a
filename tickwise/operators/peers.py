"""Series whose daily returns move most alike.

Any two series may be peers, so every series must meet every other. They meet
in blocks: a task gets two blocks of series as matrices of returns by day, and a
few matrix products give the correlations of all their pairs. It keeps only the
best peers of each series, so no list of all pairs is ever made.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.fields import is_finite
from tickwise.operators.joins import join_lookup

BLOCK_SERIES = 512
DAYS_AT_ONCE = 1024  # columns of the matrices that a task holds, however long the calendar
# Returns with a smaller part of their squares in their variance are equal but for rounding.
EQUAL = 1e-13


def daily_returns(bars: DataFrame) -> DataFrame:
    """Change of Adj_Close from the bar before, where both are finite and positive.

    ``bars`` has one bar per series and date. Columns: source_file, Date, change.
    """
    price = F.when(is_finite(F.col("Adj_Close")) & (F.col("Adj_Close") > 0), F.col("Adj_Close"))
    before = F.lag(price).over(Window.partitionBy("source_file").orderBy("Date"))
    return bars.select("source_file", "Date", (price / before - 1).alias("change")).filter(F.col("change").isNotNull())


def _matrices(series: pd.DataFrame, first_day: int) -> tuple[np.ndarray, np.ndarray]:
    """Returns by series and day for ``DAYS_AT_ONCE`` days, and where there is one."""
    change, present = np.zeros((2, len(series), DAYS_AT_ONCE))
    for i, (days, values) in enumerate(zip(series["days"], series["changes"], strict=True)):
        now = (days >= first_day) & (days < first_day + DAYS_AT_ONCE)
        change[i, days[now] - first_day], present[i, days[now] - first_day] = values[now], 1
    return change, present


def correlations(left: pd.DataFrame, right: pd.DataFrame, n_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation of each series of ``left`` with each of ``right``.

    Both have ``days``, numbered below ``n_days``, and ``changes``. The sums behind
    a correlation are added up over spans of days.
    """
    n, sum_x, sum_y, squares_x, squares_y, products = np.zeros((6, len(left), len(right)))
    for first_day in range(0, n_days, DAYS_AT_ONCE):
        x, in_x = _matrices(left, first_day)
        y, in_y = _matrices(right, first_day)
        n += in_x @ in_y.T
        sum_x += x @ in_y.T
        sum_y += in_x @ y.T
        squares_x += (x * x) @ in_y.T
        squares_y += in_x @ (y * y).T
        products += x @ y.T
    spread_x, spread_y = n * squares_x - sum_x**2, n * squares_y - sum_y**2
    varied = (spread_x > EQUAL * n * squares_x) & (spread_y > EQUAL * n * squares_y)
    below = np.sqrt(np.where(varied, spread_x * spread_y, 1))
    found = np.clip((n * products - sum_x * sum_y) / below, -1, 1)
    return n, np.where(varied, np.round(found, 9), np.nan)


def return_peers(bars: DataFrame, k: int = 5, min_days: int = 250) -> DataFrame:
    """For every series the ``k`` others with the largest correlation of daily returns.

    A pair needs ``min_days`` common days with a return, and returns that are
    not all equal on them. Ties go to the smaller source_file. Columns:
    source_file, rank from 1, peer, common_days and correlation, rounded to nine
    decimals.
    """
    returns = daily_returns(bars)
    days = returns.select("Date").distinct().withColumn("day", F.row_number().over(Window.orderBy("Date")) - 1)
    by_series = join_lookup(returns, days, "Date").groupBy("source_file").agg(
        F.collect_list("day").alias("days"), F.collect_list("change").alias("changes")
    )
    series, last_day = by_series.agg(F.count("*"), F.max(F.array_max("days"))).first()
    blocks, width = series // BLOCK_SERIES + 1, (last_day or 0) + 1

    def best(names: np.ndarray, others: np.ndarray, n: np.ndarray, found: np.ndarray) -> pd.DataFrame:
        found = np.where((n >= min_days) & (names[:, None] != others[None, :]), found, np.nan)
        by_name = np.argsort(others)
        order = by_name[np.argsort(-found[:, by_name], axis=1, kind="stable")[:, :k]]
        row = np.arange(len(names))[:, None]
        out = pd.DataFrame({
            "source_file": np.repeat(names, order.shape[1]), "peer": others[order].ravel(),
            "common_days": n[row, order].ravel().astype(np.int64), "correlation": found[row, order].ravel(),
        })
        return out.dropna(subset="correlation")

    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        one, other = (frame[frame["block"] == block] for block in key)
        names, others = one["source_file"].to_numpy(), other["source_file"].to_numpy()
        n, found = correlations(one, other, width)
        there = best(names, others, n, found)
        return there if key[0] == key[1] else pd.concat([there, best(others, names, n.T, found.T)])

    block = F.pmod(F.xxhash64("source_file"), F.lit(blocks)).cast("int")
    meeting = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("with")
    pairs = by_series.withColumn("block", block).select("*", meeting)
    found = pairs.groupBy(F.least("block", "with").alias("first"), F.greatest("block", "with").alias("second")).applyInPandas(
        compare, "source_file string, peer string, common_days bigint, correlation double"
    )
    rank = F.row_number().over(Window.partitionBy("source_file").orderBy(F.desc("correlation"), "peer"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("source_file", "rank", "peer", "common_days", "correlation")
