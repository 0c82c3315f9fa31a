"""Trailing row-frame features over series of bars.

A feature is computed over a frame of ``n`` rows: the row itself and the
``n - 1`` rows before it in its series. A value is produced only when the
frame is full and every input in it is finite; otherwise the result is NULL.
So the first ``n - 1`` rows of a series are NULL, and one missing, NaN or
infinite input blanks the ``n`` results whose frame holds it.

Two physical plans compute the same values:

* **per-series window** (the default): one exchange hashed on the series, one
  sort, one ``Window`` node shared by all features of the same frame.
* **block plan**, for series too large for one task: rows of those series are
  range-partitioned on (series, order), given dense global positions, cut into
  fixed-size blocks and each block gets a copy of the ``n - 1`` rows before it
  (a halo). Every block is one window partition of at most
  ``rows_per_block + n - 1`` rows, however large a single series is. A frame
  is full when it holds ``n`` rows and its first row belongs to the same
  series, as series are contiguous in the global order.

Series are routed by their row count, from one aggregation over the input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwise.functions.fields import finite_or_null
from tickwise.session import checkpoint_root

# A series with fewer rows than this never leaves the per-series window plan.
MIN_HOT_SERIES_ROWS = 200_000
# Rows per window partition in the block plan.
DEFAULT_ROWS_PER_BLOCK = 1_000_000

# A feature builder receives the frame window and a "frame is full and within
# one series" condition, and returns the feature's column.
FeatureBuilder = Callable[[WindowSpec, Column], Column]


def date_order() -> list[Column]:
    """Series order of the bars: Date ascending with NULL last, ties by line_no."""
    return [F.col("Date").asc_nulls_last(), F.col("line_no").asc()]


def file_order() -> list[Column]:
    """Order of lines as they stand in the file."""
    return [F.col("line_no").asc()]


def mean_if_full(value: str, n: int) -> FeatureBuilder:
    """Mean of ``value`` over a full frame of ``n`` finite values."""

    def build(w: WindowSpec, full: Column) -> Column:
        x = finite_or_null(F.col(value))
        return F.when(full & (F.count(x).over(w) == n), F.avg(x).over(w))

    return build


def median_of_sorted(values: Column, n: int) -> Column:
    """Median of a sorted array of ``n`` values: the middle one, or the mean of the two middle ones."""
    if n % 2 == 1:
        return F.get(values, n // 2)
    return (F.get(values, n // 2 - 1) + F.get(values, n // 2)) / 2.0


def median_if_full(value: str, n: int) -> FeatureBuilder:
    """Exact median of ``value`` over a full frame of ``n`` finite values."""

    def build(w: WindowSpec, full: Column) -> Column:
        ordered = F.sort_array(F.collect_list(finite_or_null(F.col(value))).over(w))
        # As the one element of an array, the frame is sorted once, not for every use of it.
        median = F.transform(F.array(ordered), lambda frame: F.when(F.size(frame) == n, median_of_sorted(frame, n)))
        return F.when(full, F.get(median, 0))

    return build


def approx_median_if_full(value: str, n: int, accuracy: int = 100) -> FeatureBuilder:
    """A frame value near the median, from a bounded-memory quantile sketch.

    ``percentile_approx`` returns an actual value of the frame whose rank is
    within ``n / accuracy`` of the middle; its state does not grow with ``n``.
    """

    def build(w: WindowSpec, full: Column) -> Column:
        x = finite_or_null(F.col(value))
        return F.when(
            full & (F.count(x).over(w) == n),
            F.percentile_approx(x, 0.5, accuracy).over(w),
        )

    return build


def _series_window(series: str, order: Sequence[Column], n: int) -> WindowSpec:
    return Window.partitionBy(series).orderBy(*order).rowsBetween(-(n - 1), Window.currentRow)


def _apply(df: DataFrame, w: WindowSpec, full: Column, features: dict[str, FeatureBuilder]) -> DataFrame:
    return df.withColumns({name: build(w, full) for name, build in features.items()})


def _per_series(df: DataFrame, series: str, order: Sequence[Column], n: int, features: dict) -> DataFrame:
    w = _series_window(series, order, n)
    full = F.count(F.lit(1)).over(w) == n
    return _apply(df, w, full, features)


def _blocks(
    df: DataFrame,
    series: str,
    order: Sequence[Column],
    n: int,
    features: dict,
    rows_per_block: int,
) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [F.col(series).asc()] + list(order)
    columns = df.columns
    # Range partitioning on a unique key balances rows whatever the series
    # sizes; the checkpoint pins partition and row ids (which depend on the
    # physical layout) and cuts the lineage before positions are derived.
    ranged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per range partition: bounded by the partition count, so the
    # offsets are broadcast without further check.
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_rows").over(
                Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_start"),
    )
    block = max(int(rows_per_block), n - 1, 1)
    positioned = ranged.join(F.broadcast(offsets), "_pid").withColumn(
        "_pos", F.col("_start") + (F.col("_rid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    )
    own = positioned.withColumns(
        {"_blk": F.floor(F.col("_pos") / block), "_halo": F.lit(False)}
    )
    halo = positioned.filter(F.pmod(F.col("_pos"), F.lit(block)) >= block - (n - 1)).withColumns(
        {"_blk": F.floor(F.col("_pos") / block) + 1, "_halo": F.lit(True)}
    )
    w = Window.partitionBy("_blk").orderBy("_pos").rowsBetween(-(n - 1), Window.currentRow)
    full = (F.count(F.lit(1)).over(w) == n) & (F.first(F.col(series)).over(w) == F.col(series))
    out = _apply(own.unionByName(halo), w, full, features)
    return out.filter(~F.col("_halo")).select(*columns, *features.keys())


def hot_series(
    df: DataFrame,
    series: str = "source_file",
    hot_series_rows: int | None = None,
    series_sizes: DataFrame | None = None,
) -> list[str]:
    """Series whose row count makes one window task a straggler.

    With ``hot_series_rows`` unset, a series is hot when it holds more than
    ``MIN_HOT_SERIES_ROWS`` rows and more than half a task's fair share of the
    input, so at most twice as many as there are shuffle partitions reach
    the driver. ``series_sizes`` (columns
    ``series`` and ``rows``) may give upper bounds of the sizes from a cheaper
    source, such as raw line counts; routing only affects the plan, never
    the values.
    """
    floor = MIN_HOT_SERIES_ROWS if hot_series_rows is None else int(hot_series_rows)
    if series_sizes is not None:
        counts = series_sizes.select(F.col("series").alias(series), F.col("rows").alias("_rows"))
    else:
        counts = df.groupBy(series).agg(F.count(F.lit(1)).alias("_rows"))
    is_hot = F.col("_rows") > floor
    if hot_series_rows is None:
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        is_hot &= F.col("_rows") > counts.select(F.floor(F.sum("_rows") / (2 * tasks))).scalar()
    return sorted(row[0] for row in counts.filter(is_hot & F.col(series).isNotNull()).select(series).collect())


def trailing_features(
    df: DataFrame,
    features: dict[str, FeatureBuilder],
    n: int,
    order: Sequence[Column] | None = None,
    series: str = "source_file",
    hot_series_rows: int | None = None,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
    series_sizes: DataFrame | None = None,
) -> DataFrame:
    """Append trailing ``n``-row frame features to every row of ``df``.

    ``features`` maps output names to builders such as :func:`mean_if_full`.
    ``hot_series_rows`` routes larger series through the block plan; 0 sends
    every series there, and a very large value keeps all in the per-series plan.
    """
    if n < 1:
        raise ValueError("frame length n must be at least 1")
    order = list(order) if order is not None else date_order()
    hot = hot_series(df, series, hot_series_rows, series_sizes)
    if not hot:
        return _per_series(df, series, order, n, features)
    is_hot = F.col(series).isin(hot)
    cold_part = _per_series(df.filter(~is_hot | F.col(series).isNull()), series, order, n, features)
    hot_part = _blocks(df.filter(is_hot), series, order, n, features, rows_per_block)
    return cold_part.unionByName(hot_part)


def routed_features(
    cold: DataFrame,
    hot: DataFrame | None,
    features: dict[str, FeatureBuilder],
    n: int,
    order: Sequence[Column] | None = None,
    series: str = "source_file",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Trailing features over inputs already split into ordinary and hot series.

    ``cold`` goes through the per-series window; when it is already
    hash-partitioned on the series (for instance because the raw lines were
    shuffled on it before parsing), the window adds no exchange. ``hot`` goes
    through the block plan.
    """
    order = list(order) if order is not None else date_order()
    out = _per_series(cold, series, order, n, features)
    if hot is not None:
        out = out.unionByName(_blocks(hot, series, order, n, features, rows_per_block))
    return out


def rolling_features(
    bars: DataFrame,
    n: int = 30,
    order: Sequence[Column] | None = None,
    volume_name: str = "vol_moving_avg",
    median_name: str = "adj_close_rolling_med",
    hot_series_rows: int | None = None,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
    series_sizes: DataFrame | None = None,
) -> DataFrame:
    """Bars plus the trailing mean of Volume and the exact trailing median of Adj_Close."""
    return trailing_features(
        bars,
        {volume_name: mean_if_full("Volume", n), median_name: median_if_full("Adj_Close", n)},
        n,
        order,
        hot_series_rows=hot_series_rows,
        rows_per_block=rows_per_block,
        series_sizes=series_sizes,
    )


def _day_number() -> Column:
    return F.datediff(F.col("Date"), F.lit("1970-01-01").cast("date"))


def _calendar_direct(dated: DataFrame, days: int) -> DataFrame:
    """Range window over the bars of each series: no join, one window partition per series."""
    x = finite_or_null(F.col("Volume"))
    w = Window.partitionBy("source_file").orderBy(_day_number()).rangeBetween(-(days - 1), Window.currentRow)
    n = F.count(x).over(w)
    return dated.select(
        "source_file",
        "line_no",
        "Date",
        F.count(F.lit(1)).over(w).alias("bars_in_frame"),
        F.when(n > 0, F.sum(x).over(w) / n).alias("vol_avg_30d"),
    )


def _calendar_daily(dated: DataFrame, days: int) -> DataFrame:
    """Per-(series, day) aggregates, a range window over them, and a join back to the bars.

    Each series is bounded by its calendar after the aggregation (partial
    aggregation collapses repeated dates before the shuffle), so even a
    series holding a large share of the rows spreads over many tasks.
    """
    x = finite_or_null(F.col("Volume"))
    daily = dated.groupBy("source_file", "Date").agg(
        F.count(F.lit(1)).alias("_bars"),
        F.count(x).alias("_finite"),
        F.sum(x).alias("_sum"),
    )
    w = Window.partitionBy("source_file").orderBy(_day_number()).rangeBetween(-(days - 1), Window.currentRow)
    framed = daily.select(
        "source_file",
        "Date",
        F.sum("_bars").over(w).cast("bigint").alias("bars_in_frame"),
        F.sum("_finite").over(w).alias("_n"),
        F.sum("_sum").over(w).alias("_s"),
    ).select(
        "source_file", "Date", "bars_in_frame", F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).alias("vol_avg_30d")
    )
    return dated.select("source_file", "line_no", "Date").join(framed, ["source_file", "Date"]).select(
        "source_file", "line_no", "Date", "bars_in_frame", "vol_avg_30d"
    )


def calendar_volume_mean(bars: DataFrame, days: int = 30, hot: DataFrame | None = None) -> DataFrame:
    """Mean finite Volume over the trailing ``days`` calendar days of each bar.

    The frame of a bar is every bar of its series dated in
    ``[Date - (days - 1), Date]``; bars without a date are left out.
    ``bars`` is computed with a range window per series (suited to series
    of ordinary size, ideally already partitioned on the series); ``hot``,
    if given, holds series too large for one task, computed through
    per-day aggregates instead. Without a split, use
    :func:`calendar_volume_mean_by_day` for inputs of unknown skew.

    Columns: source_file, line_no, Date, bars_in_frame, vol_avg_30d.
    """
    out = _calendar_direct(bars.filter(F.col("Date").isNotNull()), days)
    if hot is not None:
        out = out.unionByName(_calendar_daily(hot.filter(F.col("Date").isNotNull()), days))
    return out


def calendar_volume_mean_by_day(bars: DataFrame, days: int = 30) -> DataFrame:
    """The calendar-day mean through per-day aggregates, safe for any series size."""
    return _calendar_daily(bars.filter(F.col("Date").isNotNull()), days)
