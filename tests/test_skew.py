import pytest
from pyspark.sql import functions as F

from tickwise.operators import rolling
from tickwise.plans import archive, traffic
from tickwise.sources import tables

HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"
BIG_LINES = 250_000
SMALL_FILES = 250
SMALL_LINES = 2_000


@pytest.fixture(scope="module")
def skewed_tables(spark):
    import tempfile

    root = tempfile.mkdtemp(prefix="tickwise-skew-")
    # A made-up archive in which one file holds a third of all lines.
    names = ["stocks/BIG.csv"] + [f"stocks/S{i:03d}.csv" for i in range(SMALL_FILES)]
    files = spark.createDataFrame(
        [(n, "stocks", n.split("/")[1], HEADER) for n in names], "file_path string, asset_dir string, file_name string, header string"
    ).withColumn("modified_at", F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))
    files.write.parquet(f"{root}/price_files.parquet")

    def lines(name, n):
        i = F.col("id")
        price = (F.col("id") % 97 + 10).cast("double")
        return spark.range(n).select(
            F.lit(name).alias("file_path"),
            (i + 2).alias("line_no"),
            F.date_format(F.date_add(F.lit("1300-01-01").cast("date"), i.cast("int")), "yyyy-MM-dd").alias("date"),
            price.cast("string").alias("open"),
            (price + 1).cast("string").alias("high"),
            (price - 1).cast("string").alias("low"),
            price.cast("string").alias("close"),
            (price * 0.9).cast("string").alias("adj_close"),
            F.when(i % 1013 == 7, F.lit("NaN")).otherwise(((i * 7919) % 100_000).cast("string")).alias("volume"),
        )

    rows = lines("stocks/BIG.csv", BIG_LINES)
    small = spark.range(SMALL_FILES * SMALL_LINES).select(
        F.format_string("stocks/S%03d.csv", (F.col("id") / SMALL_LINES).cast("int")).alias("file_path"),
        (F.col("id") % SMALL_LINES).alias("id"),
    )
    i = F.col("id")
    price = (i % 89 + 5).cast("double")
    small_rows = small.select(
        "file_path",
        (i + 2).alias("line_no"),
        F.date_format(F.date_add(F.lit("2000-01-01").cast("date"), i.cast("int")), "yyyy-MM-dd").alias("date"),
        price.cast("string").alias("open"),
        (price + 1).cast("string").alias("high"),
        (price - 1).cast("string").alias("low"),
        price.cast("string").alias("close"),
        (price * 0.9).cast("string").alias("adj_close"),
        ((i * 31) % 5000).cast("string").alias("volume"),
    )
    rows.unionByName(small_rows).repartition(16).write.parquet(f"{root}/price_rows.parquet")
    return root


def test_default_routing_finds_the_hot_file(spark, skewed_tables):
    rows = tables.price_rows(spark, skewed_tables)
    hot = rolling.hot_series(rows, "file_path", None, archive.line_counts(spark, skewed_tables))
    assert hot == ["stocks/BIG.csv"]


def test_hot_file_features_equal_the_per_series_window(spark, skewed_tables):
    routed = archive.stats(spark, skewed_tables, rows_per_block=40_000)
    plain = rolling.rolling_features(archive.bars(spark, skewed_tables), hot_series_rows=10**12)
    cols = ["source_file", "line_no", "vol_moving_avg", "adj_close_rolling_med"]
    a, b = routed.select(*cols), plain.select(*cols)
    assert a.count() == b.count() == BIG_LINES + SMALL_FILES * SMALL_LINES
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    big = routed.filter(F.col("source_file") == "stocks/BIG.csv")
    assert big.filter(F.col("vol_moving_avg").isNull()).count() < BIG_LINES // 10


def test_request_logged_many_times_collapses(spark, skewed_tables, sf0001):
    from tickwise.operators import requests

    log = tables.score_requests(spark, sf0001)
    r = log.first()
    # The same request logged a hundred thousand times more, on top of the real log.
    copies = spark.range(100_000).select(
        *[F.lit(r[c]).cast(log.schema[c].dataType).alias(c) for c in log.columns]
    )
    first = requests.first_arrivals(log.unionByName(copies))
    rid = r.request_id
    row = first.filter(F.col("request_id") == rid).first()
    base = traffic.first_arrivals(spark, sf0001).filter(F.col("request_id") == rid).first()
    assert row.copies == base.copies + 100_000
    assert first.count() == traffic.first_arrivals(spark, sf0001).count()
