import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_statement, assert_same_rows, spark_rows
from archive_sql import run_statement
from tickwise.operators import rolling
from tickwise.operators.ingest import BAR_SCHEMA_DDL
from tickwise.plans import archive


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stats_match_sql_statement(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_matches_statement(archive.stats(spark, tables_dir), run_statement(tables_dir, "stats"), ["source_file", "line_no"])


def test_block_plan_equals_per_series_plan(spark, sf001):
    bars = archive.bars(spark, sf001)
    cols = ["source_file", "line_no", "vol_moving_avg", "adj_close_rolling_med"]
    plain = spark_rows(rolling.rolling_features(bars, hot_series_rows=10**12), cols)
    blocks = spark_rows(rolling.rolling_features(bars, hot_series_rows=0, rows_per_block=257), cols)
    mixed = spark_rows(rolling.rolling_features(bars, hot_series_rows=3000, rows_per_block=1000), cols)
    assert_same_rows(blocks, plain, 2)
    assert_same_rows(mixed, plain, 2)


def _series(name, values, start=dt.date(2020, 1, 1), asset="stocks"):
    """Rows of one series; ``values`` maps row i (from 1) to (adj_close, volume)."""
    return [
        (name.split(".")[0], asset, f"{asset}/{name}", i + 1, start + dt.timedelta(days=i - 1),
         float(i), float(i), float(i), float(i), adj, vol)
        for i, (adj, vol) in ((i, values(i)) for i in range(1, 71))
    ]


def _features(spark, rows, n=30, **kw):
    df = spark.createDataFrame(rows, BAR_SCHEMA_DDL)
    out = rolling.rolling_features(df, n=n, **kw)
    return {(r.source_file, r.line_no - 1): (r.vol_moving_avg, r.adj_close_rolling_med) for r in out.collect()}


@pytest.mark.parametrize("plan", [{}, {"hot_series_rows": 0, "rows_per_block": 31}])
def test_hand_computed_series(spark, plan):
    squares = _series("A.csv", lambda i: (float(i * i), 30.0 * i * i))[:35]
    gap = _series("GAP.csv", lambda i: (float(i), None if i == 35 else float(i)))
    nanv = _series("NANV.csv", lambda i: (float("nan") if i == 35 else float(i), float(i)))
    infv = _series("INFV.csv", lambda i: (float("inf") if i == 35 else float(i), float(i)))
    brk = _series("BRK.A.csv", lambda i: (1.0, 1.0))[:20] + _series("BRK.B.csv", lambda i: (1.0, 1.0))[:20]
    feats = _features(spark, squares + gap + nanv + infv + brk, **plan)
    a = {i: feats[("stocks/A.csv", i)] for i in range(1, 36)}
    assert all(a[i] == (None, None) for i in range(1, 30))
    assert a[30] == (9455.0, 240.5) and a[31] == (10415.0, 272.5) and a[35] == (14855.0, 420.5)

    def counts(name):
        vals = [feats[(f"stocks/{name}", i)] for i in range(1, 71)]
        return sum(v is not None for v, _ in vals), sum(m is not None for _, m in vals)

    assert counts("GAP.csv") == (11, 41)
    assert counts("NANV.csv") == (41, 11)
    assert counts("INFV.csv") == (41, 11)
    assert all(v == (None, None) for k, v in feats.items() if k[0].startswith("stocks/BRK"))


def test_reversed_file_order(spark):
    rows = _series("REV.csv", lambda i: (float(i * i), 30.0 * i * i))[:35]
    # Reverse the lines: day i moves to line 36 - i, so line 1 holds the last day.
    rev = [r[:3] + (37 - r[3],) + r[4:] for r in rows]
    df = spark.createDataFrame(rev, BAR_SCHEMA_DDL)
    by_date = {r.line_no: r.vol_moving_avg for r in rolling.rolling_features(df).collect()}
    by_line = {r.line_no: r.vol_moving_avg for r in rolling.rolling_features(df, order=rolling.file_order()).collect()}
    assert sum(v is not None for v in by_date.values()) == 6
    assert by_date[36 - 30] == 9455.0
    # In file order the frames fill at the 30th line, which holds day 6.
    assert sum(v is not None for v in by_line.values()) == 6
    assert by_line[30] is not None and by_line[29] is None


def _brute(values, n):
    out = []
    for i in range(len(values)):
        frame = values[max(0, i - n + 1): i + 1]
        ok = len(frame) == n and all(v is not None and math.isfinite(v) for v in frame)
        out.append((sum(frame) / n, statistics.median(frame)) if ok else (None, None))
    return out


@pytest.mark.parametrize("n", [1, 2, 5, 30])
def test_matches_brute_force(spark, n):
    import random

    rng = random.Random(n)
    rows, expected = [], {}
    for s in range(4):
        vals = [rng.choice([None, float("nan"), rng.randint(0, 50) * 1.0, rng.random()]) if rng.random() < 0.1
                else float(rng.randint(1, 1000)) for _ in range(rng.randint(0, 80))]
        name = f"S{s}.csv"
        for i, v in enumerate(vals):
            rows.append((f"S{s}", "etfs", f"etfs/{name}", i + 2, dt.date(2000, 1, 1) + dt.timedelta(days=i),
                         1.0, 1.0, 1.0, 1.0, v, v))
        for i, (mean, med) in enumerate(_brute(vals, n)):
            expected[(f"etfs/{name}", i + 2)] = (mean, med)
    df = spark.createDataFrame(rows, BAR_SCHEMA_DDL)
    for plan in ({}, {"hot_series_rows": 0, "rows_per_block": max(n, 7)}):
        got = rolling.rolling_features(df, n=n, **plan)
        actual = [(r.source_file, r.line_no, r.vol_moving_avg, r.adj_close_rolling_med) for r in got.collect()]
        want = [(k[0], k[1], v[0], v[1]) for k, v in expected.items()]
        assert_same_rows(actual, want, 2, rel=1e-12)


def test_calendar_days_frame(spark):
    base = dt.date(2021, 1, 1)
    rows = [
        ("X", "stocks", "stocks/X.csv", 2, base, 1.0, 1.0, 1.0, 1.0, 1.0, 10.0),
        ("X", "stocks", "stocks/X.csv", 3, base + dt.timedelta(days=29), 1.0, 1.0, 1.0, 1.0, 1.0, 20.0),
        ("X", "stocks", "stocks/X.csv", 4, base + dt.timedelta(days=30), 1.0, 1.0, 1.0, 1.0, 1.0, float("nan")),
        ("X", "stocks", "stocks/X.csv", 5, base, 1.0, 1.0, 1.0, 1.0, 1.0, 30.0),
        ("X", "stocks", "stocks/X.csv", 6, None, 1.0, 1.0, 1.0, 1.0, 1.0, 30.0),
    ]
    df = spark.createDataFrame(rows, BAR_SCHEMA_DDL)
    want = {2: (2, 20.0), 5: (2, 20.0), 3: (3, 20.0), 4: (2, 20.0)}
    for out in (rolling.calendar_volume_mean(df), rolling.calendar_volume_mean_by_day(df),
                rolling.calendar_volume_mean(df.limit(0), hot=df)):
        got = {r.line_no: (r.bars_in_frame, r.vol_avg_30d) for r in out.collect()}
        assert got == want


def test_stats_for_date_range_keeps_history(spark, sf001):
    full = archive.stats(spark, sf001).filter(F.col("Date").between("2020-01-01", "2020-12-31"))
    cols = ["source_file", "line_no", "Date", "Volume", "Adj_Close", "vol_moving_avg", "adj_close_rolling_med"]
    ranged = archive.stats_between(spark, sf001, "2020-01-01", "2020-12-31")
    assert_same_rows(spark_rows(ranged, cols), spark_rows(full, cols), 2)
