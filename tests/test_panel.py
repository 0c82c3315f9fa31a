"""Series side by side, on made-up bars, against plain-Python versions."""

import datetime as dt
import math
import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from archive_sql import run_statement
from tickwise.operators import panel, peers, rolling
from tickwise.plans import layout, retraining
from tickwise.plans import panel as jobs

BARS = "source_file string, Date date, Adj_Close double, Volume double"
START = dt.date(2020, 1, 1)


def test_fits_each_series_its_own_line(spark):
    pick = random.Random(2)
    rows, want = [], {}
    kinds = {"both": lambda a, b: (a, b), "constant": lambda a, b: (5.0, b), "collinear": lambda a, b: (a, 2 * a + 1), "short": lambda a, b: (a, b)}
    for name, features in kinds.items():
        n = 30 if name == "short" else 50
        examples = [(features(pick.uniform(1, 9), pick.uniform(1, 9)), pick.uniform(100, 200)) for _ in range(n)]
        rows += [(name, START + dt.timedelta(i), label, list(x)) for i, (x, label) in enumerate(examples)]
        train = examples[: n - n // 5]
        inputs = np.array([[1.0, *x] for x, _ in train])
        want[name] = (len(train), n // 5, inputs @ np.linalg.lstsq(inputs, np.array([label for _, label in train]), rcond=None)[0], inputs)
    examples = spark.createDataFrame(rows, "source_file string, Date date, label double, features array<double>")
    for row in panel.fit_series_models(panel.with_latest_held_out(examples)).collect():
        n_train, n_test, fitted, inputs = want[row.source_file]
        assert (row.n_train, row.n_test) == (n_train, n_test)
        if row.source_file == "short":
            assert row.intercept is None
        else:
            assert inputs @ np.array([row.intercept, *row[4:6]]) == pytest.approx(fitted)


@pytest.mark.parametrize("name, job", [("trading_day_panel", jobs.trading_day_panel), ("listed_lines", layout.csv_archive_round_trip)])
def test_jobs_match_their_statements(spark, odd, name, job):
    want, got = run_statement(odd, name), job(spark, odd)
    assert got.columns == want.column_names
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(repr(tuple(row.values())) for row in want.to_pylist())


def test_models_per_ticker_parse_the_archive_once(spark, sf0001, monkeypatch):
    parsed, sizes = [], []
    bars, hot = jobs.archive.bars, rolling.hot_series
    monkeypatch.setattr(jobs.archive, "bars", lambda *args: parsed.append(args) or bars(*args))
    monkeypatch.setattr(rolling, "hot_series", lambda *args: sizes.append(args[3]) or hot(*args))
    rows = {row.source_file: row for row in jobs.per_ticker_volume_models(spark, sf0001).collect()}
    assert len(parsed) == 1 and None not in sizes
    want = {row.source_file: row.n for row in retraining.next_bar_examples(jobs.latest_bars(spark, sf0001)).groupBy("source_file").agg(F.count("*").alias("n")).collect()}
    assert want and {name: row.n_train + row.n_test for name, row in rows.items() if row.n_train} == want


@pytest.mark.parametrize("block", [512, 3])
def test_return_peers_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(peers, "BLOCK_SERIES", block)
    pick = random.Random(4)
    prices = {f"s{i}": {day: pick.choice([None, math.inf, 0.0]) if pick.random() < 0.05 else pick.uniform(1, 2) for day in range(60) if pick.random() < 0.9} for i in range(8)}
    prices["same"] = {day: 3 * price if price else price for day, price in prices["s1"].items()}
    prices["flat"] = {day: 7.0 for day in range(60)}
    bars = [(name, START + dt.timedelta(day), price, 1.0) for name, series in prices.items() for day, price in series.items()]
    returns = {}
    for name, series in prices.items():
        days = sorted(series)
        good = lambda price: price is not None and 0 < price < math.inf
        returns[name] = {b: series[b] / series[a] - 1 for a, b in zip(days[:-1], days[1:], strict=True) if good(series[a]) and good(series[b])}
    want = []
    for name, one in returns.items():
        found = []
        for peer, other in returns.items():
            days = sorted(one.keys() & other.keys())
            x, y = ([series[day] for day in days] for series in (one, other))
            if peer != name and len(days) >= 30 and len(set(x)) > 1 and len(set(y)) > 1:
                found.append((-round(float(np.corrcoef(x, y)[0, 1]), 9), peer, len(days)))
        want += [(name, rank, peer, n, pytest.approx(-r, abs=2e-9)) for rank, (r, peer, n) in enumerate(sorted(found)[:3], 1)]
    got = peers.return_peers(spark.createDataFrame(bars, BARS), k=3, min_days=30).orderBy("source_file", "rank").collect()
    assert [tuple(row) for row in got] == sorted(want, key=lambda row: row[:2])


def test_correlations_over_a_long_calendar_stay_small():
    pick, n_days = np.random.default_rng(5), 60_000
    days = [np.sort(pick.choice(n_days, 20_000, replace=False)) for _ in range(20)]
    series = pd.DataFrame({"days": days, "changes": [pick.normal(size=20_000) for _ in days]})
    tracemalloc.start()
    try:
        n, found = peers.correlations(series, series, n_days)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < n_days * len(series) * 8  # less than one matrix of all days
    common, one, other = np.intersect1d(days[0], days[1], return_indices=True)
    expected = np.corrcoef(series["changes"][0][one], series["changes"][1][other])[0, 1]
    assert n[0, 1] == len(common) and found[0, 1] == pytest.approx(expected, abs=2e-9)
