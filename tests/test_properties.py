import datetime as dt
import math
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import assert_same_rows
from tickwise.operators import rolling
from tickwise.operators.ingest import BAR_SCHEMA_DDL

values = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.just(float("inf")),
    st.integers(min_value=0, max_value=10_000).map(float),
)
series_values = st.lists(st.lists(values, min_size=0, max_size=45), min_size=1, max_size=4)
frame = st.sampled_from([1, 2, 3, 7, 30])
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _rows(all_series):
    rows = []
    for s, vals in enumerate(all_series):
        for i, v in enumerate(vals):
            day = dt.date(2001, 1, 1) + dt.timedelta(days=i)
            rows.append((f"S{s}", "stocks", f"stocks/S{s}.csv", i + 2, day, 1.0, 1.0, 1.0, 1.0, v, v))
    return rows


def _brute(all_series, n):
    out = []
    for s, vals in enumerate(all_series):
        for i in range(len(vals)):
            window = vals[max(0, i - n + 1): i + 1]
            ok = len(window) == n and all(v is not None and math.isfinite(v) for v in window)
            mean, med = (sum(window) / n, statistics.median(window)) if ok else (None, None)
            out.append((f"stocks/S{s}.csv", i + 2, mean, med))
    return out


def _features(spark, rows, n, partitions=None, **plan):
    df = spark.createDataFrame(rows, BAR_SCHEMA_DDL)
    if partitions:
        df = df.repartition(partitions)
    got = rolling.rolling_features(df, n=n, **plan)
    return [(r.source_file, r.line_no, r.vol_moving_avg, r.adj_close_rolling_med) for r in got.collect()]


@SETTINGS
@given(all_series=series_values, n=frame)
def test_features_equal_plain_python(spark, all_series, n):
    assert_same_rows(_features(spark, _rows(all_series), n), _brute(all_series, n), 2, rel=1e-12)


@SETTINGS
@given(all_series=series_values, n=frame, partitions=st.integers(min_value=1, max_value=7))
def test_features_do_not_depend_on_partitioning(spark, all_series, n, partitions):
    rows = _rows(all_series)
    base = _features(spark, rows, n)
    assert_same_rows(_features(spark, rows, n, partitions), base, 2, rel=0.0)
    assert_same_rows(_features(spark, rows, n, partitions, hot_series_rows=0, rows_per_block=max(n, 5)), base, 2, rel=0.0)


@SETTINGS
@given(all_series=series_values, n=frame, replacement=st.lists(values, max_size=45))
def test_changing_one_series_leaves_others(spark, all_series, n, replacement):
    changed = [replacement] + all_series[1:]
    before = [r for r in _features(spark, _rows(all_series), n) if r[0] != "stocks/S0.csv"]
    after = [r for r in _features(spark, _rows(changed), n) if r[0] != "stocks/S0.csv"]
    assert_same_rows(after, before, 2, rel=0.0)
