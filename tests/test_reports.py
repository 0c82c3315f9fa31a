import pytest
from pyspark.sql import functions as F

from compare import assert_matches_statement, spark_rows
from archive_sql import duck_connection, run_statement
from tickwise.plans import archive, reports
from tickwise.plans.statements import sql_statement

CASES = [
    ("vol_moving_avg", archive.volume_moving_average, ["source_file", "line_no"]),
    ("adj_close_rolling_med", archive.adj_close_rolling_median, ["source_file", "line_no"]),
    ("features_window_30", archive.features_for_window, ["source_file", "line_no"]),
    ("rolling_in_file_order", archive.features_in_file_order, ["source_file", "line_no"]),
    ("calendar_volume_average", archive.calendar_volume_average, ["source_file", "line_no"]),
    ("stats_2020", archive.stats_between, ["source_file", "line_no"]),
    ("feature_gap_report", reports.feature_gap_report, ["source_file"]),
    ("duplicate_bar_report", reports.duplicate_bar_report, ["source_file", "Date"]),
    ("dedup_bars", reports.latest_bars, ["source_file", "Date"]),
    ("monthly_bars", reports.monthly_bars, ["source_file", "month"]),
    ("out_of_order_report", reports.out_of_order_report, ["source_file"]),
    ("series_summary", reports.series_summary, ["source_file"]),
    ("series_date_gaps", reports.series_date_gaps, ["source_file", "gap_start"]),
    ("symbol_collision_report", reports.symbol_collision_report, ["symbol"]),
    ("bar_sanity_report", reports.bar_sanity_report, ["source_file", "line_no"]),
    ("feature_coverage_by_class", reports.feature_coverage_by_class, ["security_name", "year"]),
    ("daily_market_volume", reports.daily_market_volume, ["security_name", "Date"]),
    ("training_rows", reports.training_rows, ["source_file", "line_no"]),
    ("hash_train_test_split", reports.hash_train_test_split, ["source_file", "line_no"]),
    ("mean_predictor_errors", reports.mean_predictor_errors, []),
    ("feature_label_correlation", reports.feature_label_correlation, ["security_name"]),
    ("volume_spike_report", reports.volume_spike_report, ["source_file", "line_no"]),
]


@pytest.mark.parametrize("name,job,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql_statement(spark, request, which, name, job, key):
    tables_dir = request.getfixturevalue(which)
    assert_matches_statement(job(spark, tables_dir), run_statement(tables_dir, name), key)


def test_dedup_is_idempotent(spark, sf001):
    from tickwise.operators import quality

    once = reports.latest_bars(spark, sf001)
    twice = quality.latest_per_date(once)
    cols = once.columns
    assert sorted(spark_rows(once, cols), key=repr) == sorted(spark_rows(twice, cols), key=repr)
    assert once.groupBy("source_file", "Date").count().filter("count > 1").count() == 0


def test_volume_quantiles_within_rank_bound(spark, sf001):
    got = reports.approx_volume_quantiles(spark, sf001).collect()
    con = duck_connection(sf001)
    bars = con.sql(sql_statement("bars")).to_arrow_table().to_pandas()
    bars = bars[bars["Date"].notna() & bars["Volume"].notna()]
    bars = bars[bars["Volume"].abs() != float("inf")]
    bars["year"] = bars["Date"].map(lambda d: d.year)
    assert got and {r.q for r in got} == {0.1, 0.5, 0.9, 0.99}
    for r in got:
        values = sorted(bars[(bars.security_name == r.security_name) & (bars.year == r.year)]["Volume"])
        n = len(values)
        assert r.n == n
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and any(abs(k - r.q * n) <= 0.01 * n + 1 for k in ranks), (r, n)


def test_random_split_covers_every_row_once(spark, sf001):
    split = reports.random_train_test_split(spark, sf001)
    rows = reports.training_rows(spark, sf001)
    assert split.count() == rows.count() == split.select("source_file", "line_no").distinct().count()
    share = split.filter(F.col("split") == "test").count() / split.count()
    assert abs(share - 0.2) <= 0.01 if split.count() >= 10_000 else abs(share - 0.2) <= 0.05


def test_hash_split_keeps_symbol_and_date_together(spark, sf001):
    rows = reports.training_rows(spark, sf001)
    split = reports.hash_train_test_split(spark, sf001).join(rows, ["source_file", "line_no"])
    sides = split.groupBy("symbol", F.col("ts")).agg(F.count_distinct("split").alias("sides"))
    assert sides.filter("sides > 1").count() == 0
