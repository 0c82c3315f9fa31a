import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_statement
from archive_sql import duck_connection, run_statement
from tickwise.operators import requests
from tickwise.plans import traffic
from tickwise.plans.statements import sql_statement

CASES = [
    ("first_arrivals", traffic.first_arrivals, ["request_id"]),
    ("parsed_requests", traffic.parsed_requests, ["request_id"]),
    ("parse_errors", traffic.parse_errors, ["day", "client_id", "error"]),
    ("requests_by_client_daily", traffic.requests_by_client_daily, ["day", "client_id"]),
    ("requests_by_route", traffic.requests_by_route, ["path", "method"]),
    ("late_request_report", traffic.late_request_report, ["day"]),
    ("out_of_range_requests", traffic.out_of_range_requests, ["day"]),
]


@pytest.mark.parametrize("name,job,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql_statement(spark, request, which, name, job, key):
    tables_dir = request.getfixturevalue(which)
    assert_matches_statement(job(spark, tables_dir), run_statement(tables_dir, name), key)


LOG_SCHEMA = "request_id bigint, received_at timestamp, logged_at timestamp, client_id bigint, method string, url string"


def test_query_string_rules(spark):
    t0 = dt.datetime(2025, 1, 6, 9, 0, 0)
    sec = dt.timedelta(seconds=1)
    # Made-up log lines covering the service's parsing rules.
    lines = [
        (1, t0, t0, 7, "GET", "/predict?vol_moving_avg=2.22&adj_close_rolling_med=0.23"),
        (2, t0, t0, 7, "GET", "/predict?adj_close_rolling_med=2&vol_moving_avg=3.89&x=1"),
        (3, t0, t0, 7, "GET", "/predict?vol_moving_avg=abc&adj_close_rolling_med=9"),
        (4, t0, t0, 7, "GET", "/predict?vol_moving_avg=nan&adj_close_rolling_med=9"),
        (5, t0, t0, None, "GET", "/predict?vol_moving_avg=1.9"),
        (6, t0, t0, 8, "GET", "/predict?Vol_Moving_Avg=1&adj_close_rolling_med=9"),
        (7, t0, t0, 8, "GET", "/predict?vol_moving_avg=1%2E5&adj_close_rolling_med=+4&vol_moving_avg=9"),
        (8, t0, t0, 8, "GET", "/predict?vol_moving_avg=1e3&adj_close_rolling_med=2.1e+01"),
        (9, t0, t0, 8, "GET", "/predict?vol_moving_avg=%20&adj_close_rolling_med=1"),
        (10, t0, t0, 8, "GET", "/predict/?vol_moving_avg=1&adj_close_rolling_med=1"),
        (11, t0, t0, 8, "POST", "/predict?vol_moving_avg=1&adj_close_rolling_med=1"),
        (12, t0 + sec, t0 + sec, 9, "GET", "/predict?vol_moving_avg=5&adj_close_rolling_med=5"),
        (12, t0, t0 + 2 * sec, 9, "GET", "/predict?vol_moving_avg=6&adj_close_rolling_med=6"),
        (13, t0, t0, 9, "GET", "/predict?vol_moving_avg=inf&adj_close_rolling_med=1"),
        (14, t0, t0, 9, "GET", "/predict?vol_moving_avg=1,5&adj_close_rolling_med=1"),
    ]
    log = spark.createDataFrame(lines, LOG_SCHEMA)
    got = {r.request_id: (r.vol_moving_avg, r.adj_close_rolling_med, r.error) for r in requests.parse_predictions(log).collect()}
    assert got[1] == (2.22, 0.23, None)
    assert got[2] == (3.89, 2.0, None)
    assert got[3] == (None, None, "invalid")
    assert got[4] == (None, None, "invalid")
    assert got[5] == (None, None, "missing")
    assert got[6] == (None, None, "missing")
    assert got[7] == (1.5, 4.0, None)
    # '+' decodes to a space, so '2.1e+01' reads as '2.1e 01', which is not a number.
    assert got[8] == (None, None, "invalid")
    assert got[9] == (None, None, "invalid")
    assert 10 not in got and 11 not in got
    assert got[12] == (6.0, 6.0, None)
    assert got[13][2] == "invalid" and got[14][2] == "invalid"


def test_distinct_clients_within_five_percent(spark, sf001):
    exact = {
        str(r[0]): r[1]
        for r in duck_connection(sf001)
        .sql("SELECT CAST(received_at AS DATE), count(DISTINCT client_id) FROM score_requests GROUP BY 1")
        .fetchall()
    }
    got = {str(r.day): r.approx_clients for r in traffic.distinct_clients_daily(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_feature_quantiles_within_rank_bound(spark, sf001):
    parsed = duck_connection(sf001).sql(sql_statement("parsed_requests")).to_arrow_table().to_pandas()
    parsed = parsed[parsed.error.isna()]
    got = traffic.request_feature_quantiles(spark, sf001).collect()
    assert len(got) == 10
    for r in got:
        values = sorted(parsed[r.feature])
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and any(abs(k - r.q * n) <= 0.01 * n + 1 for k in ranks), r


def test_query_string_is_split_once(spark):
    log = spark.createDataFrame(
        [(1, "GET", "/predict?vol_moving_avg=1e999&adj_close_rolling_med=+2.5", 7)],
        "request_id long, method string, url string, client_id long",
    ).withColumns({"received_at": F.current_timestamp(), "logged_at": F.current_timestamp()})
    parsed = requests.parse_predictions(log)
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert parsed.first().error == "invalid"
