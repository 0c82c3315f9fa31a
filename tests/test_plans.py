import re

from tickwise.plans import archive, reports, traffic

SHUFFLES = re.compile(r"Exchange (hashpartitioning|rangepartitioning|RoundRobinPartitioning|SinglePartition)")


def plan_text(spark, df, name):
    df.createOrReplaceTempView(name)
    return spark.sql(f"EXPLAIN SELECT * FROM {name}").first()[0]


def test_stats_plan_has_one_shuffle(spark, sf001):
    plan = plan_text(spark, archive.stats(spark, sf001), "stats_plan")
    assert len(SHUFFLES.findall(plan)) == 1
    assert "Window" in plan and "BroadcastHashJoin" in plan


def test_last_line_per_date_reuses_the_file_partitioning(spark, sf001):
    plan = plan_text(spark, reports.latest_bars(spark, sf001), "latest_plan")
    assert len(SHUFFLES.findall(plan)) == 1


def test_prediction_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(spark, traffic.parsed_requests(spark, sf001), "parsed_plan")
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(method,GET\)", plan)
    # One shuffle: the per-request aggregation, pre-aggregated map-side.
    assert len(SHUFFLES.findall(plan)) == 1
    assert "partial_min" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(spark, traffic.late_request_report(spark, sf001), "late_plan")
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(c.split(":")[0] for c in schema.split(",")) == {"received_at", "logged_at"}
