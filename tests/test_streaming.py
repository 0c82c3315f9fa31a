import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from tickwise.plans import archive, models, traffic
from tickwise.sources import csv_files, tables
from tickwise.sources.publish import Publication, published
from tickwise.streaming import requests as streams
from tickwise.streaming import stats as stats_stream
from tickwise.streaming import stats_log


def land_in_order(df, order_col, landing_dir, parts):
    """Append ``df`` to ``landing_dir`` as ``parts`` files, in ``order_col`` order."""
    t = F.unix_micros(F.col(order_col).cast("timestamp"))
    bounds = df.select(t.alias("t")).approxQuantile("t", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t > F.lit(lo))
        if hi is not None:
            cond = cond & (t <= F.lit(hi))
        df.filter(cond).coalesce(1).write.mode("append").parquet(landing_dir)


@pytest.fixture(scope="module")
def log_parts(spark, sf0001):
    import tempfile

    root = tempfile.mkdtemp(prefix="tickwise-landing-")
    log = tables.score_requests(spark, sf0001)
    # Two landings: the first half of the log, then the rest, each in several files.
    t = F.unix_micros(F.col("logged_at").cast("timestamp"))
    mid = log.select(t.alias("t")).approxQuantile("t", [0.5], 0.0)[0]
    land_in_order(log.filter(t <= mid), "logged_at", f"{root}/first", 3)
    land_in_order(log.filter(t > mid), "logged_at", f"{root}/second", 3)
    return root, log.schema


def _land_all(spark, parts_root, landing):
    for name in ("first", "second"):
        spark.read.parquet(f"{parts_root}/{name}").coalesce(1).write.mode("append").parquet(landing)


def test_dedup_stream_equals_batch_and_survives_restart(spark, sf0001, log_parts, scratch_dir):
    parts_root, schema = log_parts
    landing, ck, sink = f"{scratch_dir}/landing", f"{scratch_dir}/ck", f"{scratch_dir}/sink"
    spark.read.parquet(f"{parts_root}/first").write.parquet(landing)
    streams.run_dedup_stream(spark, landing, ck, sink, schema)
    # Stop, then more of the log lands and the job restarts from its checkpoint.
    spark.read.parquet(f"{parts_root}/second").write.mode("append").parquet(landing)
    streams.run_dedup_stream(spark, landing, ck, sink, schema)
    streams.run_dedup_stream(spark, landing, ck, sink, schema)
    got = streams.deduplicated_requests(spark, sink)
    want = traffic.first_arrivals(spark, sf0001)
    cols = streams.ARRIVAL_COLUMNS
    assert_same_rows(spark_rows(got, cols), spark_rows(want, cols), 1, rel=0.0)
    from tickwise.streaming.sinks import publish_current

    snapshot = publish_current(spark, sink, "request_id", cols, f"{scratch_dir}/snapshot")
    assert_same_rows(spark_rows(snapshot, cols), spark_rows(want, cols), 1, rel=0.0)


def test_stream_state_stays_off_the_heap_whatever_the_session_names(spark, log_parts, scratch_dir):
    parts_root, schema = log_parts
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    on_heap = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(key, on_heap)
    try:
        streams.run_dedup_stream(spark, f"{parts_root}/first", f"{scratch_dir}/ck", f"{scratch_dir}/sink", schema, 3)
        assert spark.conf.get(key) == on_heap
    finally:
        spark.conf.set(key, before)
    kept = {path.suffix for path in Path(scratch_dir, "ck/state").rglob("*.*") if not path.name.startswith(".")}
    assert kept & {".changelog", ".zip"} and ".delta" not in kept


def test_score_stream_equals_batch(spark, sf0001, log_parts, scratch_dir):
    parts_root, schema = log_parts
    landing = f"{scratch_dir}/landing"
    _land_all(spark, parts_root, landing)
    path = models.standard_model_path(spark, sf0001)
    streams.run_score_stream(spark, landing, f"{scratch_dir}/ck", f"{scratch_dir}/sink", schema, path, 2)
    got = streams.scored_requests(spark, f"{scratch_dir}/sink")
    want = models.score_request_log(spark, sf0001, path)
    cols = streams.SCORED_COLUMNS
    assert_same_rows(spark_rows(got, cols), spark_rows(want, cols), 1, rel=0.0)


def test_swap_stream_equals_batch(spark, sf0001, log_parts, scratch_dir):
    parts_root, schema = log_parts
    landing = f"{scratch_dir}/landing"
    _land_all(spark, parts_root, landing)
    root = f"{scratch_dir}/registry"
    models.train_registry_models(spark, sf0001, models_root=root)
    default = models.standard_model_path(spark, sf0001)
    streams.run_swap_stream(
        spark, landing, f"{scratch_dir}/ck", f"{scratch_dir}/sink", schema, sf0001, root, default, 2
    )
    got = streams.swapped_requests(spark, f"{scratch_dir}/sink")
    want = models.score_with_active_model(spark, sf0001, root, default)
    cols = streams.SWAPPED_COLUMNS
    assert_same_rows(spark_rows(got, cols), spark_rows(want, cols), 1, rel=0.0)


def test_stats_stream_matches_full_build(spark, sf001, scratch_dir):
    listing = tables.price_files(spark, sf001)
    cut = F.lit("2025-01-03 00:00:00").cast(listing.schema["modified_at"].dataType)
    landing = f"{scratch_dir}/listing"
    listing.filter(F.col("modified_at") <= cut).coalesce(1).write.parquet(landing)
    stats_path, ck = f"{scratch_dir}/stats", f"{scratch_dir}/ck"
    stats_stream.run_stats_stream(spark, landing, sf001, stats_path, ck, listing.schema)
    listing.filter(F.col("modified_at") > cut).coalesce(1).write.mode("append").parquet(landing)
    stats_stream.run_stats_stream(spark, landing, sf001, stats_path, ck, listing.schema)
    cols = ["source_file", "line_no", "Date", "Volume", "Adj_Close", "vol_moving_avg", "adj_close_rolling_med"]
    got = published(spark, stats_path, "stats")
    assert_same_rows(spark_rows(got, cols), spark_rows(archive.stats(spark, sf001), cols), 2, rel=0.0)


def test_swap_stream_picks_up_new_activations(spark, sf0001, log_parts, scratch_dir):
    from tickwise.operators import registry

    parts_root, schema = log_parts
    full = tables.model_registry(spark, sf0001)
    first_activation = full.filter(F.col("activated_at").isNotNull()).agg(F.min("activated_at")).first()[0]
    early = full.filter(F.col("activated_at").isNull() | (F.col("activated_at") <= F.lit(first_activation)))
    reg_dir = f"{scratch_dir}/registry_table"
    early.write.parquet(f"{reg_dir}/model_registry.parquet")
    root = f"{scratch_dir}/models"
    models.train_registry_models(spark, sf0001, models_root=root)
    default = models.standard_model_path(spark, sf0001)
    landing, ck, sink = f"{scratch_dir}/landing", f"{scratch_dir}/ck", f"{scratch_dir}/sink"
    spark.read.parquet(f"{parts_root}/first").write.parquet(landing)
    streams.run_swap_stream(spark, landing, ck, sink, schema, reg_dir, root, default)
    first_batches = {r.batch_id for r in spark.read.parquet(sink).select("batch_id").distinct().collect()}
    # A later activation is registered while the job is stopped; more of the log lands.
    full.write.mode("overwrite").parquet(f"{reg_dir}/model_registry.parquet")
    spark.read.parquet(f"{parts_root}/second").write.mode("append").parquet(landing)
    streams.run_swap_stream(spark, landing, ck, sink, schema, reg_dir, root, default)

    def active_at(timeline, t):
        live = [r for r in timeline if r.active_from <= t and (r.active_to is None or t < r.active_to)]
        return live[0].model_id if live else None

    old_timeline = registry.activation_timeline(early).collect()
    new_timeline = registry.activation_timeline(full).collect()
    log = spark.read.parquet(sink)
    latest = {}
    for r in log.collect():
        if r.request_id not in latest or r.batch_id > latest[r.request_id].batch_id:
            latest[r.request_id] = r
    later = [r for r in latest.values() if r.batch_id not in first_batches]
    assert later and len(new_timeline) > len(old_timeline)
    for r in latest.values():
        timeline = old_timeline if r.batch_id in first_batches else new_timeline
        assert r.model_id == active_at(timeline, r.received_at)
    assert any(r.model_id not in {m.model_id for m in old_timeline} | {None} for r in later)


def test_running_swap_stream_applies_a_new_activation(spark, sf0001, log_parts, scratch_dir):
    parts_root, schema = log_parts
    full = tables.model_registry(spark, sf0001)
    registry_dir, root = f"{scratch_dir}/registry_table", f"{scratch_dir}/models"
    full.withColumn("activated_at", F.lit(None).cast(full.schema["activated_at"].dataType)).write.parquet(
        f"{registry_dir}/model_registry.parquet"
    )
    models.train_registry_models(spark, sf0001, models_root=root)
    default = models.standard_model_path(spark, sf0001)
    landing, sink = f"{scratch_dir}/landing", f"{scratch_dir}/sink"
    spark.read.parquet(f"{parts_root}/first").coalesce(1).write.parquet(landing)
    query = streams.run_swap_stream(
        spark, landing, f"{scratch_dir}/ck", sink, schema, registry_dir, root, default, every="1 second"
    )
    try:
        query.processAllAvailable()
        assert spark.read.parquet(sink).filter("model_id IS NOT NULL").count() == 0
        full.write.mode("overwrite").parquet(f"{registry_dir}/model_registry.parquet")
        spark.read.parquet(f"{parts_root}/second").coalesce(1).write.mode("append").parquet(landing)
        query.processAllAvailable()
        assert query.isActive
        updated = [p.stateOperators[0].numRowsUpdated for p in query.recentProgress if p.numInputRows]
    finally:
        query.stop()
    log = spark.read.parquet(sink)
    assert log.filter("model_id IS NOT NULL").count() > 0
    # Each changed request updates the state once, however many models score the batch.
    assert sum(updated) == log.count()


def test_late_copy_moves_a_request_to_its_window(spark, scratch_dir):
    # Made-up log: request 1 is logged again later, but was received in the window before.
    schema = "request_id bigint, received_at timestamp_ntz, logged_at timestamp_ntz, client_id bigint, method string, url string"
    landing, ck, sink = (f"{scratch_dir}/{name}" for name in ("landing", "ck", "sink"))

    def land(*rows):
        at = lambda minute: dt.datetime(2025, 3, 30, 1, minute)
        rows = [(i, at(received), at(logged), client, "GET", "/predict") for i, received, logged, client in rows]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        streams.run_rate_window_stream(spark, landing, ck, sink, spark.read.parquet(landing).schema)
        found = streams.request_rate_windows(spark, sink).collect()
        return {(row.window_start.minute, row.client_id): row.requests for row in found}

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")  # skips an hour that night
    try:
        assert land((1, 5, 5, 8), (1, 6, 6, 8), (2, 9, 9, 8), (3, 7, 7, None)) == {(5, 8): 2, (5, None): 1}
        assert land((1, 4, 20, 8), (4, 1, 21, 8)) == {(0, 8): 2, (5, 8): 1, (5, None): 1}
        assert land((2, 3, 30, 8), (3, 8, 30, None)) == {(0, 8): 3, (5, None): 1}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_window_counts_after_repeated_batches_and_several_moves(spark, scratch_dir, monkeypatch):
    # Made-up log: request 1 comes four times, each time received in an earlier window.
    schema = "request_id bigint, received_at timestamp_ntz, logged_at timestamp_ntz, client_id bigint, method string, url string"
    landing, ck, sink = (f"{scratch_dir}/{name}" for name in ("landing", "ck", "sink"))
    at = lambda minute: dt.datetime(2025, 3, 30, 1, minute)
    write_once = streams.write_once

    def write_and_stop(*args):
        write_once(*args)
        raise RuntimeError("stopped after writing")

    for k, minute in enumerate((17, 12, 7, 2)):
        rows = [(i, at(received), at(20 + k), 8, "GET", "/predict") for i, received in ((1, minute), (k + 2, 17))]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        log_schema = spark.read.parquet(landing).schema
        if k == 2:
            with monkeypatch.context() as stopping:
                stopping.setattr(streams, "write_once", write_and_stop)
                with pytest.raises(Exception, match="stopped after writing"):
                    streams.run_rate_window_stream(spark, landing, ck, sink, log_schema)
        first, _ = streams.run_rate_window_stream(spark, landing, ck, sink, log_schema)
        # Spark's own aggregation keeps the state; no Python runs for each request.
        assert [part["operatorName"] for part in first.lastProgress["stateOperators"]] == ["stateStoreSave"]
        found = streams.request_rate_windows(spark, sink).collect()
        counts = {row.window_start.minute: row.requests for row in found}
        assert counts == ({15: 2} if k == 0 else {minute - 2: 1, 15: k + 1})


def test_stats_log_reads_alike_around_compactions(spark, sf0001, scratch_dir, monkeypatch):
    files = tables.price_files(spark, sf0001)
    landing, log = f"{scratch_dir}/landing", f"{scratch_dir}/log"
    want = lambda: archive.stats(spark, sf0001)
    rows = lambda frame: spark_rows(frame, stats_log.STATS_COLUMNS)

    def run():
        stats_log.run_stats_log_stream(spark, landing, sf0001, log, f"{scratch_dir}/ck", files.schema)

    land_in_order(files, "modified_at", landing, 2)
    run()
    assert_same_rows(rows(stats_log.current_stats(spark, log)), rows(want()), 2, rel=0.0)
    with monkeypatch.context() as stopped:
        stopped.setattr(Publication, "commit", lambda self: None)
        stats_log.compact(spark, log)
    assert_same_rows(rows(stats_log.current_stats(spark, log)), rows(want()), 2, rel=0.0)
    last = stats_log.compact(spark, log)
    assert stats_log.compact(spark, log) == last and Publication(spark, f"{log}/compacted").number == 1
    # The stream goes on: a series is corrected, another deleted, and one batch comes twice.
    files.limit(1).write.mode("append").parquet(landing)
    run()
    one, gone = (want().filter(F.col("source_file") == name) for name in sorted(r[0] for r in want().select("source_file").distinct().collect())[:2])
    changed = one.unionByName(gone).select("source_file").distinct()
    for batch_id in (last + 2, last + 3, last + 3):
        stats_log.write_changes(changed, one.withColumn("Volume", F.lit(1.0)), log, batch_id)
    expected = want().join(changed, "source_file", "left_anti").select(*stats_log.STATS_COLUMNS).unionByName(
        one.withColumn("Volume", F.lit(1.0)).select(*stats_log.STATS_COLUMNS)
    )
    for _ in range(2):
        assert_same_rows(rows(stats_log.current_stats(spark, log)), rows(expected), 2, rel=0.0)
        assert stats_log.compact(spark, log) == last + 3


def test_stats_log_finds_current_rows_without_shuffling_them(spark, scratch_dir):
    rows = spark.range(100_000).selectExpr("concat('stocks/', id % 3) AS source_file", "id AS line_no", "rand(1) AS Volume")
    empty = spark.createDataFrame([], csv_files.schema_for(stats_log.STATS_COLUMNS))
    rows = empty.unionByName(rows, allowMissingColumns=True)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    try:
        stats_log.write_changes(rows.select("source_file").distinct(), rows, f"{scratch_dir}/log", 0)
        current = stats_log.current_stats(spark, f"{scratch_dir}/log")
        assert "SortMergeJoin" not in current._jdf.queryExecution().executedPlan().toString()
        assert current.count() == 100_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
