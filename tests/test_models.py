import json
import math

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_statement
from archive_sql import run_statement
from tickwise.operators import model, registry
from tickwise.operators.model import ForestSettings
from tickwise.plans import models, reports, traffic
from tickwise.sources import tables
from tickwise.sources.publish import path_exists


@pytest.fixture(scope="module")
def standard_model(spark, sf0001):
    return models.standard_model_path(spark, sf0001)


def test_training_metrics_obey_their_laws(spark, sf0001, scratch_dir):
    path = f"{scratch_dir}/model"
    m = models.train_volume_model(spark, sf0001, model_path=path).first()
    n_rows = reports.training_rows(spark, sf0001).count()
    assert m.n_train + m.n_test == n_rows and m.n_test > 0
    assert 0 <= m.mae < m.baseline_mae
    assert m.mae * m.mae <= m.mse * (1 + 1e-12)
    with pytest.raises(Exception):
        models.train_volume_model(spark, sf0001, model_path=path)
    again = models.train_volume_model(spark, sf0001, model_path=path, overwrite=True).first()
    assert again.n_test == m.n_test


def test_depth_zero_forest_predicts_the_train_mean(spark, sf0001, scratch_dir):
    path = f"{scratch_dir}/stump"
    stump = ForestSettings(num_trees=1, max_depth=0, bootstrap=False)
    models.train_volume_model(spark, sf0001, model_path=path, settings=stump)
    got = models.holdout_errors(spark, sf0001, path).first()
    want = reports.mean_predictor_errors(spark, sf0001).first()
    assert math.isclose(got.mae, want.mae, rel_tol=1e-9)
    assert math.isclose(got.mse, want.mse, rel_tol=1e-9)


def test_publish_round_trips(spark, sf0001, scratch_dir):
    row = models.publish_model(spark, sf0001, model_path=f"{scratch_dir}/published").first()
    assert row.same_predictions is True
    assert (row.num_trees, row.max_depth, row.max_bins, row.seed) == (20, 5, 32, 42)
    meta = model.model_metadata(spark, f"{scratch_dir}/published")
    assert meta["class"].endswith("PipelineModel")


def test_bare_forest_and_pipeline_load_alike(spark, sf0001, scratch_dir):
    rows = models.split_training_rows(spark, sf0001).filter("split = 'train'")
    bare = model.fit_bare_forest(rows)
    model.save_model(bare, f"{scratch_dir}/bare")
    loaded = model.load_model(spark, f"{scratch_dir}/bare")
    pairs = spark.createDataFrame([(2.22, 0.23), (3.89, 2.0)], "vol_moving_avg double, adj_close_rolling_med double")
    a = [r.prediction for r in model.predict(bare, pairs).collect()]
    b = [r.prediction for r in model.predict(loaded, pairs).collect()]
    assert a == b and all(p is not None for p in a)


def test_scoring_reports_bad_requests(spark, sf0001, standard_model):
    scored = models.score_request_log(spark, sf0001, standard_model)
    parsed_count = traffic.parsed_requests(spark, sf0001).count()
    assert scored.count() == parsed_count == scored.select("request_id").distinct().count()
    assert scored.filter(F.col("error").isNull() & F.col("prediction").isNull()).count() == 0
    assert scored.filter(F.col("error").isNotNull() & F.col("prediction").isNotNull()).count() == 0
    replies = {r.request_id: r.response for r in models.prediction_json(spark, sf0001, standard_model).collect()}
    for r in scored.collect():
        reply = json.loads(replies[r.request_id])
        if r.error is None:
            assert reply == {"predictions": [[r.prediction]]}
        else:
            assert reply == {"error": r.error}
    assert all(" " not in text for text in replies.values())


def test_feature_pairs(spark, sf0001, standard_model):
    pairs = [(2.22, 0.23), (None, 1.0), (float("nan"), 1.0), (float("inf"), 2.0), (2.22, 0.23)]
    rows = models.score_feature_pairs(spark, sf0001, standard_model, pairs).orderBy("idx").collect()
    assert [r.idx for r in rows] == list(range(5))
    assert [r.error for r in rows] == [None, "invalid", "invalid", "invalid", None]
    assert rows[0].prediction == rows[4].prediction is not None


def test_latest_features_take_last_complete_row(spark, sf0001, standard_model):
    from tickwise.plans import archive

    got = {r.source_file: r for r in models.score_latest_features(spark, sf0001, standard_model).collect()}
    stats = archive.stats(spark, sf0001).filter("vol_moving_avg IS NOT NULL AND adj_close_rolling_med IS NOT NULL")
    for source_file, rows in _group(stats.collect()).items():
        last = max(rows, key=lambda r: (r.Date is None, r.Date or 0, r.line_no))
        assert got[source_file].vol_moving_avg == last.vol_moving_avg
        assert got[source_file].prediction is not None
    assert set(got) == set(_group(stats.collect()))


def _group(rows):
    out = {}
    for r in rows:
        out.setdefault(r.source_file, []).append(r)
    return out


def test_residuals_aggregate_the_backtest(spark, sf0001, standard_model):
    back = models.backtest(spark, sf0001, standard_model)
    assert back.count() == reports.training_rows(spark, sf0001).count()
    per = models.residuals_by_series(spark, sf0001, standard_model)
    assert per.agg(F.sum("n")).first()[0] == back.count()


def test_monthly_residuals_aggregate_the_backtest(spark, sf0001, standard_model):
    back = models.backtest(spark, sf0001, standard_model)
    monthly = models.residuals_by_month(spark, sf0001, standard_model)
    totals = monthly.groupBy("split").agg(F.sum("n").alias("n")).collect()
    want = back.groupBy("split").count().collect()
    assert {r.split: r.n for r in totals} == {r.split: r["count"] for r in want}
    assert all(r.month.day == 1 for r in monthly.select("month").collect())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_registry_params_match_sql_statement(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_matches_statement(
        models.registry_params(spark, tables_dir), run_statement(tables_dir, "model_registry_params"), ["model_id"]
    )


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_timeline_matches_sql_statement(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_matches_statement(
        models.active_model_timeline(spark, tables_dir), run_statement(tables_dir, "active_model_timeline"), ["model_id"]
    )


def test_registry_retraining_reports_every_row(spark, sf0001):
    got = {r.model_id: r for r in models.train_registry_models(spark, sf0001).collect()}
    params = {r.model_id: r for r in models.registry_params(spark, sf0001).collect()}
    assert got.keys() == params.keys()
    for mid, r in got.items():
        assert r.ok == params[mid].valid
        assert (r.mae is None) == (not r.ok)


def test_active_model_scoring(spark, sf0001, scratch_dir, standard_model):
    root = f"{scratch_dir}/registry"
    models.train_registry_models(spark, sf0001, models_root=root)
    got = models.score_with_active_model(spark, sf0001, root, standard_model)
    parsed = traffic.parsed_requests(spark, sf0001)
    assert got.count() == parsed.count() == got.select("request_id").distinct().count()
    # The model of each request equals a direct as-of lookup over the timeline.
    timeline = registry.activation_timeline(tables.model_registry(spark, sf0001)).collect()

    def active_at(t):
        live = [r for r in timeline if r.active_from <= t and (r.active_to is None or t < r.active_to)]
        return live[0].model_id if live else None

    for r in got.collect():
        assert r.model_id == active_at(r.received_at)
        assert (r.prediction is None) == (r.error is not None)
    default = got.filter(F.col("model_id").isNull()).select("request_id", F.col("prediction").alias("p"))
    direct = models.score_request_log(spark, sf0001, standard_model).join(default, "request_id")
    assert direct.filter(~F.col("p").eqNullSafe(F.col("prediction"))).count() == 0


def test_tuning_grid(spark, sf0001):
    rows = models.tune_forest_grid(spark, sf0001).collect()
    assert sorted((r.num_trees, r.max_depth) for r in rows) == [(20, 5), (20, 8), (50, 5), (50, 8)]
    assert sum(r.best for r in rows) == 1
    best = [r for r in rows if r.best][0]
    assert best.cv_mae == min(r.cv_mae for r in rows)


def test_tuning_fits_each_setting_once_per_fold(spark, sf0001, monkeypatch):
    fits, fit = [], model.ForestSettings.estimator
    monkeypatch.setattr(model.ForestSettings, "estimator", lambda self, *args: fits.append((self.num_trees, self.max_depth)) or fit(self, *args))
    rows = models.tune_forest_grid(spark, sf0001, num_trees=(2, 3), max_depths=(0,), folds=2).collect()
    assert fits == [(2, 0), (3, 0)] * 2 and len(rows) == 2


def test_only_models_that_serve_are_refitted(spark, sf0001, monkeypatch):
    monkeypatch.setattr(models, "_FITTED", {})
    root = models.registry_models_root(spark, sf0001)
    serving = {r.model_id for r in registry.activation_timeline(tables.model_registry(spark, sf0001)).collect()}
    for r in models.registry_params(spark, sf0001).collect():
        assert path_exists(spark, f"{root}/{r.model_path}") == (r.model_id in serving)


def test_fitting_and_scoring_share_one_computation_of_the_rows(spark, sf0001, monkeypatch):
    computed = []
    stats = models.archive.current_stats
    monkeypatch.setattr(models, "_FITTED", {})
    monkeypatch.setattr(models.archive, "current_stats", lambda *args: computed.append(args) or stats(*args))
    fresh = models.holdout_errors(spark, sf0001)
    assert len(computed) == 1
    (path,) = models._FITTED.values()
    assert fresh.first().n_test == models.holdout_errors(spark, sf0001, path).first().n_test > 0


def test_serving_models_are_fitted_on_one_computation_of_the_rows(spark, sf0001, monkeypatch):
    split, calls = models.split_training_rows, []
    monkeypatch.setattr(models, "split_training_rows", lambda *given: calls.append(given) or split(*given))
    monkeypatch.setattr(models, "_FITTED", {})
    _, default = models.serving_models(spark, sf0001)
    assert len(calls) == 1
    monkeypatch.setattr(models, "_FITTED", {})
    alone = models.standard_model_path(spark, sf0001)
    trees = [model.forest_of(model.load_model(spark, path)).toDebugString.split("\n", 1)[1] for path in (default, alone)]
    assert trees[0] == trees[1]
