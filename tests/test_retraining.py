"""Retraining, promotion and the walk-forward backtest, on the small archive and on made-up bars."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwise.operators import model
from tickwise.operators.model import ForestSettings
from tickwise.plans import retraining
from tickwise.plans.models import split_training_rows
from tickwise.sources import tables
from tickwise.sources.publish import Publication, published

SMALL = ForestSettings(num_trees=3, max_depth=2)


@pytest.fixture()
def served(spark, sf0001, scratch_dir):
    """A constant model in the place of the serving one: easy to beat unless its depth is shared."""
    serving = retraining.serving_model(tables.model_registry(spark, sf0001))
    train = split_training_rows(spark, sf0001).filter("split = 'train'")
    model.save_model(model.fit_volume_model(train, ForestSettings(num_trees=1, max_depth=0)), f"{scratch_dir}/models/{serving[1]}")
    return serving[0], f"{scratch_dir}/models", f"{scratch_dir}/registry"


def test_better_challenger_serves_next(spark, sf0001, served):
    model_id, models_root, registry_root = served
    rows = {row.role: row for row in retraining.retrain_and_promote(spark, sf0001, models_root, registry_root, settings=SMALL).collect()}
    assert rows["challenger"].mae < rows["serving"].mae and rows["challenger"].n_test == rows["serving"].n_test > 0
    assert (rows["challenger"].serves_next, rows["serving"].serves_next, rows["serving"].model_id) == (True, False, model_id)
    registry = published(spark, registry_root, "model_registry")
    new_id, path = retraining.serving_model(registry)
    assert new_id == registry.agg(F.max("model_id")).first()[0] and registry.count() == tables.model_registry(spark, sf0001).count() + 1
    assert model.forest_of(model.load_model(spark, f"{models_root}/{path}")).getNumTrees == 3
    # The same settings again are no better, so the model just promoted stays.
    rows = {row.role: row for row in retraining.retrain_and_promote(spark, sf0001, models_root, registry_root, settings=SMALL).collect()}
    assert rows["serving"].serves_next and rows["serving"].model_id == new_id and not rows["challenger"].serves_next
    assert retraining.serving_model(published(spark, registry_root, "model_registry"))[0] == new_id


def test_stopped_retraining_keeps_the_serving_model(spark, sf0001, served, monkeypatch):
    model_id, models_root, registry_root = served

    def stop(self):
        raise KeyboardInterrupt

    monkeypatch.setattr(Publication, "commit", stop)
    with pytest.raises(KeyboardInterrupt):
        retraining.retrain_and_promote(spark, sf0001, models_root, registry_root, settings=SMALL)
    assert retraining.serving_model(retraining.current_registry(spark, sf0001, registry_root))[0] == model_id


def test_next_bar_examples_use_the_day_before(spark):
    start = dt.date(2020, 1, 1)
    bars = [("S", "stocks", "s", i, start + dt.timedelta(i), 1.0, 1.0, 1.0, 1.0, float(i), float(i * i)) for i in range(33)]
    bars += [("S", "stocks", "s", 33, start + dt.timedelta(33), 1.0, 1.0, 1.0, 1.0, 33.0, float("inf"))]
    bars += [("T", "stocks", "t", i, start + dt.timedelta(i), 1.0, 1.0, 1.0, 1.0, 1.0, 7.0) for i in range(30)]
    examples = retraining.next_bar_examples(spark.createDataFrame(bars, "symbol string, security_name string, source_file string, line_no bigint, Date date, Open double, High double, Low double, Close double, Adj_Close double, Volume double"))
    got = {(row.Date - start).days: (row.label, *row.features) for row in examples.collect()}
    mean = lambda day: sum(i * i for i in range(day - 29, day + 1)) / 30
    assert got == {day: (day * day, pytest.approx(mean(day - 1)), day - 15.5) for day in (30, 31, 32)}


def test_walk_forward_trains_on_earlier_years(spark, sf0001):
    rows = retraining.walk_forward_backtest(spark, sf0001, test_years=3, settings=SMALL).collect()
    assert len(rows) == 3
    for earlier, later in zip(rows[:-1], rows[1:], strict=True):
        assert later.test_year > earlier.test_year and later.n_train == earlier.n_train + earlier.n_test
    assert all(row.n_test > 0 and row.mae > 0 and row.naive_mae > 0 for row in rows)


def test_tasks_of_a_fit_hold_a_bounded_number_of_examples(spark, sf0001, monkeypatch):
    sizes, fit = [], model.fit_volume_model

    def noted(rows, settings):
        sizes.extend(row["count"] for row in rows.groupBy(F.spark_partition_id()).count().collect())
        return fit(rows, settings)

    monkeypatch.setattr(retraining, "EXAMPLES_PER_TASK", 20)
    monkeypatch.setattr(model, "fit_volume_model", noted)
    retraining.walk_forward_backtest(spark, sf0001, 1, settings=ForestSettings(num_trees=1, max_depth=1))
    assert sizes and max(sizes) <= 2 * 20
