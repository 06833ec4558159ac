"""Training, search, resume and scoring laws on the smallest tables."""

import os

import pytest
from pyspark.sql import functions as F

from farelane.ml.training import BoostParams, mean_squared_error
from farelane.plans import modeling
from farelane.plans.featurize import LABEL
from farelane.tracking.curves import counted_curve, stopping_points
from farelane.tracking.store import TrackingStore, stable_id


@pytest.fixture(scope="module")
def store_dir(spark, sf0001, scratch):
    path = os.path.join(scratch, "model-store")
    store = TrackingStore(spark, path)
    from farelane.sources.tables import read_table

    store.seed(read_table(spark, sf0001, "experiments"), read_table(spark, sf0001, "runs"), move_artifacts=True)
    return path


@pytest.fixture(scope="module")
def trained(spark, sf0001, store_dir):
    params = BoostParams(n_estimators=60, learning_rate=0.3, max_depth=4)
    return modeling.train_fare_model(spark, sf0001, tracking_dir=store_dir, params=params).first()


def test_train_fare_model_laws(spark, sf0001, trained):
    rows = modeling.split_model_input(spark, sf0001)
    assert trained.n_train + trained.n_validation + trained.n_test == rows.count()
    total = rows.count()
    assert abs(trained.n_train / total - 0.6) < 0.05
    assert 1 <= trained.best_iteration <= 60
    val = rows.where(F.col("split") == "validation").agg(F.var_pop(LABEL)).first()[0]
    assert trained.validation_mse < val


def test_training_repeats_exactly(spark, sf0001, store_dir, trained):
    params = BoostParams(n_estimators=60, learning_rate=0.3, max_depth=4)
    again = modeling.train_fare_model(spark, sf0001, tracking_dir=store_dir, params=params).first()
    assert (again.best_iteration, again.validation_mse) == (trained.best_iteration, trained.validation_mse)


def test_logged_run_has_model_and_signature(spark, store_dir, trained):
    run = TrackingStore(spark, store_dir).runs().where(F.col("run_id") == trained.run_id).first()
    assert run.status == "FINISHED" and run.mean_squared_error == pytest.approx(trained.validation_mse)
    assert "trip_distance" in run.signature
    assert modeling.load_model(f"{run.artifact_uri}/model") is not None


def test_reloaded_model_scores_equal_features_equally(spark, sf0001, store_dir, trained):
    run = TrackingStore(spark, store_dir).runs().where(F.col("run_id") == trained.run_id).first()
    model = modeling.load_model(f"{run.artifact_uri}/model")
    rows = modeling.model_input_frame(spark, sf0001)
    scored = modeling.score(rows, model)
    assert scored.count() == rows.count()
    assert scored.where(F.col("prediction").isNull() | F.isnan("prediction")).count() == 0
    twice = modeling.score(rows.unionAll(rows), model)
    per_row = twice.groupBy(*rows.columns).agg(F.countDistinct("prediction").alias("n"))
    assert per_row.where(F.col("n") > 1).count() == 0
    with pytest.raises(ValueError):
        modeling.score(rows.drop("pickup_zip"), model)


def test_small_search_repeats_and_resumes(spark, sf0001, scratch):
    path = os.path.join(scratch, "search-store")
    store = TrackingStore(spark, path)
    first = modeling.search(spark, sf0001, store, n_trials=2, parallelism=2, seed=7).collect()
    assert [r.trial for r in first] == [1, 2]
    for r in first:
        assert 20 <= r.n_estimators <= 1000 and 2 <= r.max_depth <= 5
        assert 0.0497 <= r.learning_rate <= 1.0
        assert 1 <= r.best_iteration <= r.n_estimators and r.validation_mse >= 0
    logged = {r.run_id: r.mean_squared_error for r in store.runs().collect()}
    assert all(logged[r.run_id] == pytest.approx(r.validation_mse) for r in first)
    resumed = modeling.search(spark, sf0001, store, n_trials=3, parallelism=2, seed=7,
                              parent_run_id=[r for r in store.runs().where("parent_run_id IS NULL").collect()][0].run_id)
    rows = resumed.collect()
    assert [r.trial for r in rows] == [1, 2, 3]
    assert {r.run_id for r in rows[:2]} == {r.run_id for r in first}
    trials = store.runs().where(F.col("parent_run_id").isNotNull())
    assert trials.count() == 3 and trials.select("run_id").distinct().count() == 3


def stump_of(spark, tmp_path, rows):
    path = f"{tmp_path}/{len(rows)}-trips"
    trips = spark.createDataFrame([(None, None, *r, None, None) for r in rows],
                                  "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, trip_distance double, "
                                  "fare_amount double, pickup_zip int, dropoff_zip int")
    trips.write.parquet(f"{path}/trips.parquet")
    return sorted((r.fare_amount, r.long_trip, r.prediction) for r in modeling.fare_stump_by_distance(spark, path).collect())


def test_fare_stump_gives_trips_without_a_distance_the_mean_fare(spark, tmp_path):
    nan = float("nan")
    rows = [(1.0, 5.0), (3.0, 7.0), (9.0, 30.0), (None, 100.0), (nan, 200.0), (2.0, None), (2.0, nan)]
    assert stump_of(spark, tmp_path, rows) == [
        (5.0, False, 6.0), (7.0, False, 6.0), (30.0, True, 30.0), (100.0, None, 14.0), (200.0, None, 14.0)
    ]
    assert stump_of(spark, tmp_path, [(1.0, 5.0), (2.0, 7.0), (None, 1.0)]) == [(1.0, None, 6.0), (5.0, False, 6.0), (7.0, False, 6.0)]
    assert stump_of(spark, tmp_path, [(None, 5.0), (nan, 7.0)]) == [(5.0, None, None), (7.0, None, None)]


@pytest.fixture(scope="module")
def registry_dir(spark, store_dir, trained, scratch):
    """A registry with one READY version pointing at the trained run's model."""
    run = TrackingStore(spark, store_dir).runs().where(F.col("run_id") == trained.run_id).first()
    path = os.path.join(scratch, "registry-gold")
    import datetime as dt

    spark.createDataFrame(
        [("fareprediction", 1, run.run_id, f"{run.artifact_uri}/model", "READY", "None",
          dt.datetime(2024, 1, 1), None)],
        "name string, version int, run_id string, source string, status string, "
        "current_stage string, created_at timestamp, description string",
    ).write.parquet(path)
    return path


def test_gold_predictions_table(spark, sf0001, store_dir, registry_dir):
    gold = modeling.materialize_gold_predictions(
        spark, sf0001, registry_dir=registry_dir, tracking_dir=store_dir, name="fareprediction", version=1
    )
    train_cols = [c for c in gold.columns if c != "prediction"]
    assert gold.columns[-1] == "prediction" and len(train_cols) == 15
    table = spark.catalog.getTable("fareprediction.fareprediction_predictions")
    assert "fareprediction" in table.description and "train" in table.description
    props = {r[0]: r[1] for r in spark.sql(
        "SHOW TBLPROPERTIES fareprediction.fareprediction_predictions").collect()}
    assert props.get("quality") == "gold"
    with pytest.raises(Exception):
        modeling.materialize_gold_predictions(
            spark, sf0001, registry_dir=registry_dir, tracking_dir=store_dir, name="fareprediction", version=9
        )


def test_batch_predictions_folder_is_time_suffixed_and_never_overwritten(spark, sf0001, store_dir, trained, scratch):
    import datetime as dt

    when = dt.datetime(2024, 5, 6, 7, 8, 9)
    base = os.path.join(scratch, "batch-inference", "fareprediction")
    out = modeling.write_batch_predictions(spark, sf0001, tracking_dir=store_dir, base_path=base, run_time=when)
    folder = f"{base}_2024-05-06T07.08.09"
    assert os.path.isdir(folder)
    uri_base = f"file:{os.path.join(scratch, 'batch-uri', 'fareprediction')}"
    modeling.write_batch_predictions(spark, sf0001, tracking_dir=store_dir, base_path=uri_base, run_time=when)
    assert os.path.isdir(os.path.join(scratch, "batch-uri", "fareprediction_2024-05-06T07.08.09"))
    assert out.columns[-1] == "predictions" and out.count() == modeling.model_input_frame(spark, sf0001).count()
    before = sorted(os.listdir(folder))
    with pytest.raises(Exception):
        modeling.write_batch_predictions(spark, sf0001, tracking_dir=store_dir, base_path=base, run_time=when)
    assert sorted(os.listdir(folder)) == before


def test_validation_breakdowns_add_up(spark, sf0001, store_dir, trained):
    by_zip = modeling.validation_mse_by_pickup_zip(spark, sf0001, tracking_dir=store_dir).collect()
    by_month = modeling.validation_mse_by_pickup_month(spark, sf0001, tracking_dir=store_dir).collect()
    validation = modeling.split_model_input(spark, sf0001).where(F.col("split") == "validation")
    rows = validation.count()
    store = TrackingStore(spark, store_dir)
    best = modeling.best_search_run(store.experiments(), store.runs())
    scored = modeling.score(validation, modeling.load_model(f"{best['artifact_uri']}/model"))
    overall = mean_squared_error(scored, LABEL, "prediction")
    for parts in (by_zip, by_month):
        assert sum(r.rows for r in parts) == rows
        weighted = sum(r.rows * r.mse for r in parts) / rows
        assert weighted == pytest.approx(overall, rel=1e-9)


def test_mean_squared_error_of_known_rows(spark):
    rows = spark.createDataFrame([(1.0, 2.0), (5.0, 2.0), (None, 9.0)], "y double, p double")
    assert mean_squared_error(rows, "y", "p") == 5.0


def test_logged_curve_shows_where_patience_stopped(spark, sf0001, scratch):
    store = TrackingStore(spark, os.path.join(scratch, "curve-store"))
    params = BoostParams(n_estimators=12, learning_rate=1.0, max_depth=3)
    run = modeling.train_fare_model(spark, sf0001, tracking_dir=store.root, params=params, patience=3).first()
    found = stopping_points(counted_curve(store.metrics()), 3).first()
    assert found.best_step + 1 == run.best_iteration
    assert found.stop_step == min(11, found.best_step + 3)


def test_search_stopped_midway_resumes_with_each_finished_trial_once(spark, sf0001, scratch, monkeypatch):
    store = TrackingStore(spark, os.path.join(scratch, "stopped-store"))
    save = modeling.save_model

    def stop_at_second(model, uri):
        if uri.split("/")[-2] == stable_id(parent(), 2):
            raise KeyboardInterrupt
        return save(model, uri)

    def parent():
        return store.runs().where("parent_run_id IS NULL").first().run_id

    monkeypatch.setattr(modeling, "save_model", stop_at_second)
    with pytest.raises(KeyboardInterrupt):
        modeling.search(spark, sf0001, store, n_trials=2, parallelism=1, seed=3, patience=2)
    records = {r.run_name: r.status for r in store.runs().collect()}
    assert records == {"fare-regressor-search": "RUNNING", "trial-1": "FINISHED", "trial-2": "RUNNING"}
    monkeypatch.setattr(modeling, "save_model", save)
    trials = modeling.resume_hyperparameter_search(
        spark, sf0001, tracking_dir=store.root, n_trials=2, parallelism=1, seed=3
    ).collect()
    assert sorted(r.run_id for r in trials) == sorted(stable_id(parent(), t) for t in (1, 2))
    assert all(r.status == "FINISHED" for r in trials)
