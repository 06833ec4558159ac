"""Drift, importance, backtests and promotion on small made-up tables and models."""

import bisect
import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelane.ml.training import BoostParams, first_trees, mean_squared_error, predict, prepare
from farelane.operators.distribution import distribution_gaps
from farelane.plans import modeling
from farelane.plans.featurize import LABEL
from farelane.tracking.store import TrackingStore

SMALL = BoostParams(n_estimators=8, learning_rate=0.5, max_depth=3)


def test_gaps_equal_those_of_sorted_lists(spark):
    rng = np.random.default_rng(8)
    columns = ["ties", "spread", "apart", "one_side", "none"]

    def side(n, shift):
        rows = [(int(rng.integers(0, 6)), float(rng.normal(shift)), 10.0 * shift, 1.0 if shift else None, None) for _ in range(n)]
        return rows + [(None, math.nan, 10.0 * shift, None, None)] * 3

    a, b = side(700, 0), side(300, 1)
    schema = "ties int, spread double, apart double, one_side double, none double"
    found = distribution_gaps(spark.createDataFrame(a, schema), spark.createDataFrame(b, schema).unionAll(spark.createDataFrame(b, schema)), columns)
    found = {r.column_name: tuple(r)[1:] for r in found.collect()}
    for i, column in enumerate(columns):
        x, y = (sorted(r[i] for r in rows if r[i] is not None and not math.isnan(r[i])) for rows in (a, b))
        share = lambda values, v: bisect.bisect_right(values, v) / len(values)
        gap = max(abs(share(x, v) - share(y, v)) for v in x + y) if x and y else None
        assert found[column][:2] == (len(x), 2 * len(y))
        assert found[column][2] == (None if gap is None else pytest.approx(gap))
    assert found["apart"][2] == 1.0


@pytest.fixture(scope="module")
def known_rows(spark):
    """Fares that depend on ``a`` alone; ``b`` is noise, ``c`` is constant, ``d`` isn't in the model."""
    rng = np.random.default_rng(2)
    rows = [(i, float(10 * (i % 7)), i % 7, float(rng.random()) if i % 9 else None, 4, i % 3) for i in range(600)]
    return spark.createDataFrame(rows, "key long, fare double, a int, b double, c int, d int")


def test_first_trees_are_the_model_of_fewer_rounds(known_rows, tmp_path):
    data = prepare(known_rows, known_rows, ["a", "b"], "fare")
    long, short = data.fit_rounds(SMALL, 6), data.fit_rounds(SMALL, 2)
    cut = first_trees(long.stages[-1], 2)
    assert cut.getNumTrees == 2
    cut.save(f"{tmp_path}/cut")
    scores = [mean_squared_error(m.transform(data.train), "fare") for m in (short.stages[-1], cut, type(cut).load(f"{tmp_path}/cut"))]
    data.release()
    assert scores == [pytest.approx(scores[0])] * 3


def trips_of(spark, tmp_path, name, months):
    rng = np.random.default_rng(5)
    rows = [(dt.datetime(2023, m, 1 + i % 27, 8), dt.datetime(2023, m, 1 + i % 27, 8, 20), float(i % 10), 2.5 * (i % 10) + 3, 10001, None if m == 1 else 10002)
            for m in months for i in rng.integers(0, 1000, 12 if m == 1 else 150).tolist()]
    rows.append((None, dt.datetime(2023, months[-1], 2), 1.0, None, None, None))
    spark.createDataFrame(rows, "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, trip_distance double, "
                          "fare_amount double, pickup_zip int, dropoff_zip int").write.parquet(f"{tmp_path}/{name}/trips.parquet")
    return f"{tmp_path}/{name}"


@pytest.fixture(scope="module")
def registered(spark, sf0001, scratch):
    """A store and a registry whose version 1 is a model of a single round."""
    store = TrackingStore(spark, os.path.join(scratch, "promotion-store"))
    run = modeling.train_fare_model(spark, sf0001, tracking_dir=store.root, params=BoostParams(1, 0.05, 2), patience=1).first()
    source = f"{store.runs().where(F.col('run_id') == run.run_id).first().artifact_uri}/model"
    path = os.path.join(scratch, "promotion-registry")
    spark.createDataFrame([("fares", 1, run.run_id, source, "READY", "None", dt.datetime(2024, 1, 1), None)],
                          "name string, version int, run_id string, source string, status string, "
                          "current_stage string, created_at timestamp, description string").write.parquet(path)
    return store, path


def test_only_a_better_model_is_registered(spark, sf0001, registered):
    store, registry = registered
    again = lambda params: modeling.retrain_and_promote(
        spark, sf0001, registry, store.root, "fares", 1, namespace="promotion", params=params, patience=2).first()
    tie = again(BoostParams(1, 0.05, 2))
    assert tie.new_mse == tie.current_mse and not tie.promoted and tie.version is None
    assert spark.read.parquet(registry).count() == 1
    better = again(BoostParams(20, 0.5, 4))
    assert better.new_mse < better.current_mse and better.promoted and better.version == 2
    assert better.test_rows == modeling.parts(modeling.split_model_input(spark, sf0001))["test"].count()
    newest = spark.read.parquet(registry).where("version = 2").first()
    assert newest.run_id == better.run_id and modeling.load_model(newest.source)


def test_records_of_a_stopped_search(spark, sf0001, scratch):
    store = TrackingStore(spark, os.path.join(scratch, "cut-off-store"))
    rows = modeling.log_search_as_it_runs(spark, sf0001, store.root, stop_after=2, n_trials=9, parallelism=3, patience=2).collect()
    (parent,) = [r for r in rows if r.parent_run_id is None]
    trials = [r for r in rows if r.parent_run_id]
    assert parent.status == "RUNNING" and parent.n_estimators is None and parent.mean_squared_error is None
    assert {r.parent_run_id for r in trials} == {parent.run_id} and all(r.start_time >= parent.start_time for r in trials)
    ended = [r for r in trials if r.status == "FINISHED"]
    assert len(ended) == 2 and all(r.end_time and r.mean_squared_error >= 0 for r in ended)
    assert all(r.status == "RUNNING" and r.mean_squared_error is None for r in trials if r not in ended) and len(trials) <= 5
    validation = modeling.parts(modeling.split_model_input(spark, sf0001))["validation"]
    for r in ended:
        uri = store.runs().where(F.col("run_id") == r.run_id).first().artifact_uri
        assert mean_squared_error(predict(modeling.load_model(f"{uri}/model"), validation), LABEL, "prediction") == pytest.approx(r.mean_squared_error)
    resumed = modeling.search(spark, sf0001, store, 3, 3, parent_run_id=parent.run_id, patience=2).collect()
    assert {r.run_id for r in ended} <= {r.run_id for r in resumed} and len(resumed) == 3
