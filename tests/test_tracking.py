"""Run selection, curves, registry and tracking store on hand-built rows."""

import datetime as dt
import math
import os
import threading
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from farelane.ml.training import patience_stop
from farelane.tracking import registry
from farelane.tracking.curves import counted_curve, curve_summary, stopping_points
from farelane.tracking.registry import register
from farelane.tracking.runs import best_recent, rank_runs
from farelane.tracking.store import RUNS_SCHEMA, TrackingStore

NOON = dt.datetime(2024, 1, 1, 12, 0)


def _runs(spark):
    # Run records made up for the test: a tie, a run on the cutoff, a parent
    # without a metric and a NaN metric.
    def at(h, m=0):
        return dt.datetime(2024, 1, 1, h, m)

    rows = [
        ("a", 1, "p", at(8), 1.0),
        ("b", 1, "p", at(10), 2.0),
        ("c", 1, "p", at(10, 30), 3.0),
        ("d", 1, "p", at(11), 3.0),
        ("p", 1, None, at(10, 15), None),
        ("n", 1, "p", at(11, 30), float("nan")),
    ]
    return spark.createDataFrame(
        [(r, e, p, None, "FINISHED", t, None, None, m, f"uri/{r}", None) for r, e, p, t, m in rows],
        RUNS_SCHEMA,
    )


def test_best_recent_run_cutoff_and_ties(spark):
    got = best_recent(_runs(spark), NOON, dt.timedelta(hours=2)).collect()
    assert [r.run_id for r in got] == ["d"]


def test_all_time_ranking_skips_missing_metrics(spark):
    ranked = rank_runs(_runs(spark), 10, ["experiment_id"]).orderBy("rank").collect()
    assert [r.run_id for r in ranked] == ["a", "b", "d", "c"]


def test_ranking_plan_limits_groups_before_the_shuffle(spark):
    plan = rank_runs(_runs(spark), 3, ["experiment_id"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_best_recent_run_empty_when_nothing_qualifies(spark):
    assert best_recent(_runs(spark), NOON + dt.timedelta(days=1)).count() == 0


@pytest.mark.parametrize("patience, kept", [(2, 2), (3, 5)])
def test_patience_rule(patience, kept):
    best, _, _ = patience_stop([5, 4, 4.1, 4.2, 3], patience)
    assert best + 1 == kept


def test_patience_rule_ignores_nan():
    assert patience_stop([float("nan"), 3, float("nan"), 2], 5)[0] == 3


def _metrics(spark, rows):
    return spark.createDataFrame(
        [(r, "validation-rmse", s, v, dt.datetime(2024, 1, 1, 0, 0, t)) for r, s, v, t in rows],
        "run_id string, key string, step bigint, value double, timestamp timestamp",
    )


def test_curve_rules_match_the_training_rule(spark):
    values = [5.0, 4.0, 4.1, 4.2, 3.0, 3.5, 3.6]
    m = _metrics(spark, [("r", i, v, 0) for i, v in enumerate(values)])
    row = stopping_points(counted_curve(m), patience=2).first()
    best, stop, _ = patience_stop(values, 2)
    assert (row.best_step, row.stop_step, row.logged_steps) == (best, stop, len(values))


def test_repeated_steps_take_latest_then_lowest(spark):
    m = _metrics(spark, [("r", 0, 9.0, 1), ("r", 0, 7.0, 2), ("r", 0, 8.0, 2), ("r", 1, float("nan"), 3)])
    s = curve_summary(counted_curve(m)).first()
    assert s.first_value == 7.0 and s.steps == 2 and s.nan_steps == 1
    assert s.min_value == 7.0 and s.min_step == 0 and math.isnan(s.last_value)


def test_register_gives_consecutive_versions(spark, scratch):
    path = os.path.join(scratch, "registry-versions")
    spark.createDataFrame(
        [], "name string, version int, run_id string, source string, status string, "
        "current_stage string, created_at timestamp, description string",
    ).write.parquet(path)
    assert register(spark, path, "m", "r1", "s1").first().version == 1
    assert register(spark, path, "m", "r2", "s2").first().version == 2
    assert register(spark, path, "other", "r3", "s3").first().version == 1


def test_writers_at_once_get_a_version_each(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "registry-writers")
    spark.createDataFrame(
        [("m", 3, "old", "s", "READY", "None", dt.datetime(2024, 1, 1), None)],
        "name string, version int, run_id string, source string, status string, "
        "current_stage string, created_at timestamp, description string",
    ).write.parquet(path)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(registry, "append_apart", stop)
        with pytest.raises(KeyboardInterrupt):
            register(spark, path, "m", "stopped", "s")
    with ThreadPoolExecutor(12) as writers:
        list(writers.map(lambda i: register(spark, path, "m", f"r{i}", "s"), range(12)))
    found = {r.run_id: r.version for r in spark.read.parquet(path).collect()}
    assert found.pop("old") == 3
    # The stopped writer had claimed version 4.
    assert sorted(found.values()) == list(range(5, 17)) and set(found) == {f"r{i}" for i in range(12)}


def test_many_writers_take_turns(spark, scratch, monkeypatch):
    path, lock, now, most = os.path.join(scratch, "registry-turns"), threading.Lock(), [], []
    spark.createDataFrame([("m", 3)], "name string, version int").write.parquet(path)

    def slow(row, folder):
        with lock:
            now.append(row)
            most.append(len(now))
        time.sleep(0.2)
        with lock:
            now.pop()

    monkeypatch.setattr(registry, "append_apart", slow)
    with ThreadPoolExecutor(max_workers=40) as writers:
        got = list(writers.map(lambda i: register(spark, path, "m", f"r{i}", f"uri/{i}").first().version, range(40)))
    assert sorted(got) == list(range(4, 44)) and max(most) <= registry.AT_WORK


def test_tracking_store_creates_experiment_once(spark, scratch):
    store = TrackingStore(spark, os.path.join(scratch, "store-once"))
    first = store.experiment("/Shared/x")
    assert store.experiment("/Shared/x") == first
    assert store.experiments().count() == 1


def test_trial_timeline_sweep(spark, scratch):
    from farelane.tracking.runs import search_trial_timeline

    # Trial records made up for the test: back-to-back trials (an end and a
    # start at the same moment do not overlap) and one trial that never ended.
    def at(m):
        return dt.datetime(2024, 1, 1, 10, m)

    rows = [("t1", "p", at(0), at(10)), ("t2", "p", at(10), at(20)), ("t3", "p", at(5), None),
            ("t4", "q", at(0), at(1))]
    folder = os.path.join(scratch, "timeline-tables")
    spark.createDataFrame(
        [(r, 1, p, None, "FINISHED", s, e, None, 1.0, "u", None) for r, p, s, e in rows], RUNS_SCHEMA
    ).write.parquet(os.path.join(folder, "runs.parquet"))
    got = {r.parent_run_id: r for r in search_trial_timeline(spark, folder).collect()}
    assert (got["p"].trials, got["p"].max_concurrent, got["p"].last_end) == (3, 2, None)
    assert got["p"].mean_trial_minutes == 10.0
    assert (got["q"].max_concurrent, got["q"].last_end) == (1, at(1))


def test_run_status_columns_hold_a_single_one(spark, sf001):
    from farelane.plans.modeling import one_hot_run_status
    from farelane.sources.tables import read_table

    status = {r.run_id: r.status for r in read_table(spark, sf001, "runs").select("run_id", "status").collect()}
    rows = [r.asDict() for r in one_hot_run_status(spark, sf001).collect()]
    assert len(rows) == len(status) > 0
    for row in rows:
        ones = [column for column, value in row.items() if value == 1]
        assert ones == [f"status_{status[row['run_id']]}"]
