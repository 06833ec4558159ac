"""Run selection and run reports over the ``runs`` and ``experiments`` tables.

Ranking uses one window per experiment filtered to the first k rows; Spark
plans this with a partial group limit before the shuffle, so even an
experiment holding half of all runs sends at most k rows per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.functions.sqltext import utc_timestamps
from farelane.session import use_utc
from farelane.sources.tables import read_table

SEARCH_EXPERIMENT = "/Shared/fare-models/fare-regressor-search"
LOOKBACK = dt.timedelta(hours=2)
STALE_AFTER = dt.timedelta(hours=24)
STATUSES = ["FINISHED", "FAILED", "KILLED", "RUNNING"]


def has_metric(c: str = "mean_squared_error") -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def winner_order() -> list[Column]:
    """Lowest MSE, then the later start, then the smaller run id."""
    return [F.col("mean_squared_error").asc(), F.col("start_time").desc(), F.col("run_id").asc()]


def winner_key() -> Column:
    """The same order as a single struct, for ``min_by`` inside aggregations."""
    return F.struct(
        F.col("mean_squared_error"), (-F.unix_micros("start_time")).alias("t"), F.col("run_id")
    )


def rank_runs(runs: DataFrame, k: int, by: list[str]) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(*winner_order())
    return runs.where(has_metric()).withColumn("rank", F.row_number().over(w)).where(
        F.col("rank") <= k
    )


def search_winners(runs: DataFrame) -> DataFrame:
    """The best trial of every search; searches without a metric have none."""
    searches = runs.where(F.col("parent_run_id").isNull()).select(F.col("run_id").alias("parent_run_id"))
    return rank_runs(runs.join(searches, "parent_run_id", "left_semi"), 1, ["parent_run_id"])


def runs_of_experiment(spark: SparkSession, tables_dir: str, experiment: str) -> DataFrame:
    exp = read_table(spark, tables_dir, "experiments").where(F.col("name") == experiment)
    return read_table(spark, tables_dir, "runs").join(
        exp.select("experiment_id"), "experiment_id", "left_semi"
    )


def latest_start(runs: DataFrame) -> dt.datetime | None:
    """A single scalar (the newest start time); nothing else reaches the driver."""
    return runs.agg(F.max("start_time")).first()[0]


def best_recent(runs: DataFrame, now: dt.datetime, lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """The best run started strictly after ``now - lookback``: zero or one row."""
    cutoff = F.lit(now - lookback).cast("timestamp")
    return runs.where((F.col("start_time") > cutoff) & has_metric()).orderBy(*winner_order()).limit(1)


# --- jobs -------------------------------------------------------------------


def rank_experiment_runs(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each experiment's best k runs by validation MSE."""
    ranked = rank_runs(read_table(spark, tables_dir, "runs"), k, ["experiment_id"])
    return ranked.select(
        "experiment_id", F.col("rank").cast("int").alias("rank"), "run_id",
        "mean_squared_error", "start_time", "artifact_uri",
    )


def best_recent_run(
    spark: SparkSession,
    tables_dir: str,
    experiment: str = SEARCH_EXPERIMENT,
    now: dt.datetime | None = None,
    lookback: dt.timedelta = LOOKBACK,
) -> DataFrame:
    """Lowest-MSE run of an experiment among runs started in the lookback window."""
    use_utc(spark)
    runs = runs_of_experiment(spark, tables_dir, experiment)
    if now is None:
        now = latest_start(runs)
    cols = ["run_id", "start_time", "mean_squared_error", "artifact_uri"]
    if now is None:
        return runs.select(*cols).limit(0)
    return best_recent(runs, now, lookback).select(*cols)


def best_run_per_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each experiment's all-time best run and its model location."""
    runs = read_table(spark, tables_dir, "runs")
    exps = read_table(spark, tables_dir, "experiments").select(
        "experiment_id", F.col("name").alias("experiment_name")
    )
    best = rank_runs(runs, 1, ["experiment_id"])
    return best.join(exps, "experiment_id").select(
        "experiment_id", "experiment_name", "run_id", "mean_squared_error", "start_time",
        F.concat(F.col("artifact_uri"), F.lit("/model")).alias("model_uri"),
    )


def experiment_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per experiment: searches, trials by outcome, best MSE and its run."""
    runs = read_table(spark, tables_dir, "runs")
    scored = F.when(has_metric(), winner_key())
    per_exp = runs.groupBy("experiment_id").agg(
        F.count(F.when(F.col("parent_run_id").isNull(), 1)).alias("parent_runs"),
        F.count(F.when(F.col("parent_run_id").isNotNull(), 1)).alias("trials"),
        F.count(
            F.when(F.col("parent_run_id").isNotNull() & (F.col("status") == "FINISHED"), 1)
        ).alias("finished_trials"),
        F.min(scored).alias("_best"),
        F.max("start_time").alias("last_start"),
    )
    exps = read_table(spark, tables_dir, "experiments")
    out = exps.join(per_exp, "experiment_id", "left")
    return out.select(
        "experiment_id", "name", "lifecycle_stage",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
          for c in ("parent_runs", "trials", "finished_trials")],
        F.col("_best.mean_squared_error").alias("best_mse"),
        F.col("_best.run_id").alias("best_run_id"),
        "last_start",
    )


def search_summary_by_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search (parent) run: trials by status, best trial, first start and last end."""
    runs = read_table(spark, tables_dir, "runs")
    trials = runs.where(F.col("parent_run_id").isNotNull())
    per_parent = trials.groupBy("parent_run_id").agg(
        F.count(F.lit(1)).alias("trials"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(s.lower()) for s in STATUSES],
        F.min(F.when(has_metric(), winner_key())).alias("_best"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("_max_end"),
        F.count(F.when(F.col("end_time").isNull(), 1)).alias("_open"),
    )
    parents = runs.where(F.col("parent_run_id").isNull()).select(
        F.col("run_id").alias("parent_run_id"), "experiment_id"
    )
    out = parents.join(per_parent, "parent_run_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "parent_run_id", "experiment_id",
        F.coalesce("trials", zero).alias("trials"),
        *[F.coalesce(s.lower(), zero).alias(s.lower()) for s in STATUSES],
        F.col("_best.mean_squared_error").alias("best_mse"),
        F.col("_best.run_id").alias("best_run_id"),
        "first_start",
        F.when(F.col("_open") == 0, F.col("_max_end")).alias("last_end"),
    )


def stale_running_runs(
    spark: SparkSession, tables_dir: str, now: dt.datetime | None = None,
    age: dt.timedelta = STALE_AFTER,
) -> DataFrame:
    """Runs still RUNNING that started more than ``age`` before ``now``."""
    use_utc(spark)
    runs = read_table(spark, tables_dir, "runs")
    if now is None:
        now = latest_start(runs)
    if now is None:  # no runs at all
        now = dt.datetime.fromtimestamp(0, dt.timezone.utc)
    now_col = F.lit(now).cast("timestamp")
    return runs.where(
        (F.col("status") == "RUNNING") & (F.col("start_time") < F.lit(now - age).cast("timestamp"))
    ).select(
        "run_id", "experiment_id", "parent_run_id", "start_time",
        ((F.unix_micros(now_col) - F.unix_micros("start_time")) / F.lit(3_600_000_000.0)).alias(
            "hours_running"
        ),
    )


def search_trial_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search: trials, the most trials running at once, span and mean trial minutes.

    Concurrency comes from a sweep over start (+1) and end (-1) events with a
    running sum per search, so no pairs of trials are ever formed. A trial
    without an end counts as running from its start on.
    """
    trials = read_table(spark, tables_dir, "runs").where(F.col("parent_run_id").isNotNull())
    events = trials.select("parent_run_id", F.col("start_time").alias("t"), F.lit(1).alias("d")).unionByName(
        trials.where(F.col("end_time").isNotNull()).select(
            "parent_run_id", F.col("end_time").alias("t"), F.lit(-1).alias("d")
        )
    )
    w = Window.partitionBy("parent_run_id").orderBy("t", "d").rowsBetween(Window.unboundedPreceding, 0)
    peak = events.withColumn("running", F.sum("d").over(w)).groupBy("parent_run_id").agg(
        F.max("running").cast("bigint").alias("max_concurrent")
    )
    minutes = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(60_000_000.0)
    spans = trials.groupBy("parent_run_id").agg(
        F.count(F.lit(1)).alias("trials"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("_max_end"),
        F.count(F.when(F.col("end_time").isNull(), 1)).alias("_open"),
        F.avg(minutes).alias("mean_trial_minutes"),
    )
    return spans.join(peak, "parent_run_id").select(
        "parent_run_id", "trials", "max_concurrent", "first_start",
        F.when(F.col("_open") == 0, F.col("_max_end")).alias("last_end"), "mean_trial_minutes",
    )


def trials_to_best(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search: how many scored trials it ran and at which one (by start order) it
    first reached its best validation MSE, to judge how many trials a search needs.

    Trials are numbered per search by start time (then run id) with one window
    per search, which is bounded by the search's trial count.
    """
    trials = read_table(spark, tables_dir, "runs").where(
        F.col("parent_run_id").isNotNull() & has_metric()
    )
    w = Window.partitionBy("parent_run_id").orderBy("start_time", "run_id")
    numbered = trials.withColumn("n", F.row_number().over(w))
    per = numbered.groupBy("parent_run_id").agg(
        F.count(F.lit(1)).alias("trials"),
        F.min_by(F.struct("mean_squared_error", "n"), F.struct("mean_squared_error", "n")).alias("_b"),
    )
    return per.select(
        "parent_run_id", "trials",
        F.col("_b.mean_squared_error").alias("best_mse"),
        F.col("_b.n").cast("bigint").alias("trials_to_best"),
        (F.col("_b.n") / F.col("trials")).alias("share_of_trials"),
    )


# --- reference SQL (DuckDB) -----------------------------------------------------

_VALID = "mean_squared_error IS NOT NULL AND NOT isnan(mean_squared_error)"
_ORDER = "mean_squared_error ASC, start_time DESC, run_id ASC"

RANK_EXPERIMENT_RUNS_SQL = (
    "SELECT experiment_id, CAST(rank AS INTEGER) AS rank, run_id, mean_squared_error, start_time, artifact_uri "
    f"FROM (SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY {_ORDER}) AS rank "
    f"FROM runs WHERE {_VALID}) WHERE rank <= 5"
)

BEST_RECENT_RUN_SQL = (
    "WITH r AS (SELECT runs.* FROM runs WHERE experiment_id IN (SELECT experiment_id FROM experiments "
    f"WHERE name = '{SEARCH_EXPERIMENT}')) "
    "SELECT run_id, start_time, mean_squared_error, artifact_uri FROM r "
    f"WHERE start_time > (SELECT max(start_time) FROM r) - INTERVAL 2 HOUR AND {_VALID} "
    f"ORDER BY {_ORDER} LIMIT 1"
)

BEST_RUN_PER_EXPERIMENT_SQL = (
    "SELECT r.experiment_id, e.name AS experiment_name, r.run_id, r.mean_squared_error, r.start_time, "
    "r.artifact_uri || '/model' AS model_uri FROM (SELECT *, row_number() OVER (PARTITION BY experiment_id "
    f"ORDER BY {_ORDER}) AS rn FROM runs WHERE {_VALID}) r JOIN experiments e USING (experiment_id) WHERE rn = 1"
)

EXPERIMENT_LEADERBOARD_SQL = (
    "WITH best AS (SELECT experiment_id, run_id, mean_squared_error FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY experiment_id ORDER BY {_ORDER}) AS rn FROM runs WHERE {_VALID}) WHERE rn = 1), "
    "agg AS (SELECT experiment_id, count(*) FILTER (WHERE parent_run_id IS NULL) AS parent_runs, "
    "count(*) FILTER (WHERE parent_run_id IS NOT NULL) AS trials, "
    "count(*) FILTER (WHERE parent_run_id IS NOT NULL AND status = 'FINISHED') AS finished_trials, "
    "max(start_time) AS last_start FROM runs GROUP BY experiment_id) "
    "SELECT e.experiment_id, e.name, e.lifecycle_stage, coalesce(a.parent_runs, 0) AS parent_runs, "
    "coalesce(a.trials, 0) AS trials, coalesce(a.finished_trials, 0) AS finished_trials, "
    "b.mean_squared_error AS best_mse, b.run_id AS best_run_id, a.last_start "
    "FROM experiments e LEFT JOIN agg a USING (experiment_id) LEFT JOIN best b USING (experiment_id)"
)

SEARCH_SUMMARY_BY_PARENT_SQL = (
    "WITH t AS (SELECT * FROM runs WHERE parent_run_id IS NOT NULL), "
    "best AS (SELECT parent_run_id, run_id, mean_squared_error FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY parent_run_id ORDER BY {_ORDER}) AS rn FROM t WHERE {_VALID}) WHERE rn = 1), "
    "agg AS (SELECT parent_run_id, count(*) AS trials, "
    + ", ".join(f"count(*) FILTER (WHERE status = '{s}') AS {s.lower()}" for s in STATUSES)
    + ", min(start_time) AS first_start, CASE WHEN count(*) = count(end_time) THEN max(end_time) END AS last_end "
    "FROM t GROUP BY parent_run_id) "
    "SELECT p.run_id AS parent_run_id, p.experiment_id, coalesce(a.trials, 0) AS trials, "
    + ", ".join(f"coalesce(a.{s.lower()}, 0) AS {s.lower()}" for s in STATUSES)
    + ", b.mean_squared_error AS best_mse, b.run_id AS best_run_id, a.first_start, a.last_end "
    "FROM runs p LEFT JOIN agg a ON a.parent_run_id = p.run_id LEFT JOIN best b ON b.parent_run_id = p.run_id "
    "WHERE p.parent_run_id IS NULL"
)

STALE_RUNNING_RUNS_SQL = (
    "SELECT run_id, experiment_id, parent_run_id, start_time, "
    "(epoch_us((SELECT max(start_time) FROM runs)) - epoch_us(start_time)) / 3600000000.0 AS hours_running "
    "FROM runs WHERE status = 'RUNNING' AND start_time < (SELECT max(start_time) FROM runs) - INTERVAL 24 HOUR"
)
SEARCH_TRIAL_TIMELINE_SQL = (
    "WITH t AS (SELECT * FROM runs WHERE parent_run_id IS NOT NULL), "
    "e AS (SELECT parent_run_id, start_time AS ts, 1 AS d FROM t UNION ALL "
    "SELECT parent_run_id, end_time, -1 FROM t WHERE end_time IS NOT NULL), "
    "p AS (SELECT parent_run_id, max(running) AS max_concurrent FROM (SELECT parent_run_id, sum(d) OVER "
    "(PARTITION BY parent_run_id ORDER BY ts, d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running "
    "FROM e) GROUP BY parent_run_id) "
    "SELECT parent_run_id, count(*) AS trials, CAST(any_value(p.max_concurrent) AS BIGINT) AS max_concurrent, "
    "min(start_time) AS first_start, CASE WHEN count(end_time) = count(*) THEN max(end_time) END AS last_end, "
    "avg((epoch_us(end_time) - epoch_us(start_time)) / 60000000.0) AS mean_trial_minutes "
    "FROM t JOIN p USING (parent_run_id) GROUP BY parent_run_id"
)

TRIALS_TO_BEST_SQL = (
    "WITH t AS (SELECT *, row_number() OVER (PARTITION BY parent_run_id ORDER BY start_time, run_id) AS n "
    f"FROM runs WHERE parent_run_id IS NOT NULL AND {_VALID}) "
    "SELECT parent_run_id, count(*) AS trials, min(mean_squared_error) AS best_mse, "
    "CAST(arg_min(n, (mean_squared_error, n)) AS BIGINT) AS trials_to_best, "
    "arg_min(n, (mean_squared_error, n)) / count(*) AS share_of_trials FROM t GROUP BY parent_run_id"
)


# Zoned timestamps as naive UTC values, the way Spark returns them.
RANK_EXPERIMENT_RUNS_SQL = utc_timestamps(RANK_EXPERIMENT_RUNS_SQL, ["start_time"])
BEST_RECENT_RUN_SQL = utc_timestamps(BEST_RECENT_RUN_SQL, ["start_time"])
BEST_RUN_PER_EXPERIMENT_SQL = utc_timestamps(BEST_RUN_PER_EXPERIMENT_SQL, ["start_time"])
EXPERIMENT_LEADERBOARD_SQL = utc_timestamps(EXPERIMENT_LEADERBOARD_SQL, ["last_start"])
SEARCH_SUMMARY_BY_PARENT_SQL = utc_timestamps(SEARCH_SUMMARY_BY_PARENT_SQL, ["first_start", "last_end"])
STALE_RUNNING_RUNS_SQL = utc_timestamps(STALE_RUNNING_RUNS_SQL, ["start_time"])
SEARCH_TRIAL_TIMELINE_SQL = utc_timestamps(SEARCH_TRIAL_TIMELINE_SQL, ["first_start", "last_end"])
