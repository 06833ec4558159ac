"""Model jobs: train, search, refit, register and score fare models.

Training data is the featurized model input; its split into train, validation
and test (60/20/20) hashes the trip id, so it never depends on partitioning.
Runs are logged to a tracking store (experiments, runs, run metrics) and models
are saved under each run's artifact location; registered versions point at
those folders. Scoring appends a prediction column with MLlib ``transform``,
which stays inside the JVM.
"""

from __future__ import annotations

import datetime as dt
import logging
import math
import threading
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.ml.search import Observation, run_waves
from farelane.ml.training import (
    PATIENCE,
    BoostParams,
    FitResult,
    feature_columns,
    labeled,
    mean_squared_error,
    predict,
    prepare,
    with_split,
)
from farelane.operators.merge import path_exists
from farelane.operators.encoding import encode_vectors, fit_vector_encoder, one_hot_encode, vocabulary
from farelane.plans.featurize import (
    ID,
    LABEL,
    MODEL_FEATURES,
    MODEL_INPUT,
    NAMESPACE,
    build_training_set,
    featurize_tables,
    tables_saved_in,
    model_input_frame,
)
from farelane.session import materialize, new_workspace, use_utc
from farelane.sources.tables import read_table, read_trips
from farelane.tracking.params import typed_params
from farelane.tracking.registry import ModelVersionNotFound, register, resolved_versions
from farelane.tracking.runs import SEARCH_EXPERIMENT, has_metric, winner_order
from farelane.tracking.store import TrackingStore, signature_json, stable_id, utc, utcnow

log = logging.getLogger(__name__)

SEARCH_TRIALS = 96
SEARCH_PARALLELISM = 10
MODEL_NAME = "fareprediction"
PINNED_VERSION = 4


# --- data -------------------------------------------------------------------


def split_model_input(spark: SparkSession, tables_dir: str, seed: int = 1, saved: str | None = None) -> DataFrame:
    """Labeled model input with trip id and split; checkpointed so every part reads the same rows."""
    rows = labeled(model_input_frame(spark, tables_dir, keep_id=True, saved=saved), LABEL)
    return materialize(with_split(rows, ID, seed), "model-input")


def parts(rows: DataFrame) -> dict[str, DataFrame]:
    return {p: rows.where(F.col("split") == p) for p in ("train", "validation", "test")}


def open_store(spark: SparkSession, tables_dir: str, tracking_dir: str | None) -> TrackingStore:
    """The given tracking store, or a new one seeded with the tables' experiments and runs."""
    if tracking_dir:
        return TrackingStore(spark, tracking_dir)
    store = TrackingStore(spark, new_workspace(spark, "tracking"))
    store.seed(
        read_table(spark, tables_dir, "experiments"), read_table(spark, tables_dir, "runs"), move_artifacts=True
    )
    return store


def tracking_tables(spark: SparkSession, tables_dir: str, tracking_dir: str | None):
    if tracking_dir:
        store = TrackingStore(spark, tracking_dir)
        return store.experiments(), store.runs()
    return read_table(spark, tables_dir, "experiments"), read_table(spark, tables_dir, "runs")


# --- logging ----------------------------------------------------------------


def _run_row(run_id, exp_id, parent, name, params: BoostParams, mse, artifact_uri, signature,
             start, end, status="FINISHED") -> dict:
    return {
        "run_id": run_id, "experiment_id": exp_id, "parent_run_id": parent, "run_name": name,
        "status": status, "start_time": start, "end_time": end,
        "params": params.as_text() if params else None, "mean_squared_error": mse,
        "artifact_uri": artifact_uri, "signature": signature,
    }


def artifact_uri(location: str, run_id: str) -> str:
    return f"{location.rstrip('/')}/{run_id}/artifacts"


def save_model(model: PipelineModel, uri: str) -> str:
    path = f"{uri}/model"
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


# --- training ---------------------------------------------------------------


def train_fare_model(
    spark: SparkSession,
    tables_dir: str,
    tracking_dir: str | None = None,
    params: BoostParams = BoostParams(),
    experiment: str = SEARCH_EXPERIMENT,
    seed: int = 1,
    patience: int = PATIENCE,
    saved: str | None = None,
) -> DataFrame:
    """Fit one boosted-tree regressor with patience and log it as a run.

    ``saved`` names the workspace of an earlier featurization to train on.
    """
    use_utc(spark)
    store = open_store(spark, tables_dir, tracking_dir)
    run_id, result, counts = train_and_log(
        split_model_input(spark, tables_dir, seed, saved), store, params, experiment, seed, patience)
    return spark.createDataFrame(
        [(run_id, counts["train"], counts["validation"], counts["test"],
          result.best_iteration, float(result.validation_mse))],
        "run_id string, n_train bigint, n_validation bigint, n_test bigint, "
        "best_iteration int, validation_mse double",
    )


def train_and_log(
    rows: DataFrame, store: TrackingStore, params: BoostParams, experiment: str, seed: int, patience: int
) -> tuple[str, FitResult, dict[str, int]]:
    """Fit on split rows and log run, curve, model and signature; returns the run, the fit and rows per part."""
    p = parts(rows)
    counts = {k: v.count() for k, v in p.items()}
    data = prepare(p["train"], p["validation"], MODEL_FEATURES, LABEL)
    start = utcnow()
    result = data.fit(params, patience=patience)
    data.release()
    exp_id, location = store.experiment(experiment)
    run_id = stable_id("train", exp_id, seed, params, start.isoformat())
    uri = artifact_uri(location, run_id)
    save_model(result.model, uri)
    sig = signature_json(rows.schema, MODEL_FEATURES)
    store.log_runs([_run_row(run_id, exp_id, None, "fare-regressor", params,
                             result.validation_mse, uri, sig, start, utcnow())])
    store.log_curves({run_id: [v ** 0.5 for v in result.curve]})
    return run_id, result, counts


class SearchStopped(RuntimeError):
    """A search ended before its last trial; its message is the run id of the search."""


def search(
    spark: SparkSession,
    tables_dir: str,
    store: TrackingStore,
    n_trials: int = SEARCH_TRIALS,
    parallelism: int = SEARCH_PARALLELISM,
    seed: int = 0,
    experiment: str = SEARCH_EXPERIMENT,
    parent_run_id: str | None = None,
    patience: int = PATIENCE,
    stop_after: int | None = None,
) -> DataFrame:
    """Run (or continue) a search: trials already FINISHED under the parent are not repeated.

    ``stop_after`` ends it with ``SearchStopped`` once so many of its trials have
    ended. Trials under way are cut off, and the records stay as they are then.
    """
    use_utc(spark)
    exp_id, location = store.experiment(experiment)
    parent = parent_run_id or stable_id("search", exp_id, seed, n_trials)
    if store.runs().where(F.col("run_id") == parent).isEmpty():
        store.log_runs([_run_row(parent, exp_id, None, "fare-regressor-search", None, None,
                                 artifact_uri(location, parent), None, utcnow(), None, "RUNNING")])
    best_round = store.metrics().where("key = 'validation-rmse'").groupBy("run_id").agg(
        (F.min(F.struct("value", "step"))["step"] + 1).cast("int").alias("best_iteration")
    )
    logged = (
        typed_params(store.runs().where(F.col("parent_run_id") == parent))
        .where((F.col("status") == "FINISHED") & has_metric())
        .join(best_round, "run_id", "left")
        .orderBy("start_time", "run_id")
        .select("run_id", "n_estimators", "learning_rate", "max_depth", "mean_squared_error", "best_iteration")
        .collect()
    )
    history = [
        Observation(BoostParams(int(r[1]), float(r[2]), int(r[3])), float(r[4]))
        for r in logged if None not in (r[1], r[2], r[3])
    ]
    # Trials of this search keep their numbers; others fill the free ones by start time.
    numbers = {stable_id(parent, t): t for t in range(1, n_trials + 1)}
    results = {numbers[r[0]]: tuple(r) for r in logged if r[0] in numbers}
    free = [t for t in range(1, n_trials + 1) if t not in results]
    results |= dict(zip(free, (tuple(r) for r in logged if r[0] not in numbers)))
    todo = [t for t in range(1, n_trials + 1) if t not in results]
    rows = split_model_input(spark, tables_dir)
    p = parts(rows)
    sig = signature_json(rows.schema, MODEL_FEATURES)
    if todo:
        data = prepare(p["train"], p["validation"], MODEL_FEATURES, LABEL,
                       concurrent_fits=min(parallelism, len(todo)))

        stopped, recording, ended, jobs = threading.Event(), threading.Lock(), [], f"search-{uuid.uuid4().hex}"

        def fit(trial: int, params: BoostParams):
            if stopped.is_set():
                raise SearchStopped(parent)
            spark.addTag(jobs)
            spark.sparkContext.addJobTag(jobs)  # for jobs that aren't queries
            start, run_id = utcnow(), stable_id(parent, trial)
            uri = artifact_uri(location, run_id)

            def record(mse, signature, end, status):
                with recording:
                    if stopped.is_set():
                        raise SearchStopped(parent)
                    store.log_runs([_run_row(
                        run_id, exp_id, parent, f"trial-{trial}", params, mse, uri, signature, start, end, status)])
                    if end:
                        ended.append(trial)
                    if stop_after and len(ended) >= stop_after:
                        stopped.set()
                if stopped.is_set():
                    spark.interruptTag(jobs)
                    spark.sparkContext.cancelJobsWithTag(jobs)
                    raise SearchStopped(parent)

            record(None, None, None, "RUNNING")
            try:
                res = data.fit(params, patience=patience)
                save_model(res.model, uri)
            except Exception as failure:
                if stopped.is_set():
                    raise SearchStopped(parent) from failure
                log.exception("trial %d failed", trial)
                record(None, None, utcnow(), "FAILED")
                return math.inf, None
            store.log_curves({run_id: [v ** 0.5 for v in res.curve]})
            record(res.validation_mse, sig, utcnow(), "FINISHED")
            results[trial] = (run_id, params.n_estimators, params.learning_rate, params.max_depth,
                              res.validation_mse, res.best_iteration)
            return res.validation_mse, res

        try:
            run_waves(todo, history, fit, lambda outcomes: None, parallelism, seed)
        finally:
            data.release()
    _report_winner(spark, store, results, p)
    begun = store.runs().where(F.col("run_id") == parent).first()
    if begun.status == "RUNNING":
        store.log_runs([begun.asDict() | {"start_time": utc(begun.start_time), "end_time": utcnow(), "status": "FINISHED"}])
    return spark.createDataFrame(
        [(t, *results[t]) for t in sorted(results)],
        "trial int, run_id string, n_estimators int, learning_rate double, max_depth int, "
        "validation_mse double, best_iteration int",
    )


def _report_winner(spark: SparkSession, store: TrackingStore, results: dict[int, tuple], p: dict[str, DataFrame]) -> None:
    """Log the test MSE of the best of all trials, once per winner."""
    known = [r for r in results.values() if None not in r[:5]]
    if not known:
        return
    run_id, rounds, rate, depth, *_ = min(known, key=lambda r: (r[4], r[0]))
    if not store.metrics().where((F.col("run_id") == run_id) & (F.col("key") == "test-mse")).isEmpty():
        return
    model_path = f"{store.runs().where(F.col('run_id') == run_id).first().artifact_uri}/model"
    if path_exists(spark, model_path):
        model = load_model(model_path)
    else:  # a trial taken over from elsewhere without its model
        data = prepare(p["train"], p["validation"], MODEL_FEATURES, LABEL)
        model = data.fit(BoostParams(rounds, rate, depth)).model
        data.release()
    test_mse = mean_squared_error(predict(model, p["test"], "_prediction"), LABEL, "_prediction")
    store.log_curves({run_id: [test_mse]}, key="test-mse")
    log.info("search winner %s: test MSE %.4f", run_id, test_mse)


def search_fare_hyperparameters(
    spark: SparkSession,
    tables_dir: str,
    tracking_dir: str | None = None,
    n_trials: int = SEARCH_TRIALS,
    parallelism: int = SEARCH_PARALLELISM,
    seed: int = 0,
) -> DataFrame:
    """Search boosted-tree settings for the lowest validation MSE, logging every trial."""
    return search(spark, tables_dir, open_store(spark, tables_dir, tracking_dir),
                  n_trials, parallelism, seed)


def log_search_as_it_runs(
    spark: SparkSession,
    tables_dir: str,
    tracking_dir: str | None = None,
    stop_after: int = 5,
    n_trials: int = SEARCH_TRIALS,
    parallelism: int = SEARCH_PARALLELISM,
    seed: int = 0,
    patience: int = PATIENCE,
) -> DataFrame:
    """What is on record of a search that is stopped without warning after ``stop_after`` trials have ended.

    ``search`` with the same store and parent run continues from these records.
    """
    store = open_store(spark, tables_dir, tracking_dir)
    try:
        search(spark, tables_dir, store, n_trials, parallelism, seed, patience=patience, stop_after=stop_after)
        raise ValueError(f"fewer than {stop_after} trials were left to run")
    except SearchStopped as stopped:
        parent = str(stopped)
    records = store.runs().where((F.col("run_id") == parent) | (F.col("parent_run_id") == parent))
    return typed_params(records).select(
        "run_id", "parent_run_id", "status", "start_time", "end_time", "n_estimators", "learning_rate", "max_depth", "mean_squared_error"
    )


def resume_hyperparameter_search(
    spark: SparkSession,
    tables_dir: str,
    tracking_dir: str | None = None,
    parent_run_id: str | None = None,
    n_trials: int = SEARCH_TRIALS,
    parallelism: int = SEARCH_PARALLELISM,
    seed: int = 0,
) -> DataFrame:
    """Continue a stopped search under its parent run without repeating finished trials.

    By default the search closest to completion is resumed: the parent with the
    most finished trials short of ``n_trials`` (the newest on ties), in its own
    experiment.
    """
    store = open_store(spark, tables_dir, tracking_dir)
    runs = store.runs().persist()
    if parent_run_id is None:
        finished = runs.where(F.col("parent_run_id").isNotNull()).groupBy("parent_run_id").agg(
            F.count(F.when((F.col("status") == "FINISHED") & has_metric(), 1)).alias("finished")
        )
        parents = runs.where(F.col("parent_run_id").isNull()).select(
            F.col("run_id").alias("parent_run_id"), "start_time"
        ).join(finished, "parent_run_id", "left").where(
            F.coalesce(F.col("finished"), F.lit(0)) < n_trials
        )
        found = (
            parents.orderBy(F.coalesce(F.col("finished"), F.lit(0)).desc(), F.col("start_time").desc(),
                            "parent_run_id")
            .limit(1).collect()
        )
        if not found:
            raise LookupError("no unfinished search to resume")
        parent_run_id = found[0][0]
    exp_row = runs.where(F.col("run_id") == parent_run_id).select("experiment_id").collect()
    runs.unpersist()
    exps = store.experiments()
    name = (exps.where(F.col("experiment_id") == exp_row[0][0]).select("name").collect()
            if exp_row else [])
    experiment = name[0][0] if name else SEARCH_EXPERIMENT
    search(spark, tables_dir, store, n_trials, parallelism, seed, experiment, parent_run_id)
    trials = typed_params(store.runs().where(F.col("parent_run_id") == parent_run_id))
    return trials.select(
        "run_id", "parent_run_id", "status", "n_estimators", "learning_rate", "max_depth",
        "mean_squared_error", "start_time",
    )


# --- winners and models -----------------------------------------------------


def best_search_run(experiments: DataFrame, runs: DataFrame, experiment: str = SEARCH_EXPERIMENT) -> dict:
    """The all-time best run of an experiment (lowest MSE, later start, smaller id)."""
    exp = experiments.where(F.col("name") == experiment).select("experiment_id")
    best = (
        runs.join(exp, "experiment_id", "left_semi").where(has_metric())
        .orderBy(*winner_order()).limit(1).collect()
    )
    if not best:
        raise LookupError(f"no run with a metric in {experiment!r}")
    return best[0].asDict()


def refit_winner_test_mse(
    spark: SparkSession, tables_dir: str, tracking_dir: str | None = None, seed: int = 1
) -> DataFrame:
    """Refit the search winner's parameters with patience and report its test MSE once."""
    use_utc(spark)
    experiments, runs = tracking_tables(spark, tables_dir, tracking_dir)
    winner = best_search_run(experiments, typed_params(runs))
    params = BoostParams(int(winner["n_estimators"]), float(winner["learning_rate"]),
                         int(winner["max_depth"]))
    p = parts(split_model_input(spark, tables_dir, seed))
    data = prepare(p["train"], p["validation"], MODEL_FEATURES, LABEL)
    result = data.fit(params)
    data.release()
    test = p["test"]
    test_mse = mean_squared_error(predict(result.model, test, "_prediction"), LABEL, "_prediction")
    return spark.createDataFrame(
        [(winner["run_id"], params.n_estimators, params.learning_rate, params.max_depth,
          float(result.validation_mse), float(test_mse), test.count())],
        "run_id string, n_estimators int, learning_rate double, max_depth int, "
        "validation_mse double, test_mse double, n_test bigint",
    )


def score(df: DataFrame, model: PipelineModel, output_col: str = "prediction") -> DataFrame:
    """Append a prediction; the model reads its signature columns by name, extras ride along."""
    missing = [c for c in feature_columns(model) if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks signature columns {missing}")
    return predict(model, df, output_col)


def best_run_model(spark: SparkSession, tables_dir: str, tracking_dir: str | None) -> PipelineModel:
    experiments, runs = tracking_tables(spark, tables_dir, tracking_dir)
    return load_model(f"{best_search_run(experiments, runs)['artifact_uri']}/model")


def batch_score_best_run(
    spark: SparkSession, tables_dir: str, tracking_dir: str | None = None, preview: int = 20, saved: str | None = None
) -> DataFrame:
    """Score the model input (keys excluded), saved earlier or made now, with the all-time best run's model."""
    use_utc(spark)
    model = best_run_model(spark, tables_dir, tracking_dir)
    scored = score(model_input_frame(spark, tables_dir, saved=saved), model, "predictions")
    if preview:
        scored.show(preview)
    return scored


def write_batch_predictions(
    spark: SparkSession,
    tables_dir: str,
    tracking_dir: str | None = None,
    base_path: str | None = None,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Write the batch-scored rows to ``<base>_<ISO run time with ':' as '.'>``, never overwriting."""
    base = base_path or f"{new_workspace(spark, 'batch-inference')}/fareprediction"
    when = run_time or dt.datetime.now()
    folder = f"{base}_{when.isoformat().replace(':', '.')}"
    scored = batch_score_best_run(spark, tables_dir, tracking_dir, preview=0)
    scored.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def validation_error_by(
    spark: SparkSession, tables_dir: str, tracking_dir: str | None, groups: list, seed: int = 1
) -> DataFrame:
    """Validation rows with a label, scored by the best run's model, grouped by ``groups``."""
    use_utc(spark)
    model = best_run_model(spark, tables_dir, tracking_dir)
    rows = with_split(labeled(model_input_frame(spark, tables_dir, keep_id=True), LABEL), ID, seed)
    scored = score(rows.where(F.col("split") == "validation"), model)
    err = F.col("prediction") - F.col(LABEL)
    return scored.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(err * err).alias("mse"),
        F.avg(err).alias("mean_error"),
    )


def validation_mse_by_pickup_zip(
    spark: SparkSession, tables_dir: str, tracking_dir: str | None = None, seed: int = 1
) -> DataFrame:
    """Validation error of the best run's model broken down by pickup zip."""
    return validation_error_by(spark, tables_dir, tracking_dir, ["pickup_zip"], seed)


def validation_mse_by_pickup_month(
    spark: SparkSession, tables_dir: str, tracking_dir: str | None = None, seed: int = 1
) -> DataFrame:
    """Validation error of the best run's model by pickup year and month, to see a model age."""
    return validation_error_by(
        spark, tables_dir, tracking_dir,
        [F.col("tpep_pickup_datetime_year").alias("pickup_year"),
         F.col("tpep_pickup_datetime_month").alias("pickup_month")],
        seed,
    )


# --- registry-driven scoring --------------------------------------------------


def registry_tables(spark: SparkSession, tables_dir: str, registry_dir: str | None, tracking_dir: str | None):
    versions = (spark.read.parquet(registry_dir) if registry_dir
                else read_table(spark, tables_dir, "model_versions"))
    _, runs = tracking_tables(spark, tables_dir, tracking_dir)
    return versions, runs


def pinned_model(spark, tables_dir, registry_dir, tracking_dir, name, version) -> tuple[PipelineModel, dict]:
    versions, runs = registry_tables(spark, tables_dir, registry_dir, tracking_dir)
    found = (
        resolved_versions(versions.where((F.col("name") == name) & (F.col("version") == version)), runs)
        .limit(1).collect()
    )
    if not found:
        raise ModelVersionNotFound(f"no model version {name!r} {version}")
    info = found[0].asDict()
    return load_model(info["source"]), info


def publish_predictions(spark: SparkSession, scored: DataFrame, path: str, name: str, version: int,
                        source_table: str) -> DataFrame:
    """Overwrite the predictions table, with a comment naming model and source, quality=gold."""
    scored.write.mode("overwrite").parquet(path)
    spark.sql("CREATE DATABASE IF NOT EXISTS fareprediction")
    spark.sql("DROP TABLE IF EXISTS fareprediction.fareprediction_predictions")
    comment = (f"Predictions scored by model {name} version {version} "
               f"on the {source_table} table").replace("'", "")
    spark.sql(
        "CREATE TABLE fareprediction.fareprediction_predictions USING parquet "
        f"LOCATION '{path}' COMMENT '{comment}' TBLPROPERTIES ('quality' = 'gold')"
    )
    return spark.read.parquet(path)


def materialize_gold_predictions(
    spark: SparkSession,
    tables_dir: str,
    registry_dir: str | None = None,
    tracking_dir: str | None = None,
    name: str = MODEL_NAME,
    version: int = PINNED_VERSION,
    workspace: str | None = None,
    saved: str | None = None,
) -> DataFrame:
    """Score a whole training table with a pinned version and publish it as gold.

    The table is that of workspace ``saved``, or a new one made in ``workspace``.
    """
    use_utc(spark)
    model, _ = pinned_model(spark, tables_dir, registry_dir, tracking_dir, name, version)
    tables = tables_saved_in(saved) if saved else featurize_tables(spark, tables_dir, workspace)
    train = spark.read.parquet(tables.train)
    scored = score(train, model)
    return publish_predictions(spark, scored, f"{tables.workspace}/predictions", name, version,
                               f"{tables.namespace}.train")


def score_raw_trips(
    spark: SparkSession,
    tables_dir: str,
    registry_dir: str | None = None,
    tracking_dir: str | None = None,
    name: str = MODEL_NAME,
    version: int = PINNED_VERSION,
) -> DataFrame:
    """Raw trips to a predictions table: featurize, look up features, score with a pinned version."""
    return materialize_gold_predictions(spark, tables_dir, registry_dir, tracking_dir, name, version)


def residuals_by_pickup_hour(
    spark: SparkSession,
    tables_dir: str,
    registry_dir: str | None = None,
    tracking_dir: str | None = None,
    name: str = MODEL_NAME,
    version: int = PINNED_VERSION,
) -> DataFrame:
    """Mean prediction, mean fare and squared error of the gold predictions by pickup hour."""
    gold = materialize_gold_predictions(spark, tables_dir, registry_dir, tracking_dir, name, version)
    rows = gold.where(F.col(LABEL).isNotNull())
    err = F.col(LABEL) - F.col("prediction")
    return rows.groupBy(F.col("tpep_pickup_datetime_hour").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(LABEL).alias("mean_fare"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg(err * err).alias("mse"),
    )


def compare_model_versions(
    spark: SparkSession,
    tables_dir: str,
    registry_dir: str | None = None,
    tracking_dir: str | None = None,
    name: str | None = None,
    older: int | None = None,
    newer: int | None = None,
    seed: int = 1,
) -> DataFrame:
    """Score the validation rows with two versions; the newer replaces the older if its MSE is lower.

    Defaults: the name with the most recent READY registration and its two
    newest READY versions.
    """
    use_utc(spark)
    versions, _ = registry_tables(spark, tables_dir, registry_dir, tracking_dir)
    ready = versions.where(F.col("status") == "READY")
    if name is None:
        name = ready.orderBy(F.col("created_at").desc(), "name").select("name").first()[0]
    if newer is None or older is None:
        top = (ready.where(F.col("name") == name).orderBy(F.col("version").desc())
               .select("version").limit(2).collect())
        if len(top) < 2:
            raise ModelVersionNotFound(f"{name!r} has fewer than two READY versions")
        newer, older = int(top[0][0]), int(top[1][0])
    old_model, _ = pinned_model(spark, tables_dir, registry_dir, tracking_dir, name, older)
    new_model, _ = pinned_model(spark, tables_dir, registry_dir, tracking_dir, name, newer)
    rows = with_split(labeled(model_input_frame(spark, tables_dir, keep_id=True), LABEL), ID, seed)
    val = rows.where(F.col("split") == "validation").select(ID, *MODEL_INPUT)
    both = score(score(val, old_model, "_older"), new_model, "_newer")
    stats = both.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.pow(F.col(LABEL) - F.col("_older"), 2)).alias("older_mse"),
        F.avg(F.pow(F.col(LABEL) - F.col("_newer"), 2)).alias("newer_mse"),
    )
    return stats.select(
        F.lit(name).alias("name"), F.lit(older).cast("int").alias("older_version"),
        F.lit(newer).cast("int").alias("newer_version"), "rows", "older_mse", "newer_mse",
        (F.col("newer_mse") < F.col("older_mse")).alias("replace"),
    )


def retrain_and_promote(
    spark: SparkSession,
    tables_dir: str,
    registry_dir: str,
    tracking_dir: str | None = None,
    name: str = MODEL_NAME,
    version: int = PINNED_VERSION,
    namespace: str = NAMESPACE,
    saved: bool = False,
    params: BoostParams = BoostParams(),
    experiment: str = SEARCH_EXPERIMENT,
    seed: int = 1,
    patience: int = PATIENCE,
) -> DataFrame:
    """Train on the catalog's feature tables and register the model if it beats the current version.

    Both models predict the same test rows, which neither has learned from. A
    tie keeps the current version, and without a better model the registry is
    left alone. Unless the tables were ``saved`` before, they are made first.
    """
    use_utc(spark)
    current, _ = pinned_model(spark, tables_dir, registry_dir, tracking_dir, name, version)
    if not saved:
        featurize_tables(spark, tables_dir, namespace=namespace)
    core, dropoff, pickup = (read_table(spark, namespace, table) for table in ("core", "dropoff", "pickup"))
    train = build_training_set(core, dropoff, pickup).select(ID, *MODEL_INPUT)
    rows = materialize(with_split(labeled(train, LABEL), ID, seed), "model-input")
    store = open_store(spark, tables_dir, tracking_dir)
    run_id, result, counts = train_and_log(rows, store, params, experiment, seed, patience)
    both = score(score(parts(rows)["test"], current, "_current"), result.model, "_new")
    error = lambda prediction: F.avg(F.pow(F.col(LABEL) - F.col(prediction), 2))
    current_mse, new_mse = both.agg(error("_current"), error("_new")).first()
    promoted = new_mse is not None and new_mse < current_mse
    registered = None
    if promoted:
        source = f"{store.runs().where(F.col('run_id') == run_id).first().artifact_uri}/model"
        registered = register(spark, registry_dir, name, run_id, source).first().version
    return spark.createDataFrame(
        [(name, version, run_id, counts["test"], current_mse, new_mse, promoted, registered)],
        "name string, current_version int, run_id string, test_rows bigint, current_mse double, new_mse double, "
        "promoted boolean, version int",
    )


# --- small models and encodings ------------------------------------------------


def fare_stump_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One regression tree of depth 1 on 'distance over 3 miles', scoring every labeled trip.

    A trip without a distance (NULL or NaN) has no value for the split feature:
    it takes no part in the fit and is given the mean fare of the trips that do.
    """
    trips = labeled(read_trips(spark, tables_dir), LABEL).select("trip_distance", LABEL)
    rows = trips.withColumn("long_trip", F.nanvl("trip_distance", F.lit(None).cast("double")) > F.lit(3.0))
    known = rows.where(F.col("long_trip").isNotNull())
    mean_fare = known.agg(F.avg(LABEL)).first()[0]
    if mean_fare is None:
        return rows.withColumn("prediction", F.lit(None).cast("double"))
    vec = VectorAssembler(inputCols=["_long"], outputCol="_f", handleInvalid="keep")
    vectors = lambda df: vec.transform(df.withColumn("_long", F.col("long_trip").cast("double")))
    tree = DecisionTreeRegressor(featuresCol="_f", labelCol=LABEL, predictionCol="_prediction",
                                 maxDepth=1, minInstancesPerNode=1, minInfoGain=0.0, seed=1)
    scored = tree.fit(vectors(known)).transform(vectors(rows))
    prediction = F.when(F.col("long_trip").isNotNull(), F.col("_prediction")).otherwise(F.lit(mean_fare))
    return scored.select("trip_distance", LABEL, "long_trip", prediction.alias("prediction"))


def one_hot_trip_zips(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Trips with a sparse 0/1 vector per zip column; the encoder is saved for scoring."""
    trips = read_trips(spark, tables_dir)
    encoder = fit_vector_encoder(trips, ["pickup_zip", "dropoff_zip"])
    ws = workspace or new_workspace(spark, "encoding")
    encoder.write().overwrite().save(f"{ws}/zip_encoder")
    return encode_vectors(trips, encoder)


def one_hot_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs with one 0/1 column per status value; the status column is dropped."""
    runs = read_table(spark, tables_dir, "runs").select("run_id", "status")
    return one_hot_encode(runs, vocabulary(runs, ["status"]))


# --- reference SQL (DuckDB) -----------------------------------------------------

_LONG_TRIP_SQL = "CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance > 3 END"
FARE_STUMP_BY_DISTANCE_SQL = (
    "SELECT trip_distance, fare_amount, long_trip, CASE WHEN long_trip IS NULL "
    "THEN avg(fare_amount) FILTER (long_trip IS NOT NULL) OVER () "
    "ELSE avg(fare_amount) OVER (PARTITION BY long_trip) END AS prediction "
    f"FROM (SELECT *, {_LONG_TRIP_SQL} AS long_trip FROM trips WHERE fare_amount IS NOT NULL AND NOT isnan(fare_amount))"
)
