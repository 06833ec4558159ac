"""A tracking store: experiments, runs and metric history as parquet tables.

The tables have the same columns as the project's tracking tables, so a store
can be seeded from them and every run report works on either. Tables are
append-only; run ids are unique. Models live under each run's
``artifact_uri + '/model'``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, LongType, StringType, StructField, StructType, TimestampType,
)

PARAMS_TYPE = StructType(
    [StructField(n, StringType()) for n in ("n_estimators", "learning_rate", "max_depth")]
)
EXPERIMENTS_SCHEMA = StructType(
    [
        StructField("experiment_id", LongType()),
        StructField("name", StringType()),
        StructField("artifact_location", StringType()),
        StructField("lifecycle_stage", StringType()),
        StructField("creation_time", TimestampType()),
        StructField("last_update_time", TimestampType()),
    ]
)
RUNS_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("experiment_id", LongType()),
        StructField("parent_run_id", StringType()),
        StructField("run_name", StringType()),
        StructField("status", StringType()),
        StructField("start_time", TimestampType()),
        StructField("end_time", TimestampType()),
        StructField("params", PARAMS_TYPE),
        StructField("mean_squared_error", DoubleType()),
        StructField("artifact_uri", StringType()),
        StructField("signature", StringType()),
    ]
)
METRICS_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("key", StringType()),
        StructField("step", LongType()),
        StructField("value", DoubleType()),
        StructField("timestamp", TimestampType()),
    ]
)


def stable_id(*parts: object, digits: int = 32) -> str:
    """A hex id fixed by its parts, so a repeated search logs the same run ids."""
    return hashlib.md5(":".join(str(p) for p in parts).encode()).hexdigest()[:digits]


def utcnow() -> dt.datetime:
    """Now, with its time zone, so that Spark stores the instant wherever the driver runs."""
    return dt.datetime.now(dt.timezone.utc)


def utc(collected: dt.datetime) -> dt.datetime:
    """A collected timestamp, which Spark gives in the driver's local time, with its time zone."""
    return collected.astimezone(dt.timezone.utc)


class TrackingStore:
    """Experiments, runs and run metrics under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._writing = threading.Lock()  # trials end at the same time; appends take turns

    @property
    def experiments_path(self) -> str:
        return f"{self.root}/experiments"

    @property
    def runs_path(self) -> str:
        return f"{self.root}/runs"

    @property
    def metrics_path(self) -> str:
        return f"{self.root}/run_metrics"

    def _read(self, path: str, schema: StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except Exception as exc:  # a store without that table yet reads as empty
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise

    def experiments(self) -> DataFrame:
        return self._read(self.experiments_path, EXPERIMENTS_SCHEMA)

    def runs(self) -> DataFrame:
        """Every run as last logged: a run is logged when it starts and again when it ends."""
        fields = RUNS_SCHEMA.fieldNames()
        ended = F.struct(F.col("end_time").isNotNull(), F.coalesce("end_time", "start_time"))
        last = self._read(self.runs_path, RUNS_SCHEMA).groupBy("run_id").agg(
            F.max_by(F.struct(*fields), ended).alias("run")
        )
        return last.select("run.*")

    def metrics(self) -> DataFrame:
        return self._read(self.metrics_path, METRICS_SCHEMA)

    def seed(
        self,
        experiments: DataFrame,
        runs: DataFrame,
        metrics: DataFrame | None = None,
        move_artifacts: bool = False,
    ) -> None:
        """Copy existing tracking tables into this store (distributed copy).

        With ``move_artifacts`` the copies keep their models under this store's
        root instead of the recorded locations, which only the original owns.
        """
        if move_artifacts:
            moved = F.concat(F.lit(f"{self.root}/artifacts/"), F.col("experiment_id").cast("string"))
            homes = experiments.select("experiment_id", F.col("artifact_location").alias("_home"))
            below = F.expr("substring(artifact_uri, length(_home) + 1)")
            runs = runs.join(homes, "experiment_id", "left").withColumn(
                "artifact_uri",
                F.when(F.col("artifact_uri").startswith(F.col("_home")), F.concat(moved, below)).otherwise(
                    F.concat(moved, F.lit("/"), F.col("run_id"), F.lit("/artifacts"))
                ),
            )
            experiments = experiments.withColumn("artifact_location", moved)
        experiments.select(*EXPERIMENTS_SCHEMA.fieldNames()).write.mode("append").parquet(
            self.experiments_path
        )
        runs.select(*RUNS_SCHEMA.fieldNames()).write.mode("append").parquet(self.runs_path)
        if metrics is not None:
            metrics.select(*METRICS_SCHEMA.fieldNames()).write.mode("append").parquet(
                self.metrics_path
            )

    def experiment(self, name: str, create: bool = True) -> tuple[int, str]:
        """(experiment_id, artifact_location) of the named experiment, created if missing."""
        found = (
            self.experiments()
            .where(F.col("name") == name)
            .orderBy("creation_time", "experiment_id")
            .select("experiment_id", "artifact_location")
            .limit(1)
            .collect()
        )
        if found:
            return int(found[0][0]), found[0][1]
        if not create:
            raise LookupError(f"no experiment named {name!r}")
        exp_id = int(stable_id(self.root, name, digits=12), 16) % 10**15
        location = f"{self.root}/artifacts/{exp_id}"
        self.spark.createDataFrame(
            [(exp_id, name, location, "active", utcnow(), None)], EXPERIMENTS_SCHEMA
        ).write.mode("append").parquet(self.experiments_path)
        return exp_id, location

    def log_runs(self, rows: list[dict]) -> None:
        """Append runs as they are now; a later entry for the same run takes its place."""
        if rows:
            data = [tuple(r.get(f) for f in RUNS_SCHEMA.fieldNames()) for r in rows]
            with self._writing:
                self.spark.createDataFrame(data, RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(self.runs_path)

    def log_curves(self, curves: dict[str, list[float]], key: str = "validation-rmse") -> None:
        """Append per-round metric history; the curve of one run is bounded by its rounds."""
        now = utcnow()
        data = [
            (run_id, key, step, float(v), now)
            for run_id, values in curves.items()
            for step, v in enumerate(values)
        ]
        if data:
            with self._writing:
                self.spark.createDataFrame(data, METRICS_SCHEMA).coalesce(1).write.mode("append").parquet(
                    self.metrics_path
                )


def signature_json(schema: StructType, columns: list[str], output: str = "prediction") -> str:
    """Input columns and types in order, as the signature text runs carry."""
    names = {"DoubleType": "double", "IntegerType": "integer", "LongType": "long",
             "StringType": "string", "FloatType": "float", "BooleanType": "boolean"}
    inputs = [
        {"name": c, "type": names.get(type(schema[c].dataType).__name__, schema[c].dataType.simpleString())}
        for c in columns
    ]
    outputs = [{"name": output, "type": "double"}]
    return json.dumps({"inputs": json.dumps(inputs), "outputs": json.dumps(outputs)})
