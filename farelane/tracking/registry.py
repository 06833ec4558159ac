"""The model registry as an append-only table of (name, version) rows.

A version points at a model folder (``source``) and the run it came from.
Registering appends the next version of a name; resolving joins a version back
to its run. Several writers may register at once, also under one name: each
claims its version number with a file that only one of them can create.
"""

from __future__ import annotations

import datetime as dt
import threading
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from farelane.functions.sqltext import utc_timestamps
from farelane.operators.merge import append_apart, claim
from farelane.sources.tables import read_table
from farelane.tracking.params import typed_params

REGISTRY_COLUMNS = [
    "name", "version", "run_id", "source", "status", "current_stage", "created_at", "description",
]


# Registrations of one process that work at the same time. Each plans and runs Spark jobs in the
# driver's memory, so thousands of writers take turns.
AT_WORK = 16
_turns = threading.BoundedSemaphore(AT_WORK)


class ModelVersionNotFound(LookupError):
    pass


class NoRunQualifies(LookupError):
    pass


def next_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("name").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max("version").alias("highest_version"),
    ).withColumn("next_version", (F.col("highest_version") + 1).cast("int"))


def newest_ready(versions: DataFrame) -> Row | None:
    """Name and version of the latest successful registration; ties go to the smaller name, then the newer version."""
    ready = versions.where(F.col("status") == "READY")
    return ready.orderBy(F.desc("created_at"), "name", F.desc("version")).select("name", "version").first()


def resolved_versions(versions: DataFrame, runs: DataFrame) -> DataFrame:
    r = runs.select("run_id", "experiment_id", "mean_squared_error", "signature")
    return versions.join(r, "run_id", "left").select(
        "name", "version", "source", "status", "current_stage", "run_id",
        "experiment_id", "mean_squared_error", "signature",
    )


def resolve(versions: DataFrame, runs: DataFrame, name: str, version: int) -> dict:
    """Resolve one (name, version) to its row; a missing pair fails."""
    rows = (
        resolved_versions(
            versions.where((F.col("name") == name) & (F.col("version") == version)), runs
        )
        .limit(1)
        .collect()
    )
    if not rows:
        raise ModelVersionNotFound(f"no model version {name!r} {version}")
    return rows[0].asDict()


def register(
    spark: SparkSession,
    registry_path: str,
    name: str,
    run_id: str,
    source: str,
    created_at: dt.datetime | None = None,
    description: str | None = None,
) -> DataFrame:
    """Append the next version of ``name`` pointing at ``source`` and return it.

    The number is the lowest above the registered ones that no other writer has
    claimed. A writer that stops after its claim leaves that number unused.
    """
    with _turns:
        current = spark.read.parquet(registry_path)
        highest = current.where(F.col("name") == name).agg(F.max("version")).first()[0]
        version = 1 if highest is None else int(highest) + 1
        while not claim(spark, f"{registry_path}/_claims/{quote(name, safe='')}/{version}"):
            version += 1
        row = spark.createDataFrame(
            [(name, version, run_id, source, "READY", "None",
              created_at or dt.datetime.now(dt.timezone.utc), description)],
            "name string, version int, run_id string, source string, status string, "
            "current_stage string, created_at timestamp, description string",
        )
        append_apart(row, registry_path)
    return row


# --- jobs -------------------------------------------------------------------


def next_model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The version the next registration of each name receives."""
    return next_versions(read_table(spark, tables_dir, "model_versions"))


def resolve_model_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered version with its artifact, run, experiment, metric and signature."""
    return resolved_versions(
        read_table(spark, tables_dir, "model_versions"), read_table(spark, tables_dir, "runs")
    )


def latest_ready_version_per_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each name's newest version whose registration succeeded."""
    ready = read_table(spark, tables_dir, "model_versions").where(F.col("status") == "READY")
    best = ready.groupBy("name").agg(
        F.max_by(F.struct("version", "run_id", "source", "current_stage", "created_at"), "version").alias("v")
    )
    return best.select("name", "v.version", "v.run_id", "v.source", "v.current_stage", "v.created_at")


def model_version_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version traced to its trial's parameters, metric and search."""
    versions = read_table(spark, tables_dir, "model_versions")
    runs = typed_params(read_table(spark, tables_dir, "runs")).select(
        "run_id", "parent_run_id", "experiment_id", "n_estimators", "learning_rate",
        "max_depth", "mean_squared_error", "start_time",
    )
    exps = read_table(spark, tables_dir, "experiments").select(
        "experiment_id", F.col("name").alias("experiment_name")
    )
    j = versions.join(runs, "run_id", "left").join(exps, "experiment_id", "left")
    return j.select(
        "name", "version", "current_stage", "run_id", "parent_run_id", "experiment_name",
        "n_estimators", "learning_rate", "max_depth", "mean_squared_error", "start_time",
    )


# --- reference SQL (DuckDB) -----------------------------------------------------

NEXT_MODEL_VERSIONS_SQL = (
    "SELECT name, count(*) AS versions, max(version) AS highest_version, "
    "CAST(max(version) + 1 AS INTEGER) AS next_version FROM model_versions GROUP BY name"
)

RESOLVE_MODEL_VERSION_SQL = (
    "SELECT v.name, v.version, v.source, v.status, v.current_stage, v.run_id, r.experiment_id, "
    "r.mean_squared_error, r.signature FROM model_versions v LEFT JOIN runs r USING (run_id)"
)

LATEST_READY_VERSION_PER_NAME_SQL = (
    "SELECT name, version, run_id, source, current_stage, created_at FROM (SELECT *, row_number() OVER "
    "(PARTITION BY name ORDER BY version DESC) AS rn FROM model_versions WHERE status = 'READY') WHERE rn = 1"
)

_INT = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"
_DEC = (
    "CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST({c} AS DOUBLE) END"
)

MODEL_VERSION_LINEAGE_SQL = (
    "SELECT v.name, v.version, v.current_stage, v.run_id, r.parent_run_id, e.name AS experiment_name, "
    f"{_INT.format(c='r.params.n_estimators')} AS n_estimators, "
    f"{_DEC.format(c='r.params.learning_rate')} AS learning_rate, "
    f"{_INT.format(c='r.params.max_depth')} AS max_depth, r.mean_squared_error, r.start_time "
    "FROM model_versions v LEFT JOIN runs r USING (run_id) LEFT JOIN experiments e ON e.experiment_id = r.experiment_id"
)

# Zoned timestamps as naive UTC values, the way Spark returns them.
LATEST_READY_VERSION_PER_NAME_SQL = utc_timestamps(LATEST_READY_VERSION_PER_NAME_SQL, ["created_at"])
MODEL_VERSION_LINEAGE_SQL = utc_timestamps(MODEL_VERSION_LINEAGE_SQL, ["start_time"])
