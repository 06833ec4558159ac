"""Typed views of logged run parameters and model signatures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.sources.tables import read_table

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
SIGNATURE_INPUTS = "array<struct<name:string,type:string>>"


def int_param(c: Column) -> Column:
    """Text that is a whole integer, as int; anything else NULL."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def decimal_param(c: Column) -> Column:
    """Plain or exponent decimal text ('0.05', '5.2e-02') as double; else NULL."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def typed_params(runs: DataFrame) -> DataFrame:
    return runs.withColumns(
        {
            "n_estimators": int_param(F.col("params.n_estimators")),
            "learning_rate": decimal_param(F.col("params.learning_rate")),
            "max_depth": int_param(F.col("params.max_depth")),
        }
    )


def parse_run_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trials' logged text parameters as typed search parameters."""
    runs = read_table(spark, tables_dir, "runs").where(F.col("params").isNotNull())
    return typed_params(runs).select(
        "run_id", "experiment_id", "parent_run_id", "status",
        "n_estimators", "learning_rate", "max_depth", "mean_squared_error",
    )


def signature_inputs(signature: Column) -> Column:
    """The ordered input columns of a logged signature (NULL when it does not parse)."""
    return F.from_json(F.get_json_object(signature, "$.inputs"), SIGNATURE_INPUTS)


def run_signature_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per input column of each logged model signature, in order."""
    runs = read_table(spark, tables_dir, "runs").where(F.col("signature").isNotNull())
    cols = runs.select("run_id", F.posexplode(signature_inputs(F.col("signature"))).alias("pos", "c"))
    return cols.select(
        "run_id", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("c.name").alias("column_name"), F.col("c.type").alias("column_type"),
    )


def search_space_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search: how widely the tried parameters spread over the search space.

    Ranges of the round budget and learning rate, the number of distinct tree
    depths, and the spread of log learning rate; a narrow spread means the
    proposals settled early. One partial aggregation per search.
    """
    trials = typed_params(
        read_table(spark, tables_dir, "runs").where(
            F.col("params").isNotNull() & F.col("parent_run_id").isNotNull()
        )
    )
    lr = F.when(F.col("learning_rate") > 0, F.col("learning_rate"))
    return trials.groupBy("parent_run_id").agg(
        F.count(F.lit(1)).alias("trials"),
        F.min("n_estimators").alias("min_n_estimators"),
        F.max("n_estimators").alias("max_n_estimators"),
        F.min("learning_rate").alias("min_learning_rate"),
        F.max("learning_rate").alias("max_learning_rate"),
        F.count_distinct("max_depth").alias("depths"),
        F.stddev_pop(F.log(lr)).alias("log_lr_stddev"),
    )


# --- reference SQL (DuckDB) -----------------------------------------------------

def _int_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"


def _dec_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({c} AS DOUBLE) END"
    )


PARSE_RUN_PARAMS_SQL = (
    "SELECT run_id, experiment_id, parent_run_id, status, "
    f"{_int_sql('params.n_estimators')} AS n_estimators, {_dec_sql('params.learning_rate')} AS learning_rate, "
    f"{_int_sql('params.max_depth')} AS max_depth, mean_squared_error FROM runs WHERE params IS NOT NULL"
)

RUN_SIGNATURE_COLUMNS_SQL = (
    "SELECT run_id, CAST(position AS INTEGER) AS position, c.name AS column_name, c.type AS column_type FROM ("
    "SELECT run_id, unnest(arr) AS c, generate_subscripts(arr, 1) AS position FROM ("
    "SELECT run_id, TRY_CAST(json_extract_string(signature, '$.inputs') AS JSON)::STRUCT(name VARCHAR, type VARCHAR)[] AS arr "
    "FROM runs WHERE signature IS NOT NULL))"
)

SEARCH_SPACE_COVERAGE_SQL = (
    "SELECT parent_run_id, count(*) AS trials, min(n_estimators) AS min_n_estimators, "
    "max(n_estimators) AS max_n_estimators, min(learning_rate) AS min_learning_rate, "
    "max(learning_rate) AS max_learning_rate, count(DISTINCT max_depth) AS depths, "
    "stddev_pop(ln(CASE WHEN learning_rate > 0 THEN learning_rate END)) AS log_lr_stddev FROM ("
    f"SELECT parent_run_id, {_int_sql('params.n_estimators')} AS n_estimators, "
    f"{_dec_sql('params.learning_rate')} AS learning_rate, {_int_sql('params.max_depth')} AS max_depth "
    "FROM runs WHERE params IS NOT NULL AND parent_run_id IS NOT NULL) GROUP BY parent_run_id"
)
