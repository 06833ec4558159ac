"""Validation curves logged per boosting round: early stopping and summaries.

Curves are bounded by the round budget (at most a few thousand steps per run),
so per-run windows stay small however many runs there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.sources.tables import read_table
from farelane.tracking.params import parse_run_params

CURVE_KEY = "validation-rmse"
PATIENCE = 50


def counted_curve(metrics: DataFrame, key: str = CURVE_KEY) -> DataFrame:
    """One value per (run_id, step): the latest logged, the lowest if several share it."""
    rows = metrics.where(F.col("key") == key)
    pick = F.min_by(
        F.col("value"),
        F.struct(
            (-F.unix_micros("timestamp")).alias("t"),
            F.col("value").isNull().alias("missing"),
            F.col("value").alias("v"),
        ),
    )
    return rows.groupBy("run_id", "step").agg(pick.alias("value"))


def is_number(c: str = "value") -> Column:
    """Neither NULL nor NaN (Spark's ``isnan`` is false for NULL)."""
    return F.col(c).isNotNull() & ~F.isnan(c)


def _improves(curve: DataFrame) -> DataFrame:
    """Flag steps strictly lower than every earlier value (NULL and NaN never improve)."""
    w = Window.partitionBy("run_id").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.min(F.when(is_number(), F.col("value"))).over(w)
    ok = is_number() & (prior.isNull() | (F.col("value") < prior))
    return curve.withColumn("_improves", ok)


def stopping_points(curve: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Per run: the round a patience rule stops at and the best round it keeps.

    One exchange on run_id: every window below and the final aggregation
    share that partitioning.
    """
    flagged = _improves(curve)
    running = Window.partitionBy("run_id").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("run_id")
    last_imp = F.max(F.when(F.col("_improves"), F.col("step"))).over(running)
    flagged = flagged.withColumn("_gap_hit", (F.col("step") - last_imp) >= patience)
    stop = F.coalesce(F.min(F.when(F.col("_gap_hit"), F.col("step"))).over(whole), F.max("step").over(whole))
    flagged = flagged.withColumn("_stop", stop)
    kept = F.col("_improves") & (F.col("step") <= F.col("_stop"))
    return flagged.groupBy("run_id").agg(
        F.max_by(F.when(kept, F.struct("step", "value")), F.when(kept, F.col("step"))).alias("_b"),
        F.first("_stop").alias("stop_step"),
        F.count(F.lit(1)).alias("logged_steps"),
    ).select(
        "run_id", F.col("_b.step").alias("best_step"), F.col("_b.value").alias("best_value"),
        "stop_step", "logged_steps",
    )


def early_stopping_round(spark: SparkSession, tables_dir: str, patience: int = PATIENCE) -> DataFrame:
    """Where a 50-round patience rule stops each logged curve, and the round it keeps."""
    return stopping_points(counted_curve(read_table(spark, tables_dir, "run_metrics")), patience)


def curve_summary(curve: DataFrame) -> DataFrame:
    not_nan = is_number()
    return curve.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.min_by("value", "step").alias("first_value"),
        F.min(F.when(not_nan, F.col("value"))).alias("min_value"),
        F.min_by(F.when(not_nan, F.col("step")), F.when(not_nan, F.struct("value", "step"))).alias("_ms"),
        F.max("step").alias("last_step"),
        F.max_by("value", "step").alias("last_value"),
        F.count(F.when(F.isnan("value"), 1)).alias("nan_steps"),
    ).select(
        "run_id", "steps", "first_value", "min_value", F.col("_ms").alias("min_step"),
        "last_step", "last_value", "nan_steps",
    )


def trial_curve_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounds logged, first, lowest and last validation values of each trial."""
    return curve_summary(counted_curve(read_table(spark, tables_dir, "run_metrics")))


def search_budget_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trial: the round budget searched against where patience stopped it."""
    params = parse_run_params(spark, tables_dir)
    stops = early_stopping_round(spark, tables_dir)
    j = params.join(stops, "run_id")
    budget = F.when(
        F.col("n_estimators").isNotNull(), (F.col("stop_step") + 1) >= F.col("n_estimators")
    )
    return j.select("run_id", "n_estimators", "best_step", "stop_step", budget.alias("budget_reached"))


# --- reference SQL (DuckDB) -----------------------------------------------------

_CURVE_SQL = (
    "SELECT run_id, step, arg_min({'v': value}, (-epoch_us(timestamp), value IS NULL, value)).v AS value "
    f"FROM run_metrics WHERE key = '{CURVE_KEY}' GROUP BY run_id, step"
)

EARLY_STOPPING_ROUND_SQL = (
    f"WITH c AS ({_CURVE_SQL}), f AS (SELECT *, NOT isnan(value) AND (prior IS NULL OR value < prior) AS imp FROM ("
    "SELECT *, min(CASE WHEN NOT isnan(value) THEN value END) OVER (PARTITION BY run_id ORDER BY step "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM c)), "
    "g AS (SELECT *, step - max(CASE WHEN imp THEN step END) OVER (PARTITION BY run_id ORDER BY step "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) >= 50 AS hit FROM f), "
    "s AS (SELECT run_id, coalesce(min(step) FILTER (WHERE hit), max(step)) AS stop_step, count(*) AS logged_steps "
    "FROM g GROUP BY run_id), "
    "b AS (SELECT g.run_id, max(step) AS best_step FROM g JOIN s USING (run_id) WHERE imp AND step <= stop_step "
    "GROUP BY g.run_id) "
    "SELECT s.run_id, b.best_step, c.value AS best_value, s.stop_step, s.logged_steps FROM s "
    "LEFT JOIN b USING (run_id) LEFT JOIN c ON c.run_id = s.run_id AND c.step = b.best_step"
)

TRIAL_CURVE_SUMMARY_SQL = (
    f"WITH c AS ({_CURVE_SQL}) SELECT run_id, count(*) AS steps, arg_min({{'v': value}}, step).v AS first_value, "
    "min(value) FILTER (WHERE NOT isnan(value)) AS min_value, "
    "arg_min(step, (value, step)) FILTER (WHERE NOT isnan(value)) AS min_step, "
    "max(step) AS last_step, arg_max({'v': value}, step).v AS last_value, "
    "count(*) FILTER (WHERE isnan(value)) AS nan_steps FROM c GROUP BY run_id"
)

SEARCH_BUDGET_USAGE_SQL = (
    "WITH p AS (SELECT run_id, CASE WHEN regexp_full_match(params.n_estimators, '[+-]?[0-9]+') "
    "THEN TRY_CAST(params.n_estimators AS INTEGER) END AS n_estimators FROM runs WHERE params IS NOT NULL), "
    f"e AS ({EARLY_STOPPING_ROUND_SQL}) "
    "SELECT p.run_id, p.n_estimators, e.best_step, e.stop_step, e.stop_step + 1 >= p.n_estimators AS budget_reached "
    "FROM p JOIN e USING (run_id)"
)
