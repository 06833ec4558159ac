"""Data-quality gates on column minimums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class QualityCheckFailed(AssertionError):
    """Raised when a gate does not pass."""


def check_min(df: DataFrame, columns: Sequence[str | tuple[str, Column]], bound: float = 0.0) -> DataFrame:
    """One row per column: smallest value (NULL and NaN ignored) and whether it is >= bound.

    All columns are checked in a single global aggregation. ``NaN >= 0`` is true
    in Spark, so NaN is turned into NULL before taking the minimum; an empty
    or all-NULL column fails.
    """
    named = [(c, F.col(c)) if isinstance(c, str) else c for c in columns]
    aggs = [
        F.min(F.nanvl(expr.cast("double"), F.lit(None).cast("double"))).alias(f"_m{i}")
        for i, (_, expr) in enumerate(named)
    ]
    mins = df.agg(*aggs)
    stacked = mins.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("column_name"), F.col(f"_m{i}").alias("min_value"))
                    for i, (name, _) in enumerate(named)
                ]
            )
        ).alias("c")
    ).select("c.*")
    return stacked.withColumn(
        "passed", F.coalesce(F.col("min_value") >= F.lit(float(bound)), F.lit(False))
    )


def assert_passed(checks: DataFrame) -> DataFrame:
    """Fail loudly when any check row did not pass; return the checks otherwise."""
    failed = checks.where(~F.col("passed")).collect()
    if failed:
        raise QualityCheckFailed(f"quality gate failed: {[r.asDict() for r in failed]}")
    return checks
