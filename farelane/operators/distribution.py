"""Exact comparison of two distributions, column by column, without sorting a column in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.session import materialize, partitions_for


def distribution_gaps(first: DataFrame, second: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, the largest difference between the two shares of values at or below any number.

    Returns column_name, first_values and second_values (how many are neither
    NULL nor NaN) and max_gap, NULL if a side has no values. Equal values are
    counted together first. The distinct ones are range-partitioned by column
    and value; each partition adds up its own counts, starting from the totals
    of the partitions before it.
    """
    spark = first.sparkSession

    def counted(df: DataFrame, side: str, other: str) -> DataFrame:
        values = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
        ])).alias("v")).select("v.*")
        values = values.where(F.col("value").isNotNull() & ~F.isnan("value"))
        return values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias(side), F.lit(0).cast("long").alias(other))

    both = counted(first, "a", "b").unionByName(counted(second, "b", "a"))
    distinct = both.groupBy("column_name", "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    parts = distinct.repartitionByRange(partitions_for(both), "column_name", "value").withColumn("part", F.spark_partition_id())
    parts = materialize(parts, "distribution")  # fixes which partition a value is in

    # One small row per column and partition.
    by_part = Window.partitionBy("column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("column_name")
    totals = parts.groupBy("column_name", "part").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).select(
        "column_name", "part",
        *[F.coalesce(F.sum(s).over(by_part), F.lit(0)).alias(f"{s}_before") for s in "ab"],
        *[F.sum(s).over(whole).alias(f"{s}_all") for s in "ab"],
    )
    running = Window.partitionBy("column_name", "part").orderBy("value")
    shares = parts.select("*", F.sum("a").over(running).alias("a_here"), F.sum("b").over(running).alias("b_here"))
    shares = shares.join(totals, ["column_name", "part"])
    share = lambda s: (F.col(f"{s}_before") + F.col(f"{s}_here")) / F.nullif(F.col(f"{s}_all"), F.lit(0))
    gaps = shares.groupBy("column_name").agg(
        F.first("a_all").alias("first_values"), F.first("b_all").alias("second_values"), F.max(F.abs(share("a") - share("b"))).alias("max_gap")
    )
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    zero = F.lit(0).cast("long")
    return names.join(gaps, "column_name", "left").select(
        "column_name", F.coalesce("first_values", zero).alias("first_values"), F.coalesce("second_values", zero).alias("second_values"), "max_gap"
    )
