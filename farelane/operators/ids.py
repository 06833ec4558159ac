"""Row ids: dense ids in a stated order, or cheap unique ids.

Dense ordered ids are computed the way ``zipWithIndex`` works, but with
DataFrames: range-partition on the order, number rows inside each partition,
then add the row count of all earlier partitions. Only the per-partition row
counts (one row per partition) pass through the driver and are broadcast, so
nothing there grows with the data. The numbered rows are written once (parquet under the checkpoint root)
before the offsets are computed, so the ids are fixed and every table derived
from them agrees. The range partition count follows the input's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.session import materialize, partitions_for

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def add_unique_id(df: DataFrame, id_col: str) -> DataFrame:
    """Unique, non-consecutive 64-bit ids; materialized so they never change."""
    return df.withColumn(id_col, F.monotonically_increasing_id()).checkpoint(eager=True)


def assign_ordered_ids(
    df: DataFrame,
    order_by: Sequence[str],
    id_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Dense ids 0..n-1 in ascending order of ``order_by``, NULLs first.

    Rows equal in every order column are interchangeable; they are split by
    their input position so that a hot value (even a third of the table) is
    spread over many range partitions instead of landing in one task.
    """
    spark = df.sparkSession
    n = partitions or partitions_for(df)
    order = [F.col(c).asc_nulls_first() for c in order_by] + [F.col("_input_pos").asc()]
    numbered = (
        df.withColumn("_input_pos", F.monotonically_increasing_id())
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pos", F.monotonically_increasing_id())
        .drop("_input_pos")
    )
    numbered = materialize(numbered, "ordered-ids")
    part = F.shiftright(F.col("_pos"), _LOCAL_BITS)
    local = F.col("_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    # One row per partition: this small table is the only thing that reaches
    # the driver, and it goes back out as a broadcast of local data, so every
    # consumer of the ids is a plain projection of the checkpointed rows.
    counts = sorted(
        numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).collect()
    )
    offsets, running = [], 0
    for p, cnt in counts:
        offsets.append((p, running))
        running += cnt
    offset_df = spark.createDataFrame(offsets, "_part long, _offset long")
    out = numbered.join(F.broadcast(offset_df), part == F.col("_part"))
    return out.select((F.col("_offset") + local).alias(id_col), *df.columns)
