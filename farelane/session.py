"""Session helpers: time zone, shared scratch location, run folders."""

from __future__ import annotations

import atexit
import gc
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Calendar parts and timestamp parsing are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs cut lineage and keep their own tables under this folder, so it must
    be visible to every executor (HDFS, S3, a shared mount). When the session
    names none, a folder under the SQL warehouse is used.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get(CHECKPOINT_CONF, None)
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir()
    if not found:
        # Unset: use the warehouse, the storage the cluster already shares for tables.
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if warehouse.startswith(("/", "file:")) and not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        sc.setCheckpointDir(f"{warehouse}/_farelane_checkpoints")
        found = sc.getCheckpointDir()
    return found.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one job's tables."""
    return f"{checkpoint_root(spark)}/farelane/{label}-{uuid.uuid4().hex[:12]}"


# Folders of intermediate copies that this process made and still has to remove.
_copies: list[str] = []


def remove_workspace(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``new_workspace`` named for this run."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of frames that nothing refers to any more.

    It does so when the driver's JVM collects garbage, which a large heap may put off for a whole job.
    """
    gc.collect()
    spark.sparkContext._jvm.java.lang.System.gc()


@atexit.register
def remove_copies() -> None:
    """Delete the intermediate copies of this process; frames that read them end with it."""
    spark = SparkSession.getActiveSession()
    while spark is not None and _copies:
        remove_workspace(spark, _copies.pop())


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as parquet under the checkpoint root and read it back.

    This cuts lineage like ``checkpoint()``, but the copy is columnar and
    compressed, so later readers prune columns and push filters into it. The
    copy is removed when the process ends.
    """
    spark = df.sparkSession
    path = new_workspace(spark, f"materialized-{label}")
    _copies.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


# Target on-disk bytes per partition when a job chooses its own partition count.
PARTITION_BYTES = 256 * 1024 * 1024


# Catalyst's size of a source that it knows nothing about is of this order.
_UNKNOWN_BYTES = 1 << 62


def partitions_for(df: DataFrame, minimum: int | None = None, partition_bytes: int = PARTITION_BYTES) -> int:
    """Partition count for ``df`` by the size of the sources it reads (no job runs).

    Sources of unknown size don't count; the result is at least ``minimum``,
    by default the session's shuffle partitions.
    """
    floor = minimum or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    return max(floor, -(-sum(s for s in sizes if s < _UNKNOWN_BYTES) // partition_bytes))
