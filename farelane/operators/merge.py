"""Key-based upserts into partitioned parquet tables without a transactional format.

Only the partitions that hold touched keys are read and rewritten (dynamic
partition overwrite); every other partition keeps its files. Merged rows are
checkpointed before the overwrite so the job never reads the files it is
replacing. Setting a key to its new absolute value is idempotent, so replaying
the same update changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file, in one step, as a sign that the work before it is complete."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True).close()


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file that must not exist yet; False if another writer made it first.

    Of several writers at once exactly one succeeds where the storage creates files
    exclusively, as HDFS and local disks do.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(p.getParent())
    if fs.getScheme() == "file":
        # Hadoop's local file system looks first and creates then, which lets two writers through.
        return jvm.java.io.File(fs.makeQualified(p).toUri().getPath()).createNewFile()
    try:
        fs.create(p, False).close()
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise
    return True


def append_apart(rows: DataFrame, path: str) -> None:
    """Append a few rows to a parquet folder that other writers may append to at the same time.

    Spark's own appends share a temporary folder, which the first writer to end removes
    under the others. Here the rows are written to a hidden folder of their own, and
    their one file then moves into the table in a single step, so readers see all rows or none.
    """
    spark = rows.sparkSession
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    own = f"{path}/_writing/{uuid.uuid4().hex}"
    rows.coalesce(1).write.parquet(own)
    folder = hadoop.Path(own)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for name in list_names(spark, own):
        if name.startswith("part-") and not fs.rename(hadoop.Path(own, name), hadoop.Path(path, name)):
            raise OSError(f"could not move {name} from {own} into {path}")
    fs.delete(folder, True)


def touched_partitions(rows: DataFrame, partition_col: str) -> list:
    """Distinct partition values of an update (few: one per day an update touches)."""
    return [r[0] for r in rows.select(partition_col).distinct().collect()]


def upsert_by_key(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    keys: Sequence[str],
    partition_col: str,
) -> None:
    """Replace rows with the same key and insert new keys; nothing is deleted."""
    if not path_exists(spark, path):
        rows.write.partitionBy(partition_col).mode("overwrite").parquet(path)
        return
    parts = touched_partitions(rows, partition_col)
    if not parts:
        return
    current = spark.read.parquet(path).where(F.col(partition_col).isin(parts))
    kept = current.join(rows.select(*keys), list(keys), "left_anti")
    merged = kept.unionByName(rows.select(*current.columns)).checkpoint(eager=True)
    (
        merged.write.partitionBy(partition_col)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path)
    )
