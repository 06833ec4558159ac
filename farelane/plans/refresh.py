"""Adding newly landed trips to the saved feature tables, all four at once and each trip once.

A refresh first writes everything it is going to add, the new rows of every
table and the feed lines they come from, into a folder of its own. A mark in
that folder says that all of it is there. Only then are the files moved into
the tables, and a second mark says that every file has arrived. A refresh that
stops before the first mark has changed nothing; one that stops after it is
finished by the next refresh, which moves the files that are left. Files that
the tables already have are never read, rewritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.sqltext import utc_timestamps
from farelane.operators.ids import assign_ordered_ids
from farelane.operators.merge import mark, path_exists
from farelane.plans import featurize
from farelane.plans.featurize import CORE_FEATURES, DROPOFF_FEATURES, EVENT_TIME, ID, NAMESPACE, PICKUP_FEATURES
from farelane.plans.feed import INGEST_TRIP_FEED_SQL, classify_lines, read_landed_feed, valid_trips
from farelane.session import new_workspace, use_utc
from farelane.sources.feed import LINE_KEY, distinct_lines
from farelane.sources.tables import TRIP_COLUMNS, read_trips

# Columns of each table that a refresh adds to; "added_lines" records which feed lines became which trips.
COLUMNS = {
    "added_lines": [*LINE_KEY, ID],
    "core": [EVENT_TIME, ID, *CORE_FEATURES],
    "dropoff": [EVENT_TIME, ID, *DROPOFF_FEATURES],
    "pickup": [EVENT_TIME, ID, *PICKUP_FEATURES],
    "train": [EVENT_TIME, ID, *CORE_FEATURES, *DROPOFF_FEATURES, *PICKUP_FEATURES],
}
STAGED, ADDED = "_staged", "_added"


def saved_tables(spark: SparkSession, namespace: str = NAMESPACE) -> dict[str, str]:
    """Folders of the four feature tables, as the catalog names them, and of the record of added lines."""
    found = {}
    for name in ("core", "dropoff", "pickup", "train"):
        found[name] = spark.sql(f"DESCRIBE EXTENDED `{namespace}`.`{name}`").where("col_name = 'Location'").first()[1]
    return found | {"added_lines": f"{found['core'].rsplit('/', 1)[0]}/added_lines"}


def _files(spark: SparkSession, folder: str) -> tuple[object, list]:
    """A folder's file system and the paths in it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system, [status.getPath() for status in system.listStatus(path)] if system.exists(path) else []


def _move(spark: SparkSession, source: str, table: str) -> None:
    """Move data files into a table's folder one by one; each is there whole or not at all."""
    system, files = _files(spark, source)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    system.mkdirs(target)
    for file in files:
        if file.getName().endswith(".parquet"):
            moved = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target, file.getName())
            if not system.rename(file, moved):
                raise OSError(f"can't move {file} to {table}")


def finish_refreshes(spark: SparkSession, tables: dict[str, str]) -> None:
    """Move what complete but unfinished refreshes still have to add."""
    _, refreshes = _files(spark, f"{tables['core'].rsplit('/', 1)[0]}/_refreshes")
    for folder in sorted(str(path) for path in refreshes):
        if path_exists(spark, f"{folder}/{STAGED}") and not path_exists(spark, f"{folder}/{ADDED}"):
            for name in COLUMNS:
                _move(spark, f"{folder}/{name}", tables[name])
            mark(spark, f"{folder}/{ADDED}")


def _highest_id(spark: SparkSession, tables: dict[str, str]) -> int:
    """The highest trip id in use, by kept and by rejected trips."""
    rejected = f"{tables['core'].rsplit('/', 1)[0]}/rejected"
    ids = [spark.read.parquet(path).agg(F.max(ID)).first()[0] for path in (tables["core"], rejected) if path_exists(spark, path)]
    return max((i for i in ids if i is not None), default=-1)


def add_landed_trips(spark: SparkSession, feed: DataFrame, namespace: str = NAMESPACE) -> DataFrame:
    """Add the feed's valid lines to the saved feature tables; returns the train table.

    A line is added once, however often it is delivered. New trips get ids above
    all others; trips saved before keep theirs. One refresh may run at a time.
    Readers see old rows throughout and new ones as their files arrive.
    """
    use_utc(spark)
    tables = saved_tables(spark, namespace)
    finish_refreshes(spark, tables)
    lines = valid_trips(classify_lines(distinct_lines(feed)))
    if path_exists(spark, tables["added_lines"]):
        lines = lines.join(spark.read.parquet(tables["added_lines"]), LINE_KEY, "left_anti")
    above = _highest_id(spark, tables) + 1
    trips = assign_ordered_ids(lines.select(*LINE_KEY, *TRIP_COLUMNS), LINE_KEY, ID)
    if not trips.isEmpty():
        rows = featurize.derive_features(trips.withColumn(ID, F.col(ID) + above))
        folder = f"{tables['core'].rsplit('/', 1)[0]}/_refreshes/{uuid.uuid4().hex}"
        for name, columns in COLUMNS.items():
            rows.select(*columns).write.parquet(f"{folder}/{name}")
        mark(spark, f"{folder}/{STAGED}")
        finish_refreshes(spark, tables)
    for name in ("core", "dropoff", "pickup", "train"):
        spark.catalog.refreshTable(f"{namespace}.{name}")
    return spark.table(f"{namespace}.train")


def refresh_feature_tables(spark: SparkSession, tables_dir: str, namespace: str = NAMESPACE, saved: bool = False) -> DataFrame:
    """Add the landed trips to the feature tables that the catalog has, or to new ones made from the raw trips."""
    if not saved:
        featurize.featurize(spark, read_trips(spark, tables_dir), new_workspace(spark, "featurize"), namespace)
    return add_landed_trips(spark, read_landed_feed(spark, tables_dir), namespace)


# --- reference SQL (DuckDB) -----------------------------------------------------

_NEW_TRIPS_SQL = (
    "SELECT (SELECT count(*) FROM trips) - 1 + row_number() OVER (ORDER BY source_file, line_number) AS trip_id, "
    f"{', '.join(f'timezone($$UTC$$, {c}) AS {c}' if c.startswith('tpep') else c for c in TRIP_COLUMNS)} FROM ({INGEST_TRIP_FEED_SQL})"
)
REFRESH_FEATURE_TABLES_SQL = utc_timestamps(
    f"{featurize.feature_rows_sql(featurize.ORDERED_IDS_SQL)} UNION ALL {featurize.feature_rows_sql(_NEW_TRIPS_SQL)}", ["datetime"]
)
