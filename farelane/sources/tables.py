"""Reading the project's tables by name, from a folder of parquet tables or from the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_COLUMNS = [
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "fare_amount",
    "pickup_zip",
    "dropoff_zip",
]

FEED_TEXT_COLUMNS = [
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "fare_amount",
    "pickup_zip",
    "dropoff_zip",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table; Catalyst prunes columns and pushes filters into the scan.

    ``tables_dir`` is a path, which holds a slash, or the name of a catalog database.
    """
    if "/" not in tables_dir:
        return spark.table(f"{tables_dir}.{name}")
    return spark.read.parquet(table_path(tables_dir, name))


def read_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trips").select(*TRIP_COLUMNS)
