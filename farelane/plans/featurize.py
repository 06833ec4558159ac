"""Featurization: raw trips to keyed core, pickup, dropoff and train tables.

The job gives every trip an id once, derives calendar parts and trip minutes
in one projection, writes three feature tables keyed by ``trip_id`` and the
event time ``datetime`` (the dropoff time), then assembles the training table
by point-in-time lookups of the pickup and dropoff features onto core rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.sqltext import utc_timestamps
from farelane.functions.time import add_calendar_parts, calendar_part_columns, minutes_between
from farelane.operators.asof import FeatureLookup, point_in_time_lookup
from farelane.operators.ids import assign_ordered_ids
from farelane.session import new_workspace, use_utc
from farelane.sources.feature_store import create_feature_table, describe_feature_tables, table_location
from farelane.sources.tables import TRIP_COLUMNS, read_trips

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
LABEL = "fare_amount"
ID = "trip_id"
EVENT_TIME = "datetime"
NAMESPACE = "fareprediction"

CORE_FEATURES = ["fare_amount", "trip_distance", "trip_time"]
DROPOFF_FEATURES = ["dropoff_zip", *calendar_part_columns(DROPOFF)]
PICKUP_FEATURES = ["pickup_zip", *calendar_part_columns(PICKUP)]
MODEL_FEATURES = ["trip_distance", "trip_time", *DROPOFF_FEATURES, *PICKUP_FEATURES]
MODEL_INPUT = [LABEL, *MODEL_FEATURES]

# Table descriptions stored with each feature table.
DESCRIPTIONS = {
    "core": "Variables unrelated to dates",
    "dropoff": "Variables related to dropoff",
    "pickup": "Variables related to pickup",
    "train": "Training dataset",
}


def with_trip_ids(trips: DataFrame) -> DataFrame:
    """Dense ids in order of all six trip columns (NULLs first), fixed once."""
    return assign_ordered_ids(trips.select(*TRIP_COLUMNS), TRIP_COLUMNS, ID)


def with_trip_minutes(df: DataFrame) -> DataFrame:
    return df.withColumn("trip_time", minutes_between(PICKUP, DROPOFF))


def derive_features(trips_with_ids: DataFrame) -> DataFrame:
    """Event time, calendar parts of both times and trip minutes, in one projection."""
    df = add_calendar_parts(trips_with_ids, [PICKUP, DROPOFF])
    return df.withColumns(
        {EVENT_TIME: F.col(DROPOFF), "trip_time": minutes_between(PICKUP, DROPOFF)}
    )


def keyed_rows(derived: DataFrame) -> DataFrame:
    """Rows that can be keyed: a NULL dropoff time leaves no event time."""
    return derived.where(F.col(EVENT_TIME).isNotNull())


def rejected_rows(derived: DataFrame) -> DataFrame:
    return derived.where(F.col(EVENT_TIME).isNull()).select(ID, *TRIP_COLUMNS)


def core_frame(derived: DataFrame) -> DataFrame:
    return keyed_rows(derived).select(EVENT_TIME, ID, "fare_amount", "trip_distance", "trip_time")


def dropoff_frame(derived: DataFrame) -> DataFrame:
    return keyed_rows(derived).select(EVENT_TIME, ID, *DROPOFF_FEATURES)


def pickup_frame(derived: DataFrame) -> DataFrame:
    return keyed_rows(derived).select(EVENT_TIME, ID, *PICKUP_FEATURES)


def feature_lookups(dropoff: DataFrame, pickup: DataFrame) -> list[FeatureLookup]:
    return [
        FeatureLookup(dropoff, DROPOFF_FEATURES, [ID], EVENT_TIME),
        FeatureLookup(pickup, PICKUP_FEATURES, [ID], EVENT_TIME),
    ]


def build_training_set(
    core: DataFrame, dropoff: DataFrame, pickup: DataFrame, exclude_keys: bool = False
) -> DataFrame:
    """Point-in-time lookups of dropoff then pickup features onto core rows.

    With ``exclude_keys`` the id and event time are dropped, leaving the
    13-column model input (label first).
    """
    out = point_in_time_lookup(core, feature_lookups(dropoff, pickup), unique_keys=True)
    if exclude_keys:
        out = out.drop(ID, EVENT_TIME)
    return out


@dataclass(frozen=True)
class FeaturizedTables:
    workspace: str
    namespace: str
    core: str
    dropoff: str
    pickup: str
    train: str
    rejected: str


def featurize(
    spark: SparkSession, trips: DataFrame, workspace: str, namespace: str = NAMESPACE, register: bool = True
) -> FeaturizedTables:
    """Write core, dropoff, pickup and train tables (replacing them whole) and the rejects."""
    use_utc(spark)
    derived = derive_features(with_trip_ids(trips))
    tables = {}
    # Core, dropoff and pickup are projections of the same keyed rows: the
    # keys are checked once, on core, and the other two reuse that check.
    for name, frame in (
        ("core", core_frame(derived)),
        ("dropoff", dropoff_frame(derived)),
        ("pickup", pickup_frame(derived)),
    ):
        tables[name] = create_feature_table(
            spark, workspace, namespace, name, frame, [ID], [EVENT_TIME], DESCRIPTIONS[name],
            keys_checked=name != "core", register=register,
        )
    core = spark.read.parquet(tables["core"].path)
    dropoff = spark.read.parquet(tables["dropoff"].path)
    pickup = spark.read.parquet(tables["pickup"].path)
    train = build_training_set(core, dropoff, pickup)
    tables["train"] = create_feature_table(
        spark, workspace, namespace, "train", train, [ID], [EVENT_TIME], DESCRIPTIONS["train"], register=register
    )
    found = tables_saved_in(workspace, namespace)
    rejected_rows(derived).write.mode("overwrite").parquet(found.rejected)
    return found


def tables_saved_in(workspace: str, namespace: str = NAMESPACE) -> FeaturizedTables:
    """Where an earlier featurization with this workspace left its tables."""
    names = ("core", "dropoff", "pickup", "train", "rejected")
    return FeaturizedTables(workspace, namespace, *(table_location(workspace, namespace, name) for name in names))


def featurize_tables(
    spark: SparkSession, tables_dir: str, workspace: str | None = None, namespace: str = NAMESPACE
) -> FeaturizedTables:
    ws = workspace or new_workspace(spark, "featurize")
    return featurize(spark, read_trips(spark, tables_dir), ws, namespace)


def tables_to_check(spark: SparkSession, tables_dir: str, saved: str | None) -> FeaturizedTables:
    """The feature tables saved in workspace ``saved``, or new ones that the catalog doesn't list."""
    use_utc(spark)
    if saved:
        return tables_saved_in(saved)
    return featurize(spark, read_trips(spark, tables_dir), new_workspace(spark, "featurize"), register=False)


# --- jobs -------------------------------------------------------------------


def featurize_trips(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Run featurization and return the saved training table."""
    t = featurize_tables(spark, tables_dir, workspace)
    return spark.read.parquet(t.train)


def assign_trip_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip (repeats included) with a dense id in the order of its six columns."""
    use_utc(spark)
    return with_trip_ids(read_trips(spark, tables_dir)).select(ID, *TRIP_COLUMNS)


def trip_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clock-minute duration of every trip."""
    use_utc(spark)
    return with_trip_minutes(read_trips(spark, tables_dir)).select(PICKUP, DROPOFF, "trip_time")


def calendar_parts_of_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with year, month, day and hour of both of its times (UTC)."""
    use_utc(spark)
    return add_calendar_parts(read_trips(spark, tables_dir), [PICKUP, DROPOFF])


def _write_one(spark: SparkSession, tables_dir: str, name: str, frame_of, workspace: str | None):
    use_utc(spark)
    ws = workspace or new_workspace(spark, name)
    derived = derive_features(with_trip_ids(read_trips(spark, tables_dir)))
    table = create_feature_table(
        spark, ws, NAMESPACE, name, frame_of(derived), [ID], [EVENT_TIME], DESCRIPTIONS[name]
    )
    return spark.read.parquet(table.path)


def core_feature_table(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Write the core table (label, distance, trip minutes) and return it."""
    return _write_one(spark, tables_dir, "core", core_frame, workspace)


def dropoff_feature_table(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Write the dropoff table (zip and calendar parts) and return it."""
    return _write_one(spark, tables_dir, "dropoff", dropoff_frame, workspace)


def pickup_feature_table(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Write the pickup table (zip and calendar parts, keyed on dropoff time) and return it."""
    return _write_one(spark, tables_dir, "pickup", pickup_frame, workspace)


def describe_feature_tables_job(spark: SparkSession, tables_dir: str, saved: str | None = None) -> DataFrame:
    """List the four tables of workspace ``saved``, or of a new featurization, as a new session reopens them."""
    t = tables_to_check(spark, tables_dir, saved)
    return describe_feature_tables(spark, [t.core, t.dropoff, t.pickup, t.train])


def ids_agree(core: DataFrame, pickup: DataFrame, dropoff: DataFrame) -> DataFrame:
    """Row counts of three keyed tables and the number of keys missing from any of them.

    The key columns of all three are unioned and grouped once, so the check
    costs a single exchange of (trip_id, datetime, table) rows.
    """
    keys = [ID, EVENT_TIME]
    marked = core.select(*keys, F.lit(1).alias("_t")).unionByName(
        pickup.select(*keys, F.lit(2).alias("_t"))
    ).unionByName(dropoff.select(*keys, F.lit(4).alias("_t")))
    per_key = marked.groupBy(*keys).agg(
        *[F.count(F.when(F.col("_t") == b, 1)).alias(f"_n{b}") for b in (1, 2, 4)]
    )
    stats = per_key.agg(
        F.sum("_n1").alias("core_rows"),
        F.sum("_n2").alias("pickup_rows"),
        F.sum("_n4").alias("dropoff_rows"),
        F.count(F.when((F.col("_n1") == 0) | (F.col("_n2") == 0) | (F.col("_n4") == 0), 1)).alias("mismatched"),
    )
    zero = F.lit(0).cast("bigint")
    stats = stats.select(*[F.coalesce(c, zero).alias(c) for c in ("core_rows", "pickup_rows", "dropoff_rows", "mismatched")])
    return stats.withColumn(
        "passed",
        (F.col("mismatched") == 0)
        & (F.col("core_rows") == F.col("pickup_rows"))
        & (F.col("pickup_rows") == F.col("dropoff_rows")),
    )


def feature_ids_agree(spark: SparkSession, tables_dir: str, saved: str | None = None) -> DataFrame:
    """Check that core, pickup and dropoff, saved earlier or made now, hold exactly the same trip keys."""
    t = tables_to_check(spark, tables_dir, saved)
    return ids_agree(spark.read.parquet(t.core), spark.read.parquet(t.pickup), spark.read.parquet(t.dropoff))


def feature_freshness(spark: SparkSession, tables_dir: str, saved: str | None = None) -> DataFrame:
    """Newest event time of each featurization table and its lag behind the newest trip.

    For tables saved earlier, in workspace ``saved``, it tells whether training
    would see current data; without them, whether featurization loses the end of
    the trips. Each table contributes one aggregate over its event-time column.
    """
    t = tables_to_check(spark, tables_dir, saved)
    newest_trip = read_trips(spark, tables_dir).agg(F.max(DROPOFF)).first()[0]
    parts = [
        spark.read.parquet(path).agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.max(EVENT_TIME).alias("newest_event_time"),
        )
        for name, path in (("core", t.core), ("dropoff", t.dropoff), ("pickup", t.pickup), ("train", t.train))
    ]
    tables = parts[0]
    for p in parts[1:]:
        tables = tables.unionByName(p)
    newest = F.lit(newest_trip).cast("timestamp")
    lag = (F.unix_micros(newest) - F.unix_micros("newest_event_time")) / F.lit(3_600_000_000.0)
    return tables.select(
        "table_name", "rows", "newest_event_time", newest.alias("newest_trip_time"), lag.alias("lag_hours")
    )


def model_input_frame(
    spark: SparkSession, tables_dir: str, keep_id: bool = False, saved: str | None = None
) -> DataFrame:
    """Label and features of every trip, from the train table of workspace ``saved`` or from raw trips."""
    use_utc(spark)
    if saved:
        return spark.read.parquet(tables_saved_in(saved).train).select(*([ID] if keep_id else []), *MODEL_INPUT)
    derived = derive_features(with_trip_ids(read_trips(spark, tables_dir)))
    train = build_training_set(core_frame(derived), dropoff_frame(derived), pickup_frame(derived))
    cols = ([ID] if keep_id else []) + MODEL_INPUT
    return train.select(*cols)


def build_model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13-column model input: label first, keys excluded."""
    return model_input_frame(spark, tables_dir)


# --- reference SQL (DuckDB, over the raw tables as views) ---------------------
# Each constant states independently what the job above returns.

def _utc(c: str) -> str:
    return f"timezone('UTC', {c})"


def _parts_sql(c: str) -> str:
    u = _utc(c)
    return (
        f"CAST(year({u}) AS INTEGER) AS {c}_year, CAST(month({u}) AS INTEGER) AS {c}_month, "
        f"CAST(day({u}) AS INTEGER) AS {c}_day, CAST(hour({u}) AS INTEGER) AS {c}_hour"
    )


_TRIP_TIME_SQL = (
    "CAST(1440 * date_diff('day', CAST(" + _utc(PICKUP) + " AS DATE), CAST(" + _utc(DROPOFF) + " AS DATE))"
    " + (60 * hour(" + _utc(DROPOFF) + ") + minute(" + _utc(DROPOFF) + "))"
    " - (60 * hour(" + _utc(PICKUP) + ") + minute(" + _utc(PICKUP) + ")) AS INTEGER)"
)

ORDERED_IDS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in TRIP_COLUMNS)
    + ") - 1 AS BIGINT) AS trip_id, * FROM trips"
)

ASSIGN_TRIP_IDS_SQL = (
    f"SELECT trip_id, {', '.join(TRIP_COLUMNS)} FROM ({ORDERED_IDS_SQL})"
)

TRIP_MINUTES_SQL = f"SELECT {PICKUP}, {DROPOFF}, {_TRIP_TIME_SQL} AS trip_time FROM trips"

CALENDAR_PARTS_SQL = (
    f"SELECT {', '.join(TRIP_COLUMNS)}, {_parts_sql(PICKUP)}, {_parts_sql(DROPOFF)} FROM trips"
)


def feature_rows_sql(trips_with_ids: str) -> str:
    """All keyed rows of a query over trips with ids, with their derived columns."""
    return (
        f"SELECT {DROPOFF} AS datetime, trip_id, fare_amount, trip_distance, {_TRIP_TIME_SQL} AS trip_time, "
        f"dropoff_zip, {_parts_sql(DROPOFF)}, pickup_zip, {_parts_sql(PICKUP)} "
        f"FROM ({trips_with_ids}) WHERE {DROPOFF} IS NOT NULL"
    )


_FEATURE_ROWS_SQL = feature_rows_sql(ORDERED_IDS_SQL)

CORE_FEATURE_TABLE_SQL = (
    f"SELECT datetime, trip_id, fare_amount, trip_distance, trip_time FROM ({_FEATURE_ROWS_SQL})"
)
DROPOFF_FEATURE_TABLE_SQL = (
    f"SELECT datetime, trip_id, {', '.join(DROPOFF_FEATURES)} FROM ({_FEATURE_ROWS_SQL})"
)
PICKUP_FEATURE_TABLE_SQL = (
    f"SELECT datetime, trip_id, {', '.join(PICKUP_FEATURES)} FROM ({_FEATURE_ROWS_SQL})"
)
FEATURIZE_TRIPS_SQL = (
    f"SELECT datetime, trip_id, {', '.join(CORE_FEATURES)}, {', '.join(DROPOFF_FEATURES)}, "
    f"{', '.join(PICKUP_FEATURES)} FROM ({_FEATURE_ROWS_SQL})"
)
BUILD_MODEL_INPUT_SQL = f"SELECT {', '.join(MODEL_INPUT)} FROM ({_FEATURE_ROWS_SQL})"

_KEYED_ROWS_SQL = "(SELECT count(*) FROM trips WHERE tpep_dropoff_datetime IS NOT NULL)"

DESCRIBE_FEATURE_TABLES_SQL = (
    "SELECT * FROM (VALUES "
    "('core', ['trip_id'], 'datetime', 'Variables unrelated to dates', 5), "
    "('dropoff', ['trip_id'], 'datetime', 'Variables related to dropoff', 7), "
    "('pickup', ['trip_id'], 'datetime', 'Variables related to pickup', 7), "
    "('train', ['trip_id'], 'datetime', 'Training dataset', 15)) "
    "AS t(table_name, primary_keys, timestamp_key, description, columns)"
)
DESCRIBE_FEATURE_TABLES_SQL = (
    f"SELECT table_name, primary_keys, timestamp_key, description, {_KEYED_ROWS_SQL} AS rows, "
    f"CAST(columns AS INTEGER) AS columns FROM ({DESCRIBE_FEATURE_TABLES_SQL})"
)

FEATURE_IDS_AGREE_SQL = (
    f"SELECT {_KEYED_ROWS_SQL} AS core_rows, {_KEYED_ROWS_SQL} AS pickup_rows, "
    f"{_KEYED_ROWS_SQL} AS dropoff_rows, CAST(0 AS BIGINT) AS mismatched, true AS passed"
)

FEATURE_FRESHNESS_SQL = (
    "WITH k AS (SELECT count(*) AS rows, max(tpep_dropoff_datetime) AS newest FROM trips "
    "WHERE tpep_dropoff_datetime IS NOT NULL) "
    "SELECT t.table_name, k.rows, k.newest AS newest_event_time, "
    "(SELECT max(tpep_dropoff_datetime) FROM trips) AS newest_trip_time, "
    "(epoch_us((SELECT max(tpep_dropoff_datetime) FROM trips)) - epoch_us(k.newest)) / 3600000000.0 AS lag_hours "
    "FROM (VALUES ('core'), ('dropoff'), ('pickup'), ('train')) AS t(table_name), k"
)

# Zoned timestamps as naive UTC values, the way Spark returns them.
ASSIGN_TRIP_IDS_SQL = utc_timestamps(ASSIGN_TRIP_IDS_SQL, ["tpep_pickup_datetime", "tpep_dropoff_datetime"])
CALENDAR_PARTS_SQL = utc_timestamps(CALENDAR_PARTS_SQL, ["tpep_pickup_datetime", "tpep_dropoff_datetime"])
TRIP_MINUTES_SQL = utc_timestamps(TRIP_MINUTES_SQL, ["tpep_pickup_datetime", "tpep_dropoff_datetime"])
CORE_FEATURE_TABLE_SQL = utc_timestamps(CORE_FEATURE_TABLE_SQL, ["datetime"])
PICKUP_FEATURE_TABLE_SQL = utc_timestamps(PICKUP_FEATURE_TABLE_SQL, ["datetime"])
DROPOFF_FEATURE_TABLE_SQL = utc_timestamps(DROPOFF_FEATURE_TABLE_SQL, ["datetime"])
FEATURIZE_TRIPS_SQL = utc_timestamps(FEATURIZE_TRIPS_SQL, ["datetime"])
FEATURE_FRESHNESS_SQL = utc_timestamps(FEATURE_FRESHNESS_SQL, ["newest_event_time", "newest_trip_time"])
