"""Trip-table reports and quality jobs: repeats, rejects, gates, label and demand profiles.

All of them are single scans with map-side partial aggregation, so a hot zip
or a heavily repeated row is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.functions.sqltext import utc_timestamps
from farelane.functions.time import minutes_between
from farelane.operators.quality import check_min
from farelane.operators.split import split_label
from farelane.plans.featurize import DROPOFF, ID, PICKUP, tables_to_check, with_trip_ids
from farelane.session import new_workspace, use_utc
from farelane.sources.tables import TRIP_COLUMNS, read_trips


def _labeled(c: str = "fare_amount"):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def dedupe_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct trip (NULLs equal NULLs) with how many copies it had."""
    return read_trips(spark, tables_dir).groupBy(*TRIP_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies")
    )


# Rejection rules in the order they are checked, with the reason each gives.
INVALID_TRIP_RULES = [
    ("null_field", " OR ".join(f"{c} IS NULL" for c in TRIP_COLUMNS)),
    ("negative_distance", "trip_distance < 0"),
    ("negative_fare", "fare_amount < 0"),
    ("dropoff_before_pickup", f"{DROPOFF} < {PICKUP}"),
]


def invalid_trip_reason():
    expr = None
    for reason, cond in INVALID_TRIP_RULES:
        expr = (F.when(F.expr(cond), F.lit(reason)) if expr is None
                else expr.when(F.expr(cond), F.lit(reason)))
    return expr


def invalid_trips(trips: DataFrame) -> DataFrame:
    return trips.withColumn("reason", invalid_trip_reason()).where(F.col("reason").isNotNull())


def quarantine_invalid_trips(
    spark: SparkSession, tables_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write trips that cannot be training rows, with the first rule they break."""
    ws = workspace or new_workspace(spark, "quarantine")
    path = f"{ws}/quarantine_trips"
    invalid_trips(read_trips(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def check_min_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate: smallest distance, fare and trip minutes are each at least zero."""
    trips = read_trips(spark, tables_dir)
    return check_min(
        trips,
        ["trip_distance", "fare_amount", ("trip_time", minutes_between(PICKUP, DROPOFF))],
    )


def check_train_distance_nonnegative(
    spark: SparkSession, tables_dir: str, saved: str | None = None
) -> DataFrame:
    """Gate on the training table of workspace ``saved``, or a new one: no trip distance is below zero.

    Returns the check row; ``farelane.operators.quality.assert_passed`` turns a
    failed row into a failing test run.
    """
    t = tables_to_check(spark, tables_dir, saved)
    train = spark.read.parquet(t.train)
    return check_min(train, ["trip_distance"]).select("min_value", "passed")


def label_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, mean, population variance and range of the fare label."""
    trips = read_trips(spark, tables_dir)
    fare = F.when(_labeled(), F.col("fare_amount"))
    return trips.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(fare).alias("labeled"),
        F.avg(fare).alias("mean_fare"),
        F.var_pop(fare).alias("var_fare"),
        F.min(fare).alias("min_fare"),
        F.max(fare).alias("max_fare"),
    )


def zip_pair_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean fare and mean distance per (pickup zip, dropoff zip)."""
    return read_trips(spark, tables_dir).groupBy("pickup_zip", "dropoff_zip").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("mean_fare"),
        F.avg("trip_distance").alias("mean_distance"),
    )


def trip_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean fare and mean minutes by ISO weekday (1 = Monday) and hour of pickup."""
    use_utc(spark)
    trips = read_trips(spark, tables_dir).where(F.col(PICKUP).isNotNull())
    return trips.groupBy(
        (F.weekday(PICKUP) + 1).alias("weekday"), F.hour(PICKUP).alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("mean_fare"),
        F.avg(minutes_between(PICKUP, DROPOFF)).alias("mean_minutes"),
    )


def distinct_zip_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary of both zip columns, with row counts, in one scan.

    The two columns are unpivoted into (column_name, value) pairs and counted
    together, so the table is read once however many columns are encoded.
    """
    trips = read_trips(spark, tables_dir).select("pickup_zip", "dropoff_zip")
    long = trips.unpivot([], ["pickup_zip", "dropoff_zip"], "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


# Accuracy of the quantile sketch: rank error at most 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_fare_quantiles_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 fare per pickup zip (mergeable sketches)."""
    trips = read_trips(spark, tables_dir).where(F.col("pickup_zip").isNotNull() & _labeled())
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return trips.groupBy("pickup_zip").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q")).select(
        "pickup_zip", "trips",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_distinct_dropoffs_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and an HyperLogLog++ estimate of distinct dropoff zips per pickup zip."""
    trips = read_trips(spark, tables_dir).where(F.col("pickup_zip").isNotNull())
    return trips.groupBy("pickup_zip").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("dropoff_zip", 0.01).alias("dropoff_zips"),
    )


def approx_trip_minutes_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p01, p50, p95 and p99 of trip minutes over all trips."""
    minutes = read_trips(spark, tables_dir).select(
        minutes_between(PICKUP, DROPOFF).alias("trip_time")
    ).where(F.col("trip_time").isNotNull())
    q = F.percentile_approx("trip_time", [0.01, 0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return minutes.agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "rows",
        *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p01", "p50", "p95", "p99"])],
    )


def fare_outliers_by_zip(spark: SparkSession, tables_dir: str, width: float = 3.0) -> DataFrame:
    """Trips whose fare lies more than ``width`` interquartile ranges outside their pickup zip's quartiles.

    Fares are counted per zip and value first, so exact quartiles need a
    running sum over distinct fares only, however many trips a zip has. A NULL
    zip is a zip of its own; NULL and NaN fares are left out.
    """
    use_utc(spark)
    trips = read_trips(spark, tables_dir).where("fare_amount IS NOT NULL AND NOT isnan(fare_amount)")
    by_fare = trips.groupBy("pickup_zip", "fare_amount").agg(F.count(F.lit(1)).alias("n"))
    of_zip = Window.partitionBy("pickup_zip")
    ranked = by_fare.select(
        "pickup_zip",
        "fare_amount",
        F.sum("n").over(of_zip.orderBy("fare_amount")).alias("up_to"),
        F.sum("n").over(of_zip).alias("total"),
    )
    at = lambda quarters: F.min(F.when(F.col("up_to") >= F.ceil(F.col("total") * quarters / 4), F.col("fare_amount")))
    spread = (F.col("q3") - F.col("q1")) * width
    bands = ranked.groupBy("pickup_zip").agg(at(1).alias("q1"), at(3).alias("q3")).select(
        F.col("pickup_zip").alias("_zip"), (F.col("q1") - spread).alias("band_low"), (F.col("q3") + spread).alias("band_high")
    )
    return (
        trips.join(bands, F.col("pickup_zip").eqNullSafe(F.col("_zip")))
        .where("fare_amount < band_low OR fare_amount > band_high")
        .drop("_zip")
    )


def fare_per_mile_by_zip_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median fare per mile for each (pickup zip, dropoff zip), over trips with
    a positive distance and a fare: the naive per-route baseline a fare model should beat.

    A mergeable quantile sketch keeps memory per pair bounded even for a hot route.
    """
    trips = read_trips(spark, tables_dir).where(
        (F.col("trip_distance") > 0) & _labeled() & ~F.isnan("trip_distance")
    )
    per_mile = F.col("fare_amount") / F.col("trip_distance")
    return trips.groupBy("pickup_zip", "dropoff_zip").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx(per_mile, 0.5, QUANTILE_ACCURACY).alias("median_fare_per_mile"),
    )


def split_train_val_test(spark: SparkSession, tables_dir: str, seed: int = 1) -> DataFrame:
    """Each ordered trip id assigned to train, validation or test (60/20/20)."""
    ids = with_trip_ids(read_trips(spark, tables_dir))
    return ids.select(ID, split_label(ID, seed).alias("split"))


# --- reference SQL (DuckDB) -----------------------------------------------------

_COLS = ", ".join(TRIP_COLUMNS)

DEDUPE_TRIPS_SQL = f"SELECT {_COLS}, count(*) AS copies FROM trips GROUP BY ALL"

QUARANTINE_INVALID_TRIPS_SQL = (
    f"SELECT {_COLS}, CASE "
    + " ".join(f"WHEN {cond} THEN '{reason}'" for reason, cond in INVALID_TRIP_RULES)
    + " END AS reason FROM trips WHERE ("
    + " OR ".join(f"({cond})" for _, cond in INVALID_TRIP_RULES)
    + ")"
)

_TRIP_TIME = (
    "CAST(1440 * date_diff('day', CAST(timezone('UTC', tpep_pickup_datetime) AS DATE), "
    "CAST(timezone('UTC', tpep_dropoff_datetime) AS DATE)) "
    "+ (60 * hour(timezone('UTC', tpep_dropoff_datetime)) + minute(timezone('UTC', tpep_dropoff_datetime))) "
    "- (60 * hour(timezone('UTC', tpep_pickup_datetime)) + minute(timezone('UTC', tpep_pickup_datetime))) AS INTEGER)"
)

CHECK_MIN_COLUMNS_SQL = (
    "WITH m AS (SELECT "
    "min(CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END) AS d, "
    "min(CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END) AS f, "
    f"CAST(min({_TRIP_TIME}) AS DOUBLE) AS t FROM trips) "
    "SELECT column_name, min_value, coalesce(min_value >= 0, false) AS passed FROM ("
    "SELECT 'trip_distance' AS column_name, d AS min_value FROM m "
    "UNION ALL SELECT 'fare_amount', f FROM m UNION ALL SELECT 'trip_time', t FROM m)"
)

LABEL_STATISTICS_SQL = (
    "SELECT count(*) AS rows, count(f) AS labeled, avg(f) AS mean_fare, var_pop(f) AS var_fare, "
    "min(f) AS min_fare, max(f) AS max_fare FROM (SELECT CASE WHEN isnan(fare_amount) THEN NULL "
    "ELSE fare_amount END AS f FROM trips)"
)

ZIP_PAIR_SUMMARY_SQL = (
    "SELECT pickup_zip, dropoff_zip, count(*) AS trips, avg(fare_amount) AS mean_fare, "
    "avg(trip_distance) AS mean_distance FROM trips GROUP BY ALL"
)

TRIP_HOUR_PROFILE_SQL = (
    "SELECT CAST(isodow(timezone('UTC', tpep_pickup_datetime)) AS INTEGER) AS weekday, "
    "CAST(hour(timezone('UTC', tpep_pickup_datetime)) AS INTEGER) AS hour, count(*) AS trips, "
    f"avg(fare_amount) AS mean_fare, avg({_TRIP_TIME}) AS mean_minutes "
    "FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL"
)

DISTINCT_ZIP_CATEGORIES_SQL = (
    "SELECT 'pickup_zip' AS column_name, pickup_zip AS value, count(*) AS rows FROM trips GROUP BY ALL "
    "UNION ALL SELECT 'dropoff_zip', dropoff_zip, count(*) FROM trips GROUP BY ALL"
)

SPLIT_TRAIN_VAL_TEST_SQL = (
    "WITH ids AS (SELECT CAST(row_number() OVER (ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in TRIP_COLUMNS)
    + ") - 1 AS BIGINT) AS trip_id FROM trips), "
    "u AS (SELECT trip_id, CAST(concat('0x', substr(md5(concat('1', ':', CAST(trip_id AS VARCHAR))), 1, 8)) "
    "AS BIGINT) / 4294967296.0 AS u FROM ids) "
    "SELECT trip_id, CASE WHEN u < 0.6 THEN 'train' WHEN u < 0.8 THEN 'validation' ELSE 'test' END AS split FROM u"
)

CHECK_TRAIN_DISTANCE_NONNEGATIVE_SQL = (
    "SELECT m AS min_value, coalesce(m >= 0, false) AS passed FROM (SELECT min(CASE WHEN isnan(trip_distance) "
    "THEN NULL ELSE trip_distance END) AS m FROM trips WHERE tpep_dropoff_datetime IS NOT NULL)"
)

# Zoned timestamps as naive UTC values, the way Spark returns them.
DEDUPE_TRIPS_SQL = utc_timestamps(DEDUPE_TRIPS_SQL, ["tpep_pickup_datetime", "tpep_dropoff_datetime"])
QUARANTINE_INVALID_TRIPS_SQL = utc_timestamps(QUARANTINE_INVALID_TRIPS_SQL, ["tpep_pickup_datetime", "tpep_dropoff_datetime"])

FARE_OUTLIERS_BY_ZIP_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pickup_zip ORDER BY fare_amount) AS place,
         count(*) OVER (PARTITION BY pickup_zip) AS n
  FROM trips WHERE fare_amount IS NOT NULL AND NOT isnan(fare_amount)
), quartiles AS (
  SELECT pickup_zip,
         max(CASE WHEN place = ceil(n / 4.0) THEN fare_amount END) AS q1,
         max(CASE WHEN place = ceil(3 * n / 4.0) THEN fare_amount END) AS q3
  FROM ranked GROUP BY pickup_zip
), bands AS (
  SELECT pickup_zip AS zip, q1 - 3 * (q3 - q1) AS band_low, q3 + 3 * (q3 - q1) AS band_high FROM quartiles
)
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, pickup_zip, dropoff_zip,
       band_low, band_high
FROM trips JOIN bands ON pickup_zip IS NOT DISTINCT FROM zip
WHERE NOT isnan(fare_amount) AND (fare_amount < band_low OR fare_amount > band_high)
"""
