"""Fares before the ride: a quote from what is known at pickup, and a range that holds the fare nine times out of ten.

Both work on fares as ``asinh(fare)`` where single absurd fares would otherwise
decide the result; it is close to a logarithm and also takes zero and refunds.
Results are in whole cents, so that the order in which Spark adds up numbers
doesn't show in them.
"""

from __future__ import annotations

from math import ceil, floor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.ml.training import BoostParams, features_with_values, labeled, predict, prepare, with_split
from farelane.operators.ids import assign_ordered_ids
from farelane.operators.split import split_fraction
from farelane.plans.featurize import DROPOFF, ID, LABEL, MODEL_FEATURES, PICKUP, with_trip_ids
from farelane.plans.modeling import split_model_input
from farelane.session import materialize, use_utc
from farelane.sources.tables import read_trips

QUOTE_MODEL = BoostParams(n_estimators=40, learning_rate=0.3, max_depth=3)
RANGE_MODEL = BoostParams(n_estimators=40, learning_rate=0.3, max_depth=5)
SPREAD_TREE = BoostParams(n_estimators=1, max_depth=4)
SHORT_PATIENCE = 10

ROUTE = ["pickup_zip", "dropoff_zip"]
PLACES = {"route": ROUTE, "pickup": ROUTE[:1], "dropoff": ROUTE[1:]}
FOLDS = 5
PRIOR_TRIPS = 5  # a place's usual fare starts from so many trips at the overall mean


def finite(column: str) -> Column:
    return F.abs(F.col(column)) < float("inf")


# --- quotes -----------------------------------------------------------------


def with_usual_fares(rows: DataFrame, learning: Column) -> DataFrame:
    """Add the usual fare and the number of trips of each row's route, pickup zip and dropoff zip.

    They come from rows that meet ``learning``. Such a row sees the trips of the
    other folds only, never its own fare; all other rows see every fold. Sums are
    kept in whole millionths, so that they don't depend on their order.
    """
    rows = rows.withColumn("_fold", F.when(learning, F.pmod(F.xxhash64(ID), F.lit(FOLDS)).cast("int")).otherwise(FOLDS))
    fares = rows.where(F.col("_fold") < FOLDS).withColumn("_fare", F.round(F.asinh(LABEL) * 1e6).cast("long"))
    overall = fares.agg(F.sum("_fare") / F.count("_fare")).first()[0]
    by_route = fares.groupBy(*ROUTE, "_fold").agg(F.sum("_fare").alias("_sum"), F.count("_fare").alias("_n"))
    for place, zips in PLACES.items():
        seen = (
            by_route.groupBy(*zips, "_fold").agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
            .withColumn("_seen_by", F.explode(F.array(*[F.lit(f) for f in range(FOLDS + 1)])))
            .where("_seen_by <> _fold")
            .groupBy(*[F.col(z).alias(f"_{z}") for z in zips], "_seen_by")
            .agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
        )
        same = F.col("_fold") == F.col("_seen_by")
        for z in zips:
            same &= F.col(z).eqNullSafe(F.col(f"_{z}"))
        trips = F.coalesce("_n", F.lit(0))
        rows = rows.join(seen, same, "left").withColumns({
            f"{place}_fare": (F.coalesce("_sum", F.lit(0)) + PRIOR_TRIPS * F.lit(overall)) / (trips + PRIOR_TRIPS),
            f"{place}_trips": trips,
        }).drop("_sum", "_n", "_seen_by", *[f"_{z}" for z in zips])
    return rows.drop("_fold")


def with_pickup_parts(rows: DataFrame) -> DataFrame:
    """Add calendar parts of the pickup time; a missing time is a value of its own."""
    at = F.col(PICKUP)
    parts = {
        "minute_of_day": F.hour(at) * 60 + F.minute(at), "weekday": F.weekday(at),
        "day": F.dayofmonth(at), "month": F.month(at), "year": F.year(at),
    }
    return rows.withColumns({f"pickup_{name}": F.coalesce(part, F.lit(-1)) for name, part in parts.items()})


def quote_fares(trips: DataFrame, params: BoostParams = QUOTE_MODEL, patience: int = SHORT_PATIENCE) -> DataFrame:
    """Add ``quote`` to the test part of ``trips``, from a model of the train and validation parts.

    ``trips`` has a ``split`` column. A quote depends on pickup time and zips alone.
    Missing ones count as values. If there are no trips to learn from, quotes are NULL.
    """
    learning = (F.col("split") != "test") & finite(LABEL)
    quoted = trips.where("split = 'test'")
    if trips.where(learning).isEmpty():
        return quoted.withColumn("quote", F.lit(None).cast("double"))
    zips = {f"{z}_code": F.coalesce(z, F.lit(-1)) for z in ROUTE}
    rows = materialize(with_pickup_parts(with_usual_fares(trips, learning)).withColumns(zips), "quotes")
    features = [c for c in rows.columns if c not in trips.columns]
    rows = rows.withColumn("_level", F.asinh(LABEL))
    rows = rows.withColumn("_usual", F.sinh(without_extremes(rows.where(learning), "_level")))
    train, validation = (rows.where(learning & (F.col("split") == part)) for part in ("train", "validation"))
    rounds = 1
    if not (train.isEmpty() or validation.isEmpty()):
        data = prepare(train, validation, features, "_usual")
        rounds = data.fit(params, patience).best_iteration
        data.release()
    data = prepare(rows.where(learning), validation.limit(0), features, "_usual")
    model = data.fit_rounds(params, rounds)
    data.release()
    return predict(model, rows.where("split = 'test'"), "quote").select(*trips.columns, F.round("quote", 2).alias("quote"))


def quote_fares_at_pickup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote every trip of the test part from its pickup time and zips, all that is known before the ride."""
    use_utc(spark)
    # Trips without an event time are in no training table, so they aren't quoted either.
    trips = with_trip_ids(read_trips(spark, tables_dir)).where(F.col(DROPOFF).isNotNull())
    trips = with_split(labeled(trips, LABEL), ID)
    return quote_fares(trips).select(ID, PICKUP, *ROUTE, LABEL, "quote")


# --- ranges -----------------------------------------------------------------


def without_extremes(rows: DataFrame, column: str, share: float = 0.01) -> Column:
    """``column`` held between the values that leave out ``share`` of the rows on each side, to a tenth.

    ``column`` holds results of asinh, so there are at most some 14,000 tenths.
    """
    counts = sorted(rows.groupBy(F.round(column, 1).alias("tenth")).count().collect())
    n, passed, kept = sum(c["count"] for c in counts), 0, []
    for tenth, count in counts:
        if passed + count > share * n and passed < (1 - share) * n:
            kept.append(tenth)
        passed += count
    return F.greatest(F.lit(kept[0]), F.least(F.lit(kept[-1]), F.col(column)))


def fare_ranges(
    rows: DataFrame, features: list[str], level: float = 0.9, params: BoostParams = RANGE_MODEL, patience: int = SHORT_PATIENCE
) -> DataFrame:
    """Add ``fare_low`` and ``fare_high`` to the test part of ``rows``; they hold the fare with probability ``level``.

    One model predicts the fare and a small tree how far off it usually is. Half
    of the validation part serves to fit these. The other half, which neither has
    seen, shows how many times the usual distance the bounds must be away: those
    that leave out (1 - level) / 2 of its fares on each side. That share holds for
    new trips too, however good the model is. Without trips to learn from, both
    bounds are NULL.
    """
    if not 0 < level < 1:
        raise ValueError(f"level must lie between 0 and 1, not {level}")
    tested = rows.where("split = 'test'")
    known = rows.where((F.col("split") != "test") & finite(LABEL)).withColumn("_level", F.asinh(LABEL))
    fitting = (F.col("split") == "validation") & (split_fraction(ID, seed=2) < 0.5)
    train, tuning = known.where("split = 'train'"), known.where(fitting)
    measured = known.where((F.col("split") == "validation") & ~fitting)
    if train.isEmpty() or not (usable := features_with_values(train, features)):
        train, usable = known, features_with_values(known, features)
    if not usable:
        return tested.withColumns({c: F.lit(None).cast("double") for c in ("fare_low", "fare_high")})
    tuning, measured = (train if df.isEmpty() else df for df in (tuning, measured))

    usual = without_extremes(train, "_level")
    data = prepare(*[df.withColumn("_usual", usual) for df in (train, tuning)], usable, "_usual")
    center = data.fit(params, patience).model
    data.release()
    off = F.log(F.abs(F.col("_level") - F.col("_center")) + 1e-3)
    missed = predict(center, tuning, "_center").withColumn("_off", off)
    data = prepare(missed, missed.limit(0), features_with_values(missed, usable), "_off")
    spread = data.fit_rounds(SPREAD_TREE, 1)
    data.release()

    placed = lambda df: predict(spread, predict(center, df, "_center"), "_spread").withColumn("_spread", F.exp("_spread"))
    distances = placed(measured).select(((F.col("_level") - F.col("_center")) / F.col("_spread")).alias("_distance"))
    ordered = materialize(assign_ordered_ids(distances, ["_distance"], "_place"), "distances")
    n, outside = ordered.count(), (1 - level) / 2
    places = max(0, floor((n + 1) * outside) - 1), min(n - 1, ceil((n + 1) * (1 - outside)) - 1)
    low, high = (ordered.where(F.col("_place") == place).first()["_distance"] for place in places)

    # A little wider, so that rounding doesn't put a fare on the bound outside; within what sinh can return.
    bound = lambda times, rounding: F.round(F.sinh(F.greatest(F.lit(-700.0), F.least(
        F.lit(700.0), F.col("_center") + F.lit(times) * F.col("_spread") + F.lit(rounding)))), 2)
    return placed(tested).select(*rows.columns, bound(low, -1e-9).alias("fare_low"), bound(high, 1e-9).alias("fare_high"))


def predict_fare_ranges(spark: SparkSession, tables_dir: str, level: float = 0.9, saved: str | None = None) -> DataFrame:
    """A low and a high fare for every trip of the test part, since a single predicted fare doesn't show how sure it is."""
    use_utc(spark)
    return fare_ranges(split_model_input(spark, tables_dir, saved=saved), MODEL_FEATURES, level).select(ID, LABEL, "fare_low", "fare_high")
