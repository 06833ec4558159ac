"""Quotes and fare ranges on made-up trips whose fares follow stated rules."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelane.ml.training import BoostParams, with_split
from farelane.plans import quotes

SMALL = BoostParams(n_estimators=12, learning_rate=0.5, max_depth=4)
TRIPS = ("trip_id long, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, trip_distance double, "
         "fare_amount double, pickup_zip int, dropoff_zip int")


def made_up_trips(spark, n, fare_of):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(n):
        at = dt.datetime(2023, 1, 1) + dt.timedelta(hours=int(rng.integers(0, 24 * 28)))
        zips = [int(z) if z else None for z in rng.choice([0, 10001, 10002, 10003], 2)]
        rows.append((i, at, at + dt.timedelta(minutes=9), float(rng.random()), float(fare_of(at, zips, rng)), *zips))
    rows += [(n + i, None, None, None, 12.0, None, None) for i in range(20)]
    return with_split(spark.createDataFrame(rows, TRIPS), "trip_id").cache()


def test_quotes_follow_the_hour_and_depend_on_nothing_else(spark):
    trips = made_up_trips(spark, 3000, lambda at, zips, rng: 10 + at.hour)
    found = quotes.quote_fares(trips, SMALL).collect()
    assert len(found) == trips.where("split = 'test'").count()
    fares, quoted = (np.array([r[c] for r in found]) for c in ("fare_amount", "quote"))
    assert np.isfinite(quoted).all() and np.mean((fares - quoted) ** 2) < 0.1 * fares.var()
    # Fares, distances and dropoff times of the quoted trips don't matter.
    hidden = F.col("split") == "test"
    changed = trips.withColumns({
        "fare_amount": F.when(hidden, 999.0).otherwise(F.col("fare_amount")),
        "trip_distance": F.when(hidden, 77.0).otherwise(F.col("trip_distance")),
        "tpep_dropoff_datetime": F.when(~hidden, F.col("tpep_dropoff_datetime")),
    })
    again = {r.trip_id: r.quote for r in quotes.quote_fares(changed, SMALL).collect()}
    assert again == {r.trip_id: r.quote for r in found}
    same = {}
    for r in found:
        same.setdefault((r.tpep_pickup_datetime, r.pickup_zip, r.dropoff_zip), set()).add(r.quote)
    assert all(len(q) == 1 for q in same.values()) and len(same) < len(found)


def test_usual_fares_leave_out_a_trips_own_fold(spark):
    trips = made_up_trips(spark, 300, lambda at, zips, rng: rng.integers(5, 50))
    learning = F.col("split") != "test"
    rows = quotes.with_usual_fares(trips, learning).withColumn("fold", F.pmod(F.xxhash64("trip_id"), F.lit(quotes.FOLDS))).collect()
    assert len(rows) == 320
    known = [r for r in rows if r.split != "test"]
    overall = np.mean([round(np.arcsinh(r.fare_amount) * 1e6) for r in known])
    for r in rows[::7]:
        seen = [s for s in known if (s.pickup_zip, s.dropoff_zip) == (r.pickup_zip, r.dropoff_zip) and (r.split == "test" or s.fold != r.fold)]
        total = sum(round(np.arcsinh(s.fare_amount) * 1e6) for s in seen)
        assert r.route_trips == len(seen)
        assert r.route_fare == pytest.approx((total + quotes.PRIOR_TRIPS * overall) / (len(seen) + quotes.PRIOR_TRIPS))


@pytest.mark.parametrize("level", [0.9, 0.6])
def test_ranges_hold_the_stated_share_of_fares(spark, level):
    def fare(at, zips, rng):  # a few absurd fares, and a spread that grows with the hour
        return 9000 if rng.random() < 0.005 else 10 + at.hour + rng.normal() * (0.2 + at.hour / 12)

    trips = made_up_trips(spark, 8000, fare).withColumn("hour", F.hour("tpep_pickup_datetime"))
    found = quotes.fare_ranges(trips, ["hour", "pickup_zip"], level).collect()
    low, high, fares = (np.array([r[c] for r in found]) for c in ("fare_low", "fare_high", "fare_amount"))
    assert np.isfinite(low).all() and np.isfinite(high).all() and (low <= high).all()
    assert np.mean((low <= fares) & (fares <= high)) == pytest.approx(level, abs=0.05)
    assert np.median(high - low) < np.quantile(fares, 0.95) - np.quantile(fares, 0.05)
    late = np.array([(r.hour or 0) >= 18 for r in found])
    assert np.median((high - low)[late]) > 1.5 * np.median((high - low)[~late])


def test_equal_fares_and_tables_without_trips(spark):
    trips = made_up_trips(spark, 200, lambda at, zips, rng: 12).withColumn("hour", F.hour("tpep_pickup_datetime"))
    ranges = quotes.fare_ranges(trips, ["hour"]).collect()
    assert ranges and all(r.fare_low <= 12 <= r.fare_high < 12.1 for r in ranges)
    assert quotes.fare_ranges(trips.limit(0), ["hour"]).count() == 0 == quotes.quote_fares(trips.limit(0)).count()
    untaught = trips.where("split = 'test'")
    assert {r.quote for r in quotes.quote_fares(untaught).collect()} == {None}
    assert {r.fare_low for r in quotes.fare_ranges(untaught, ["hour"]).collect()} == {None}
    with pytest.raises(ValueError, match="level"):
        quotes.fare_ranges(trips, ["hour"], 1.0)
