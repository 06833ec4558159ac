"""Checks and training work on feature tables saved earlier and leave the catalog as it is."""

import os

from pyspark.sql import functions as F

from farelane.plans import featurize, trip_reports
from farelane.plans.modeling import split_model_input
from farelane.sources.tables import read_table, read_trips


def test_jobs_start_from_saved_tables(spark, sf0001, scratch):
    saved = os.path.join(scratch, "saved-features")
    trips = read_trips(spark, sf0001)
    newest = trips.agg(F.max(featurize.DROPOFF)).first()[0]
    older = trips.where(F.col(featurize.DROPOFF) < F.lit(newest) - F.expr("INTERVAL 1 DAY"))
    featurize.featurize(spark, older, saved)
    location = lambda: spark.sql("DESCRIBE EXTENDED fareprediction.train").where("col_name = 'Location'").first()[1]
    before = location()
    assert all(r.lag_hours > 24 and r.rows == older.count() for r in featurize.feature_freshness(spark, sf0001, saved).collect())
    assert all(r.lag_hours == 0 for r in featurize.feature_freshness(spark, sf0001).collect())
    assert featurize.feature_ids_agree(spark, sf0001, saved).first().core_rows == older.count()
    assert trip_reports.check_train_distance_nonnegative(spark, sf0001).count() == 1
    assert split_model_input(spark, sf0001, saved=saved).count() <= older.count()
    assert location() == before and "saved-features" in before


def test_tables_are_read_from_the_catalog(spark, sf0001):
    spark.sql("CREATE DATABASE IF NOT EXISTS landed")
    spark.sql(f"CREATE TABLE IF NOT EXISTS landed.trips USING parquet LOCATION '{sf0001}/trips.parquet'")
    assert read_table(spark, "landed", "trips").count() == read_table(spark, sf0001, "trips").count()
    spark.sql("DROP TABLE landed.trips")
