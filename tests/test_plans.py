"""Physical plans: the feature path stays in the JVM, distributed, pruned and pushed down."""

import re

import pytest

from farelane.plans import featurize, trip_reports
from farelane.tracking import curves


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf0001):
    p = plan(featurize.trip_minutes(spark, sf0001))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", p).group(1)
    assert schema == "struct<tpep_pickup_datetime:timestamp,tpep_dropoff_datetime:timestamp>"


def test_filters_reach_the_scan(spark, sf0001):
    p = plan(trip_reports.approx_fare_quantiles_by_zip(spark, sf0001))
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(pickup_zip\)", p)
    p = plan(curves.trial_curve_summary(spark, sf0001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(key,validation-rmse\)", p)


def test_training_set_lookups_share_one_exchange(spark, sf0001):
    p = plan(featurize.build_model_input(spark, sf0001))
    assert len(re.findall(r"Exchange hashpartitioning", p)) == 1


def test_curve_rules_shuffle_twice(spark, sf0001):
    p = plan(curves.early_stopping_round(spark, sf0001))
    assert len(re.findall(r"Exchange hashpartitioning", p)) == 2
