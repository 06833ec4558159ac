"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import importlib
import os

import pytest

from tests.conftest import register_views


def _ids(case):
    return case[1]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root, duck):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    register_views(duck, path)
    return path


def test_training_distance_gate_fails_on_negative_distances(spark, sf001):
    from farelane.operators.quality import QualityCheckFailed, assert_passed
    from farelane.plans.trip_reports import check_train_distance_nonnegative

    checks = check_train_distance_nonnegative(spark, sf001)
    row = checks.first()
    assert row.min_value < 0 and row.passed is False
    with pytest.raises(QualityCheckFailed):
        assert_passed(checks)


def test_fare_per_mile_median_is_within_rank_error(spark, sf001, duck):
    from farelane.plans.trip_reports import fare_per_mile_by_zip_pair

    register_views(duck, sf001)
    got = {(r.pickup_zip, r.dropoff_zip): (r.trips, r.median_fare_per_mile)
           for r in fare_per_mile_by_zip_pair(spark, sf001).collect()}
    values = duck.execute(
        "SELECT pickup_zip, dropoff_zip, list(fare_amount / trip_distance ORDER BY fare_amount / trip_distance) "
        "FROM trips WHERE trip_distance > 0 AND fare_amount IS NOT NULL AND NOT isnan(fare_amount) "
        "GROUP BY ALL"
    ).fetchall()
    assert len(values) == len(got)
    for pz, dz, vals in values:
        n, median = got[(pz, dz)]
        assert n == len(vals) and median in vals
        rank = vals.index(median)
        assert abs(rank - 0.5 * n) <= max(1, 0.001 * n) + 1
