"""Physical plan shape of the trip jobs: shuffles, sorts and scan pruning."""

from __future__ import annotations

from roadlens.plans.features import trip_percentiles, windowed_trip_features
from roadlens.plans.telemetry import lag_diff_by_time, readings

from helpers import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_shuffles_once(spark):
    raw = readings(spark, data_dir("sf0.001"))
    plan = _plan(windowed_trip_features(raw, compat=True))
    # One hash exchange on the trip serves the per-second average, the trip
    # windows and the trip aggregate; one sort serves every window.
    assert plan.count("Exchange hashpartitioning(bookingID") == 1
    assert plan.count("Exchange") == 1
    assert plan.count("Sort [") == 1


def test_feature_scan_is_pruned_and_filtered(spark):
    raw = readings(spark, data_dir("sf0.001"))
    plan = _plan(windowed_trip_features(raw, compat=False))
    scan = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scan) == 1
    # GPS accuracy feeds no feature, so it is never read.
    assert "accuracy" not in scan[0]
    assert "PushedFilters: [IsNotNull(bookingID)]" in scan[0]


def test_time_lag_and_trip_percentiles_shuffle_once(spark):
    folder = data_dir("sf0.001")
    lagged = _plan(lag_diff_by_time(spark, folder))
    assert lagged.count("Exchange") == 1
    specs = {"p3": ("speed", 0.03), "bearing_med": ("bearing", 0.5)}
    pct = _plan(trip_percentiles(readings(spark, folder), specs))
    assert pct.count("Exchange") == 1
