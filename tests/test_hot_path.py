"""The distributed path for oversized trips equals the trip-window path.

Operators are checked on small made-up rows with ties, NULLs and groups of
one row. The whole feature table is checked both when only the largest trip
is oversized and when every trip is.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadlens.operators.changes import lag_by_time, lag_by_time_distributed
from roadlens.operators.hot import group_percentiles, lag_join, running, with_lags, with_positions
from roadlens.plans.features import (
    per_second_steps, trip_features, trip_percentiles, windowed_trip_features,
)
from roadlens.plans.telemetry import lag_diff_by_time, readings

from helpers import assert_frames_equal, data_dir


def _rows(spark):
    # Made-up series: trip a is long with repeated values, b has one row,
    # c has a NULL order value and NULL measures.
    data = [("a", float(i), float(i % 7), float((i * 13) % 5)) for i in range(200)]
    data += [("b", 3.0, 1.0, None), ("c", None, 2.0, 4.0), ("c", 1.0, None, 4.0),
             ("c", 2.0, 2.0, None)]
    return spark.createDataFrame(data, "bookingID string, second double, x double, y double")


def test_positions_equal_row_number(spark):
    df = _rows(spark)
    got = with_positions(df, ["bookingID"], ["second"], "seq", partitions=5)
    w = Window.partitionBy("bookingID").orderBy("second")
    exp = df.withColumn("seq", F.row_number().over(w))
    cols = ["bookingID", "second", "seq"]
    assert_frames_equal(got.select(*cols).toPandas(), exp.select(*cols).toPandas())


def test_positions_of_few_groups_do_not_shuffle_the_rows_again(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for keys, small in ((["bookingID"], True), ([], False)):
            got = with_positions(_rows(spark), keys, ["second", "x"], "seq", partitions=5, small=small)
            plan = got._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" not in plan and "BroadcastExchange" in plan
            exp = _rows(spark).withColumn("seq", F.row_number().over(Window.partitionBy(*keys).orderBy("second", "x")))
            assert_frames_equal(got.select("second", "x", "seq").toPandas(), exp.select("second", "x", "seq").toPandas())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_lag_join_and_running_equal_windows(spark):
    df = with_positions(_rows(spark), ["bookingID"], ["second"], "seq", partitions=5)
    got = lag_join(df, ["x"], 3)
    got = running(got, {"mx": ("max", F.col("x")), "sm": ("sum", F.col("y"))})
    w = Window.partitionBy("bookingID").orderBy("second")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exp = df.withColumns({"_lag3_x": F.lag("x", 3).over(w), "mx": F.max("x").over(so_far),
                          "sm": F.sum("y").over(so_far)})
    cols = ["bookingID", "seq", "_lag3_x", "mx", "sm"]
    assert_frames_equal(got.select(*cols).toPandas(), exp.select(*cols).toPandas())


def test_lags_and_running_values_cross_blocks(spark):
    df = with_positions(_rows(spark), ["bookingID"], ["second"], "seq", partitions=5)
    got = running(with_lags(df, {5: ["x"], 1: ["x", "y"]}, block_rows=7), {"mx": ("max", F.col("x"))})
    w = Window.partitionBy("bookingID").orderBy("second")
    exp = df.withColumns({"_lag5_x": F.lag("x", 5).over(w), "_lag1_x": F.lag("x", 1).over(w), "_lag1_y": F.lag("y", 1).over(w),
                          "mx": F.max("x").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))})
    cols = ["bookingID", "seq", "_lag5_x", "_lag1_x", "_lag1_y", "mx"]
    assert_frames_equal(got.select(*cols).toPandas(), exp.select(*cols).toPandas())


def test_group_percentiles_equal_percentile(spark):
    df = with_positions(_rows(spark), ["bookingID"], ["second"], "seq", partitions=5)
    specs = {"x50": ("x", 0.5), "x03": ("x", 0.03), "x99": ("x", 0.99),
             "y70": ("y", 0.7), "y0": ("y", 0.0), "y1": ("y", 1.0)}
    got = group_percentiles(df, specs)
    exp = df.groupBy("bookingID").agg(*[F.percentile(c, p).alias(n)
                                        for n, (c, p) in specs.items()])
    assert_frames_equal(got.toPandas(), exp.toPandas(), rtol=1e-12, atol=1e-12)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("compat", [True, False])
def test_features_with_oversized_trips(spark, folder, compat):
    path = data_dir(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    raw = readings(spark, path)
    exp = windowed_trip_features(raw, compat).toPandas()
    sizes = raw.groupBy("bookingID").count().orderBy(F.desc("count")).limit(2).toPandas()
    # Only the largest trip is oversized: both paths run and are unioned.
    only_largest = int(sizes["count"].iloc[1])
    for hot_rows in (only_largest, 0):
        got = trip_features(raw, compat, hot_rows=hot_rows).toPandas()
        assert_frames_equal(got, exp, rtol=1e-9, atol=1e-12)


@pytest.mark.parametrize("compat", [True, False])
def test_step_rows_with_oversized_trips(spark, compat):
    raw = readings(spark, data_dir("odd"))
    exp = per_second_steps(raw, compat).toPandas()
    got = per_second_steps(raw, compat, hot_rows=0).toPandas()
    assert_frames_equal(got, exp, rtol=1e-9, atol=1e-12)


def test_trip_percentiles_with_oversized_trips(spark):
    raw = readings(spark, data_dir("odd"))
    specs = {"p3": ("speed", 0.03), "bearing_med": ("bearing", 0.5), "accx_99": ("accx", 0.99)}
    exp = trip_percentiles(raw, specs).toPandas()
    got = trip_percentiles(raw, specs, hot_rows=0).toPandas()
    assert_frames_equal(got, exp, rtol=1e-12, atol=1e-12)


def test_time_lag_as_of_join_equals_range_frame(spark):
    # Made-up series: trip a has gaps, half seconds and a second exactly five
    # after another; b has one row; c has a NULL second and NULL values.
    seconds = [0.0, 1.0, 2.5, 3.0, 5.0, 5.5, 6.0, 20.0, 21.0, 25.0, 26.5, 40.0]
    seconds += [41.0 + i for i in range(150)]
    data = [("a", s, float((i * 7) % 11) if i % 9 else None, 1.0)
            for i, s in enumerate(seconds)]
    data += [("b", 3.0, 1.0, 2.0), ("c", None, 2.0, 4.0), ("c", 1.0, None, 4.0),
             ("c", 6.0, 2.0, None), ("c", 7.0, 5.0, 1.0)]
    df = spark.createDataFrame(data, "bookingID string, second double, x double, y double")
    exp = lag_by_time(df, ["x", "y"], seconds=5).toPandas()
    got = lag_by_time_distributed(df, ["x", "y"], seconds=5)
    assert got.columns == list(exp.columns)
    assert_frames_equal(got.toPandas(), exp, rtol=1e-12, atol=1e-12)


def test_lag_diff_by_time_with_oversized_trips(spark):
    path = data_dir("odd")
    exp = lag_diff_by_time(spark, path).toPandas()
    got = lag_diff_by_time(spark, path, hot_rows=0).toPandas()
    assert_frames_equal(got, exp, rtol=1e-12, atol=1e-12)
