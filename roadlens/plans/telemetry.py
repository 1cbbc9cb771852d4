"""Telemetry jobs: scans, per-second series, changes, profiles and features.

Each job takes a Spark session and the folder holding the tables (parquet,
one folder per table named ``<table>.parquet``) and returns a DataFrame. They
compose the operators of ``roadlens.operators``; the docstrings state what
each output row means. Per-second jobs select from ``per_second_steps`` and
per-trip jobs from the trip feature table, so each inherits the path for
oversized trips; columns a job does not select are pruned from its plan.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.changes import lag_by_time, lag_by_time_distributed
from roadlens.operators.denoise import kalman_speed
from roadlens.operators.hot import HOT_ROWS, split_hot
from roadlens.operators.series import (
    CALIBRATION_GATE, CALIBRATION_P, clip_speed, per_second_series,
)
from roadlens.plans.features import per_second_steps, trip_features, trip_percentiles
from roadlens.schema import FEATURE_COLUMNS, PROFILE_FEATURES, RUN_FEATURES, TRIP
from roadlens.session import table_path, work_dir
from roadlens.sources.telemetry import read_readings, union_splits

log = logging.getLogger("roadlens")

SPLIT_TABLES = {"train": "readings", "test": "readings_holdout"}


def readings(spark: SparkSession, data_dir: str, table: str = "readings",
             keep_times: bool = False) -> DataFrame:
    """The schema-checked readings table of a data folder."""
    return read_readings(spark, table_path(data_dir, table), keep_times=keep_times)


def scan_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading row with the eleven fixed columns, values as stored."""
    return readings(spark, data_dir)


def union_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of both splits by column name, tagged ``train`` / ``test``."""
    return union_splits((split, readings(spark, data_dir, table))
                        for split, table in SPLIT_TABLES.items())


def clip_speed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with an id: speed as read and clamped to [0, 83.34]."""
    return clip_speed(readings(spark, data_dir))


def dedupe_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (trip, second): row count and means, speed clipped first."""
    return per_second_series(readings(spark, data_dir))


def sink_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-second series as a table (overwrite) and read it back."""
    series = per_second_series(readings(spark, data_dir), count_col=None)
    path = (out_dir or work_dir(spark, "sink_roundtrip", source=data_dir)) + "/series"
    series.select(TRIP, "second", "speed", "accx").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def speed_p3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's 3rd-percentile per-second speed (the calibration gate)."""
    return trip_percentiles(readings(spark, data_dir),
                            {"speed_3perc": (CALIBRATION_GATE, CALIBRATION_P)})


def _steps(spark: SparkSession, data_dir: str, compat: bool = True) -> DataFrame:
    return per_second_steps(readings(spark, data_dir), compat)


def calibrate_acc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second rows with accelerometer axes minus their standstill means."""
    return _steps(spark, data_dir).select(TRIP, "second", "speed", "accx", "accy", "accz")


def vector_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second strength of calibrated acceleration, rotation and their product."""
    return _steps(spark, data_dir).select(TRIP, "second", "acc3d", "gyro3d", "acc3dgyro3d")


LAG_DIFF_COLUMNS = ["speed", "bearing", "accx", "accy", "accz", "gyrox", "gyroz"]


def lag_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second absolute changes against five rows earlier (accz vs earlier accy)."""
    return _steps(spark, data_dir).select(
        TRIP, "second", *[f"{c}_sub_t5" for c in LAG_DIFF_COLUMNS], "second_sub_t5")


def rate_of_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second rates of five-row change of speed, accx and bearing (disp)."""
    return _steps(spark, data_dir).select(TRIP, "second", "speed_rate", "accx_rate", "disp")


def lag_diff_by_time(spark: SparkSession, data_dir: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Speed change against the latest row at least five seconds earlier.

    Ordinary trips use a range frame over the trip window; trips with more
    than ``hot_rows`` readings use the distributed as-of form.
    """
    ordinary, oversized, _ = split_hot(readings(spark, data_dir), hot_rows)
    series = per_second_series(ordinary, ["speed"], count_col=None, by_trip=True)
    out = lag_by_time(series, ["speed"], seconds=5)
    if oversized is not None:
        hot = per_second_series(oversized, ["speed"], count_col=None)
        out = out.unionByName(lag_by_time_distributed(hot, ["speed"], seconds=5))
    return out.select(TRIP, "second", "speed_sub_5s", F.col("speed_rate_5s").alias("rate_5s"))


def _trip_columns(spark: SparkSession, data_dir: str, columns: list[str], compat: bool = True,
                  rename: dict[str, str] | None = None) -> DataFrame:
    """Some columns of the trip feature table (the rest of the plan is pruned away)."""
    rename = rename or {}
    features = trip_features(readings(spark, data_dir), compat)
    return features.select(TRIP, *[F.col(c).alias(rename.get(c, c)) for c in columns])


COUNTED = ["accx", "accy", "accz", "gyrox", "gyroy"]


def threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip: seconds whose five-row change exceeds the trip's own P70."""
    return _trip_columns(spark, data_dir,
                         [f"{c}_sub_t5_cnt70perc" for c in COUNTED + ["speed"]])


def speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip median, P80, P90 and P99 of per-second clipped speed."""
    return _trip_columns(spark, data_dir,
                         ["speed_med", "speed_80perc", "speed_90perc", "speed_max"])


def speed_quantiles_approx(spark: SparkSession, data_dir: str,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate per-trip speed median and P99 with a bounded-memory sketch.

    ``percentile_approx`` keeps a fixed-size summary per trip instead of every
    value, so a very long trip does not hold all its seconds in memory; with
    accuracy ``a`` the rank error is at most ``n / a``.
    """
    series = per_second_series(readings(spark, data_dir), ["speed"], count_col="n_seconds")
    approx = F.percentile_approx("speed", [0.5, 0.99], accuracy)
    out = series.groupBy(TRIP).agg(F.count(F.lit(1)).alias("n_seconds"),
                                   approx.alias("_q"))
    return out.select(TRIP, "n_seconds", F.col("_q")[0].alias("speed_med"),
                      F.col("_q")[1].alias("speed_max"))


def trip_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip travel time, mean and spread of speed, spread of calibrated accz."""
    return _trip_columns(spark, data_dir, ["travel_sec", "speed_avg", "speed_std", "accz_std"])


def trip_profile(spark: SparkSession, data_dir: str, compat: bool = True) -> DataFrame:
    """The 32 per-trip profile columns of the feature table (no run lengths)."""
    return _trip_columns(spark, data_dir, PROFILE_FEATURES, compat)


DISP_COLUMNS = ["disp_sub_t5_avg", "disp_sub_t5_std", "disp_sub_t5_80perc",
                "disp_sub_t5_90perc", "disp_sub_t5_max"]


def bearing_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip mean, spread and P80/P90/P99 of heading change per second."""
    return _trip_columns(spark, data_dir, DISP_COLUMNS)


def bearing_dispersion_circular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heading change per second with differences taken the short way round."""
    return _trip_columns(spark, data_dir, ["disp_sub_t5_avg", "disp_sub_t5_std",
                                           "disp_sub_t5_90perc"], compat=False,
                         rename={"disp_sub_t5_avg": "disp_avg", "disp_sub_t5_std": "disp_std",
                                 "disp_sub_t5_90perc": "disp_90perc"})


def speed_change_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip statistics of the five-row speed change rate, and median accx rate."""
    return _trip_columns(spark, data_dir, [
        "speed_sub_t5_avg", "speed_sub_t5_std", "speed_sub_t5_med", "speed_sub_t5_80perc",
        "speed_sub_t5_90perc", "speed_sub_t5_max", "accx_sub_t5_med"])


def axis_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip rotation medians and calibrated acceleration P99s."""
    return _trip_columns(spark, data_dir, ["gyrox_med", "gyroy_med", "gyroz_med",
                                           "accx_max", "accy_max", "accz_max"])


STEP_SIGNALS = ["speed", "acc3d", "accx", "gyrox", "accz"]


def step_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second rise/change signs as the feature file computes them."""
    return _steps(spark, data_dir).select(TRIP, "second", F.col("seq").cast("long"),
                                          *[f"sgn_{s}" for s in STEP_SIGNALS])


def longest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip longest stretch of consecutive increases of ten signals."""
    return _trip_columns(spark, data_dir, RUN_FEATURES, compat=False)


def longest_run_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten run-length columns exactly as the feature file computes them."""
    return _trip_columns(spark, data_dir, RUN_FEATURES)


def feature_table(spark: SparkSession, data_dir: str, split: str = "train",
                  compat: bool = True) -> DataFrame:
    """Feature rows of one split (not written)."""
    return trip_features(readings(spark, data_dir, SPLIT_TABLES[split]), compat)


def trip_features_oversized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 43 feature columns (quirks kept) of recordings of which one may hold nearly all readings."""
    return trip_features(readings(spark, data_dir, "readings_oversized"), compat=True)


def denoised_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's speed per second, smoothed and carried over lost GPS signal."""
    return kalman_speed(readings(spark, data_dir))


def trip_features_distributed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 43 feature columns (quirks kept) with every trip on the distributed path.

    No trip's rows are ever grouped in one task: positions come from range
    partitioning, lags from blocks of positions, runs from chunk prefixes and
    percentiles from counts below sketched bounds. This is the form for
    data in which long recordings (always-on devices, fleets streaming for
    days) are common rather than rare; the rows equal ``feature_table``.
    """
    return trip_features(readings(spark, data_dir), compat=True, hot_rows=0)


def write_features(spark: SparkSession, data_dir: str, out_dir: str, split: str,
                   compat: bool = True, single_file: bool = False,
                   fmt: str = "parquet") -> DataFrame:
    """Compute one split's feature table, write it (overwrite) and return it.

    ``fmt`` is ``parquet`` or ``csv`` (with a header line, for tools that take
    the feature file as text); a CSV table is read back with the table's own
    schema. ``single_file`` merges the output into one part file like the
    original CSV hand-off; it serialises the last stage, so it is off by
    default.
    """
    features = feature_table(spark, data_dir, split, compat)
    if single_file:
        features = features.coalesce(1)
    path = f"{out_dir}/{split}"
    if fmt == "parquet":
        features.write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
    elif fmt == "csv":
        features.write.mode("overwrite").option("header", True).csv(path)
        written = (spark.read.schema(features.schema).option("header", True)
                   .option("enforceSchema", False).csv(path))
    else:
        raise ValueError(f"unsupported feature table format {fmt!r}")
    log.info("feature table %s written to %s", split, path)
    return written


def _feature_job(spark: SparkSession, data_dir: str, compat: bool, name: str) -> DataFrame:
    out_dir = work_dir(spark, name, source=data_dir)
    parts = [(split, write_features(spark, data_dir, out_dir, split, compat))
             for split in SPLIT_TABLES]
    return union_splits(parts).select(*FEATURE_COLUMNS, "split")


def trip_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature tables of both splits, quirks kept, written and read back."""
    return _feature_job(spark, data_dir, True, "features")


def trip_feature_job_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature tables of both splits with the quirks corrected."""
    return _feature_job(spark, data_dir, False, "features_corrected")

