"""Data-quality operators for raw readings: arrival delay and defect counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.schema import READING_COLUMNS, SPEED_HIGH, TIME_COLUMNS, TRIP

LATE_AFTER_SEC = 3600.0  # readings received more than an hour after they were taken


def delay_seconds(event: str = "event_ts", received: str = "recv_ts") -> Column:
    """Seconds between taking a reading and receiving it."""
    return (F.unix_micros(F.col(received)) - F.unix_micros(F.col(event))) / 1e6


def is_late(limit: float = LATE_AFTER_SEC) -> Column:
    return delay_seconds() > limit


def late_or_unkeyed(readings: DataFrame, limit: float = LATE_AFTER_SEC) -> DataFrame:
    """Rows without trip id or received more than ``limit`` seconds late."""
    no_id = F.col(TRIP).isNull()
    out = readings.where(no_id | is_late(limit))
    reason = F.when(no_id, F.lit("no_id")).otherwise(F.lit("late"))
    return out.select(TRIP, "second", "event_ts", "recv_ts",
                      delay_seconds().alias("delay_sec"), reason.alias("reason"))


def quality_report(readings: DataFrame, limit: float = LATE_AFTER_SEC) -> DataFrame:
    """Per trip counts of lost GPS, absurd speed, blanks, repeats, copies and late rows.

    Three aggregations, each smaller than the last: exact copies collapse
    first (grouped by every column), then rows of one second, then the trip.
    The first two hash on many columns, so a trip with a large share of the
    rows is spread over many tasks.
    """
    cols = READING_COLUMNS + TIME_COLUMNS
    rows = readings.where(F.col(TRIP).isNotNull())
    distinct = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_second = distinct.groupBy(TRIP, "second").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("speed") < 0, F.col("copies")).otherwise(0)).alias("neg_speed"),
        F.sum(F.when(F.col("speed") > SPEED_HIGH, F.col("copies")).otherwise(0))
        .alias("high_speed"),
        F.sum(F.when(F.col("speed").isNull(), F.col("copies")).otherwise(0)).alias("null_speed"),
        F.sum(F.when(is_late(limit), F.col("copies")).otherwise(0)).alias("late"))
    per_trip = per_second.groupBy(TRIP).agg(
        F.sum("rows").alias("n_rows"),
        F.sum("neg_speed").alias("neg_speed"), F.sum("high_speed").alias("high_speed"),
        F.sum("null_speed").alias("null_speed"),
        F.sum(F.when(F.col("second").isNull(), F.col("rows")).otherwise(0)).alias("null_second"),
        F.count("second").alias("_seconds"),
        F.sum("distinct_rows").alias("_distinct"), F.sum("late").alias("late"))
    return per_trip.select(
        TRIP, *[F.col(c).cast("long").alias(c) for c in
                ("n_rows", "neg_speed", "high_speed", "null_speed", "null_second")],
        (F.col("n_rows") - F.col("null_second") - F.col("_seconds")).cast("long")
        .alias("repeat_second"),
        (F.col("n_rows") - F.col("_distinct")).cast("long").alias("exact_dups"),
        F.col("late").cast("long").alias("late"))
