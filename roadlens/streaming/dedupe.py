"""Streaming per-second series: clip and average readings as they arrive.

Late readings (received more than an hour after being taken) and readings
without trip id are written to a quarantine table by one query. Another keeps
sums per trip, second and hour of the day in Spark's state store and logs the
rows each micro-batch changes. An hour leaves the state once the watermark has
passed it, so the state does not grow with time. If a trip's clock names the same
second again in a later hour, the log holds sums of both, and the series adds
them up. It therefore equals the batch answer over the same on-time rows,
whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import clip
from roadlens.operators.quality import LATE_AFTER_SEC, is_late
from roadlens.schema import ORDER, SPEED_HIGH, SPEED_LOW, TRIP
from roadlens.streaming.io import latest_rows, reading_stream, start_append, start_update_log

#: How far event time may lag behind the newest reading; on-time readings never lag more.
WATERMARK = "1 hour"
AVERAGED = ["accx", "accy", "accz", "bearing"]


def unusable(limit: float = LATE_AFTER_SEC):
    """Rows that go to quarantine: no trip id, or received too late."""
    return F.col(TRIP).isNull() | is_late(limit)


def second_sums(stream: DataFrame) -> DataFrame:
    """Update-mode sums per (trip, second, hour) of on-time rows."""
    good = stream.where(~unusable()).withWatermark("event_ts", WATERMARK)
    sums = [e for c in AVERAGED for e in (F.sum(c).alias(f"{c}_sum"), F.count(c).alias(f"{c}_n"))]
    hours = good.groupBy(TRIP, ORDER, F.window("event_ts", "1 hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(clip("speed", SPEED_LOW, SPEED_HIGH)).alias("speed_sum"), *sums)
    return hours.withColumn("hour", F.col("window.start")).drop("window")


def series_of(sums: DataFrame) -> DataFrame:
    """The per-second series from the sums of all hours."""
    means = [F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_n")).alias(c) for c in AVERAGED]
    return sums.groupBy(TRIP, ORDER).agg(F.sum("n").alias("n"), (F.sum("speed_sum") / F.sum("n")).alias("speed"), *means)


def start_stream_dedupe(stream: DataFrame, out_dir: str, available_now: bool = True):
    """Start the quarantine and aggregation queries; returns both."""
    quarantine = start_append(stream.where(unusable()), f"{out_dir}/quarantine",
                              f"{out_dir}/_checkpoints/quarantine", available_now)
    updates = start_update_log(second_sums(stream), f"{out_dir}/updates",
                               f"{out_dir}/_checkpoints/updates", available_now)
    return quarantine, updates


def run_stream_dedupe(spark: SparkSession, folder: str, out_dir: str,
                      table: str | None = None) -> DataFrame:
    """Process the readings available in ``folder`` and return the series table."""
    queries = start_stream_dedupe(reading_stream(spark, folder, table), out_dir)
    for q in queries:
        q.awaitTermination()
    return series_of(latest_rows(spark, f"{out_dir}/updates", [TRIP, ORDER, "hour"]))
