"""Per-second series: clipping, de-duplication, calibration and norms.

Raw readings repeat seconds and carry absurd GPS speeds. The per-second series
collapses them into one row per (trip, second) with clipped speed, and the
calibration removes each phone's mounting offset from the accelerometer using
the seconds in which the trip nearly stands still.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import clip, norm3
from roadlens.operators.windows import whole_trip
from roadlens.schema import (
    ACC_AXES, GYRO_AXES, ORDER, SERIES_MEASURES, SPEED_HIGH, SPEED_LOW, TRIP,
)


def clip_speed(readings: DataFrame, low: float = SPEED_LOW, high: float = SPEED_HIGH,
               column: str = "speed") -> DataFrame:
    """Readings with an id, their speed as read and the clamped speed."""
    return (readings.where(F.col(TRIP).isNotNull())
            .select(TRIP, ORDER, column,
                    clip(column, low, high).alias(f"{column}_clipped")))


# Calibration gate: seconds at or below the trip's 3rd percentile of speed.
CALIBRATION_GATE = "speed"
CALIBRATION_P = 0.03


def per_second_series(readings: DataFrame, measures: Sequence[str] = SERIES_MEASURES,
                      low: float = SPEED_LOW, high: float = SPEED_HIGH,
                      count_col: str | None = "n", by_trip: bool = False) -> DataFrame:
    """One row per (trip, second): means of the measures, speed clipped first.

    Rows without a trip id are dropped; a NULL second is one group per trip.
    By default the rows are hashed on both trip and second, which spreads a
    long trip's rows over many tasks, and the partial aggregate merges
    repeats before the shuffle.

    ``by_trip=True`` hashes the raw rows on the trip alone instead. Later
    trip windows and per-trip aggregates then need no second shuffle: the one
    exchange serves the per-second average, the windows and the trip
    aggregate. Use it only where a trip's rows go to one task anyway (the
    window path for trips of ordinary length). Repeated seconds are rare, and
    a partial average carries a sum and a count per measure, so shuffling raw
    rows moves fewer bytes than shuffling partial aggregates.
    """
    aggs = [F.count(F.lit(1)).alias(count_col)] if count_col else []
    for m in measures:
        value = clip(m, low, high) if m == "speed" else F.col(m)
        aggs.append(F.avg(value).alias(m))
    rows = readings.where(F.col(TRIP).isNotNull())
    if by_trip:
        rows = rows.repartition(TRIP)
    return rows.groupBy(TRIP, ORDER).agg(*aggs)


def trip_percentile(series: DataFrame, column: str, p: float, name: str) -> DataFrame:
    """Exact per-trip percentile of a column (linear interpolation)."""
    return series.groupBy(TRIP).agg(F.percentile(column, p).alias(name))


def calibrate(series: DataFrame, axes: Sequence[str] = ACC_AXES,
              gate: str = CALIBRATION_GATE, p: float = CALIBRATION_P,
              keep_offsets: bool = False) -> DataFrame:
    """Subtract from each axis its trip mean over near-standstill seconds.

    Gate rows are those with ``gate <= percentile(gate, p)`` of their trip.
    The percentile and the means are whole-trip window aggregates, so the
    series is neither joined with itself nor shuffled again.
    """
    w = whole_trip()
    gated = series.withColumn("_gate_limit", F.percentile(gate, p).over(w))
    is_gate = F.col(gate) <= F.col("_gate_limit")
    offsets = {f"{a}_offset": F.avg(F.when(is_gate, F.col(a))).over(w) for a in axes}
    out = gated.withColumns(offsets)
    out = out.withColumns({a: F.col(a) - F.col(f"{a}_offset") for a in axes})
    out = out.drop("_gate_limit")
    return out if keep_offsets else out.drop(*offsets)


def with_norms(df: DataFrame, acc: Sequence[str] = ACC_AXES,
               gyro: Sequence[str] = GYRO_AXES) -> DataFrame:
    """Add acc3d, gyro3d and their product acc3dgyro3d."""
    return (df.withColumn("acc3d", norm3(*acc))
              .withColumn("gyro3d", norm3(*gyro))
              .withColumn("acc3dgyro3d", F.col("acc3d") * F.col("gyro3d")))


def calibrated_series(readings: DataFrame) -> DataFrame:
    """Per-second series with calibrated accelerometer axes and the norms.

    The readings are hashed once on the trip; the per-second average, the
    calibration windows and everything after them reuse that partitioning.
    """
    return with_norms(calibrate(per_second_series(readings, count_col=None, by_trip=True)))
