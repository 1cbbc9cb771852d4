"""Smooth GPS speed with a Kalman filter, a trip's rows spread over many tasks.

The filter carries an estimate x with variance p. Written as p = a/c and
x = b/c, each step is linear in (a, b, c): time adds to a, and a measured speed
z turns (a, b, c) into (a, b + a z, a + c). The steps of a whole run of rows
then shrink to a few numbers. So the rows are sorted into chunks, every chunk
sums up its last trip, and the chunk after it starts from the right state,
however long the trip is. (1, 0, 0) stands for nothing measured yet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.hot import CHUNK
from roadlens.schema import ORDER, SPEED_HIGH, SPEED_LOW, TRIP
from roadlens.session import shared_dir

UNSEEN = (1.0, 0.0, 0.0)
SUMMARY = f"{CHUNK} int, {TRIP} string, first double, last double, steps array<double>"


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in (CHUNK, TRIP, ORDER, "speed_seen")))


def _sum_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The steps of a chunk's last trip: what becomes of a = 1, of c = 1, and of b = 1."""
    trip = chunk = None
    for chunk, name, second, z in _rows(batches):
        if name != trip:
            trip, first, last = name, second, second
            a1, b1, c1, a3, b3, c3, w = 1.0, 0.0, 0.0, 0.0, 0.0, 1.0, 1.0
        a1, a3, last = a1 + (second - last) * c1, a3 + (second - last) * c3, second
        if z is not None:
            b1, c1, b3, c3 = b1 + a1 * z, c1 + a1, b3 + a3 * z, c3 + a3
            size = c1 + c3
            a1, b1, c1, a3, b3, c3, w = (v / size for v in (a1, b1, c1, a3, b3, c3, w))
    if chunk is not None:
        yield pa.RecordBatch.from_pydict({CHUNK: pa.array([chunk], pa.int32()), TRIP: [trip], "first": [first], "last": [last],
                                          "steps": [[a1, b1, c1, a3, b3, c3, w]]})


def _starts(summaries: list) -> dict[int, tuple]:
    """For each chunk: the trip that the one before ended in, its last second and its state."""
    starts, before = {}, (None, 0.0, UNSEEN)
    for s in summaries:
        starts[s[CHUNK]] = before
        trip, last, (a, b, c) = before
        a, b, c = (a + (s["first"] - last) * c, b, c) if trip == s[TRIP] else UNSEEN
        a1, b1, c1, a3, b3, c3, w = s["steps"]
        a, b, c = a * a1 + c * a3, a * b1 + b * w + c * b3, a * c1 + c * c3
        before = s[TRIP], s["last"], (a / c, b / c, 1.0) if c else UNSEEN
    return starts


def kalman_speed(readings: DataFrame) -> DataFrame:
    """One row per (trip, second): mean plausible speed, its estimate and the estimate's variance.

    Rows without trip or second are left out. Speeds outside [0, 83.34] m/s
    count as not measured; the estimate then stands and its variance grows.
    Both are NULL before a trip's first measured speed.
    """
    spark = readings.sparkSession
    shared_dir(spark)
    plausible = F.when(F.col("speed").between(SPEED_LOW, SPEED_HIGH), F.col("speed"))
    series = (readings.where(F.col(TRIP).isNotNull() & F.col(ORDER).isNotNull())
              .groupBy(TRIP, ORDER).agg(F.avg(plausible).alias("speed_seen")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (series.repartitionByRange(parts, TRIP, ORDER).sortWithinPartitions(TRIP, ORDER)
              .withColumn(CHUNK, F.spark_partition_id()).checkpoint())
    # One row per partition, whatever the number of readings.
    starts = _starts(ranged.mapInArrow(_sum_up, SUMMARY).orderBy(CHUNK).collect())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trip = None
        for batch in batches:
            estimates, variances = [], []
            for chunk, name, second, z in _rows([batch]):
                if trip is None:
                    trip, last, (p, x, known) = starts[chunk]
                if name != trip:
                    trip, last, (p, x, known) = name, second, UNSEEN
                p, last = p + (second - last) * known, second
                if z is not None:
                    p, x, known = (p / (p + 1), x + p / (p + 1) * (z - x), 1.0) if known else (1.0, z, 1.0)
                estimates.append(x if known else None)
                variances.append(p if known else None)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in (TRIP, ORDER, "speed_seen")), pa.array(estimates, pa.float64()), pa.array(variances, pa.float64())],
                [TRIP, ORDER, "speed_seen", "speed_est", "speed_var"])

    return ranged.mapInArrow(run, f"{TRIP} string, {ORDER} double, speed_seen double, speed_est double, speed_var double")
