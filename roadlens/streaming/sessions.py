"""Driving sessions: find out when a trip ends, then look at all of its readings.

A session is a run of one trip's readings with no gap over 30 minutes in event
time. Spark keeps the open sessions of each trip as state: only their first and
last time, however long they are. A timer closes a session once the watermark
has passed its end by the gap, and the session is emitted once. On-time readings
are at most an hour behind their arrival, which is how far the watermark stays
behind, so no reading can come after its session has closed.

What is computed for a closed session comes from the landed readings of the days
it covers. Sessions still open are read from the state, so that the answer at
any moment covers all readings, and nothing has to mark the end of the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from roadlens.functions import clip
from roadlens.schema import SPEED_HIGH, SPEED_LOW, TRIP
from roadlens.sources.stored import read_stored
from roadlens.streaming.dedupe import WATERMARK
from roadlens.streaming.io import batch_folder_writer, reading_stream
from roadlens.streaming.landing import DAY, day_of, land, landed, landed_stream

#: Microseconds without readings after which a session is over.
GAP = 30 * 60 * 10**6

Span = tuple[int, int]
SESSIONS = "bookingID string, session_start timestamp, session_end timestamp"
PROFILES = SESSIONS + ", n_rows bigint, speed_avg double, speed_max double, speed_p50 double"
_STORE = "spark.sql.streaming.stateStore.providerClass"


def merge_spans(spans: Iterable[Span], gap: int = GAP) -> list[Span]:
    """Join spans of time that lie no more than ``gap`` apart."""
    out: list[Span] = []
    for first, last in sorted(spans):
        if out and first - out[-1][1] <= gap:
            out[-1] = out[-1][0], max(out[-1][1], last)
        else:
            out.append((first, last))
    return out


def driving_spans(readings: DataFrame, gap: int = GAP) -> DataFrame:
    """Each trip's stretches of driving within an Arrow batch, as (trip, first, last).

    The state then gets a few rows per trip instead of one per reading.
    """
    def spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.table({TRIP: batch.column(TRIP), "at": batch.column("event_ts").cast(pa.timestamp("us", "UTC"))}).sort_by([(TRIP, "ascending"), ("at", "ascending")])
            trip, at = rows[TRIP].combine_chunks().dictionary_encode(), rows["at"].combine_chunks()
            code, time = trip.indices.to_numpy(), at.cast(pa.int64()).to_numpy()
            new = np.r_[True, (np.diff(code) != 0) | (np.diff(time) > gap)][: len(time)]
            first = np.flatnonzero(new)
            last = np.r_[first[1:], len(time)][: len(first)] - 1
            yield pa.RecordBatch.from_arrays([rows[TRIP].combine_chunks().take(pa.array(first)), at.take(pa.array(first)), at.take(pa.array(last))], [TRIP, "first", "last"])

    return readings.select(TRIP, "event_ts").mapInArrow(spans, f"{TRIP} string, first timestamp, last timestamp")


class SessionTracker(StatefulProcessor):
    """Keeps each trip's open sessions and emits them when they close; times are in microseconds."""

    def __init__(self, gap: int = GAP):
        self.gap = gap

    def init(self, handle) -> None:
        self.handle = handle
        self.open = handle.getListState("open", "first bigint, last bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self._keep(merge_spans([*self._spans(), *((r["first"], r["last"]) for r in rows)], self.gap))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now, spans = timerValues.getCurrentWatermarkInMs(), self._spans()
        self._keep([s for s in spans if self._closes(s) > now])
        return iter([Row(bookingID=key[0], first=s[0], last=s[1]) for s in spans if self._closes(s) <= now])

    def close(self) -> None:
        pass

    def _spans(self) -> list[Span]:
        return [(s[0], s[1]) for s in self.open.get()]

    def _closes(self, span: Span) -> int:
        """The first full millisecond at which no further reading can belong to a session."""
        return (span[1] + self.gap) // 1000 + 1

    def _keep(self, spans: list[Span]) -> None:
        if spans:
            self.open.put(spans)
            self.handle.registerTimer(min(map(self._closes, spans)))
        else:
            self.open.clear()


def _sessions(spans: DataFrame, trip: str, first: str, last: str) -> DataFrame:
    return spans.select(F.col(trip).alias(TRIP), F.timestamp_micros(F.col(first)).alias("session_start"), F.timestamp_micros(F.col(last)).alias("session_end"))


def closed_sessions(readings: DataFrame, gap: int = GAP, watermark: str = WATERMARK) -> DataFrame:
    """Sessions of a stream of on-time readings, each emitted once, when it closes."""
    spans = driving_spans(readings, gap).withWatermark("last", watermark)
    spans = spans.select(TRIP, F.unix_micros("first").alias("first"), F.unix_micros("last").alias("last"), F.col("last").alias("at"))
    closed = spans.groupBy(TRIP).transformWithState(SessionTracker(gap), f"{TRIP} string, first bigint, last bigint", "Append", "EventTime")
    return _sessions(closed, TRIP, "first", "last")


def open_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Sessions that the stream with this checkpoint has not closed yet."""
    state = spark.read.format("statestore").option("stateVarName", "open").load(checkpoint)
    return _sessions(state, f"key.{TRIP}", "list_element.first", "list_element.last")


@contextmanager
def _timers(spark: SparkSession):
    """Let streams that start inside keep their state in RocksDB, which per-trip timers need."""
    before = spark.conf.get(_STORE)
    spark.conf.set(_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_STORE, before)


def session_readings(spark: SparkSession, folder: str, sessions: DataFrame) -> DataFrame:
    """The landed readings of some sessions, with the start and end of the session of each."""
    by_day = sessions.withColumn(DAY, F.explode(F.sequence(day_of("session_start"), day_of("session_end"))))
    days = [r[DAY] for r in by_day.select(DAY).distinct().collect()]
    rows = landed(spark, folder, days).join(by_day, [TRIP, DAY])
    return rows.where(F.col("event_ts").between(F.col("session_start"), F.col("session_end")))


def speed_profiles(rows: DataFrame) -> DataFrame:
    """One row per session with its size and speed, from ``session_readings``."""
    speed = clip("speed", SPEED_LOW, SPEED_HIGH)
    return rows.groupBy(TRIP, "session_start", "session_end").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(speed).alias("speed_avg"), F.max(speed).alias("speed_max"), F.percentile(speed, 0.5).alias("speed_p50"))


def start_sessions(spark: SparkSession, folder: str, out_dir: str, compute: Callable[[DataFrame], DataFrame], available_now: bool = True):
    """Start the query that writes ``compute`` of the readings of each session to ``sessions``, once it has closed."""
    write = batch_folder_writer(f"{out_dir}/sessions")

    def handle(closed: DataFrame, batch_id: int) -> None:
        closed = closed.persist()
        write(compute(session_readings(closed.sparkSession, folder, closed)), batch_id)
        closed.unpersist()

    writer = closed_sessions(landed_stream(spark, folder)).writeStream.outputMode("append").foreachBatch(handle)
    writer = writer.option("checkpointLocation", f"{out_dir}/_checkpoints/sessions")
    with _timers(spark):
        return (writer.trigger(availableNow=True) if available_now else writer).start()


def follow_sessions(spark: SparkSession, stream: DataFrame, out_dir: str, compute: Callable[[DataFrame], DataFrame], schema: str) -> DataFrame:
    """Take in the readings that are there now; returns ``compute`` of every session so far, the open ones as they stand.

    A later run goes on where this one stopped. Late readings are set aside in
    ``quarantine``. Only rows of closed sessions are stored.
    """
    folder = land(stream, out_dir)
    if landed(spark, folder).isEmpty():
        return spark.createDataFrame([], schema)
    start_sessions(spark, folder, out_dir, compute).awaitTermination()
    still_open = open_sessions(spark, f"{out_dir}/_checkpoints/sessions").checkpoint()
    done = read_stored(spark, f"{out_dir}/sessions", schema).drop("batch")
    return done.unionByName(compute(session_readings(spark, folder, still_open)).select(done.columns))


def run_trip_profiles(spark: SparkSession, folder: str, out_dir: str, table: str | None = None) -> DataFrame:
    """The speed profile of every driving session in the readings of ``folder``."""
    return follow_sessions(spark, reading_stream(spark, folder, table), out_dir, speed_profiles, PROFILES)
