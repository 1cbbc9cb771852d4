"""Score driving every five minutes while a trip is under way.

Each closed five-minute window of a trip gets one row, scored from its own
readings alone. The model learns from such windows of labelled training trips.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import clip, norm3
from roadlens.operators.labels import attach_labels
from roadlens.operators.model import TreeParams, fit, load_model, save_model, score
from roadlens.operators.trees import Trees
from roadlens.schema import SPEED_HIGH, SPEED_LOW, TRIP
from roadlens.sources.stored import read_stored
from roadlens.streaming.dedupe import WATERMARK, unusable
from roadlens.streaming.io import reading_stream, start_append
from roadlens.streaming.landing import DAY, day_of, land, landed, landed_stream

ALERTS = "bookingID string, window_start timestamp, n_rows bigint, score double, alert boolean"
WINDOW = "5 minutes"
ALERT_ABOVE = 0.5
PARAMS = TreeParams(max_depth=4, learning_rate=0.1, rounds=60)


def window_rows(readings: DataFrame) -> DataFrame:
    """One row per trip and five-minute window: its size and a few measures of its driving.

    Every measure is rounded, so that the order in which readings are added up
    cannot change a score.
    """
    speed = clip("speed", SPEED_LOW, SPEED_HIGH)
    force, turn = norm3("accx", "accy", "accz"), norm3("gyrox", "gyroy", "gyroz")
    measures = [F.avg(speed), F.max(speed), F.stddev_samp(speed), F.stddev_samp(force), F.max(force), F.min("accy"),
                F.stddev_samp("accx"), F.stddev_samp("accy"), F.stddev_samp("accz"), F.avg(turn), F.max(turn), F.stddev_samp("bearing")]
    grouped = readings.where(~unusable()).groupBy(TRIP, F.window("event_ts", WINDOW)).agg(
        F.count(F.lit(1)).alias("n_rows"), F.array(*[F.round(m, 6) for m in measures]).alias("raw_features"))
    return grouped.select(TRIP, F.col("window.start").alias("window_start"), "n_rows", "raw_features")


def train_window_model(spark: SparkSession, readings: DataFrame, labels: DataFrame, path: str) -> Trees:
    """The model saved at ``path``; only if there is none, train it on the windows of labelled trips."""
    try:
        return load_model(spark, path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    windows = attach_labels(window_rows(readings), labels).checkpoint()
    save_model(spark, fit(windows, PARAMS), path)
    return load_model(spark, path)


def window_alerts(stream: DataFrame, model: Trees) -> DataFrame:
    """Scored windows; on a stream, each is emitted once, when the watermark passes its end."""
    rows = window_rows(stream.withWatermark("event_ts", WATERMARK)).withColumn("label", F.lit(None))
    scored = score(model, rows, ["window_start", "n_rows"])
    return scored.select(TRIP, "window_start", "n_rows", "score", (F.col("score") > ALERT_ABOVE).alias("alert"))


def run_danger_alerts(spark: SparkSession, folder: str, out_dir: str, model: Trees, table: str | None = None) -> DataFrame:
    """Take in the readings available in ``folder``; return every window so far, the open ones as they stand.

    Windows are stored once they have closed. Those of the last hour are still
    open; they start after every stored one, so they are scored from the landed
    readings taken since. Late readings and those without trip id go to
    ``quarantine`` under ``out_dir``. A later run goes on where this one stopped.
    """
    readings = land(reading_stream(spark, folder, table), out_dir)
    if landed(spark, readings).isEmpty():
        return spark.createDataFrame([], ALERTS)
    path = f"{out_dir}/alerts"
    start_append(window_alerts(landed_stream(spark, readings), model), path, f"{out_dir}/_checkpoints/alerts").awaitTermination()
    closed = read_stored(spark, path, ALERTS)
    rows = landed(spark, readings)
    since = closed.agg((F.max("window_start") + F.expr(f"INTERVAL {WINDOW}")).alias("t")).select("t", day_of("t").alias("day")).first()
    if since["t"] is not None:
        rows = rows.where((F.col(DAY) >= since["day"]) & (F.col("event_ts") >= since["t"]))
    return closed.unionByName(window_alerts(rows, model))
