"""Score a driving session with the saved model when it closes.

The features need each session's rows in order, which a stream can't give. They
are computed in one go from the landed readings of the sessions that a
micro-batch closes (see ``sessions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.model import feature_matrix, load_model, score
from roadlens.operators.trees import Trees
from roadlens.plans.features import trip_features
from roadlens.schema import READING_COLUMNS, TRIP
from roadlens.streaming.io import reading_stream
from roadlens.streaming.sessions import SESSIONS, follow_sessions

SCORES = SESSIONS + ", score double"


def score_sessions(rows: DataFrame, model: Trees) -> DataFrame:
    """One score per session, as if each were a trip of its own; ``rows`` are readings with their session."""
    session = F.to_json(F.struct(F.col(TRIP).alias("trip"), F.unix_micros("session_start").alias("start"), F.unix_micros("session_end").alias("end")))
    features = trip_features(rows.select(session.alias(TRIP), *READING_COLUMNS[1:]), compat=True)
    scored = score(model, feature_matrix(features.withColumn("label", F.lit(0.0))))
    key = F.from_json(TRIP, "trip string, start bigint, end bigint")
    return scored.select(key.alias("key"), "score").select(
        F.col("key.trip").alias(TRIP), F.timestamp_micros("key.start").alias("session_start"), F.timestamp_micros("key.end").alias("session_end"), "score")


def run_stream_score(spark: SparkSession, folder: str, out_dir: str, model_path: str, table: str | None = None) -> DataFrame:
    """The score of every driving session in the readings of ``folder``."""
    model = load_model(spark, model_path)
    return follow_sessions(spark, reading_stream(spark, folder, table), out_dir, lambda rows: score_sessions(rows, model), SCORES)
