"""Jobs that use and watch the released model on hold-out trips.

All of them load the model that the final training job saved; they train one
only where none was ever saved.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.hot import with_positions
from roadlens.operators.labels import normalized_feed
from roadlens.operators.metrics import binary_metrics, confusion_matrix, cut_counts, grouped_auc
from roadlens.plans.labels import label_feed
from roadlens.plans.modelling import artifact, auc_of, score_holdout_job, training_scores, trip_scores
from roadlens.plans.telemetry import readings
from roadlens.schema import TRIP

log = logging.getLogger("roadlens")

WARN_ABOVE = 0.5  # a trip scored above it counts as dangerous
BANDS = 5  # travel-time bands of equal size


def _trip_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hold-out trip with the time of its earliest reading."""
    rows = readings(spark, data_dir, "readings_holdout", keep_times=True)
    return rows.where(F.col(TRIP).isNotNull()).groupBy(TRIP).agg(F.min("event_ts").alias("started"))


def model_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and ROC point of the saved model at every hold-out score.

    Writes the two-by-two matrix at the cut 0.5 beside the scores.
    """
    scored = score_holdout_job(spark, data_dir)
    confusion_matrix(scored, cut=WARN_ABOVE).write.mode("overwrite").parquet(
        artifact(spark, data_dir, "confusion_test"))
    at_cut = binary_metrics(scored, cut=WARN_ABOVE).first()
    log.info("hold-out ROC-AUC %s, F1 %s, accuracy %s", auc_of(scored), at_cut["f1"], at_cut["accuracy"])
    return cut_counts(scored)


def unreported_danger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out trips that nobody reported as dangerous, the riskiest first.

    ``feedback`` tells trips that were called safe from those without any
    label. The list is written as a table (overwrite).
    """
    feed = normalized_feed(label_feed(spark, data_dir, "test"))
    reports = feed.groupBy(TRIP).agg(F.bool_or(F.col("label") == 1).alias("_danger"),
                                     F.bool_or(F.col("label") == 0).alias("_safe"))
    trips = _trip_starts(spark, data_dir).join(reports, TRIP, "left")
    trips = trips.where(~F.coalesce("_danger", F.lit(False))).join(trip_scores(spark, data_dir), TRIP)
    ranked = with_positions(trips.withColumn("_risk", -F.col("score")), [], ["_risk", TRIP], "rank")
    path = artifact(spark, data_dir, "unreported_danger")
    ranked.select(TRIP, "started", F.when(F.col("_safe"), "safe").otherwise("none").alias("feedback"),
                  "score", (F.col("score") > WARN_ABOVE).alias("warn"), "rank").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of a trip's start: share of trips scored as dangerous, against the training trips' share."""
    above = F.count_if(F.col("score") > WARN_ABOVE)
    scores = trip_scores(spark, data_dir)  # makes sure that there are training scores
    usual = training_scores(spark, data_dir).agg(above / F.count("score")).scalar()
    day = F.date_from_unix_date(F.floor(F.unix_seconds("started") / 86400).cast("int"))
    days = _trip_starts(spark, data_dir).join(scores, TRIP).groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("trips"), above.alias("trips_above"))
    days = days.withColumns({"share": F.col("trips_above") / F.col("trips"), "training_share": usual})
    return days.withColumn("drift", F.col("share") - F.col("training_share"))


def travel_time_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rate, mean score and ROC-AUC within five equal bands of travel time.

    Labels and scores that rise with the band while the area within each band
    stays near one half follow the length of a trip, not its driving.
    """
    seconds = readings(spark, data_dir, "readings_holdout").groupBy(TRIP).agg(F.max("second").alias("travel_sec"))
    trips = score_holdout_job(spark, data_dir).join(seconds.where(F.col("travel_sec").isNotNull()), TRIP)
    placed = with_positions(trips, [], ["travel_sec", TRIP], "_pos")
    n = placed.agg(F.count(F.lit(1))).scalar()
    banded = placed.withColumn("band", F.floor(BANDS * (F.col("_pos") - 1) / n).cast("int"))
    bands = banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("trips"), F.min("travel_sec").alias("travel_from"), F.max("travel_sec").alias("travel_to"),
        F.avg("label").alias("label_rate"), F.avg("score").alias("score_avg"))
    return bands.join(grouped_auc(banded, "band"), "band")
