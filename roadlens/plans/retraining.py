"""Jobs that train the danger model otherwise: without the travel-time bias, and week by week as labels arrive."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.operators.hot import with_positions
from roadlens.operators.labels import normalized_feed
from roadlens.operators.model import TreeParams, feature_matrix, fit, fit_groups, save_model, score, score_folds
from roadlens.plans.features import trip_features
from roadlens.plans.incremental import utc_date
from roadlens.plans.modelling import artifact, auc_of, best_params, fold_aucs, labelled_features, score_holdout_job
from roadlens.plans.monitoring import BANDS
from roadlens.plans.telemetry import readings
from roadlens.schema import TRIP
from roadlens.session import artifact_dir, table_path, table_version

log = logging.getLogger("roadlens")


def weigh_by_band(trips: DataFrame, bands: int = BANDS) -> DataFrame:
    """Add ``band``, one of equal bands of travel time, and ``weight``, which makes both labels as frequent in every band as among all trips.

    A band that lacks a label can't be balanced; its trips keep weights below one.
    """
    placed = with_positions(trips, [], ["travel_sec", TRIP], "_pos").drop("_chunk")
    counts = placed.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n1"))
    n, n1 = counts.select("n").scalar(), counts.select("n1").scalar()
    banded = placed.withColumn("band", F.floor(bands * (F.col("_pos") - 1) / n).cast("int")).drop("_pos").checkpoint()
    here = banded.groupBy("band", "label").agg(F.count(F.lit(1)).alias("_same"))
    here = here.withColumn("_band", F.sum("_same").over(Window.partitionBy("band")))
    overall = F.when(F.col("label") == 1, n1).otherwise(n - n1) / n
    return banded.join(here, ["band", "label"]).withColumn("weight", overall * F.col("_band") / F.col("_same")).drop("_same", "_band")


def debiased_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on trips weighted so that danger labels no longer follow travel time; return the weights and scores.

    The model is saved beside the final training job's, and both hold-out
    areas under the ROC curve are logged.
    """
    trips = weigh_by_band(labelled_features(spark, data_dir).where(F.col("travel_sec").isNotNull()))
    design = feature_matrix(trips, extra=["travel_sec", "band", "weight"]).checkpoint()
    usual = auc_of(score_holdout_job(spark, data_dir))
    model = fit(design, best_params(spark, data_dir))
    save_model(spark, model, artifact(spark, data_dir, "debiased_model"))
    holdout = score(model, feature_matrix(labelled_features(spark, data_dir, "test")))
    log.info("hold-out ROC-AUC %s without the travel-time bias; %s with it", auc_of(holdout), usual)
    return score(model, design, ["travel_sec", "band", "weight"])


def _week(day: Column) -> Column:
    """The Monday of a date's week, as days since 1970."""
    return F.unix_date(F.trunc(day, "week"))


def weekly_models(rows: DataFrame, feed: DataFrame, params: TreeParams, models_path: str) -> DataFrame:
    """Train at the start of every week on what had arrived by then, and test on the trips that start in the week.

    ``rows`` are readings and ``feed`` is a label feed, both with ``recv_ts``.
    A trip whose readings arrived over several weeks has a feature row as of
    the end of each of them. All these rows are computed in one pass: a
    reading is repeated only for later weeks in which its trip got more. The
    models of all weeks are fitted side by side and written to ``models_path``.
    """
    spark = rows.sparkSession
    rows = rows.where(F.col(TRIP).isNotNull()).withColumn("_week", _week(utc_date("recv_ts")))
    arrived = rows.groupBy(TRIP, "_week").agg(F.min("event_ts").alias("_start"))
    later = Window.partitionBy(TRIP).orderBy("_week")
    begun = arrived.withColumn("_start", F.min("_start").over(Window.partitionBy(TRIP)))
    states = begun.select(TRIP, F.col("_week").alias("as_of"), F.lead("_week").over(later).alias("until"), _week(utc_date("_start")).alias("week")).checkpoint()
    first = F.min_by(F.struct("label", "recv_ts"), F.struct("recv_ts", "src_file", "line_no"))
    labels = normalized_feed(feed).groupBy(TRIP).agg(first.alias("_l")).select(TRIP, F.col("_l.label").alias("label"), F.col("_l.recv_ts").alias("_told")).select(TRIP, "label", _week(utc_date("_told")).alias("told"))
    labelled = states.join(labels, TRIP)

    # A state of a trip stands as a trip of its own; its id begins with the week, ten digits long.
    state_id = F.concat(F.lpad(F.col("as_of").cast("string"), 10, "0"), F.col(TRIP))
    seen = rows.join(labelled.select(TRIP, "as_of"), TRIP).where(F.col("_week") <= F.col("as_of"))
    features = trip_features(seen.withColumn(TRIP, state_id).drop("as_of", "_week", "event_ts", "recv_ts"), compat=True)
    design = feature_matrix(features.join(labelled.withColumn(TRIP, state_id), TRIP), extra=["as_of", "until", "week", "told"]).checkpoint()

    weeks = states.groupBy(F.col("week").alias("fold")).agg(F.count(F.lit(1)).alias("_trips")).select("fold").checkpoint()
    # A state is trained on from the week after it and its label arrived until the week in which the next one arrives.
    first_week, last_week = F.greatest("as_of", "told") + 7, F.coalesce("until", weeks.agg(F.max("fold")).scalar())
    in_use = F.when(first_week <= last_week, F.sequence(first_week, last_week, F.lit(7)))
    train = design.withColumn("fold", F.explode(in_use)).join(weeks, "fold", "left_semi")
    fit_groups(train, "fold", params).write.mode("overwrite").parquet(models_path)
    test = design.where(F.col("until").isNull()).withColumn("fold", F.col("week"))
    models = spark.read.parquet(models_path)
    scored = score_folds(models, test.join(models.select("fold"), "fold", "left_semi"), 1)
    aucs = fold_aucs(scored).select("fold", "auc")
    count = lambda part, name: part.groupBy("fold").agg(F.count(F.lit(1)).alias(f"{name}_trips"), F.count_if(F.col("label") == 1).alias(f"{name}_dangerous"))
    out = weeks.join(count(train, "train"), "fold", "left").join(count(test, "test"), "fold", "left").join(aucs, "fold", "left")
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("train_trips", "train_dangerous", "test_trips", "test_dangerous")]
    return out.select(F.date_from_unix_date("fold").alias("week"), *numbers, "auc")


def weekly_retrain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the model would have done in use if it had been trained anew every week."""
    feed = spark.read.parquet(table_path(data_dir, "label_arrivals"))
    version = table_version(spark, data_dir, "readings", "label_arrivals")
    return weekly_models(readings(spark, data_dir, keep_times=True), feed, TreeParams(), artifact_dir(spark, data_dir, version, "weekly_models"))
