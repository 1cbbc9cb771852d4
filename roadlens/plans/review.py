"""Jobs for people who review single trips: when a driver was harsh, and which labels to doubt."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.operators.hot import group_percentiles
from roadlens.operators.model import TreeParams, credits, feature_matrix, fit_many, node_means, score, training_rows
from roadlens.operators.splits import stratified_folds
from roadlens.operators.trees import Trees
from roadlens.plans.features import per_second_steps
from roadlens.plans.modelling import FOLDS, SEED, kept_features, labelled_features, saved_model
from roadlens.plans.telemetry import readings
from roadlens.schema import MODEL_FEATURES, ORDER, TRIP
from roadlens.session import work_dir

HARSH_P = 0.99  # a second is harsh if its force is above this share of all seconds of all trips


def harsh_moments(rows: DataFrame, p: float = HARSH_P) -> DataFrame:
    """One row per stretch of successive harsh seconds of a trip, with its time, peak force and speeds.

    ``rows`` are readings with ``event_ts``. The force is the length of the
    calibrated acceleration. One limit holds for all trips. It is the exact
    percentile, found by rank, so no task holds all seconds.
    """
    seconds = per_second_steps(rows.drop("event_ts", "recv_ts")).where(F.col(ORDER).isNotNull())
    seconds = seconds.select(TRIP, ORDER, "seq", "speed", F.col("acc3d").alias("force")).checkpoint()
    limit = group_percentiles(seconds.select(F.lit(0).alias("all"), "force"), {"cut": ("force", p)}, key="all").first()
    harsh = seconds.where(F.col("force") > F.lit(limit["cut"] if limit else None).cast("double"))
    nth = F.row_number().over(Window.partitionBy(TRIP).orderBy("seq"))
    moments = harsh.withColumn("stretch", F.col("seq") - nth).groupBy(TRIP, "stretch").agg(
        F.min(ORDER).alias("from_second"), F.max(ORDER).alias("to_second"), F.count(F.lit(1)).alias("n_rows"),
        F.max("force").alias("peak"), F.min_by("speed", "seq").alias("speed_from"), F.max_by("speed", "seq").alias("speed_to"))
    begun = rows.select(TRIP, F.col(ORDER).alias("from_second"), "event_ts").join(moments.select(TRIP, "from_second"), [TRIP, "from_second"], "left_semi")
    begun = begun.groupBy(TRIP, "from_second").agg(F.min("event_ts").alias("started"))
    return moments.join(begun, [TRIP, "from_second"]).select(
        TRIP, "from_second", "to_second", "n_rows", "started", "peak", "speed_from", "speed_to")


def harsh_moments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The moments of hardest braking, accelerating and swerving in every training trip."""
    return harsh_moments(readings(spark, data_dir, keep_times=True))


def audit_labels(labelled: DataFrame, params: TreeParams = TreeParams(), k: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Score each labelled trip by a model that has not seen it, and doubt labels that the score contradicts.

    A label is doubtful if the trip scores at least as high as the mean
    dangerous trip though reported safe, or at most as high as the mean safe
    trip though reported dangerous. Without both classes in the other folds a
    trip has no score and stands undoubted.
    """
    spark = labelled.sparkSession
    design = feature_matrix(stratified_folds(labelled, k, seed), extra=["fold"]).checkpoint()
    sizes = {(r["fold"], int(r["label"])): r["count"] for r in design.groupBy("fold", "label").count().collect()}
    usable = [f for f in range(k) if all(any(n for (g, y), n in sizes.items() if g != f and y == label) for label in (0, 1))]
    scored = [design.where(~F.col("fold").isin(usable)).select(TRIP, F.col("label").cast("int").alias("label"), "fold", F.lit(None).cast("double").alias("score"))]
    for r in (fit_many(spark, training_rows(design, "fold"), [params], usable).collect() if usable else []):  # one model for each fold
        scored.append(score(Trees.unpack(bytes(r["model"])), design.where(F.col("fold") == r["fold"]), ["fold"]))
    trips = reduce(DataFrame.unionByName, scored).checkpoint()
    means = trips.agg(*[F.avg(F.when(F.col("label") == y, F.col("score"))).alias(f"m{y}") for y in (0, 1)]).first()
    m0, m1 = (F.lit(means[c]).cast("double") for c in ("m0", "m1"))
    against = F.when(F.col("label") == 0, F.col("score") >= m1).otherwise(F.col("score") <= m0)
    return trips.select(TRIP, "label", "fold", "score", F.coalesce(against, F.lit(False)).alias("doubtful"))


def label_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the labels of training trips, and write the doubtful ones as a table for review."""
    audited = audit_labels(labelled_features(spark, data_dir)).checkpoint()
    audited.where("doubtful").write.mode("overwrite").parquet(work_dir(spark, "label_audit", source=data_dir))
    return audited


def score_reasons(model: Trees, trained_on: DataFrame, trips: DataFrame) -> DataFrame:
    """What every feature did to every trip's danger score, the strongest first.

    ``trained_on`` and ``trips`` are design matrices. ``base`` is where the
    mean training trip stands; it and a trip's contributions, all in log-odds
    of danger, add up to the trip's score. A feature that no tree tests on the
    trip's way contributes nothing.
    """
    means = node_means(model, trained_on)
    found = credits(model, means, trips)
    each = [F.struct(F.lit(f).alias("feature"), F.col("credits")[i].alias("contribution")) for i, f in enumerate(MODEL_FEATURES)]
    strongest = F.array_sort(F.transform(F.array(*each), lambda r: F.struct((-F.abs(r["contribution"])).alias("_size"), r["feature"].alias("feature"), r["contribution"].alias("contribution"))))
    ranked = found.select(TRIP, "score", F.posexplode(strongest).alias("at", "r"))
    return ranked.select(TRIP, "r.feature", "score", F.lit(float(means[:, 0].sum())).alias("base"), "r.contribution", (F.col("at") + 1).cast("int").alias("rank"))


def score_reasons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features behind the saved model's score of every hold-out trip."""
    model = saved_model(spark, data_dir)
    trips = kept_features(spark, data_dir, "test").where(F.col(TRIP).isNotNull()).withColumn("label", F.lit(None))
    return score_reasons(model, feature_matrix(labelled_features(spark, data_dir)), feature_matrix(trips))
