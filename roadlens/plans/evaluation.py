"""Evaluation jobs over scored trips.

Until a model has scored the trips, these jobs use a transparent baseline
risk score: the share of a trip's readings faster than 20 m/s. The metrics
themselves take any DataFrame of (trip, label, score).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import metrics
from roadlens.operators.labels import attach_labels
from roadlens.plans.labels import resolved_labels
from roadlens.plans.telemetry import feature_table, readings
from roadlens.schema import TRIP

FAST = 20.0  # m/s; readings above it count toward the baseline risk score


def speed_share_scores(raw: DataFrame, fast: float = FAST) -> DataFrame:
    """Per trip: share of reading rows with speed above ``fast`` (NULL is not)."""
    above = F.when(F.col("speed") > fast, 1.0).otherwise(0.0)
    return raw.where(F.col(TRIP).isNotNull()).groupBy(TRIP).agg(F.avg(above).alias("score"))


def scored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled trips of the training split with the baseline score."""
    scores = speed_share_scores(readings(spark, data_dir))
    return scores.join(resolved_labels(spark, data_dir), TRIP)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points (threshold, fpr, tpr) at every distinct baseline score."""
    return metrics.roc_curve(scored_trips(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC of the baseline score, ties counted half."""
    return metrics.roc_auc(scored_trips(spark, data_dir))


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC-AUC of the baseline score over 1000 score bins."""
    return metrics.roc_auc_binned(scored_trips(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 and accuracy of the baseline score cut at 0.5."""
    return metrics.binary_metrics(scored_trips(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """True against predicted label of the baseline score cut at 0.5."""
    return metrics.confusion_matrix(scored_trips(spark, data_dir))


def travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled trips with travel_sec, the largest non-null second of the trip."""
    trips = (readings(spark, data_dir).where(F.col(TRIP).isNotNull())
             .groupBy(TRIP).agg(F.max("second").alias("travel_sec")))
    return attach_labels(trips, resolved_labels(spark, data_dir))


def trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled trips with travel time within three standard deviations of the mean."""
    kept = metrics.trim_outliers(travel_times(spark, data_dir), "travel_sec", 3.0)
    return kept.select(TRIP, "label", "travel_sec")


def trimmed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class density histogram (20 bins) of travel time after trimming."""
    kept = metrics.trim_outliers(travel_times(spark, data_dir), "travel_sec", 3.0)
    return metrics.class_histogram(kept, "travel_sec", "label", bins=20)


# The ten features whose class distributions the original notebook plots, its
# top ten by split count, in its order.
PLOTTED_FEATURES = ["travel_sec", "accz_std", "accx_max", "accy_max", "disp_sub_t5_90perc",
                    "speed_med", "speed_avg", "speed_max", "speed_std", "accz_max"]


def feature_histograms(spark: SparkSession, data_dir: str,
                       features: list[str] = PLOTTED_FEATURES) -> DataFrame:
    """Per-class density histograms (20 bins) of each plotted feature.

    Labelled training trips' feature rows (quirks kept, as the model sees
    them); each feature is trimmed to three standard deviations on its own.
    These are the data behind the notebook's per-class distribution plots.
    """
    labelled = attach_labels(feature_table(spark, data_dir, "train"),
                             resolved_labels(spark, data_dir))
    return metrics.trimmed_class_histograms(labelled, features, "label", bins=20, k=3.0)
