"""Label jobs: resolve the feed, merge it with trips, split and fold.

The label feed arrives as CSV lines with their file name and line number;
ids may carry white space, repeat (sometimes with another label) or lack a
label. These jobs resolve it into one label per trip and report what the
merge with the trips seen in readings keeps and loses.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.labels import (
    attach_labels, class_balance as class_balance_of, coverage, duplicate_reports,
    merge_report as merge_report_of, normalized_feed, resolve_consistent, resolve_first,
    trips_of,
)
from roadlens.operators.splits import stratified_folds, stratified_split as split_of
from roadlens.plans.telemetry import SPLIT_TABLES, readings
from roadlens.schema import TRIP
from roadlens.session import table_path, work_dir
from roadlens.sources.labels import read_label_feed

log = logging.getLogger("roadlens")

FEED_TABLES = {"train": "trip_labels", "test": "trip_labels_holdout"}


def label_feed(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """The raw label feed table of a split."""
    return read_label_feed(spark, table_path(data_dir, FEED_TABLES[split]))


def resolved_labels(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """One label per trimmed id: its first non-null report in feed order."""
    return resolve_first(label_feed(spark, data_dir, split), with_counts=False).select(
        TRIP, "label")


def labelled_trips(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Trips seen in readings with their resolved label and reading count."""
    trips = trips_of(readings(spark, data_dir, SPLIT_TABLES[split]))
    return attach_labels(trips, resolved_labels(spark, data_dir, split))


def label_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First report per trip in feed order, with the number of reports."""
    return resolve_first(label_feed(spark, data_dir)).select(TRIP, "label", "n_reports")


def label_consistent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose reports all agree, with that label."""
    return resolve_consistent(label_feed(spark, data_dir))


def duplicate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report of trips reported more than once, conflicts flagged."""
    return duplicate_reports(label_feed(spark, data_dir))


def join_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips present in both readings and the resolved labels."""
    return labelled_trips(spark, data_dir).select(TRIP, "n_readings", "label")


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips without label and labels without readings."""
    trips = trips_of(readings(spark, data_dir))
    label_ids = normalized_feed(label_feed(spark, data_dir)).select(TRIP)
    return coverage(trips, label_ids)


def merge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts kept and lost by the merge of trips with labels, and the mismatch flag."""
    return merge_report_of(trips_of(readings(spark, data_dir)), label_feed(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled trips per class and their share."""
    return class_balance_of(labelled_trips(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str, test_share: float = 0.3,
                     seed: int = 1021) -> DataFrame:
    """Resolved ids with split 'train' or 'test', class balance kept."""
    return split_of(resolved_labels(spark, data_dir), test_share, seed).select(
        TRIP, "label", "split")


def stratified_fold(spark: SparkSession, data_dir: str, k: int = 5,
                    seed: int = 1021) -> DataFrame:
    """Resolved ids with a cross-validation fold 0..k-1, class balance kept."""
    return stratified_folds(resolved_labels(spark, data_dir), k, seed).select(
        TRIP, "label", "fold")


def split_balance(split: DataFrame) -> DataFrame:
    """Per split: size, positives, negatives, positive rate and pos/neg ratio."""
    out = split.groupBy("split").agg(F.count(F.lit(1)).alias("n"),
                                     F.count_if(F.col("label") == 1).alias("positives"),
                                     F.count_if(F.col("label") == 0).alias("negatives"))
    return out.select("split", "n", "positives", "negatives",
                      (F.col("positives") / F.col("n")).alias("pos_rate"),
                      F.try_divide(F.col("positives"), F.col("negatives").cast("double"))
                      .alias("pos_neg_ratio"))


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts of the training and test parts of the stratified split."""
    return split_balance(stratified_split(spark, data_dir))


def label_ingest_job(spark: SparkSession, data_dir: str, split: str = "train",
                     out_dir: str | None = None) -> DataFrame:
    """Resolve a split's label feed and write the label table (overwrite).

    Logs the row counts before and after removing repeats. The ids that occur
    more than once are written in full as a table beside the labels
    (``<split>_repeated``: id and number of reports), so the list stays
    distributed however long it is; the log names that table and its size.
    """
    feed = label_feed(spark, data_dir, split)
    labels = resolve_first(feed, with_counts=False).select(TRIP, "label")
    base = out_dir or work_dir(spark, "labels", source=data_dir)
    path = f"{base}/{split}"
    labels.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    repeated = normalized_feed(feed, keep_null_labels=True).groupBy(TRIP).agg(
        F.count(F.lit(1)).alias("n_reports")).where(F.col("n_reports") > 1)
    repeated_path = f"{base}/{split}_repeated"
    repeated.write.mode("overwrite").parquet(repeated_path)
    log.info("label feed %s: %d rows read, %d trips kept; %d ids reported more than once "
             "(listed in %s)", split, feed.count(), written.count(),
             spark.read.parquet(repeated_path).count(), repeated_path)
    return written
