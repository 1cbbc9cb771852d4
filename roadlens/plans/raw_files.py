"""From raw CSV files of readings and labels to the modelling dataset."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.labels import attach_labels, duplicate_reports, resolve_first
from roadlens.plans.features import trip_features
from roadlens.schema import FEATURE_COLUMNS, TRIP
from roadlens.sources.labels import read_label_csv
from roadlens.sources.telemetry import read_readings

log = logging.getLogger("roadlens")


def csv_modelling_job(spark: SparkSession, readings_path: str, labels_path: str, out_dir: str) -> DataFrame:
    """Features and label of every labelled trip, from CSV files with header.

    Writes two CSV tables under ``out_dir`` (overwrite): ``dataset``, which is
    returned, and ``repeated_labels``, every report of trips reported more than
    once, sorted by trip and label. A header that differs from the fixed layout
    is an error, and so is a path that matches no file.
    """
    try:
        readings = read_readings(spark, readings_path, fmt="csv")
        feed = read_label_csv(spark, labels_path)
    except AnalysisException:
        log.error("no readable CSV files at %s or %s", readings_path, labels_path)
        raise
    repeated = duplicate_reports(feed).select(TRIP, "label", "src_file", "line_no", "conflict")
    repeated.orderBy(TRIP, "label").write.mode("overwrite").option("header", True).csv(f"{out_dir}/repeated_labels")

    features = trip_features(readings, compat=True).checkpoint()
    labels = resolve_first(feed, with_counts=False)
    dataset = attach_labels(features, labels).select(*FEATURE_COLUMNS, "label")
    path = f"{out_dir}/dataset"
    dataset.write.mode("overwrite").option("header", True).csv(path)
    written = spark.read.schema(dataset.schema).option("header", True).option("enforceSchema", False).csv(path)
    trips, labelled, kept = features.count(), labels.count(), written.count()
    if trips != labelled or kept != trips:
        log.warning("%d trips have features and %d have a label; %d have both", trips, labelled, kept)
    return written
