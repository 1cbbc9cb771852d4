"""Streaming jobs over a data folder: the tables are read as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.plans.labels import resolved_labels
from roadlens.plans.modelling import artifact, model_path, saved_model
from roadlens.plans.telemetry import readings
from roadlens.session import is_folder, table_path, table_version, work_dir
from roadlens.streaming.alerts import run_danger_alerts, train_window_model
from roadlens.streaming.dedupe import run_stream_dedupe
from roadlens.streaming.labelled import follow_tables
from roadlens.streaming.labels import run_label_conflicts, run_label_merge
from roadlens.streaming.scoring import run_stream_score
from roadlens.streaming.sessions import run_trip_profiles


def _progress(spark: SparkSession, data_dir: str, job: str, table: str) -> str:
    """Where a job keeps its state and output.

    A table stored as a folder grows by new files, which the next run goes on
    with. A table that is one file only changes by being written anew, and then
    the job starts afresh.
    """
    growing = is_folder(spark, table_path(data_dir, table))
    return work_dir(spark, job, "parts" if growing else table_version(spark, data_dir, table), source=data_dir)


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second series of on-time readings, built as a stream."""
    return run_stream_dedupe(spark, data_dir, _progress(spark, data_dir, "stream_dedupe", "readings"),
                             table="readings")


def stream_label_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label table merged from the label feed read as a stream."""
    return run_label_merge(spark, data_dir, work_dir(spark, "stream_label_merge", source=data_dir),
                           table="trip_labels")


def stream_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose label reports disagree, kept up to date as feed files stream in."""
    return run_label_conflicts(spark, data_dir,
                               work_dir(spark, "stream_label_conflicts", source=data_dir),
                               table="trip_labels")


def stream_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """A speed profile of every driving session, written when the session closes."""
    return run_trip_profiles(spark, data_dir, _progress(spark, data_dir, "stream_trip_profile", "readings"), table="readings")


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved model's score of every driving session, written when the session closes."""
    saved_model(spark, data_dir)
    return run_stream_score(spark, data_dir, _progress(spark, data_dir, "stream_score", "readings"), model_path(spark, data_dir), table="readings")


def stream_labelled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling dataset as it grows: training trips join it when their label arrives."""
    progress = _progress(spark, data_dir, "stream_labelled_trips", "readings")
    if not is_folder(spark, table_path(data_dir, "label_arrivals")):
        progress += "/" + table_version(spark, data_dir, "label_arrivals")
    return follow_tables(spark, data_dir, progress, "readings", "label_arrivals")


def stream_danger_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of hold-out trips for every five minutes under way, by a model of such windows of labelled trips."""
    model = train_window_model(spark, readings(spark, data_dir, keep_times=True), resolved_labels(spark, data_dir), artifact(spark, data_dir, "window_model"))
    table = "readings_holdout"
    return run_danger_alerts(spark, data_dir, _progress(spark, data_dir, "stream_danger_alerts", table), model, table=table)
