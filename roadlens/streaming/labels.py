"""Streaming label merge: feed files arrive one after another.

Spark's state store keeps, per trimmed id, the first report (smallest file
name and line number), the number of reports and the labels seen; each
micro-batch logs the ids it changed. Files are taken in name order, so a
kept label is never replaced by a later report.

The conflict list keeps, per (trimmed id, label), the earliest report and
the number of reports; a trip is in conflict once two labels have been seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.labels import normalized_feed
from roadlens.schema import TRIP
from roadlens.streaming.io import label_stream, latest_rows, start_update_log

# Every batch visits all partitions of the state, so a batch for each file would
# make tasks grow with the square of the feed. The result is the same either way.
FILES_PER_BATCH = 1000


def label_state(stream: DataFrame) -> DataFrame:
    feed = normalized_feed(stream)
    return feed.groupBy(TRIP).agg(
        F.min_by("label", F.struct("src_file", "line_no")).alias("label"),
        F.count(F.lit(1)).alias("n_reports"),
        F.min("label").alias("_lo"), F.max("label").alias("_hi"))


def run_label_merge(spark: SparkSession, folder: str, out_dir: str,
                    table: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Merge the label files available in ``folder``; return the label table."""
    stream = label_stream(spark, folder, table, max_files=files_per_batch)
    query = start_update_log(label_state(stream), f"{out_dir}/updates",
                             f"{out_dir}/_checkpoints/labels")
    query.awaitTermination()
    table_now = latest_rows(spark, f"{out_dir}/updates", [TRIP])
    return table_now.select(TRIP, "label", F.col("n_reports").cast("long"),
                            (F.col("_lo") != F.col("_hi")).alias("conflict"))


def report_state(stream: DataFrame) -> DataFrame:
    """Streaming state per (trimmed id, label): its earliest report and count.

    Both are mergeable, so Spark's state store keeps one small row per
    (id, label) value, however many reports arrive.
    """
    feed = normalized_feed(stream)
    return feed.groupBy(TRIP, "label").agg(
        F.min(F.struct("src_file", "line_no")).alias("earliest"),
        F.count(F.lit(1)).alias("n"))


def conflicts_of(state: DataFrame) -> DataFrame:
    """Trips reported with more than one label, from the (id, label) state.

    ``first_*`` is the trip's earliest report; ``conflict_*`` the earliest
    report whose label differs from it; ``n_reports`` counts all reports.
    A trip's list holds one entry per label value seen, so it stays tiny.
    """
    ranked = state.select(TRIP, "n", F.struct("earliest", "label").alias("r"))
    per_trip = ranked.groupBy(TRIP).agg(
        F.min("r").alias("first"), F.count(F.lit(1)).alias("_labels"),
        F.sum("n").alias("n_reports"), F.collect_list("r").alias("_all"))
    contra = F.array_min(F.filter("_all", lambda r: r["label"] != F.col("first.label")))
    return per_trip.where(F.col("_labels") > 1).select(
        TRIP, F.col("first.label").alias("first_label"),
        F.col("first.earliest.src_file").alias("first_file"),
        F.col("first.earliest.line_no").cast("long").alias("first_line"),
        contra["label"].alias("conflict_label"),
        contra["earliest"]["src_file"].alias("conflict_file"),
        contra["earliest"]["line_no"].cast("long").alias("conflict_line"),
        F.col("n_reports").cast("long"))


def run_label_conflicts(spark: SparkSession, folder: str, out_dir: str,
                        table: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Follow the label files of ``folder``; return the trips in conflict so far."""
    stream = label_stream(spark, folder, table, max_files=files_per_batch)
    query = start_update_log(report_state(stream), f"{out_dir}/updates",
                             f"{out_dir}/_checkpoints/reports")
    query.awaitTermination()
    return conflicts_of(latest_rows(spark, f"{out_dir}/updates", [TRIP, "label"]))
