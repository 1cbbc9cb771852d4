"""Label resolution and the merge of trips with labels.

Ids are compared after trimming surrounding white space and NULL labels are
ignored. A trip reported several times keeps its first report in feed order
(file name, then line number); the stricter policy drops trips whose reports
disagree. Every resolution is one grouped aggregate with a partial
(map-side) step, so an id reported very often does not load one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import trimmed
from roadlens.schema import TRIP

FEED_ORDER = ("src_file", "line_no")


def normalized_feed(feed: DataFrame, keep_null_labels: bool = False) -> DataFrame:
    """Feed rows with trimmed ids; rows with NULL label dropped unless kept."""
    out = feed.withColumn(TRIP, trimmed(TRIP)).where(F.col(TRIP).isNotNull())
    return out if keep_null_labels else out.where(F.col("label").isNotNull())


def resolve_first(feed: DataFrame, with_counts: bool = True) -> DataFrame:
    """One row per trimmed id: label of its first report in feed order.

    Adds ``n_reports`` (non-null reports) and ``src_file`` of the winning row.
    ``min_by`` over (file, line) is a declarative aggregate, so repeats of one
    id are merged before the shuffle.
    """
    first = F.min_by(F.struct("label", "src_file"), F.struct(*FEED_ORDER))
    aggs = [first.alias("_first")]
    if with_counts:
        aggs.append(F.count(F.lit(1)).alias("n_reports"))
    out = normalized_feed(feed).groupBy(TRIP).agg(*aggs)
    cols = [TRIP, F.col("_first.label").alias("label")]
    if with_counts:
        cols.append("n_reports")
    return out.select(*cols, F.col("_first.src_file").alias("src_file"))


def resolve_consistent(feed: DataFrame) -> DataFrame:
    """One row per trimmed id whose non-null labels all agree."""
    out = normalized_feed(feed).groupBy(TRIP).agg(F.min("label").alias("label"),
                                                  F.max("label").alias("_hi"))
    return out.where(F.col("label") == F.col("_hi")).select(TRIP, "label")


def duplicate_reports(feed: DataFrame) -> DataFrame:
    """Every row of ids reported two or more times, with count and conflict flag."""
    rows = normalized_feed(feed, keep_null_labels=True)
    per_id = (rows.groupBy(TRIP)
              .agg(F.count(F.lit(1)).alias("n"),
                   (F.min("label") != F.max("label")).alias("conflict"))
              .where(F.col("n") >= 2))
    return (rows.join(per_id, TRIP)
            .select(TRIP, "label", "src_file", "line_no", "n",
                    F.coalesce(F.col("conflict"), F.lit(False)).alias("conflict")))


def trips_of(readings: DataFrame) -> DataFrame:
    """Distinct trip ids of readings with their number of reading rows."""
    return (readings.where(F.col(TRIP).isNotNull())
            .groupBy(TRIP).agg(F.count(F.lit(1)).alias("n_readings")))


def attach_labels(trips: DataFrame, labels: DataFrame) -> DataFrame:
    """Trips that have a resolved label (inner join on the exact id text)."""
    return trips.join(labels.select(TRIP, "label"), TRIP, "inner")


def coverage(trips: DataFrame, label_ids: DataFrame) -> DataFrame:
    """Ids on exactly one side: ``no_label`` trips and ``no_readings`` labels."""
    left = trips.select(TRIP).withColumn("_t", F.lit(True))
    right = label_ids.select(TRIP).distinct().withColumn("_l", F.lit(True))
    both = left.join(right, TRIP, "full_outer")
    side = F.when(F.col("_l").isNull(), F.lit("no_label")).when(
        F.col("_t").isNull(), F.lit("no_readings"))
    return both.select(TRIP, side.alias("side")).where(F.col("side").isNotNull())


def merge_report(trips: DataFrame, feed: DataFrame) -> DataFrame:
    """One row counting what the merge of trips with resolved labels keeps."""
    labels = resolve_first(feed, with_counts=False).select(TRIP).withColumn("_l", F.lit(1))
    both = trips.select(TRIP).withColumn("_t", F.lit(1)).join(labels, TRIP, "full_outer")
    counts = both.agg(F.count("_t").alias("feature_trips"),
                      F.count("_l").alias("label_ids"),
                      F.count_if(F.col("_t").isNotNull() & F.col("_l").isNotNull())
                      .alias("matched"))
    label_rows = feed.agg(F.count(F.lit(1)).alias("label_rows"))
    out = counts.withColumn("label_rows", label_rows.scalar())
    return out.select(
        "feature_trips", "label_rows", "label_ids", "matched",
        (F.col("feature_trips") - F.col("matched")).alias("unlabelled_trips"),
        (F.col("label_ids") - F.col("matched")).alias("unmatched_labels"),
        (F.col("feature_trips") != F.col("matched")).alias("mismatch"))


def class_balance(labelled: DataFrame, label: str = "label") -> DataFrame:
    """Trips per label value and each value's share of all labelled trips."""
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("trips"))
    total = labelled.agg(F.count(F.lit(1))).scalar()
    return counts.select(label, "trips", (F.col("trips") / total).alias("share"))
