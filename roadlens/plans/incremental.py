"""Incremental jobs: tables kept up to date batch by batch, safe to rerun.

Each job keeps its table in buckets by trip (``sources.trip_table``). A batch
replaces the buckets of the trips it changes and notes its own progress in the
same step, so a restart goes on after the last finished batch, and a batch that
is run twice changes nothing.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import clip
from roadlens.operators.hot import BROADCAST_KEYS
from roadlens.operators.labels import normalized_feed
from roadlens.operators.quality import is_late
from roadlens.plans.features import trip_features
from roadlens.plans.labels import label_feed
from roadlens.plans.telemetry import SPLIT_TABLES, readings
from roadlens.schema import SPEED_HIGH, SPEED_LOW, TRIP
from roadlens.session import work_dir
from roadlens.sources.trip_table import BUCKET, TripTable, bucket_of

log = logging.getLogger("roadlens")

SUMMARY = "bookingID string, n_rows bigint, n_seconds bigint, travel_sec double, speed_avg double, last_recv timestamp"


def utc_date(col: str) -> F.Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(col)) / 86400).cast("int"))


def day_name() -> F.Column:
    """The UTC date on which a reading arrived, as text."""
    return F.coalesce(utc_date("recv_ts").cast("string"), F.lit("undated"))


def day_is(day: str) -> F.Column:
    """Whether a reading arrived on a day, as a range of times that a scan can skip by."""
    if day == "undated":
        return F.col("recv_ts").isNull()
    begin = int(datetime.fromisoformat(day).replace(tzinfo=timezone.utc).timestamp())
    first, end = (F.timestamp_seconds(F.lit(t)) for t in (begin, begin + 86400))
    return (F.col("recv_ts") >= first) & (F.col("recv_ts") < end)


def arrival_marks(rows: DataFrame, group: F.Column, columns: list[str]) -> dict[str, str]:
    """For each group of readings, their number with a digest of ``columns``; it changes when the readings do."""
    digest = F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))
    found = rows.groupBy(group.alias("g")).agg(F.count(F.lit(1)).alias("n"), digest.alias("digest")).collect()
    return {r["g"]: f"{r['n']}:{r['digest']}" for r in found}


def rows_of(rows: DataFrame, trips: DataFrame) -> DataFrame:
    """The rows of some trips, given once each; up to ``BROADCAST_KEYS`` trips are broadcast, so that no other rows are shuffled."""
    few = trips.count() <= BROADCAST_KEYS
    return rows.join(F.broadcast(trips) if few else trips, TRIP, "left_semi")


def speed_profile_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per-trip speed summary maintained from daily arrival batches.

    Batches are the UTC dates of ``recv_ts``, oldest first, late rows
    included; rows without an arrival time are a batch of their own. Each
    batch stores its per-(trip, second) partial sums, recomputes the summary
    of the trips it touched from their stored rows, and upserts them: the new
    version is the previous one without those trips plus their new rows.

    The job remembers the number of rows of each batch and a digest of them. A
    batch that has changed since, because readings were added or the table
    was written anew, is done again and replaces its former partial sums; so
    the summary always equals that of all rows now in the table. Partial sums
    lie in the buckets of the summary, and a batch reads only those it touches.
    """
    state_dir = f"{state_dir or work_dir(spark, 'speed_profile', source=data_dir)}/by_day"
    rows = readings(spark, data_dir, keep_times=True).where(F.col(TRIP).isNotNull())
    present = arrival_marks(rows, day_name(), [TRIP, "second", "speed", "recv_ts"])
    table = TripTable(spark, f"{state_dir}/summary", SUMMARY)
    stored: dict[str, list[str]] = table.progress  # the state of each day when it was last done, and the run that wrote its sums
    for day in sorted(present.keys() | stored.keys()):
        mark, (old_mark, old_run) = present.get(day, "gone"), stored.get(day, ("", ""))
        if mark == old_mark:
            continue
        run = f"r{uuid.uuid4().hex}"
        part = (rows.where(day_is(day)).groupBy(TRIP, "second")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.sum(clip("speed", SPEED_LOW, SPEED_HIGH)).alias("speed_sum"),
                     F.max("recv_ts").alias("last_recv"))
                .withColumns({BUCKET: bucket_of(), "run": F.lit(run)}))
        # Sorted by bucket, so that a scan skips the parts of a file that hold other buckets.
        part.hint("rebalance", BUCKET).sortWithinPartitions(BUCKET).write.mode("append").partitionBy("run").parquet(f"{state_dir}/sums")
        stored = {**stored, day: [mark, run]}
        sums = spark.read.schema(part.schema).parquet(f"{state_dir}/sums")
        changed = sums.where(F.col("run").isin(run, old_run)).select(TRIP).distinct().checkpoint()
        partials = sums.where(F.col("run").isin([r for _, r in stored.values()]) & F.col(BUCKET).isin(table.touched(changed)))
        merged = (rows_of(partials, changed)
                  .groupBy(TRIP, "second").agg(F.sum("rows").alias("rows"),
                                               F.sum("speed_sum").alias("speed_sum"),
                                               F.max("last_recv").alias("last_recv")))
        table.replace(changed, merged.groupBy(TRIP).agg(
            F.sum("rows").alias("n_rows"), F.count("second").alias("n_seconds"),
            F.max("second").alias("travel_sec"),
            (F.sum("speed_sum") / F.sum("rows")).alias("speed_avg"),
            F.max("last_recv").alias("last_recv")), stored)
        log.info("speed profile batch %s upserted as version %d", day, table.version)
    return table.read()


def label_table_merge(spark: SparkSession, data_dir: str, split: str = "train",
                      state_dir: str | None = None) -> DataFrame:
    """Merge label feed files into a label table one file at a time, in name order.

    An id not yet in the table is inserted with its first non-null label in
    the file; an id already present keeps its label. Merged files are logged,
    so a restart skips them and merging a file twice changes nothing.
    """
    state_dir = state_dir or work_dir(spark, "label_table", split, source=data_dir)
    feed = normalized_feed(label_feed(spark, data_dir, split))
    table = TripTable(spark, f"{state_dir}/table", "bookingID string, label int, src_file string")
    merged = table.progress.get("files", [])
    files = feed.select("src_file").distinct().orderBy("src_file").collect()
    for name in [r["src_file"] for r in files if r["src_file"] not in merged]:
        first = (feed.where(F.col("src_file") == name).groupBy(TRIP)
                 .agg(F.min_by("label", "line_no").alias("label"))
                 .withColumn("src_file", F.lit(name)))
        known = table.read(table.touched(first)).select(TRIP)
        new = first.join(known, TRIP, "left_anti").checkpoint()
        merged = [*merged, name]
        table.replace(new.select(TRIP), new, {"files": merged})
        log.info("label file %s merged as version %d", name, table.version)
    return table.read()


def trip_feature_upsert(spark: SparkSession, data_dir: str, split: str = "train",
                        state_dir: str | None = None) -> DataFrame:
    """Replace the feature rows of trips that received late or changed readings.

    The feature table is first built from on-time readings. Then the trips with
    late readings (more than an hour after being taken) are recomputed from all
    their readings, and only their rows are replaced.

    The job remembers a digest of what arrived on each day, and which trips
    that was about. In a later run, trips of days that have changed, whether
    readings were added, whenever they arrived, or taken away, are recomputed
    in the same way. The result equals the feature table over all readings.
    """
    state_dir = f"{state_dir or work_dir(spark, 'feature_upsert', split, source=data_dir)}/by_arrival"
    raw = readings(spark, data_dir, SPLIT_TABLES[split], keep_times=True).where(F.col(TRIP).isNotNull())
    late = F.coalesce(is_late(), F.lit(False))
    group = F.concat(day_name(), F.when(late, " late").otherwise(""))
    present = arrival_marks(raw, group, raw.columns)
    features = trip_features(raw.drop("event_ts", "recv_ts").limit(0), compat=True)
    table = TripTable(spark, f"{state_dir}/table", features.schema)
    waves = [raw.where(~late), raw] if not table.version else [raw]
    for rows in waves:
        stored: dict[str, list[str]] = table.progress  # the state of each group when it was last done, and the folder of its trips
        due = [g for g in present.keys() | stored.keys() if present.get(g) != stored.get(g, [None])[0] and (rows is raw or not g.endswith(" late"))]
        if not due:
            continue
        folder = f"{state_dir}/{uuid.uuid4().hex}"
        raw.select(group.alias("arrived"), TRIP).where(F.col("arrived").isin(due)).distinct().write.parquet(folder)
        before = {stored[g][1] for g in due if g in stored}
        trips = spark.read.schema(f"arrived string, {TRIP} string").parquet(folder, *before)
        changed = trips.where(F.col("arrived").isin(due)).select(TRIP).distinct().checkpoint()
        fresh = trip_features(rows.join(changed, TRIP, "left_semi").drop("event_ts", "recv_ts"), compat=True)
        left = {g: s for g, s in stored.items() if g not in due}
        table.replace(changed, fresh, left | {g: [present[g], folder] for g in due if g in present})
    return table.read()
