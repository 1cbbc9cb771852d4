"""Ingest and audit jobs for raw readings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.quality import late_or_unkeyed, quality_report
from roadlens.plans.telemetry import SPLIT_TABLES, readings
from roadlens.schema import READING_COLUMNS, TRIP
from roadlens.session import work_dir

log = logging.getLogger("roadlens")


def telemetry_ingest(spark: SparkSession, data_dir: str, split: str = "train",
                     out_dir: str | None = None) -> DataFrame:
    """Validate a split's readings and write them as a clean table.

    The header is checked before anything is read. Rows without a trip id go
    to a quarantine side of the same table. Both sides are written by one
    scan, partitioned by status, replacing the split's previous output, so a
    rerun after a stop rewrites the same table. Returns the clean rows.
    """
    raw = readings(spark, data_dir, SPLIT_TABLES[split])
    status = F.when(F.col(TRIP).isNull(), F.lit("quarantined")).otherwise(F.lit("clean"))
    path = f"{out_dir or work_dir(spark, 'ingest', source=data_dir)}/{split}"
    raw.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(path)
    written = spark.read.schema(raw.withColumn("status", status).schema).parquet(path)
    counts = {r["status"]: r["count"] for r in written.groupBy("status").count().collect()}
    clean, quarantined = counts.get("clean", 0), counts.get("quarantined", 0)
    log.info("ingest %s: %d rows read, %d clean, %d quarantined",
             split, clean + quarantined, clean, quarantined)
    return written.where(F.col("status") == "clean").select(*READING_COLUMNS)


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings without trip id or received more than an hour after being taken."""
    return late_or_unkeyed(readings(spark, data_dir, keep_times=True))


def telemetry_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip counts of the known defects of raw readings."""
    return quality_report(readings(spark, data_dir, keep_times=True))
