"""Land arriving readings in a table stored by the day they were taken.

Jobs that act when a trip ends need all readings of the trip at that moment.
They find them here, and read only the days that the trip covers. Late readings
and those without trip id or event time go to a quarantine table instead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.sources.stored import read_stored
from roadlens.streaming.dedupe import unusable
from roadlens.streaming.io import READING_STREAM_SCHEMA, start_append

DAY = "event_day"
LANDED_SCHEMA = T.StructType([*READING_STREAM_SCHEMA.fields, T.StructField(DAY, T.DateType())])


def day_of(time: str) -> Column:
    """The UTC date of a timestamp column, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(time)) / 86400).cast("int"))


def start_landing(stream: DataFrame, out_dir: str, available_now: bool = True):
    """Start the queries that fill ``readings`` and ``quarantine`` under ``out_dir``; returns both."""
    refused = F.coalesce(unusable(), F.lit(True))
    rows = stream.where(~refused).withColumn(DAY, day_of("event_ts"))
    return (start_append(stream.where(refused), f"{out_dir}/quarantine", f"{out_dir}/_checkpoints/quarantine", available_now),
            start_append(rows, f"{out_dir}/readings", f"{out_dir}/_checkpoints/readings", available_now, by=[DAY]))


def land(stream: DataFrame, out_dir: str) -> str:
    """Land the readings that are there now; returns the folder of the landed table."""
    for query in start_landing(stream, out_dir):
        query.awaitTermination()
    return f"{out_dir}/readings"


def landed(spark: SparkSession, folder: str, days: list[date] | None = None) -> DataFrame:
    """Landed readings, of the given days only if there are any given; other days are not opened."""
    rows = read_stored(spark, folder, LANDED_SCHEMA)
    return rows if days is None else rows.where(F.col(DAY).isin(days) if days else F.lit(False))


def landed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Landed readings as a stream.

    A micro-batch takes everything that has landed since the last one: the
    files of one landing step are stored by day and have no order of arrival
    among each other.
    """
    return spark.readStream.schema(LANDED_SCHEMA).parquet(folder)
