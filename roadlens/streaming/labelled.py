"""Grow the modelling dataset live: a trip joins it once its label arrives, days after the drive.

Readings and labels come as one stream. A micro-batch first stores what has
arrived, sorted by the trip's bucket, and then computes the rows of the trips
that it is about, from all that is stored of them. So late readings and earlier
labels correct a row that is there already, and a batch that is run again after
a stop replaces its own files and rows. The dataset lies in buckets by trip, of
which a batch rewrites those it touches; nothing is kept in the stream's state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.operators.labels import normalized_feed
from roadlens.plans.features import trip_features
from roadlens.schema import FEATURE_COLUMNS, LABEL_SCHEMA, READING_COLUMNS, READING_SCHEMA, TRIP
from roadlens.sources.trip_table import BUCKET, TripTable, bucket_of
from roadlens.streaming.io import READING_STREAM_SCHEMA, reading_stream, table_source

ARRIVING_LABEL_SCHEMA = T.StructType([*LABEL_SCHEMA.fields, T.StructField("recv_ts", T.TimestampType())])
# Readings and labels in one table; a row with a label is a label.
_STORED = T.StructType([*READING_STREAM_SCHEMA.fields, *LABEL_SCHEMA.fields[1:], T.StructField(BUCKET, T.IntegerType())])


def arriving_labels(spark: SparkSession, folder: str, table: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream of label files with the time at which each label was received."""
    reader, path = table_source(spark, spark.readStream.schema(ARRIVING_LABEL_SCHEMA), folder, table)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(path)


def labelled_rows(arrived: DataFrame) -> DataFrame:
    """Feature rows of the trips that have readings and a label, with the label received first and its time."""
    first = F.min_by(F.struct("label", F.col("recv_ts").alias("labelled_at")), F.struct("recv_ts", "src_file", "line_no"))
    labels = arrived.where(F.col("label").isNotNull()).groupBy(TRIP).agg(first.alias("first"))
    rows = arrived.where(F.col("label").isNull()).join(labels, TRIP, "left_semi").select(*READING_COLUMNS)
    return trip_features(rows, compat=True).join(labels, TRIP).select(*FEATURE_COLUMNS, "first.label", "first.labelled_at")


def run_labelled_trips(spark: SparkSession, readings: DataFrame, labels: DataFrame, out_dir: str) -> DataFrame:
    """Take in the readings and labels that the two streams have now; return the dataset."""
    features = trip_features(spark.createDataFrame([], READING_SCHEMA), compat=True).schema
    schema = T.StructType([*(features[c] for c in FEATURE_COLUMNS), T.StructField("label", T.IntegerType()), T.StructField("labelled_at", T.TimestampType())])
    arriving = readings.where(F.col(TRIP).isNotNull()).unionByName(normalized_feed(labels), allowMissingColumns=True)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out_dir}/arrived/batch={batch_id:012d}"
        by_bucket = batch.withColumn(BUCKET, bucket_of()).select(_STORED.names)
        by_bucket.hint("rebalance", BUCKET).sortWithinPartitions(BUCKET).write.mode("overwrite").parquet(folder)
        new = spark.read.schema(_STORED).parquet(folder).select(TRIP).distinct()
        table, stored = TripTable(spark, f"{out_dir}/dataset", schema), spark.read.schema(_STORED).parquet(f"{out_dir}/arrived")
        known = stored.where(F.col(BUCKET).isin(table.touched(new)))
        changed = new.join(known.where(F.col("label").isNotNull()), TRIP, "left_semi").checkpoint()
        table.replace(changed, labelled_rows(known.join(changed, TRIP, "left_semi")), {"batch": batch_id})

    writer = arriving.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoints/arrivals").foreachBatch(take_in)
    writer.trigger(availableNow=True).start().awaitTermination()
    return TripTable(spark, f"{out_dir}/dataset", schema).read()


def follow_tables(spark: SparkSession, folder: str, out_dir: str, readings_table: str, labels_table: str) -> DataFrame:
    """The dataset of a readings table and a label table of one folder, both read as streams."""
    return run_labelled_trips(spark, reading_stream(spark, folder, readings_table), arriving_labels(spark, folder, labels_table), out_dir)
