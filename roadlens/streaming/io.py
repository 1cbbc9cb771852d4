"""Stream sources and the batch-keyed sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadlens.schema import LABEL_SCHEMA, READING_SCHEMA, TIME_COLUMNS
from roadlens.session import is_folder, table_path
from roadlens.sources.telemetry import check_header

# The reading layout plus the arrival timestamps (a new schema; the shared one
# is left as it is).
READING_STREAM_SCHEMA = T.StructType(
    list(READING_SCHEMA.fields) + [T.StructField(c, T.TimestampType(), True)
                                   for c in TIME_COLUMNS])


def table_source(spark: SparkSession, reader, folder: str, table: str | None):
    """The reader and path that stream one table, stored as a single file or as a folder of parts."""
    if not table:
        return reader, folder
    path = table_path(folder, table)
    if is_folder(spark, path):
        return reader, path
    return reader.option("pathGlobFilter", f"{table}.parquet"), folder


def reading_stream(spark: SparkSession, folder: str, table: str | None = None,
                   max_files: int | None = None) -> DataFrame:
    """Stream of reading files (parquet) landing in ``folder``.

    ``table`` restricts the source to the table of that name; the schema is fixed, and the folder's current files are header-checked.
    """
    reader = spark.readStream.schema(READING_STREAM_SCHEMA)
    reader, path = table_source(spark, reader, folder, table)
    if table:
        check_header(spark.read.parquet(f"{folder}/{table}.parquet").columns)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def label_stream(spark: SparkSession, folder: str, table: str | None = None,
                 max_files: int | None = None) -> DataFrame:
    """Stream of label feed files (parquet) landing in ``folder``."""
    reader = spark.readStream.schema(LABEL_SCHEMA)
    reader, path = table_source(spark, reader, folder, table)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def batch_folder_writer(path: str):
    """foreachBatch function writing each micro-batch to ``path/batch=<id>``.

    Overwrite mode on the batch's own folder makes a replayed batch
    idempotent.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch={batch_id:012d}")
    return write


def start_update_log(updates: DataFrame, path: str, checkpoint: str,
                     available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Run an update-mode aggregation, logging each batch's changed rows."""
    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(batch_folder_writer(path)))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Current table of an update log: each key's row from its latest batch."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in (*keys, "batch")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def start_append(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                 by: Sequence[str] = ()) -> StreamingQuery:
    """Append a stream to a parquet table (exactly-once file sink), partitioned by the columns ``by``."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    writer = writer.partitionBy(*by) if by else writer
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
