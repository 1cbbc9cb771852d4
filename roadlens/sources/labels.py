"""The label feed: one row per line of the label CSV files, as received."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.schema import LABEL_SCHEMA
from roadlens.session import shared_dir


def read_label_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored label feed table with its origin columns."""
    df = spark.read.parquet(path)
    missing = [f.name for f in LABEL_SCHEMA.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"label feed lacks columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in LABEL_SCHEMA.fields])


def read_label_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw label CSV files (header ``bookingID,label``) as a label feed.

    One row per data line: the id as written, the label (NULL when blank or
    not a number), ``src_file`` = the file's name and ``line_no`` = the line
    number in its file, the header being line 1. Every file's header is
    checked against the two column names.

    Line numbers are counted without reading a file in one task: each row's
    position within the file block it was read from, plus the data lines of
    the file's earlier blocks. The numbered rows are checkpointed, so a
    retried task cannot renumber them.
    """
    shared_dir(spark)
    rows = (spark.read.schema("bookingID string, label string").option("header", True)
            .option("enforceSchema", False).csv(path)
            .select("bookingID", "label",
                    F.col("_metadata.file_name").alias("src_file"),
                    F.col("_metadata.file_block_start").alias("_block"),
                    F.monotonically_increasing_id().alias("_id"))
            .checkpoint())
    blocks = rows.groupBy("src_file", "_block").agg(F.count(F.lit(1)).alias("_n"),
                                                    F.min("_id").alias("_first"))
    earlier = Window.partitionBy("src_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = blocks.select("src_file", "_block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = rows.join(offsets, ["src_file", "_block"])
    line = F.col("_offset") + F.col("_id") - F.col("_first") + 2
    return numbered.select("bookingID", F.col("label").try_cast("int").alias("label"),
                           "src_file", line.cast("long").alias("line_no"))
