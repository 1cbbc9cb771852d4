"""The modelling dataset that grows with streamed readings and labels."""

from __future__ import annotations

from helpers import assert_frames_equal, data_dir
from pyspark.sql import functions as F

from roadlens.operators.labels import normalized_feed
from roadlens.plans.telemetry import feature_table
from roadlens.schema import TRIP
from roadlens.streaming.io import reading_stream
from roadlens.streaming.labelled import arriving_labels, run_labelled_trips


def test_grows_to_the_dataset_of_both_whole_tables(spark, tmp_path):
    """Labels arrive before, between and after the readings of their trips, over two runs of the stream."""
    source, parts = data_dir("sf0.001"), F.pmod(F.hash("recv_ts"), F.lit(3))
    tables = {"readings": spark.read.parquet(f"{source}/readings.parquet"), "labels": spark.read.parquet(f"{source}/label_arrivals.parquet")}
    sizes = []
    for wave in ([0, 1], [2], []):
        for name, table in tables.items():
            for part in wave:
                table.where(parts == part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")
        got = run_labelled_trips(spark, reading_stream(spark, f"{tmp_path}/readings", max_files=1), arriving_labels(spark, f"{tmp_path}/labels", max_files=1), f"{tmp_path}/out")
        sizes.append(got.count())
    first = F.min_by(F.struct("label", F.col("recv_ts").alias("labelled_at")), F.struct("recv_ts", "src_file", "line_no"))
    labels = normalized_feed(tables["labels"]).groupBy(TRIP).agg(first.alias("l")).select(TRIP, "l.*")
    expected = feature_table(spark, source).join(labels, TRIP)
    assert 0 < sizes[0] <= sizes[1] == sizes[2] == expected.count()
    assert_frames_equal(got.toPandas(), expected.toPandas())
