"""Raw CSV reading and label files, feature table sinks: exact round trips, header checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadlens.plans.telemetry import feature_table, write_features
from roadlens.schema import LABEL_SCHEMA, READING_COLUMNS
from roadlens.sources.labels import read_label_csv
from roadlens.sources.telemetry import SchemaMismatch, read_readings
from roadlens.session import table_path

from helpers import assert_frames_equal, data_dir


def test_csv_part_files_read_like_the_parquet_table(spark, tmp_path):
    source = table_path(data_dir("odd"), "readings")
    stored = read_readings(spark, source)
    folder = str(tmp_path / "readings_csv")
    # Several part files with a header line each, as a CSV export writes them.
    stored.repartition(4).write.option("header", True).csv(folder)
    got = read_readings(spark, f"{folder}/part-*.csv", fmt="csv")
    assert got.columns == READING_COLUMNS
    assert_frames_equal(got.toPandas(), stored.toPandas(), rtol=0, atol=0)


def test_csv_with_swapped_header_is_rejected(spark, tmp_path):
    source = table_path(data_dir("odd"), "readings")
    stored = read_readings(spark, source).limit(20)
    swapped = [READING_COLUMNS[1], READING_COLUMNS[0], *READING_COLUMNS[2:]]
    folder = str(tmp_path / "swapped_csv")
    stored.select(*[F.col(c) for c in swapped]).write.option("header", True).csv(folder)
    with pytest.raises(SchemaMismatch):
        read_readings(spark, folder, fmt="csv")


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_feature_table_written_and_read_back_unchanged(spark, tmp_path, fmt):
    folder = data_dir("odd")
    exp = feature_table(spark, folder, "train").toPandas()
    got = write_features(spark, folder, str(tmp_path / fmt), "train", fmt=fmt,
                         single_file=True)
    assert got.columns == list(exp.columns)
    assert len(got.inputFiles()) == 1
    assert_frames_equal(got.toPandas(), exp, rtol=0, atol=0)


def test_label_csv_rows_carry_file_and_line(spark, tmp_path):
    # Made-up label feed files: ids with a leading space, a blank label, a
    # label that is not a number and a line delivered twice.
    files = {}
    for f in range(3):
        lines = []
        for i in range(60):
            trip = f"{1000000000000 + (i * 7 + f) % 45}"
            label = ["0", "1", "", "x"][i % 4] if i % 10 == 9 else str((i + f) % 2)
            lines.append((f" {trip}" if i % 13 == 5 else trip, label))
        lines.append(lines[-1])
        files[f"labels-{f:03d}.csv"] = lines
    folder = tmp_path / "feed"
    folder.mkdir()
    for name, lines in files.items():
        text = "bookingID,label\n" + "".join(f"{t},{lab}\n" for t, lab in lines)
        (folder / name).write_text(text)
    expected = [(t, int(lab) if lab.isdigit() else None, name, n + 2)
                for name, lines in files.items() for n, (t, lab) in enumerate(lines)]
    exp = spark.createDataFrame(expected, LABEL_SCHEMA).toPandas()
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        # Small splits: every file is read in many blocks.
        got = read_label_csv(spark, str(folder / "labels-*.csv"))
        assert got.rdd.getNumPartitions() > 3
        got = got.toPandas()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert_frames_equal(got, exp, rtol=0, atol=0)


def test_label_csv_with_wrong_header_is_rejected(spark, tmp_path):
    (tmp_path / "labels.csv").write_text("label,bookingID\n1,1000000000001\n")
    with pytest.raises(Exception, match="(?i)header|schema"):
        read_label_csv(spark, str(tmp_path / "labels.csv")).collect()
