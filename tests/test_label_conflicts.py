"""The streaming label-conflict list on a made-up feed that has conflicts."""

from __future__ import annotations

import pandas as pd

from roadlens.schema import LABEL_SCHEMA
from roadlens.streaming.labels import run_label_conflicts, run_label_merge

from helpers import assert_frames_equal


def test_conflicts_of_streamed_feed_files(spark, tmp_path):
    # Made-up feed files: ids with spaces, a NULL label, a line delivered twice.
    files = {
        "a": [(" 1001", 1, "f1", 2), ("1002", 0, "f1", 3), ("1003", None, "f1", 4),
              ("1004", 1, "f1", 5)],
        "b": [("1001", 0, "f2", 2), ("1002", 0, "f2", 3), ("1003", 1, "f2", 4),
              ("1004", 0, "f2", 5), ("1004", 0, "f2", 5)],
        "c": [("1002", 1, "f3", 2), ("1001 ", 1, "f3", 3)],
    }
    feed = tmp_path / "feed"
    feed.mkdir()
    for name, rows in files.items():
        spark.createDataFrame(rows, LABEL_SCHEMA).coalesce(1).write.parquet(
            str(feed / f"{name}.parquet"))
    got = run_label_conflicts(spark, str(feed / "*.parquet"), str(tmp_path / "state"))
    # All files at hand are taken in one batch.
    assert len(list((tmp_path / "state" / "updates").glob("batch=*"))) == 1
    # Trip 1003 has one non-null report, so it is not in conflict.
    exp = pd.DataFrame(
        [("1001", 1, "f1", 2, 0, "f2", 2, 3),
         ("1002", 0, "f1", 3, 1, "f3", 2, 3),
         ("1004", 1, "f1", 5, 0, "f2", 5, 3)],
        columns=["bookingID", "first_label", "first_file", "first_line", "conflict_label",
                 "conflict_file", "conflict_line", "n_reports"])
    assert_frames_equal(got.toPandas(), exp, rtol=0, atol=0)


def test_merge_takes_waiting_files_together_and_keeps_the_first_report(spark, tmp_path):
    # Made-up feed files; the earliest report of 1001 lies in the file that is written last.
    for name, row in {"a": ("1001", 0, "f2", 2), "b": ("1002", 1, "f3", 2), "c": (" 1001", 1, "f1", 2)}.items():
        spark.createDataFrame([row], LABEL_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "feed" / f"{name}.parquet"))
    got = run_label_merge(spark, str(tmp_path / "feed" / "*.parquet"), str(tmp_path / "state")).orderBy("bookingID").collect()
    assert [tuple(r) for r in got] == [("1001", 1, 2, True), ("1002", 1, 1, False)]
    assert len(list((tmp_path / "state" / "updates").glob("batch=*"))) == 1
