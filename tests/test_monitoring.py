"""Model monitoring, the speed filter and the label-free ranking on small made-up rows and the smallest tables."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadlens.operators.denoise import kalman_speed
from roadlens.operators.metrics import cut_counts, grouped_auc
from roadlens.operators.model import TreeParams
from roadlens.plans import monitoring
from roadlens.plans.unusual import unusual_trips
from roadlens.streaming import alerts

from helpers import assert_frames_equal, data_dir, duck


def filtered(rows: list[tuple]) -> dict:
    """The filter's recurrence, one row after the other."""
    out, x, p, trip, before = {}, None, None, None, None
    for name, second in sorted({(r[0], r[1]) for r in rows if r[0] is not None and r[1] is not None}):
        speeds = [r[2] for r in rows if r[:2] == (name, second) and r[2] is not None and 0 <= r[2] <= 83.34]
        z = sum(speeds) / len(speeds) if speeds else None
        if name != trip:
            x, p, trip = None, None, name
        elif x is not None:
            p += second - before
        if z is not None:
            x, p = (z, 1.0) if x is None else (x + p / (p + 1) * (z - x), p / (p + 1))
        before = second
        out[name, second] = (z, x, p)
    return out


def test_kalman_filter_equals_the_recurrence_across_chunks(spark):
    rows = [("long", float(s + s // 7), None if s % 11 == 0 or s < 90 else (s * 37 % 50) / 2) for s in range(400)]
    rows += [("long", 200.0, 9.0), ("lost", 0.0, -1.0), ("lost", 5.0, 900.0), ("one", 3.0, 4.0), (None, 1.0, 2.0), ("one", None, 2.0)]
    rows += [("still", float(s), 7.25) for s in range(30)]
    got = kalman_speed(spark.createDataFrame(rows, "bookingID string, second double, speed double")).collect()
    expected = filtered(rows)
    assert len(got) == len(expected)
    for r in got:
        for value, wanted in zip(tuple(r)[2:], expected[r.bookingID, r.second]):
            assert value == wanted or value == pytest.approx(wanted, rel=1e-12), r
    assert {r.speed_est for r in got if r.bookingID == "still"} == {7.25}


def test_kalman_filter_of_no_rows(spark):
    assert kalman_speed(spark.createDataFrame([], "bookingID string, second double, speed double")).count() == 0


def test_cut_counts_and_grouped_area_by_hand(spark):
    rows = [("a", 1, 0.9), ("a", 0, 0.9), ("a", 0, 0.2), ("a", 1, 0.4), ("b", 1, 0.3)]
    scored = spark.createDataFrame(rows, "g string, label int, score double")
    assert [tuple(r) for r in cut_counts(scored).orderBy(F.desc("threshold")).collect()] == [
        (0.9, 1, 1, 2, 1, 1 / 3, 0.5), (0.4, 2, 1, 1, 1, 2 / 3, 0.5), (0.3, 3, 1, 0, 1, 1.0, 0.5), (0.2, 3, 2, 0, 0, 1.0, 1.0)]
    assert {r.g: r.auc for r in grouped_auc(scored, "g").collect()} == {"a": 2.5 / 4, "b": None}


def test_unusual_trips_rank_the_odd_one_first(spark):
    rows = [(f"t{i}", float(i % 5), 1.0) for i in range(20)] + [("wild", 30.0, 1.0), ("blank", None, None)]
    got = unusual_trips(spark.createDataFrame(rows, "bookingID string, x double, y double"), ["x", "y"]).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 23))
    assert (got[0].bookingID, got[0].reason) == ("wild", "x")
    assert [(r.score, r.reason) for r in got if r.bookingID == "blank"] == [(0.0, None)]


UNREPORTED_SQL = """
WITH t AS (SELECT bookingID, min(event_ts) AS started FROM readings_holdout WHERE bookingID IS NOT NULL GROUP BY 1),
l AS (SELECT trim(bookingID) AS bookingID, bool_or(label = 1) AS danger, bool_or(label = 0) AS safe FROM trip_labels_holdout GROUP BY 1),
k AS (SELECT t.*, CASE WHEN safe THEN 'safe' ELSE 'none' END AS feedback FROM t LEFT JOIN l USING (bookingID) WHERE NOT coalesce(danger, false))
SELECT bookingID, started, feedback, score, score > 0.5 AS warn, row_number() OVER (ORDER BY score DESC, bookingID) AS rank FROM k JOIN scores USING (bookingID)
"""


def test_unreported_trips_match_sql(spark, monkeypatch):
    path = data_dir("odd")
    ids = duck(path).execute("SELECT DISTINCT bookingID FROM readings_holdout WHERE bookingID IS NOT NULL ORDER BY 1").df()
    scores = pd.DataFrame({"bookingID": ids.bookingID, "score": [i % 4 / 4 for i in range(len(ids))]})
    monkeypatch.setattr(monitoring, "trip_scores", lambda *_: spark.createDataFrame(scores))
    con = duck(path)
    con.register("scores", scores)
    got = monitoring.unreported_danger_job(spark, path).toPandas()
    assert_frames_equal(got, con.execute(UNREPORTED_SQL).df())


def test_window_alerts_are_emitted_once_and_equal_the_batch_answer(spark, tmp_path, monkeypatch):
    """Made-up readings of two trips, with a late row and one without trip, that arrive in three parts."""
    monkeypatch.setattr(alerts, "PARAMS", TreeParams(learning_rate=0.3, rounds=5))
    at = "timestamp'2026-03-01 22:00:00' + make_interval(0, 0, 0, 0, 0, 0, {})"
    names = ["accuracy", "bearing", "accx", "accy", "accz", "gyrox", "gyroy", "gyroz", "second", "speed"]
    rows = spark.range(900).selectExpr("if(id = 5, null, if(id % 2 = 0, 'a', 'b')) as bookingID", *[f"cast(id % 13 as double) as {n}" for n in names],
                                       f"{at.format('id * 15')} as event_ts", f"{at.format('if(id = 7, 9000, id * 15)')} as recv_ts", "id")
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    labels = spark.createDataFrame([("a", 1), ("b", 0)], "bookingID string, label int")
    model = alerts.train_window_model(spark, rows, labels, str(tmp_path / "model"))
    for part in range(3):
        rows.where(f"id div 300 = {part}").drop("id").write.mode("append").parquet(folder)
        got = alerts.run_danger_alerts(spark, folder, out, model)
        expected = alerts.window_alerts(rows.where(f"id < {300 * part + 300}"), model)
        assert_frames_equal(got.toPandas(), expected.toPandas())
    stored = spark.read.parquet(f"{out}/alerts")
    assert 0 < stored.count() == stored.select("bookingID", "window_start").distinct().count() < got.count()
    assert spark.read.parquet(f"{out}/quarantine").count() == 2
