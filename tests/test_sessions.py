"""Streams that act when a trip ends, or keep a series: stopped and resumed, they equal the batch answer."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from roadlens.operators.model import TreeParams, feature_matrix, fit, save_model, score
from roadlens.plans.features import trip_features
from roadlens.plans.modelling import labelled_features
from roadlens.plans.streams_sql import STREAM_TRIP_PROFILE_SQL
from roadlens.schema import READING_COLUMNS
from roadlens.streaming import dedupe, scoring, sessions
from roadlens.streaming.io import reading_stream

from helpers import assert_frames_equal, data_dir, duck


@pytest.fixture(scope="module")
def arriving(spark, tmp_path_factory):
    """A folder that gets the readings in three waves of arrival, and how to add the next one."""
    path = str(tmp_path_factory.mktemp("arriving"))
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/readings.parquet")
    cuts = [0, *rows.select(F.unix_micros("recv_ts").alias("t")).approxQuantile("t", [0.4, 0.7], 0), 1 << 62]

    def add(k):
        at = F.unix_micros("recv_ts")
        rows.where((at > int(cuts[k])) & (at <= int(cuts[k + 1]))).repartition(3).write.mode("append").parquet(f"{path}/readings.parquet")
        return path

    return add


def _batch_sessions(path):
    con = duck("")
    con.execute(f"CREATE VIEW readings AS SELECT * FROM '{path}/readings.parquet/*.parquet'")
    return con.execute(STREAM_TRIP_PROFILE_SQL).df()


def test_sessions_close_once_over_several_runs(spark, arriving, tmp_path):
    """Each run goes on where the last one stopped, and nothing marks the end of the input."""
    model = fit(feature_matrix(labelled_features(spark, data_dir("sf0.001"))), TreeParams(rounds=5, learning_rate=0.3))
    save_model(spark, model, f"{tmp_path}/model")
    stored = 0
    for k in range(3):
        path = arriving(k)
        got = sessions.run_trip_profiles(spark, path, f"{tmp_path}/profiles", table="readings").toPandas()
        assert_frames_equal(got, _batch_sessions(path))
        scores = scoring.run_stream_score(spark, path, f"{tmp_path}/scores", f"{tmp_path}/model", table="readings")
        closed = spark.read.parquet(f"{tmp_path}/profiles/sessions")
        before, stored = stored, closed.count()
        assert before < stored < len(got) and closed.select("bookingID", "session_start").distinct().count() == stored

    # The batch answer: number the sessions, treat each as a trip, and score it.
    rows = spark.read.parquet(f"{path}/readings.parquet").where(~dedupe.unusable())
    frame = spark.createDataFrame(got[["bookingID", "session_start", "session_end"]]).withColumn("n", F.monotonically_increasing_id().cast("string")).checkpoint()
    own = rows.join(frame, "bookingID").where("event_ts BETWEEN session_start AND session_end")
    features = trip_features(own.select(F.col("n").alias("bookingID"), *READING_COLUMNS[1:])).withColumn("label", F.lit(0.0))
    expected = frame.join(score(model, feature_matrix(features)).select(F.col("bookingID").alias("n"), "score"), "n").select(scores.columns)
    assert_frames_equal(scores.toPandas(), expected.toPandas())


def test_a_batch_reads_only_the_days_of_its_sessions(spark, arriving, tmp_path):
    path = arriving(0)
    found = sessions.run_trip_profiles(spark, path, f"{tmp_path}/out", table="readings")
    one = found.orderBy("session_start", "bookingID").limit(1).select("bookingID", "session_start", "session_end").checkpoint()
    read = sessions.session_readings(spark, f"{tmp_path}/out/readings", one)
    plan = read._jdf.queryExecution().executedPlan().toString()
    day = one.first().session_start.date()
    assert re.search(rf"PartitionFilters: \[[^\]]*event_day#\d+ = {day}", plan)
    assert read.count() == found.join(one, one.columns).first().n_rows


def test_spans_join_across_batches_and_midnight():
    minute = 60 * 10**6
    assert sessions.merge_spans([(100 * minute, 110 * minute), (0, minute), (31 * minute, 70 * minute), (5, 6)]) == [(0, 110 * minute)]
    assert sessions.merge_spans([(0, 0), (30 * minute + 1, 40 * minute)]) == [(0, 0), (30 * minute + 1, 40 * minute)]
    assert sessions.merge_spans([]) == []


def test_no_readings(spark, tmp_path):
    spark.read.parquet(f"{data_dir('sf0.001')}/readings.parquet").limit(0).write.parquet(f"{tmp_path}/readings.parquet")
    assert sessions.run_trip_profiles(spark, str(tmp_path), f"{tmp_path}/out", table="readings").count() == 0


def test_series_state_stays_flat_over_many_days(spark, tmp_path):
    """Made-up readings, 200 a day, whose clock names the same seconds again every day."""
    for day in range(8):
        rows = spark.range(200).selectExpr("'a' AS bookingID", *[f"CAST(id + {day} AS DOUBLE) AS {c}" for c in READING_COLUMNS[1:-2]], "CAST(id AS DOUBLE) AS second", "CAST(id % 80 AS DOUBLE) AS speed",
                                           f"timestamp'2026-03-01 10:00:00' + make_interval(0, 0, 0, {day}, 0, 0, id) AS event_ts").withColumn("recv_ts", F.col("event_ts"))
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    queries = dedupe.start_stream_dedupe(reading_stream(spark, f"{tmp_path}/in", max_files=1), f"{tmp_path}/out")
    for q in queries:
        q.awaitTermination()
    sizes = [p["stateOperators"][0]["numRowsTotal"] for p in queries[1].recentProgress if p["stateOperators"]]
    assert len(sizes) >= 8 and max(sizes) <= 400
    got = dedupe.run_stream_dedupe(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert {(r.second, r.n, r.speed, r.accx) for r in got.collect()} == {(float(s), 8, float(s % 80), s + 3.5) for s in range(200)}
