"""Jobs that keep progress: input that arrives in waves gives the answer of one run over all of it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadlens.plans import incremental, quality, streams, telemetry

from roadlens.plans.incremental_sql import SPEED_PROFILE_UPSERT_SQL
from roadlens.sources.trip_table import TripTable

from helpers import assert_frames_equal, data_dir, duck


@pytest.fixture(scope="module")
def waves(spark, tmp_path_factory):
    """A folder that gets the readings in three waves of arrival, and how to add the next one."""
    path = str(tmp_path_factory.mktemp("waves"))
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/readings.parquet")
    cuts = [0, *rows.select(F.unix_micros("recv_ts").alias("t")).approxQuantile("t", [0.5, 0.8], 0), 1 << 62]

    def add(k):
        part = F.unix_micros("recv_ts")
        rows.where((part > int(cuts[k])) & (part <= int(cuts[k + 1]))).write.mode("append").parquet(f"{path}/readings.parquet")
        return path

    return add


def test_waves_equal_one_run(spark, waves):
    for k in range(3):
        path = waves(k)
        features = incremental.trip_feature_upsert(spark, path)
        series = streams.stream_dedupe(spark, path)
        assert_frames_equal(features.toPandas(), telemetry.feature_table(spark, path, "train", compat=True).toPandas())
        assert series.count() == series.select("bookingID", "second").distinct().count()
    once = streams.stream_dedupe(spark, data_dir("sf0.001"))
    assert_frames_equal(series.toPandas(), once.toPandas())


def test_speed_profile_follows_a_growing_and_a_rewritten_table(spark, tmp_path):
    """Made-up readings: the newest day grows after a run, then other rows take the place of all."""
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/readings.parquet").limit(40)
    rows = rows.withColumn("second", F.monotonically_increasing_id().cast("double")).checkpoint()
    noon, evening = (F.lit(f"2026-03-02 {hour}:00:00").cast("timestamp") for hour in (12, 20))
    steps = [("append", rows.where("second < 20").withColumn("recv_ts", noon)),
             ("append", rows.where("second >= 20").withColumn("recv_ts", evening)),
             ("overwrite", rows.where("second >= 10").withColumns({"recv_ts": noon, "speed": F.lit(3.0)})),
             ("append", rows.where("second < 5").withColumn("recv_ts", F.lit(None).cast("timestamp")))]
    for mode, part in steps:
        part.coalesce(1).write.mode(mode).parquet(f"{tmp_path}/readings.parquet")
        got = incremental.speed_profile_upsert(spark, str(tmp_path), f"{tmp_path}/state").toPandas()
        with duck(str(tmp_path)) as con:
            con.execute(f"CREATE OR REPLACE VIEW readings AS SELECT * FROM '{tmp_path}/readings.parquet/*.parquet'")
            assert_frames_equal(got, con.execute(SPEED_PROFILE_UPSERT_SQL).df())


def test_features_follow_a_rewritten_table_and_older_arrivals(spark, tmp_path):
    """Readings that arrive with older times, that vanish, or that replace all others."""
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/readings.parquet").where("bookingID <> '4294967311'")
    old = F.col("recv_ts") < rows.agg(F.percentile(F.unix_micros("recv_ts"), 0.4).alias("t")).select(F.timestamp_micros(F.col("t").cast("bigint"))).scalar()
    steps = [("overwrite", rows.where(~old)), ("append", rows.where(old)), ("overwrite", rows.where("second % 3 <> 0")), ("overwrite", rows.limit(50)), ("overwrite", rows.limit(0))]
    for mode, part in steps:
        part.coalesce(2).write.mode(mode).parquet(f"{tmp_path}/readings.parquet")
        got = incremental.trip_feature_upsert(spark, str(tmp_path), state_dir=f"{tmp_path}/state")
        assert_frames_equal(got.toPandas(), telemetry.feature_table(spark, str(tmp_path), "train", compat=True).where("bookingID IS NOT NULL").toPandas())


def test_an_update_of_one_trip_rewrites_one_bucket(spark, tmp_path):
    table = TripTable(spark, str(tmp_path), "bookingID string, n bigint", buckets=8)
    rows = spark.range(100).selectExpr("CAST(id AS STRING) AS bookingID", "id AS n")
    table.replace(rows.select("bookingID"), rows, {"step": 1})
    before, one = dict(table.folders), rows.where("n = 7")
    table.replace(one.select("bookingID"), one.withColumn("n", F.lit(-1).cast("bigint")), {"step": 2})
    assert sum(before[k] != table.folders[k] for k in before) == 1
    again = TripTable(spark, str(tmp_path), "bookingID string, n bigint", buckets=8)
    assert again.progress == {"step": 2} and {r.n for r in again.read().collect()} == {*range(100), -1} - {7}
    again.replace(rows.select("bookingID"), rows.limit(0), {})
    assert again.read().count() == 0 == TripTable(spark, str(tmp_path), "bookingID string, n bigint", buckets=8).read().count()


def test_ingest_of_no_rows_and_of_rows_without_trip(spark, tmp_path):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/readings.parquet").limit(5)
    for part in (rows.limit(0), rows.withColumn("bookingID", F.lit(None).cast("string"))):
        part.write.mode("overwrite").parquet(f"{tmp_path}/readings.parquet")
        assert quality.telemetry_ingest(spark, str(tmp_path), out_dir=f"{tmp_path}/out").count() == 0
        assert spark.read.schema("bookingID string, status string").parquet(f"{tmp_path}/out/train").count() == part.count()


def test_few_changed_trips_are_picked_without_shuffling_all_rows(spark):
    rows = spark.range(1000).select((F.col("id") % 50).cast("string").alias("bookingID"), "id").checkpoint()
    trips = rows.where("bookingID < '2'").select("bookingID").distinct().checkpoint()
    picked = incremental.rows_of(rows, trips)
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert sorted(r["id"] for r in picked.collect()) == [i for i in range(1000) if str(i % 50) < "2"]
