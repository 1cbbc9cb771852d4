"""Reasons for scores, the model without travel-time bias, and weekly retraining."""

from __future__ import annotations

import numpy as np
import pytest
from helpers import assert_frames_equal, data_dir, duck
from pyspark.sql import functions as F

from roadlens.operators.model import TreeParams, feature_matrix, fit, node_means
from roadlens.plans import retraining, review
from roadlens.plans.retraining_sql import WEEKLY_COUNTS_SQL
from roadlens.plans.telemetry import readings
from roadlens.schema import MODEL_FEATURES

QUICK = TreeParams(max_depth=3, rounds=8, learning_rate=0.3)


def made_up_trips(spark, n=300):
    """Made-up trips: danger follows one feature, and a second one has gaps."""
    values = {c: F.expr(f"pmod(hash(id, '{c}'), 50) / 10D") for c in MODEL_FEATURES}
    values["speed_std"] = F.expr("IF(id % 3 = 0, 5D, 1D) + id % 7 / 10D")
    values["accx_max"] = F.expr("IF(id % 4 = 0, NULL, id % 11 / 1D)")
    trips = spark.range(n).select(F.format_string("t%04d", "id").alias("bookingID"), *[c.alias(name) for name, c in values.items()], F.expr("CAST(id % 3 = 0 OR id % 13 = 1 AS INT)").alias("label"))
    return trips.checkpoint()


def by_hand(model, means, x):
    """Walk one trip through every tree, crediting each step to the tested feature."""
    credit, total = np.zeros(len(x)), 0.0
    for t in range(len(model.feature)):
        k = 0
        while model.feature[t, k] >= 0:
            f = model.feature[t, k]
            left = model.missing_left[t, k] if np.isnan(x[f]) else x[f] < model.threshold[t, k]
            child = 2 * k + (1 if left else 2)
            credit[f] += means[t, child] - means[t, k]
            k = child
        total += model.value[t, k]
    return credit, total


def test_contributions_add_up_to_the_score(spark):
    trips = made_up_trips(spark)
    design = feature_matrix(trips)
    model = fit(design, QUICK)
    got = review.score_reasons(model, design, design).toPandas()
    assert len(got) == 300 * len(MODEL_FEATURES) and got["base"].nunique() == 1
    rows = trips.toPandas().set_index("bookingID")[MODEL_FEATURES].astype(float)
    means = node_means(model, design)
    leaf_outputs = [by_hand(model, means, x)[1] for x in rows.to_numpy()]
    assert got["base"][0] == pytest.approx(np.mean(leaf_outputs))
    for trip, mine in got.groupby("bookingID"):
        credit, total = by_hand(model, means, rows.loc[trip].to_numpy())
        mine = mine.sort_values("rank")
        assert list(mine["rank"]) == list(range(1, len(MODEL_FEATURES) + 1))
        np.testing.assert_allclose(mine.set_index("feature").loc[MODEL_FEATURES, "contribution"], credit, atol=1e-12)
        assert mine["base"].iloc[0] + mine["contribution"].sum() == pytest.approx(total)
        assert list(zip(-mine["contribution"].abs(), mine["feature"])) == sorted(zip(-mine["contribution"].abs(), mine["feature"]))
    assert (got[got["rank"] == 1]["feature"] == "speed_std").mean() > 0.9
    assert review.score_reasons(model, design, design.limit(0)).count() == 0


def test_weights_balance_every_band(spark):
    trips = made_up_trips(spark, 203).withColumn("travel_sec", F.expr("label * 20D + substr(bookingID, 2) % 30"))
    got = retraining.weigh_by_band(trips).toPandas()
    share = got["label"].mean()
    order = got.sort_values(["travel_sec", "bookingID"])
    assert list(order["band"]) == [5 * r // 203 for r in range(203)]
    for _, band in got.groupby("band"):
        if band["label"].nunique() == 2:
            assert band["weight"].sum() == pytest.approx(len(band))
            assert band.loc[band["label"] == 1, "weight"].sum() == pytest.approx(share * len(band))
    assert retraining.weigh_by_band(trips.limit(0)).count() == 0


def test_a_weight_counts_like_repeated_trips(spark):
    trips = made_up_trips(spark, 120)
    twice = F.expr("substr(bookingID, 2) % 2 = 0")
    weighted = fit(feature_matrix(trips.withColumn("weight", F.when(twice, 2.0).otherwise(1.0)), extra=["weight"]), QUICK)
    repeated = fit(feature_matrix(trips.unionAll(trips.where(twice))), QUICK)
    x = trips.select(*MODEL_FEATURES).toPandas().to_numpy(float)
    np.testing.assert_allclose(weighted.probability(x), repeated.probability(x))


def test_weeks_see_only_what_had_arrived(spark, tmp_path):
    folder = data_dir("sf0.01")
    rows, feed = readings(spark, folder, keep_times=True), spark.read.parquet(f"{folder}/label_arrivals.parquet")
    got = retraining.weekly_models(rows, feed, QUICK, f"{tmp_path}/all").toPandas()
    expected = duck(folder).sql(WEEKLY_COUNTS_SQL).df()
    assert_frames_equal(got.drop(columns="auc"), expected.assign(week=expected["week"].dt.date))
    assert got["auc"].notna().any()

    cut = F.timestamp_seconds(F.lit(1774224000))  # Monday, 23 March 2026
    retraining.weekly_models(rows.where(F.col("recv_ts") < cut), feed.where(F.col("recv_ts") < cut), QUICK, f"{tmp_path}/early").count()
    models = [{r["fold"]: bytes(r["model"]) for r in spark.read.parquet(f"{tmp_path}/{name}").collect()} for name in ("all", "early")]
    assert models[1] and all(models[0][week] == model for week, model in models[1].items())
