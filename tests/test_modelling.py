"""Model jobs with a small grid and few rounds: folds, selection rule,
determinism, split counts, and accuracy on held-out rows with a planted signal.

The registered jobs train with the full settings (500 rounds, learning rate
0.001); these tests check the mechanics, which do not depend on them.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.operators import trees
from roadlens.operators.metrics import roc_auc
from roadlens.operators.model import TreeParams, feature_matrix, fit, load_model, save_model, score, split_counts
from roadlens.operators.splits import stratified_split
from roadlens.plans import modelling
from roadlens.plans.modelling import (
    GRID_VALUES, auc_of, cross_validate, labelled_features, saved_model, summarize_selection,
)
from roadlens.plans.telemetry import feature_table
from roadlens.schema import LABEL_SCHEMA, MODEL_FEATURES, READING_SCHEMA, TRIP

from helpers import data_dir

FAST = TreeParams(rounds=8, learning_rate=0.1, max_depth=3)


@pytest.fixture(scope="module")
def labelled(spark):
    return labelled_features(spark, data_dir("sf0.01")).persist()


def test_labelled_trips_do_not_go_back_to_the_readings(spark):
    rows = labelled_features(spark, data_dir("sf0.01"))
    assert rows.count() > 0 and not rows.inputFiles()


def test_cross_validation_covers_every_trip_once_per_point(spark, labelled):
    grid = [FAST, replace(FAST, max_depth=2, subsample=0.5)]
    folds = cross_validate(spark, labelled, grid=grid, k=5).toPandas()
    assert len(folds) == 10
    n = labelled.count()
    for _, point in folds.groupby("grid_index"):
        assert sorted(point["fold"]) == [0, 1, 2, 3, 4]
        assert point["n_valid"].sum() == n
    assert folds["auc"].between(0.0, 1.0).all()


def test_selection_flags_one_best_and_first_on_ties(spark):
    keys = list(GRID_VALUES)
    rows = []
    # Points 1 and 2 tie on the mean; point 1 is listed first and wins.
    for point, aucs in enumerate([[0.5, 0.6], [0.7, 0.8], [0.8, 0.7], [0.1, 0.2]]):
        for fold, auc in enumerate(aucs):
            rows.append((5, 0.5, 0.5, 0.5 + point / 100, point, fold, 3, auc))
    schema = ("max_depth int, subsample double, colsample_bytree double, "
              "colsample_bylevel double, grid_index int, fold int, n_valid bigint, auc double")
    out = summarize_selection(spark.createDataFrame(rows, schema)).toPandas()
    assert list(out.columns) == [*keys, "mean_auc", "best"]
    assert out["best"].sum() == 1
    assert out.loc[out["best"], "colsample_bylevel"].item() == pytest.approx(0.51)


def test_same_seed_gives_same_scores(labelled):
    design = feature_matrix(labelled)
    params = replace(FAST, subsample=0.5, colsample_bytree=0.5)
    a = score(fit(design, params), design).orderBy(TRIP).toPandas()
    b = score(fit(design, params), design).orderBy(TRIP).toPandas()
    assert a["score"].tolist() == b["score"].tolist()
    assert a["score"].between(0.0, 1.0).all()


def test_split_counts_equal_internal_nodes(spark, labelled, tmp_path):
    design = feature_matrix(labelled)
    model = fit(design, FAST)
    path = str(tmp_path / "model")
    save_model(spark, model, path)
    counts = split_counts(spark, path).toPandas()
    assert counts["splits"].sum() == (model.feature >= 0).sum() > 0
    loaded = load_model(spark, path)
    assert score(loaded, design).toPandas().equals(score(model, design).toPandas())
    assert set(counts["feature"]) <= set(MODEL_FEATURES)


def test_in_sample_auc_above_chance(labelled):
    design = feature_matrix(labelled)
    assert auc_of(score(fit(design, FAST), design)) > 0.5


def test_held_out_accuracy_on_planted_signal(spark):
    # Made-up trips: the label is whether a hidden value exceeds 0.5, and
    # travel_sec carries that value; every tenth travel_sec is missing and
    # the other features are noise.
    n = 600
    base = spark.range(n).withColumn("_hidden", F.rand(7))
    cols = {f: F.rand(100 + i) for i, f in enumerate(MODEL_FEATURES)}
    cols["travel_sec"] = F.when(F.col("id") % 10 == 0, F.lit(None)).otherwise(
        F.col("_hidden") * 1000)
    rows = base.withColumns(cols).select(
        F.format_string("%013d", "id").alias(TRIP), *MODEL_FEATURES,
        (F.col("_hidden") > 0.5).cast("int").alias("label"))
    split = stratified_split(rows, 0.3, 1021)
    design = feature_matrix(split, extra=["split"])
    model = fit(design.where("split = 'train'"), FAST)
    held_out = score(model, design.where("split = 'test'"))
    assert held_out.count() == round(0.3 * rows.where("label = 1").count()) + round(
        0.3 * rows.where("label = 0").count())
    assert roc_auc(held_out).first()["auc"] > 0.85


def test_a_model_that_does_not_load_is_not_trained_again(spark, monkeypatch):
    # A made-up failure that is not about a missing model.
    def broken(*_):
        raise OSError("disk")

    monkeypatch.setattr("roadlens.plans.modelling.load_model", broken)
    monkeypatch.setattr("roadlens.plans.modelling.final_model_job", lambda *_: pytest.fail("trained again"))
    with pytest.raises(OSError, match="disk"):
        saved_model(spark, data_dir("sf0.01"))


def test_trip_features_are_computed_once_until_the_readings_change(spark, tmp_path, monkeypatch):
    def write(*seconds: int) -> None:
        rows = spark.createDataFrame([(trip, *[float(s % 7)] * 8, float(s), 3.0) for trip in "ab" for s in seconds], READING_SCHEMA)
        rows.write.mode("overwrite").parquet(f"{tmp_path}/readings.parquet")

    computed = []
    monkeypatch.setattr(modelling, "feature_table", lambda *a, **k: computed.append(a) or feature_table(*a, **k))
    feed = [("a", 1, "f", 2), ("b", 0, "f", 3)]
    spark.createDataFrame(feed, LABEL_SCHEMA).write.parquet(f"{tmp_path}/trip_labels.parquet")
    write(*range(20))
    for _ in range(2):
        assert {(r[TRIP], r["label"], r["travel_sec"]) for r in labelled_features(spark, str(tmp_path)).collect()} == {("a", 1, 19.0), ("b", 0, 19.0)}
    assert len(computed) == 1
    write(*range(31))
    assert {r["travel_sec"] for r in labelled_features(spark, str(tmp_path)).collect()} == {30.0}
    assert len(computed) == 2


def test_many_rows_are_summed_for_two_columns_at_once(monkeypatch):
    rng, rows, nodes, width = np.random.default_rng(3), 30_000, 3, trees.BINS + 1
    code, at, value = rng.integers(0, width, (5, rows), np.uint8), rng.integers(0, nodes, rows), rng.normal(size=rows)
    columns, plain, passes = np.array([0, 1, 4]), np.bincount, []
    monkeypatch.setattr(trees.np, "bincount", lambda *a, **k: passes.append(1) or plain(*a, **k))
    found, = trees._sums(code, columns, np.arange(rows), at, nodes, value)
    assert len(passes) == 2
    for k, column in enumerate(columns):
        expected = plain(at * width + code[column], value, minlength=nodes * width).reshape(nodes, width)
        assert np.allclose(found[:, k], expected, atol=1e-9)
