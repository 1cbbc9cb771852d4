"""Modelling jobs: dataset, model selection, final model, scoring, importance.

Trips' feature rows are joined with their resolved labels; boosted trees are
trained on the design matrix. Model selection fits every grid point on every
fold, each fit as one task. Selection results and the final model are written
under an artifact folder that stands for the tables they came from, so scoring
and reporting runs reuse them, and changed tables get results of their own.
"""

from __future__ import annotations

import itertools
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from roadlens.operators.metrics import binary_metrics, roc_auc
from roadlens.operators.model import (
    TreeParams, feature_matrix, fit, fit_many, load_model, save_model, score, score_folds, split_counts, training_rows,
)
from roadlens.operators.trees import Trees
from roadlens.operators.splits import stratified_folds, stratified_split
from roadlens.plans.labels import resolved_labels
from roadlens.plans.telemetry import SPLIT_TABLES, feature_table
from roadlens.schema import FEATURE_COLUMNS, TRIP
from roadlens.session import artifact_dir, is_written, source_key, table_version, work_dir

log = logging.getLogger("roadlens")

# The model-selection grid, in its listed order (the first wins a tie).
GRID_VALUES = {
    "max_depth": [5, 7],
    "subsample": [0.5, 1.0],
    "colsample_bytree": [0.5, 0.7],
    "colsample_bylevel": [0.5, 0.7],
}
GRID = [TreeParams(**dict(zip(GRID_VALUES, combo)))
        for combo in itertools.product(*GRID_VALUES.values())]
FOLDS = 5
SEED = 1021


def kept_features(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Feature rows of a split, computed once in an application for as long as its readings stay the same.

    Selecting, training and scoring a model all need them, and computing them
    takes far longer than reading the one row of each trip.
    """
    version = table_version(spark, data_dir, SPLIT_TABLES[split])
    path = work_dir(spark, "kept_features", source_key(data_dir), split, version)
    if not is_written(spark, path):
        feature_table(spark, data_dir, split, compat=True).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def labelled_features(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Feature rows of trips with a resolved label; ``label`` is the last column.

    The rows, one for each trip, are checkpointed: folds, fits and scores read
    them many times, and must not join them with the labels each time.
    """
    features = kept_features(spark, data_dir, split)
    return features.join(resolved_labels(spark, data_dir, split), TRIP).select(
        *FEATURE_COLUMNS, "label").checkpoint()


def modelling_dataset_job(spark: SparkSession, data_dir: str, split: str = "train",
                          out_dir: str | None = None) -> DataFrame:
    """Write the modelling dataset of a split (overwrite) and return it."""
    path = f"{out_dir or work_dir(spark, 'modelling_dataset', source=data_dir)}/{split}"
    labelled_features(spark, data_dir, split).write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    log.info("modelling dataset %s: %d labelled trips", split, written.count())
    return written


def feature_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training trips as design vectors, raw values with NULLs beside them."""
    return feature_matrix(labelled_features(spark, data_dir))


def auc_of(scored: DataFrame) -> float | None:
    """Exact tie-aware ROC-AUC of a scored frame as a number."""
    return roc_auc(scored).select("auc").first()[0]


def fold_aucs(scored: DataFrame) -> DataFrame:
    """Exact ROC-AUC of each (grid_index, fold), ties counted half; null without both labels."""
    keys = ["grid_index", "fold"]
    steps = scored.groupBy(*keys, "score").agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    below = F.sum("neg").over(Window.partitionBy(*keys).orderBy("score")) - F.col("neg")
    won = steps.withColumn("won", F.col("pos") * (below + F.col("neg") / 2))
    pairs = F.sum("pos") * F.sum("neg")
    return won.groupBy(*keys).agg(F.sum(F.col("pos") + F.col("neg")).alias("n_valid"), F.try_divide(F.sum("won"), pairs).alias("auc"))


def cross_validate(spark: SparkSession, labelled: DataFrame, grid: list[TreeParams] = GRID,
                   k: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Validation AUC of every grid point on every fold (grid x k rows)."""
    design = feature_matrix(stratified_folds(labelled, k, seed), extra=["fold"]).checkpoint()
    models = fit_many(spark, training_rows(design, "fold"), grid, range(k)).checkpoint()
    points = spark.createDataFrame(
        [(i, p.max_depth, p.subsample, p.colsample_bytree, p.colsample_bylevel) for i, p in enumerate(grid)],
        "grid_index int, max_depth int, subsample double, colsample_bytree double, colsample_bylevel double")
    return points.join(fold_aucs(score_folds(models, design, len(grid))), "grid_index").select(*points.columns[1:], "grid_index", "fold", "n_valid", "auc")


def artifact(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of a result that was made from the training tables as they are now."""
    version = table_version(spark, data_dir, "readings", "trip_labels")
    return artifact_dir(spark, data_dir, version, name)


def _selection_path(spark: SparkSession, data_dir: str) -> str:
    return artifact(spark, data_dir, "cv_folds")


def run_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the grid on labelled training trips and save the fold table."""
    path = _selection_path(spark, data_dir)
    cross_validate(spark, labelled_features(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fold_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved fold table, computing it first when there is none."""
    try:
        return spark.read.parquet(_selection_path(spark, data_dir))
    except AnalysisException:
        return run_cross_validation(spark, data_dir)


def summarize_selection(folds: DataFrame) -> DataFrame:
    """Mean validation AUC per grid point and the best point (first on ties)."""
    keys = ["max_depth", "subsample", "colsample_bytree", "colsample_bylevel"]
    per_point = folds.groupBy("grid_index", *keys).agg(F.avg("auc").alias("mean_auc"))
    best = per_point.agg(F.min_by("grid_index", F.struct(-F.col("mean_auc"), F.col("grid_index"))))
    return (per_point.withColumn("best", F.col("grid_index") == best.scalar())
            .orderBy("grid_index").select(*keys, "mean_auc", "best"))


def model_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 5-fold validation AUC of each of the 16 grid points, best flagged."""
    summary = summarize_selection(run_cross_validation(spark, data_dir))
    best = summary.where("best").first()
    log.info("best grid point %s with cross-validated AUC %.6f",
             {k: best[k] for k in GRID_VALUES}, best["mean_auc"])
    return summary


def cv_fold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation AUC of every grid point on every fold."""
    return fold_results(spark, data_dir).select(
        "max_depth", "subsample", "colsample_bytree", "colsample_bylevel", "fold",
        "n_valid", "auc")


def best_params(spark: SparkSession, data_dir: str) -> TreeParams:
    """The selected grid point (from the saved fold table)."""
    row = summarize_selection(fold_results(spark, data_dir)).where("best").first()
    return TreeParams(**{k: row[k] for k in GRID_VALUES})


def model_path(spark: SparkSession, data_dir: str) -> str:
    return artifact(spark, data_dir, "final_model")


def final_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all labelled training trips with the selected parameters, save
    the model (overwrite) and return the in-sample scores."""
    params = best_params(spark, data_dir)
    design = feature_matrix(labelled_features(spark, data_dir)).persist()
    model = fit(design, params)
    path = model_path(spark, data_dir)
    save_model(spark, model, path)
    scored = score(model, design).select(TRIP, "label", "score")
    scored_path = artifact(spark, data_dir, "scores_train")
    scored.write.mode("overwrite").parquet(scored_path)
    design.unpersist()
    out = spark.read.parquet(scored_path)
    log.info("final model saved to %s; in-sample ROC-AUC %s", path, auc_of(out))
    return out


def saved_model(spark: SparkSession, data_dir: str) -> Trees:
    """Load the final model; only if none was saved, train it first."""
    path = model_path(spark, data_dir)
    try:
        return load_model(spark, path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    final_model_job(spark, data_dir)
    return load_model(spark, path)


def training_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample scores that the final training job wrote; run ``saved_model`` first."""
    return spark.read.parquet(artifact(spark, data_dir, "scores_train"))


def trip_scores(spark: SparkSession, data_dir: str, split: str = "test") -> DataFrame:
    """The saved model's score of every trip of a split, labelled or not."""
    model = saved_model(spark, data_dir)
    trips = kept_features(spark, data_dir, split).withColumn("label", F.lit(None))
    return score(model, feature_matrix(trips)).select(TRIP, "score").checkpoint()


def score_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score labelled hold-out trips with the saved model and write the scores."""
    model = saved_model(spark, data_dir)
    design = feature_matrix(labelled_features(spark, data_dir, "test"))
    path = artifact(spark, data_dir, "scores_test")
    score(model, design).write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path)
    in_sample = auc_of(training_scores(spark, data_dir))
    log.info("hold-out ROC-AUC %s; in-sample ROC-AUC %s", auc_of(out), in_sample)
    return out


def split_train_evaluate(spark: SparkSession, data_dir: str,
                         params: TreeParams | None = None) -> DataFrame:
    """Train on 70% of labelled trips per class and evaluate on the other 30%."""
    params = params or TreeParams()
    labelled = stratified_split(labelled_features(spark, data_dir), 0.3, SEED)
    design = feature_matrix(labelled, extra=["split"]).persist()
    balance = design.groupBy("split").agg(F.count(F.lit(1)).alias("n"),
                                          F.sum("label").alias("positives"))
    for row in balance.collect():
        log.info("split %s: %d trips, %d positive", row["split"], row["n"], row["positives"])
    model = fit(design.where(F.col("split") == "train"), params)
    test = score(model, design.where(F.col("split") == "test")).persist()
    sizes = design.agg(F.count_if(F.col("split") == "train").alias("n_train"),
                       F.count_if(F.col("split") == "test").alias("n_test"))
    auc = roc_auc(test).select("auc")
    metrics = binary_metrics(test).select("f1", "accuracy")
    out = sizes.withColumn("auc", auc.scalar()).withColumn(
        "f1", metrics.select("f1").scalar()).withColumn(
        "accuracy", metrics.select("accuracy").scalar())
    rows = out.collect()
    test.unpersist()
    design.unpersist()
    return spark.createDataFrame(rows, out.schema)


def feature_importance(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Top features of the saved final model by number of splits using them."""
    saved_model(spark, data_dir)
    counts = split_counts(spark, model_path(spark, data_dir))
    ranked = counts.where(F.col("splits") > 0).orderBy(F.desc("splits"), "feature").limit(top)
    order = Window.orderBy(F.desc("splits"), "feature")
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "feature",
                         "splits")
