"""Boosted-tree model: design matrix, training, scoring and split counts.

A fit is the work of one task on at most ``MAX_FIT_ROWS`` labelled trips, so
the many fits of a model selection run side by side; scoring runs over all
trips wherever they lie. A saved model is a table of tree nodes. The design
vector has each feature twice, its value with NULL as 0 and a 0/1 flag that it
was missing; the trees read the raw values and handle missing ones themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.operators.trees import WALK_ROWS, Trees, grow
from roadlens.schema import MODEL_FEATURES, TRIP

# Labelled trips that one fit learns from; of more, a random sample is taken.
MAX_FIT_ROWS = 200_000
# Trips that one task scores with one of many models.
SCORE_ROWS = 100_000
MISSING = "_missing"


@dataclass(frozen=True)
class TreeParams:
    """Boosting parameters of a fit."""
    max_depth: int = 5
    subsample: float = 1.0
    colsample_bytree: float = 0.7
    colsample_bylevel: float = 0.7
    learning_rate: float = 0.001
    rounds: int = 500
    min_child_weight: int = 1
    seed: int = 1021


def with_design_columns(df: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Add the imputed values and missing flags the assembler reads."""
    values = {f"_v_{f}": F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features}
    flags = {f"{f}{MISSING}": F.col(f).isNull().cast("double") for f in features}
    return df.withColumns({**values, **flags})


def assembler(features: Sequence[str] = MODEL_FEATURES) -> VectorAssembler:
    inputs = [f"_v_{f}" for f in features] + [f"{f}{MISSING}" for f in features]
    return VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="error")


def feature_matrix(labelled: DataFrame, features: Sequence[str] = MODEL_FEATURES,
                   extra: Sequence[str] = ()) -> DataFrame:
    """Trip id, the design vector ``features``, the raw values with NULLs
    kept as an array ``raw_features``, and the label."""
    prepared = with_design_columns(labelled, features)
    vec = assembler(features).transform(prepared)
    raw = F.array(*[F.col(f).cast("double") for f in features])
    return vec.select(TRIP, "features", raw.alias("raw_features"), *extra,
                      F.col("label").cast("double").alias("label"))


def training_rows(design: DataFrame, *extra: str, seed: int = 1021) -> pa.Table:
    """The rows to fit on, in a fixed order."""
    share = MAX_FIT_ROWS / max(1, design.count())
    rows = design if share >= 1 else design.where(F.rand(seed) < share)
    return rows.select(TRIP, "raw_features", "label", *extra).orderBy(TRIP).toArrow()


def _values(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows x features, with NaN for a missing value."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1) if len(column) else np.zeros((0, len(MODEL_FEATURES)))


def fit_many(spark: SparkSession, rows: pa.Table, grid: Sequence[TreeParams], folds: Sequence[int | None]) -> DataFrame:
    """Fit each of ``grid`` without each of ``folds``, one fit per task: grid_index, fold, model."""
    x, y = _values(rows.column("raw_features")), rows.column("label").to_numpy()
    fold = rows.column("fold").to_numpy() if "fold" in rows.column_names else np.full(len(y), -1)
    weight = rows.column("weight").to_numpy() if "weight" in rows.column_names else np.ones(len(y))
    # The deepest trees take longest and come first, so that no long fit is left for the end.
    tasks = sorted(((i, f) for f in folds for i in range(len(grid))), key=lambda task: -grid[task[0]].max_depth)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task in batch.column("id").to_pylist():
                i, f = tasks[task]
                kept = fold != f if f is not None else slice(None)
                model = grow(x[kept], y[kept], **asdict(grid[i]), counts=weight[kept]).pack()
                yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([f], pa.int32()), pa.array([model], pa.binary())], ["grid_index", "fold", "model"])

    return spark.range(0, len(tasks), 1, len(tasks)).mapInArrow(run, "grid_index int, fold int, model binary")


def fit(design: DataFrame, params: TreeParams) -> Trees:
    """Train on a design matrix (``raw_features``, ``label``); a trip counts by its ``weight`` if there is that column."""
    extra = ["weight"] if "weight" in design.columns else []
    fitted = fit_many(design.sparkSession, training_rows(design, *extra), [params], [None])
    return Trees.unpack(bytes(fitted.first()["model"]))


def fit_groups(design: DataFrame, group: str, params: TreeParams, seed: int = 1021) -> DataFrame:
    """One model for each value of the integer column ``group``, each fitted by a task of its own: grid_index, fold, model.

    A group without both labels gets no model. Of a group with more than
    ``MAX_FIT_ROWS`` trips a random sample is taken.
    """
    sizes = design.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where("_n > 0")
    rows = design.join(sizes, group).where(F.rand(seed) * F.col("_n") < MAX_FIT_ROWS).select(group, TRIP, "raw_features", "label")

    def run(trips: pa.Table) -> pa.Table:
        trips = trips.sort_by(TRIP)
        y, fold = trips.column("label").to_numpy(), trips.column(group)[:1]
        models = [grow(_values(trips.column("raw_features")), y, **asdict(params)).pack()] if len(set(y)) == 2 else []
        return pa.table({"grid_index": pa.array([0] * len(models), pa.int32()), "fold": fold[: len(models)], "model": pa.array(models, pa.binary())})

    return rows.groupBy(group).applyInArrow(run, "grid_index int, fold int, model binary")


def score(model: Trees, design: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Trip id, integer label, the ``extra`` columns and the predicted probability of label 1."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = pa.array(model.probability(_values(batch.column("raw_features"))))
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), chance], [*kept, "score"])

    kept = [TRIP, "label", *extra]
    rows = design.select(TRIP, F.col("label").cast("int").alias("label"), *extra, "raw_features")
    schema = T.StructType([rows.schema[c] for c in kept] + [T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(run, schema)


def node_means(model: Trees, design: DataFrame) -> np.ndarray:
    """For each node of each tree, the mean output over the trips of ``design`` that reach it.

    The trips are counted by leaf where they lie; only the counts, as many as
    the model has leaves, are brought together. A node that no trip reaches
    takes the plain mean of what lies below it.
    """
    shape = model.feature.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = np.zeros(shape[0] * shape[1], np.int64)
        for batch in batches:
            x = _values(batch.column("raw_features"))
            for begin in range(0, len(x), WALK_ROWS):
                *_, leaf = model.walk(x[begin : begin + WALK_ROWS])
                reached += np.bincount((leaf + np.arange(shape[0]) * shape[1]).ravel(), minlength=len(reached))
        at = np.flatnonzero(reached)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(reached[at], pa.int64())], ["leaf", "trips"])

    counted = design.select("raw_features").mapInArrow(run, "leaf bigint, trips bigint").groupBy("leaf").agg(F.sum("trips").alias("trips")).toArrow()
    trips = np.zeros(shape[0] * shape[1])
    trips[counted.column("leaf").to_numpy()] = counted.column("trips").to_numpy()
    trips, mean = trips.reshape(shape), model.value.copy()
    for k in range(shape[1] // 2 - 1, -1, -1):
        inner, left, right = model.feature[:, k] >= 0, 2 * k + 1, 2 * k + 2
        both = trips[:, left] + trips[:, right]
        share = np.where(both > 0, trips[:, left] / np.maximum(both, 1), 0.5)
        mean[:, k] = np.where(inner, share * mean[:, left] + (1 - share) * mean[:, right], mean[:, k])
        trips[:, k] = np.where(inner, both, trips[:, k])
    return mean


def credits(model: Trees, means: np.ndarray, design: DataFrame) -> DataFrame:
    """Trip id, score and, for each feature, how much it moved the score's log-odds away from the mean trip's.

    On a trip's way through a tree, every change of the node mean is credited
    to the feature that was tested there.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = np.arange(len(model.feature))
        for whole in batches:
            for begin in range(0, len(whole), WALK_ROWS):
                batch = whole.slice(begin, WALK_ROWS)
                x = _values(batch.column("raw_features"))
                credit, before = np.zeros(x.shape), None
                for node in model.walk(x):
                    if before is not None:
                        row, t = np.nonzero(node != before)
                        tested = model.feature[t, before[row, t]]
                        moved = means[t, node[row, t]] - means[t, before[row, t]]
                        credit += np.bincount(row * x.shape[1] + tested, moved, minlength=x.size).reshape(x.shape)
                    before = node
                chance = 1 / (1 + np.exp(-model.value[tree, before].sum(axis=1)))
                lists = pa.FixedSizeListArray.from_arrays(pa.array(credit.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(TRIP), pa.array(chance), lists], [TRIP, "score", "credits"])

    return design.select(TRIP, "raw_features").mapInArrow(run, f"{TRIP} string, score double, credits array<double>")


def score_folds(models: DataFrame, design: DataFrame, points: int) -> DataFrame:
    """Score every trip with the models that were fitted without its fold, one for each of ``points``: grid_index, fold, label, score."""
    parts = F.lit(max(1, -(-design.count() // SCORE_ROWS)))
    keys = ["grid_index", "fold", "part"]
    sent = models.withColumn("part", F.explode(F.sequence(F.lit(0), (parts - 1).cast("int"))))
    rows = design.select("fold", F.col("label").cast("int").alias("label"), "raw_features", F.pmod(F.xxhash64(TRIP), parts).cast("int").alias("part"))
    rows = rows.withColumn("grid_index", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))

    def run(trips: pa.Table, model: pa.Table) -> pa.Table:
        chance = Trees.unpack(model.column("model")[0].as_py()).probability(_values(trips.column("raw_features"))) if len(trips) else []
        return trips.select(["grid_index", "fold", "label"]).append_column("score", pa.array(chance, pa.float64()))

    return rows.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(run, "grid_index int, fold int, label int, score double")


def save_model(spark: SparkSession, model: Trees, path: str) -> None:
    """Write the nodes of all trees as a table, overwriting the model that is there."""
    tree, node = np.indices(model.feature.shape)
    columns = {"tree": tree, "node": node, **vars(model)}
    nodes = pa.table({name: pa.array(values.ravel()) for name, values in columns.items()})
    spark.createDataFrame(nodes).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> Trees:
    """Read a saved model."""
    nodes = spark.read.parquet(path).orderBy("tree", "node").toArrow()
    shape = nodes.column("tree")[-1].as_py() + 1, -1
    return Trees(*(nodes.column(c).to_numpy().reshape(shape) for c in ("feature", "threshold", "missing_left", "value")))


def split_counts(spark: SparkSession, model_path: str, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Splits per feature over all trees of a saved model (not gain)."""
    names = F.element_at(F.array(*map(F.lit, features)), F.col("feature").cast("int") + 1)
    inner = spark.read.parquet(model_path).where("feature >= 0")
    return inner.groupBy(names.alias("feature")).agg(F.count(F.lit(1)).alias("splits"))
