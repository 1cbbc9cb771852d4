"""Evaluation of scored trips: ROC curve and area, cut-based metrics, histograms.

Scores and labels arrive as a DataFrame with one row per trip. Counts at each
distinct score come from one grouped aggregate; running counts over scores
use ``cumulative_sums``, so no step orders every trip in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.hot import running, with_positions
from roadlens.operators.ranking import cumulative_sums
from roadlens.session import shared_dir


def _class_counts(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Positives and negatives at each distinct score."""
    return scored.groupBy(score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"))


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row per distinct score t: threshold t, fpr and tpr of the cut score >= t."""
    counts = _class_counts(scored, score, label)
    cum = cumulative_sums(counts, score, ["pos", "neg"], descending=True)
    n_pos = scored.agg(F.count_if(F.col(label) == 1)).scalar()
    n_neg = scored.agg(F.count_if(F.col(label) == 0)).scalar()
    return cum.select(F.col(score).cast("double").alias("threshold"),
                      F.try_divide(F.col("cum_neg"), n_neg).alias("fpr"),
                      F.try_divide(F.col("cum_pos"), n_pos).alias("tpr"))


def cut_counts(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Confusion counts and both rates of the cut ``score >= threshold`` at every distinct score."""
    cum = cumulative_sums(_class_counts(scored, score, label), score, ["pos", "neg"], descending=True)
    n_pos = scored.agg(F.count_if(F.col(label) == 1)).scalar()
    n_neg = scored.agg(F.count_if(F.col(label) == 0)).scalar()
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    return cum.select(F.col(score).alias("threshold"), tp.alias("tp"), fp.alias("fp"),
                      (n_pos - tp).alias("fn"), (n_neg - fp).alias("tn"),
                      F.try_divide(tp, n_pos).alias("tpr"), F.try_divide(fp, n_neg).alias("fpr"))


def grouped_auc(scored: DataFrame, group: str, score: str = "score", label: str = "label") -> DataFrame:
    """Exact ROC-AUC within each group, ties counted half; NULL without both labels.

    Running counts go through chunks of the sorted scores, so a group may be
    as large as it likes.
    """
    steps = scored.groupBy(group, score).agg(F.count_if(F.col(label) == 1).alias("pos"),
                                             F.count_if(F.col(label) == 0).alias("neg"))
    steps = running(with_positions(steps, [group], [score], "pos_in_group"), {"upto": ("sum", F.col("neg"))}, group, "pos_in_group")
    won = F.sum(F.col("pos") * (F.col("upto") - F.col("neg") / 2))
    return steps.groupBy(group).agg(F.try_divide(won, F.sum("pos") * F.sum("neg")).alias("auc"))


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Exact ROC-AUC: share of (positive, negative) pairs ordered right, ties half.

    At each distinct score the positives there beat every negative scored
    lower and tie with the negatives at the same score; the sum over scores
    divided by (positives x negatives) is the area under the full ROC curve.
    """
    counts = _class_counts(scored, score, label)
    cum = cumulative_sums(counts, score, ["neg"], descending=True)
    # Pairs won = P*N - sum(pos * negatives at or above) + half the ties.
    sums = cum.agg(F.sum(F.col("pos") * F.col("cum_neg")).alias("s_above"),
                   F.sum(F.col("pos") * F.col("neg")).alias("s_tied"))
    above = sums.select("s_above").scalar()
    tied = sums.select("s_tied").scalar()
    totals = scored.agg(F.count_if(F.col(label) == 1).alias("n_pos"),
                        F.count_if(F.col(label) == 0).alias("n_neg"))
    pairs = (F.col("n_pos") * F.col("n_neg")).cast("double")
    return totals.select("n_pos", "n_neg",
                         F.try_divide(pairs - above + 0.5 * tied, pairs).alias("auc"))


def roc_auc_binned(scored: DataFrame, score: str = "score", label: str = "label",
                   bins: int = 1000) -> DataFrame:
    """ROC-AUC with scores grouped into ``bins`` equal bins of [0, 1].

    Pairs within one bin count as ties, so the error is at most the share of
    positive-negative pairs that share a bin. The bin table has at most
    ``bins`` rows, so its running sum runs in one small task.
    """
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1))
    counts = (scored.withColumn("_bin", b.cast("int"))
              .groupBy("_bin").agg(F.count_if(F.col(label) == 1).alias("pos"),
                                   F.count_if(F.col(label) == 0).alias("neg")))
    below = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    won = F.sum(F.col("pos") * (F.col("_neg_below") + 0.5 * F.col("neg")))
    sums = counts.withColumn("_neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0))).agg(
        F.coalesce(F.sum("pos"), F.lit(0)).alias("n_pos"), F.coalesce(F.sum("neg"), F.lit(0)).alias("n_neg"), won.alias("_won"))
    return sums.select("n_pos", "n_neg", F.try_divide(
        "_won", (F.col("n_pos") * F.col("n_neg")).cast("double")).alias("auc"))


def _cells(scored: DataFrame, score: str, label: str, cut: float) -> DataFrame:
    pred = F.col(score) > cut
    y = F.col(label) == 1
    return scored.agg(F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
                      F.count_if(~pred & y).alias("fn"), F.count_if(~pred & ~y).alias("tn"))


def binary_metrics(scored: DataFrame, score: str = "score", label: str = "label",
                   cut: float = 0.5) -> DataFrame:
    """tp, fp, fn, tn at ``score > cut``, F1 (0 when undefined) and accuracy."""
    cells = _cells(scored, score, label, cut)
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    f1 = F.coalesce(F.try_divide(2 * tp, (2 * tp + fp + fn).cast("double")), F.lit(0.0))
    acc = F.try_divide(tp + tn, (tp + fp + fn + tn).cast("double"))
    return cells.select("tp", "fp", "fn", "tn", f1.alias("f1"), acc.alias("accuracy"))


def confusion_matrix(scored: DataFrame, score: str = "score", label: str = "label",
                     cut: float = 0.5) -> DataFrame:
    """Rows for true label 0 and 1 with counts predicted 0 and predicted 1."""
    cells = _cells(scored, score, label, cut)
    rows = F.array(
        F.struct(F.lit(0).alias("label"), F.col("tn").alias("pred_0"), F.col("fp").alias("pred_1")),
        F.struct(F.lit(1).alias("label"), F.col("fn").alias("pred_0"), F.col("tp").alias("pred_1")))
    return cells.select(F.inline(rows))


def trim_outliers(df: DataFrame, column: str, k: float = 3.0) -> DataFrame:
    """Rows whose ``column`` lies within k sample standard deviations of the mean.

    Rows with NULL ``column`` are dropped. Mean and spread are scalar
    subqueries, evaluated once and inlined into the filter.
    """
    present = df.where(F.col(column).isNotNull())
    mean = present.agg(F.avg(column)).scalar()
    std = present.agg(F.stddev_samp(column)).scalar()
    return present.where(F.abs(F.col(column) - mean) <= k * std)


def class_histogram(df: DataFrame, column: str, label: str = "label",
                    bins: int = 20) -> DataFrame:
    """Per-class density histogram over equal bins spanning all rows' range.

    Empty bins are included. The largest value falls in the last bin. When
    every value is equal, all rows go to bin 0 and the density is NULL.
    """
    lo = df.agg(F.min(column)).scalar()
    hi = df.agg(F.max(column)).scalar()
    width = (hi - lo) / bins
    idx = F.when(width > 0, F.least(F.floor((F.col(column) - lo) / width), F.lit(bins - 1))
                 ).otherwise(F.lit(0)).cast("int")
    counts = df.groupBy(label, idx.alias("bin")).agg(F.count(F.lit(1)).alias("trips"))
    classes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_class_n"))
    grid = classes.select(label, "_class_n",
                          F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [label, "bin"], "left").fillna(0, ["trips"])
    density = F.when(width > 0, F.col("trips") / (F.col("_class_n") * width))
    return out.select(label, "bin", (lo + F.col("bin") * width).alias("bin_lo"),
                      (lo + (F.col("bin") + 1) * width).alias("bin_hi"),
                      F.col("trips").cast("long"), density.cast("double").alias("density"))


def trimmed_class_histograms(df: DataFrame, columns: Sequence[str], label: str = "label",
                             bins: int = 20, k: float = 3.0) -> DataFrame:
    """Per-column, per-class density histograms, each column trimmed first.

    For every column on its own: values that are NULL or NaN are dropped,
    then values more than ``k`` sample standard deviations from the column's
    mean; ``bins`` equal bins span the kept values of both classes, and
    density = trips / (class's kept rows x bin width). Empty bins are
    included; when a column's kept values are all equal, its rows go to bin
    0 with NULL density. This is ``trim_outliers`` plus ``class_histogram``
    for many columns at once.

    The columns are stacked into (feature, value) rows, so one plan trims
    and bins all of them with grouped aggregates instead of a driver loop.
    The per-column tables broadcast to the rows hold one row per column.
    Four aggregates read the stacked rows, so they are checkpointed once to
    the shared checkpoint folder; otherwise each aggregate would recompute
    the input (for feature rows, the whole feature job).
    """
    shared_dir(df.sparkSession)
    long = df.select(label, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [label], list(columns), "feature", "value")
    present = long.where(F.col("value").isNotNull() & ~F.isnan("value")).checkpoint()
    stats = present.groupBy("feature").agg(F.avg("value").alias("_m"),
                                           F.stddev_samp("value").alias("_s"))
    kept = present.join(F.broadcast(stats), "feature").where(
        F.abs(F.col("value") - F.col("_m")) <= k * F.col("_s")).drop("_m", "_s")
    span = kept.groupBy("feature").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    span = span.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    width = F.col("_w")
    idx = F.when(width > 0, F.least(F.floor((F.col("value") - F.col("_lo")) / width),
                                    F.lit(bins - 1))).otherwise(F.lit(0)).cast("int")
    counts = (kept.join(F.broadcast(span), "feature")
              .groupBy("feature", label, idx.alias("bin"))
              .agg(F.count(F.lit(1)).alias("trips")))
    classes = kept.groupBy("feature", label).agg(F.count(F.lit(1)).alias("_class_n"))
    grid = classes.join(F.broadcast(span), "feature").select(
        "feature", label, "_class_n", "_lo", "_w",
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["feature", label, "bin"], "left").fillna(0, ["trips"])
    density = F.when(width > 0, F.col("trips") / (F.col("_class_n") * width))
    return out.select("feature", label, "bin",
                      (F.col("_lo") + F.col("bin") * width).alias("bin_lo"),
                      (F.col("_lo") + (F.col("bin") + 1) * width).alias("bin_hi"),
                      F.col("trips").cast("long"), density.cast("double").alias("density"))
