"""Stratified hold-out split and cross-validation folds of labelled trips.

Both draw a seeded random order within each class with ``hash_rank``, which
ranks exactly without sending a whole class to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.ranking import hash_rank, round_half_up
from roadlens.schema import TRIP


def stratified_split(labelled: DataFrame, test_share: float = 0.3, seed: int = 1021,
                     label: str = "label", key: str = TRIP) -> DataFrame:
    """Add ``split``: exactly round(test_share x class size) ids per class are 'test'."""
    ranked = hash_rank(labelled, [label], key, seed, name="_rank")
    sizes = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    quota = sizes.select(label, round_half_up(F.col("_n"), test_share).alias("_k"))
    out = ranked.join(F.broadcast(quota), label)
    split = F.when(F.col("_rank") <= F.col("_k"), F.lit("test")).otherwise(F.lit("train"))
    return out.withColumn("split", split).drop("_rank", "_k")


def stratified_folds(labelled: DataFrame, k: int = 5, seed: int = 1021,
                     label: str = "label", key: str = TRIP) -> DataFrame:
    """Add ``fold`` in 0..k-1; within a class fold sizes differ by at most one."""
    ranked = hash_rank(labelled, [label], key, seed, name="_rank")
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")
