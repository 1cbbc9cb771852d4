"""Distributed ordered computations: ranks within large groups, running sums.

A window ordered over a whole class of trips, or over every distinct score,
would send all rows to one task. These operators keep the work spread:

* ``hash_rank`` ranks rows within a few large groups in a seeded random
  order. Rows are bucketed by the high bits of a 64-bit hash, so bucket
  order is hash order; bucket sizes are a small table whose running totals
  give each bucket's offset, and only the rows of one bucket are ranked
  together.
* ``cumulative_sums`` computes running sums in value order. Approximate
  quantiles split the values into ordered buckets; each bucket sums its own
  rows in order and adds the totals of the buckets before it.

In both, the per-bucket table has a fixed number of rows, so it is the only
thing broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_rank(df: DataFrame, groups: Sequence[str], key: str, seed: int,
              name: str = "rank", bucket_bits: int = 12) -> DataFrame:
    """Add ``name``: position 1..n of each row within its group, in seeded hash order.

    The order is that of ``xxhash64(seed, key)`` with ``key`` breaking ties, so
    the same seed gives the same ranks on every run and partitioning.
    """
    groups = list(groups)
    h = F.xxhash64(F.lit(seed), F.col(key))
    tagged = df.withColumn("_h", h).withColumn("_bucket", F.shiftright("_h", 64 - bucket_bits))
    sizes = tagged.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(*groups, "_bucket",
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*groups, "_bucket").orderBy("_h", key)
    ranked = (tagged.join(F.broadcast(offsets), [*groups, "_bucket"])
              .withColumn(name, F.col("_offset") + F.row_number().over(within)))
    return ranked.drop("_h", "_bucket", "_offset")


def cumulative_sums(df: DataFrame, order: str, values: Sequence[str],
                    descending: bool = False, prefix: str = "cum_",
                    buckets: int = 32) -> DataFrame:
    """Add ``<prefix><value>``: sum of ``value`` over rows at or before this one.

    Rows are taken in ``order`` (descending if asked); ``order`` should be
    unique per row, as when cumulating a table grouped by that column.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(order, probs, 10000)).scalar()
    col = F.col(order)
    # Number of distinct quantile bounds below the value: a bucket index that
    # grows with the value (negated for descending order).
    below = F.array_position(F.sort_array(F.array_union(bounds, F.array(col))), col) - 1
    bucket = -below if descending else below
    ordering = col.desc() if descending else col.asc()
    tagged = df.withColumn("_bucket", bucket)
    totals = tagged.groupBy("_bucket").agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", *[
        F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}")
        for v in values])
    running = Window.partitionBy("_bucket").orderBy(ordering).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = tagged.join(F.broadcast(offsets), "_bucket")
    out = out.withColumns({f"{prefix}{v}": F.col(f"_off_{v}") + F.sum(v).over(running)
                           for v in values})
    return out.drop("_bucket", *[f"_off_{v}" for v in values])


def round_half_up(n: Column, share: float) -> Column:
    """``round(share * n)`` with halves rounded up, computed in exact decimals."""
    return F.round(n.cast("decimal(38,0)") * F.lit(str(share)).cast("decimal(20,10)"), 0
                   ).cast("long")
