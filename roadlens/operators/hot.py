"""Trips too long for one task: positions, lags, running values, percentiles.

Per-trip windows put all rows of a trip into one task. That is right for
ordinary trips (a few thousand seconds), but one device or trip may hold a
large share of all readings. The operators here give the same results as
the trip windows without ever grouping a whole trip in one task or on the
driver:

* ``with_positions`` numbers rows within a group in a given order. The rows
  are range-partitioned on (group, order), so a long group spans many
  partitions. Each partition is sorted, and a row's number is the row count
  of its group in earlier partitions plus its place in its own. The numbered
  rows are stored in the shared folder, so a retried task sees exactly the same
  numbers.
* ``with_lags`` gives each row values of rows some places earlier. It cuts a
  group into blocks of positions, and a block also gets the last rows of the
  block before it, so one shuffle serves all lags.
* ``running`` computes running maxima and sums in position order. Each
  partition of the range partitioning (``chunk``) runs its own window and
  adds the carry of the earlier chunks of the group, a small table.
* ``group_percentiles`` gives exact percentiles with Spark's linear
  interpolation. A sketch encloses each percentile between two values; the rows
  below them are counted, and only the few between them are ranked.

``split_hot`` sorts trips into the ordinary and the oversized ones by their
reading count. Only the trip id column is read for that. The set of oversized
trips is bounded by total rows / ``hot_rows`` and is broadcast only when
that bound is small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.schema import TRIP
from roadlens.session import stored

# Rows per trip above which a trip takes the distributed path. On the window
# path Spark's exact percentile keeps every value of a trip in one in-memory
# map that cannot spill; the feature row takes about thirty percentiles, so
# 200,000 rows keep one task's maps to a few hundred megabytes. Ordinary
# trips have a few thousand readings and stay far below.
HOT_ROWS = 200_000
# Largest number of oversized trip ids that is broadcast to the scans.
BROADCAST_KEYS = 200_000
CHUNK = "_chunk"
# Rows of a group that one window holds when lags and running values are computed.
BLOCK_ROWS = 50_000
# Rank error of the sketches, as a share of a group's rows, is one in so many.
SKETCH = 10_000


def split_hot(readings: DataFrame, hot_rows: int = HOT_ROWS, key: str = TRIP,
              ) -> tuple[DataFrame, DataFrame | None, int]:
    """``(ordinary, oversized, number of oversized trips)`` of the readings.

    ``oversized`` is None when no trip has more than ``hot_rows`` readings.
    Counting reads the key column only and merges partial counts before the
    shuffle. Readings without a key go with the ordinary ones. With
    ``hot_rows`` at or below 0 every trip is oversized, and the split is a
    filter on the key instead of joins with the list of trips.
    """
    if hot_rows <= 0:
        keyed = F.col(key).isNotNull()
        n_hot = readings.where(keyed).select(key).distinct().count()
        return readings.where(~keyed), (readings.where(keyed) if n_hot else None), n_hot
    sizes = readings.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    hot_keys = sizes.where((F.col("_rows") > hot_rows) & F.col(key).isNotNull()).select(key)
    n_hot = hot_keys.count()
    if n_hot == 0:
        return readings, None, 0
    keys = F.broadcast(hot_keys) if n_hot <= BROADCAST_KEYS else hot_keys
    return (readings.join(keys, key, "left_anti"), readings.join(keys, key, "left_semi"),
            n_hot)


def with_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   name: str = "pos", partitions: int | None = None,
                   dealt: bool = False, small: bool = False) -> DataFrame:
    """Add ``name``, the 1-based row number within ``keys`` in ``order``, and ``_chunk``.

    ``order`` must make rows unique within a group (add a tie-breaking
    column if needed); NULLs sort first, as in the trip windows.
    ``_chunk`` numbers the contiguous run of a group's rows held by one
    partition, increasing with the position. ``dealt`` says that the rows
    are range-partitioned on (keys, order) already, and ``small`` that a row
    for each group can be broadcast; the rows are then not shuffled again.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [*keys, *order]
    ranged = stored((df if dealt else df.repartitionByRange(n, *cols)).sortWithinPartitions(*cols)
                    .withColumn(CHUNK, F.spark_partition_id())
                    .withColumn("_id", F.monotonically_increasing_id()))
    parts = ranged.groupBy(*keys, CHUNK).agg(F.count(F.lit(1)).alias("_cnt"),
                                             F.min("_id").alias("_first"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = parts.select(*keys, CHUNK, "_first",
                           F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    # Without keys there is one row for each partition.
    out = ranged.join(F.broadcast(offsets) if small or not keys else offsets, [*keys, CHUNK])
    out = out.withColumn(name, F.col("_offset") + F.col("_id") - F.col("_first") + 1)
    return out.drop("_id", "_first", "_offset")


def lag_name(col: str, k: int) -> str:
    return f"_lag{k}_{col}"


def with_lags(df: DataFrame, lags: Mapping[int, Sequence[str]], key: str = TRIP, pos: str = "seq",
              block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``_lag<k>_<col>`` for the columns of each k: the value k positions earlier (NULL if none).

    ``_chunk`` numbers the blocks of positions afterwards, in which the rows then lie.
    """
    far = max(lags)
    at = F.col(pos) - 1
    block = F.floor(at / block_rows).cast("int")
    ends = at % block_rows >= block_rows - far
    rows = df.drop(CHUNK).withColumn(CHUNK, F.explode(F.when(ends, F.array(block, block + 1)).otherwise(F.array(block))))
    order = Window.partitionBy(key, CHUNK).orderBy(pos)
    rows = rows.withColumns({lag_name(c, k): F.lag(c, k).over(order) for k, columns in lags.items() for c in dict.fromkeys(columns)})
    return rows.where(F.col(CHUNK) == block)


def lag_join(df: DataFrame, columns: Sequence[str], k: int, key: str = TRIP, pos: str = "seq") -> DataFrame:
    """Add ``_lag<k>_<col>``: the value of ``col`` k positions earlier (NULL if none)."""
    return with_lags(df, {k: columns}, key, pos)


def joined_lag(col: str, k: int) -> Column:
    """The earlier value added by ``with_lags``, for the operators' ``previous``."""
    return F.col(lag_name(col, k))


def running(df: DataFrame, values: Mapping[str, tuple[str, Column]], key: str = TRIP,
            pos: str = "seq") -> DataFrame:
    """Add running (first row to current row) ``max`` or ``sum`` columns in position order.

    ``values`` maps an output name to ``("max" | "sum", value)``. Expects the
    ``_chunk`` column of ``with_positions``.
    """
    within = Window.partitionBy(key, CHUNK).orderBy(pos).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    agg = {"max": F.max, "sum": F.sum}
    tagged = df.withColumns({f"_v_{n}": v for n, (_, v) in values.items()})
    totals = tagged.groupBy(key, CHUNK).agg(*[agg[kind](f"_v_{n}").alias(f"_t_{n}")
                                               for n, (kind, _) in values.items()])
    before = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = totals.select(key, CHUNK, *[agg[kind](f"_t_{n}").over(before).alias(f"_c_{n}")
                                        for n, (kind, _) in values.items()])
    out = tagged.join(carry, [key, CHUNK], "left")
    new = {}
    for n, (kind, _) in values.items():
        here = agg[kind](f"_v_{n}").over(within)
        if kind == "max":
            new[n] = F.greatest(here, F.col(f"_c_{n}"))
        else:
            new[n] = here + F.coalesce(F.col(f"_c_{n}"), F.lit(0))
    out = out.withColumns(new)
    return out.drop(*[f"_{t}_{n}" for n in values for t in ("v", "c")])


def group_percentiles(df: DataFrame, specs: Mapping[str, tuple[str, float]], key: str = TRIP,
                      small: bool = True) -> DataFrame:
    """One row per group with each named exact percentile ``name: (column, p)``.

    Equal to ``percentile(column, p)`` per group: linear interpolation between
    the values at ranks floor and ceil of ``p * (n - 1)`` among the non-NULL
    values, NULL when there are none. ``df`` is read three times. ``small``
    says that a row for each group can be broadcast.
    """
    columns = list(dict.fromkeys(c for c, _ in specs.values()))
    values = df.select(key, *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(columns)])
    targets = [(j, f"_x{columns.index(c)}", float(p)) for j, (c, p) in enumerate(specs.values())]
    slack = 4 / SKETCH
    around = {x: [q for _, y, p in targets if y == x for q in (max(0.0, p - slack), min(1.0, p + slack))] for _, x, _ in targets}
    sketched = values.groupBy(key).agg(*[F.percentile_approx(x, qs, SKETCH).alias(f"_q{x}") for x, qs in around.items()])
    place = {j: 2 * [i for i, y, _ in targets if y == x].index(j) for j, x, _ in targets}
    bounds = sketched.select(F.col(key).alias("_key"), *[F.col(f"_q{x}")[place[j] + k].alias(f"_{side}{j}") for j, x, _ in targets for k, side in enumerate(("lo", "hi"))])
    rows = values.join(F.broadcast(bounds) if small else bounds, F.col(key).eqNullSafe(F.col("_key")))

    def counted(j: int, x: str, p: float) -> Column:
        below, above = F.col(x) < F.col(f"_lo{j}"), F.col(x) > F.col(f"_hi{j}")
        return F.struct(F.lit(j).alias("_j"), F.lit(p).alias("_p"), F.count(x).alias("_n"), F.count_if(below).alias("_below"), F.count_if(above).alias("_above"),
                        F.max(F.when(below, F.col(x))).alias("_before"), F.min(F.when(above, F.col(x))).alias("_after"))

    sides = rows.groupBy(key).agg(F.array(*[counted(*t) for t in targets]).alias("_t")).select(key, F.inline("_t"))
    inside = F.array(*[F.when(F.col(x).between(F.col(f"_lo{j}"), F.col(f"_hi{j}")), F.struct(F.lit(j).alias("_j"), F.col(x).alias("_v"))) for j, x, _ in targets])
    near = rows.select(key, F.inline(F.array_compact(inside))).groupBy(key, "_j", "_v").agg(F.count(F.lit(1)).alias("_same"))
    near = near.withColumn("_upto", F.sum("_same").over(Window.partitionBy(key, "_j").orderBy("_v")))
    near = near.select(F.col(key).alias("_key"), F.col("_j").alias("_of"), "_v", "_upto", "_same")
    # Ranks count from 0. A rank just outside the enclosed values is that of the next value there.
    found = sides.join(near, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_j") == F.col("_of")), "left")
    position = (F.col("_n") - 1) * F.col("_p")
    end = F.col("_below") + F.col("_upto")

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < end) & (rank >= end - F.col("_same")), F.col("_v")))

    picked = found.groupBy(key, "_j", "_n", "_below", "_above", "_before", "_after", position.alias("_pos")).agg(
        at(F.floor(position)).alias("_v_lo"), at(F.ceil(position)).alias("_v_hi"))

    def outside(rank: Column, value: Column) -> Column:
        return (F.when(value.isNotNull() | (F.col("_n") == 0), value).when(rank == F.col("_below") - 1, F.col("_before"))
                .when(rank == F.col("_n") - F.col("_above"), F.col("_after"))
                .otherwise(F.raise_error(F.lit("a percentile lies outside the sketched bounds")).cast("double")))

    lower, higher = F.floor("_pos"), F.ceil("_pos")
    picked = picked.withColumns({"_v_lo": outside(lower, F.col("_v_lo")), "_v_hi": outside(higher, F.col("_v_hi"))})
    value = (F.when((lower == higher) | (F.col("_v_lo") == F.col("_v_hi")), F.col("_v_lo"))
             .otherwise((higher - F.col("_pos")) * F.col("_v_lo") + (F.col("_pos") - lower) * F.col("_v_hi")))
    return picked.groupBy(key).agg(*[F.max(F.when(F.col("_j") == j, value)).alias(name) for j, name in enumerate(specs)])
