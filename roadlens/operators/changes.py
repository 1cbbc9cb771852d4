"""Changes against earlier rows: k-row lag differences, rates, time lags.

A trip's rows are ordered by second with NULL first, and "k rows before"
counts rows, not seconds. All lags of one call share one window node.

The earlier value comes from ``window_lag`` by default. A caller that has
the earlier rows as columns already (the path for oversized trips joins them
in by position) passes its own ``previous(column, k)``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions import circular_difference, rate
from roadlens.operators.hot import CHUNK, running, with_positions
from roadlens.operators.windows import trip_order
from roadlens.schema import ORDER, TRIP


Previous = Callable[[str, int], Column]


def window_lag(col: str, k: int) -> Column:
    """The value of ``col`` k rows earlier in the trip (NULL before the start)."""
    return F.lag(col, k).over(trip_order())


def lag_change(col: str, k: int, source: str | None = None,
               circular: bool = False, previous: Previous = window_lag) -> Column:
    """``|col - source k rows before|``, 0 when missing or NULL.

    ``source`` defaults to ``col``; naming another column compares with that
    column's earlier value. ``circular`` measures angles the short way round.
    """
    diff = F.abs(F.col(col) - previous(source or col, k))
    if circular:
        diff = circular_difference(diff)
    return F.coalesce(diff, F.lit(0.0))


def elapsed(k: int, order: str = ORDER, previous: Previous = window_lag) -> Column:
    """``second - second k rows before``, 0 when missing or NULL."""
    return F.coalesce(F.col(order) - previous(order, k), F.lit(0.0))


def lag_changes(df: DataFrame, columns: Sequence[str], k: int = 5,
                lag_of: Mapping[str, str] | None = None,
                circular: Sequence[str] = (), suffix: str | None = None,
                previous: Previous = window_lag) -> DataFrame:
    """Add ``<col>_sub_t<k>`` for each column and ``second_sub_t<k>``.

    ``lag_of`` maps a column to the column whose earlier value it is compared
    with (the feature file compares accz with the earlier accy).
    """
    suffix = suffix or f"_sub_t{k}"
    lag_of = dict(lag_of or {})
    new = {f"{c}{suffix}": lag_change(c, k, lag_of.get(c), c in circular, previous)
           for c in columns}
    new[f"{ORDER}{suffix}"] = elapsed(k, previous=previous)
    return df.withColumns(new)


def with_rates(df: DataFrame, columns: Sequence[str], k: int = 5,
               names: Mapping[str, str] | None = None) -> DataFrame:
    """Add rates ``<col>_sub_t<k> / second_sub_t<k>`` (0 on a zero gap)."""
    names = dict(names or {})
    per = f"{ORDER}_sub_t{k}"
    return df.withColumns({names.get(c, f"{c}_rate"): rate(f"{c}_sub_t{k}", per)
                           for c in columns})


def lag_by_time(series: DataFrame, columns: Sequence[str], seconds: int = 5,
                suffix: str = "_5s") -> DataFrame:
    """Change against the latest row at least ``seconds`` earlier in time.

    The reference row is the trip's last row with ``second <= second - seconds``
    (a range frame, evaluated incrementally per trip). Rows with a NULL second
    are left out. For each column adds ``<col>_sub<suffix>`` = the absolute
    change and ``<col>_rate<suffix>`` = change per second; both are 0 when no
    reference row exists.
    """
    timed = series.where(F.col(ORDER).isNotNull())
    seconds = int(seconds)
    frame = (Window.partitionBy(TRIP).orderBy(ORDER)
             .rangeBetween(Window.unboundedPreceding, -seconds))
    ref_second = F.last(ORDER, ignorenulls=True).over(frame)
    out = timed.withColumn("_ref_second", ref_second)
    out = out.withColumns({f"_ref_{c}": F.last(c).over(frame) for c in columns})
    return _time_changes(out, columns, suffix)


def _time_changes(out: DataFrame, columns: Sequence[str], suffix: str) -> DataFrame:
    """Changes and rates against the ``_ref_second`` / ``_ref_<col>`` columns."""
    new = {}
    for c in columns:
        change = F.abs(F.col(c) - F.col(f"_ref_{c}"))
        new[f"{c}_sub{suffix}"] = F.coalesce(change, F.lit(0.0))
        new[f"{c}_rate{suffix}"] = F.coalesce(
            F.try_divide(change, F.col(ORDER) - F.col("_ref_second")), F.lit(0.0))
    out = out.withColumns(new)
    return out.drop("_ref_second", *[f"_ref_{c}" for c in columns])


def lag_by_time_distributed(series: DataFrame, columns: Sequence[str], seconds: int = 5,
                            suffix: str = "_5s") -> DataFrame:
    """``lag_by_time`` without a trip window, for trips too long for one task.

    An as-of join by one distributed sort: every per-second row enters twice,
    as a source keyed by its second and as a probe keyed by its second minus
    ``seconds``. In (trip, key) order, sources before probes on equal keys, a
    probe's reference row is the latest source before it, that is the running
    maximum of (second, values) over the sources. ``running`` carries that
    maximum across the chunks of a long trip. Rows with a NULL second are
    left out, as in ``lag_by_time``.
    """
    timed = series.where(F.col(ORDER).isNotNull())
    seconds = int(seconds)
    ref = F.struct(F.col(ORDER).alias("_s"), *[F.col(c).alias(c) for c in columns])
    sources = timed.select("*", F.col(ORDER).alias("_key"), F.lit(0).alias("_kind"),
                           ref.alias("_ref"))
    ref_type = sources.schema["_ref"].dataType
    probes = timed.select("*", (F.col(ORDER) - seconds).alias("_key"), F.lit(1).alias("_kind"),
                          F.lit(None).cast(ref_type).alias("_ref"))
    ordered = with_positions(sources.unionByName(probes), [TRIP], ["_key", "_kind"], "_pos")
    found = running(ordered, {"_last": ("max", F.col("_ref"))}, pos="_pos")
    found = found.where(F.col("_kind") == 1).withColumns(
        {"_ref_second": F.col("_last._s"), **{f"_ref_{c}": F.col(f"_last.{c}") for c in columns}})
    out = _time_changes(found, columns, suffix)
    return out.drop("_key", "_kind", "_ref", "_last", "_pos", CHUNK)
