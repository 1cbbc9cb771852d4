"""Step signs and longest runs of increases.

The longest stretch of consecutive rising rows is found in one pass over the
trip-ordered rows: a running maximum remembers the position of the latest
non-rising row, so the current run length is ``seq - that position``, and the
longest run is a plain per-trip maximum. All signals share one sort and one
aggregate, instead of one islands query and one join per signal.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions import sign_int
from roadlens.operators.changes import Previous, window_lag
from roadlens.operators.windows import trip_order, trip_so_far, whole_trip
from roadlens.schema import RUN_SIGNALS

# Signals whose compatibility sign marks any change, not a rise.
CHANGE_SIGNALS = ("accx", "accy", "accz", "gyrox", "gyroy", "gyroz")
# The compatibility sign of accz compares with the previous accy.
COMPAT_SIGN_SOURCE = {"accz": "accy"}


def step_sign(col: str, compat: bool, source: str | None = None,
              previous: Previous = window_lag) -> Column:
    """Sign of the change of ``col`` against the previous row.

    Corrected form: ``sign(x - previous x)``, NULL on the first row or when
    either value is NULL. Compatibility form: the previous value defaults to 0
    (so the first row compares with 0), and change signals take the sign of
    the absolute difference, i.e. they mark change rather than rise.
    """
    prev = previous(source or col, 1)
    if not compat:
        return sign_int(F.col(col) - prev)
    diff = F.col(col) - F.coalesce(prev, F.lit(0.0))
    return sign_int(F.abs(diff) if col in CHANGE_SIGNALS else diff)


def with_step_signs(df: DataFrame, signals: Sequence[str] = RUN_SIGNALS,
                    compat: bool = False, with_seq: bool = True,
                    sources: Mapping[str, str] | None = None,
                    previous: Previous = window_lag) -> DataFrame:
    """Add ``seq`` (position from 1) and ``sgn_<signal>`` for each signal."""
    if sources is None:
        sources = sign_sources(compat)
    new = {f"sgn_{s}": step_sign(s, compat, sources.get(s), previous) for s in signals}
    if with_seq:
        new = {"seq": F.row_number().over(trip_order()), **new}
    return df.withColumns(new)


def sign_sources(compat: bool) -> dict[str, str]:
    """Columns whose previous value a signal's sign compares with, when not its own."""
    return dict(COMPAT_SIGN_SOURCE) if compat else {}


def run_length(signal: str, last_break: Column) -> Column:
    """Length of the rising stretch ending at this row, NULL if it does not rise."""
    return F.when(F.col(f"sgn_{signal}").eqNullSafe(1),
                  F.col("seq") - F.coalesce(last_break, F.lit(0)))


def break_position(signal: str) -> Column:
    """``seq`` on rows that do not rise (NULL sign included), else NULL."""
    return F.when(~F.col(f"sgn_{signal}").eqNullSafe(1), F.col("seq"))


def rank_in_sign(sign: Column, counts: Mapping[str, Column]) -> Column:
    """Running count of rows with this row's sign, from running counts per sign."""
    return (F.when(sign == -1, counts["-1"]).when(sign == 0, counts["0"])
            .when(sign == 1, counts["1"]).otherwise(counts["null"]))


def sign_indicators(sign: Column) -> dict[str, Column]:
    """0/1 indicators of each sign value, NULL counted as its own value."""
    return {"-1": F.when(sign == -1, 1).otherwise(0), "0": F.when(sign == 0, 1).otherwise(0),
            "1": F.when(sign == 1, 1).otherwise(0),
            "null": F.when(sign.isNull(), 1).otherwise(0)}


def mixed_island(signal: str, rank: Column) -> Column:
    """Island number of a rising row of ``signal``: ``seq`` minus the rank in sign."""
    return F.when(F.col(f"sgn_{signal}").eqNullSafe(1), F.col("seq") - rank)


def with_run_lengths(df: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Add ``run_<signal>``: length of the rising stretch ending at this row.

    NULL on rows that do not rise; a NULL sign breaks a stretch.
    """
    breaks = {f"_brk_{s}": F.max(break_position(s)).over(trip_so_far()) for s in signals}
    out = df.withColumns(breaks)
    runs = {f"run_{s}": run_length(s, F.col(f"_brk_{s}")) for s in signals}
    return out.withColumns(runs).drop(*breaks)


def with_mixed_islands(df: DataFrame, signal: str, partition_signal: str) -> DataFrame:
    """Island numbers of ``signal`` taken from the islands of another sign.

    The feature file numbers rows of accz within the partition of the accy
    sign: ``seq - row_number() over (trip, sgn_accy order by second)``, and then
    counts accz-rising rows per island number. The row number within the sign
    partition is a running count of rows with the same sign, so it shares the
    trip ordering; the largest island is then the count of the most common
    island number (``mode``), taken over the whole trip.
    """
    sgn = F.col(f"sgn_{partition_signal}")
    running = {f"_cnt_{v}": F.sum(ind).over(trip_so_far())
               for v, ind in sign_indicators(sgn).items()}
    out = df.withColumns(running)
    rank = rank_in_sign(sgn, {v: F.col(f"_cnt_{v}") for v in sign_indicators(sgn)})
    out = out.withColumn(f"island_{signal}", mixed_island(signal, rank)).drop(*running)
    return out.withColumn(f"island_mode_{signal}",
                          F.mode(f"island_{signal}").over(whole_trip()))


def longest_run_aggs(signals: Sequence[str], compat: bool,
                     mixed: Sequence[str] = ()) -> list[Column]:
    """Per-trip aggregates ``<signal>_max_inc_num`` over prepared rows.

    Corrected form: 0 when a signal never rises. Compatibility form: NULL
    when it never rises, and every count is NULL when speed never rises
    (the feature file anchors its run table on the speed runs).
    """
    longest = {}
    for s in signals:
        if s in mixed:
            hit = F.col(f"island_{s}") == F.col(f"island_mode_{s}")
            longest[s] = F.sum(F.when(hit, F.lit(1)).cast("long"))
        else:
            longest[s] = F.max(F.col(f"run_{s}")).cast("long")
    return finish_runs(longest, signals, compat)


def finish_runs(longest: Mapping[str, Column], signals: Sequence[str],
                compat: bool) -> list[Column]:
    """Named run columns from each signal's longest run (NULL when it never rises)."""
    out = []
    for s in signals:
        value = longest[s]
        if compat and "speed" in longest and s != "speed":
            value = F.when(longest["speed"].isNotNull(), value)
        elif not compat:
            value = F.coalesce(value, F.lit(0).cast("long"))
        out.append(value.alias(f"{s}_max_inc_num"))
    return out


def prepare_runs(df: DataFrame, signals: Sequence[str] = RUN_SIGNALS,
                 compat: bool = False) -> DataFrame:
    """Signs, run lengths (and compatibility islands) ready for aggregation."""
    out = with_step_signs(df, signals, compat)
    if compat and "accz" in signals:
        plain = [s for s in signals if s != "accz"]
        out = with_run_lengths(out, plain)
        return with_mixed_islands(out, "accz", "accy")
    return with_run_lengths(out, signals)


def longest_runs(df: DataFrame, key: str, signals: Sequence[str] = RUN_SIGNALS,
                 compat: bool = False) -> DataFrame:
    """One row per trip with the longest run of increases of each signal."""
    prepared = prepare_runs(df, signals, compat)
    mixed = ("accz",) if compat and "accz" in signals else ()
    return prepared.groupBy(key).agg(*longest_run_aggs(signals, compat, mixed))
