"""Per-trip profile aggregates: quantiles, moments, rates and threshold counts.

Exact percentiles interpolate linearly at rank p(n-1) of the sorted non-null
values. Several percentiles of one column are picked from one sorted list.
Thresholds that rows are compared with are whole-trip window aggregates, so
counting needs no join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.operators.windows import whole_trip
from roadlens.schema import TRIP


def quantile_columns(col: str | Column, probs: Mapping[str, float]) -> list[Column]:
    """Named exact percentiles of one column from a single aggregate buffer.

    Equal to ``percentile``, but a plain list of the values is sorted once, which takes
    far less time and memory than a map that counts every distinct value.
    """
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    values, n = F.sort_array(F.collect_list(c)), F.count(c)
    out = []
    for name, p in probs.items():
        at = (n - 1) * F.lit(float(p))
        below, above = F.floor(at), F.ceil(at)
        low, high = (F.get(values, rank.cast("int")) for rank in (below, above))
        between = F.when((below == above) | (low == high), low).otherwise((above - at) * low + (at - below) * high)
        out.append(F.when(n > 0, between).alias(name))
    return out


def with_thresholds(df: DataFrame, columns: Sequence[str], p: float = 0.7,
                    suffix: str = "_thr") -> DataFrame:
    """Add each column's whole-trip exact percentile ``p`` as ``<col><suffix>``."""
    return df.withColumns({f"{c}{suffix}": F.percentile(c, p).over(whole_trip())
                           for c in columns})


def count_above(column: str, threshold: str, name: str) -> Column:
    """Rows whose value is strictly above the threshold column."""
    return F.count_if(F.col(column) > F.col(threshold)).alias(name)


def quantile_profile(df: DataFrame, column: str, probs: Mapping[str, float],
                     key: str = TRIP) -> DataFrame:
    """One row per trip with named percentiles of a column."""
    aggs = quantile_columns(column, probs)
    return df.groupBy(key).agg(*aggs)


def threshold_count_aggs(counted: Sequence[str], threshold_of: Mapping[str, str],
                         suffix: str = "_sub_t5", thr: str = "_thr") -> list[Column]:
    """``<x>_sub_t5_cnt70perc`` for each counted signal.

    ``threshold_of`` names the signal whose threshold a signal is compared
    with (by default its own).
    """
    out = []
    for x in counted:
        base = threshold_of.get(x, x)
        out.append(count_above(f"{x}{suffix}", f"{base}{suffix}{thr}",
                               f"{x}{suffix}_cnt70perc"))
    return out


# The profile's exact percentiles: output name -> (column, percentile).
PROFILE_PERCENTILES = {
    "speed_med": ("speed", 0.5), "speed_80perc": ("speed", 0.8),
    "speed_90perc": ("speed", 0.9), "speed_max": ("speed", 0.99),
    "speed_sub_t5_med": ("speed_rate", 0.5), "speed_sub_t5_80perc": ("speed_rate", 0.8),
    "speed_sub_t5_90perc": ("speed_rate", 0.9), "speed_sub_t5_max": ("speed_rate", 0.99),
    "disp_sub_t5_80perc": ("disp", 0.8), "disp_sub_t5_90perc": ("disp", 0.9),
    "disp_sub_t5_max": ("disp", 0.99),
    "gyrox_med": ("gyrox", 0.5), "gyroy_med": ("gyroy", 0.5), "gyroz_med": ("gyroz", 0.5),
    "accx_max": ("accx", 0.99), "accy_max": ("accy", 0.99), "accz_max": ("accz", 0.99),
    "accx_sub_t5_med": ("accx_rate", 0.5),
}


def percentile_aggs(specs: Mapping[str, tuple[str, float]]) -> list[Column]:
    """Named exact percentiles, one aggregate buffer per column."""
    by_column: dict[str, dict[str, float]] = {}
    for name, (col, p) in specs.items():
        by_column.setdefault(col, {})[name] = p
    out = []
    for col, probs in by_column.items():
        out += quantile_columns(col, probs)
    return out


def profile_plain_aggs(compat: bool = True) -> list[Column]:
    """The profile's aggregates other than percentiles (max, mean, spread, counts).

    Expects per-second rows with calibrated axes, ``<x>_sub_t5`` changes,
    ``speed_rate``, ``accx_rate`` and ``disp`` rates, and ``_thr`` thresholds
    of the counted changes. In compatibility mode speed changes are counted
    against the accx threshold, as the feature file does. All of them merge
    partial results, so a long trip is aggregated in many tasks.
    """
    counted = ["accx", "accy", "accz", "speed", "gyrox", "gyroy"]
    threshold_of = {"speed": "accx"} if compat else {}
    aggs = [F.max("second").alias("travel_sec"), F.avg("speed").alias("speed_avg"),
            F.stddev_samp("speed").alias("speed_std"),
            F.stddev_samp("accz").alias("accz_std"),
            F.avg("speed_rate").alias("speed_sub_t5_avg"),
            F.stddev_samp("speed_rate").alias("speed_sub_t5_std"),
            F.avg("disp").alias("disp_sub_t5_avg"),
            F.stddev_samp("disp").alias("disp_sub_t5_std")]
    return aggs + threshold_count_aggs(counted, threshold_of)


def profile_aggs(compat: bool = True) -> list[Column]:
    """The 32 per-trip profile aggregates over prepared per-second rows."""
    return profile_plain_aggs(compat) + percentile_aggs(PROFILE_PERCENTILES)


def threshold_signals(compat: bool = True) -> list[str]:
    """Signals whose 70th-percentile change threshold the profile needs."""
    base = ["accx", "accy", "accz", "gyrox", "gyroy"]
    return base if compat else base + ["speed"]
