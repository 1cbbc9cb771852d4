"""The trip feature job: raw readings to one row of 43 features per trip.

Readings are averaged per (trip, second) with a partial aggregate. For
ordinary trips the per-second rows are then shuffled once by trip and sorted
once by second, and every later step (calibration, lags, rates, thresholds,
signs, runs) is a window node over that order. One hash aggregate produces
the profile and the run lengths together.

Trips with more readings than one task should hold (``hot_rows``) take the
distributed path of ``roadlens.operators.hot``. Rows are numbered by range
partitioning, lags are taken within blocks of positions, running values carry over
between chunks, and exact percentiles are picked by rank. The column rules
are the same functions as in the window path, so both give equal rows.

``compat=True`` reproduces the feature file exactly, including its quirks:
accz changes are taken against the earlier accy, speed changes are counted
against the accx threshold, six axes mark change instead of rise, the first
row is compared with 0, accz islands are numbered within the accy sign, and a
trip with no speed increase has no run features. ``compat=False`` corrects
all of them and also measures bearing changes the short way round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.changes import lag_changes, with_rates
from roadlens.operators.hot import (
    BROADCAST_KEYS, HOT_ROWS, group_percentiles, joined_lag, running, split_hot, with_lags,
    with_positions,
)
from roadlens.operators.profile import (
    PROFILE_PERCENTILES, percentile_aggs, profile_aggs, profile_plain_aggs, threshold_signals,
    with_thresholds,
)
from roadlens.operators.runs import (
    break_position, finish_runs, longest_run_aggs, mixed_island, prepare_runs, rank_in_sign,
    run_length, sign_indicators, sign_sources, with_step_signs,
)
from roadlens.operators.series import (
    CALIBRATION_GATE, CALIBRATION_P, calibrated_series, per_second_series, with_norms,
)
from roadlens.schema import ACC_AXES, FEATURE_COLUMNS, ORDER, RUN_SIGNALS, TRIP
from roadlens.session import stored

LAGGED = ["speed", "bearing", "accx", "accy", "accz", "gyrox", "gyroy", "gyroz"]
RATED = ["speed", "accx", "bearing"]
RATE_NAMES = {"bearing": "disp"}
THRESHOLD_P = 0.7


def _lag_options(compat: bool) -> dict:
    return {"lag_of": {"accz": "accy"} if compat else None,
            "circular": () if compat else ("bearing",)}


def step_frame(readings: DataFrame, compat: bool = True) -> DataFrame:
    """Calibrated per-second rows with 5-row changes, rates and thresholds."""
    series = calibrated_series(readings)
    lagged = lag_changes(series, LAGGED, k=5, **_lag_options(compat))
    rated = with_rates(lagged, RATED, names=RATE_NAMES)
    subs = [f"{s}_sub_t5" for s in threshold_signals(compat)]
    return with_thresholds(rated, subs, p=THRESHOLD_P)


def windowed_trip_features(readings: DataFrame, compat: bool = True) -> DataFrame:
    """The 43 columns through trip windows (each trip's rows in one task)."""
    steps = prepare_runs(step_frame(readings, compat), RUN_SIGNALS, compat)
    mixed = ("accz",) if compat else ()
    aggs = profile_aggs(compat) + longest_run_aggs(RUN_SIGNALS, compat, mixed)
    return steps.groupBy(TRIP).agg(*aggs).select(*FEATURE_COLUMNS)


def _distributed_rows(readings: DataFrame, compat: bool, small: bool) -> DataFrame:
    """Per-second rows of the distributed path, up to the step signs."""
    def per_trip(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if small else table

    n = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Dealt by range, repeated seconds lie together already.
    ranged = readings.where(F.col(TRIP).isNotNull()).repartitionByRange(n, TRIP, ORDER)
    series = with_positions(per_second_series(ranged, count_col=None), [TRIP], [ORDER], "seq", dealt=True, small=small)
    gate = group_percentiles(series, {"_gate_limit": (CALIBRATION_GATE, CALIBRATION_P)}, small=small)
    gated = series.join(per_trip(gate), TRIP, "left")
    is_gate = F.col(CALIBRATION_GATE) <= F.col("_gate_limit")
    offsets = stored(gated.groupBy(TRIP).agg(*[F.avg(F.when(is_gate, F.col(a))).alias(f"_{a}_offset")
                                               for a in ACC_AXES]))
    cal = series.join(per_trip(offsets), TRIP, "left")
    cal = cal.withColumns({a: F.col(a) - F.col(f"_{a}_offset") for a in ACC_AXES})
    cal = with_norms(cal.drop(*[f"_{a}_offset" for a in ACC_AXES]))

    options = _lag_options(compat)
    sources5 = [*LAGGED, *(options["lag_of"] or {}).values(), ORDER]
    sources1 = [sign_sources(compat).get(s, s) for s in RUN_SIGNALS]
    steps = with_lags(cal, {5: sources5, 1: sources1})
    steps = lag_changes(steps, LAGGED, k=5, previous=joined_lag, **options)
    steps = with_rates(steps, RATED, names=RATE_NAMES)
    return with_step_signs(steps, RUN_SIGNALS, compat, with_seq=False, previous=joined_lag)


def distributed_trip_features(readings: DataFrame, compat: bool = True,
                              small: bool = True) -> DataFrame:
    """The 43 columns without grouping any trip's rows in one task.

    ``small`` says the trips are few enough (at most ``BROADCAST_KEYS``) for
    their per-trip tables to be broadcast to the rows.
    """
    def per_trip(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if small else table

    steps = _distributed_rows(readings, compat, small)
    plain = [s for s in RUN_SIGNALS if not (compat and s == "accz")]
    values = {f"_brk_{s}": ("max", break_position(s)) for s in plain}
    accy_sign = F.col("sgn_accy")
    if compat:
        values |= {f"_cnt_{v}": ("sum", ind) for v, ind in sign_indicators(accy_sign).items()}
    steps = running(steps, values)
    steps = steps.withColumns({f"run_{s}": run_length(s, F.col(f"_brk_{s}")) for s in plain})
    if compat:
        rank = rank_in_sign(accy_sign, {v: F.col(f"_cnt_{v}") for v in sign_indicators(accy_sign)})
        steps = steps.withColumn("island_accz", mixed_island("accz", rank))
    changes = [f"{s}_sub_t5" for s in ("accx", "accy", "accz", "speed", "gyrox", "gyroy")]
    measures = dict.fromkeys([ORDER, *(c for c, _ in PROFILE_PERCENTILES.values()), *changes])
    islands = ["island_accz"] if compat else []
    steps = stored(steps.select(TRIP, *measures, *[f"run_{s}" for s in plain], *islands))

    thresholds = {f"{s}_sub_t5_thr": (f"{s}_sub_t5", THRESHOLD_P) for s in threshold_signals(compat)}
    pct = stored(group_percentiles(steps, {**thresholds, **PROFILE_PERCENTILES}, small=small))
    with_thr = steps.join(per_trip(pct.select(TRIP, *thresholds)), TRIP, "left")
    longest = [F.max(F.col(f"run_{s}")).cast("long").alias(f"_long_{s}") for s in plain]
    trips = with_thr.groupBy(TRIP).agg(*profile_plain_aggs(compat), *longest)
    trips = trips.join(pct.drop(*thresholds), TRIP, "left")
    if compat:
        islands = (steps.where(F.col("island_accz").isNotNull())
                   .groupBy(TRIP, "island_accz").agg(F.count(F.lit(1)).alias("_n"))
                   .groupBy(TRIP).agg(F.max("_n").cast("long").alias("_long_accz")))
        trips = trips.join(islands, TRIP, "left")
    runs = finish_runs({s: F.col(f"_long_{s}") for s in RUN_SIGNALS}, RUN_SIGNALS, compat)
    features = trips.select(*[c for c in trips.columns if not c.startswith("_long_")], *runs)
    return features.select(*FEATURE_COLUMNS)


# Columns of the per-second step rows, the same on both paths.
STEP_COLUMNS = ([TRIP, ORDER, "seq", "accuracy", "bearing", *ACC_AXES, "gyrox", "gyroy",
                 "gyroz", "speed", "acc3d", "gyro3d", "acc3dgyro3d"]
                + [f"{c}_sub_t5" for c in LAGGED] + [f"{ORDER}_sub_t5", "speed_rate",
                                                     "accx_rate", "disp"]
                + [f"sgn_{s}" for s in RUN_SIGNALS])


def per_second_steps(readings: DataFrame, compat: bool = True,
                     hot_rows: int = HOT_ROWS) -> DataFrame:
    """Per-second rows with position, calibrated axes, norms, 5-row changes, rates, signs.

    Ordinary trips go through trip windows, oversized ones through the
    distributed path; the rows are the same either way.
    """
    ordinary, oversized, n_hot = split_hot(readings, hot_rows)
    series = calibrated_series(ordinary)
    lagged = lag_changes(series, LAGGED, k=5, **_lag_options(compat))
    rated = with_rates(lagged, RATED, names=RATE_NAMES)
    rows = with_step_signs(rated, RUN_SIGNALS, compat).select(*STEP_COLUMNS)
    if oversized is None:
        return rows
    hot = _distributed_rows(oversized, compat, small=n_hot <= BROADCAST_KEYS)
    return rows.unionByName(hot.select(*STEP_COLUMNS))


def trip_percentiles(readings: DataFrame, specs: dict[str, tuple[str, float]],
                     hot_rows: int = HOT_ROWS) -> DataFrame:
    """Named exact percentiles of per-second columns, one row per trip."""
    measures = list(dict.fromkeys(c for c, _ in specs.values()))
    ordinary, oversized, n_hot = split_hot(readings, hot_rows)
    out = (per_second_series(ordinary, measures, count_col=None, by_trip=True)
           .groupBy(TRIP).agg(*percentile_aggs(specs)).select(TRIP, *specs))
    if oversized is None:
        return out
    hot = group_percentiles(stored(per_second_series(oversized, measures, count_col=None)), specs,
                            small=n_hot <= BROADCAST_KEYS)
    return out.unionByName(hot.select(TRIP, *specs))


def trip_features(readings: DataFrame, compat: bool = True,
                  hot_rows: int = HOT_ROWS) -> DataFrame:
    """One row per trip with the 43 feature-file columns, in file order.

    Trips with more than ``hot_rows`` readings take the distributed path;
    the results are the same either way.
    """
    ordinary, oversized, n_hot = split_hot(readings, hot_rows)
    features = windowed_trip_features(ordinary, compat)
    if oversized is None:
        return features
    hot = distributed_trip_features(oversized, compat, small=n_hot <= BROADCAST_KEYS)
    return features.unionByName(hot)
