"""Every feature and every per-second column against plain Python, row by row.

The readings are made up: uneven clocks, repeated and missing seconds, blank
cells, lost and absurd speeds, headings around north, and trips from one row up.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from statistics import fmean, stdev

import pytest
from pyspark.sql import functions as F

from roadlens.operators.profile import quantile_columns
from roadlens.plans.features import STEP_COLUMNS, per_second_steps, trip_features
from roadlens.schema import FEATURE_COLUMNS, READING_COLUMNS, RUN_SIGNALS

MEASURES = [c for c in READING_COLUMNS if c not in ("bookingID", "second")]


def made_up_readings():
    pick, rows = random.Random(11), []
    for trip, length in enumerate((1, 1, 2, 5, 6, 8, 48, 97, 240)):
        second = float(trip)
        for k in range(length):
            second += pick.choice((0, 1, 1, 1, 1, 2, 9))
            values = {m: pick.gauss(0, 3) for m in MEASURES}
            values |= {"accuracy": 5.0, "bearing": (355 + 3 * k + pick.random()) % 360, "speed": pick.choice((-1.0, 400.0, *[abs(pick.gauss(12, 6)) for _ in range(9)]))}
            if trip == 6:
                values |= {"gyrox": 1.5, "speed": 0.0}  # a parked car: speed never rises
            for m in MEASURES:
                if pick.random() < 0.01:
                    values[m] = None
            rows.append((f"t{trip}", *[None if c == "second" and pick.random() < 0.01 else values.get(c, second) for c in READING_COLUMNS[1:]]))
    rows += rows[40:50] + [(None, *rows[0][1:])]
    pick.shuffle(rows)
    return rows


def mean(values):
    own = [v for v in values if v is not None]
    return fmean(own) if own else None


def percentile(values, p):
    own = sorted(v for v in values if v is not None)
    if not own:
        return None
    at = p * (len(own) - 1)
    low = math.floor(at)
    return own[low] + (at - low) * (own[min(low + 1, len(own) - 1)] - own[low])


def minus(a, b):
    return None if a is None or b is None else a - b


def sign(x):
    return None if x is None else (x > 0) - (x < 0)


def per_second(readings, compat):
    """The rows of one trip by second, with all columns that the features are made of."""
    groups = defaultdict(list)
    for r in readings:
        groups[r["second"]].append(r | {"speed": min(max(r["speed"] or 0.0, 0.0), 83.34)})
    rows = [{m: mean(r[m] for r in own) for m in MEASURES} | {"second": s} for s, own in sorted(groups.items(), key=lambda g: (g[0] is not None, g[0]))]
    gate = percentile([r["speed"] for r in rows], 0.03)
    offset = {a: mean(r[a] for r in rows if r["speed"] <= gate) for a in ("accx", "accy", "accz")}
    for r in rows:
        r |= {a: minus(r[a], o) for a, o in offset.items()}
        for name, axes in (("acc3d", "accx accy accz"), ("gyro3d", "gyrox gyroy gyroz")):
            parts = [r[a] for a in axes.split()]
            r[name] = None if None in parts else math.sqrt(sum(p * p for p in parts))
        r["acc3dgyro3d"] = None if r["acc3d"] is None or r["gyro3d"] is None else r["acc3d"] * r["gyro3d"]
    for k, r in enumerate(rows):
        r["seq"] = k + 1
        far, near = rows[k - 5] if k >= 5 else {}, rows[k - 1] if k else {}
        for c in ("speed", "bearing", "accx", "accy", "accz", "gyrox", "gyroy", "gyroz"):
            d = abs(minus(r[c], far.get("accy" if compat and c == "accz" else c)) or 0.0)
            r[f"{c}_sub_t5"] = min(d, 360 - d) if c == "bearing" and not compat else d
        span = r["second_sub_t5"] = minus(r["second"], far.get("second")) or 0.0
        for c, name in (("speed", "speed_rate"), ("accx", "accx_rate"), ("bearing", "disp")):
            r[name] = r[f"{c}_sub_t5"] / span if span else 0.0
        for c in RUN_SIGNALS:
            before = near.get("accy" if compat and c == "accz" else c)
            step = minus(r[c], (before or 0.0) if compat else before)
            r[f"sgn_{c}"] = sign(abs(step) if compat and step is not None and c[:4] in ("accx", "accy", "accz", "gyro") and "3d" not in c else step)
    return rows


def longest(rows, signal, compat):
    if compat and signal == "accz":  # its rises are numbered among the rows with the same sign of accy
        rank, islands = Counter(), Counter()
        for r in rows:
            rank[r["sgn_accy"]] += 1
            islands[r["seq"] - rank[r["sgn_accy"]]] += r["sgn_accz"] == 1
        return max(islands.values())
    best = run = 0
    for r in rows:
        run = run + 1 if r[f"sgn_{signal}"] == 1 else 0
        best = max(best, run)
    return best


def features(rows, compat):
    def column(name):
        return [r[name] for r in rows]

    def spread(name):
        own = [v for v in column(name) if v is not None]
        return stdev(own) if len(own) > 1 else None

    out = {"travel_sec": max((s for s in column("second") if s is not None), default=None), "accz_std": spread("accz")}
    for name, c in (("speed", "speed"), ("speed_sub_t5", "speed_rate"), ("disp_sub_t5", "disp")):
        out |= {f"{name}_avg": mean(column(c)), f"{name}_std": spread(c)}
        out |= {f"{name}_{end}": percentile(column(c), p) for end, p in (("med", 0.5), ("80perc", 0.8), ("90perc", 0.9), ("max", 0.99))}
    out |= {f"{g}_med": percentile(column(g), 0.5) for g in ("gyrox", "gyroy", "gyroz")}
    out |= {f"{a}_max": percentile(column(a), 0.99) for a in ("accx", "accy", "accz")}
    out["accx_sub_t5_med"] = percentile(column("accx_rate"), 0.5)
    for c in ("accx", "accy", "accz", "gyrox", "gyroy", "speed"):
        limit = percentile(column(f"{'accx' if compat and c == 'speed' else c}_sub_t5"), 0.7)
        out[f"{c}_sub_t5_cnt70perc"] = sum(v > limit for v in column(f"{c}_sub_t5"))
    runs = {c: longest(rows, c, compat) for c in RUN_SIGNALS}
    return out | {f"{c}_max_inc_num": (n or None) if compat and runs["speed"] else None if compat else n for c, n in runs.items()}


def assert_rows_equal(got, expected, columns):
    assert got.keys() == expected.keys()
    for key, own in expected.items():
        for c in columns:
            assert got[key][c] == (own[c] if own[c] is None else pytest.approx(own[c], rel=1e-9, abs=1e-12)), (key, c)


@pytest.fixture(scope="module")
def readings(spark):
    rows = made_up_readings()
    kinds = ", ".join(f"{c} {'string' if c == 'bookingID' else 'double'}" for c in READING_COLUMNS)
    by_trip = defaultdict(list)
    for r in rows:
        by_trip[r[0]].append(dict(zip(READING_COLUMNS, r, strict=True)))
    by_trip.pop(None)
    return spark.createDataFrame(rows, kinds).repartition(3).checkpoint(), by_trip


@pytest.mark.parametrize("hot_rows", [1000, 60], ids=["windows", "long trips apart"])
@pytest.mark.parametrize("compat", [True, False])
def test_every_column_equals_plain_python(readings, compat, hot_rows):
    frame, by_trip = readings
    series = {trip: per_second(own, compat) for trip, own in by_trip.items()}
    got = {r["bookingID"]: r for r in trip_features(frame, compat, hot_rows).collect()}
    assert_rows_equal(got, {t: features(rows, compat) for t, rows in series.items()}, FEATURE_COLUMNS[1:])
    steps = {(r["bookingID"], r["seq"]): r for r in per_second_steps(frame, compat, hot_rows).collect()}
    assert_rows_equal(steps, {(t, r["seq"]): r for t, rows in series.items() for r in rows}, STEP_COLUMNS[1:])


def test_percentiles_come_from_a_sorted_list_and_equal_the_exact_ones(spark):
    values = {"many": [float(i * 37 % 101) / 3 for i in range(200)], "ties": [2.0, 2.0, None, 5.0, -1.5], "one": [4.25], "none": [None, None]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v double")
    probs = {"low": 0.03, "mid": 0.5, "high": 0.99}
    got = rows.groupBy("k").agg(*quantile_columns("v", probs), *[F.percentile("v", p).alias(f"exact_{n}") for n, p in probs.items()])
    for r in got.collect():
        assert [r[n] for n in probs] == [r[f"exact_{n}"] for n in probs], r
    # A map of all distinct values takes several times as long.
    plan = rows.groupBy("k").agg(*quantile_columns("v", probs))._jdf.queryExecution().executedPlan().toString()
    assert "percentile(" not in plan
