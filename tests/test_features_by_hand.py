"""Feature jobs on small made-up trips, with results worked out by hand."""

from __future__ import annotations

import pytest

from roadlens.plans import telemetry as tel
from roadlens.schema import READING_COLUMNS


def _reading(trip, second, speed, bearing=0.0, accx=0.0, accy=0.0, accz=5.0):
    return trip, 5.0, bearing, accx, accy, accz, 0.0, 0.0, 0.0, second, speed


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # "a" speeds up by 1 m/s each second, turns through north and has second 6 twice;
    # "b" is a single reading with lost GPS; "c" has a missing speed.
    rows = [_reading("a", float(s), float(s), (350.0 + 4 * s) % 360, 10.0 + s, 20.0 + 2 * s) for s in range(6)]
    rows += [_reading("a", 6.0, 5.0, 14.0, 16.0, 32.0), _reading("a", 6.0, 7.0, 14.0, 16.0, 32.0)]
    rows += [_reading("b", 3.0, -1.0), _reading("c", 0.0, None), _reading("c", 1.0, 4.0)]
    path = str(tmp_path_factory.mktemp("trips"))
    kinds = ", ".join(f"{c} {'string' if c == 'bookingID' else 'double'}" for c in READING_COLUMNS)
    spark.createDataFrame(rows, kinds).write.parquet(f"{path}/readings.parquet")
    return path


def test_features(spark, folder):
    rows = {r["bookingID"]: r for r in tel.feature_table(spark, folder, "train", compat=True).collect()}
    a = rows["a"]  # speeds 0 to 6, after the two readings of second 6 are averaged
    assert (a["travel_sec"], a["speed_avg"], a["speed_med"]) == (6, 3, 3)
    assert a["speed_std"] == pytest.approx((28 / 6) ** 0.5)
    assert a["speed_80perc"] == pytest.approx(4.8)
    assert a["speed_sub_t5_avg"] == pytest.approx(2 / 7)  # 1 m/s per second in the last two of seven rows
    assert a["accz_std"] == 0
    b = rows["b"]
    assert (b["travel_sec"], b["speed_avg"], b["speed_std"], b["speed_sub_t5_avg"]) == (3, 0, None, 0)
    assert rows["c"]["speed_avg"] == 2  # a missing speed counts as 0


def test_calibration_takes_the_standstill_reading_as_zero(spark, folder):
    rows = tel.calibrate_acc(spark, folder).where("bookingID = 'a'").orderBy("second").collect()
    assert [r["accx"] for r in rows] == [0, 1, 2, 3, 4, 5, 6]
    assert [r["accy"] for r in rows] == [0, 2, 4, 6, 8, 10, 12]


def test_five_row_changes(spark, folder):
    rows = tel.lag_diff(spark, folder).where("bookingID = 'a'").orderBy("second").collect()
    assert [r["speed_sub_t5"] for r in rows] == [0, 0, 0, 0, 0, 5, 5]
    assert [r["bearing_sub_t5"] for r in rows] == [0, 0, 0, 0, 0, 340, 340]  # 350 to 10 is not taken as a turn of 20
    assert [r["accz_sub_t5"] for r in rows][-2:] == [0, 2]  # accz is 0, accy was 0 and 2
