"""SQL (DuckDB dialect) that states what the simpler telemetry jobs return.

The feature jobs themselves are tested on small trips with results worked out
by hand.
"""

from __future__ import annotations

# Clipped per-second series of readings with a trip id; NULL second is a group.
SERIES = """
series AS (
  SELECT bookingID, second, COUNT(*) AS n,
    AVG(accuracy) AS accuracy, AVG(bearing) AS bearing,
    AVG(accx) AS accx, AVG(accy) AS accy, AVG(accz) AS accz,
    AVG(gyrox) AS gyrox, AVG(gyroy) AS gyroy, AVG(gyroz) AS gyroz,
    AVG(LEAST(GREATEST(COALESCE(speed, 0), 0), 83.34)) AS speed
  FROM readings WHERE bookingID IS NOT NULL
  GROUP BY bookingID, second
)"""


def _with(ctes: str, select: str) -> str:
    return "WITH" + ctes + "\n" + select


# Every reading row, eleven columns.
SCAN_TELEMETRY_SQL = """
SELECT bookingID, accuracy, bearing, accx, accy, accz, gyrox, gyroy, gyroz, second, speed
FROM readings"""

# Both splits tagged by origin.
UNION_PARTS_SQL = """
SELECT bookingID, accuracy, bearing, accx, accy, accz, gyrox, gyroy, gyroz, second, speed,
  'train' AS split FROM readings
UNION ALL
SELECT bookingID, accuracy, bearing, accx, accy, accz, gyrox, gyroy, gyroz, second, speed,
  'test' AS split FROM readings_holdout"""

# Readings with an id, raw and clamped speed.
CLIP_SPEED_SQL = """
SELECT bookingID, second, speed, LEAST(GREATEST(COALESCE(speed, 0), 0), 83.34) AS speed_clipped
FROM readings WHERE bookingID IS NOT NULL"""

# The per-second series.
DEDUPE_SECONDS_SQL = _with(SERIES, """SELECT bookingID, second, n, accuracy, bearing, accx,
  accy, accz, gyrox, gyroy, gyroz, speed FROM series""")

# The per-second series as written and read back (four columns).
SINK_ROUNDTRIP_SQL = _with(SERIES, "SELECT bookingID, second, speed, accx FROM series")

# Third-percentile speed per trip.
SPEED_P3_SQL = _with(SERIES, """SELECT bookingID, quantile_cont(speed, 0.03) AS speed_3perc
FROM series GROUP BY bookingID""")

# Speed percentiles per trip.
SPEED_QUANTILES_SQL = _with(SERIES, """SELECT bookingID,
  quantile_cont(speed, 0.5) AS speed_med, quantile_cont(speed, 0.8) AS speed_80perc,
  quantile_cont(speed, 0.9) AS speed_90perc, quantile_cont(speed, 0.99) AS speed_max
FROM series GROUP BY bookingID""")

# Speed change against the latest row at least five seconds earlier.
LAG_DIFF_BY_TIME_SQL = _with(SERIES + """,
timed AS (
  SELECT bookingID, second, speed,
    LAST_VALUE(speed) OVER w5 AS ref_speed, LAST_VALUE(second) OVER w5 AS ref_second
  FROM series WHERE second IS NOT NULL
  WINDOW w5 AS (PARTITION BY bookingID ORDER BY second
                RANGE BETWEEN UNBOUNDED PRECEDING AND 5 PRECEDING)
)""", """SELECT bookingID, second, COALESCE(ABS(speed - ref_speed), 0) AS speed_sub_5s,
  COALESCE(ABS(speed - ref_speed) / (second - ref_second), 0) AS rate_5s FROM timed""")
