"""Reference SQL (DuckDB dialect) for the ingest and audit jobs."""

TELEMETRY_INGEST_SQL = """
SELECT bookingID, accuracy, bearing, accx, accy, accz, gyrox, gyroy, gyroz, second, speed
FROM readings WHERE bookingID IS NOT NULL"""

LATE_READINGS_SQL = """
SELECT bookingID, second, event_ts, recv_ts,
  (epoch_us(recv_ts) - epoch_us(event_ts)) / 1e6 AS delay_sec,
  CASE WHEN bookingID IS NULL THEN 'no_id' ELSE 'late' END AS reason
FROM readings
WHERE bookingID IS NULL OR (epoch_us(recv_ts) - epoch_us(event_ts)) / 1e6 > 3600"""

TELEMETRY_QUALITY_REPORT_SQL = """
WITH r AS (SELECT * FROM readings WHERE bookingID IS NOT NULL)
SELECT bookingID, COUNT(*) AS n_rows,
  COUNT(*) FILTER (WHERE speed < 0) AS neg_speed,
  COUNT(*) FILTER (WHERE speed > 83.34) AS high_speed,
  COUNT(*) FILTER (WHERE speed IS NULL) AS null_speed,
  COUNT(*) FILTER (WHERE second IS NULL) AS null_second,
  COUNT(*) - COUNT(*) FILTER (WHERE second IS NULL) - COUNT(DISTINCT second) AS repeat_second,
  COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM r r2 WHERE r2.bookingID = r.bookingID))
    AS exact_dups,
  COUNT(*) FILTER (WHERE (epoch_us(recv_ts) - epoch_us(event_ts)) / 1e6 > 3600) AS late
FROM r GROUP BY bookingID"""
