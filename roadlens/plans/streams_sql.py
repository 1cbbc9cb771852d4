"""Reference SQL (DuckDB dialect): batch answers the streaming jobs must equal."""

from roadlens.plans.labels_sql import FEED

_ON_TIME = ("bookingID IS NOT NULL AND "
            "(epoch_us(recv_ts) - epoch_us(event_ts)) / 1e6 <= 3600")

STREAM_DEDUPE_SQL = f"""
SELECT bookingID, second, COUNT(*) AS n,
  AVG(LEAST(GREATEST(COALESCE(speed, 0), 0), 83.34)) AS speed,
  AVG(accx) AS accx, AVG(accy) AS accy, AVG(accz) AS accz, AVG(bearing) AS bearing
FROM readings WHERE {_ON_TIME}
GROUP BY bookingID, second"""

STREAM_LABEL_MERGE_SQL = "WITH" + FEED + """
SELECT r.bookingID, r.label, c.n AS n_reports, c.lo <> c.hi AS conflict FROM resolved r JOIN (
  SELECT bookingID, COUNT(*) AS n, MIN(label) AS lo, MAX(label) AS hi FROM feed
  WHERE label IS NOT NULL GROUP BY bookingID) c ON r.bookingID = c.bookingID"""

# Sessions: a new session starts after a gap over 30 minutes in event time.
STREAM_TRIP_PROFILE_SQL = f"""
WITH r AS (
  SELECT bookingID, event_ts, LEAST(GREATEST(COALESCE(speed, 0), 0), 83.34) AS speed
  FROM readings WHERE {_ON_TIME}
),
g AS (
  SELECT *, SUM(CASE WHEN prev IS NULL OR event_ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
    OVER (PARTITION BY bookingID ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid
  FROM (SELECT *, LAG(event_ts) OVER (PARTITION BY bookingID ORDER BY event_ts) AS prev FROM r)
)
SELECT bookingID, MIN(event_ts) AS session_start, MAX(event_ts) AS session_end,
  COUNT(*) AS n_rows, AVG(speed) AS speed_avg, MAX(speed) AS speed_max,
  quantile_cont(speed, 0.5) AS speed_p50
FROM g GROUP BY bookingID, sid"""

# Trips with more than one label: earliest report overall and the earliest
# report with another label than that one.
STREAM_LABEL_CONFLICTS_SQL = "WITH" + FEED + """,
reports AS (SELECT * FROM feed WHERE label IS NOT NULL),
firsts AS (
  SELECT bookingID, label AS first_label, src_file AS first_file, line_no AS first_line FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY bookingID ORDER BY src_file, line_no) AS rn
    FROM reports) WHERE rn = 1
),
contra AS (
  SELECT bookingID, label AS conflict_label, src_file AS conflict_file, line_no AS conflict_line
  FROM (
    SELECT r.*, ROW_NUMBER() OVER (PARTITION BY r.bookingID ORDER BY r.src_file, r.line_no) AS rn
    FROM reports r JOIN firsts f ON r.bookingID = f.bookingID WHERE r.label <> f.first_label)
  WHERE rn = 1
),
counts AS (SELECT bookingID, COUNT(*) AS n_reports FROM reports GROUP BY bookingID)
SELECT f.bookingID, f.first_label, f.first_file, f.first_line, c.conflict_label,
  c.conflict_file, c.conflict_line, n.n_reports
FROM firsts f JOIN contra c ON f.bookingID = c.bookingID JOIN counts n ON f.bookingID = n.bookingID"""
