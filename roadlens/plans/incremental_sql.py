"""Reference SQL (DuckDB dialect): the one-shot answers the incremental jobs must equal."""

from roadlens.plans.labels_sql import FEED

SPEED_PROFILE_UPSERT_SQL = """
SELECT bookingID, COUNT(*) AS n_rows, COUNT(DISTINCT second) AS n_seconds,
  MAX(second) AS travel_sec, AVG(LEAST(GREATEST(COALESCE(speed, 0), 0), 83.34)) AS speed_avg,
  MAX(recv_ts) AS last_recv
FROM readings WHERE bookingID IS NOT NULL GROUP BY bookingID"""

LABEL_TABLE_MERGE_SQL = "WITH" + FEED + """
SELECT bookingID, label, src_file FROM (
  SELECT bookingID, label, src_file,
    ROW_NUMBER() OVER (PARTITION BY bookingID ORDER BY src_file, line_no) AS rn
  FROM feed WHERE label IS NOT NULL) WHERE rn = 1"""
