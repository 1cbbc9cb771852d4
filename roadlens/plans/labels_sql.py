"""Reference SQL (DuckDB dialect) for the label jobs, over ``trip_labels`` and
``readings``. Ids are trimmed with a regular expression and the first report
is picked with ``row_number()``, independently of the Spark aggregates."""

# Feed rows with trimmed ids.
FEED = """
feed AS (
  SELECT regexp_replace(bookingID, '^\\s+|\\s+$', '', 'g') AS bookingID, label, src_file, line_no
  FROM trip_labels
),
resolved AS (
  SELECT bookingID, label FROM (
    SELECT bookingID, label,
      ROW_NUMBER() OVER (PARTITION BY bookingID ORDER BY src_file, line_no) AS rn
    FROM feed WHERE label IS NOT NULL) WHERE rn = 1
),
trips AS (
  SELECT bookingID, COUNT(*) AS n_readings FROM readings
  WHERE bookingID IS NOT NULL GROUP BY bookingID
)"""

LABEL_FIRST_SQL = "WITH" + FEED + """
SELECT r.bookingID, r.label, c.n_reports FROM resolved r JOIN (
  SELECT bookingID, COUNT(*) AS n_reports FROM feed WHERE label IS NOT NULL GROUP BY bookingID
) c ON r.bookingID = c.bookingID"""

LABEL_INGEST_JOB_SQL = "WITH" + FEED + """
SELECT bookingID, label FROM resolved"""

LABEL_CONSISTENT_SQL = "WITH" + FEED + """
SELECT bookingID, MIN(label) AS label FROM feed WHERE label IS NOT NULL
GROUP BY bookingID HAVING MIN(label) = MAX(label)"""

DUPLICATE_LABELS_SQL = "WITH" + FEED + """
SELECT f.bookingID, f.label, f.src_file, f.line_no, d.n, d.conflict FROM feed f JOIN (
  SELECT bookingID, COUNT(*) AS n,
    COALESCE(MIN(label) <> MAX(label), FALSE) AS conflict
  FROM feed GROUP BY bookingID HAVING COUNT(*) >= 2
) d ON f.bookingID = d.bookingID"""

JOIN_LABELS_SQL = "WITH" + FEED + """
SELECT t.bookingID, t.n_readings, r.label FROM trips t JOIN resolved r
ON t.bookingID = r.bookingID"""

LABEL_COVERAGE_SQL = "WITH" + FEED + """
SELECT bookingID, 'no_label' AS side FROM trips
WHERE bookingID NOT IN (SELECT bookingID FROM feed WHERE label IS NOT NULL)
UNION ALL
SELECT DISTINCT bookingID, 'no_readings' AS side FROM feed
WHERE label IS NOT NULL AND bookingID NOT IN (SELECT bookingID FROM trips)"""

MERGE_REPORT_SQL = "WITH" + FEED + """,
counts AS (
  SELECT (SELECT COUNT(*) FROM trips) AS feature_trips,
    (SELECT COUNT(*) FROM trip_labels) AS label_rows,
    (SELECT COUNT(*) FROM resolved) AS label_ids,
    (SELECT COUNT(*) FROM trips t JOIN resolved r ON t.bookingID = r.bookingID) AS matched
)
SELECT feature_trips, label_rows, label_ids, matched, feature_trips - matched AS unlabelled_trips,
  label_ids - matched AS unmatched_labels, feature_trips <> matched AS mismatch FROM counts"""

CLASS_BALANCE_SQL = "WITH" + FEED + """,
labelled AS (SELECT r.label FROM trips t JOIN resolved r ON t.bookingID = r.bookingID)
SELECT label, COUNT(*) AS trips, COUNT(*) / (SELECT COUNT(*) FROM labelled) AS share
FROM labelled GROUP BY label"""

# Class counts of the stratified split: round-half-up 30% of each class is test.
SPLIT_CLASS_BALANCE_SQL = "WITH" + FEED + """,
sizes AS (SELECT label, COUNT(*) AS n, CAST(FLOOR((3 * COUNT(*) + 5) / 10) AS BIGINT) AS k
          FROM resolved GROUP BY label),
parts AS (
  SELECT 'test' AS split, label, k AS c FROM sizes
  UNION ALL SELECT 'train' AS split, label, n - k AS c FROM sizes
)
SELECT split, SUM(c) AS n, SUM(CASE WHEN label = 1 THEN c ELSE 0 END) AS positives,
  SUM(CASE WHEN label = 0 THEN c ELSE 0 END) AS negatives,
  SUM(CASE WHEN label = 1 THEN c ELSE 0 END) / SUM(c) AS pos_rate,
  SUM(CASE WHEN label = 1 THEN c ELSE 0 END)
    / NULLIF(SUM(CASE WHEN label = 0 THEN c ELSE 0 END), 0) AS pos_neg_ratio
FROM parts GROUP BY split"""
