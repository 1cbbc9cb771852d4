"""Reference SQL (DuckDB dialect) for the jobs that review single trips."""

# Stretches of seconds whose calibrated force is above the 99th percentile of all trips.
HARSH_MOMENTS_SQL = """
WITH series AS (
  SELECT bookingID, second, AVG(LEAST(GREATEST(COALESCE(speed, 0), 0), 83.34)) AS speed,
    AVG(accx) AS x, AVG(accy) AS y, AVG(accz) AS z, MIN(event_ts) AS taken
  FROM readings WHERE bookingID IS NOT NULL GROUP BY bookingID, second
),
gates AS (SELECT bookingID, quantile_cont(speed, 0.03) AS gate FROM series GROUP BY bookingID),
offsets AS (
  SELECT bookingID, AVG(x) AS x0, AVG(y) AS y0, AVG(z) AS z0
  FROM series JOIN gates USING (bookingID) WHERE speed <= gate GROUP BY bookingID
),
forces AS (
  SELECT bookingID, second, speed, taken, SQRT((x - x0) * (x - x0) + (y - y0) * (y - y0) + (z - z0) * (z - z0)) AS force,
    ROW_NUMBER() OVER (PARTITION BY bookingID ORDER BY second) AS seq
  FROM series JOIN offsets USING (bookingID) WHERE second IS NOT NULL
),
harsh AS (
  SELECT *, seq - ROW_NUMBER() OVER (PARTITION BY bookingID ORDER BY seq) AS stretch
  FROM forces WHERE force > (SELECT quantile_cont(force, 0.99) FROM forces)
)
SELECT bookingID, MIN(second) AS from_second, MAX(second) AS to_second, COUNT(*) AS n_rows, ARG_MIN(taken, second) AS started,
  MAX(force) AS peak, ARG_MIN(speed, second) AS speed_from, ARG_MAX(speed, second) AS speed_to
FROM harsh GROUP BY bookingID, stretch"""
