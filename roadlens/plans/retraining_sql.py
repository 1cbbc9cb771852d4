"""SQL that states what the retraining jobs count."""

#: Trips that each week's model learns from and is tested on.
WEEKLY_COUNTS_SQL = """
WITH trips AS (
    SELECT bookingID, min(recv_ts) AS seen, CAST(date_trunc('week', min(event_ts)) AS DATE) AS week
    FROM readings WHERE bookingID IS NOT NULL GROUP BY bookingID
), labels AS (
    SELECT trim(bookingID, E' \\t\\r\\n') AS bookingID, arg_min(label, (recv_ts, src_file, line_no)) AS label, min(recv_ts) AS told
    FROM label_arrivals WHERE label IS NOT NULL GROUP BY 1
), labelled AS (
    SELECT * FROM trips JOIN labels USING (bookingID)
), weeks AS (
    SELECT DISTINCT week FROM trips
)
SELECT w.week,
       count(*) FILTER (greatest(seen, told) < w.week) AS train_trips,
       count(*) FILTER (greatest(seen, told) < w.week AND label = 1) AS train_dangerous,
       count(*) FILTER (l.week = w.week) AS test_trips,
       count(*) FILTER (l.week = w.week AND label = 1) AS test_dangerous
FROM weeks w CROSS JOIN labelled l GROUP BY w.week
"""
