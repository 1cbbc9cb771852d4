"""Reference SQL (DuckDB dialect) for the evaluation jobs.

The area under the ROC curve is checked by brute force over all
(positive, negative) pairs, independently of the running-sum form.
"""

from roadlens.plans.labels_sql import FEED

# Labelled trips with the baseline score: share of readings above 20 m/s.
SCORED = FEED + """,
scored AS (
  SELECT s.bookingID, r.label, s.score FROM (
    SELECT bookingID, AVG(CASE WHEN speed > 20 THEN 1.0 ELSE 0.0 END) AS score
    FROM readings WHERE bookingID IS NOT NULL GROUP BY bookingID) s
  JOIN resolved r ON s.bookingID = r.bookingID
)"""

ROC_CURVE_SQL = "WITH" + SCORED + """,
points AS (
  SELECT score, SUM(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
    SUM(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS neg FROM scored GROUP BY score
)
SELECT CAST(score AS DOUBLE) AS threshold,
  SUM(neg) OVER (ORDER BY score DESC) / NULLIF((SELECT SUM(neg) FROM points), 0) AS fpr,
  SUM(pos) OVER (ORDER BY score DESC) / NULLIF((SELECT SUM(pos) FROM points), 0) AS tpr
FROM points"""

ROC_AUC_SQL = "WITH" + SCORED + """
SELECT (SELECT COUNT(*) FROM scored WHERE label = 1) AS n_pos,
  (SELECT COUNT(*) FROM scored WHERE label = 0) AS n_neg,
  (SELECT SUM(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END)
   FROM scored p, scored n WHERE p.label = 1 AND n.label = 0)
  / NULLIF((SELECT COUNT(*) FROM scored WHERE label = 1)
           * (SELECT COUNT(*) FROM scored WHERE label = 0), 0) AS auc"""

# Pairs within one of 1000 equal score bins count as ties.
ROC_AUC_BINNED_SQL = "WITH" + SCORED + """,
binned AS (SELECT label, LEAST(GREATEST(FLOOR(score * 1000), 0), 999) AS b FROM scored)
SELECT (SELECT COUNT(*) FROM scored WHERE label = 1) AS n_pos,
  (SELECT COUNT(*) FROM scored WHERE label = 0) AS n_neg,
  (SELECT SUM(CASE WHEN p.b > n.b THEN 1.0 WHEN p.b = n.b THEN 0.5 ELSE 0 END)
   FROM binned p, binned n WHERE p.label = 1 AND n.label = 0)
  / NULLIF((SELECT COUNT(*) FROM scored WHERE label = 1)
           * (SELECT COUNT(*) FROM scored WHERE label = 0), 0) AS auc"""

_CELLS = """,
cells AS (
  SELECT COUNT(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp,
    COUNT(*) FILTER (WHERE score > 0.5 AND label = 0) AS fp,
    COUNT(*) FILTER (WHERE NOT score > 0.5 AND label = 1) AS fn,
    COUNT(*) FILTER (WHERE NOT score > 0.5 AND label = 0) AS tn
  FROM scored
)"""

BINARY_METRICS_SQL = "WITH" + SCORED + _CELLS + """
SELECT tp, fp, fn, tn, COALESCE(2.0 * tp / NULLIF(2 * tp + fp + fn, 0), 0) AS f1,
  (tp + tn) / (tp + fp + fn + tn) AS accuracy FROM cells"""

CONFUSION_MATRIX_SQL = "WITH" + SCORED + _CELLS + """
SELECT 0 AS label, tn AS pred_0, fp AS pred_1 FROM cells
UNION ALL SELECT 1 AS label, fn AS pred_0, tp AS pred_1 FROM cells"""

# Labelled trips with travel time, and those within three standard deviations.
TRIMMED = FEED + """,
travel AS (
  SELECT t.bookingID, r.label, t.travel_sec FROM (
    SELECT bookingID, MAX(second) AS travel_sec FROM readings
    WHERE bookingID IS NOT NULL GROUP BY bookingID) t
  JOIN resolved r ON t.bookingID = r.bookingID
),
stats AS (SELECT AVG(travel_sec) AS m, STDDEV_SAMP(travel_sec) AS s FROM travel
          WHERE travel_sec IS NOT NULL),
kept AS (SELECT bookingID, label, travel_sec FROM travel, stats
         WHERE travel_sec IS NOT NULL AND ABS(travel_sec - m) <= 3 * s)"""

TRIM_OUTLIERS_SQL = "WITH" + TRIMMED + "\nSELECT bookingID, label, travel_sec FROM kept"

TRIMMED_HISTOGRAM_SQL = "WITH" + TRIMMED + """,
span AS (SELECT MIN(travel_sec) AS lo, MAX(travel_sec) AS hi, (MAX(travel_sec) - MIN(travel_sec)) / 20 AS w FROM kept),
classes AS (SELECT label, COUNT(*) AS cn FROM kept GROUP BY label),
binned AS (
  SELECT label, CASE WHEN w > 0 THEN LEAST(CAST(FLOOR((travel_sec - lo) / w) AS INTEGER), 19)
                ELSE 0 END AS bin
  FROM kept, span
),
counts AS (SELECT label, bin, COUNT(*) AS trips FROM binned GROUP BY label, bin)
SELECT c.label, CAST(g.bin AS INTEGER) AS bin, lo + g.bin * w AS bin_lo, lo + (g.bin + 1) * w AS bin_hi,
  COALESCE(k.trips, 0) AS trips,
  CASE WHEN w > 0 THEN COALESCE(k.trips, 0) / (c.cn * w) END AS density
FROM classes c CROSS JOIN generate_series(0, 19) AS g(bin) CROSS JOIN span
LEFT JOIN counts k ON k.label = c.label AND k.bin = g.bin"""


def _stacked_features(features: list[str]) -> str:
    return "\n  UNION ALL ".join(
        f"SELECT '{f}' AS feature, label, CAST({f} AS DOUBLE) AS value FROM labelled"
        for f in features)


def feature_histograms_sql(features: list[str]) -> str:
    """Per-feature trim and per-class histograms over a feature table named ``features``."""
    return "WITH" + FEED + f""",
labelled AS (SELECT f.*, r.label FROM features f JOIN resolved r ON f.bookingID = r.bookingID),
stacked AS ({_stacked_features(features)}),
present AS (SELECT * FROM stacked WHERE value IS NOT NULL AND NOT isnan(value)),
stats AS (SELECT feature, AVG(value) AS m, STDDEV_SAMP(value) AS s FROM present GROUP BY feature),
kept AS (SELECT p.feature, p.label, p.value FROM present p JOIN stats t ON p.feature = t.feature
         WHERE ABS(p.value - t.m) <= 3 * t.s),
span AS (SELECT feature, MIN(value) AS lo, (MAX(value) - MIN(value)) / 20 AS w
         FROM kept GROUP BY feature),
classes AS (SELECT feature, label, COUNT(*) AS cn FROM kept GROUP BY feature, label),
binned AS (
  SELECT k.feature, k.label,
    CASE WHEN s.w > 0 THEN LEAST(CAST(FLOOR((k.value - s.lo) / s.w) AS INTEGER), 19) ELSE 0 END
      AS bin
  FROM kept k JOIN span s ON k.feature = s.feature
),
counts AS (SELECT feature, label, bin, COUNT(*) AS trips FROM binned GROUP BY feature, label, bin)
SELECT c.feature, c.label, CAST(g.bin AS INTEGER) AS bin, s.lo + g.bin * s.w AS bin_lo,
  s.lo + (g.bin + 1) * s.w AS bin_hi, COALESCE(k.trips, 0) AS trips,
  CASE WHEN s.w > 0 THEN COALESCE(k.trips, 0) / (c.cn * s.w) END AS density
FROM classes c JOIN span s ON c.feature = s.feature CROSS JOIN generate_series(0, 19) AS g(bin)
LEFT JOIN counts k ON k.feature = c.feature AND k.label = c.label AND k.bin = g.bin"""
