"""Every job with a SQL statement of its result, checked against DuckDB.

The SQL is written independently of the Spark plans (brute-force pair counts
for the ROC area, one batch query instead of incremental batches or streams).
Checked on the sf0.01 tables and on the small copy with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from roadlens.plans import evaluation as ev
from roadlens.plans import evaluation_sql as ev_sql
from roadlens.plans import incremental as inc
from roadlens.plans import incremental_sql as inc_sql
from roadlens.plans import labels as lab
from roadlens.plans import labels_sql as lab_sql
from roadlens.plans import quality as qa
from roadlens.plans import quality_sql as qa_sql
from roadlens.plans import review, review_sql
from roadlens.plans import streams as st
from roadlens.plans import streams_sql as st_sql
from roadlens.plans import telemetry as tel
from roadlens.plans import telemetry_sql as tel_sql

from helpers import assert_frames_equal, data_dir, duck

CASES = [
    (tel.scan_telemetry, tel_sql.SCAN_TELEMETRY_SQL),
    (tel.union_parts, tel_sql.UNION_PARTS_SQL),
    (tel.sink_roundtrip, tel_sql.SINK_ROUNDTRIP_SQL),
    (tel.clip_speed_report, tel_sql.CLIP_SPEED_SQL),
    (tel.dedupe_seconds, tel_sql.DEDUPE_SECONDS_SQL),
    (tel.speed_p3, tel_sql.SPEED_P3_SQL),
    (tel.lag_diff_by_time, tel_sql.LAG_DIFF_BY_TIME_SQL),
    (tel.speed_quantiles, tel_sql.SPEED_QUANTILES_SQL),
    (lab.label_first, lab_sql.LABEL_FIRST_SQL),
    (lab.label_ingest_job, lab_sql.LABEL_INGEST_JOB_SQL),
    (lab.label_consistent, lab_sql.LABEL_CONSISTENT_SQL),
    (lab.duplicate_labels, lab_sql.DUPLICATE_LABELS_SQL),
    (lab.join_labels, lab_sql.JOIN_LABELS_SQL),
    (lab.label_coverage, lab_sql.LABEL_COVERAGE_SQL),
    (lab.merge_report, lab_sql.MERGE_REPORT_SQL),
    (lab.class_balance, lab_sql.CLASS_BALANCE_SQL),
    (lab.split_class_balance, lab_sql.SPLIT_CLASS_BALANCE_SQL),
    (ev.roc_curve, ev_sql.ROC_CURVE_SQL),
    (ev.roc_auc, ev_sql.ROC_AUC_SQL),
    (ev.roc_auc_binned, ev_sql.ROC_AUC_BINNED_SQL),
    (ev.binary_metrics, ev_sql.BINARY_METRICS_SQL),
    (ev.confusion_matrix, ev_sql.CONFUSION_MATRIX_SQL),
    (ev.trim_outliers, ev_sql.TRIM_OUTLIERS_SQL),
    (ev.trimmed_histogram, ev_sql.TRIMMED_HISTOGRAM_SQL),
    (qa.telemetry_ingest, qa_sql.TELEMETRY_INGEST_SQL),
    (qa.late_readings, qa_sql.LATE_READINGS_SQL),
    (qa.telemetry_quality_report, qa_sql.TELEMETRY_QUALITY_REPORT_SQL),
    (review.harsh_moments_job, review_sql.HARSH_MOMENTS_SQL),
    (inc.speed_profile_upsert, inc_sql.SPEED_PROFILE_UPSERT_SQL),
    (inc.label_table_merge, inc_sql.LABEL_TABLE_MERGE_SQL),
    (st.stream_dedupe, st_sql.STREAM_DEDUPE_SQL),
    (st.stream_trip_profile, st_sql.STREAM_TRIP_PROFILE_SQL),
    (st.stream_label_merge, st_sql.STREAM_LABEL_MERGE_SQL),
    (st.stream_label_conflicts, st_sql.STREAM_LABEL_CONFLICTS_SQL),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    path = data_dir(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    got = job(spark, path).toPandas()
    assert_frames_equal(got, duck(path).execute(sql).df())


@pytest.mark.parametrize("folder", FOLDERS)
def test_feature_histograms_match_sql(spark, folder):
    path = data_dir(folder)
    con = duck(path)
    con.register("features", tel.feature_table(spark, path, "train", compat=True).toPandas())
    assert_frames_equal(ev.feature_histograms(spark, path).toPandas(),
                        con.execute(ev_sql.feature_histograms_sql(ev.PLOTTED_FEATURES)).df())


def test_incremental_features_equal_one_run(spark):
    path = data_dir("sf0.01")
    assert_frames_equal(inc.trip_feature_upsert(spark, path).toPandas(),
                        tel.feature_table(spark, path, "train", compat=True).toPandas())
