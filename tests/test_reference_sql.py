"""Spark jobs against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pytest

from dropscope import jobs
from dropscope.plans import reference_sql as ref

TABLES = ("student_records", "enrolment_rows", "status_changes", "sections", "courses")

# Each job is compared with the reference SQL constant named after it.
CHECKED = (
    "student_cohort", "dropout_label", "dropout_rate_by_course", "heavy_hitter_sections",
    "grade_text_audit", "section_capacity_use", "training_table", "rule_confusion_matrix",
    "current_students", "orphan_enrolments_by_file", "cohort_enrolments",
    "outcome_category_counts", "absence_by_outcome", "section_outcome_stats",
    "component_failure_top20", "enrolment_quarantine", "key_spelling_variants",
    "course_intake_vs_seats", "dropout_rate_by_admission", "status_date_parse",
    "cohort_status_history", "latest_status_per_student", "status_transitions",
    "status_history_gaps", "status_disagreement", "suspension_periods", "status_vocabulary",
    "time_to_dropout", "retention_matrix", "student_term_history", "longest_failure_streak",
    "retake_pass_rate", "grade_histogram_by_component", "term_outcome_trend",
    "co_enrolled_component_pairs", "course_rolling_dropouts", "dropout_rate_by_demographics",
    "status_arrival_delay", "late_status_quarantine", "cumulative_dropout_curve",
    "student_status_versions", "student_extract_changes", "raw_column_profile",
    "train_test_split", "label_encode_categories", "balanced_class_weights", "standard_scale",
    "student_features", "clean_features", "feature_summary_by_year",
    "rule_classification_report", "features_as_of_term",
)

CASES = {name: (getattr(jobs, name), getattr(ref, name.upper() + "_SQL"))
         for name in CHECKED}


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, "" if v is None else
                  f"{v:.4f}" if isinstance(v, float) else str(v)) for v in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


@pytest.fixture(scope="module")
def duck(medium):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(medium, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, duck, medium, name):
    job, sql = CASES[name]
    got_df = job(spark, medium)
    cursor = duck.execute(sql)
    columns = [d[0] for d in cursor.description]
    want = sorted((tuple(_norm(v) for v in row) for row in cursor.fetchall()), key=_key)
    assert got_df.columns == columns
    got = sorted((tuple(_norm(v) for v in row) for row in got_df.collect()), key=_key)
    assert len(got) == len(want)
    for got_row, want_row in zip(got, want):
        assert all(_same(a, b) for a, b in zip(got_row, want_row)), (got_row, want_row)
