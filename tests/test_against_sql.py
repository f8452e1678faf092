"""Every exact query against its reference SQL, on the small and the dirty tables."""

import os

import pytest

from gradewise.plans import exam_reports, history, ingest, line_checks, score_export, text_reports
from tests.oracle import assert_same

CASES = [
    (exam_reports, "course_stats"),
    (exam_reports, "course_stats_exact_mean"),
    (exam_reports, "student_totals"),
    (exam_reports, "student_totals_exact_mean"),
    (exam_reports, "student_ranking"),
    (exam_reports, "student_transcripts"),
    (exam_reports, "score_ties"),
    (exam_reports, "score_ties_long"),
    (exam_reports, "gender_roster"),
    (exam_reports, "gender_roster_long"),
    (exam_reports, "course_roster"),
    (exam_reports, "course_roster_long"),
    (exam_reports, "course_score_counts"),
    (exam_reports, "ambiguous_names"),
    (exam_reports, "duplicate_results"),
    (exam_reports, "exam_results_reports_text"),
    (line_checks, "split_score_lines"),
    (line_checks, "invalid_score_lines"),
    (line_checks, "short_line_rejects"),
    (line_checks, "report_acceptance_counts"),
    (line_checks, "duplicate_lines"),
    (line_checks, "line_quality_by_file"),
    (line_checks, "relanding_changes"),
    (line_checks, "uploader_line_quality"),
    (line_checks, "course_retakes"),
    (line_checks, "relanding_summary"),
    (text_reports, "course_stats_report"),
    (text_reports, "student_totals_report"),
    (text_reports, "student_transcripts_report"),
    (text_reports, "score_ties_report"),
    (text_reports, "gender_roster_report"),
    (text_reports, "course_roster_report"),
    (text_reports, "all_reports"),
    (ingest, "ingest_grades"),
    (history, "course_stats_by_landing_day"),
    (history, "grade_history"),
    (line_checks, "landing_audit"),
    (line_checks, "unusual_landings"),
    (line_checks, "copied_uploads"),
    (exam_reports, "course_difficulty"),
    (exam_reports, "unify_spellings"),
    (exam_reports, "public_results"),
    (score_export, "export_score_files"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, module, name):
    tables_dir = os.path.join(data_root, folder)
    df = getattr(module, name)(spark, tables_dir)
    assert_same(df, getattr(module, f"{name.upper()}_SQL"), tables_dir)
