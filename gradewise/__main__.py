"""Command line for the score jobs (run with ``spark-submit`` or ``python -m gradewise``).

Examples::

    python -m gradewise ingest --tables /data/scores --table /data/typed --quarantine /data/quarantine
    python -m gradewise ingest-incremental --tables /data/scores --store /data/store
    python -m gradewise line-reports --tables /data/scores --out /data/reports --on-invalid drop
    python -m gradewise exam-reports --tables /data/scores --out /data/exam_reports
    python -m gradewise stream-ingest --landing /data/landing --table /data/lines --checkpoint /data/ck/ingest
    python -m gradewise stream-report --report course_stats --table /data/lines --out /data/course_stats
    python -m gradewise query course_stats --tables /data/scores --out /data/course_stats.parquet

``--tables`` is a folder holding ``score_lines.parquet``, ``landed_files.parquet``
and ``exam_results.parquet``.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys

from gradewise.plans import exam_reports, history, incremental, ingest, line_checks, score_export, text_reports
from gradewise.session import create_session
from gradewise.sources.tables import read_exam_results, read_landed_files, read_score_lines
from gradewise.streaming import ingest_stream

#: Batch queries by name, each a function of (spark, tables_dir).
QUERIES = {
    **{
        name: getattr(exam_reports, name)
        for name in (
            "course_stats", "course_stats_exact_mean", "student_totals", "student_totals_exact_mean",
            "student_ranking", "student_transcripts", "score_ties", "score_ties_long", "gender_roster",
            "gender_roster_long", "course_roster", "course_roster_long", "course_score_counts",
            "course_score_percentiles_approx", "gender_distinct_names_approx", "course_distinct_students_approx",
            "ambiguous_names", "duplicate_results", "exam_results_reports_text", "course_difficulty", "unify_spellings",
            "public_results", "comparable_student_scores",
        )
    },
    **{
        name: getattr(line_checks, name)
        for name in (
            "split_score_lines", "invalid_score_lines", "short_line_rejects", "report_acceptance_counts",
            "duplicate_lines", "line_quality_by_file", "relanding_changes", "uploader_line_quality",
            "course_retakes", "relanding_summary", "landing_audit", "copied_uploads", "unusual_landings",
        )
    },
    **{
        name: getattr(text_reports, name)
        for name in (
            "course_stats_report", "student_totals_report", "student_transcripts_report", "score_ties_report",
            "gender_roster_report", "course_roster_report", "all_reports",
        )
    },
    "ingest_grades": ingest.ingest_grades,
    "course_stats_by_landing_day": history.course_stats_by_landing_day,
    "grade_history": history.grade_history,
    "export_score_files": score_export.export_score_files,
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="gradewise", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    s = sub.add_parser("ingest", help="current lines to the typed table and the quarantine")
    s.add_argument("--tables", required=True)
    s.add_argument("--table", required=True)
    s.add_argument("--quarantine", required=True)

    s = sub.add_parser("grade-history", help="every typed result with the period when it was current, and the quarantine")
    s.add_argument("--tables", required=True)
    s.add_argument("--table", required=True)
    s.add_argument("--quarantine", required=True)

    s = sub.add_parser("unify-spellings", help="exam results with one spelling for each course and name")
    s.add_argument("--tables", required=True)
    s.add_argument("--table", required=True)
    s.add_argument("--replaced", required=True, help="folder for the list of replaced spellings")

    s = sub.add_parser("publish", help="exam results in which nobody can be recognised")
    s.add_argument("--tables", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--names", type=int, default=5, help="fewest names that must share a published course, gender and age")

    s = sub.add_parser("comparable-scores", help="students' scores made comparable across courses, and the courses' offsets")
    s.add_argument("--tables", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--offsets", required=True, help="folder for how generously each course is graded")

    s = sub.add_parser("export-files", help="exam results as plain score files")
    s.add_argument("--tables", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--quarantine", help="folder for rows that the file layout cannot hold")

    s = sub.add_parser("ingest-incremental", help="ingest landings not yet in the store")
    s.add_argument("--tables", required=True)
    s.add_argument("--store", required=True)

    s = sub.add_parser("line-reports", help="the six reports over the current lines or plain score files, as text folders")
    source = s.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables")
    source.add_argument("--files", help="headerless comma-separated score files")
    s.add_argument("--out", required=True)
    s.add_argument("--report", action="append", choices=list(text_reports.render.REPORT_TEXT))
    s.add_argument("--on-invalid", choices=text_reports.ON_INVALID, default="fail")
    s.add_argument("--rejects")
    s.add_argument("--quarantine")

    s = sub.add_parser("exam-reports", help="the six reports over exam_results, as text folders")
    s.add_argument("--tables", required=True)
    s.add_argument("--out", required=True)

    s = sub.add_parser("stream-ingest", help="append score lines to a table as they land")
    s.add_argument("--landing", required=True)
    s.add_argument("--table", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--available-now", action="store_true")
    s.add_argument("--processing-time")
    s.add_argument("--max-files-per-trigger", type=int)

    s = sub.add_parser("stream-report", help="a report over what a stream has appended so far, as Parquet")
    s.add_argument("--report", required=True, choices=sorted(ingest_stream.STREAM_REPORTS))
    s.add_argument("--table", required=True)
    s.add_argument("--out", required=True)

    s = sub.add_parser("query", help="run one batch query and write it as Parquet")
    s.add_argument("name", choices=sorted(QUERIES))
    s.add_argument("--tables", required=True)
    s.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = create_session()
    result: object = None
    if args.command == "ingest":
        result = ingest.run_ingest(spark, args.tables, args.table, args.quarantine).__dict__
    elif args.command == "grade-history":
        result = history.write_grade_history(spark, args.tables, args.table, args.quarantine).__dict__
    elif args.command == "unify-spellings":
        exam_reports.write_unified_spellings(spark, args.tables, args.table, args.replaced)
        result = {"written": args.table}
    elif args.command == "publish":
        result = exam_reports.write_public_results(spark, args.tables, args.out, args.names)
    elif args.command == "comparable-scores":
        exam_reports.write_comparable_scores(spark, args.tables, args.out, args.offsets)
        result = {"written": args.out}
    elif args.command == "export-files":
        score_export.write_score_files(read_exam_results(spark, args.tables), args.out, args.quarantine)
        result = {"written": args.out}
    elif args.command == "ingest-incremental":
        counts = incremental.ingest_new_landings(
            spark, read_landed_files(spark, args.tables), read_score_lines(spark, args.tables), args.store
        )
        result = counts.__dict__
    elif args.command == "line-reports":
        run = text_reports.write_line_reports(
            spark,
            args.tables,
            args.out,
            reports=tuple(args.report or text_reports.render.REPORT_TEXT),
            on_invalid=args.on_invalid,
            rejects_dir=args.rejects,
            quarantine_dir=args.quarantine,
            score_files=args.files,
        )
        result = run.__dict__
    elif args.command == "exam-reports":
        result = text_reports.write_tagged_reports(
            exam_reports.exam_results_reports_text(spark, args.tables), args.out, spark
        )
    elif args.command == "stream-ingest":
        stream = ingest_stream.score_line_stream(spark, args.landing, args.max_files_per_trigger)
        ingest_stream.start_ingest_stream(stream, args.table, args.checkpoint, args.available_now, args.processing_time).awaitTermination()
    elif args.command == "stream-report":
        ingest_stream.report_result(spark, args.report, args.table).write.mode("errorifexists").parquet(args.out)
        result = {"written": args.out}
    elif args.command == "query":
        QUERIES[args.name](spark, args.tables).write.mode("errorifexists").parquet(args.out)
        result = {"written": args.out}
    if result is not None:
        print(json.dumps(result, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
