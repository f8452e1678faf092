"""The six reports over raw score lines, as key-tab-value text.

The line reports read the current lines (latest landing of each file, loader
redeliveries removed), split them by position, and keep for each report the
lines with enough fields:

=====================  ===========  ======================================
report                 fewest       score
=====================  ===========  ======================================
course_stats           3 fields     parsed; an invalid score is dropped or fails
student_totals         3 fields     parsed; an invalid score is dropped or fails
student_transcripts    5 fields     raw text, never parsed
score_ties             3 fields     raw text (``87``, ``087`` and ``缺考`` differ)
gender_roster          4 fields     not used
course_roster          3 fields     raw text
=====================  ===========  ======================================

``on_invalid`` decides what an invalid score does to the two parsing
reports: ``"drop"`` leaves the line out (it is in the quarantine), and
``"fail"`` fails the report without writing anything.

The ``*_report`` functions return lazy (key, value) DataFrames. The
``write_*`` jobs order records by key bytes, write them as text, refuse
existing output folders and record what was skipped.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.functions.fields import FIELD_NAMES
from gradewise.operators import quality, render
from gradewise.plans.ingest import is_quarantined
from gradewise.plans.line_checks import CURRENT_FIELDS_SQL
from gradewise.plans.storage import job_stages, join_path, refuse_existing
from gradewise.sources.lines import current_lines, typed_fields
from gradewise.sources.tables import read_score_lines
from gradewise.sources.text_files import read_score_files

log = logging.getLogger(__name__)

ON_INVALID = ("drop", "fail")


def report_rows(split: DataFrame, report: str, on_invalid: str = "drop") -> DataFrame:
    """The score table a report reads, from split lines (see :func:`typed_fields`).

    Parsing reports get the integer score; the others get the raw text.
    """
    if on_invalid not in ON_INVALID:
        raise ValueError(f"on_invalid must be one of {ON_INVALID}, not {on_invalid!r}")
    if report not in quality.SCORE_PARSING_REPORTS:
        return split.select(*FIELD_NAMES)
    need = quality.REPORT_MIN_FIELDS[report]
    bad = (F.col("n_fields") >= need) & F.col("score_value").isNull()
    score = F.col("score_value")
    if on_invalid == "fail":
        score = F.when(bad, F.raise_error(F.concat(F.lit("invalid score: "), F.col("line")))).otherwise(score)
    return split.select("course", "name", score.cast("int").alias("score"), "gender", "age")


def line_report(split: DataFrame, report: str, on_invalid: str = "drop") -> DataFrame:
    """Text records (key, value) of one report over split current lines."""
    return render.REPORT_TEXT[report](report_rows(split, report, on_invalid))


def current_split_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines with their five text fields, field count and parsed score.

    Each line is split once (see :func:`gradewise.sources.lines.with_fields`),
    so the reports built on these lines keep their own field-count filters
    above the split.
    """
    return typed_fields(current_lines(read_score_lines(spark, tables_dir)))


def course_stats_report(spark: SparkSession, tables_dir: str, on_invalid: str = "drop") -> DataFrame:
    """Per course: highest, lowest and truncated mean score, as text records."""
    return line_report(current_split_lines(spark, tables_dir), "course_stats", on_invalid)


def student_totals_report(spark: SparkSession, tables_dir: str, on_invalid: str = "drop") -> DataFrame:
    """Per name: total, truncated mean and ascending scores, as text records."""
    return line_report(current_split_lines(spark, tables_dir), "student_totals", on_invalid)


def student_transcripts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (name, gender, age): every course and score text, as text records."""
    return line_report(current_split_lines(spark, tables_dir), "student_transcripts")


def score_ties_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course: score texts shared by two or more lines, with the names."""
    return line_report(current_split_lines(spark, tables_dir), "score_ties")


def gender_roster_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gender text: number and list of distinct names, as text records."""
    return line_report(current_split_lines(spark, tables_dir), "gender_roster")


def course_roster_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course: every name with its score text, as text records."""
    return line_report(current_split_lines(spark, tables_dir), "course_roster")


def shared_fields(split: DataFrame) -> DataFrame:
    """The split lines that some report uses, read and split once however many reports follow.

    Whole rows are shuffled, so every report reads the same shuffle. It deals
    them by name, as the reports on students need them, which then shuffle
    nothing more. The rest of a row is one value there, which a generator
    unpacks: the filters and columns of the single reports stay above it.
    """
    used = split.where(F.col("n_fields") >= min(quality.REPORT_MIN_FIELDS.values()))
    rest = [column for column in ("n_fields", *FIELD_NAMES, "score_value") if column != "name"]
    rows = used.select("name", F.struct(*rest).alias("row")).repartition("name")
    return rows.select("name", F.explode(F.array("row")).alias("row")).select("name", "row.*")


def tagged_reports(split: DataFrame) -> DataFrame:
    """All six reports over the same split lines, invalid scores dropped, as (report, key, value)."""
    split = shared_fields(split)
    parts = [render.tagged(name, line_report(split, name, "drop")) for name in render.REPORT_TEXT]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def all_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six line reports, invalid scores dropped, as one tagged DataFrame.

    The six branches share the split current lines, which Spark computes once
    and reuses (see :func:`shared_fields`).
    """
    return tagged_reports(current_split_lines(spark, tables_dir))


def score_file_reports(spark: SparkSession, path: str) -> DataFrame:
    """The six reports over the plain score file or folder ``path``, invalid scores dropped, as (report, key, value).

    To log, quarantine and write as well, use :func:`write_line_reports`.
    """
    return tagged_reports(typed_fields(read_score_files(spark, path)))


# --- writers ------------------------------------------------------------------


def text_records(records: DataFrame) -> DataFrame:
    """One ``key<TAB>value`` text column, globally ordered by key bytes.

    The sort is a range-partitioned exchange, so part files are in key order
    and no task holds more than its range.
    """
    return records.orderBy("key").select(F.concat(F.col("key"), F.lit("\t"), F.col("value")).alias("value"))


def write_records(records: DataFrame, path: str) -> None:
    """Write text records to a new folder; an existing folder is an error."""
    text_records(records).write.mode("errorifexists").text(path)


@dataclass
class ReportRun:
    """What a report job read, used and skipped."""

    lines: int = 0
    short: dict[str, int] = field(default_factory=dict)
    invalid: int = 0
    written: dict[str, str] = field(default_factory=dict)


def write_line_reports(
    spark: SparkSession,
    tables_dir: str | None,
    out_root: str,
    reports: tuple[str, ...] = tuple(render.REPORT_TEXT),
    on_invalid: str = "fail",
    rejects_dir: str | None = None,
    quarantine_dir: str | None = None,
    score_files: str | None = None,
) -> ReportRun:
    """Read the current lines once and write each report to ``out_root/<report>``.

    With ``score_files``, all lines of these plain files are read instead.

    Steps: refuse existing output folders; write the split current lines down
    once for the length of the job (with the text of invalid and short lines
    only); stop before anything is written when ``on_invalid="fail"`` finds an invalid score; write the
    quarantine of invalid-score lines (when asked); write the too-short lines per report
    (when asked) and log their counts; write every report ordered by key.
    """
    targets = {name: join_path(out_root, name) for name in reports}
    extra = [p for p in (rejects_dir, quarantine_dir) if p]
    refuse_existing(spark, [*targets.values(), *extra])

    if score_files:
        lines = read_score_files(spark, score_files).withColumn("offset", F.lit(None).cast("long"))
        split = typed_fields(lines)
    else:
        split = current_split_lines(spark, tables_dir)
    listed = is_quarantined() | (F.col("n_fields") < max(quality.REPORT_MIN_FIELDS.values()))
    with job_stages(spark) as stage:
        split = stage(split.withColumn("line", F.when(listed, F.col("line"))))
        return _write_reports(split, targets, on_invalid, rejects_dir, quarantine_dir)


def _write_reports(
    split: DataFrame, targets: dict[str, str], on_invalid: str, rejects_dir: str | None, quarantine_dir: str | None
) -> ReportRun:
    reports = list(targets)
    run = ReportRun()
    parsing = [r for r in reports if r in quality.SCORE_PARSING_REPORTS]

    counts = split.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_quarantined()).alias("invalid"),
        *[F.count(F.when(F.col("n_fields") < quality.REPORT_MIN_FIELDS[r], 1)).alias(r) for r in reports],
    ).first()
    run.lines = counts["lines"]
    run.invalid = counts["invalid"] if parsing else 0
    run.short = {r: counts[r] for r in reports}
    for report, n in run.short.items():
        log.info("%s skips %d of %d lines as too short", report, n, run.lines)

    if parsing and on_invalid == "fail" and run.invalid:
        raise ValueError(f"{run.invalid} lines have an invalid score; nothing was written")
    lines = split.where("line is not null").select("file", "landed_at", "offset", "line")
    if quarantine_dir and parsing:
        quality.invalid_score_lines(lines).write.mode("errorifexists").parquet(quarantine_dir)
    if rejects_dir:
        rejects = quality.short_line_rejects(lines)
        rejects.where(F.col("report").isin(reports)).write.mode("errorifexists").parquet(rejects_dir)

    for name, path in targets.items():
        write_records(line_report(split, name, "drop"), path)
        run.written[name] = path
    return run


def write_all_reports(
    spark: SparkSession,
    tables_dir: str,
    out_root: str,
    rejects_dir: str | None = None,
    quarantine_dir: str | None = None,
) -> ReportRun:
    """All six line reports, invalid scores dropped and quarantined, one folder each."""
    return write_line_reports(
        spark, tables_dir, out_root, on_invalid="drop", rejects_dir=rejects_dir, quarantine_dir=quarantine_dir
    )


def write_tagged_reports(records: DataFrame, out_root: str, spark: SparkSession) -> dict[str, str]:
    """Write tagged (report, key, value) records to ``out_root/<report>``, one folder each.

    All folders are checked before anything is written. Each write computes
    its own report only, from the columns that it needs.
    """
    names = list(render.REPORT_TEXT)
    targets = {name: join_path(out_root, name) for name in names}
    refuse_existing(spark, targets.values())
    for name, path in targets.items():
        write_records(records.where(F.col("report") == name).select("key", "value"), path)
    return targets


# --- reference SQL -------------------------------------------------------------
# The text records of each line report over a table named score_lines
# (DuckDB dialect); ALL_REPORTS_SQL is their tagged union.

_STATS_RECORDS = """
  SELECT course AS key,
         '的最高分:' || max(score_value) || '    最低分:' || min(score_value) || '    平均分:'
           || CAST(CAST(CAST(sum(score_value) AS BIGINT) // count(*) AS DOUBLE) AS VARCHAR) AS value
  FROM fields WHERE n_fields >= 3 AND score_value IS NOT NULL GROUP BY course"""

_TOTALS_RECORDS = """
  SELECT name AS key,
         '的总分:' || CAST(sum(score_value) AS BIGINT) || ' 平均分:'
           || CAST(CAST(CAST(sum(score_value) AS BIGINT) // count(*) AS DOUBLE) AS VARCHAR)
           || ' 该生的成绩从低到高排序是:' || string_agg(score_value || '  ', '' ORDER BY score_value) AS value
  FROM fields WHERE n_fields >= 3 AND score_value IS NOT NULL GROUP BY name"""

_TRANSCRIPT_RECORDS = """
  SELECT name || '-' || gender || '-' || age AS key,
         string_agg(course || '-' || score || '   ', '' ORDER BY course, score) AS value
  FROM fields WHERE n_fields >= 5 GROUP BY name, gender, age"""

_TIE_RECORDS = """
  SELECT course || chr(9) || score AS key,
         '一共有' || count(*) || '名学生,他们的名字是：' || string_agg(name || ',', '' ORDER BY name) AS value
  FROM fields WHERE n_fields >= 3 GROUP BY course, score HAVING count(*) > 1"""

_GENDER_RECORDS = """
  SELECT gender AS key,
         '生一共有' || count(*) || '名,他们的名字是：' || string_agg(name || ',', '' ORDER BY name) AS value
  FROM (SELECT DISTINCT gender, name FROM fields WHERE n_fields >= 4) GROUP BY gender"""

_ROSTER_RECORDS = """
  SELECT course AS key,
         chr(10) || string_agg(name || '：' || score || '   ', '' ORDER BY name, score) AS value
  FROM fields WHERE n_fields >= 3 GROUP BY course"""

COURSE_STATS_REPORT_SQL = CURRENT_FIELDS_SQL + _STATS_RECORDS
STUDENT_TOTALS_REPORT_SQL = CURRENT_FIELDS_SQL + _TOTALS_RECORDS
STUDENT_TRANSCRIPTS_REPORT_SQL = CURRENT_FIELDS_SQL + _TRANSCRIPT_RECORDS
SCORE_TIES_REPORT_SQL = CURRENT_FIELDS_SQL + _TIE_RECORDS
GENDER_ROSTER_REPORT_SQL = CURRENT_FIELDS_SQL + _GENDER_RECORDS
COURSE_ROSTER_REPORT_SQL = CURRENT_FIELDS_SQL + _ROSTER_RECORDS

ALL_REPORTS_SQL = CURRENT_FIELDS_SQL + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, key, value FROM ({body})"
    for name, body in (
        ("course_stats", _STATS_RECORDS),
        ("student_totals", _TOTALS_RECORDS),
        ("student_transcripts", _TRANSCRIPT_RECORDS),
        ("score_ties", _TIE_RECORDS),
        ("gender_roster", _GENDER_RECORDS),
        ("course_roster", _ROSTER_RECORDS),
    )
)
