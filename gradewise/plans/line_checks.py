"""Line-level checks over the landed score files.

Each function takes a Spark session and the folder holding ``score_lines``
(and ``landed_files`` where noted) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradewise.operators import landings, profiles, quality
from gradewise.plans.ingest import ingest_grades, ingest_lines
from gradewise.sources import lines as line_sources
from gradewise.sources.tables import read_landed_files, read_score_lines


def split_score_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line, old landings and redeliveries included, split into five text fields."""
    return line_sources.split_score_lines(read_score_lines(spark, tables_dir))


def current_score_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each file's latest landing in ``score_lines``, redeliveries removed."""
    return line_sources.current_lines(read_score_lines(spark, tables_dir))


def invalid_score_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines whose present score is not a valid 32-bit integer (the quarantine)."""
    return quality.invalid_score_lines(current_score_lines(spark, tables_dir))


def short_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report, the current lines it skips for having too few fields."""
    return quality.short_line_rejects(current_score_lines(spark, tables_dir))


def report_acceptance_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report: current lines used, skipped as short and dropped for a bad score."""
    return quality.report_acceptance_counts(current_score_lines(spark, tables_dir))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts typed more than once in the same current file."""
    return quality.duplicate_lines(current_score_lines(spark, tables_dir))


def line_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file, counts of its current lines by condition; reads landed_files too."""
    return quality.line_quality_by_file(read_score_lines(spark, tables_dir), read_landed_files(spark, tables_dir))


def uploader_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploader, counts of the current lines of the files they landed last; reads landed_files too."""
    return quality.uploader_line_quality(read_score_lines(spark, tables_dir), read_landed_files(spark, tables_dir))


def relanding_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts added or removed by each re-landing of a file; reads landed_files too."""
    return quality.relanding_changes(read_score_lines(spark, tables_dir), read_landed_files(spark, tables_dir))



def relanding_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per re-landing: delay since the previous and first landing, size and changes; reads landed_files too."""
    return quality.relanding_summary(read_score_lines(spark, tables_dir), read_landed_files(spark, tables_dir))


def course_retakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results of students holding two or more results in one course, in landing order."""
    return profiles.course_retakes(ingest_lines(current_score_lines(spark, tables_dir)))


def landing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing: its logged size, its loaded lines, and the bytes that no line covers."""
    return landings.landing_audit(read_landed_files(spark, tables_dir), read_score_lines(spark, tables_dir))


def unusual_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current file and course: how unlike the course's other files its scores are, most unlike first."""
    return landings.unusual_landings(ingest_grades(spark, tables_dir))


def copied_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of landings, old ones included, that hold nearly the same results."""
    lines = read_score_lines(spark, tables_dir)
    return landings.copied_uploads(ingest_lines(lines), n_lines=lines.count())


# --- reference SQL -------------------------------------------------------------
# Plain SQL statements of what each query returns, over tables named
# score_lines and landed_files. The tests run them in DuckDB and compare.

#: Common table expressions: ``cur`` holds the current lines and ``fields``
#: adds n_fields, the five text fields and score_value (the valid integer).
CURRENT_FIELDS_SQL = """
WITH latest AS (SELECT file, max(landed_at) AS landed_at FROM score_lines GROUP BY file),
cur AS (
  SELECT DISTINCT s.file, s.landed_at, s."offset", s.line
  FROM score_lines s JOIN latest l ON s.file = l.file AND s.landed_at = l.landed_at),
split AS (
  SELECT *, CASE WHEN rtrim(line, ',') = '' AND line <> '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM cur),
fields AS (
  SELECT file, landed_at, "offset", line, len(f) AS n_fields,
         f[1] AS course, f[2] AS name, f[3] AS score, f[4] AS gender, f[5] AS age,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS score_value
  FROM split)
"""

#: Fewest fields of each report, and whether it parses the score.
REPORT_NEEDS_SQL = """(VALUES ('course_stats', 3, true), ('student_totals', 3, true),
  ('student_transcripts', 5, false), ('score_ties', 3, false),
  ('gender_roster', 4, false), ('course_roster', 3, false)) AS r(report, need, parses)"""

SPLIT_SCORE_LINES_SQL = """
WITH split AS (
  SELECT file, landed_at, "offset",
         CASE WHEN rtrim(line, ',') = '' AND line <> '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM score_lines)
SELECT file, landed_at, "offset", f[1] AS course, f[2] AS name, f[3] AS score, f[4] AS gender, f[5] AS age
FROM split
"""

INVALID_SCORE_LINES_SQL = CURRENT_FIELDS_SQL + """
SELECT file, "offset", line, score AS score_text FROM fields
WHERE n_fields >= 3 AND score_value IS NULL
"""

SHORT_LINE_REJECTS_SQL = CURRENT_FIELDS_SQL + f"""
SELECT file, "offset", r.report, CAST(n_fields AS INTEGER) AS n_fields, line
FROM fields, {REPORT_NEEDS_SQL}
WHERE n_fields < r.need
"""

REPORT_ACCEPTANCE_COUNTS_SQL = CURRENT_FIELDS_SQL + f"""
SELECT r.report, count(*) AS n_lines,
       count(*) FILTER (WHERE n_fields < r.need) AS n_short,
       count(*) FILTER (WHERE n_fields >= r.need AND r.parses AND score_value IS NULL) AS n_bad_score,
       count(*) FILTER (WHERE n_fields >= r.need AND NOT (r.parses AND score_value IS NULL)) AS n_used
FROM fields, {REPORT_NEEDS_SQL}
GROUP BY r.report
"""

DUPLICATE_LINES_SQL = CURRENT_FIELDS_SQL + """
SELECT file, line, count(*) AS n_copies, min("offset") AS first_offset
FROM cur GROUP BY file, line HAVING count(*) > 1
"""

LINE_QUALITY_BY_FILE_SQL = """
WITH files AS (
  SELECT file, max(landed_at) AS landed_at, count(DISTINCT landed_at) AS n_landings
  FROM landed_files GROUP BY file),
cur AS (
  SELECT DISTINCT s.file, s.landed_at, s."offset", s.line
  FROM score_lines s JOIN files f ON s.file = f.file AND s.landed_at = f.landed_at),
split AS (
  SELECT *, CASE WHEN rtrim(line, ',') = '' AND line <> '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM cur),
fields AS (
  SELECT file, line, len(f) AS n_fields,
         regexp_full_match(coalesce(f[3], ''), '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL AS valid
  FROM split)
SELECT files.file, files.landed_at, files.n_landings,
       count(fields.line) AS n_lines,
       count(*) FILTER (WHERE fields.line = '') AS n_blank,
       count(*) FILTER (WHERE fields.line <> '' AND fields.n_fields < 5) AS n_short,
       count(*) FILTER (WHERE fields.n_fields >= 3 AND NOT fields.valid) AS n_bad_score,
       count(*) FILTER (WHERE fields.n_fields >= 5 AND fields.valid) AS n_complete
FROM files LEFT JOIN fields ON files.file = fields.file
GROUP BY files.file, files.landed_at, files.n_landings
"""

RELANDING_CHANGES_SQL = """
WITH seq AS (
  SELECT file, landed_at, lag(landed_at) OVER (PARTITION BY file ORDER BY landed_at) AS previous_landed_at
  FROM (SELECT DISTINCT file, landed_at FROM landed_files)),
pairs AS (SELECT * FROM seq WHERE previous_landed_at IS NOT NULL),
lines AS (SELECT DISTINCT file, landed_at, "offset", line FROM score_lines),
counts AS (SELECT file, landed_at, line, count(*) AS n FROM lines GROUP BY file, landed_at, line),
now AS (
  SELECT p.file, p.landed_at, p.previous_landed_at, c.line, c.n
  FROM pairs p JOIN counts c ON c.file = p.file AND c.landed_at = p.landed_at),
before AS (
  SELECT p.file, p.landed_at, p.previous_landed_at, c.line, c.n
  FROM pairs p JOIN counts c ON c.file = p.file AND c.landed_at = p.previous_landed_at),
diff AS (
  SELECT coalesce(now.file, before.file) AS file,
         coalesce(now.landed_at, before.landed_at) AS landed_at,
         coalesce(now.previous_landed_at, before.previous_landed_at) AS previous_landed_at,
         coalesce(now.line, before.line) AS line,
         coalesce(now.n, 0) - coalesce(before.n, 0) AS delta
  FROM now FULL JOIN before
    ON now.file = before.file AND now.landed_at = before.landed_at AND now.line = before.line)
SELECT file, landed_at, previous_landed_at, line,
       CASE WHEN delta > 0 THEN 'added' ELSE 'removed' END AS change, abs(delta) AS n
FROM diff WHERE delta <> 0
"""

UPLOADER_LINE_QUALITY_SQL = """
WITH latest AS (SELECT file, max(landed_at) AS landed_at FROM landed_files GROUP BY file),
owners AS (
  SELECT lf.file, min(lf.uploader) AS uploader
  FROM landed_files lf JOIN latest l ON lf.file = l.file AND lf.landed_at = l.landed_at
  GROUP BY lf.file),
cur AS (
  SELECT DISTINCT s.file, s.landed_at, s."offset", s.line
  FROM score_lines s JOIN latest l ON s.file = l.file AND s.landed_at = l.landed_at),
split AS (
  SELECT *, CASE WHEN rtrim(line, ',') = '' AND line <> '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM cur),
fields AS (
  SELECT file, line, len(f) AS n_fields,
         regexp_full_match(coalesce(f[3], ''), '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL AS valid
  FROM split),
per_file AS (
  SELECT owners.file, owners.uploader,
         count(fields.line) AS n_lines,
         count(*) FILTER (WHERE fields.line = '') AS n_blank,
         count(*) FILTER (WHERE fields.line <> '' AND fields.n_fields < 5) AS n_short,
         count(*) FILTER (WHERE fields.n_fields >= 3 AND NOT fields.valid) AS n_bad_score,
         count(*) FILTER (WHERE fields.n_fields >= 5 AND fields.valid) AS n_complete,
         count(*) FILTER (WHERE (fields.line <> '' AND fields.n_fields < 5)
                             OR (fields.n_fields >= 3 AND NOT fields.valid)) AS problems
  FROM owners LEFT JOIN fields ON owners.file = fields.file
  GROUP BY owners.file, owners.uploader)
SELECT uploader, count(*) AS n_files, CAST(sum(n_lines) AS BIGINT) AS n_lines, CAST(sum(n_blank) AS BIGINT) AS n_blank,
       CAST(sum(n_short) AS BIGINT) AS n_short, CAST(sum(n_bad_score) AS BIGINT) AS n_bad_score,
       CAST(sum(n_complete) AS BIGINT) AS n_complete,
       CASE WHEN sum(n_lines) > 0 THEN sum(problems) / sum(n_lines) END AS problem_share
FROM per_file GROUP BY uploader
"""

COURSE_RETAKES_SQL = CURRENT_FIELDS_SQL + """,
typed AS (
  SELECT file, landed_at, "offset", course, name, score_value AS score, gender, age
  FROM fields WHERE n_fields >= 5 AND score_value IS NOT NULL),
retaken AS (
  SELECT course, name, gender, age, count(*) AS n_results, count(DISTINCT file) AS n_files
  FROM typed GROUP BY course, name, gender, age HAVING count(*) > 1)
SELECT t.course, t.name, t.gender, t.age, r.n_results, r.n_files, t.landed_at, t.file, t."offset", t.score
FROM typed t JOIN retaken r USING (course, name, gender, age)
"""

RELANDING_SUMMARY_SQL = """
WITH seq AS (
  SELECT file, landed_at,
         lag(landed_at) OVER (PARTITION BY file ORDER BY landed_at) AS previous_landed_at,
         min(landed_at) OVER (PARTITION BY file) AS first_landed_at,
         row_number() OVER (PARTITION BY file ORDER BY landed_at) AS landing_number
  FROM (SELECT DISTINCT file, landed_at FROM landed_files)),
pairs AS (SELECT * FROM seq WHERE previous_landed_at IS NOT NULL),
lines AS (SELECT DISTINCT file, landed_at, "offset", line FROM score_lines),
counts AS (SELECT file, landed_at, line, count(*) AS n FROM lines GROUP BY file, landed_at, line),
sizes AS (SELECT file, landed_at, sum(n) AS n_lines FROM counts GROUP BY file, landed_at),
now AS (
  SELECT p.file, p.landed_at, c.line, c.n
  FROM pairs p JOIN counts c ON c.file = p.file AND c.landed_at = p.landed_at),
before AS (
  SELECT p.file, p.landed_at, c.line, c.n
  FROM pairs p JOIN counts c ON c.file = p.file AND c.landed_at = p.previous_landed_at),
changed AS (
  SELECT * FROM (
    SELECT coalesce(now.file, before.file) AS file,
           coalesce(now.landed_at, before.landed_at) AS landed_at,
           coalesce(now.line, before.line) AS line,
           coalesce(now.n, 0) - coalesce(before.n, 0) AS delta
    FROM now FULL JOIN before
      ON now.file = before.file AND now.landed_at = before.landed_at AND now.line = before.line)
  WHERE delta <> 0),
moved AS (
  SELECT file, landed_at,
         sum(CASE WHEN delta > 0 THEN delta ELSE 0 END) AS n_added,
         sum(CASE WHEN delta < 0 THEN -delta ELSE 0 END) AS n_removed
  FROM changed GROUP BY file, landed_at),
split AS (
  SELECT file, landed_at, delta,
         CASE WHEN rtrim(line, ',') = '' AND line <> '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM changed),
corrected AS (
  SELECT file, landed_at, count(*) AS n_changed_results FROM (
    SELECT file, landed_at FROM (
      SELECT file, landed_at, f[1] AS course, f[2] AS name, f[4] AS gender, f[5] AS age, sum(delta) AS delta
      FROM split WHERE len(f) >= 3 GROUP BY file, landed_at, f[1], f[2], f[3], f[4], f[5])
    GROUP BY file, landed_at, course, name, gender, age
    HAVING bool_or(delta > 0) AND bool_or(delta < 0))
  GROUP BY file, landed_at)
SELECT p.file, p.landed_at, p.previous_landed_at, p.first_landed_at, p.landing_number,
       (epoch_us(p.landed_at) - epoch_us(p.previous_landed_at)) / 3600000000.0 AS hours_since_previous,
       (epoch_us(p.landed_at) - epoch_us(p.first_landed_at)) / 3600000000.0 AS hours_since_first,
       coalesce(s.n_lines, 0) AS n_lines, coalesce(m.n_added, 0) AS n_added,
       coalesce(m.n_removed, 0) AS n_removed, coalesce(c.n_changed_results, 0) AS n_changed_results
FROM pairs p
LEFT JOIN sizes s ON s.file = p.file AND s.landed_at = p.landed_at
LEFT JOIN moved m ON m.file = p.file AND m.landed_at = p.landed_at
LEFT JOIN corrected c ON c.file = p.file AND c.landed_at = p.landed_at
"""

LANDING_AUDIT_SQL = """
WITH uniq AS (
  SELECT file, landed_at, "offset" AS low, "offset" + strlen(any_value(line)) + 1 AS high, count(*) AS copies
  FROM score_lines GROUP BY file, landed_at, "offset"),
found AS (
  SELECT file, landed_at, count(*) AS n_lines, CAST(sum(copies - 1) AS BIGINT) AS n_redelivered FROM uniq GROUP BY file, landed_at),
edges AS (
  SELECT file, landed_at, low, high FROM uniq UNION ALL SELECT file, landed_at, bytes, bytes FROM landed_files),
gaps AS (
  SELECT e.file, e.landed_at, l.bytes, low,
         greatest(coalesce(max(high) OVER (PARTITION BY e.file, e.landed_at ORDER BY low, high
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS reached
  FROM edges e JOIN landed_files l ON e.file = l.file AND e.landed_at = l.landed_at),
missing AS (
  SELECT file, landed_at, CAST(sum(least(low, bytes) - reached) AS BIGINT) AS n, min(reached) AS first
  FROM gaps WHERE low > reached AND reached < bytes GROUP BY file, landed_at)
SELECT coalesce(l.file, f.file) AS file, coalesce(l.landed_at, f.landed_at) AS landed_at, l.bytes AS logged_bytes,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_redelivered, 0) AS n_redelivered,
       CASE WHEN l.bytes IS NOT NULL THEN coalesce(m.n, 0) END AS missing_bytes, m.first AS first_missing
FROM landed_files l FULL JOIN found f ON l.file = f.file AND l.landed_at = f.landed_at
LEFT JOIN missing m ON m.file = l.file AND m.landed_at = l.landed_at
"""

UNUSUAL_LANDINGS_SQL = CURRENT_FIELDS_SQL + """,
scores AS (SELECT file, landed_at, course, score_value AS x FROM fields WHERE n_fields >= 3 AND score_value IS NOT NULL),
pairs AS (
  SELECT a.file, any_value(a.landed_at) AS landed_at, a.course,
         count(*) FILTER (WHERE b.file = a.file) AS n_scores, count(*) FILTER (WHERE b.file <> a.file) AS n_others,
         a.x, count(*) FILTER (WHERE b.file = a.file AND b.x <= a.x) AS own, count(*) FILTER (WHERE b.file <> a.file AND b.x <= a.x) AS other
  FROM (SELECT DISTINCT f.file, f.landed_at, f.course, s.x
        FROM (SELECT DISTINCT file, landed_at, course FROM scores) f JOIN (SELECT DISTINCT course, x FROM scores) s ON s.course = f.course) a
  JOIN scores b ON b.course = a.course
  GROUP BY a.file, a.course, a.x)
SELECT file, any_value(landed_at) AS landed_at, course, any_value(n_scores) AS n_scores, any_value(n_others) AS n_others,
       max(abs(own / n_scores - other / n_others)) AS distance,
       max(abs(own / n_scores - other / n_others)) * sqrt(any_value(n_scores) * any_value(n_others) / (any_value(n_scores) + any_value(n_others))) AS strength
FROM pairs WHERE n_others > 0 GROUP BY file, course
"""

COPIED_UPLOADS_SQL = """
WITH split AS (SELECT DISTINCT file, landed_at, string_split(rtrim(line, ','), ',') AS f FROM score_lines),
results AS (
  SELECT DISTINCT file, landed_at, f[1] AS course, f[2] AS name, TRY_CAST(f[3] AS INTEGER) AS score
  FROM split WHERE regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL),
sizes AS (SELECT file, landed_at, count(*) AS n FROM results GROUP BY file, landed_at),
pairs AS (
  SELECT a.file, a.landed_at, b.file AS source_file, b.landed_at AS source_landed_at, count(*) AS n_shared
  FROM results a JOIN results b ON a.course = b.course AND a.name = b.name AND a.score = b.score
    AND (b.landed_at < a.landed_at OR (b.landed_at = a.landed_at AND encode(b.file) < encode(a.file)))
  GROUP BY ALL)
SELECT p.file, p.landed_at, source_file, source_landed_at, n_shared, n_shared / (a.n + b.n - n_shared) AS likeness
FROM pairs p JOIN sizes a ON p.file = a.file AND p.landed_at = a.landed_at
JOIN sizes b ON source_file = b.file AND source_landed_at = b.landed_at
WHERE likeness >= 0.8
"""
