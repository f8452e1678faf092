"""The landing history: how the current lines stood day by day, and every result with its period.

Each query takes a Spark session and the folder holding ``score_lines`` and
``landed_files`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.operators import history
from gradewise.plans.ingest import IngestCounts, is_quarantined, write_ingest
from gradewise.plans.storage import refuse_existing
from gradewise.sources.lines import typed_fields, unique_rows
from gradewise.sources.tables import read_landed_files, read_score_lines


def course_stats_by_landing_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day and course: the course statistics over the lines current at the end of that day."""
    return history.course_stats_by_landing_day(read_score_lines(spark, tables_dir))


def landing_periods(landings: DataFrame, lines: DataFrame) -> DataFrame:
    """Per landing in the log or among the lines: file, landed_at, and ``valid_to``, when the file landed next.

    An empty landing ends its predecessor's period like any other.
    """
    known = landings.select("file", "landed_at").unionByName(lines.select("file", "landed_at")).distinct()
    return known.withColumn("valid_to", F.lead("landed_at").over(Window.partitionBy("file").orderBy("landed_at")))


def lines_with_periods(landings: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line of every landing once, split and typed, with its landing's ``valid_to``."""
    unique = unique_rows(lines.select("file", "landed_at", "offset", "line"))
    return typed_fields(unique.join(landing_periods(landings, lines), ["file", "landed_at"]))


def history_rows(split: DataFrame) -> DataFrame:
    """The typed results of :func:`lines_with_periods`, each with the period when it was current."""
    return split.where(~is_quarantined()).select(
        "file", "offset", "course", "name", F.col("score_value").alias("score"), "gender", "age", F.col("landed_at").alias("valid_from"), "valid_to"
    )


def as_of(results: DataFrame, moment: Column) -> DataFrame:
    """The results of a history table that were current at ``moment``, for any report."""
    return results.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def grade_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every typed result of every landing, with ``valid_from`` and ``valid_to``."""
    return history_rows(lines_with_periods(read_landed_files(spark, tables_dir), read_score_lines(spark, tables_dir)))


def write_grade_history(spark: SparkSession, tables_dir: str, table_path: str, quarantine_path: str) -> IngestCounts:
    """Write the history table and the lines with an invalid score, old landings included; count both.

    Existing output folders are refused before anything is read.
    """
    refuse_existing(spark, [table_path, quarantine_path])
    split = lines_with_periods(read_landed_files(spark, tables_dir), read_score_lines(spark, tables_dir))
    return write_ingest(split, table_path, quarantine_path, spark, typed=history_rows)


# --- reference SQL -------------------------------------------------------------
# The same result by brute force, over a table named score_lines (DuckDB
# dialect): every landing day is paired with every earlier landing, and each
# file's latest one so far is taken.

COURSE_STATS_BY_LANDING_DAY_SQL = """
WITH uniq AS (SELECT DISTINCT file, landed_at, "offset", line FROM score_lines),
land AS (SELECT DISTINCT file, landed_at FROM uniq),
days AS (SELECT DISTINCT CAST(landed_at AS DATE) AS day FROM land),
state AS (
  SELECT d.day, l.file, max(l.landed_at) AS landed_at
  FROM days d JOIN land l ON CAST(l.landed_at AS DATE) <= d.day
  GROUP BY d.day, l.file),
split AS (
  SELECT *, CASE WHEN rtrim(line, ',') = '' AND line <> '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM uniq),
valid AS (
  SELECT file, landed_at, f[1] AS course,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS score
  FROM split WHERE len(f) >= 3)
SELECT s.day, v.course, max(v.score) AS max_score, min(v.score) AS min_score,
       CAST(CAST(sum(v.score) AS BIGINT) // count(*) AS DOUBLE) AS avg_score, count(*) AS n_scores
FROM state s JOIN valid v ON v.file = s.file AND v.landed_at = s.landed_at
WHERE v.score IS NOT NULL
GROUP BY s.day, v.course
"""

GRADE_HISTORY_SQL = """
WITH landings AS (SELECT file, landed_at FROM landed_files UNION SELECT file, landed_at FROM score_lines),
uniq AS (SELECT DISTINCT file, landed_at, "offset", line FROM score_lines),
split AS (
  SELECT *, CASE WHEN rtrim(line, ',') = '' AND line <> '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM uniq),
typed AS (
  SELECT *, CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS score FROM split)
SELECT t.file, t."offset", f[1] AS course, f[2] AS name, t.score, f[4] AS gender, f[5] AS age, t.landed_at AS valid_from,
       (SELECT min(l.landed_at) FROM landings l WHERE l.file = t.file AND l.landed_at > t.landed_at) AS valid_to
FROM typed t WHERE len(f) < 3 OR t.score IS NOT NULL
"""
