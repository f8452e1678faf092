"""Typed results written as plain score files, for jobs that read only those."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradewise.plans.storage import refuse_existing
from gradewise.sources.tables import read_exam_results
from gradewise.sources.text_files import score_lines_text, unfit_rows


def export_score_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of ``exam_results`` that the five-field layout can hold, one ``line`` each."""
    return score_lines_text(read_exam_results(spark, tables_dir))


def write_score_files(g: DataFrame, path: str, quarantine: str | None = None) -> None:
    """Write a score table as UTF-8 score files, and the rows that these cannot hold to ``quarantine`` as Parquet.

    Existing folders are refused before anything is written. Without a
    quarantine, a row that does not fit is an error, and nothing is written.
    """
    refuse_existing(g.sparkSession, [path, *([quarantine] if quarantine else [])])
    if quarantine:
        unfit_rows(g).write.mode("errorifexists").parquet(quarantine)
    elif not unfit_rows(g).isEmpty():
        raise ValueError("some rows do not fit the file layout; name a quarantine folder for them")
    score_lines_text(g).write.mode("errorifexists").text(path)


# --- reference SQL -------------------------------------------------------------
# The same lines over a table named exam_results (DuckDB dialect).

EXPORT_SCORE_FILES_SQL = r"""
WITH kept AS (
  SELECT *, (course IS NOT NULL)::INT + (name IS NOT NULL)::INT + (score IS NOT NULL)::INT
            + (gender IS NOT NULL)::INT + (age IS NOT NULL)::INT AS n
  FROM exam_results
  WHERE NOT regexp_matches(concat(course, name, gender, age), '[,\r\n]') AND NOT starts_with(course, chr(65279)))
SELECT CASE n WHEN 1 THEN course
              WHEN 2 THEN course || ',' || name
              WHEN 3 THEN course || ',' || name || ',' || score
              WHEN 4 THEN course || ',' || name || ',' || score || ',' || gender
              ELSE course || ',' || name || ',' || score || ',' || gender || ',' || age END AS line
FROM kept
WHERE n > 0 AND line IS NOT NULL AND (n = 1 OR NOT ends_with(line, ','))
"""
