"""Batch ingest: current score lines to the typed score table plus a quarantine.

The typed table has one row per current line whose score field is missing
or a valid integer: ``file, landed_at, offset, course, name, score INT,
gender, age``, with null for a missing field. Short lines stay, since each
report needs different fields. Lines whose score is present but invalid
(header lines included) go to the quarantine with their file, offset and
text. Carriage returns and byte-order marks are kept as they are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.plans.storage import job_stages, refuse_existing
from gradewise.sources.lines import current_lines, typed_fields
from gradewise.sources.tables import read_score_lines

#: Columns of the typed score table, in order.
TYPED_COLUMNS = ("file", "landed_at", "offset", "course", "name", "score", "gender", "age")


def is_quarantined() -> Column:
    """Whether a split line has a score that is present but invalid."""
    return (F.col("n_fields") >= 3) & F.col("score_value").isNull()


def typed_rows(split: DataFrame) -> DataFrame:
    """Typed rows of split lines: the score is missing or valid."""
    return split.where(~is_quarantined()).select(
        "file", "landed_at", "offset", "course", "name", F.col("score_value").alias("score"), "gender", "age"
    )


def quarantined_rows(split: DataFrame) -> DataFrame:
    """Split lines whose score is present but invalid: file, landed_at, offset, line, score_text."""
    return split.where(is_quarantined()).select("file", "landed_at", "offset", "line", F.col("score").alias("score_text"))


def ingest_lines(current: DataFrame) -> DataFrame:
    """The typed score table over already-current lines."""
    return typed_rows(typed_fields(current))


def ingest_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed score table over the current lines of ``score_lines``."""
    return ingest_lines(current_lines(read_score_lines(spark, tables_dir)))


@dataclass
class IngestCounts:
    """Lines read, rows written to the table and lines quarantined."""

    read: int
    written: int
    quarantined: int


def write_ingest(
    split: DataFrame,
    table_path: str,
    quarantine_path: str,
    spark: SparkSession,
    typed: Callable[[DataFrame], DataFrame] = typed_rows,
) -> IngestCounts:
    """Write the ``typed`` rows and the quarantine of split lines; return the counts.

    The split lines are written down once for the length of the job, so the
    two writes and the counts come from one read of the source. Only
    quarantined rows keep the text of their line there.
    """
    with job_stages(spark) as stage:
        split = stage(split.withColumn("line", F.when(is_quarantined(), F.col("line"))))
        counts = split.agg(F.count(F.lit(1)).alias("read"), F.count_if(is_quarantined()).alias("quarantined")).first()
        typed(split).write.mode("errorifexists").parquet(table_path)
        quarantined_rows(split).write.mode("errorifexists").parquet(quarantine_path)
    return IngestCounts(
        read=counts["read"],
        written=counts["read"] - counts["quarantined"],
        quarantined=counts["quarantined"],
    )


def run_ingest(spark: SparkSession, tables_dir: str, table_path: str, quarantine_path: str) -> IngestCounts:
    """Read the current landed lines, write the typed table and the quarantine, count both.

    Existing output folders are refused before anything is read.
    """
    refuse_existing(spark, [table_path, quarantine_path])
    split = typed_fields(current_lines(read_score_lines(spark, tables_dir)))
    return write_ingest(split, table_path, quarantine_path, spark)


# --- reference SQL -------------------------------------------------------------
# What the typed table holds, over a table named score_lines (DuckDB dialect).

INGEST_GRADES_SQL = """
WITH latest AS (SELECT file, max(landed_at) AS landed_at FROM score_lines GROUP BY file),
cur AS (
  SELECT DISTINCT s.file, s.landed_at, s."offset", s.line
  FROM score_lines s JOIN latest l ON s.file = l.file AND s.landed_at = l.landed_at),
split AS (
  SELECT *, CASE WHEN rtrim(line, ',') = '' AND line <> '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM cur),
fields AS (
  SELECT file, landed_at, "offset", len(f) AS n_fields,
         f[1] AS course, f[2] AS name, f[3] AS score, f[4] AS gender, f[5] AS age,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS score_value
  FROM split)
SELECT file, landed_at, "offset", course, name, score_value AS score, gender, age
FROM fields WHERE n_fields < 3 OR score_value IS NOT NULL
"""
