"""Readers for the three score tables, stored as Parquet under one folder.

Each reader selects the documented columns in the documented order, so later
projections prune the scan to the columns a query really uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Columns of ``score_lines``: one row per text line of a landed score file.
SCORE_LINES_COLUMNS = ("file", "landed_at", "offset", "line")
#: Columns of ``landed_files``: one row per landing of a file.
LANDED_FILES_COLUMNS = ("file", "landed_at", "bytes", "uploader")
#: Columns of ``exam_results``: typed results exported by an older system.
EXAM_RESULTS_COLUMNS = ("course", "name", "score", "gender", "age")

SCORE_LINES_SCHEMA = "file STRING, landed_at TIMESTAMP, offset BIGINT, line STRING"
LANDED_FILES_SCHEMA = "file STRING, landed_at TIMESTAMP, bytes BIGINT, uploader STRING"
EXAM_RESULTS_SCHEMA = "course STRING, name STRING, score INT, gender STRING, age STRING"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_score_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw score lines: file, landed_at, offset, line."""
    return spark.read.parquet(table_path(tables_dir, "score_lines")).select(*SCORE_LINES_COLUMNS)


def read_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing log: file, landed_at, bytes, uploader."""
    return spark.read.parquet(table_path(tables_dir, "landed_files")).select(*LANDED_FILES_COLUMNS)


def read_exam_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed exam results: course, name, score, gender, age."""
    return spark.read.parquet(table_path(tables_dir, "exam_results")).select(*EXAM_RESULTS_COLUMNS)
