"""Structured Streaming: keep the typed score table and the reports current as files land.

Score lines arrive as Parquet files in a landing folder, in any order and more
than once. The stream splits and types them and appends them to a Parquet table
with Spark's file sink; its checkpoint lets a stopped stream go on without lost
or doubled batches. The score table, its quarantine and the reports are queries
over each file's newest landing in that table, so a file that lands again
replaces its older rows, and a line delivered twice counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gradewise.operators import reports
from gradewise.operators.quality import SCORE_PARSING_REPORTS
from gradewise.plans.incremental import STORED_SCHEMA, score_table, stored_lines
from gradewise.sources.lines import LINE_KEY, current_rows
from gradewise.sources.tables import SCORE_LINES_COLUMNS, SCORE_LINES_SCHEMA


def score_line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of score lines from Parquet files appearing in ``landing_dir``."""
    reader = spark.readStream.schema(SCORE_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir).select(*SCORE_LINES_COLUMNS)


def start_ingest_stream(
    lines: DataFrame, table: str, checkpoint_location: str, available_now: bool = False, processing_time: str | None = None
) -> StreamingQuery:
    """Start appending ``lines``, split and typed, to the Parquet table ``table``.

    ``available_now`` processes what has landed and stops (a scheduled
    catch-up run); otherwise the query keeps running, triggered every
    ``processing_time`` when given.
    """
    # One folder for all: with partitions, every task would sort its rows before it writes them.
    writer = stored_lines(lines).writeStream.format("parquet")
    # The table grows with every landing, so its files are packed more tightly than by default.
    writer = writer.option("path", table).option("checkpointLocation", checkpoint_location).option("compression", "zstd")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_stream_lines(spark: SparkSession, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The current lines of a stream's table, as :mod:`gradewise.plans.incremental` reads them.

    With ``columns``, only these and the key are compared and shuffled. Lines
    without an offset have no key, so they are compared in full.
    """
    lines = spark.read.schema(STORED_SCHEMA).parquet(table)
    if columns is None:
        return current_rows(lines)
    keyless = F.when(F.col("offset").isNull(), F.struct(*lines.columns)).alias("keyless")
    return current_rows(lines.select(*dict.fromkeys([*LINE_KEY, *columns]), keyless)).drop("keyless")


def stream_score_table(spark: SparkSession, table: str) -> DataFrame:
    """The typed score table of a stream's table."""
    return score_table(current_stream_lines(spark, table, ("quarantined", "n_fields", "course", "name", "score_value", "gender", "age")))


def gender_counts(g: DataFrame) -> DataFrame:
    """Per gender: the number of distinct student names."""
    names = reports.complete_rows(g, reports.REPORT_COLUMNS["gender_roster"]).select("gender", "name").distinct()
    return names.groupBy("gender").agg(F.count(F.lit(1)).alias("n_students"))


#: What is kept current per report. Lists of names, which grow with the table, are left to the batch reports.
STREAM_REPORTS = {
    "course_stats": reports.course_stats,
    "student_totals": reports.student_totals,
    "score_ties": lambda g: reports.score_ties(g).drop("names"),
    "gender_roster": gender_counts,
}


def report_result(spark: SparkSession, report: str, table: str) -> DataFrame:
    """A report over the current lines of a stream's table, invalid scores left out."""
    used = reports.REPORT_COLUMNS[report]
    if report in SCORE_PARSING_REPORTS:
        used = ["score_value" if column == "score" else column for column in used]
    current = current_stream_lines(spark, table, used)
    return STREAM_REPORTS[report](current.withColumnRenamed("score_value", "score"))
