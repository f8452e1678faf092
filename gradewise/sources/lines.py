"""From raw landed lines to the rows the reports read.

*Current lines* are the lines of each file's latest landing, one row per
``(file, landed_at, offset)``: a file that lands again replaces its older copy,
and a loader redelivery of the same line counts once. Equal text at another
offset is a different line and counts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.functions.fields import FIELD_NAMES, field, field_count, split_fields
from gradewise.functions.scores import parse_score
from gradewise.operators.ranges import part_count
from gradewise.session import staged

LINE_KEY = ("file", "landed_at", "offset")
#: Lines that one task holds at most, about, while it removes copies: some 350 MB.
HELD = 1_000_000


def latest_landings(landings: DataFrame, *more: Column) -> DataFrame:
    """``(file, landed_at)`` of each file's newest landing, with ``more`` aggregates over all rows of the file.

    ``landings`` is any table with ``file`` and ``landed_at`` columns: the
    landing log, or the lines themselves. The aggregate is combined map-side,
    so its shuffle carries one row per file and task.
    """
    return landings.groupBy("file").agg(F.max("landed_at").alias("landed_at"), *more)


def current_lines(lines: DataFrame, landings: DataFrame | None = None) -> DataFrame:
    """Lines of each file's latest landing, one row per ``(file, landed_at, offset)``; see :func:`current_rows`."""
    return current_rows(lines.select("file", "landed_at", "offset", "line"), landings)


def current_rows(lines: DataFrame, landings: DataFrame | None = None) -> DataFrame:
    """The rows of each file's latest landing, raw lines or split ones, each once (see :func:`unique_rows`).

    The latest landing comes from ``landings`` when given (so a newest landing
    without lines empties its file), else from ``lines``. Those of ``lines`` are
    written down first, one row per file, so that their size is known: when it
    allows a broadcast, older landings are left out before anything is
    shuffled. Otherwise a sort-merge join follows the removal of copies, whose
    skewed partitions may be split. The same pass counts the lines.
    """
    if landings is not None:
        return unique_rows(lines).join(latest_landings(landings), ["file", "landed_at"], "left_semi")
    latest = staged(latest_landings(lines, F.count(F.lit(1)).alias("n_lines")))
    n_lines = latest.agg(F.sum("n_lines")).first()[0] or 0
    return unique_rows(lines, task_count(lines, n_lines)).join(latest, ["file", "landed_at"], "left_semi")


def unique_rows(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Every row once, redeliveries removed; by :func:`task_count` tasks unless ``tasks`` is given.

    Rows equal in ``(file, landed_at, offset)`` are copies of one line, so a
    plain ``distinct`` over the columns removes redeliveries. Few lines are
    copies, so the rows are dealt to tasks first: each then holds a bounded
    share of the lines, however large the table or the pieces of its scan are.
    They are dealt by all columns, so even a file holding a large share of all
    lines spreads over every task.
    """
    return lines.repartition(tasks or task_count(lines), *lines.columns).distinct()


def task_count(lines: DataFrame, n_lines: int | None = None) -> int:
    """The number of tasks that hold about ``HELD`` of the lines each, and at least as many as a shuffle has.

    Unless their number ``n_lines`` is known, the lines are counted, which reads
    no column of a Parquet table. With the number of tasks given, adaptive
    execution does not merge the partitions.
    """
    if n_lines is None:
        n_lines = lines.count()
    return max(part_count(lines), -(-n_lines // HELD))


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``n_fields`` and the five positional text fields to a table of lines.

    The split is the output of a generator of one row, so each line is split
    once: a filter on the fields stays above the generator instead of being
    pushed below a de-duplication, where it would split the line again for
    every condition. Filters on the other columns still reach the scan.
    """
    once = F.explode(F.array(F.struct(split_fields(F.col("line")).alias("fields"))))
    fields = F.col("_split.fields")
    return (
        lines.withColumn("_split", once)
        .select("*", field_count(fields).alias("n_fields"), *[field(fields, i).alias(name) for i, name in enumerate(FIELD_NAMES)])
        .drop("_split")
    )


def split_score_lines(lines: DataFrame) -> DataFrame:
    """Every line split into its five text fields; nothing dropped, typed or de-duplicated.

    Quotes mean nothing, so a quoted name holding a comma shifts later fields.
    """
    return with_fields(lines).select("file", "landed_at", "offset", *FIELD_NAMES)


def typed_fields(lines: DataFrame) -> DataFrame:
    """Split lines plus ``score_value``, the parsed score (null when missing or invalid)."""
    return with_fields(lines).withColumn("score_value", parse_score(F.col("score")))
