"""Course statistics as the current lines stood at the end of each landing day.

A landing of a file is current from the day it lands until the day the file
lands again; a file that lands twice in one day counts, for that day, with
its later copy only. Writing one row per landing and day it is current
would grow as landings times days, since a file that never lands again
stays current to the last day.

Instead, each landing's current days form an interval ``[first, end)`` of
day numbers, which is cut into at most two aligned power-of-two blocks of
days per level (the canonical cover a segment tree uses). Per (course, block)
the partial statistics of all landings covering the block are combined; the
statistics of a course on day ``d`` are then the combination of the blocks
that contain ``d``, one per level. Each landing lies in exactly one block
around any day it covers, so sums and counts add up exactly, and max and
min are exact as always. Rows grow as landings times log(days) and as
courses times days times log(days), and every step is a join or a
map-side-combined aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewise.functions.scores import truncated_mean
from gradewise.sources.lines import typed_fields, unique_rows


def landing_days(landings: DataFrame) -> DataFrame:
    """Distinct landing days (``to_date`` in the session time zone) numbered from 0.

    The table has one row per calendar day with a landing, so its size is
    bounded by the calendar rather than by the data (36,525 rows per
    century); the single-partition numbering and the broadcasts of it rely
    on that bound.
    """
    days = landings.select(F.to_date("landed_at").alias("day")).distinct()
    return days.select("day", (F.row_number().over(Window.orderBy("day")) - 1).alias("day_number"))


def _current_intervals(landings: DataFrame, days: DataFrame, n_days: int) -> DataFrame:
    """Per landing: the day numbers ``[first, end)`` at whose end it is its file's latest."""
    numbered = landings.join(F.broadcast(days), F.to_date("landed_at") == F.col("day")).select(
        "file", "landed_at", F.col("day_number").alias("first")
    )
    following = Window.partitionBy("file").orderBy("landed_at")
    return (
        numbered.select("file", "landed_at", "first", F.lead("first").over(following).alias("_next"))
        .select("file", "landed_at", "first", F.coalesce("_next", F.lit(n_days)).alias("end"))
        .where(F.col("first") < F.col("end"))
    )


def _blocks(levels: int) -> Column:
    """Canonical cover of ``[first, end)``: array of struct(level, block) over levels 0..``levels``.

    At level ``k`` a block ``j`` covers days ``[j * 2^k, (j + 1) * 2^k)``. It is in
    the cover when it lies inside the interval and its parent does not; at
    most the first and the last inside block of a level qualify.
    """
    first, end = F.col("first"), F.col("end")

    def inside(level: int, block: Column) -> Column:
        return (F.shiftleft(block, level) >= first) & (F.shiftleft(block + 1, level) <= end)

    def at_level(k: int) -> Column:
        lowest = F.shiftright(first + F.lit((1 << k) - 1), k)
        highest = F.shiftright(end, k) - 1
        candidates = F.array_distinct(F.array(lowest, highest))
        chosen = F.filter(candidates, lambda j: inside(k, j) & ~inside(k + 1, F.shiftright(j, 1)))
        return F.transform(chosen, lambda j: F.struct(F.lit(k).alias("level"), j.alias("block")))

    return F.flatten(F.array(*[at_level(k) for k in range(levels + 1)]))


def _enclosing_blocks(levels: int) -> Column:
    """The block around ``day_number`` at every level: array of struct(level, block)."""
    return F.array(
        *[F.struct(F.lit(k).alias("level"), F.shiftright("day_number", k).alias("block")) for k in range(levels + 1)]
    )


def course_stats_by_landing_day(lines: DataFrame, landings: DataFrame | None = None) -> DataFrame:
    """Per landing day and course: max, min, truncated mean and number of scores.

    ``lines`` are raw score lines (``file, landed_at, offset, line``). A
    file's landings come from ``landings`` when given (the landing log, so a
    landing without lines empties its file from its day on), else from the
    lines themselves. At the end of each landing day the
    current lines are those of each file's latest landing so far, with
    redeliveries removed; lines with at least three fields and a valid score
    count, as in the course statistics report. Columns: day DATE, course,
    max_score, min_score, avg_score DOUBLE, n_scores BIGINT. A course has a
    row on every landing day on which it has a current score.

    Building the DataFrame runs one small job: counting the landing days
    (a scan of ``file`` and ``landed_at``) fixes the number of block levels.
    """
    unique = unique_rows(lines.select("file", "landed_at", "offset", "line"))
    landings = (landings if landings is not None else lines).select("file", "landed_at").distinct()
    days = landing_days(landings)
    n_days = days.count()
    levels = max(1, n_days.bit_length())
    split = typed_fields(unique).where((F.col("n_fields") >= 3) & F.col("score_value").isNotNull())
    partials = split.groupBy("file", "landed_at", "course").agg(
        F.max("score_value").alias("max_score"),
        F.min("score_value").alias("min_score"),
        F.sum(F.col("score_value").cast("long")).alias("total"),
        F.count(F.lit(1)).alias("rows"),
    )
    spans = partials.join(_current_intervals(landings, days, n_days), ["file", "landed_at"])
    blocks = (
        spans.select(
            "course", "first", "end", "max_score", "min_score", "total", "rows", F.explode(_blocks(levels)).alias("b")
        )
        .groupBy("course", F.col("b.level").alias("level"), F.col("b.block").alias("block"))
        .agg(
            F.max("max_score").alias("max_score"),
            F.min("min_score").alias("min_score"),
            F.sum("total").alias("total"),
            F.sum("rows").alias("rows"),
            F.min("first").alias("first"),
            F.max("end").alias("end"),
        )
    )
    course_days = (
        blocks.groupBy("course")
        .agg(F.min("first").alias("first"), F.max("end").alias("end"))
        .select("course", F.explode(F.sequence("first", F.col("end") - 1)).alias("day_number"))
    )
    enclosing = course_days.select("course", "day_number", F.explode(_enclosing_blocks(levels)).alias("b")).select(
        "course", "day_number", F.col("b.level").alias("level"), F.col("b.block").alias("block")
    )
    per_day = (
        enclosing.join(blocks, ["course", "level", "block"])
        .groupBy("course", "day_number")
        .agg(
            F.max("max_score").alias("max_score"),
            F.min("min_score").alias("min_score"),
            F.sum("total").alias("_total"),
            F.sum("rows").alias("n_scores"),
        )
    )
    return per_day.join(F.broadcast(days), "day_number").select(
        "day",
        "course",
        "max_score",
        "min_score",
        truncated_mean("_total", "n_scores").alias("avg_score"),
        "n_scores",
    )
