"""Quality checks over landed score lines.

All functions take line tables (``file, landed_at, offset, line``) and are
single-pass aggregates or projections; none collects lines per file, so a
very large file only makes its tasks longer, never one task larger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewise.functions.scores import is_valid_score
from gradewise.operators.reports import REPORT_COLUMNS
from gradewise.sources.lines import current_lines, unique_rows, with_fields

#: Fewest fields each report needs: the last field position it reads, plus one.
REPORT_MIN_FIELDS = {
    report: 1 + max(("course", "name", "score", "gender", "age").index(c) for c in cols)
    for report, cols in REPORT_COLUMNS.items()
}

#: Reports that parse the score field and so drop lines with an invalid score.
SCORE_PARSING_REPORTS = ("course_stats", "student_totals")


def invalid_score_lines(current: DataFrame) -> DataFrame:
    """Current lines with three or more fields whose score is not a valid integer.

    Columns: file, offset, line, score_text. This is the ingest quarantine.
    """
    split = with_fields(current)
    bad = (F.col("n_fields") >= 3) & ~is_valid_score(F.col("score"))
    return split.where(bad).select("file", "offset", "line", F.col("score").alias("score_text"))


def short_line_rejects(current: DataFrame) -> DataFrame:
    """One row per (current line, report) where the line has too few fields for it.

    Columns: file, offset, report, n_fields INT, line. An invalid score never
    makes a line short.
    """
    split = with_fields(current).where(F.col("n_fields") < max(REPORT_MIN_FIELDS.values()))
    needs = F.array(*[F.struct(F.lit(r).alias("report"), F.lit(n).alias("need")) for r, n in REPORT_MIN_FIELDS.items()])
    short_for = F.filter(needs, lambda r: r["need"] > F.col("n_fields"))
    return split.select("file", "offset", "n_fields", "line", F.explode(short_for).alias("_r")).select(
        "file", "offset", F.col("_r.report").alias("report"), F.col("n_fields").cast("int").alias("n_fields"), "line"
    )


def report_acceptance_counts(current: DataFrame) -> DataFrame:
    """Per report: n_lines, n_short, n_bad_score and n_used over the current lines.

    One global aggregate computes all six reports' counters at once (combined
    map-side), then ``stack`` turns the single row into one row per report.
    """
    split = with_fields(current).select("n_fields", is_valid_score(F.col("score")).alias("valid"))
    aggs = [F.count(F.lit(1)).alias("n_lines")]
    rows = []
    for report, need in REPORT_MIN_FIELDS.items():
        short = F.col("n_fields") < need
        aggs.append(F.count(F.when(short, 1)).alias(f"{report}__short"))
        bad = "0L"
        if report in SCORE_PARSING_REPORTS:
            aggs.append(F.count(F.when(~short & ~F.col("valid"), 1)).alias(f"{report}__bad"))
            bad = f"`{report}__bad`"
        rows.append(f"'{report}', `{report}__short`, {bad}")
    stacked = split.agg(*aggs).selectExpr(
        "n_lines", f"stack({len(rows)}, {', '.join(rows)}) AS (report, n_short, n_bad_score)"
    )
    return stacked.select(
        "report",
        "n_lines",
        "n_short",
        "n_bad_score",
        (F.col("n_lines") - F.col("n_short") - F.col("n_bad_score")).alias("n_used"),
    )


def duplicate_lines(current: DataFrame) -> DataFrame:
    """Line texts found at two or more offsets of the same current file.

    Columns: file, line, n_copies BIGINT, first_offset BIGINT.
    """
    return (
        current.groupBy("file", "line")
        .agg(F.count(F.lit(1)).alias("n_copies"), F.min("offset").alias("first_offset"))
        .where(F.col("n_copies") > 1)
    )


def line_quality_by_file(lines: DataFrame, landings: DataFrame) -> DataFrame:
    """Per landed file: latest landing, landing count and counts of its current lines.

    Columns: file, landed_at, n_landings, n_lines, n_blank, n_short,
    n_bad_score, n_complete. Files whose latest landing is empty get zeros.
    """
    files = landings.groupBy("file").agg(
        F.max("landed_at").alias("landed_at"), F.count_distinct("landed_at").alias("n_landings")
    )
    split = with_fields(current_lines(lines, landings))
    valid = is_valid_score(F.col("score"))
    counts = split.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("line") == "", 1)).alias("n_blank"),
        F.count(F.when((F.col("line") != "") & (F.col("n_fields") < 5), 1)).alias("n_short"),
        F.count(F.when((F.col("n_fields") >= 3) & ~valid, 1)).alias("n_bad_score"),
        F.count(F.when((F.col("n_fields") >= 5) & valid, 1)).alias("n_complete"),
    )
    cols = ["n_lines", "n_blank", "n_short", "n_bad_score", "n_complete"]
    return files.join(counts, "file", "left").fillna(0, subset=cols).select("file", "landed_at", "n_landings", *cols)


def landing_sequence(landings: DataFrame) -> DataFrame:
    """Every distinct landing with its neighbours in the file's landing order.

    Columns: file, landed_at, previous_landed_at, next_landed_at,
    first_landed_at, landing_number (1 for the first landing). The window
    runs over the landing log, one row per landing, never over lines.
    """
    order = Window.partitionBy("file").orderBy("landed_at")
    return (
        landings.select("file", "landed_at")
        .distinct()
        .select(
            "file",
            "landed_at",
            F.lag("landed_at").over(order).alias("previous_landed_at"),
            F.lead("landed_at").over(order).alias("next_landed_at"),
            F.min("landed_at").over(Window.partitionBy("file")).alias("first_landed_at"),
            F.row_number().over(order).alias("landing_number"),
        )
    )


def relanded_text_counts(lines: DataFrame, sequence: DataFrame) -> DataFrame:
    """Per (file, landed_at, line) of files that landed more than once: n, the line's copies.

    Redeliveries are removed first, so ``n`` counts offsets holding the text.
    """
    relanded = sequence.where(F.col("previous_landed_at").isNotNull()).select("file").distinct()
    return (
        unique_rows(lines.join(relanded, "file", "left_semi").select("file", "landed_at", "offset", "line"))
        .groupBy("file", "landed_at", "line")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _text_changes(own: DataFrame, sequence: DataFrame) -> DataFrame:
    """(file, landed_at, previous_landed_at, line, delta) with delta != 0 for every re-landing."""
    carried = own.join(sequence.select("file", "landed_at", "next_landed_at"), ["file", "landed_at"]).where(
        F.col("next_landed_at").isNotNull()
    ).select("file", F.col("next_landed_at").alias("landed_at"), "line", (-F.col("n")).alias("n"))
    diff = own.unionByName(carried).groupBy("file", "landed_at", "line").agg(F.sum("n").alias("delta"))
    relandings = sequence.where(F.col("previous_landed_at").isNotNull()).select(
        "file", "landed_at", "previous_landed_at"
    )
    return diff.where(F.col("delta") != 0).join(relandings, ["file", "landed_at"])


def relanding_changes(lines: DataFrame, landings: DataFrame) -> DataFrame:
    """Line texts added or removed by each landing of a file against the one before.

    Columns: file, landed_at, previous_landed_at, line, change ('added' or
    'removed'), n. Texts are compared as multisets, so moved lines are no
    change.

    Each landing's text counts enter a single aggregation twice: positively
    under their own landing and negatively under the file's next landing. The
    sum per (file, landing, text) is the change, so no join of a landing's
    lines with the previous landing's lines is needed, and the aggregate is
    combined map-side however often a text repeats.
    """
    sequence = landing_sequence(landings)
    changes = _text_changes(relanded_text_counts(lines, sequence), sequence)
    return changes.select(
        "file",
        "landed_at",
        "previous_landed_at",
        "line",
        F.when(F.col("delta") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.abs("delta").alias("n"),
    )


#: Microseconds in an hour, to turn timestamp differences into hours.
MICROS_PER_HOUR = 3_600_000_000


def relanding_summary(lines: DataFrame, landings: DataFrame) -> DataFrame:
    """One row per re-landing of a file: when it came, how big it is and what it changed.

    Columns: file, landed_at, previous_landed_at, first_landed_at,
    landing_number (2 for the first re-landing), hours_since_previous,
    hours_since_first, n_lines (distinct offsets of this landing), n_added
    and n_removed (line copies against the previous landing, as in
    :func:`relanding_changes`) and n_changed_results: the results (course,
    name, gender and age of a line reaching the score) with both an added
    and a removed score, which is what a correction looks like. A
    landing identical to the one before has zeros.

    All counts are aggregates over the same per-landing text counts as the
    changes, so a file with many lines spreads over many tasks.
    """
    sequence = landing_sequence(landings)
    own = relanded_text_counts(lines, sequence)
    changes = _text_changes(own, sequence)
    sizes = own.groupBy("file", "landed_at").agg(F.sum("n").alias("n_lines"))
    moved = changes.groupBy("file", "landed_at").agg(
        F.sum(F.when(F.col("delta") > 0, F.col("delta")).otherwise(0)).alias("n_added"),
        F.sum(F.when(F.col("delta") < 0, -F.col("delta")).otherwise(0)).alias("n_removed"),
    )
    result_key = ["file", "landed_at", "course", "name", "gender", "age"]
    corrected = (
        with_fields(changes)
        .where(F.col("n_fields") >= 3)
        .groupBy(*result_key, "score")
        .agg(F.sum("delta").alias("delta"))  # lines that differ elsewhere, say in a remark, cancel out
        .groupBy(*result_key)
        .agg(F.max(F.col("delta") > 0).alias("_added"), F.max(F.col("delta") < 0).alias("_removed"))
        .where(F.col("_added") & F.col("_removed"))
        .groupBy("file", "landed_at")
        .agg(F.count(F.lit(1)).alias("n_changed_results"))
    )
    def hours(since: str) -> Column:
        return (F.unix_micros("landed_at") - F.unix_micros(since)) / F.lit(MICROS_PER_HOUR)

    counts = ["n_lines", "n_added", "n_removed", "n_changed_results"]
    return (
        sequence.where(F.col("previous_landed_at").isNotNull())
        .join(sizes, ["file", "landed_at"], "left")
        .join(moved, ["file", "landed_at"], "left")
        .join(corrected, ["file", "landed_at"], "left")
        .fillna(0, subset=counts)
        .select(
            "file",
            "landed_at",
            "previous_landed_at",
            "first_landed_at",
            "landing_number",
            hours("previous_landed_at").alias("hours_since_previous"),
            hours("first_landed_at").alias("hours_since_first"),
            *counts,
        )
    )


def uploader_line_quality(lines: DataFrame, landings: DataFrame) -> DataFrame:
    """Per uploader account: files, current lines, and how many are blank, short or badly scored.

    A file counts for the uploader of its latest landing; ``uploader`` is
    null when the landing log does not know it. Columns: uploader, n_files,
    n_lines, n_blank, n_short, n_bad_score, n_complete and problem_share,
    the share of lines that are short or have a bad score (a line that is
    both counts once; null for an uploader without lines).

    Lines are first counted per file (combined map-side, one row per file),
    then joined to one owner row per file and summed per uploader.
    """
    latest = landings.groupBy("file").agg(F.max("landed_at").alias("landed_at"))
    owners = (
        landings.join(latest, ["file", "landed_at"], "left_semi")
        .groupBy("file")
        .agg(F.min("uploader").alias("uploader"))
    )
    split = with_fields(current_lines(lines, landings))
    valid = is_valid_score(F.col("score"))
    short = (F.col("line") != "") & (F.col("n_fields") < 5)
    bad = (F.col("n_fields") >= 3) & ~valid
    cols = ["n_lines", "n_blank", "n_short", "n_bad_score", "n_complete", "_problems"]
    per_file = split.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("line") == "", 1)).alias("n_blank"),
        F.count(F.when(short, 1)).alias("n_short"),
        F.count(F.when(bad, 1)).alias("n_bad_score"),
        F.count(F.when((F.col("n_fields") >= 5) & valid, 1)).alias("n_complete"),
        F.count(F.when(short | bad, 1)).alias("_problems"),
    )
    per_uploader = (
        owners.join(per_file, "file", "left")
        .fillna(0, subset=cols)
        .groupBy("uploader")
        .agg(F.count(F.lit(1)).alias("n_files"), *[F.sum(c).alias(c) for c in cols])
    )
    share = F.when(F.col("n_lines") > 0, F.col("_problems") / F.col("n_lines"))
    return per_uploader.select("uploader", "n_files", *cols[:-1], share.alias("problem_share"))
