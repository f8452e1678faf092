"""The six score reports and their variants, as lazy DataFrame functions.

Every report takes a score table ``g`` with columns ``course, name, score,
gender, age``. ``score`` is an INT for the typed table; the reports that
never parse scores (transcripts, ties, rosters) also accept the raw text,
in which case scores compare as UTF-8 bytes and ``"87"`` and ``"087"`` differ.

Rows missing a column a report uses are skipped by that report only. Text is
never trimmed, case-folded or normalised. "Student" means a name in the
name-keyed reports (people sharing a name merge), and a name with gender and
age in the transcripts.

Averages are the 64-bit sum divided by the row count, truncated toward zero
(339/4 gives 84.0), unless the ``*_exact_mean`` variant is used.

Each list report is one aggregation on its key. Lists that grow with the table (score ties, rosters) also have a long form
with one row per member, which is what to use when one course or gender
holds a large share of all rows: no list then has to fit in one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewise.functions.scores import truncated_mean
from gradewise.operators.ranges import key_bounds, part_of

#: Fewest fields a line needs for each report: the columns it uses.
REPORT_COLUMNS = {
    "course_stats": ("course", "score"),
    "student_totals": ("name", "score"),
    "student_transcripts": ("course", "name", "score", "gender", "age"),
    "score_ties": ("course", "name", "score"),
    "gender_roster": ("name", "gender"),
    "course_roster": ("course", "name", "score"),
}


def sorted_list(*items: str) -> Column:
    """Aggregate: every item of the group ascending, repeats kept; several columns give structs."""
    return F.sort_array(F.collect_list(F.struct(*items) if len(items) > 1 else F.col(items[0])))


def complete_rows(g: DataFrame, used: Sequence[str]) -> DataFrame:
    """Rows with every column in ``used`` present."""
    return g.dropna(subset=list(used))


def gathered(g: DataFrame, *keys: str) -> DataFrame:
    """The rows dealt to tasks by ``keys``, for lists of them.

    Lists are no shorter when they are combined before a shuffle, so the rows
    move as they are and each list is built once, where all its rows are.
    """
    return g.repartition(*keys)


# --- course statistics --------------------------------------------------------


def _course_totals(g: DataFrame) -> DataFrame:
    g = complete_rows(g, REPORT_COLUMNS["course_stats"])
    return g.groupBy("course").agg(
        F.max("score").alias("max_score"),
        F.min("score").alias("min_score"),
        F.sum(F.col("score").cast("long")).alias("_total"),
        F.count(F.lit(1)).alias("_rows"),
    )


def course_stats(g: DataFrame) -> DataFrame:
    """Per course: highest, lowest and truncated mean score.

    Columns: course, max_score INT, min_score INT, avg_score DOUBLE. A single
    hash aggregate, combined map-side, so a hot course costs nothing extra.
    """
    return _course_totals(g).select(
        "course", "max_score", "min_score", truncated_mean("_total", "_rows").alias("avg_score")
    )


def course_stats_exact_mean(g: DataFrame) -> DataFrame:
    """Per course: highest, lowest and the untruncated arithmetic mean score."""
    return _course_totals(g).select(
        "course",
        "max_score",
        "min_score",
        (F.col("_total").cast("double") / F.col("_rows")).alias("avg_score"),
    )


def course_score_counts(g: DataFrame) -> DataFrame:
    """Per (course, score): n_rows, the number of rows, single occurrences included."""
    g = complete_rows(g, ("course", "score"))
    return g.groupBy("course", "score").agg(F.count(F.lit(1)).alias("n_rows"))


# --- student totals -------------------------------------------------------------


def _student_sums(g: DataFrame) -> DataFrame:
    g = complete_rows(g, REPORT_COLUMNS["student_totals"])
    return gathered(g, "name").groupBy("name").agg(
        F.sum(F.col("score").cast("long")).alias("total_score"),
        F.count(F.lit(1)).alias("_rows"),
        sorted_list("score").alias("scores"),
    )


def student_totals(g: DataFrame) -> DataFrame:
    """Per name: total, truncated mean and every score ascending, repeats kept.

    Columns: name, total_score BIGINT, avg_score DOUBLE, scores ARRAY<INT>.
    The scores are sorted per student; students are not ranked (see
    :func:`student_ranking`).
    """
    return _student_sums(g).select("name", "total_score", truncated_mean("total_score", "_rows").alias("avg_score"), "scores")


def student_totals_exact_mean(g: DataFrame) -> DataFrame:
    """As :func:`student_totals`, with the untruncated mean."""
    mean = F.col("total_score").cast("double") / F.col("_rows")
    return _student_sums(g).select("name", "total_score", mean.alias("avg_score"), "scores")


def student_ranking(g: DataFrame, partitions: int | None = None) -> DataFrame:
    """Names ranked by total score, then truncated mean, both descending, then name.

    Columns: name, total_score BIGINT, avg_score DOUBLE, position BIGINT
    (1-based, no gaps). Rows come back in position order.

    The ranking is a distributed sort: bounds of the totals, read once, deal
    the names to tasks in rank order, each task numbers its rows, and a table
    of per-partition row counts (one row per partition, so bounded by the
    partition count) turns local numbers into global positions. No step puts
    all names in one task.
    """
    sums = complete_rows(g, REPORT_COLUMNS["student_totals"]).groupBy("name").agg(
        F.sum(F.col("score").cast("long")).alias("total_score"), F.count(F.lit(1)).alias("_rows")
    )
    mean = truncated_mean("total_score", "_rows").alias("avg_score")
    totals = sums.select("name", "total_score", mean, (-F.col("total_score")).alias("_rank"))
    order = [F.desc("total_score"), F.desc("avg_score"), F.asc("name")]
    n = partitions or int(g.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = totals.withColumn("_part", part_of(F.col("_rank"), key_bounds(totals, "_rank", n)))
    ranked = (
        dealt.repartitionById(n, F.col("_part"))
        .sortWithinPartitions(*order)
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    )
    sizes = dealt.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        ranked.join(F.broadcast(offsets), "_part")
        .select(
            "name",
            "total_score",
            "avg_score",
            (F.col("_offset") + F.col("_local") + 1).alias("position"),
        )
        .sortWithinPartitions("position")
    )


# --- transcripts ----------------------------------------------------------------


def student_transcripts(g: DataFrame) -> DataFrame:
    """Per (name, gender, age): every (course, score), sorted by course then score.

    Columns: name, gender, age, results ARRAY<STRUCT<course, score>>.
    """
    g = complete_rows(g, REPORT_COLUMNS["student_transcripts"])
    return gathered(g, "name").groupBy("name", "gender", "age").agg(sorted_list("course", "score").alias("results"))


# --- score ties -----------------------------------------------------------------


def score_ties(g: DataFrame) -> DataFrame:
    """Per (course, score) reached by more than one row: row count and names.

    Columns: course, score, n_students BIGINT, names ARRAY<STRING>. Rows are
    counted, not people: a repeated row is a tie with itself.
    """
    g = complete_rows(g, REPORT_COLUMNS["score_ties"])
    groups = gathered(g, "course", "score").groupBy("course", "score").agg(F.count(F.lit(1)).alias("n_students"), sorted_list("name").alias("names"))
    return groups.where(F.col("n_students") > 1)


def score_ties_long(g: DataFrame) -> DataFrame:
    """Score ties with one row per member: course, score, n_students, name.

    The per-(course, score) counts are a small aggregate (combined map-side);
    the rows are joined to the groups of more than one without building lists.
    """
    g = complete_rows(g, REPORT_COLUMNS["score_ties"])
    groups = (
        g.groupBy("course", "score")
        .agg(F.count(F.lit(1)).alias("n_students"))
        .where(F.col("n_students") > 1)
    )
    return g.join(groups, ["course", "score"]).select("course", "score", "n_students", "name")


# --- gender roster --------------------------------------------------------------


def _gender_names(g: DataFrame) -> DataFrame:
    g = complete_rows(g, REPORT_COLUMNS["gender_roster"])
    return g.select("gender", "name").distinct()


def gender_roster(g: DataFrame, *parts: Column) -> DataFrame:
    """Per gender value: the number and sorted list of distinct names.

    Columns: gender, n_students BIGINT, names ARRAY<STRING>. Names are made
    distinct on (gender, name) first, which spreads the work over all tasks.
    With ``parts``, named expressions of the name, each part of a gender has
    a row and a list of its own.
    """
    names = _gender_names(g).groupBy("gender", *parts).agg(F.sort_array(F.collect_list("name")).alias("names"))
    return names.withColumn("n_students", F.size("names").cast("long")).select("gender", "n_students", *names.columns[1:])


def gender_roster_long(g: DataFrame) -> DataFrame:
    """One row per distinct (gender, name) with the gender's distinct-name count."""
    pairs = _gender_names(g)
    counts = pairs.groupBy("gender").agg(F.count(F.lit(1)).alias("n_students"))
    return pairs.join(counts, "gender").select("gender", "n_students", "name")


# --- course roster --------------------------------------------------------------


def course_roster(g: DataFrame, *parts: Column) -> DataFrame:
    """Per course: every (name, score), sorted by name then score, repeats kept.

    Columns: course, results ARRAY<STRUCT<name, score>>. With ``parts``, named
    expressions of the name, each part of a course has a row and a list of its own.
    """
    g = complete_rows(g, REPORT_COLUMNS["course_roster"])
    return g.groupBy("course", *parts).agg(sorted_list("name", "score").alias("results"))


def course_roster_long(g: DataFrame) -> DataFrame:
    """One row per result used: course, name, score. A projection, no shuffle."""
    return complete_rows(g, REPORT_COLUMNS["course_roster"]).select("course", "name", "score")
