"""Checks of whole landings: bytes without lines, copied lists, unusual scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewise.operators.ranges import part_count
from gradewise.session import staged
from gradewise.sources.lines import task_count

#: Results that one task compares at most, about: some 90 MB.
COMPARED = 250_000
#: Bytes of a file that one group of the audit covers. It bounds how many lines are sorted together.
BLOCK = 1 << 22


def landing_audit(landings: DataFrame, lines: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per landing in the log or among the lines: what was logged, what was loaded, and which bytes no line covers.

    Columns: file, landed_at, logged_bytes, n_lines (distinct offsets),
    n_redelivered (rows beyond one for each offset), missing_bytes and
    first_missing, the smallest missing position. A line covers its text's
    UTF-8 bytes and one for the line break; lines may overlap. Landings that
    are not logged have null in logged_bytes, missing_bytes and first_missing.

    A file is checked in blocks of bytes, so that the lines of a very large
    one are sorted by many tasks. In each block the lines are read in order of
    their start. What lies between the furthest end so far and the next start
    is missing. A mark without length at the end of each logged block shows
    what is missing behind its last line, or in a block without lines.
    """
    landing = ("file", "landed_at")
    length = F.octet_length("line") + 1
    # Few lines are copies: dealt first, a task holds its share of them and not a whole piece of the scan.
    tasks = task_count(lines)
    lengths = lines.select(*landing, "offset", length.alias("length")).repartition(tasks, *landing, "offset")
    unique = lengths.groupBy(*landing, "offset").agg(F.max("length").alias("length"), F.count(F.lit(1)).alias("copies"))
    start = F.greatest("offset", F.lit(0))
    end = F.greatest(F.col("offset") + F.col("length"), F.lit(0))
    block_start, block_end = F.col("block") * block, (F.col("block") + 1) * block

    def blocks(first: str, last: str) -> DataFrame:
        return F.explode(F.sequence(F.expr(f"({first}) div {block}"), F.expr(f"({last}) div {block}"))).alias("block")

    covered = (
        unique.select(*landing, "copies", start.alias("start"), end.alias("end"))
        .select("*", blocks("start", "greatest(end - 1, start)"))
        .select(
            *landing,
            "block",
            F.greatest("start", block_start).alias("start"),
            F.least("end", block_end).alias("end"),
            F.lit(None).cast("long").alias("logged_end"),
            # A long line lies in several blocks and counts in its first.
            F.when(F.col("start") >= block_start, F.col("copies")).alias("copies"),
        )
    )
    logged_end = F.least("bytes", block_end)
    marks = (
        landings.where("bytes > 0")
        .select(*landing, "bytes", blocks("0", "bytes - 1"))
        .select(*landing, "block", logged_end.alias("start"), logged_end.alias("end"), logged_end.alias("logged_end"), F.lit(None).cast("long").alias("copies"))
    )
    in_block = Window.partitionBy(*landing, "block")
    before = in_block.orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    gaps = covered.unionByName(marks).repartition(tasks, *landing, "block").select(
        *landing,
        "copies",
        "start",
        F.coalesce(F.max("end").over(before), block_start).alias("reached"),
        F.max("logged_end").over(in_block).alias("logged_end"),
    )
    missing = (F.col("start") > F.col("reached")) & (F.col("reached") < F.col("logged_end"))
    found = gaps.select(
        *landing,
        F.lit(None).cast("long").alias("bytes"),
        "copies",
        F.when(missing, F.col("start") - F.col("reached")).alias("missing"),
        F.when(missing, F.col("reached")).alias("position"),
    )
    return (
        found.unionByName(landings.select(*landing, "bytes"), allowMissingColumns=True)
        .groupBy(*landing)
        .agg(
            F.max("bytes").alias("logged_bytes"),
            F.count("copies").alias("n_lines"),
            F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("n_redelivered"),
            F.when(F.max("bytes").isNotNull(), F.coalesce(F.sum("missing"), F.lit(0))).alias("missing_bytes"),
            F.min("position").alias("first_missing"),
        )
    )


def unusual_landings(typed: DataFrame) -> DataFrame:
    """Per file and course: how far the file's scores are from the course's scores in all other files.

    ``typed`` is the typed score table of the current lines. Columns: file,
    landed_at, course, n_scores, n_others, distance and strength, highest
    strength first. The distance is the largest difference between the two
    shares of scores up to any number (0 for equal distributions, 1 for
    separate ones). The strength takes the numbers of scores into account, so
    that files of any size compare: chance alone seldom lifts it above 1.63.
    Courses found in one file only are left out.

    Only counts per score are compared, so no task sees the rows of a hot
    course. The difference can be largest only at one of the file's own scores
    or just below it.
    """
    one = ("file", "landed_at", "course")
    counts = typed.where(F.col("score").isNotNull()).groupBy(*one, "score").agg(F.count(F.lit(1)).alias("n"))
    in_file, in_course = Window.partitionBy(*one), Window.partitionBy("course")
    own = counts.select(*one, "score", "n", F.sum("n").over(in_file.orderBy("score")).alias("up_to"), F.sum("n").over(in_file).alias("n_scores"))
    everywhere = counts.groupBy("course", "score").agg(F.sum("n").alias("all_n"))
    everywhere = everywhere.select(
        "course", "score", "all_n", F.sum("all_n").over(in_course.orderBy("score")).alias("all_up_to"), F.sum("all_n").over(in_course).alias("all_scores")
    )
    others = F.col("all_scores") - F.col("n_scores")
    share = F.col("up_to") / F.col("n_scores") - (F.col("all_up_to") - F.col("up_to")) / others
    below = F.col("up_to") - F.col("n")
    share_below = below / F.col("n_scores") - (F.col("all_up_to") - F.col("all_n") - below) / others
    return (
        own.join(everywhere, ["course", "score"])
        .where(others > 0)
        .groupBy(*one)
        .agg(F.first("n_scores").alias("n_scores"), F.first(others).alias("n_others"), F.max(F.greatest(F.abs(share), F.abs(share_below))).alias("distance"))
        .withColumn("strength", F.col("distance") * F.sqrt(F.col("n_scores") * F.col("n_others") / (F.col("n_scores") + F.col("n_others"))))
        .orderBy(F.desc("strength"), "file", "course")
    )


def shared_results(typed: DataFrame, tasks: int) -> DataFrame:
    """Per landing: its results that other landings hold too, those with the same holders as one row with a weight.

    Columns: landing, n_holders, holders (a hash of these landings), weight,
    size (all results of the landing) and rarer (its results with fewer
    holders). Results are dealt to ``tasks`` before anything is held, so that a
    task neither keeps its whole piece of the scan nor sorts more than its
    share. They are dealt with their landing first: a result repeated on very
    many lines then reaches its own task once for each landing.
    """
    # Ordered like the landings themselves: by time, then by file name.
    landing = F.struct("landed_at", "file").alias("landing")
    result = ("course", "name", "score")
    results = typed.where(F.col("score").isNotNull()).select(landing, *result)
    results = results.repartition(tasks, "landing", *result).distinct().repartition(tasks, *result)
    holders = Window.partitionBy(*result)
    weights = (
        results.select("landing", F.bit_xor(F.xxhash64("landing")).over(holders).alias("holders"), F.count(F.lit(1)).over(holders).alias("n_holders"))
        .groupBy("landing", "n_holders", "holders")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    whole = Window.partitionBy("landing")
    rarer = whole.orderBy("n_holders", "holders").rowsBetween(Window.unboundedPreceding, -1)
    return weights.select(
        "*", F.sum("weight").over(whole).alias("size"), F.coalesce(F.sum("weight").over(rarer), F.lit(0)).alias("rarer")
    ).where("n_holders > 1")


def copied_uploads(typed: DataFrame, min_likeness: float = 0.8, n_lines: int | None = None) -> DataFrame:
    """Pairs of landings whose results are nearly the same, under one file name or two.

    ``typed`` has the typed lines of all landings, about ``n_lines``; they are
    counted if that is not given. A landing's results are its
    distinct (course, name, score); the likeness of two landings is the share
    of results in both among those in at least one. Columns: file and
    landed_at of the later landing, source_file and source_landed_at of the
    earlier one, n_shared and likeness.

    Results that occur in exactly the same landings count as one with a
    weight. This leaves one row of a file that shares nothing, and few of
    copies, however long the lists are. These rows are written down once, as
    they are looked up several times. Each landing is then looked up by its
    rarest results only: a pair that shares none of these cannot reach
    ``min_likeness``. Every pair found is compared in full.
    """
    if n_lines is None:
        n_lines = typed.count()
    weights = staged(shared_results(typed, max(part_count(typed), -(-n_lines // COMPARED))))
    group = F.struct("n_holders", "holders").alias("group")
    shared = weights.select("landing", group, "weight", "size", "rarer")
    keys = shared.where(F.col("rarer") <= (1 - min_likeness) * F.col("size") + 1e-6).select("landing", "group", "size")
    near = F.least("a.size", "b.size") >= min_likeness * F.greatest("a.size", "b.size") - 1e-6
    pairs = (
        keys.alias("a")
        .join(keys.alias("b"), (F.col("a.group") == F.col("b.group")) & (F.col("a.landing") < F.col("b.landing")) & near)
        .select(F.col("a.landing").alias("source"), F.col("b.landing").alias("copy"), (F.col("a.size") + F.col("b.size")).alias("sizes"))
        .distinct()
    )
    of_source = shared.select(F.col("landing").alias("source"), "group", "weight")
    of_copy = shared.select(F.col("landing").alias("copy"), "group")
    union = F.col("sizes") - F.col("n_shared")
    return (
        pairs.join(of_source, "source")
        .join(of_copy, ["copy", "group"])
        .groupBy("source", "copy", "sizes")
        .agg(F.sum("weight").alias("n_shared"))
        .select(
            F.col("copy.file").alias("file"),
            F.col("copy.landed_at").alias("landed_at"),
            F.col("source.file").alias("source_file"),
            F.col("source.landed_at").alias("source_landed_at"),
            "n_shared",
            (F.col("n_shared") / union).alias("likeness"),
        )
        .where(F.col("likeness") >= min_likeness)
    )
