"""Scores that compare students whatever courses they took.

Every result is explained by the student's level plus the course's offset, how
generously it is graded, so that the squared misses add up to the least. Given
the offsets, a level is a plain mean, which leaves one equation for each
course. These are solved by conjugate gradients: every step is one pass over
the results, added up per student and course, and a join with one short row
per course.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewise.functions.fields import FIELD_NAMES
from gradewise.operators.ranges import part_count
from gradewise.operators.reports import complete_rows

STUDENT = ("name", "gender", "age")

#: The error that the offsets may have, in points. It is estimated, so it lies well below what reports need.
CLOSE = 1e-4


def taken_courses(g: DataFrame) -> DataFrame:
    """Per student and course: ``n`` results and their ``total``, over the complete rows."""
    return complete_rows(g, FIELD_NAMES).groupBy(*STUDENT, "course").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("score").cast("long")).alias("total"))


def _beyond_own_mean(taken: DataFrame, total: Column) -> DataFrame:
    """Per course: how far ``total`` of its results lies above what their students' means over all courses give."""
    student = Window.partitionBy(*STUDENT)  # at most one row for each course
    mean = F.sum(total).over(student) / F.sum("n").over(student)
    return taken.select("course", "n", (total - F.col("n") * mean).alias("beyond")).groupBy("course").agg(F.sum("n").alias("n"), F.sum("beyond").alias("beyond"))


def _least_stretch(steps: list[float], turns: list[float]) -> float:
    """The smallest eigenvalue of the equations that the steps taken so far have met."""
    diagonal = [1 / a + (turns[i - 1] / steps[i - 1] if i else 0.0) for i, a in enumerate(steps)]
    beside = [np.sqrt(b) / a for a, b in zip(steps, turns, strict=True)][: len(steps) - 1]
    return float(np.linalg.eigvalsh(np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1))[0])


def course_offsets(taken: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per course: ``n_results`` and ``offset``, the points by which it is graded above the others.

    ``taken`` comes from :func:`taken_courses`; ``stage`` writes a table down
    and reads it back. Courses linked by students, directly or through other
    courses, form a group, over whose results the offsets add up to zero. The
    search starts from zero and divides each equation by the course's number of
    results; so it never leaves the solutions with that property, and groups
    need not be found.
    """
    # Rows of a student stay together in sorted parts, so that no step shuffles or sorts them again.
    taken = taken.repartition(part_count(taken), *STUDENT).sortWithinPartitions(*STUDENT).persist(StorageLevel.DISK_ONLY)
    try:
        left = _beyond_own_mean(taken, F.col("total")).withColumnRenamed("beyond", "miss")
        state = stage(left.select("course", "n", F.lit(0.0).alias("offset"), "miss", (F.col("miss") / F.col("n")).alias("way")))
        size = F.sum(F.col("miss") * F.col("miss") / F.col("n"))
        missed = state.agg(size).first()[0] or 0.0
        steps: list[float] = []
        turns: list[float] = []
        # Below the second bound only rounding is left.
        floor = max(1e-28 * missed, 1e-18)
        while missed > floor and not (steps and np.sqrt(missed) < CLOSE * _least_stretch(steps, turns)):
            ahead = taken.join(state.select("course", "way"), "course")
            pull = _beyond_own_mean(ahead, F.col("n") * F.col("way")).select("course", F.col("beyond").alias("pull"))
            pulled = stage(state.join(pull, "course"))
            step = missed / pulled.agg(F.sum(F.col("way") * F.col("pull"))).first()[0]
            moved = pulled.select("course", "n", (F.col("offset") + step * F.col("way")).alias("offset"), (F.col("miss") - step * F.col("pull")).alias("miss"), "way")
            before, missed = missed, moved.agg(size).first()[0]
            steps.append(step)
            turns.append(missed / before)
            state = moved.withColumn("way", F.col("miss") / F.col("n") + turns[-1] * F.col("way"))
        return stage(state.select("course", F.col("n").alias("n_results"), "offset"))
    finally:
        taken.unpersist()


def adjusted_scores(taken: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per student: ``n_results``, ``avg_score`` and ``adjusted_score``, the mean without the courses' offsets.

    A student is a distinct name, gender and age.
    """
    n = F.sum("n")
    average = F.sum("total") / n
    return (
        taken.join(offsets.select("course", "offset"), "course")
        .groupBy(*STUDENT)
        .agg(n.alias("n_results"), average.alias("avg_score"), (average - F.sum(F.col("n") * F.col("offset")) / n).alias("adjusted_score"))
    )
